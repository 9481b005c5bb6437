"""Strict parsing of one data line into a (key, value) pair or a reason.

A line's delimiter is a comma if it has one, else a tab.  The line is split at
that delimiter with trailing empty fields dropped (as ``String.split`` does),
so ``"1,"`` has one field and ``","`` none.  More than two fields is an error,
and each present field must read with :func:`strict_int`.  The checks run in
the order below and the first failure is the reason:

``no_delimiter``     neither a comma nor a tab
``too_many_fields``  three or more fields after dropping trailing empties
``bad_integer``      a field that is not a signed 32-bit integer

The split is done with string functions: trailing delimiters are trimmed, a
tab line (which has no comma) has its tabs turned into commas, fields are
counted from the commas and the first two read with ``substring_index``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddpairs.functions.integers import strict_int
from oddpairs.functions.text import COMMA, TAB, detect_delimiter

NO_DELIMITER = "no_delimiter"
TOO_MANY_FIELDS = "too_many_fields"
BAD_INTEGER = "bad_integer"
REASONS = (NO_DELIMITER, TOO_MANY_FIELDS, BAD_INTEGER)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_body(line: Column | str) -> Column:
    """The line at its own delimiter, trailing delimiters trimmed and tabs as commas.

    NULL when the line has no delimiter.
    """
    line = _col(line)
    delim = detect_delimiter(line)
    return F.when(delim == COMMA, F.rtrim(line, F.lit(COMMA))).when(
        delim == TAB, F.translate(F.rtrim(line, F.lit(TAB)), TAB, COMMA)
    )


def field_count(body: Column | str) -> Column:
    """Number of fields of a :func:`strict_body` (0 for an empty body)."""
    body = _col(body)
    commas = F.length(body) - F.length(F.replace(body, F.lit(COMMA), F.lit("")))
    return F.when(body == "", F.lit(0)).otherwise(commas + 1)


def body_field1(body: Column | str) -> Column:
    """First field of a :func:`strict_body` (split at commas only)."""
    return F.substring_index(_col(body), COMMA, 1)


def body_field2(body: Column | str, field1: Column | str) -> Column:
    """Second field of a :func:`strict_body`, given its first; NULL when absent."""
    body, field1 = _col(body), _col(field1)
    rest = F.when(
        F.length(field1) < F.length(body), body.substr(F.length(field1) + 2, F.length(body))
    )
    return F.substring_index(rest, COMMA, 1)


def strict_fields(line: Column | str) -> Column:
    """Fields of a line at its own delimiter, trailing empty fields dropped; NULL without one."""
    body = strict_body(line)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, COMMA, -1))


def strict_reason(body: Column, n: Column, key: Column, value: Column) -> Column:
    return (
        F.when(body.isNull(), F.lit(NO_DELIMITER))
        .when(n > 2, F.lit(TOO_MANY_FIELDS))
        .when(key.isNull() | value.isNull(), F.lit(BAD_INTEGER))
    )


def strict_parse(line: Column | str) -> Column:
    """Struct ``(key int, value int, reason string)`` for one data line.

    On success ``reason`` is NULL and both numbers are set (absent or blank
    fields are 0).  On failure both numbers are NULL and ``reason`` names the
    first check that failed.  For wide plans prefer
    :func:`oddpairs.operators.parse.with_strict_parse`, which computes each
    part once.
    """
    body = strict_body(line)
    n = field_count(body)
    k = strict_int(body_field1(body))
    v = strict_int(body_field2(body, body_field1(body)))
    reason = strict_reason(body, n, k, v)
    ok = reason.isNull()
    return F.struct(
        F.when(ok, k).alias("key"),
        F.when(ok, v).alias("value"),
        reason.alias("reason"),
    )


def failure_check(reason: Column | str, where: Column | str) -> Column:
    """Boolean column that is true on good rows and raises on a malformed one.

    ``where`` says which line failed (its text, or its object and line
    number).  Use the column to decide which rows are kept, so that the
    optimizer cannot prune it away: a malformed data line then fails whatever
    action runs the plan.
    """
    reason = _col(reason)
    message = F.concat(
        F.lit("malformed data line ("),
        reason,
        F.lit("): "),
        F.to_json(F.array(F.substring(_col(where).cast("string"), 1, 200))),
    )
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message))


def line_position(object_id: Column | str = "object_id", line_no: Column | str = "line_no") -> Column:
    """``object <id> line <n>``, naming a line in error messages."""
    return F.concat(
        F.lit("object "), _col(object_id).cast("string"), F.lit(" line "), _col(line_no).cast("string")
    )
