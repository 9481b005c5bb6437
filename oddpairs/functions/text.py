"""Column expressions over raw text lines.

Every function here takes and returns a :class:`pyspark.sql.Column` built from
Spark built-ins, so the expressions stay inside whole-stage code generation.
Character tests use ``substr``/``startswith``/``endswith``/``ascii`` rather
than regular expressions where a single character decides: they are cheaper
and have no end-of-input subtleties (Java's ``$`` also matches before a final
line break).

Several helpers refer to their input more than once.  Apply them to columns
(the DataFrame operators in :mod:`oddpairs.operators.parse` stage each step as
its own projection), and filter on parsed columns with
:func:`oddpairs.operators.rows.keep_rows`, so that the optimizer never inlines
a whole chain of them into one expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark that may open the first line of a file.
BOM = "\ufeff"

# Characters that separate the two fields of a data line.
COMMA = ","
TAB = "\t"

# Code points that may start a data line: tab, comma and the ASCII digits.
DATA_START = (9, 44, 48, 49, 50, 51, 52, 53, 54, 55, 56, 57)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: Column | str, bom: bool = True) -> Column:
    """Remove one leading byte-order mark (unless ``bom`` is off) and one trailing carriage return.

    Lines split from whole texts had the text's mark removed already; for
    them a mark at the start of a later line is content and stays.
    """
    line = _col(line)
    no_bom = (
        F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)
        if bom
        else line
    )
    return F.when(
        no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


def is_data_line(line: Column | str, signed_keys: bool = False) -> Column:
    """True for lines whose first character is an ASCII digit, a comma or a tab.

    Anything else (letters, quotes, spaces, signs, non-ASCII digits, an empty
    line) is a header.  With ``signed_keys`` a line that starts with ``+`` or
    ``-`` followed by an ASCII digit is data as well.
    """
    data = F.ascii(_col(line)).isin(*DATA_START)
    if signed_keys:
        data = data | _col(line).rlike("^[+-][0-9]")
    return data


def is_digit_start(line: Column | str) -> Column:
    """True for lines whose first character is an ASCII digit."""
    return F.ascii(_col(line)).between(48, 57)


def last_char(line: Column | str) -> Column:
    line = _col(line)
    return line.substr(F.length(line), F.lit(1))


def fill_empty_value(line: Column | str) -> Column:
    """Rewrite a last character that is a comma or tab as ``,0``.

    The replacement is a comma even on a tab-separated line, as the
    zero-filling step has always done.
    """
    line = _col(line)
    return F.when(
        last_char(line).isin(COMMA, TAB),
        F.concat(line.substr(F.lit(1), F.length(line) - 1), F.lit(",0")),
    ).otherwise(line)


def fill_empty_key(line: Column | str) -> Column:
    """Rewrite a first character that is a comma or tab as ``0,``."""
    line = _col(line)
    return F.when(
        line.substr(1, 1).isin(COMMA, TAB),
        F.concat(F.lit("0,"), line.substr(F.lit(2), F.length(line))),
    ).otherwise(line)


def fill_empty_fields(line: Column | str) -> Column:
    """Zero-fill the value side, then the key side."""
    return fill_empty_key(fill_empty_value(line))


def split_fields(line: Column | str) -> Column:
    """Split at every comma and tab, keeping all empty fields.

    Tabs are turned into commas first, so the split runs on one literal character.
    """
    return F.split(F.translate(_col(line), TAB, COMMA), COMMA, -1)


def leading_field(text: Column | str) -> Column:
    """Text before the first comma or tab (all of it without one)."""
    return F.substring_index(F.substring_index(_col(text), COMMA, 1), TAB, 1)


def after_first_separator(text: Column | str, first: Column | str) -> Column:
    """Text after the first comma or tab, given ``first`` (its leading field); NULL without one."""
    text, first = _col(text), _col(first)
    return F.when(
        F.length(first) < F.length(text), text.substr(F.length(first) + 2, F.length(text))
    )


def comma_field(text: Column | str, n: int) -> Column:
    """Field ``n`` (1 or 2) of text split at commas and tabs; NULL when absent.

    ``substring_index`` and ``substr`` work on Spark's UTF-8 strings directly,
    without building an array of all fields.
    """
    first = leading_field(text)
    if n == 1:
        return first
    if n == 2:
        return leading_field(after_first_separator(text, first))
    raise ValueError("only the first two fields are read")


def detect_delimiter(line: Column | str) -> Column:
    """``,`` if the line has a comma, else a tab if it has one, else NULL."""
    line = _col(line)
    return F.when(line.contains(COMMA), F.lit(COMMA)).when(line.contains(TAB), F.lit(TAB))


def first_field(line: Column | str) -> Column:
    """Text before the first comma or tab, or the whole line without one."""
    return leading_field(line)
