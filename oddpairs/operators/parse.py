"""Parsing line tables into typed (key, value) pair tables.

``lenient``: headers dropped, empty fields read as 0, unreadable fields become
NULL, extra fields ignored.  The job never fails on bad input, and NULL is a
value like any other downstream.

``strict``: the line's own delimiter, trailing empty fields dropped, at most
two fields, each a signed 32-bit integer.  A malformed data line either fails
the job (:func:`parse_pairs_strict`) or is reported with its reason
(:func:`classify_strict`, :func:`rejected_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddpairs.functions import integers as I
from oddpairs.functions import strict as S
from oddpairs.functions import text as T
from oddpairs.operators.rows import keep_rows


def lenient_pair(line: Column | str = "line"):
    """(key, value) columns of a data line read leniently, as plain expressions.

    Suited to narrow uses; :func:`with_lenient_pair` computes the shared
    parts once per row for wide plans.
    """
    text = T.fill_empty_fields(line)
    return (
        I.lenient_int(T.comma_field(text, 1)).alias("key"),
        I.lenient_int(T.comma_field(text, 2)).alias("value"),
    )


def with_lenient_pair(df: DataFrame, line: str = "line", key: str = "key", value: str = "value") -> DataFrame:
    """Add the lenient ``key`` and ``value`` of ``line``.

    The zero-filled line and its two fields are their own projections, each
    used several times by the next; Catalyst keeps such projections apart
    instead of inlining a shared expression at every use.
    """
    staged = df.withColumn("_lx", T.fill_empty_fields(line))
    staged = staged.withColumn("_l1", T.leading_field("_lx"))
    staged = staged.withColumn("_l2", T.leading_field(T.after_first_separator("_lx", "_l1")))
    return (
        staged.withColumn(key, I.lenient_int("_l1"))
        .withColumn(value, I.lenient_int("_l2"))
        .drop("_lx", "_l1", "_l2")
    )


def with_strict_parse(
    df: DataFrame, line: str = "line", key: str = "key", value: str = "value", reason: str = "reason"
) -> DataFrame:
    """Add strict ``key``, ``value`` and ``reason`` of ``line`` (see :mod:`oddpairs.functions.strict`).

    Body, field count, fields, numbers and reason are successive projections,
    each computed once.
    """
    staged = df.withColumn("_sb", S.strict_body(line))
    staged = (
        staged.withColumn("_sn", S.field_count("_sb"))
        .withColumn("_s1", S.body_field1("_sb"))
    )
    staged = staged.withColumn("_s2", S.body_field2("_sb", "_s1"))
    staged = staged.withColumn("_sk", I.strict_int("_s1")).withColumn("_sv", I.strict_int("_s2"))
    staged = staged.withColumn(
        reason, S.strict_reason(F.col("_sb"), F.col("_sn"), F.col("_sk"), F.col("_sv"))
    )
    ok = F.col(reason).isNull()
    return (
        staged.withColumn(key, F.when(ok, F.col("_sk")))
        .withColumn(value, F.when(ok, F.col("_sv")))
        .drop("_sb", "_sn", "_s1", "_s2", "_sk", "_sv")
    )


def parse_pairs_lenient(
    df: DataFrame, line: str = "line", signed_keys: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Data lines to ``(*keep, key, value)``; headers are dropped.

    ``keep`` lists the columns carried along (by default every column but the
    line).  With ``signed_keys`` lines starting with a signed number are data.
    """
    keep = [c for c in df.columns if c != line] if keep is None else keep
    data = df.where(T.is_data_line(line, signed_keys))
    return with_lenient_pair(data, line).select(*keep, "key", "value")


def classify_strict(
    df: DataFrame, line: str = "line", header_filter: bool = True, keep_line: bool = True
) -> DataFrame:
    """Data lines with strict ``key``, ``value`` and ``reason`` (NULL when well formed).

    With ``header_filter`` off every line is parsed, headers included.
    """
    if header_filter:
        df = df.where(T.is_data_line(line))
    cols = [c for c in df.columns if keep_line or c != line]
    return with_strict_parse(df, line).select(*cols, "key", "value", "reason")


def parse_pairs_strict(df: DataFrame, line: str = "line", header_filter: bool = True) -> DataFrame:
    """Data lines to ``(*other columns, key, value)``; any malformed data line fails the job.

    The check decides which rows are kept, so no projection or count can
    prune it: the first action that reaches a malformed line raises an error
    naming the reason and the line.
    """
    classified = classify_strict(df, line, header_filter, keep_line=True)
    return keep_rows(classified, S.failure_check("reason", line)).drop("reason", line)


def rejected_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Data lines that strict parsing rejects, with ``reason``; the line is kept."""
    return keep_rows(classify_strict(df, line), F.col("reason").isNotNull()).drop("key", "value")
