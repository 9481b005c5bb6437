"""Reports on stored objects and their lines: profiles, rejects, duplicates, arrivals.

Per-object reports first reduce each line to a few flags (a narrow
projection), remove re-delivered copies on (object_id, line_no), and then
aggregate per object.  The per-object aggregate is partial: even an object
that holds a large share of all lines sends one row per task to the shuffle.
Joins with the listing happen after that reduction, on per-object rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddpairs.functions import strict as S
from oddpairs.functions import text as T
from oddpairs.operators.parse import with_lenient_pair, with_strict_parse
from oddpairs.operators.rows import keep_rows
from oddpairs.sources.lines import LINE_ID, distinct_lines
from oddpairs.sources.listing import is_hidden


def _flag(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def distinct_objects(store_objects: DataFrame, *columns: Column | str) -> DataFrame:
    """One listing row per object with the given columns (all without any).

    Listed copies are exact, so ``distinct`` on any projection keeps one row
    per object; projecting first keeps the scan and the shuffle narrow.
    Joining per-object attributes to lines needs this: an object listed twice
    would otherwise count its lines twice.
    """
    return (store_objects.select(*columns) if columns else store_objects).distinct()


def object_line_counts(lines: DataFrame) -> DataFrame:
    """``(object_id, n_lines)``: distinct line numbers per object."""
    return distinct_lines(lines.select(*LINE_ID)).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def object_line_profile(lines: DataFrame) -> DataFrame:
    """Per object: lines, blanks, headers, comma and tab lines, CR endings, BOM, longest line."""
    raw = F.col("line")
    clean = T.clean_line(raw)
    flags = lines.select(
        *LINE_ID,
        raw.endswith("\r").alias("crlf"),
        ((F.col("line_no") == 1) & raw.startswith(T.BOM)).alias("bom"),
        (clean == "").alias("blank"),
        ((clean != "") & ~T.is_data_line(clean)).alias("header"),
        clean.contains(",").alias("comma"),
        (~clean.contains(",") & clean.contains("\t")).alias("tab"),
        F.length(clean).alias("chars"),
    )
    return (
        distinct_lines(flags)
        .groupBy("object_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            _flag(F.col("blank")).alias("n_blank"),
            _flag(F.col("header")).alias("n_header"),
            _flag(F.col("comma")).alias("n_comma"),
            _flag(F.col("tab")).alias("n_tab"),
            F.bool_or("crlf").alias("has_crlf"),
            F.bool_or("bom").alias("has_bom"),
            F.max("chars").cast("int").alias("max_chars"),
        )
    )


def mid_file_headers(clean_lines: DataFrame) -> DataFrame:
    """Non-empty header-like lines after line 1 (numeric headers cannot be recognised)."""
    line = F.col("line")
    return clean_lines.where(
        (F.col("line_no") > 1) & (line != "") & ~T.is_data_line(line)
    ).select(*LINE_ID, "line")


OUTCOMES = ("header", "ok") + S.REASONS


def line_outcomes(lines: DataFrame) -> DataFrame:
    """``(object_id, line_no, outcome)``: header, ok, or the strict rejection reason."""
    clean = lines.select(*LINE_ID, T.clean_line("line").alias("line"))
    parsed = with_strict_parse(clean)
    outcome = F.when(~T.is_data_line("line"), F.lit("header")).otherwise(
        F.coalesce(F.col("reason"), F.lit("ok"))
    )
    return distinct_lines(parsed.select(*LINE_ID, outcome.alias("outcome")))


def reject_summary_by_object(lines: DataFrame) -> DataFrame:
    """Per object: lines by outcome (header, parsed, each rejection reason)."""
    o = F.col("outcome")
    return line_outcomes(lines).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _flag(o == "header").alias("n_headers"),
        _flag(o == "ok").alias("n_ok"),
        _flag(o == S.NO_DELIMITER).alias("n_no_delimiter"),
        _flag(o == S.TOO_MANY_FIELDS).alias("n_too_many_fields"),
        _flag(o == S.BAD_INTEGER).alias("n_bad_integer"),
    )


def extension_of(key: Column | str = "object_key") -> Column:
    """``csv`` or ``tsv`` from a key ending in .csv or .tsv (any case, optional .gz), else empty."""
    key = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(F.lower(key), "\\.(csv|tsv)(\\.gz)?\\z", 1)


def extension_mismatch(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Objects whose .csv/.tsv name disagrees with the delimiter most of their data lines use."""
    clean = T.clean_line("line")
    flags = lines.where(T.is_data_line(clean)).select(
        *LINE_ID,
        clean.contains(",").alias("comma"),
        (~clean.contains(",") & clean.contains("\t")).alias("tab"),
    )
    counts = distinct_lines(flags).groupBy("object_id").agg(
        _flag(F.col("comma")).alias("n_comma"), _flag(F.col("tab")).alias("n_tab")
    )
    named = distinct_objects(
        store_objects, "object_id", "object_key", extension_of().alias("extension")
    ).where(F.col("extension") != "")
    mismatch = ((F.col("extension") == "csv") & (F.col("n_tab") > F.col("n_comma"))) | (
        (F.col("extension") == "tsv") & (F.col("n_comma") > F.col("n_tab"))
    )
    return named.join(counts, "object_id").where(mismatch).select(
        "object_id", "object_key", "extension", "n_comma", "n_tab"
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """(object_id, line_no) delivered more than once, with copies and whether texts agree.

    One pass: the texts of an id agree if two 64-bit hashes of them do, so
    only numbers are shuffled.
    """
    hashed = lines.select(*LINE_ID, F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("second"), "line").alias("h2"))
    same = (F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))
    copies = hashed.groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("copies"), same.alias("same_text"))
    return copies.where(F.col("copies") > 1)


def listing_duplicates(store_objects: DataFrame) -> DataFrame:
    """Objects listed more than once, and whether all their listed rows are equal."""
    row = F.struct(*[F.col(c) for c in store_objects.columns])
    return (
        store_objects.groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("n_listed"), F.count_distinct(row).alias("_variants"))
        .where(F.col("n_listed") > 1)
        .select("object_id", "n_listed", (F.col("_variants") == 1).alias("consistent"))
    )


def line_object_ids(lines: DataFrame) -> DataFrame:
    """Distinct object ids present in a line table (partial aggregation keeps it narrow)."""
    return lines.select("object_id").distinct()


def empty_objects(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed objects with no line at all."""
    return distinct_objects(store_objects, "object_id", "bucket", "object_key", "size_bytes").join(
        line_object_ids(lines), "object_id", "left_anti"
    )


def skipped_hidden_objects(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Objects whose base name starts with ``_`` or ``.``, with their line counts (0 if none)."""
    hidden = distinct_objects(
        store_objects.where(is_hidden()), "object_id", "bucket", "object_key"
    )
    counts = object_line_counts(lines.join(hidden.select("object_id"), "object_id", "left_semi"))
    return hidden.join(counts, "object_id", "left").select(
        "object_id", "bucket", "object_key", F.coalesce("n_lines", F.lit(0)).alias("n_lines")
    )


def unlisted_line_objects(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Object ids with lines that the listing lacks, with their line counts."""
    listed = store_objects.select("object_id").distinct()
    return object_line_counts(lines).join(listed, "object_id", "left_anti")


def late_arrivals(store_objects: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Objects that became visible more than ``lag_seconds`` after they were written.

    Lags are computed on the stored wall-clock times (no time zone applies);
    the times are returned as TIMESTAMP, the same wall-clock in a UTC session.
    """
    lag_us = F.timestamp_diff("MICROSECOND", F.col("last_modified"), F.col("arrived_at"))
    return (
        distinct_objects(store_objects, "object_id", "object_key", "last_modified", "arrived_at")
        .where(lag_us > F.lit(lag_seconds * 1_000_000))
        .select(
            "object_id",
            "object_key",
            F.col("last_modified").cast("timestamp").alias("last_modified"),
            F.col("arrived_at").cast("timestamp").alias("arrived_at"),
            F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        )
    )


def arrival_volume_hourly(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Objects and lines that became visible in each hour of arrival."""
    t = F.col("arrived_at")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    objects = distinct_objects(store_objects, "object_id", hour.alias("hour"))
    return (
        objects.join(object_line_counts(lines), "object_id", "left")
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        )
        .select(F.col("hour").cast("timestamp").alias("hour"), "n_objects", "n_lines")
    )


def null_pair_report(pairs: DataFrame, batch: str = "load_batch") -> DataFrame:
    """Per load batch: rows, and rows whose key, value or both the loader could not parse."""
    k, v = F.col("key").isNull(), F.col("value").isNull()
    return pairs.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _flag(k).alias("n_null_key"),
        _flag(v).alias("n_null_value"),
        _flag(k & v).alias("n_null_both"),
    )


def parse_mode_differences(clean_lines: DataFrame) -> DataFrame:
    """Data lines where the lenient and the strict pair differ (NULL equal only to NULL)."""
    data = clean_lines.where(T.is_data_line("line")).select(*LINE_ID, "line")
    data = with_lenient_pair(data, "line", "lenient_key", "lenient_value")
    data = with_strict_parse(data, "line", "strict_key", "strict_value", "reason").select(
        *LINE_ID, "line", "lenient_key", "lenient_value", "strict_key", "strict_value", "reason"
    )
    same = F.col("lenient_key").eqNullSafe(F.col("strict_key")) & F.col("lenient_value").eqNullSafe(
        F.col("strict_value")
    )
    return keep_rows(data, ~same)
