"""Strict parsing that quarantines malformed lines instead of failing.

One pass classifies every data line, and one write stores the outcome as a
Parquet dataset partitioned by ``outcome``: ``outcome=ok`` holds the typed
pair table ``(object_id, line_no, key, value)`` and ``outcome=rejected`` the
quarantine ``(object_id, line_no, line, reason)``.  Every data line lands in
exactly one partition, and the write commits atomically as one job.  The line
text travels through the de-duplicating shuffle only for rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddpairs.operators import lines as L
from oddpairs.operators import parse as P
from oddpairs.plans.jobs import smallest_odd_value
from oddpairs.sources.lines import LINE_ID, distinct_lines

OK = "ok"
REJECTED = "rejected"


def classify_data_lines(lines: DataFrame) -> DataFrame:
    """Distinct data lines with ``key``, ``value``, ``reason``; ``line`` kept only when rejected."""
    classified = P.classify_strict(L.clean_lines(lines.select(*LINE_ID, "line")))
    bad = F.col("reason").isNotNull()
    return distinct_lines(
        classified.select(
            *LINE_ID,
            "key",
            "value",
            F.when(bad, F.col("line")).alias("line"),
            "reason",
            F.when(bad, F.lit(REJECTED)).otherwise(F.lit(OK)).alias("outcome"),
        )
    )


# Given when reading back: without any data line there are no files to infer it from.
STORED_SCHEMA = "object_id bigint, line_no int, key int, value int, line string, reason string, outcome string"


def write_quarantined(lines: DataFrame, path: str) -> None:
    """Classify and write both tables under ``path`` in one job."""
    classify_data_lines(lines).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_typed_pairs(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(STORED_SCHEMA).parquet(path)
        .where(F.col("outcome") == OK)
        .select(*LINE_ID, "key", "value")
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(STORED_SCHEMA).parquet(path)
        .where(F.col("outcome") == REJECTED)
        .select(*LINE_ID, "line", "reason")
    )


def quarantine_parse(lines: DataFrame, path: str) -> DataFrame:
    """Write the typed pair table and the quarantine; return the typed pairs."""
    write_quarantined(lines, path)
    return read_typed_pairs(lines.sparkSession, path)


def odd_occurrences_quarantined(lines: DataFrame, path: str) -> DataFrame:
    """Smallest odd-count value per key over well-formed lines; malformed ones go to quarantine."""
    return smallest_odd_value(quarantine_parse(lines, path))
