"""Keeping a published odd-value table up to date with newly arrived lines.

Parity adds modulo 2: the new state is the symmetric difference of the
published pairs S and the odd pairs D of the new lines.  Both are sets, so
that is again a parity count over their union, and NULL groups like any other
value without special join conditions.

The published table lives in a folder of versions::

    <root>/v=<n>/pairs          the state after version n
    <root>/v=<n>/merged_lines   ids of the lines merged by version n
    <root>/commits              one row per committed version

A version is visible only once its row is in ``commits``; that row is the
last thing written, by its own job, so a reader never sees a half-written
version.  Lines already recorded in a committed ``merged_lines`` are not
merged again, so a rerun without new lines leaves the table unchanged.
One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddpairs.operators import parity as Q
from oddpairs.functions import text as T
from oddpairs.operators.parse import with_lenient_pair
from oddpairs.sources.lines import LINE_ID, distinct_lines


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:010d}"


def committed_versions(spark: SparkSession, root: str) -> list:
    """Committed versions, oldest first (one small row each)."""
    try:
        commits = spark.read.parquet(_commits_path(root))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []
    return commits.orderBy("version").collect()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("key", "value").distinct()


def published_changes(published: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Per odd pair of the new data: 'delete' if already published (it turns even), else 'insert'."""
    tagged = distinct_pairs(published).select("key", "value", F.lit(1).alias("s"), F.lit(0).alias("d"))
    fresh = Q.odd_pairs(new_pairs).select("key", "value", F.lit(0).alias("s"), F.lit(1).alias("d"))
    both = tagged.unionByName(fresh).groupBy("key", "value").agg(
        F.max("s").alias("in_s"), F.max("d").alias("in_d")
    )
    return both.where(F.col("in_d") == 1).select(
        "key",
        "value",
        F.when(F.col("in_s") == 1, F.lit("delete")).otherwise(F.lit("insert")).alias("action"),
    )


def lines_of_changed_objects(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """The lines of those objects that have a line whose id isn't in ``merged``.

    Only ids are read to find them, so the texts of all other objects stay unread or unparsed.
    """
    new = distinct_lines(lines.select(*LINE_ID)).join(merged, LINE_ID, "left_anti")
    return lines.join(new.select("object_id").distinct(), "object_id", "left_semi")


def merge_published(published: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge the not yet merged lines into the published table under ``root``; return the state.

    The first merge starts from ``published``; later ones from the last
    committed version.  New lines are parsed once into a narrow ledger
    (ids, a data-line flag, the lenient pair), written, and the odd pairs are
    computed from that copy.  A later merge first finds the objects with new lines
    by their ids and parses only these.
    """
    spark = lines.sparkSession
    versions = committed_versions(spark, root)
    if versions:
        state = spark.read.parquet(versions[-1]["pairs_path"])
        ledger = spark.read.parquet(*[v["lines_path"] for v in versions]).select(*LINE_ID)
        lines = lines_of_changed_objects(lines, ledger)
    else:
        state = distinct_pairs(published)
        ledger = None

    clean = lines.select(*LINE_ID, T.clean_line("line").alias("line"))
    flagged = with_lenient_pair(clean.withColumn("is_data", T.is_data_line("line")))
    parsed = distinct_lines(
        flagged.select(
            *LINE_ID,
            "is_data",
            F.when(F.col("is_data"), F.col("key")).alias("key"),
            F.when(F.col("is_data"), F.col("value")).alias("value"),
        )
    )
    new = parsed if ledger is None else parsed.join(ledger, LINE_ID, "left_anti")

    version = (versions[-1]["version"] + 1) if versions else 1
    target = _version_path(root, version)
    new.write.mode("overwrite").parquet(f"{target}/merged_lines")
    written = spark.read.parquet(f"{target}/merged_lines")
    if written.isEmpty():
        # Nothing new: no version is committed, so the table is unchanged (the
        # uncommitted folder is invisible to readers and reused by the next run).
        return state
    merged = written.where("is_data")
    new_state = Q.odd_pairs(state.unionByName(Q.odd_pairs(merged.select("key", "value"))))
    new_state.write.mode("overwrite").parquet(f"{target}/pairs")
    commit = spark.createDataFrame(
        [(version, f"{target}/pairs", f"{target}/merged_lines", datetime.now(timezone.utc).replace(tzinfo=None))],
        "version bigint, pairs_path string, lines_path string, committed_at timestamp_ntz",
    )
    commit.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return spark.read.parquet(f"{target}/pairs")
