"""Statistics for sizing and inspecting the data: top keys, sketches, quantiles, samples.

These answer "how skewed is it" and "how big is it" before a full parity run,
so they avoid full shuffles where an estimate with a stated bound will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddpairs.operators.rows import keep_rows
from oddpairs.sources.lines import LINE_ID, distinct_lines

# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01


def top_keys(pairs: DataFrame, n: int = 20, key: str = "key") -> DataFrame:
    """``(rank, key, n_lines)`` for the ``n`` keys with most rows, ties by smaller key.

    Counting is a partial aggregate; ordering uses Spark's top-k operator
    (each task keeps ``n`` rows), so the ranking window sees ``n`` rows only.
    """
    counts = keep_rows(pairs, F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    top = counts.orderBy(F.col("n_lines").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("n_lines").desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "n_lines")


def approx_distinct_keys(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL keys and of distinct non-NULL pairs."""
    both = F.when(F.col(key).isNotNull() & F.col(value).isNotNull(), F.struct(key, value))
    return pairs.agg(
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("n_keys"),
        F.approx_count_distinct(both, DISTINCT_RSD).cast("double").alias("n_pairs"),
    )


def approx_heavy_keys(pairs: DataFrame, threshold: float = 0.01, key: str = "key") -> DataFrame:
    """Keys holding at least ``threshold`` of the non-NULL-key rows, with their shares.

    One count per key, combined before the shuffle, finds every such key and its
    exact share, whatever the table's size.
    """
    rows = pairs.where(F.col(key).isNotNull())
    total = float(max(1, rows.count()))
    shares = rows.groupBy(key).agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    return shares.where(F.col("share") >= threshold)


def object_size_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of lines per object, with exact maximum and object count.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most 1/10,000 of the object count.
    """
    sizes = distinct_lines(lines.select(*LINE_ID)).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_objects"),
        q.alias("q"),
        F.max("n").alias("max"),
    ).select(
        "n_objects",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Bernoulli sample of distinct lines, repeatable for a seed.

    Each line's fate is a hash of its id and the seed mapped to [0, 1), so
    the same line is kept or dropped whatever the partitioning or row order,
    and re-delivered copies share it: the sample is drawn before removing
    copies, which then costs a shuffle of the sample only.
    """
    h = F.xxhash64(*[F.col(c) for c in LINE_ID], F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return distinct_lines(lines.where(u < F.lit(fraction)).select(*LINE_ID, "line"))
