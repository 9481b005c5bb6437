"""Parity over subsets and over time: per folder, as of a cutoff, by day, by load batch.

Parity adds modulo 2, so a pair's state only changes in a period where its
count is odd.  The time-ordered jobs therefore keep only (period, pair) rows
with an odd count and number them per pair: the k-th such row turns the pair
odd when k is odd and even when k is even.  The per-pair windows hold at most
one row per period, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddpairs.operators import parity as Q
from oddpairs.operators.reports import distinct_objects
from oddpairs.operators.rows import keep_rows
from oddpairs.operators.running import running_totals
from oddpairs.plans.jobs import lenient_pairs, materialize
from oddpairs.sources.listing import folder_of, is_hidden


def odd_pairs_per_folder(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Odd-count pairs of each (bucket, folder), each folder counted on its own.

    Hidden objects are left out, as a prefix scan would skip them.  The parsed
    rows, not the texts, are joined to the folders; Spark broadcasts the
    object-to-folder map while it is small and otherwise uses a skew-aware
    sort-merge join.
    """
    folders = distinct_objects(
        store_objects.where(~is_hidden()), "object_id", "bucket", folder_of().alias("folder")
    )
    return (
        lenient_pairs(lines)
        .join(folders, "object_id")
        .groupBy("bucket", "folder", "key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") % 2) == 1)
        .drop("n")
    )


def odd_pairs_as_of(store_objects: DataFrame, lines: DataFrame, cutoff) -> DataFrame:
    """Odd-count pairs over the objects that had arrived at or before ``cutoff``."""
    arrived = store_objects.where(F.col("arrived_at") <= F.lit(cutoff)).select("object_id")
    return Q.odd_pairs(lenient_pairs(lines, objects=arrived))


def parity_changelog(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per arrival day, the pairs whose count that day is odd, and whether they are now odd."""
    days = distinct_objects(store_objects, "object_id", F.to_date("arrived_at").alias("arrival_day"))
    daily = (
        lenient_pairs(lines)
        .join(days, "object_id")
        .groupBy("arrival_day", "key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") % 2) == 1)
    )
    flips = Window.partitionBy("key", "value").orderBy("arrival_day")
    return daily.select(
        "arrival_day", "key", "value", ((F.row_number().over(flips) % 2) == 1).alias("now_odd")
    )


def kv_batch_replay(pairs: DataFrame, batch: str = "load_batch") -> DataFrame:
    """After each load batch (ascending): rows so far and pairs with an odd count so far."""
    counts = pairs.groupBy("key", "value", batch).agg(F.count(F.lit(1)).alias("n"))
    odd = F.col("n") % 2
    so_far = F.sum(odd).over(Window.partitionBy("key", "value").orderBy(batch))
    change = F.when(odd == 0, F.lit(0)).when(so_far % 2 == 1, F.lit(1)).otherwise(F.lit(-1))
    changes = counts.select(batch, "n", change.alias("d"))
    # One row per batch, kept so that the two passes of the running totals don't count again.
    per_batch = materialize(changes.groupBy(batch).agg(F.sum("n").alias("r"), F.sum("d").alias("d")))
    return running_totals(per_batch, batch, ["r", "d"], bounds_from=per_batch.select(batch)).select(
        batch,
        F.col("running_r").alias("n_rows"),
        F.col("running_d").alias("n_odd_pairs"),
    )


def odd_value_history(store_objects: DataFrame, lines: DataFrame) -> DataFrame:
    """The answer of every key over time: ``key, value, valid_from, valid_to``.

    The answer on a day is the smallest value whose count over all lines arrived
    through that day is odd.  ``valid_to`` is the first day on which it no longer held, NULL for
    the present answer; days without an answer have no row.  A key's answer can
    only change on days when the parity of one of its values does, so only those
    days are looked at, each against the spans in which the key's values were odd.
    """
    changes = parity_changelog(store_objects, lines)
    changes = materialize(keep_rows(changes, F.col("key").isNotNull() & F.col("value").isNotNull()))
    ends = F.lead("arrival_day").over(Window.partitionBy("key", "value").orderBy("arrival_day"))
    spans = changes.withColumn("until", ends).where("now_odd").select("key", "value", F.col("arrival_day").alias("since"), "until")
    days = changes.select("key", "arrival_day").distinct()
    odd_then = F.when((F.col("since") <= F.col("arrival_day")) & (F.col("until").isNull() | (F.col("arrival_day") < F.col("until"))), F.col("value"))
    answers = days.join(spans, "key").groupBy("key", "arrival_day").agg(F.min(odd_then).alias("value"))
    by_day = Window.partitionBy("key").orderBy("arrival_day")
    new = answers.withColumn("same", F.col("value").eqNullSafe(F.lag("value").over(by_day))).where("not same")
    periods = new.withColumn("valid_to", F.lead("arrival_day").over(by_day)).where("value is not null")
    return periods.select("key", "value", F.col("arrival_day").alias("valid_from"), "valid_to")
