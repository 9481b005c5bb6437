"""Answers that treat each stored file as a unit: copies, broken files, and who holds an odd value.

Every function takes line tables with ``object_id``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.operators import lines as L
from oddpairs.operators import parity as Q
from oddpairs.operators import parse as P
from oddpairs.operators.rows import keep_rows
from oddpairs.plans.jobs import lenient_pairs, materialize, smallest_odd_value
from oddpairs.sources.lines import LINE_ID, distinct_lines


def first_uploads(lines: DataFrame) -> DataFrame:
    """``object_id`` of one object per distinct file content, the smallest of those that hold it.

    Two objects hold the same file if their cleaned lines are equal at equal
    line numbers.  Files are compared by their number of lines and 128 bits of
    line hashes, so no text is shuffled.
    """
    clean = L.clean_lines(lines.select(*LINE_ID, "line"))
    hashes = (F.xxhash64("line_no", "line").alias("h1"), F.xxhash64(F.lit("second"), "line_no", "line").alias("h2"))
    files = distinct_lines(clean.select(*LINE_ID, *hashes)).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")
    )
    return files.groupBy("n", "h1", "h2").agg(F.min("object_id").alias("object_id")).select("object_id")


def odd_pairs_without_reuploads(lines: DataFrame) -> DataFrame:
    """Every odd-count pair, parsed leniently, where a file uploaded several times counts once."""
    return Q.odd_pairs(lenient_pairs(lines, objects=first_uploads(lines)))


def odd_value_sources(lines: DataFrame, store_objects: DataFrame) -> DataFrame:
    """For keys with several odd-count values: the objects that hold such a value an odd number of times.

    Returns ``key, value, object_id, object_key, n_lines``; ``object_key`` is
    NULL for an object missing from the listing.  A pair's total is odd exactly
    when an odd number of objects hold it an odd number of times, so the
    per-object counts answer both questions.  They are stored, so that lines are parsed once.
    """
    pairs = lenient_pairs(lines)
    pairs = keep_rows(pairs, F.col("key").isNotNull() & F.col("value").isNotNull())
    counts = pairs.groupBy("key", "value", "object_id").agg(F.count(F.lit(1)).alias("n_lines"))
    held = materialize(counts.where(F.col("n_lines") % 2 == 1))
    odd = Q.odd_pairs(held)
    several = odd.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    causes = held.join(odd.join(several, "key", "left_semi"), ["key", "value"], "left_semi")
    names = store_objects.select("object_id", "object_key").distinct()
    return causes.join(names, "object_id", "left").select("key", "value", "object_id", "object_key", "n_lines")


def strict_without_broken_files(lines: DataFrame, broken_path: str) -> DataFrame:
    """Smallest odd-count value per key, parsed strictly, over the files without a malformed data line.

    The other files are held back whole and listed at ``broken_path`` as
    Parquet: ``object_id`` and its number of malformed lines, ``n_malformed``.
    """
    classified = P.classify_strict(L.clean_lines(lines.select(*LINE_ID, "line")), keep_line=False)
    malformed = distinct_lines(keep_rows(classified, F.col("reason").isNotNull()).select(*LINE_ID))
    malformed.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_malformed")).write.parquet(broken_path)
    broken = lines.sparkSession.read.schema("object_id bigint, n_malformed bigint").parquet(broken_path)
    whole = classified.drop("reason").join(broken, "object_id", "left_anti")
    return smallest_odd_value(distinct_lines(whole))


def hold_back_effects(lines: DataFrame) -> DataFrame:
    """For each object, the keys whose number of odd-count values would become one, or stop being one, without it.

    Returns ``object_id, n_repaired, n_spoiled``.  Without an object, exactly those
    values change parity that it holds an odd number of times.  Its effect on
    a key thus follows from its own counts and the totals.  A key that only this
    object holds would be gone, not spoiled.  Pairs with a NULL are left out.
    """
    pairs = lenient_pairs(lines)
    pairs = keep_rows(pairs, F.col("key").isNotNull() & F.col("value").isNotNull())
    held = materialize(pairs.groupBy("key", "value", "object_id").agg(F.count(F.lit(1)).alias("n")))
    totals = held.groupBy("key", "value").agg(F.sum("n").alias("total"))
    by_key = totals.groupBy("key").agg(F.sum("total").alias("n_lines"), F.count_if(F.col("total") % 2 == 1).alias("n_odd"))
    change = F.when(F.col("n") % 2 == 0, 0).when(F.col("total") % 2 == 1, -1).otherwise(1)
    without = (
        held.join(totals.join(by_key, "key"), ["key", "value"])
        .groupBy("object_id", "key", "n_odd", "n_lines")
        .agg(F.sum("n").alias("own_lines"), F.sum(change).alias("change"))
    )
    before, after = F.col("n_odd") == 1, F.col("n_odd") + F.col("change") == 1
    effects = without.groupBy("object_id").agg(
        F.count_if(~before & after).alias("n_repaired"),
        F.count_if(before & ~after & (F.col("own_lines") < F.col("n_lines"))).alias("n_spoiled"),
    )
    return lines.select("object_id").distinct().join(effects, "object_id", "left").fillna(0, ["n_repaired", "n_spoiled"])
