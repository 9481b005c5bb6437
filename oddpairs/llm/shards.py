"""Sharding through virtual slots: records hash to slots, and a versioned map gives slots to shards.

There are thousands of slots whatever the data's size, so the map and the bytes
per slot fit anywhere.  Rebalancing edits the map: it moves the fewest slots
that even out the shards, and all other records stay where they are.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddpairs.session import scratch_dir

SLOTS = 16_384


class SlotMap(NamedTuple):
    """Version ``version`` of the map: ``shards[slot]`` is the shard of ``slot``."""

    version: int
    shards: tuple[int, ...]


def first_map(n_shards: int, slots: int = SLOTS) -> SlotMap:
    return SlotMap(1, tuple(slot % n_shards for slot in range(slots)))


def rebalanced(old: SlotMap, sizes: dict[int, int], n_shards: int) -> SlotMap:
    """The next version: slots move from the fullest shard to the emptiest while that evens them out.

    ``sizes`` holds the bytes per slot.  Shards beyond the old ones start empty.
    """
    shards = list(old.shards)
    held: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    spare = []
    for slot, shard in enumerate(shards):
        (held[shard] if shard < n_shards else spare).append((sizes.get(slot, 0), slot))
    total = [sum(size for size, _ in own) for own in held]
    empty = [(t, s) for s, t in enumerate(total)]
    heapq.heapify(empty)

    def give(size: int, slot: int) -> None:
        least, to = heapq.heappop(empty)
        shards[slot], total[to] = to, least + size
        held[to].append((size, slot))
        heapq.heappush(empty, (total[to], to))

    for size, slot in sorted(spare, reverse=True):
        give(size, slot)
    for _ in range(len(shards)):
        high, low = max(range(n_shards), key=total.__getitem__), min(range(n_shards), key=total.__getitem__)
        gap = total[high] - total[low]
        # The slot nearest to half the gap evens these two out best; one of the whole gap or more wouldn't help.
        size, slot = min(((x, s) for x, s in held[high] if 0 < x < gap), key=lambda x: (abs(2 * x[0] - gap), x[1]), default=(0, -1))
        if slot < 0:
            break
        held[high].remove((size, slot))
        held[low].append((size, slot))
        total[high] -= size
        total[low] += size
        shards[slot] = low
    return SlotMap(old.version + 1, tuple(shards))


def save_map(spark: SparkSession, table: SlotMap, folder: str) -> None:
    """Adds a version of the map, one row per slot, to the Parquet table in ``folder``."""
    rows = spark.createDataFrame([(table.version, i, shard) for i, shard in enumerate(table.shards)], "version int, slot int, shard int")
    rows.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """The given or the newest version of the map in ``folder``."""
    rows = spark.read.parquet(folder)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    found = rows.filter(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, tuple(r["shard"] for r in found))


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Puts every row into one of ``n_shards`` shards of nearly equal bytes.

    Gives ``id_col, size`` (the text's UTF-8 bytes plus 1), ``text_crc32``,
    ``virtual_slot, map_version, shard`` and ``position``, which counts each
    shard's rows from 0 without gaps.  The map's versions go to ``folder``, by
    default a new one under the session's checkpoint folder; where ``folder``
    already holds a map, its newest version is the one that is edited.  Null
    texts have size 1 and the checksum of an empty text.  Exact copies of a whole
    row share a slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    slot = F.pmod(F.xxhash64(docs[id_col], F.when(docs[id_col].isNull(), text)), F.lit(SLOTS)).cast("int")
    narrow = scratch_dir(spark, "shard-rows")
    # The text is read once; its size, checksum and slot are all that is shuffled.
    docs.select(
        docs[id_col].alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot.alias("virtual_slot"),
    ).write.parquet(narrow)
    rows = spark.read.parquet(narrow)

    per_slot = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    if folder is None:
        folder = scratch_dir(spark, "slot-map")
        save_map(spark, first_map(n_shards), folder)
    table = rebalanced(load_map(spark, folder), {r["virtual_slot"]: r["size"] for r in per_slot}, n_shards)
    save_map(spark, table, folder)

    # Where each slot's rows begin in its shard.
    filled, begins = [0] * n_shards, []
    for r in sorted(per_slot, key=lambda r: r["virtual_slot"]):
        shard = table.shards[r["virtual_slot"]]
        begins.append((r["virtual_slot"], shard, filled[shard]))
        filled[shard] += r["n"]
    places = spark.createDataFrame(begins, "virtual_slot int, shard int, begin long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    numbered = rows.withColumn("nth", F.row_number().over(in_slot))
    # At most one row per slot, so it can go to every executor.
    out = numbered.join(F.broadcast(places), "virtual_slot").select(
        "id",
        "size",
        "text_crc32",
        "virtual_slot",
        F.lit(table.version).alias("map_version"),
        "shard",
        (F.col("begin") + F.col("nth") - 1).alias("position"),
    )
    return out.withColumnRenamed("id", id_col)
