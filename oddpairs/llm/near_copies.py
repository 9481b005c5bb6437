"""Joining documents whose sets of word shingles overlap, by adaptive multi-match prefixes.

Order all shingles by how many texts hold them, rarest first.  If two sets are
similar enough, then their first ``n - ceil(t * n) + l`` shingles share at least
``l``.  A longer prefix meets more texts but asks for more shared shingles, so
each text takes the ``l`` whose estimated cost is least.

Texts with equal sets form one class, and classes are joined instead of texts.
A shingle that only one class holds can't be shared: a class with a whole prefix
of such shingles needs no join at all.  Large groups of near copies are first
tied to leaders; only pairs that could still connect two groups are then joined.
Each set has a few hundred parity bits: where those of two sets differ, so do the
sets, and the join drops a pair that differs too much to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddpairs.llm import shingles
from oddpairs.llm.components import components, kept
from oddpairs.session import scratch_dir

SHARED_PERCENT = 75
MOST_SHARED = 4  # the largest number of shared shingles that a prefix is lengthened for
CHECK_COST = 8  # of comparing two sets, in rows of the join
TRIED = 8  # members of a large group, per shingle, that others are compared with before all of them
PER_BUCKET = 2_000_000  # shingles that a task holds at a time
DEALT = 1_500_000  # shingles that are sent to their buckets at a time
MARKS = 4  # 64-bit numbers that sketch a set, to tell most unlinked pairs apart without their shingles


def _sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Of each text the row in its batch, a hash of its set of shingles, and the set."""
    for batch in batches:
        for i, text in enumerate(batch.column(column)):
            found = shingles.shingles((text.as_py() or "").encode())
            # Sums of two different hashes of each shingle: the same for the same set.
            key = int(shingles.mixed(np.array([shingles.mixed(found).sum() + np.uint64(len(found))], np.uint64))[0].astype(np.int64))
            yield i, key, found


def fingerprints(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, class`` of ``id, text``; the class is equal for equal sets and null for empty ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(found), key if len(found) else None) for _, key, found in _sets([batch], 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())],
                names=["id", "n_shingles", "class"],
            )

    return docs.mapInArrow(read, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, class long")


def _pack(key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per value of ``key``, with the matching parts of ``columns`` as bytes."""
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    starts = np.flatnonzero(np.r_[True, sorted_key[1:] != sorted_key[:-1]]) if len(key) else np.zeros(0, int)
    stops = np.r_[starts[1:], len(key)]
    arrays = {"bucket": pa.array(sorted_key[starts].astype(np.int32), pa.int32())}
    for name, values in columns.items():
        values = values[order]
        arrays[name] = pa.array([values[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary())
    return pa.RecordBatch.from_pydict(arrays)


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _short(tokens: np.ndarray) -> np.ndarray:
    """The six of the eight bytes that hold each hash."""
    return tokens.astype("<u8").view("<u2").reshape(-1, 4)[:, :3]


def _unpacked_tokens(table: pa.Table) -> np.ndarray:
    short = _unpacked(table, "tokens", "<u2").reshape(-1, 3)
    tokens = np.zeros((len(short), 4), "<u2")
    tokens[:, :3] = short
    return tokens.view("<u8").ravel()


def _threshold(n: np.ndarray | int) -> np.ndarray | int:
    """The fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-SHARED_PERCENT * n // 100)


def _marks(tokens: np.ndarray) -> list[int]:
    """Bits that each say whether an odd number of ``tokens`` falls to them."""
    places = (shingles.mixed(tokens.astype(np.uint64)) % np.uint64(64 * MARKS)).astype(np.int64)
    odd = np.bincount(places, minlength=64 * MARKS) % 2 == 1
    return np.packbits(odd).view("<i8").tolist()


def shared_shingles(docs: DataFrame, n_buckets: int) -> DataFrame:
    """The classes that can have a partner: ``class, n, matches, prefix, shared, marks``.

    ``shared`` holds the shingles that other classes have too, rarest first,
    ``prefix`` those of them that lie in the prefix for ``matches`` shared ones, and
    ``marks`` their parity bits.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each shingle to its bucket with its class, some classes at a time and each once among them."""
        seen: dict[int, np.ndarray] = {}
        held = 0
        for _, key, found in _sets(batches, 0):
            if len(found) and key not in seen:
                seen[key] = found
                held += len(found)
            if held >= DEALT:
                yield parted(seen)
                seen, held = {}, 0
        if seen:
            yield parted(seen)

    def parted(seen: dict[int, np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in seen.values()], np.int32)
        tokens = np.concatenate(list(seen.values()))
        owner = np.repeat(np.arange(len(seen)), sizes)
        bucket = (tokens % np.uint64(n_buckets)).astype(np.int32)
        order = np.lexsort((owner, bucket))
        tokens, owner, bucket = tokens[order], owner[order], bucket[order]
        runs = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])])
        keys = np.array(list(seen), np.int64)[owner[runs]]
        by_run = {"classes": keys, "sizes": sizes[owner[runs]], "runs": np.diff(np.r_[runs, len(tokens)]).astype("<u4")}
        packed = _pack(bucket[runs], by_run)
        short = _pack(bucket, {"tokens": _short(tokens)})
        return pa.RecordBatch.from_arrays([*packed.columns, short.column(1)], names=["bucket", "classes", "sizes", "runs", "tokens"])

    def count(table: pa.Table) -> pa.Table:
        """Keeps the shingles of a bucket that several classes hold, and sends them back by class."""
        runs = _unpacked(table, "runs", "<u4")
        owner = np.repeat(_unpacked(table, "classes", "<i8"), runs)
        size = np.repeat(_unpacked(table, "sizes", "<i4"), runs)
        tokens = _unpacked_tokens(table)
        order = np.argsort(tokens)
        tokens = tokens[order]
        again = np.r_[False, tokens[1:] == tokens[:-1]]
        order, tokens = order[again | np.r_[again[1:], False]], tokens[again | np.r_[again[1:], False]]
        owner, size = owner[order], size[order]
        # Copies of one class from several batches count once.
        order = np.lexsort((owner, tokens))
        tokens, owner, size = tokens[order], owner[order], size[order]
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])][: len(tokens)]
        tokens, owner, size = tokens[new], owner[new], size[new]
        _, inverse, held = np.unique(tokens, return_inverse=True, return_counts=True)
        by = held[inverse]
        # Rows of one class lie together, so that its repeated columns compress well.
        order = np.argsort(owner, kind="stable")
        many = order[by[order] > 1]
        columns = {"classes": owner[many], "sizes": size[many], "held": by[many].astype("<u4"), "tokens": _short(tokens[many])}
        return pa.Table.from_batches([_pack((owner[many] % n_buckets).astype(np.int32), columns)])

    def choose(table: pa.Table) -> pa.Table:
        """Puts each class's shared shingles in order and picks its prefix."""
        owner, size = _unpacked(table, "classes", "<i8"), _unpacked(table, "sizes", "<i4")
        held, tokens = _unpacked(table, "held", "<u4").astype(np.int64), _unpacked_tokens(table).astype(np.int64)
        order = np.lexsort((tokens, held, owner))
        owner, size, held, tokens = owner[order], size[order], held[order], tokens[order]
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
        rows = []
        for a, b in zip(starts.tolist(), np.r_[starts[1:], len(owner)].tolist()):
            n = int(size[a])
            reach = n - _threshold(n) - (n - (b - a))  # of the prefix for no match, without unshared shingles
            if reach + 1 <= 0:
                continue
            met = np.cumsum(held[a:b] - 1)
            costs = [met[min(reach + k, b - a) - 1] * (1 + CHECK_COST / k) if reach + k <= b - a else np.inf for k in range(1, MOST_SHARED + 1)]
            k = int(np.argmin(costs)) + 1
            rows.append((int(owner[a]), n, k, tokens[a : a + reach + k], tokens[a:b], _marks(tokens[a:b])))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3]
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["class", "n", "matches", "prefix", "shared", "marks"])

    dealt = docs.select("text").mapInArrow(deal, "bucket int, classes binary, sizes binary, runs binary, tokens binary")
    counted = dealt.groupBy("bucket").applyInArrow(count, "bucket int, classes binary, sizes binary, held binary, tokens binary")
    return counted.groupBy("bucket").applyInArrow(choose, "class long, n long, matches int, prefix array<long>, shared array<long>, marks array<long>")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes that are similar enough, by their whole sets."""
    side = sets.select("class", "n", "shared")
    a, b = (side.select(*(F.col(c).alias(f"{c}_{x}") for c in side.columns)) for x in "ab")
    both = pairs.join(a, pairs["a"] == a["class_a"]).join(b, F.col("b") == b["class_b"])
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.filter(100 * common >= SHARED_PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _could_link() -> Column:
    """Whether classes ``a`` and ``b`` may be linked, by their sizes, shared shingles and marks; true for all that are."""
    total = F.col("n_a") + F.col("n_b")
    enough = (100 + SHARED_PERCENT) * F.least("m_a", "m_b") >= SHARED_PERCENT * total
    differ = sum((F.bit_count(F.col("marks_a")[i].bitwiseXOR(F.col("marks_b")[i])) for i in range(MARKS)), total - F.col("m_a") - F.col("m_b"))
    return enough & ((100 + SHARED_PERCENT) * differ <= (100 - SHARED_PERCENT) * total)


def _with_first(rows: DataFrame, firsts: DataFrame, traits: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of the ``first`` class of each shingle and the others there that it may be linked to."""
    pairs = rows.join(firsts, "token").select(F.col("first.class").alias("class_a"), F.col("class").alias("class_b")).filter("class_a <> class_b").distinct()
    for side in "ab":
        pairs = pairs.join(traits.select(*(F.col(c).alias(f"{c}_{side}") for c in ("class", "n", "m", "marks"))), f"class_{side}")
    return pairs.filter(_could_link()).select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))


def _between_groups(rows: DataFrame, group: DataFrame, traits: DataFrame) -> DataFrame:
    """The rows of shingles that more than one group holds, with their group and the largest one there."""
    named = rows.join(group.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    groups = named.groupBy("token", "component").agg(F.count("*").alias("held")).groupBy("token")
    mixed = groups.agg(F.max_by("component", F.struct("held", "component")).alias("largest"), F.count("*").alias("groups")).filter("groups > 1")
    return kept(named.join(mixed, "token").select("token", "class", "component", "largest").join(traits, "class"))


def link_classes(sets: DataFrame) -> DataFrame:
    """The component of every class that is linked to another: ``node, component``."""
    # A class has many shingles: what it is like joins them only when it is asked for.
    traits = sets.select("class", "n", F.size("shared").alias("m"), "marks", "matches")
    rows = sets.select("class", (F.col("n") - F.size("shared")).alias("own"), F.explode("prefix").alias("token"))

    # The class with the fewest shingles of its own leads those that it meets.
    leaders = rows.groupBy("token").agg(F.min(F.struct("own", "class")).alias("first"), F.count("*").alias("held"))
    ties = kept(_linked(_with_first(rows, leaders.filter("held > 1"), traits), sets))

    # What the leaders missed often has a partner among others of the group that it meets: try some of those first.
    open_rows = _between_groups(rows, components(ties), traits)
    apart = F.col("component") != F.col("largest")
    order = F.xxhash64("class", "token")
    inside = open_rows.filter(~apart).groupBy("token", F.pmod(order, F.lit(TRIED)).alias("bin"))
    tried = inside.agg(F.min(F.struct(order.alias("order"), "class")).alias("first"))
    ties = kept(ties.union(_linked(_with_first(open_rows.filter(apart), tried, traits), sets)))

    # A pair within a group adds nothing.  At each shingle, all but the largest group look for partners in others.
    open_rows = _between_groups(rows, components(ties), traits)
    x, y = (open_rows.select("token", *(F.col(c).alias(f"{c}_{s}") for c in open_rows.columns if c != "token")) for s in "ab")
    once = (F.col("component_b") == F.col("largest_b")) | (F.col("class_a") < F.col("class_b"))
    met = x.filter("component_a <> largest_a").join(y, "token").filter((F.col("component_a") != F.col("component_b")) & once & _could_link())
    pairs = met.groupBy(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).agg(
        F.count("*").alias("common"), F.first(F.least("matches_a", "matches_b")).alias("needed")
    )
    more = _linked(pairs.filter("common >= needed").select("a", "b"), sets)
    return components(ties.union(more))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that are linked, directly or through others: ``id_col, n_shingles, component_id``.

    Two documents are linked if the union of their sets of five-word shingles is
    shared to 75 % or more.  ``component_id`` is the smallest id of the group, the
    document's own included; ids must have an order.  Null and empty texts have no
    shingles and are linked with nothing.  Every row gives one row; other columns
    are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    narrow = scratch_dir(spark, "shingle-classes")
    fingerprints(rows).write.parquet(narrow)
    known = spark.read.parquet(narrow)
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    stored = scratch_dir(spark, "shared-shingles")
    shared_shingles(rows, max(64, total // PER_BUCKET)).write.parquet(stored)
    group = link_classes(spark.read.parquet(stored))

    named = known.join(group.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = named.filter("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    out = named.join(first, "component", "left").select("id", "n_shingles", F.coalesce("first", "id").alias("component_id"))
    return out.withColumnRenamed("id", id_col)


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each group of near copies.

    The row with the smallest id stays; a row without an id counts as smallest.
    Of rows that repeat both id and text one stays.  Null and empty texts stay.
    """
    key = F.xxhash64(docs[id_col], docs[text_col])
    rows = docs.select(F.struct(docs[id_col].alias("id"), key.alias("key")).alias("id"), docs[text_col].alias("text"))
    stored = scratch_dir(docs.sparkSession, "surplus-copies")
    groups = group_near_copies(rows, "id", "text")
    counts = groups.groupBy("id.key").agg(F.bool_or(F.expr("id = component_id")).alias("stays"), F.count("*").alias("count"))
    counts.filter("not stays or count > 1").select("key", "stays").write.parquet(stored)
    # Few rows are surplus, so their keys can often be sent to the texts instead of the texts to the keys.
    surplus = docs.sparkSession.read.parquet(stored)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    left = keyed.join(surplus, "key", "left_anti")
    repeated = surplus.filter("stays")
    if not repeated.isEmpty():
        left = left.union(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return left.select("row.*")
