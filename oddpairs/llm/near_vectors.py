"""Finding nearly equal embeddings by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate each vector; its hash names the
axis, with its sign, that the rotated vector is closest to.  Two rotations make
a table's bucket, several tables are used, and each vector also goes to the
buckets of its second-best axes.  Vectors that meet in a bucket are compared
exactly.  A pair counts in the first bucket where it meets, so no list of pairs
is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.llm.components import components
from oddpairs.session import scratch_dir

TABLES = 6
PROBES = 3
BLOCK = 1024  # vectors compared at a time; larger buckets are joined block by block
LEAST_COSINE = 0.95


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x``, their length a power of two, after three rounds of random signs and a Hadamard transform."""
    signs = np.random.default_rng(seed)
    for _ in range(3):
        x = x * signs.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """The ``TABLES * PROBES`` buckets of each row: best axes of both rotations, then one second-best."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x
    out = []
    for table in range(TABLES):
        best = []
        for k in range(2):
            y = rotated(padded, 2 * table + k)
            axes = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            best.append(2 * axes + (np.take_along_axis(y, axes, 1) < 0))
        (a, b), (c, d) = best[0].T, best[1].T
        out += [(table * 2 * width + i) * 2 * width + j for i, j in ((a, c), (a, d), (b, c))]
    return np.stack(out, axis=1).astype(np.int64)


class Block:
    """Vectors of one bucket: ids, weights, unit vectors and all their buckets."""

    kinds = {"ids": "<i8", "weights": "<i8", "vectors": "<f8", "codes": "<i8"}

    def __init__(self, **parts: np.ndarray):
        self.ids, self.weights = parts["ids"], parts["weights"]
        self.vectors = parts["vectors"].reshape(len(self.ids), -1)
        self.codes = parts["codes"].reshape(len(self.ids), -1)

    def packed(self) -> list[bytes]:
        return [np.ascontiguousarray(getattr(self, name), kind).tobytes() for name, kind in self.kinds.items()]


def compare(x: Block, y: Block, bucket: int, least: float) -> Iterator[tuple[int, int, int]]:
    """For the vectors of ``x`` and ``y`` linked across them: ``(id, links first met in this bucket, a linked id)``.

    The linked ids connect what the links connect.
    """
    i, j = np.nonzero(x.vectors @ y.vectors.T >= least)
    if x is y:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return
    mine, theirs = x.codes[i], y.codes[j]
    first = np.full(len(i), np.iinfo(np.int64).max)
    for p in range(mine.shape[1]):
        same = (mine[:, p, None] == theirs).any(axis=1)
        first = np.where(same, np.minimum(first, mine[:, p]), first)
    new = first == bucket
    i, j = i[new], j[new]
    if not len(i):
        return
    links_x = np.bincount(i, y.weights[j], len(x.ids)).astype(np.int64)
    links_y = np.bincount(j, x.weights[i], len(y.ids)).astype(np.int64)
    # A spanning forest of the new links: at most one row for each vector.
    ids = np.r_[x.ids, y.ids]
    root = np.arange(len(ids))
    a, b = i, (j if x is y else j + len(x.ids))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for node in (a, b):
            np.minimum.at(root, root[node], low)
            np.minimum.at(root, node, low)
        root = root[root]
        if (root == before).all():
            break
    sides = ((x, links_x, 0), (y, links_y, 0 if x is y else len(x.ids)))
    for side, links, shift in sides:
        for k in np.flatnonzero(links).tolist():
            yield int(side.ids[k]), int(links[k]), int(ids[root[k + shift]])


def group_near_vectors(
    vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links vectors with a cosine of at least ``least``: ``id_col, n_links, component_id, kept``.

    ``id_col`` holds integers.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    vector that has it.  Equal vectors are compared once.  Vectors that are null,
    zero, or hold null or non-finite numbers are linked with nothing, and vectors
    of different lengths aren't compared.  Hashing can miss a link, but makes none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    sound = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = rows.filter(sound & F.col("id").isNotNull()).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                x = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                codes = buckets(x)
                for p in range(codes.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(codes[:, p]),
                            pa.array(np.full(len(x), length), pa.int32()),
                            part.column(1),
                            part.column(2),
                            pa.array([v.tobytes() for v in x], pa.binary()),
                            pa.array([c.tobytes() for c in codes], pa.binary()),
                        ],
                        names=["bucket", "length", "node", "weight", "vector", "codes"],
                    )

    schema = "node long, links long, other long, bucket long, length int, block int, " + ", ".join(f"{k} binary" for k in Block.kinds)

    def rows_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found))
        none = [pa.nulls(len(found), t) for t in (pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4)]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), *none], names=names)

    names = ["node", "links", "other", "bucket", "length", "block", *Block.kinds]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares each bucket that fits a block; passes on the blocks of larger ones."""
        key, held, block = None, [], 0
        found: list[tuple[int, int, int]] = []

        def finished(last: bool) -> Iterator[pa.RecordBatch]:
            if len(held) > 1 or block:
                ids, weights, x, codes = zip(*held)
                own = Block(
                    ids=np.array(ids, "<i8"), weights=np.array(weights, "<i8"),
                    vectors=np.frombuffer(b"".join(x), "<f8"), codes=np.frombuffer(b"".join(codes), "<i8"),
                )
                if last and not block:
                    found.extend(compare(own, own, key[0], least))
                else:
                    values = [None, None, None, *key, block, *own.packed()]
                    types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            for *now, node, weight, vector, codes in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key or len(held) == BLOCK:
                    yield from finished(last=now != key) if held else ()
                    block = block + 1 if now == key else 0
                    key, held = now, []
                held.append((node, weight, vector, codes))
            if found:
                yield rows_of(found)
                found.clear()
        if held:
            yield from finished(last=True)
        if found:
            yield rows_of(found)

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = (Block(**{k: np.frombuffer(row[f"{k}_{s}"], t) for k, t in Block.kinds.items()}) for s in "ab")
                found = list(compare(x, x if row["same"] else y, row["bucket"], least))
                if found:
                    yield rows_of(found)

    stored = scratch_dir(spark, "near-vectors")
    dealt = classes.mapInArrow(spread, "bucket long, length int, node long, weight long, vector binary, codes binary")
    dealt.repartition("bucket", "length").sortWithinPartitions("bucket", "length").mapInArrow(meet, schema).write.parquet(stored)
    met = spark.read.schema(schema).parquet(stored)
    blocks = met.filter("block is not null").select("bucket", "length", "block", *Block.kinds)
    a, b = (blocks.select("bucket", "length", *(F.col(c).alias(f"{c}_{s}") for c in ("block", *Block.kinds))) for s in "ab")
    pairs = a.join(b, ["bucket", "length"]).filter("block_a <= block_b").withColumn("same", F.expr("block_a = block_b"))
    linked = scratch_dir(spark, "near-vector-links")
    links = met.filter("block is null").union(pairs.mapInArrow(cross, schema)).select("node", "links", "other")
    links.groupBy("node", "other").agg(F.sum("links").alias("links")).write.parquet(linked)
    links = spark.read.parquet(linked)

    group = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(group, "node", "left")
    named = counted.select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    sound_rows = rows.withColumn("vector", F.when(sound & F.col("id").isNotNull(), F.col("vector")))
    out = sound_rows.join(named, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)
