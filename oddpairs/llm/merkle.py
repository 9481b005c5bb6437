"""A Merkle manifest of a table: one root digest, and for each row the digests that prove it belongs.

Rows are the leaves of one tree per group, in the order of their ids; the roots of
these trees are the leaves of a last one.  At every level each node finds its
siblings by an equijoin on their computed places, the place XOR 1 in a binary
tree, and the first node of each run emits the parent.  No node is ever gathered
with its whole tree, so levels of any size are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddpairs.session import scratch_dir

PATH = "array<struct<left:string,right:string>>"
LEVELS_PER_JOB = 8  # joined on the way down before the result is stored


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: of each value its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path of siblings."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0 in the given order, and the tree's ``size``.

    All tasks sort a range of the rows each; a small table of the ranges' row
    counts tells where each one begins.
    """
    names = rows.columns
    # Equal rows may stand in any order; the last key lets them spread over several ranges.
    keyed = rows.withColumn("copy", F.monotonically_increasing_id())
    ranges = keyed.repartitionByRange("tree", *order, "copy").sortWithinPartitions("tree", *order, "copy")
    kept = _stored(ranges.select(*names, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nth")), "ordered-leaves")
    counts = kept.groupBy("tree", "part").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return kept.join(begins, ["tree", "part"]).select(*names, (F.col("nth") + F.col("shift")).alias("place"), "size")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of their siblings to the left and to the right, joined in order."""
    slot = F.pmod(F.col("place"), F.lit(arity))
    names, found = nodes.columns, nodes
    for shift in range(1, arity):
        at = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + F.pmod(slot + shift, F.lit(arity))
        sibling = nodes.select("tree", F.col("place").alias("at"), F.col("digest").alias(f"digest_{shift}"))
        found = found.withColumn("at", at).join(sibling, ["tree", "at"], "left").drop("at")

    def side(of_side) -> Column:
        return F.concat(*(F.when(of_side(slot + k), F.coalesce(f"digest_{k}", F.lit(""))).otherwise("") for k in range(1, arity)))

    return found.select(*names, side(lambda s: s >= arity).alias("left"), side(lambda s: s < arity).alias("right"))


def _trees(leaves: DataFrame, arity: int) -> DataFrame:
    """``tree, row, digest, root, path`` of ``tree, row, digest, place, size``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [_stored(_with_siblings(leaves, arity), "tree-level")]
    while largest > 1:
        largest = -(-largest // arity)
        parents = levels[-1].filter((F.col("size") > 1) & (F.pmod("place", F.lit(arity)) == 0)).select(
            "tree",
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
            F.expr(f"place div {arity}").alias("place"),
            F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
        )
        levels.append(_stored(_with_siblings(parents, arity), "tree-level"))

    # Down again: a node's path is its own siblings, then its parent's path.
    none = F.array().cast(PATH)
    paths = levels[-1].withColumns({"root": F.col("digest"), "path": none})
    for k, level in enumerate(reversed(levels[:-1]), 1):
        above = paths.select("tree", F.col("place").alias("parent"), F.col("root").alias("root_above"), F.col("path").alias("path_above"))
        below = level.withColumn("parent", F.when(F.col("size") > 1, F.expr(f"place div {arity}"))).join(above, ["tree", "parent"], "left")
        own = F.concat(F.array(F.struct("left", "right")), "path_above")
        paths = below.select(*level.columns, F.coalesce("root_above", "digest").alias("root"), F.coalesce(own, none).alias("path"))
        if k % LEVELS_PER_JOB == 0:
            paths = _stored(paths, "tree-paths")
    return paths.select("tree", "row", "digest", "root", "path")


def build_manifest(rows: DataFrame, arity: int = 2, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of the group's tree), ``root`` (of all) and ``path``, each row's siblings up to the root.

    ``leaf_col`` holds each row's digest.  Leaves ascend by ``id_col``, nulls
    first; rows that share an id ascend by digest.  Runs of ``arity`` nodes make a
    parent, the last run also with fewer.  Groups ascend by the UTF-8 bytes of
    ``group_col``, null first.  An empty table gives no rows.  Columns of ``rows``
    named as the new ones are replaced.
    """
    kept = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), kept[group_col].cast("string")), F.lit("-"))
    leaves = _stored(kept.select(tree.alias("tree"), kept[id_col].alias("id"), kept[leaf_col].alias("digest"), F.struct(*kept.columns).alias("row")), "leaves")
    groups = _stored(_trees(numbered(leaves, ["id", "digest"]).drop("id"), arity), "group-trees")
    roots = groups.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("row")).distinct()
    top = _trees(numbered(roots, ["row"]), arity).select(F.col("row").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("rest"))
    joined = groups.join(top, "tree")
    return joined.select("row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "rest").alias("path"))


def verify_rows(
    rows: DataFrame, columns: Sequence[str], received: dict[str, str] | None = None, id_col: str = "doc_id", group_col: str = "lang", arity: int = 2
) -> DataFrame:
    """Checks rows as they were received against the manifest of the rows as they were sent.

    ``columns`` make up a leaf; ``received`` names, for those that were sent along,
    the column with the value as received.  Gives ``id_col, leaf, subroot, root,
    proof_sha256, folded_root`` (from the received values and the manifest's
    siblings) and ``verified``, whether it equals the root.  See
    :func:`build_manifest` for the order of leaves, nulls and empty tables.
    """
    received = received or {}
    sent = leaf_digest(*(rows[c] for c in columns))
    changed = [~rows[c].eqNullSafe(rows[other]) for c, other in received.items()]
    again = leaf_digest(*(rows[received.get(c, c)] for c in columns))
    differs = F.exists(F.array(*changed), lambda x: x) if changed else F.lit(False)
    digests = rows.select(rows[id_col].alias("id"), rows[group_col].alias("group"), sent.alias("leaf"), F.when(differs, again).alias("again"))
    found = build_manifest(digests, arity, "id", "group")
    out = found.select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("again", "leaf"), F.col("path")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)
