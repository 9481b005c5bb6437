"""Answers that count a corrected file instead of the one it corrects.

A file uploaded again with a few changed lines would cancel most of its first
version in a parity count.  Here a file is superseded by a later one if the
data lines in both are at least ``SHARED_PERCENT`` of all data lines in the two.

Finding such pairs is a set similarity join.  Put all lines in one order, the rarest
first: two sets that are similar enough share a line among the first few of
each, so only files that meet there are compared, and always by their whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddpairs.operators import lines as L
from oddpairs.operators import parity as Q
from oddpairs.plans.jobs import lenient_pairs
from oddpairs.session import scratch_dir
from oddpairs.sources.lines import LINE_ID

SHARED_PERCENT = 80
SLOTS = 64  # parts that lines of about equal frequency are put in order by


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back, so that joins are planned by its size."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _first_lines(sets: DataFrame, files: DataFrame) -> DataFrame:
    """``file, code, n`` for the rarest lines of each file, at least as many as it must share one of with a similar file.

    Lines are ordered by how many files hold them, in powers of two, then by a part of
    their code.  Whole steps of this order are taken, so that a huge file is
    never sorted: only its steps are, at most a few thousand.  A code stands for a
    line with half the bytes; if two lines had the same, more files would meet, never fewer.
    """
    coded = sets.select("file", F.xxhash64("line").alias("code"))
    held = coded.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("code"))).where("held > 1")
    step = F.floor(F.log2("held")) * SLOTS + F.pmod("code", F.lit(SLOTS))
    shared = held.select("file", "code", step.cast("int").alias("step"))
    steps = shared.groupBy("file", "step").agg(F.count(F.lit(1)).alias("n_step")).join(files.select("file", "n"), "file")
    # Lines that no other file holds come first of all and can't be shared.
    so_far = Window.partitionBy("file").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_shared = F.sum("n_step").over(Window.partitionBy("file"))
    before = F.sum("n_step").over(so_far) - F.col("n_step") + F.col("n") - n_shared
    needed = F.ceil(F.col("n") * SHARED_PERCENT / 100)
    first = steps.withColumn("before", before).where(F.col("before") < F.col("n") - needed + 1)
    last = first.groupBy("file", "n").agg(F.max("step").alias("last"))
    return shared.join(last, "file").where("step <= last").select("file", "code", "n")


def _sizes_fit(n: str, m: str) -> Column:
    """Whether sets of these sizes can share enough lines at all."""
    return 100 * F.least(n, m) >= SHARED_PERCENT * F.greatest(n, m)


def _similar(pairs: DataFrame, sets: DataFrame, files: DataFrame) -> DataFrame:
    """The ``old`` files of ``pairs (old, new)`` that share enough lines with the new one."""
    sizes = files.select("file", "n")
    later = sets.withColumnRenamed("file", "new").join(pairs.select("new").distinct(), "new", "left_semi")
    common = (
        pairs.join(sets.withColumnRenamed("file", "old"), "old")
        .join(later, ["new", "line"])
        .groupBy("old", "new")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    sized = common.join(sizes.toDF("old", "n_old"), "old").join(sizes.toDF("new", "n_new"), "new")
    return sized.where(100 * F.col("common") >= SHARED_PERCENT * (F.col("n_old") + F.col("n_new") - F.col("common"))).select("old").distinct()


def superseded_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``object_id`` of the listed files that a later one corrects.

    Later means a greater ``last_modified``, then a greater id; files are numbered in this
    order.  Lines are compared by 128-bit digests.  Of files with the same set of lines all but the last are
    superseded, and only the last is compared with others: first with the latest file
    that it meets at each of its rare lines, and with all the others only if
    none of those corrects it.
    """
    data = L.keep_data_lines(L.clean_lines(lines.select(*LINE_ID, "line")))
    listed = listing.select("object_id", F.struct("last_modified", "object_id").alias("version")).distinct()
    digests = _stored(data.select("object_id", F.unhex(F.md5("line")).alias("line")).distinct(), "file-lines")
    content = digests.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line")).alias("h1"), F.bit_xor(F.xxhash64(F.lit("second"), "line")).alias("h2")
    )
    contents = _stored(content.join(listed, "object_id"), "file-contents")
    latest = contents.groupBy("n", "h1", "h2").agg(F.max("version").alias("version")).orderBy("version")
    files = _stored(latest.select(F.monotonically_increasing_id().alias("file"), "n", F.col("version.object_id").alias("object_id")), "files")
    repeated = contents.select("object_id").join(files, "object_id", "left_anti")

    sets = digests.join(files.select("object_id", "file"), "object_id").select("file", "line")
    first = _stored(_first_lines(sets, files), "rare-lines")
    latest = first.groupBy("code").agg(F.max(F.struct("file", "n")).alias("new"))
    met = first.join(latest, "code").where((F.col("file") < F.col("new.file")) & _sizes_fit("n", "new.n"))
    tried = _stored(met.select(F.col("file").alias("old"), F.col("new.file").alias("new")).distinct(), "latest-pairs")
    found = _stored(_similar(tried, sets, files), "corrected-files")

    left = first.join(found, first["file"] == found["old"], "left_anti").select("code", F.col("file").alias("old"), F.col("n").alias("n_old"))
    later = first.select("code", F.col("file").alias("new"), F.col("n").alias("n_new"))
    others = left.join(later, "code").where((F.col("old") < F.col("new")) & _sizes_fit("n_old", "n_new")).select("old", "new").distinct()
    untried = _stored(others.join(tried, ["old", "new"], "left_anti"), "other-pairs")
    corrected = found.union(_similar(untried, sets, files)).withColumnRenamed("old", "file")
    return repeated.union(files.join(corrected, "file", "left_semi").select("object_id"))


def odd_pairs_latest_revisions(listing: DataFrame, lines: DataFrame, superseded_path: str) -> DataFrame:
    """Every odd-count pair, parsed leniently, without the files that a later one corrects.

    Those are listed at ``superseded_path`` as Parquet, one ``object_id`` a row.
    Files missing from the listing have no date: they count, and correct nothing.
    """
    superseded_files(listing, lines).write.parquet(superseded_path)
    superseded = lines.sparkSession.read.schema("object_id bigint").parquet(superseded_path)
    return Q.odd_pairs(lenient_pairs(lines).join(superseded, "object_id", "left_anti"))
