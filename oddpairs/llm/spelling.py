"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

Cut the shorter of two such words into a few segments: all but the segment with
the edit are the same in both.  Words that agree outside one segment form a
block, and blocks are split into tiles of bounded size.  Within a pair of tiles
the words lie in dense matrices of code points, once from the left and once from
the right; two words are one edit apart exactly if their common prefix and suffix
together reach the longer length less one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddpairs.llm.components import kept

SEGMENTS = 4
TILE = 1024  # words of a block that meet at a time
CELLS = 1 << 22  # of the matrices compared at a time
RUN = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_col: str = "text", run: str = RUN) -> DataFrame:
    """``word, n``: how often each run of letters occurs, with A to Z in lower case."""
    text = F.translate(docs[text_col].cast("string"), UPPER, UPPER.lower())
    return docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({run})"), F.lit(1))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _blocks(word: Column) -> Column:
    """The blocks of a word, as the shorter word of a pair and as one that is a character longer."""

    def of_length(shorter: Column) -> list[Column]:
        edges = [(shorter * i / SEGMENTS).cast("int") for i in range(SEGMENTS + 1)]
        return [
            F.struct(
                shorter.alias("shorter"),
                F.xxhash64(F.lit(i), shorter, F.substring(word, F.lit(1), edges[i]), F.right(word, shorter - edges[i + 1])).alias("block"),
            )
            for i in range(SEGMENTS)
        ]

    length = F.length(word)
    return F.array(*of_length(length), *of_length(length - 1))


def _pairs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows within each run of ``sizes`` rows from ``starts``."""
    row = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # in its run
    first = np.repeat(starts, sizes) + row
    later = np.repeat(sizes, sizes) - row - 1
    left = np.repeat(first, later)
    return left, left + 1 + np.arange(later.sum()) - np.repeat(np.cumsum(later) - later, later)


def one_edit_apart(words: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the words at ``left`` and ``right`` differ by one inserted, deleted or replaced code point."""
    length = pc.utf8_length(words).to_numpy()
    width = int(length.max())

    def matrix(padded: pa.Array) -> np.ndarray:
        return np.array(padded.to_pylist(), f"<U{width}").view("<u4").reshape(-1, width)

    from_left, from_right = matrix(words), matrix(pc.utf8_reverse(words))
    out = np.zeros(len(left), bool)
    step = max(1, CELLS // width)
    for at in range(0, len(left), step):
        a, b = left[at : at + step], right[at : at + step]
        shorter, longer = np.minimum(length[a], length[b]), np.maximum(length[a], length[b])
        common = np.zeros(len(a), np.int64)
        for side in (from_left, from_right):
            differs = side[a] != side[b]
            common += np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), width), shorter)
        out[at : at + step] = (common >= longer - 1) & (longer - shorter <= 1) & ~((shorter == longer) & (common >= 2 * longer))
    return out


def near_pairs(words: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of distinct words, both ways round, that are one edit apart."""
    rows = words.select("word", F.explode(_blocks(F.col("word"))).alias("b")).select("word", "b.*")
    sizes = rows.groupBy("shorter", "block").agg(F.count("*").alias("held")).filter("held > 1")
    tiles = F.ceil(F.col("held") / TILE).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    placed = rows.join(sizes.select("shorter", "block", tiles.alias("tiles")), ["shorter", "block"]).withColumn("own", own)
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    place = ["shorter", "block", "low", "high"]
    dealt = met.select("shorter", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "word")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            last = _starts(rest)[-1]
            if last:
                yield from _compared(rest.slice(0, last))
                rest = rest.slice(last)
        if rest is not None and len(rest):
            yield from _compared(rest)

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "a string, b string").distinct()


def _starts(table: pa.Table) -> np.ndarray:
    """The first row of each run of rows in the same pair of tiles."""
    new = np.r_[True, np.zeros(len(table) - 1, bool)]
    for name in ("shorter", "block", "low", "high"):
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near pairs of whole runs, some runs at a time."""
    starts = _starts(table)
    sizes = np.diff(np.r_[starts, len(table)])
    words = table.column("word").combine_chunks()
    length = table.column("shorter").to_numpy()[starts] + 1
    # Runs of similar length go together, so that a very long word doesn't widen the matrix of many short ones.
    group = np.cumsum(sizes * (sizes - 1) // 2 + sizes * length) // CELLS
    apart = np.diff(group).astype(bool) | np.diff(np.log2(length).astype(int)).astype(bool)
    for part in np.split(np.arange(len(starts)), np.flatnonzero(apart) + 1):
        begin, end = starts[part[0]], starts[part[-1]] + sizes[part[-1]]
        own = words.slice(begin, end - begin)
        left, right = _pairs(starts[part] - begin, sizes[part])
        near = one_edit_apart(own, left, right)
        a, b = own.take(pa.array(left[near])), own.take(pa.array(right[near]))
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]), pa.concat_arrays([b, a])], names=["a", "b"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` of ``word, form``: where the forms lead in the end.

    Each round joins every word with the form of its form, so the way left halves.
    """
    roots = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = kept(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = found.select("word", "root")
        if found.filter("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame, least_length: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Finds the usual form of rare spellings: ``word, n, n_near, form, form_n, root``.

    ``counts`` holds distinct words with their number ``n``; words of fewer than
    ``least_length`` characters or ``least_n`` occurrences are left out, null ones
    too.  ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them (of equals the first by code points) if it is ``ratio`` times as
    frequent, else null, and ``root`` is where following the forms ends.  ``ratio``
    is 2 or more.
    """
    words = kept(counts.select("word", F.col("n").cast("long").alias("n")).filter((F.length("word") >= least_length) & (F.col("n") >= least_n)))
    near = near_pairs(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), "b")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.b")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    found = kept(joined)
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
