"""Removing passages that occur earlier, in another document or in the same one.

A window is a run of 20 words.  Its anchor is the four-word phrase with the
smallest hash in it, so equal windows have equal anchors at the same place, and
neighbouring windows mostly share one.  The windows around one anchor make a
stretch.  Documents are dealt into small buckets, and then

1. all anchors are counted, and each bucket learns which of its own recur;
2. stretches around recurring anchors meet in shards, each kind once per bucket.
   A shard confirms the windows that recur, compiles them into Aho-Corasick
   automata and streams its stretches through them, which finds every occurrence;
3. each bucket learns which of these windows start earlier elsewhere.

An anchor with very many stretches, such as one in a licence text, would fill a
shard: its stretches are cut into single windows, which are dealt by their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.llm import chunks, shingles
from oddpairs.session import scratch_dir

WINDOW = 20
PHRASE = 4
PHRASES = WINDOW - PHRASE + 1  # of a window; also the most windows of a stretch
CROWDED = 2_000  # stretches around one anchor; beyond that they are cut into windows
LETTERS = 400_000  # words that an automaton is compiled from at a time
BUCKET = 1 << 20  # bytes of text that a bucket holds, more or less
_ODD = 0x9E3779B97F4A7C15


def ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Stretches(NamedTuple):
    """Runs of windows around one anchor: ``first`` is the first window's place among the ``codes``, the words of all texts."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    codes: np.ndarray
    opens: np.ndarray  # the first word of each text, and the end of the last


def stretches(texts: pa.Array) -> Stretches:
    """The stretches of all texts, in order; words become codes of 32 bits."""
    raw = [(text.as_py() or "").encode() for text in texts]
    begins = np.cumsum([0, *(len(text) + 1 for text in raw)])
    starts, words = shingles.placed_words(b" ".join(raw))
    opens = np.searchsorted(starts, begins)
    codes = np.maximum(words >> np.uint64(32), np.uint64(1)).astype("<u4")  # 0 stands between stretches
    n = max(0, len(words) - WINDOW + 1)
    text = np.repeat(np.arange(len(raw)), np.diff(opens))
    whole = np.flatnonzero(text[:n] == text[len(words) - n :])
    if not len(whole):
        return Stretches(whole, whole, whole, codes, opens)
    phrases = words[: len(words) - PHRASE + 1]
    for k in range(1, PHRASE):
        phrases = shingles.mixed(phrases * np.uint64(_ODD) + words[k : len(words) - PHRASE + 1 + k])
    least, at = phrases[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, PHRASES):
        smaller = phrases[k : k + n] < least
        least[smaller], at[smaller] = phrases[k : k + n][smaller], k
    at, text = (at + np.arange(n))[whole], text[whole]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    return Stretches(whole[new], np.diff(np.r_[new, len(whole)]), least[whole[new]].view(np.int64), codes, opens)


def window_hashes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the window at each place: a difference of running sums, moved to the window's start."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), _ODD, np.uint64)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), pow(_ODD, -1, 1 << 64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(shingles.mixed(codes.astype(np.uint64)) * powers[:-1])]
    return shingles.mixed((sums[at + WINDOW] - sums[at]) * back[at])


def find_anchors(docs: DataFrame) -> DataFrame:
    """``bucket, anchor`` of every stretch of ``bucket, text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks.slices(batch.column(1), 2 << 20):
                found = stretches(part)
                text = np.searchsorted(found.opens, found.first, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + at)), pa.array(found.anchor)], names=["bucket", "anchor"])
                at += len(part)

    return docs.select("bucket", "text").mapInArrow(read, "bucket int, anchor long")


def deal_stretches(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """``shard, id, hash, start, words`` of the different stretches of a bucket whose anchor recurs, the first of each kind."""
    order = pc.sort_indices(docs, [("id", "ascending"), ("hash", "ascending")], null_placement="at_start")
    docs = docs.take(order)
    found = stretches(docs.column("text").combine_chunks())
    anchors, crowded = recurring.column("anchor").to_numpy(), recurring.column("crowded").to_numpy().astype(bool)
    whole = np.isin(found.anchor, anchors[~crowded])
    cut = np.isin(found.anchor, anchors[crowded])
    sizes = found.windows[cut]
    first = np.r_[found.first[whole], np.repeat(found.first[cut], sizes) + ramp(sizes)]
    windows = np.r_[found.windows[whole], np.ones(sizes.sum(), np.int64)]
    # The first and the last window hold all words of a stretch.
    begin, end = window_hashes(found.codes, first), window_hashes(found.codes, first + windows - 1)
    shard = np.r_[found.anchor[whole], begin[whole.sum() :].view(np.int64)]
    by_place = np.argsort(first, kind="stable")
    kind = shingles.mixed(begin + shingles.mixed(end + windows.astype(np.uint64)))[by_place]
    new = by_place[np.unique(kind, return_index=True)[1]]
    first, sizes = first[new], windows[new] + WINDOW - 1
    text = np.searchsorted(found.opens, first, "right") - 1
    edges = np.cumsum(np.r_[0, sizes])
    taken = found.codes[np.repeat(first, sizes) + ramp(sizes)]
    words = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer((4 * edges).astype("<i4").tobytes()), pa.py_buffer(taken.tobytes())])
    own = docs.select(["id", "hash"]).take(pa.array(text))
    start = pa.array(first - found.opens[text], pa.int32())
    return pa.Table.from_arrays([pa.array(shard[new]), *own.columns, start, words], names=["shard", "id", "hash", "start", "words"])


def repeated_windows(stretches: list[bytes]) -> list[int]:
    """For each stretch a bit for every window that starts earlier in the list; equal stretches are searched once."""
    words = list(dict.fromkeys(stretches))
    bits = dict(zip(words, _search(words)))
    seen: set[bytes] = set()
    out = []
    for stretch in stretches:
        out.append((1 << len(stretch) // 4 - WINDOW + 1) - 1 if stretch in seen else bits[stretch])
        seen.add(stretch)
    return out


def _search(words: list[bytes]) -> list[int]:
    """The bits of different stretches."""
    sizes = np.fromiter((len(w) // 4 + 1 for w in words), np.int64, len(words))
    edges = np.cumsum(np.r_[0, sizes])
    letters = np.frombuffer(b"\0\0\0\0".join(words) + b"\0\0\0\0", "<u4")
    own = np.repeat(np.arange(len(words)), sizes - WINDOW)
    windows = edges[own] + ramp(sizes - WINDOW)
    _, first, inverse, held = np.unique(window_hashes(letters, windows), return_index=True, return_inverse=True, return_counts=True)
    bits = [0] * len(words)
    if not (held > 1).any():
        return bits
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for at in windows[first[held > 1]].tolist():
        automaton.add_word(tuple(letters[at : at + WINDOW].tolist()), at)
    automaton.make_automaton()
    for k in np.unique(own[held[inverse] > 1]).tolist():
        begin = int(edges[k])
        for end, at in automaton.iter(tuple(letters[begin : edges[k + 1]].tolist())):
            window = end - WINDOW + 1
            if at < begin + window:
                bits[k] |= 1 << window
    return bits


def locate_repeats(dealt: DataFrame) -> DataFrame:
    """``id, hash, start, windows, repeated`` of ``shard, id, hash, start, words``: a bit for each window that starts earlier.

    Windows can only be equal within a shard; shards are read in the order of documents, some at a time.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            words = table.column("words")
            columns = {
                "windows": pc.subtract(pc.divide(pc.binary_length(words), 4), WINDOW - 1).cast(pa.int32()),
                "repeated": pa.array(repeated_windows(words.to_pylist()), pa.int32()),
            }
            table = table.select(["id", "hash", "start"])
            for name, column in columns.items():
                table = table.append_column(name, column)
            yield from table.to_batches()

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column(4).nbytes
            if size < 4 * LETTERS:
                continue
            table = pa.Table.from_batches(held)
            last = int(np.searchsorted(table.column("shard").to_numpy(), table.column("shard")[-1].as_py()))
            if last:
                yield from found(table.slice(0, last))
                held = table.slice(last).to_batches()
                size = sum(b.column(4).nbytes for b in held)
        if held:
            yield from found(pa.Table.from_batches(held))

    rows = dealt.repartition("shard").sortWithinPartitions("shard", "id", "hash", "start")
    return rows.mapInArrow(locate, f"id {dealt.schema['id'].dataType.simpleString()}, hash long, start int, windows int, repeated int")


def drop_repeats(docs: pa.Table, known: pa.Table) -> pa.Table:
    """``id, n_words, n_removed, kept_text`` of a bucket.

    ``known`` has the recurring anchors and the stretches that a shard has looked
    at.  A window with a recurring anchor that no shard has seen repeats an earlier one of its bucket.
    """
    texts = docs.column("text").combine_chunks()
    found = stretches(texts)
    seen = known.filter(pc.is_null(known.column("anchor")))
    recurs = np.isin(found.anchor, known.column("anchor").drop_null().to_numpy())
    sizes = found.windows[recurs]
    gone = np.zeros(len(found.codes) + 1, np.int8)
    gone[np.repeat(found.first[recurs], sizes) + ramp(sizes)] = 1

    rows = defaultdict(list)
    for row, key in enumerate(zip(docs.column("id").to_pylist(), docs.column("hash").to_pylist())):
        rows[key].append(row)
    own = [rows[key] for key in zip(seen.column("id").to_pylist(), seen.column("hash").to_pylist())]
    copies = np.fromiter(map(len, own), np.int64, len(own))
    start, windows, bits = (np.repeat(seen.column(c).to_numpy().astype(np.int64), copies) for c in ("start", "windows", "repeated"))
    text = np.fromiter((row for each in own for row in each), np.int64, copies.sum())
    k = ramp(windows)
    gone[np.repeat(found.opens[text] + start, windows) + k] = np.repeat(bits, windows) >> k & 1

    change = np.zeros(len(gone) + WINDOW, np.int64)
    change[: len(gone)] += gone
    change[WINDOW:] -= gone
    covered = np.cumsum(change) > 0
    n_words, removed, kept = np.diff(found.opens), [], []
    for text, a, b in zip(texts, found.opens.tolist(), found.opens[1:].tolist()):
        words = (text.as_py() or "").encode().split()
        if covered[a:b].any():
            words = [word for word, out in zip(words, covered[a:b].tolist()) if not out]
        removed.append(b - a - len(words))
        kept.append(b" ".join(words).decode())
    return pa.Table.from_arrays([docs.column("id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages of 20 words or more that start earlier: ``id_col, n_words, n_removed, kept_text``.

    Words lie between ASCII white space.  A window of 20 words starts earlier if a
    document with a smaller id has it too, or the same document before; all its
    words go.  ``kept_text`` joins the others with single spaces.  Null and empty
    texts have no words.  Of rows that share an id, equal texts count as one
    document and different ones come in the order of their hashes; a null id comes
    first.  Every row gives one row; other columns are left out.
    """
    spark = docs.sparkSession
    text = docs[text_col].cast("string")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id", "hash"), F.lit(size // BUCKET + 1)).cast("int"))
    id_type = rows.schema["id"].dataType.simpleString()

    stored = scratch_dir(spark, "anchors")
    find_anchors(rows).write.parquet(stored)
    anchors = spark.read.parquet(stored)
    # Stored, so that the join can split an anchor that a large share of all documents has.
    counted = scratch_dir(spark, "recurring-anchors")
    anchors.groupBy("anchor").agg(F.count("*").alias("held")).filter("held > 1").write.parquet(counted)
    counts = spark.read.parquet(counted)
    recurring = anchors.join(counts, "anchor").select("bucket", "anchor", (F.col("held") > CROWDED).alias("crowded"))

    texts = rows.groupBy("bucket")
    dealt = texts.cogroup(recurring.groupBy("bucket")).applyInArrow(deal_stretches, f"shard long, id {id_type}, hash long, start int, words binary")
    seen = locate_repeats(dealt).withColumn("bucket", F.pmod(F.xxhash64("id", "hash"), F.lit(size // BUCKET + 1)).cast("int"))
    known = recurring.select("bucket", "anchor").unionByName(seen, allowMissingColumns=True)
    cleaned = texts.cogroup(known.groupBy("bucket")).applyInArrow(drop_repeats, f"id {id_type}, n_words long, n_removed long, kept_text string")
    return cleaned.withColumnRenamed("id", id_col)
