"""Counting the tokens of texts by byte-pair merging, without building the tokens.

A word starts as a linked list of its bytes.  A heap gives the adjacent pair of
the lowest rank; merging it joins two links and may add two new pairs.  The
count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from oddpairs.llm import chunks

# The split pattern of byte-level vocabularies: contractions, words, numbers, signs, white space.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def merged_length(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """How many tokens are left of ``word`` once no adjacent pair has a rank."""
    n = left = len(word)
    rank_of = ranks.get
    parts: list[bytes | None] = [word[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # One integer holds a pair's rank and, below it, the place of its left part: the lowest rank comes first, then the leftmost.
    heap = [rank << 32 | i for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
    heapify(heap)
    while heap:
        first = heappop(heap)
        i = first & 0xFFFFFFFF
        j = after[i]
        # A pair whose parts have changed since it was pushed has another rank, or none.
        if j >= n or rank_of((parts[i], parts[j])) != first >> 32:
            continue
        parts[i] = merged = parts[i] + parts[j]
        parts[j] = None
        after[i] = k = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (rank := rank_of((merged, parts[k]))) is not None:
                heappush(heap, rank << 32 | i)
        if (h := before[i]) >= 0 and (rank := rank_of((parts[h], merged))) is not None:
            heappush(heap, rank << 32 | h)
    return left


class TokenCounter:
    """Counts tokens as the vocabulary file of a byte-level BPE tokenizer defines them.

    Strings of the file's added tokens count as one token each, wherever they
    stand in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        added = [t["content"] for t in spec["added_tokens"]]
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or any(map(regex.compile(r"\s").search, added)):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        byte = byte_characters()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {tuple(bytes(byte[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self.by_piece = chunks.Memo(lambda piece: merged_length(piece.encode(), self.ranks), size=256 << 20)

    def _count_chunk(self, chunk: str) -> int:
        parts = self.added.split(chunk) if self.added and self.added.search(chunk) else [chunk]
        return len(parts) - 1 + sum(self.by_piece[piece] for part in parts for piece in self.pieces(part))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        for rows, found, numbers, starts in chunks.distinct_chunks(texts):
            each = np.fromiter(map(self._count_chunk, found), np.int64, len(found))
            total = np.r_[0, np.cumsum(each[numbers])]
            counts[rows] = np.diff(total[starts])
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """One for each Python worker."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The length of every text in bytes and tokens: ``id_col, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the vocabulary file, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names; executors must be able to read it.
    ``over_limit`` tells whether a text has more than ``limit`` tokens.  A null
    text counts as empty.  Every row gives one row, repeated and null ids too;
    other columns are left out.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            counts = np.concatenate([np.zeros(0, np.int64), *map(counter.count, chunks.slices(batch.column(1)))])
            columns = [batch.column(0), sizes, pa.array(counts), pa.array(counts > limit)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_col)
