"""Cutting texts where no tokenizer can join them, and remembering answers per chunk.

Byte-pair tokenizers first split a text at fixed places and then work on each
piece alone.  Between a character and the white space after it there is always
such a place, so a text can be cut there and equal chunks need one answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode's White_Space property, as the tokenizers' own patterns read ``\s``.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
cut = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

# A mark to put before single spaces; texts that hold it, or white space before a space, are cut one by one.
_MARK = "\x01"
_UNEVEN = r"\x01|[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "


class Memo(dict):
    """The answers of ``answer`` by chunk, for one Python worker, in about ``size`` bytes.

    Once half of that is used, what was asked for since then stays and the rest is
    forgotten next, so frequent chunks outlive rare ones.  Chunks of over
    ``longest`` characters aren't kept.
    """

    def __init__(self, answer: Callable, size: int = 48 << 20, longest: int = 80):
        super().__init__()
        self.answer, self.half, self.longest = answer, size // 2, longest
        self.before: dict = {}
        self.used = 0

    def __missing__(self, chunk):
        found = self.before.get(chunk)
        if found is None:
            found = self.answer(chunk)
        if len(chunk) <= self.longest:
            self.used += 250 + len(chunk) + (len(found) if isinstance(found, bytes) else 0)  # with Python's own share
            if self.used > self.half:
                self.before, self.used = dict(self), 0
                self.clear()
            self[chunk] = found
        return found


def slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``size`` bytes or one text each; nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        reach = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield texts[start:stop]
        start = stop


def distinct_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], np.ndarray, np.ndarray]]:
    """The chunks of ``texts`` without repeats, for one or two groups of the texts.

    Each group is ``(rows, chunks, numbers, starts)``: the texts' positions, the
    distinct chunks, the number in ``chunks`` of every chunk of every text, and
    where each text's numbers start (with the end of the last).
    """
    uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False).astype(bool)
    even = texts.filter(pa.array(~uneven))
    marked = pc.split_pattern(pc.replace_substring(even, " ", _MARK + " "), _MARK)
    by_hand = pa.array([cut(text.as_py()) for text in texts.filter(pa.array(uneven))], pa.list_(pa.string()))
    for rows, lists in ((np.flatnonzero(~uneven), marked), (np.flatnonzero(uneven), by_hand)):
        if len(rows):
            coded = lists.flatten().dictionary_encode()
            starts = np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)])
            yield rows, coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), starts


def ids_of_texts(texts: pa.Array, memo: Memo) -> list[np.ndarray]:
    """The token ids of each text, where ``memo`` gives a chunk's ids as little-endian unsigned 32-bit integers."""
    out: list[np.ndarray] = [np.zeros(0, "<u4")] * len(texts)
    for rows, *group in distinct_chunks(texts):
        for row, ids in zip(rows.tolist(), ids_of_group(*group, memo)):
            out[row] = ids
    return out


def ids_of_group(chunks: list[str], numbers: np.ndarray, starts: np.ndarray, memo: Memo) -> Iterator[np.ndarray]:
    """The token ids of each text of a group, as ``distinct_chunks`` describes it."""
    found = [memo[chunk] for chunk in chunks]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begins = np.cumsum(sizes) - sizes
    each = sizes[numbers]
    ends = np.cumsum(each)
    take = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - each - begins[numbers], each)
    ids = np.frombuffer(b"".join(found), "<u4")[take]
    edges = np.r_[0, ends][starts].tolist()
    for a, b in zip(edges, edges[1:]):
        yield ids[a:b]
