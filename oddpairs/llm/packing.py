"""Packing documents into training sequences, in order, with few tokens of padding.

Each partition's documents form one stream of tokens.  The stream is cut into
windows of at most ``length`` tokens at the ends of documents or sentences.
Dynamic programming picks the cuts whose padding and truncation penalties are
smallest in total.  With the best total ``cost[i]`` of all windows up to cut
``i``, a window from ``i`` to ``j`` costs ``length - (at[j] - at[i])``, so the
best ``i`` for each ``j`` has the smallest ``cost[i] + at[i]`` of the cuts that
are near enough: the head of a monotone queue.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from oddpairs.llm import chunks
from oddpairs.llm.token_counts import byte_characters

# Penalties in tokens of padding: a document cut after a sentence, and one cut inside it.
SENTENCE_CUT, HARD_CUT = 8, 64
# A sentence of more tokens than this may be cut inside, once per so many tokens.
LONG_SENTENCE = 128
# Tokens that are planned at a time.  It bounds a task's memory; the last window is planned anew with what follows.
PLANNED = 1 << 20

_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’)\]]*(</w>)?$")
# In Latin text without combining marks lower case is the same in every library, so its pieces can be looked up.
# Dashes, quotes and the euro sign have no case.
_NOT_LATIN = "[^\\x00-\u012f\u0131-\u017f\u2010-\u2027\u20ac]"

# The split pattern that ``split_words`` follows, and the kinds of characters that it tells apart.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_KINDS = np.full(0x2100, _SIGN, np.uint8)
for _kind, _pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
    _KINDS[[ord(c) for c in regex.findall(_pattern, "".join(map(chr, range(len(_KINDS)))))]] = _kind


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The matches of ``WORD_PATTERN`` in lower-case texts of characters below U+2100.

    Gives the distinct ones, the number among them of every match of every text,
    and where each text's numbers start (with the end of the last).
    """
    if not len(texts):
        return [], np.zeros(0, int), np.zeros(1, int)
    ended = pc.binary_join_element_wise(texts, "", "\n")
    edges = np.frombuffer(ended.buffers()[1], np.int32)[ended.offset : ended.offset + len(ended) + 1]
    raw = np.frombuffer(ended.buffers()[2], np.uint8)[edges[0] : edges[-1]]
    kind = _KINDS[raw]
    first = np.flatnonzero(raw >= 0xC0)  # bytes of longer characters
    three = raw[first] >= 0xE0
    a, b = first[~three], first[three]
    kind[a] = kind[a + 1] = _KINDS[(raw[a] & 31).astype(np.int32) << 6 | raw[a + 1] & 63]
    kind[b] = kind[b + 1] = kind[b + 2] = _KINDS[(raw[b] & 15).astype(np.int32) << 12 | (raw[b + 1] & 63).astype(np.int32) << 6 | raw[b + 2] & 63]

    begins = np.r_[True, kind[1:] != kind[:-1]]
    begins |= (kind == _NUMBER) & (raw & 0xC0 != 0x80)
    quote = np.flatnonzero((raw == ord("'")) & begins)
    after, last = raw[quote + 1], raw[np.minimum(quote + 2, len(raw) - 1)]
    one = np.isin(after, list(b"stmd"))
    two = np.isin(after, list(b"rv")) & (last == ord("e")) | (after == ord("l")) & (last == ord("l"))
    begins[quote[one | two] + 1] = False
    begins[quote[one] + 2] = begins[quote[two] + 3] = True

    inside = kind != _SPACE
    places = np.flatnonzero(begins & inside)
    bounds = np.r_[np.flatnonzero(begins[inside]), np.count_nonzero(inside)].astype(np.int32)
    matches = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(bounds), pa.py_buffer(raw[inside])])
    coded = matches.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(places, edges - edges[0])


class WordTokens:
    """Token ids by the tokenizers library, asked once per distinct word or sign where the file allows it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_chunk = chunks.Memo(self._encode_chunk, size=96 << 20)
        self.by_piece = chunks.Memo(self._encode_piece, size=96 << 20)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # What may be an added token or isn't Latin goes to the tokenizer as a whole.
        openings = {re.escape(token["content"][0]) for token in spec["added_tokens"]}
        self.special = re.compile("|".join([_NOT_LATIN, *sorted(openings)])).search
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [step["pattern"]["Regex"] for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if step["type"] == "Split"]
        # The pieces of a lower-cased chunk, if that is how the tokenizer itself finds them.
        self.pieces = regex.compile(splits[0]).findall if steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 1 else None
        # The library's model takes a piece spelled with a character for each byte.
        self.spelled = {byte: character for character, byte in byte_characters().items()}
        self.model = self.tokenizer.model if [step["type"] for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])] == ["Split", "ByteLevel"] else None
        # Texts without added tokens and of Latin letters only are split many at a time.
        added = [re.escape(token["content"]) for token in spec["added_tokens"]]
        literal = not any(token["normalized"] for token in spec["added_tokens"])
        self.odd_text = "|".join([_NOT_LATIN, *added]) if self.pieces and splits == [WORD_PATTERN] and literal else ""
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if _SENTENCE_END.search(token)]] = True

    def _encode(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if not self.model:
            return self._encode(piece)
        spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.spelled)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if not self.pieces or self.special(chunk):
            return self._encode(chunk)
        small = chunk.lower()
        word = small.strip(" \t\n\r")
        if word.isalpha():
            return self.by_piece[word]
        return b"".join(map(self.by_piece.__getitem__, self.pieces(small)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for part in chunks.slices(texts):
            odd = pc.match_substring_regex(part, self.odd_text)
            others = iter(chunks.ids_of_texts(part.filter(odd), self.by_chunk))
            plain = chunks.ids_of_group(*split_words(pc.utf8_lower(part.filter(pc.invert(odd)))), self.by_piece)
            for is_odd in odd.to_pylist():
                yield next(others if is_odd else plain)


@lru_cache(maxsize=2)
def _words(path: str) -> WordTokens:
    """One for each Python worker."""
    return WordTokens(path)


def choose_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """The positions, first and last included, that cut a stream most cheaply.

    ``at`` holds the allowed cuts in rising order, none more than ``length`` after
    the one before; ``penalty`` holds what a cut costs besides the padding.
    """
    places, penalties = at.tolist(), penalty.tolist()
    best = [0] * len(places)
    queue = deque([(places[0], 0, places[0])])
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][2] < here - length:
            queue.popleft()
        reach, best[j], _ = queue[0]
        total = reach + length + penalties[j]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j, here))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(best[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def allowed_cuts(ends: np.ndarray, documents: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and at what penalty.

    ``ends`` tells of each token whether it ends a sentence; ``documents`` holds
    the ends of the documents.
    """
    at = np.union1d(np.flatnonzero(ends) + 1, np.r_[0, documents])
    gaps = np.diff(at)
    inside = (gaps - 1) // longest
    step = np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside) + 1
    hard = np.repeat(at[:-1], inside) + step * longest
    penalty = np.where(np.isin(at, np.r_[0, documents]), 0, SENTENCE_CUT)
    order = np.argsort(np.r_[at, hard], kind="stable")
    return np.r_[at, hard][order], np.r_[penalty, np.full(len(hard), HARD_CUT)][order]


class Packer:
    """Takes documents in order and gives the pieces of finished windows."""

    def __init__(self, ends_sentence: np.ndarray, length: int, first_sequence: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, first_sequence
        self.ids: list[np.ndarray] = []  # of documents that aren't packed yet, or their rest
        self.of: list[tuple] = []  # the documents' (id, number of tokens, tokens packed so far)
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        self.ids.append(ids)
        self.of.append((doc_id, len(ids), 0))
        self.waiting += len(ids)
        if self.waiting >= PLANNED:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces ``(id, start, length, ids, document's tokens, sequence, offset)``; the last window waits unless ``last``."""
        if not self.ids:
            return
        stream = np.concatenate(self.ids)
        edges = np.cumsum([0, *map(len, self.ids)])
        longest = min(LONG_SENTENCE, self.length)
        cuts = choose_cuts(*allowed_cuts(self.ends_sentence[stream], edges[1:], longest), self.length)
        if not last:
            cuts = cuts[:-1]
        for begin, end in zip(cuts, cuts[1:]):
            k = int(np.searchsorted(edges, begin, "right")) - 1
            while k < len(self.of) and edges[k] < end:
                a, b = max(begin, int(edges[k])), min(end, int(edges[k + 1]))
                doc_id, total, packed = self.of[k]
                yield doc_id, packed + a - int(edges[k]), b - a, stream[a:b].tobytes(), total, self.sequence, a - begin
                k += 1
            self.sequence += 1
        k = int(np.searchsorted(edges, cuts[-1], "right")) - 1
        done = cuts[-1] - int(edges[min(k, len(self.of))])
        self.ids, self.of = self.ids[k:], self.of[k:]
        if done:
            doc_id, total, packed = self.of[0]
            self.ids[0], self.of[0] = self.ids[0][done:], (doc_id, total, packed + done)
        self.waiting = sum(map(len, self.ids))


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    Gives one row per piece of a document: ``id_col``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    A document is its text's ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone.  Documents keep the order in which their partition holds
    them.  Each partition fills its own sequences, so only its last may be short.
    ``tokenizer`` is a file of the tokenizers library, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(path)
        packer = Packer(words.ends_sentence, length, TaskContext.get().partitionId() << 33)
        kind, pieces, held = None, [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def all_pieces() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                for doc_id, ids in zip(batch.column(0), words.encode(batch.column(1))):
                    yield from packer.add(doc_id.as_py(), np.append(ids, np.uint32(end_id)))
            yield from packer.pack(last=True)

        for piece in all_pieces():
            pieces.append(piece)
            held += piece[2]
            if held >= PLANNED:
                yield batch_of(pieces)
                pieces, held = [], 0
        if pieces:
            yield batch_of(pieces)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
