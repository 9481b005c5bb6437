"""Byte-level BPE: texts to token ids with character offsets, and ids back to texts.

The tokenizers library does the merging.  It works on characters, so the ranks
of a byte vocabulary are given to it through the table that stands a printable
character for each byte; decoding goes the same way back.  A token may end
inside a character: its bytes are whole only once its neighbours are there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from oddpairs.llm import chunks
from oddpairs.llm.token_counts import BYTE_LEVEL_PATTERN, byte_characters


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of a rank file by token: a token in base 64 and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge makes ``token``, found by merging its bytes by all lower ranks."""
    parts = [token[i : i + 1] for i in range(len(token))]
    own = ranks[token]
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], own), i) for i in range(len(parts) - 1))
        if rank == own:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class ByteBpe:
    """Encodes and decodes by the ranks of a rank file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        character = {b: c for c, b in byte_characters().items()}

        def spell(token: bytes) -> str:
            return "".join(map(character.__getitem__, token))

        order = sorted(ranks, key=ranks.get)
        merges = [tuple(map(spell, pair)) for token in order if (pair := last_merge(token, ranks))]
        model = models.BPE({spell(token): i for token, i in ranks.items()}, merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(BYTE_LEVEL_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.by_chunk = chunks.Memo(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for part in chunks.slices(texts):
            yield from chunks.ids_of_texts(part, self.by_chunk)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each id the first character of ``text`` that its bytes belong to, even in part."""
        starts = np.cumsum([0, *(len(self.bytes_of[i]) for i in ids.tolist())])[:-1]
        opens = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        return (np.cumsum(opens) - 1)[starts] if len(ids) else starts


@lru_cache(maxsize=2)
def _coder(path: str) -> ByteBpe:
    """One for each Python worker."""
    return ByteBpe(path)


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    """The tokens of a rank file by id: all that decoding needs."""
    return {i: token for token, i in read_ranks(path).items()}


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The bytes of the tokens, in order; any cut of a text's ids gives the matching cut of its bytes."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def _ranks_path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _typed(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def encode_texts(
    docs: DataFrame, ranks: str | None = None, starts: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text as tokens: ``id_col, n_tokens, ids`` and, if asked for, ``starts``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and
    ``starts`` in the same form the character at which each token begins.
    ``ranks`` is the rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names; executors must be able to read it.  A null or empty
    text has no tokens; every row gives one row; other columns are left out.
    """
    path = _ranks_path(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(path)
        for batch in batches:
            ids = list(coder.encode(batch.column(1)))
            columns = {
                "id": batch.column(0),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array((x.tobytes() for x in ids), pa.binary()),
            }
            if starts:
                at = (coder.offsets(text.as_py() or "", x) for text, x in zip(batch.column(1), ids))
                columns["starts"] = pa.array((x.astype("<u4").tobytes() for x in at), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {_typed(docs, id_col)}, n_tokens long, ids binary" + ", starts binary" * starts
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, ranks: str | None = None, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its token ids stand for, in a new column ``into``.

    The bytes are UTF-8 unless the ids begin or end inside a character; cast them
    to string for text.  Null ids give null.
    """
    path = _ranks_path(ranks)
    kept = tokens.drop(into)
    names, at = [*kept.columns, into], kept.columns.index(ids_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokens(path)
        for batch in batches:
            ids = (x.as_py() for x in batch.column(at))
            texts = pa.array((None if x is None else decode(np.frombuffer(x, "<u4"), known) for x in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    return kept.mapInArrow(read, StructType([*kept.schema.fields, StructField(into, BinaryType())]))
