"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams of several lengths that
occur in both, however often: a blended-spectrum presence kernel.  Kernel values
against a few landmark texts stand for a text (Nyström's method), and a kernel
ridge regression for each language against the rest scores them.  The kernel is
a product of presence vectors, so landmarks and regression weights multiply into
one matrix, and a batch of texts is scored by one matrix product.

These scores tell the learned languages apart, but a text in any other language
scores near the middle.  Whether a text is in a learned language at all is read
from the share of its n-grams that are common in the learned languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


N_GRAMS = (2, 3, 4)
BITS = 16  # n-grams are hashed into 2**BITS presence flags
UNKNOWN = "und"
BATCH = 64  # texts scored by one product
COMMON = 0.01  # share of a language's texts that have a common n-gram
MOST_ASKED = 0.8  # a text with this share of common n-grams is always in the language
PASSAGE = 200  # n-grams judged by one language
STEPS = 10_000  # shares are counted in steps of this fineness
PART = 1 << 12  # n-grams whose counts are added up together
FORGIVEN = 8  # uncommon n-grams, about one word, that don't count against a text
# Words with digits or '@' (numbers, keys, addresses) and signs belong to no language.
NOT_PROSE = re.compile(r"(?<![!-~])[!-~]*[0-9@][!-~]*|[\W\d_]+")


class LanguageModel(NamedTuple):
    """``weights`` has a column for each of ``languages`` and a last one of ones, which counts a text's n-grams."""

    languages: tuple[str, ...]
    weights: np.ndarray


class CommonNGrams(NamedTuple):
    """``flags`` of each language's common n-grams, a row for each, and the ``least`` share of them that a text must have."""

    flags: np.ndarray
    least: dict[str, float]


def hashed(text: str, lengths: tuple[int, ...] = N_GRAMS, step: int = 1 << 20) -> Iterator[np.ndarray]:
    """The hashes of all n-grams of ``text``, read in overlapping steps to bound the memory."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(letters), step):
        part = letters[start : start + step + max(N_GRAMS) - 1]
        code = part * np.uint32(0x9E3779B1)
        rolled = code
        for n in range(2, max(N_GRAMS) + 1):
            rolled = rolled[:-1] * np.uint32(0x85EBCA6B) + code[n - 1 :]
            if n in lengths:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0xC2B2AE35)
                yield mixed >> np.uint32(32 - BITS)


def presence(text: str, flags: np.ndarray) -> None:
    """Sets the flags of all n-grams of ``text``."""
    for found in hashed(text):
        flags[found] = 1


def common_share(text: str, common: np.ndarray) -> float:
    """The share of the longest n-grams of the words of ``text``, each as often as it occurs, that are common or forgiven.

    ``common`` has a row of flags for each language.  Every passage counts by the
    language that fits it best, so a text may change between known languages.
    """
    hits = total = 0
    for found in hashed(NOT_PROSE.sub(" ", text).strip(), N_GRAMS[-1:]):
        if len(found):
            passages = np.add.reduceat(common[:, found], np.arange(0, len(found), PASSAGE), axis=1, dtype=np.int64)
            hits += int(passages.max(axis=0).sum())
            total += len(found)
    return min(hits + FORGIVEN, total) / total if total else 0.0


def fit(packed: list[bytes], labels: list[str], landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """A model from packed presence flags with their languages; ``landmarks`` are taken per language."""
    languages = tuple(sorted(set(labels)))
    target = np.array([[1.0 if label == name else -1.0 for name in languages] for label in labels], np.float64)
    seen = dict.fromkeys(languages, 0)
    chosen = []
    for i, label in enumerate(labels):
        seen[label] += 1
        if seen[label] <= landmarks:
            chosen.append(i)

    def vectors(rows: list[int]) -> np.ndarray:
        flags = np.unpackbits(np.frombuffer(b"".join(packed[i] for i in rows), np.uint8)).reshape(len(rows), -1).astype(np.float32)
        return flags / np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))

    marks = vectors(chosen)
    kernel = np.concatenate([vectors(list(range(i, min(i + 128, len(packed))))) @ marks.T for i in range(0, len(packed), 128)]).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    solved = np.linalg.solve(kernel.T @ kernel + ridge * len(packed) * (among + 1e-6 * np.eye(len(chosen))), kernel.T @ target)
    weights = np.c_[marks.T @ solved.astype(np.float32), np.ones(marks.shape[1], np.float32)]
    return LanguageModel(languages, weights)


def labelled_texts(labelled: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    return rows.filter(F.col("text").rlike(r"\p{L}"))


def train(labelled: DataFrame, per_language: int = 512, lang_col: str = "lang", text_col: str = "text") -> LanguageModel | None:
    """Fits a model on at most ``per_language`` distinct texts of each language, chosen by the texts' hashes.

    Every labelled row is considered.  Rows with a null language or text are left
    out; without any row there is no model.  The driver gets 8 KB for each chosen
    text, however long it is.
    """
    rows = labelled_texts(labelled, lang_col, text_col).withColumn("hash", F.xxhash64("text"))
    # The smallest hash in each of many bins: a bounded choice that many copies of a text can't fill.
    bins = rows.groupBy("lang", F.pmod("hash", F.lit(per_language)).alias("bin")).agg(F.min("hash").alias("hash"))
    chosen = rows.join(F.broadcast(bins.select("lang", "hash")), ["lang", "hash"], "left_semi")

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column(2):
                present = np.zeros(1 << BITS, np.uint8)
                presence(text.as_py(), present)
                packed.append(np.packbits(present).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["lang", "hash", "flags"])

    each = chosen.select("lang", "hash", "text").mapInArrow(flags, "lang string, hash long, flags binary")
    found = each.groupBy("lang", "hash").agg(F.min("flags").alias("flags")).orderBy("hash", "lang").collect()
    return fit([bytes(r["flags"]) for r in found], [r["lang"] for r in found]) if found else None


def texts_with_n_grams(rows: DataFrame, languages: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """How many texts of ``rows (lang, text)`` have each n-gram, a row for each language, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((len(languages), (1 << BITS) + 1), np.int64)  # the last column counts all texts
        flags = np.ones(texts.shape[1], np.uint8)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                flags[:-1] = 0
                presence(text.as_py(), flags)
                texts[languages.index(lang.as_py())] += flags
        parts = [(k, start, texts[k, start : start + PART].tobytes()) for k in range(len(languages)) for start in range(0, texts.shape[1], PART)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["lang", "start", "texts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int64) for part in table.column("texts"))
        return table.slice(0, 1).set_column(2, "texts", pa.array([total.tobytes()]))

    schema = "lang long, start long, texts binary"
    found = rows.select("lang", "text").mapInArrow(count, schema).groupBy("lang", "start").applyInArrow(add, schema)
    total = np.zeros((len(languages), (1 << BITS) + 1), np.int64)
    for lang, start, part in found.collect():
        total[lang, start : start + PART] = np.frombuffer(part, np.int64)
    return total[:, :-1], total[:, -1]


def least_common_shares(labelled: DataFrame, model: LanguageModel | None, lang_col: str = "lang", text_col: str = "text") -> CommonNGrams | None:
    """The common n-grams of each language of ``model``, and the share of them from which a text counts as written in it.

    Both come from all texts of ``labelled``, the table that the model was trained on.
    Each text is measured against the others of its language, as a new text would be.
    The limit lies three times as far below the median as the lowest twentieth begins,
    and never above MOST_ASKED.  A language with a single text has
    nothing to measure by, and rejects no text.
    """
    if model is None:
        return None
    rows = labelled_texts(labelled, lang_col, text_col)
    texts, sizes = texts_with_n_grams(rows, model.languages)
    enough = np.maximum(1, COMMON * sizes)[:, None]
    others = dict(zip(model.languages, (texts >= enough + 1)[:, None]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [round(common_share(text.as_py(), others[lang.as_py()]) * STEPS) for lang, text in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shares, pa.int64())], names=["lang", "share"])

    measured = rows.mapInArrow(measure, "lang string, share long").groupBy("lang", "share").count().orderBy("share").collect()
    least = {}
    for lang in model.languages:
        shares, counts = np.array([(r["share"], r["count"]) for r in measured if r["lang"] == lang]).T
        low, middle = (shares[np.searchsorted(np.cumsum(counts), q * counts.sum())] / STEPS for q in (0.05, 0.5))
        least[lang] = float(min(max(middle - 3 * (middle - low), 0), MOST_ASKED))
    return CommonNGrams(texts >= enough, least)


def scored(texts: pa.Array, model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """The best language and its score, from 0 to 1, of each text."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
    rows = np.flatnonzero(known.to_numpy(zero_copy_only=False))
    flags = np.zeros((BATCH, 1 << BITS), np.float32)
    for start in range(0, len(rows) if model else 0, BATCH):
        part = rows[start : start + BATCH]
        flags[:] = 0
        for k, row in enumerate(part.tolist()):
            presence(texts[row].as_py(), flags[k])
        product = flags[: len(part)] @ model.weights
        values = product[:, :-1] / np.sqrt(np.maximum(product[:, -1:], 1))
        best = values.argmax(axis=1)
        scores[part] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        for row, k in zip(part.tolist(), best.tolist()):
            names[row] = model.languages[k]
    return names, scores


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``id_col, lang_pred, score``.

    A null text, one without a letter, or any text without a model is ``und``
    with score 0.  Every row gives one row; other columns are left out.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = scored(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def keep_identified(
    docs: DataFrame, model: LanguageModel | None, common: CommonNGrams | None, least: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a known language with at least this score.

    ``common`` is what :func:`least_common_shares` gives; a text with a smaller share of
    common n-grams than its best language asks is in none of the known ones.  Without a model
    there are no languages to tell apart, and every text with a letter stays.
    """
    if model is None:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            names, scores = scored(texts, model)
            kept = [
                name != UNKNOWN and score >= least and common_share(texts[i].as_py(), common.flags) >= common.least[name]
                for i, (name, score) in enumerate(zip(names, scores.tolist()))
            ]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
