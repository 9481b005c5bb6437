"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame that is stored before the next begins.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddpairs.llm import language, near_copies, packing, private, quality
from oddpairs.session import scratch_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents whose language is recognised, as learned from those with a known language."""
    model = language.train(docs)
    return language.keep_identified(docs, model, language.least_common_shares(docs, model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_copy(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets, and counts the characters anew."""
    replaced = docs.withColumn("text", private.replaced(docs["text"], key=private.session_key(spark))["text"])
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else replaced


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences: one row per piece, with its ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language identification", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder``, storing each stage's result under the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stored = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, folder)
