"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder, reads the whole table it needs
(``documents``, ``pages`` or ``embeddings``) and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddpairs.llm import byte_bpe, language, near_copies, near_vectors, packing, passages, private, quality, shards, token_counts, urls


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that language models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the texts that aren't held out."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.filter(~held_out(docs["doc_id"])))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge_documents(read(spark, folder, "documents")).select("doc_id", *counts, "failed_rules")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the rules or else the model."""
    return urls.judge_urls(read(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 16 with nearly equal bytes, and its place in it."""
    found = shards.assign_shards(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read(spark, folder, "documents")))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets, and how many there are."""
    return private.replace_private(read(spark, folder, "documents"), private.session_key(spark))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.group_near_copies(read(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal vectors that every embedding belongs to, and whether it stays."""
    return near_vectors.group_near_vectors(read(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the text without them."""
    found = passages.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
