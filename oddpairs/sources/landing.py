"""Access to a landing folder: one Parquet table per name.

A landing folder holds the tables that describe stored files and their
contents.  ``store_objects`` is the listing of stored objects, ``object_lines``
every line of every object as a line reader yields it, ``object_texts`` small
files received whole, ``kv_pairs`` pairs already typed by a loader,
``published_pairs`` the last published answer and ``prefix_runs`` requests to
run the job on a prefix.  ``feed_objects`` and ``feed_lines`` are the listing and
the lines of a second feed, with object ids of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_OBJECTS = "store_objects"
OBJECT_LINES = "object_lines"
OBJECT_TEXTS = "object_texts"
KV_PAIRS = "kv_pairs"
PUBLISHED_PAIRS = "published_pairs"
PREFIX_RUNS = "prefix_runs"
FEED_OBJECTS = "feed_objects"
FEED_LINES = "feed_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def store_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE_OBJECTS)


def object_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBJECT_LINES)


def object_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBJECT_TEXTS)


def kv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, KV_PAIRS)


def published_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PUBLISHED_PAIRS)


def prefix_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PREFIX_RUNS)


def feed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_OBJECTS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)
