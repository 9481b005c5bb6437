"""Line-table operators: cleaning, header removal, zero-filling, splitting.

Each takes a DataFrame with a string column (``line`` by default) and returns a
DataFrame; other columns pass through unchanged.  All are narrow projections
or filters, so they fuse with the scan into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.functions import text as T


def clean_lines(df: DataFrame, line: str = "line", bom: bool = True) -> DataFrame:
    """Remove one leading byte-order mark (unless ``bom`` is off) and one trailing carriage return."""
    return df.withColumn(line, T.clean_line(line, bom))


def keep_data_lines(df: DataFrame, line: str = "line", signed_keys: bool = False) -> DataFrame:
    """Keep lines starting with an ASCII digit, a comma or a tab; the rest are headers.

    Numeric headers such as ``2020,2021`` cannot be told from data and stay.
    """
    return df.where(T.is_data_line(line, signed_keys))


def keep_digit_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Fill an empty key with 0, then keep lines starting with an ASCII digit.

    Keeps exactly the rows :func:`keep_data_lines` keeps, with the key filled.
    """
    return df.withColumn(line, T.fill_empty_key(line)).where(T.is_digit_start(line))


def fill_empty_value(df: DataFrame, line: str = "line") -> DataFrame:
    return df.withColumn(line, T.fill_empty_value(line))


def fill_empty_key(df: DataFrame, line: str = "line") -> DataFrame:
    return df.withColumn(line, T.fill_empty_key(line))


def fill_empty_fields(df: DataFrame, line: str = "line") -> DataFrame:
    return df.withColumn(line, T.fill_empty_fields(line))


def split_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Replace the line by ``fields`` (split at every comma and tab) and ``n_fields``."""
    fields = T.split_fields(line)
    return df.withColumn("fields", fields).withColumn(
        "n_fields", F.size("fields").cast("int")
    ).drop(line)


def detect_delimiter(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``delimiter``: comma if the line has one, else tab, else NULL."""
    return df.withColumn("delimiter", T.detect_delimiter(line))
