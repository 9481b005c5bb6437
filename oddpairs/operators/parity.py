"""Parity aggregates over pair tables.

A pair table has a key and a value column (``key`` and ``value`` by default,
any type).  The central fact: a value occurs an odd number of times for a key
exactly when its count is odd, so every answer here starts from the count of
each distinct pair.  That count is an algebraic aggregate: Spark computes it
partially in each map task before the shuffle, so even a key that holds a
large share of all rows sends at most one row per distinct value per task.
Per-key answers then aggregate the already reduced counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddpairs.operators.rows import keep_rows


def _is_odd(n: Column | str) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return (n % 2) == 1


def pair_counts(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, value, n)``: rows per distinct pair; NULL is a group like any other."""
    return pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def odd_pairs(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Distinct pairs occurring an odd number of times (the HAVING count % 2 = 1 query)."""
    return pair_counts(pairs, key, value).where(_is_odd("n")).drop("n")


def odd_value_per_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Every non-NULL key with its smallest non-NULL odd-count value, or NULL if none.

    Taking the smallest makes the answer repeatable when a key breaks the
    promise of a single odd value.
    """
    counts = pair_counts(pairs.where(F.col(key).isNotNull()), key, value)
    return counts.groupBy(key).agg(
        F.min(F.when(F.col(value).isNotNull() & _is_odd("n"), F.col(value))).alias(value)
    )


def resolved_keys(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """:func:`odd_value_per_key` without the keys that have no odd value."""
    return odd_value_per_key(pairs, key, value).where(F.col(value).isNotNull())


def _value_counts_by_key(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-NULL key, the sorted ``(value, n)`` entries of its non-NULL values.

    Keys whose values are all NULL keep an empty list.  The list holds one
    entry per distinct value, not one per row.
    """
    counts = pair_counts(pairs.where(F.col(key).isNotNull()), key, value)
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("n").alias("n")))
    return counts.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def values_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, values)``: all non-NULL values of each key, ascending, repeats included.

    Counts are gathered per distinct value and expanded only in the output
    row, so the shuffle carries one entry per distinct value.
    """
    grouped = _value_counts_by_key(pairs, key, value)
    expanded = F.flatten(
        F.transform("entries", lambda e: F.array_repeat(e["v"], e["n"].cast("int")))
    )
    return grouped.select(key, expanded.alias("values"))


def value_histogram(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, histogram)``: map from each non-NULL value of a key to its row count."""
    grouped = _value_counts_by_key(pairs, key, value)
    return grouped.select(key, F.map_from_entries("entries").alias("histogram"))


def xor_shortcut(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, xor_value)`` for keys with an odd number of non-NULL rows.

    XOR cancels every value that occurs an even number of times, so when a key
    has exactly one odd-count value the XOR is that value.  One partial
    aggregate and no per-pair state: the cheapest answer when the promise holds.
    """
    clean = pairs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return (
        clean.groupBy(key)
        .agg(F.bit_xor(value).alias("xor_value"), F.count(F.lit(1)).alias("_n"))
        .where(_is_odd("_n"))
        .drop("_n")
    )


def contract_audit(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key with a non-NULL value: rows, distinct values, odd-count values and a status.

    ``status`` is ``none``, ``one`` or ``several`` odd-count values.
    """
    counts = pair_counts(
        pairs.where(F.col(key).isNotNull() & F.col(value).isNotNull()), key, value
    )
    audit = counts.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(_is_odd("n")).alias("n_odd_values"),
    )
    status = (
        F.when(F.col("n_odd_values") == 0, F.lit("none"))
        .when(F.col("n_odd_values") == 1, F.lit("one"))
        .otherwise(F.lit("several"))
    )
    return audit.withColumn("status", status)


def odd_value_lists(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key (NULL keys and values left out): ``n_odd_values`` and ``odd_values`` ascending."""
    counts = pair_counts(
        keep_rows(pairs, F.col(key).isNotNull() & F.col(value).isNotNull()), key, value
    )
    return counts.groupBy(key).agg(
        F.count_if(_is_odd("n")).alias("n_odd_values"),
        F.sort_array(F.collect_list(F.when(_is_odd("n"), F.col(value)))).alias("odd_values"),
    )


def contract_violations(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys whose number of odd-count values is not exactly one, with those values."""
    return odd_value_lists(pairs, key, value).where(F.col("n_odd_values") != 1)
