"""Running totals over an ordered column, computed in parallel.

A window ordered over a whole table runs in a single task.  Instead, rows are
cut into ranges of the order column; each range's totals are summed (one row
per range, a bounded table), the ranges' offsets come from a window over
those few rows, and each range then runs its own window and adds its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of ranges; the offset table has at most this many rows.
RANGES = 1024


def running_totals(
    df: DataFrame,
    order_col: str,
    cols: list[str],
    ranges: int = RANGES,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``running_<c>`` for each column: its sum over rows with ``order_col`` <= this row's.

    ``order_col`` must be a non-NULL integer column, unique per row.  Its
    smallest and largest values are read from ``bounds_from`` when given (a
    cheap source of the same values, such as the base table), else from ``df``.
    """
    source = df if bounds_from is None else bounds_from
    bounds = source.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.select("*", *[F.lit(0).cast("bigint").alias(f"running_{c}") for c in cols])
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // ranges))
    ranged = df.withColumn("_range", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = ranged.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_o_{c}")).cast("bigint").alias(f"running_{c}") for c in cols],
    )
