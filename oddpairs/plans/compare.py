"""Comparing the answers of the two parse modes, per key.

Before publishing, a team chooses between the lenient answer (every line
counts, unreadable fields become NULL) and the strict answer over well-formed
lines (malformed lines quarantined).  This report lists the keys on which the
choice matters: those whose smallest odd-count value differs between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.plans.jobs import LENIENT, STRICT
from oddpairs.plans.runs import parsed_lines_both_modes


def mode_answer_differences(lines: DataFrame) -> DataFrame:
    """``(key, lenient_value, strict_value)`` for keys whose two answers differ (NULL-safe).

    A value is the key's smallest non-NULL one with an odd count.  A key present in
    one answer only appears with NULL on the other side.  Each line is read and
    parsed once; its two pairs are counted side by side.
    """
    answers = F.array(
        F.struct(F.lit(LENIENT).alias("mode"), F.col("lk").alias("key"), F.col("lv").alias("value")),
        F.struct(F.lit(STRICT).alias("mode"), F.col("sk").alias("key"), F.col("sv").alias("value")),
    )
    # A malformed line has no strict key, and pairs without a key are left out.
    pairs = parsed_lines_both_modes(lines).select(F.inline(answers))
    odd = pairs.where(F.col("key").isNotNull()).groupBy("mode", "key", "value").agg(F.count("*").alias("n")).where("n % 2 = 1")
    value = {mode: F.min(F.when(F.col("mode") == mode, F.col("value"))) for mode in (LENIENT, STRICT)}
    both = odd.groupBy("key").agg(value[LENIENT].alias("lenient_value"), value[STRICT].alias("strict_value"))
    return both.where(~F.col("lenient_value").eqNullSafe(F.col("strict_value")))
