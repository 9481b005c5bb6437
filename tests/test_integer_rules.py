"""The integer readers against plain-Python statements of their rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oddpairs.functions.integers import JAVA_WHITESPACE, LENIENT_TRIM, lenient_int, strict_int

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Characters that exercise the rules: digits, signs, dots, trimmed and untrimmed
# spaces, control characters, a no-break space, an em space, an Arabic-Indic digit.
ALPHABET = "0123456789+-. \t\x00\x1f\x7fa\u00a0\u2003\u0661"
FIELDS = st.one_of(
    st.text(alphabet=ALPHABET, max_size=12),
    st.integers(-(2**33), 2**33).map(str),
    st.tuples(st.integers(-(2**31), 2**31), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]}"),
)


def lenient_rule(s: str) -> int | None:
    t = s.strip(LENIENT_TRIM)
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t, flags=re.ASCII)
    if m is None or (m.group(2) == "" and m.group(3) is None):
        return None
    v = int(m.group(1) + "0" + m.group(2))
    return v if INT_MIN <= v <= INT_MAX else None


def strict_rule(s: str) -> int | None:
    t = s.strip(JAVA_WHITESPACE)
    if t == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) is None:
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FIELDS, min_size=20, max_size=150))
def test_readers_follow_their_rules(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    got = df.select(lenient_int("f").alias("l"), strict_int("f").alias("s")).collect()
    for field, row in zip(fields, got):
        assert row["l"] == lenient_rule(field), field
        assert row["s"] == strict_rule(field), field
