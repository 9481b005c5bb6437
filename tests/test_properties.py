"""Properties of the parity answer against a brute-force count, on generated lines."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oddpairs.plans import jobs as J

NUMBERS = st.one_of(st.integers(0, 30).map(str), st.just(""), st.just("007"))
DATA_LINE = st.tuples(NUMBERS, st.sampled_from([",", "\t"]), NUMBERS).map(lambda t: "".join(t))
HEADER = st.sampled_from(["key,value", "a\tb", "", "x"])
LINES = st.lists(st.one_of(DATA_LINE, DATA_LINE, HEADER), min_size=0, max_size=40)


def expected_odd(lines: list[str]) -> set[tuple[int, int]]:
    counts: Counter = Counter()
    for line in lines:
        if not line or line[0] not in "0123456789,\t":
            continue
        sep = "," if "," in line else "\t"
        k, v = line.split(sep)
        counts[(int(k or 0), int(v or 0))] += 1
    return {p for p, n in counts.items() if n % 2 == 1}


def table(spark, files):
    rows = [(f, i + 1, line) for f, lines in enumerate(files) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "object_id bigint, line_no int, line string")


def odd(df):
    return {(r["key"], r["value"]) for r in df.collect()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LINES, st.integers(1, 3), st.randoms(use_true_random=False))
def test_matches_brute_force_whatever_order_and_files(spark, lines, n_files, rnd):
    shuffled = list(lines)
    rnd.shuffle(shuffled)
    files = [shuffled[i::n_files] for i in range(n_files)]
    want = expected_odd(lines)
    assert odd(J.odd_occurrences_all(table(spark, files))) == want
    assert odd(J.odd_occurrences(table(spark, files), "strict", "all")) == want


@SETTINGS
@given(LINES)
def test_doubling_the_input_empties_the_answer(spark, lines):
    assert odd(J.odd_occurrences_all(table(spark, [lines, lines]))) == set()


@SETTINGS
@given(LINES, DATA_LINE)
def test_adding_a_line_twice_changes_nothing(spark, lines, extra):
    before = odd(J.odd_occurrences_all(table(spark, [lines])))
    after = odd(J.odd_occurrences_all(table(spark, [lines + [extra, extra]])))
    assert before == after
