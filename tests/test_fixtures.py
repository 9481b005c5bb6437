"""Small hand-made inputs: four files, their answers, zero-filling and the strict parser.

Each file starts with an arbitrary header.
"""

from __future__ import annotations

from itertools import product

import pytest

from oddpairs.functions import text as T
from oddpairs.operators import lines as L
from oddpairs.operators import parse as P
from oddpairs.plans import jobs as J

# Small files made up for the test: headers, both delimiters, empty fields on either side.
COMMAS = ["stock,shelf", "12,40", "12,40", "12,41", "90,7", "15,3", "15,3", "15,3"]
TABS = ["stock\tshelf", "12\t41", "90\t7", "61\t8"]
NO_VALUE = ["a;b", "77,", "77\t", "77,", ",0", ","]
NO_KEY = ["first\tsecond", ",19", "\t19", "\t23", "0,23", "0\t23"]


def line_table(spark, *files):
    rows = [
        (object_id, line_no, line)
        for object_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, "object_id bigint, line_no int, line string")


def pairs_of(df):
    return sorted((r["key"], r["value"]) for r in df.collect())


ANSWERS = [
    ((COMMAS,), [(12, 41), (15, 3), (90, 7)]),
    ((TABS,), [(12, 41), (61, 8), (90, 7)]),
    ((COMMAS, TABS), [(15, 3), (61, 8)]),
    ((NO_VALUE,), [(77, 0)]),
    ((NO_KEY,), [(0, 23)]),
    ((NO_VALUE, TABS, NO_KEY), [(0, 23), (12, 41), (61, 8), (77, 0), (90, 7)]),
]


@pytest.mark.parametrize("files,expected", ANSWERS)
@pytest.mark.parametrize("mode", ["lenient", "strict"])
@pytest.mark.parametrize("pick", ["all", "one"])
def test_answers_in_every_mode(spark, files, expected, mode, pick):
    lines = line_table(spark, *files)
    assert pairs_of(J.odd_occurrences(lines, mode, pick)) == expected


def test_settings_are_case_insensitive(spark):
    lines = line_table(spark, COMMAS)
    assert pairs_of(J.odd_occurrences(lines, "LENIENT", "All")) == [(12, 41), (15, 3), (90, 7)]
    with pytest.raises(J.InvalidSetting):
        J.odd_occurrences(lines, "fast", "all")


def filled(spark, lines, op):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [r["line"] for r in op(df).collect()]


def test_fill_empty_key(spark):
    assert filled(spark, NO_KEY, L.fill_empty_key) == ["first\tsecond", "0,19", "0,19", "0,23", "0,23", "0\t23"]


def test_fill_empty_value(spark):
    assert filled(spark, NO_VALUE, L.fill_empty_value) == ["a;b", "77,0", "77,0", "77,0", ",0", ",0"]


def test_fill_both_sides(spark):
    assert filled(spark, ["8\t", ",", "\t", "\t31", "6,2"], L.fill_empty_fields) == ["8,0", "0,0", "0,0", "0,31", "6,2"]


def strict_rows(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    parsed = P.classify_strict(df, header_filter=False)
    return [(r["key"], r["value"], r["reason"]) for r in parsed.collect()]


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_strict_reads_every_mix_of_empty_fields(spark, delimiter):
    fields = {"": 0, "  ": 0, "5": 5, "0019": 19, " -3": -3, "2147483647": 2**31 - 1}
    pairs = list(product(fields, repeat=2))
    expected = [(fields[key], fields[value], None) for key, value in pairs]
    assert strict_rows(spark, [key + delimiter + value for key, value in pairs]) == expected


def test_strict_failures(spark):
    # malformed lines made up for the test
    assert strict_rows(spark, ["204|31", "204,n/a", "key\t31", "5,6,7"]) == [
        (None, None, "no_delimiter"), (None, None, "bad_integer"), (None, None, "bad_integer"), (None, None, "too_many_fields"),
    ]


def test_strict_integer_field(spark):
    from oddpairs.functions.integers import strict_int

    fields = ["38", "  38", "38 ", "   ", "", "x38", "3 8", "3e8"]
    df = spark.createDataFrame([(s,) for s in fields], "f string")
    got = [r[0] for r in df.select(strict_int("f")).collect()]
    assert got == [38, 38, 38, 0, 0, None, None, None]


# Lines made up for the test, many deliberately malformed.  Each row: line, lenient
# pair or None when dropped as a header, strict pair or reason.
EDGE_CASES = [
    ("1,2", (1, 2), (1, 2)),
    (",", (0, 0), (0, 0)),
    ("\t", (0, 0), (0, 0)),
    ("1,-2", (1, -2), (1, -2)),
    ("1 , 2 ", (1, 2), (1, 2)),
    ("1,2,", (1, 2), (1, 2)),
    ("007,+8", (7, 8), (7, 8)),
    ("-1,2", None, None),
    ("+1,2", None, None),
    (" 1,2", None, None),
    ('"1","2"', None, None),
    ("2020,2021", (2020, 2021), (2020, 2021)),
    ("", None, None),
    ("1, ", (1, None), (1, 0)),
    ("1,,", (1, None), (1, 0)),
    ("1,\t", (1, None), (1, 0)),
    (",,", (0, None), (0, 0)),
    ("7", (7, None), "no_delimiter"),
    ("31;4", (None, None), "no_delimiter"),
    ("1,2,3", (1, 2), "too_many_fields"),
    ("1\t2,3", (1, 2), "bad_integer"),
    ("1,n/a", (1, None), "bad_integer"),
    ("1,2147483648", (1, None), "bad_integer"),
    ("1,1.25", (1, 1), "bad_integer"),
    ("1st,2nd", (None, None), "bad_integer"),
    (",name", (0, None), "bad_integer"),
    ("١,٢", None, None),
]


@pytest.mark.parametrize("line,lenient,strict", EDGE_CASES)
def test_edge_semantics(spark, line, lenient, strict):
    df = spark.createDataFrame([(1, 1, line)], "object_id bigint, line_no int, line string")
    got_lenient = [(r["key"], r["value"]) for r in J.lenient_pairs(df).collect()]
    assert got_lenient == ([] if lenient is None else [lenient])
    classified = P.classify_strict(L.clean_lines(df)).collect()
    if strict is None:
        assert classified == []
    elif isinstance(strict, str):
        assert [(r["key"], r["value"], r["reason"]) for r in classified] == [(None, None, strict)]
    else:
        assert [(r["key"], r["value"], r["reason"]) for r in classified] == [(*strict, None)]


def test_cleaning_removes_one_bom_and_one_cr(spark):
    lines = ["\ufeff1,2\r", "1,2\r\r", "\ufeff\ufeff1,2", "x"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(T.clean_line("line")).collect()]
    assert got == ["1,2", "1,2\r", "\ufeff1,2", "x"]
    assert [r[0] for r in df.select(T.is_data_line(T.clean_line("line"))).collect()] == [
        True, True, False, False,
    ]


def test_signed_keys_option(spark):
    df = line_table(spark, ["-12,5", "+12,5", "-x,1", "3,4"])
    got = sorted((r["key"], r["value"]) for r in J.lenient_pairs(df, signed_keys=True).collect())
    assert got == [(-12, 5), (3, 4), (12, 5)]


def test_redelivered_lines_count_once(spark):
    rows = [(1, 1, "5,6"), (1, 1, "5,6"), (1, 2, "5,6"), (2, 1, "7,8")]
    df = spark.createDataFrame(rows, "object_id bigint, line_no int, line string")
    assert pairs_of(J.odd_occurrences_all(df)) == [(7, 8)]


def test_text_lines_keep_a_mark_inside_the_text(spark):
    from oddpairs.sources.lines import lines_from_column

    # a text made up for the test: a mark at the start, and one starting its third line
    texts = spark.createDataFrame([(1, "\ufeff1,2\r\n3,4\n\ufeff5,6\r7,8\n")], "object_id bigint, content string")
    lines = lines_from_column(texts)
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == ["1,2", "3,4", "\ufeff5,6", "7,8"]
    assert pairs_of(J.odd_occurrences_all(lines, bom=False)) == [(1, 2), (3, 4), (7, 8)]
