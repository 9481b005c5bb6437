"""Jobs on a small landing folder made up for the test, with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from oddpairs.operators import reports as R
from oddpairs.plans import landing

OBJECTS = [
    (1, "landing", "batch/a.csv", 50, datetime(2026, 1, 1, 8), datetime(2026, 1, 1, 8, 10)),
    (1, "landing", "batch/a.csv", 50, datetime(2026, 1, 1, 8), datetime(2026, 1, 1, 8, 10)),
    (2, "landing", "batch/b.TSV.gz", 40, datetime(2026, 1, 1, 8), datetime(2026, 1, 2, 8)),
    (3, "landing", "batch/_tmp.csv", 10, datetime(2026, 1, 1, 8), datetime(2026, 1, 5, 8, 30, 1, 900000)),
    (4, "landing", "batch/empty.csv", 0, datetime(2026, 1, 1, 8), datetime(2026, 1, 1, 8, 59, 59)),
]
# Some lines are deliberately malformed; object 9 is in no listing, and its last line was delivered twice.
LINES = {
    1: ["\ufeffkey,value\r", "1,5\r", "1\t5\r", "2,\r", "note\r", "\r"],
    2: [",9", "3,4", "3,4,x", "7", "8\tz"],
    3: ["1,5"],
    9: ["1,5", "1,5"],
}
ROWS = [(i, n, line) for i, lines in LINES.items() for n, line in enumerate(lines, start=1)] + [(9, 2, "1,5")]
TEXTS = [(100, "k,v\r\n4,4\n"), (101, None)]
PAIRS = [(1, 1, 1), (1, 1, 1), (1, 2, 1), (None, 3, 1), (2, None, 2), (None, None, 2), (3, 1, 2), (3, 2, 2), (4, 5, 2), (4, 5, 2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing"))
    schema = "object_id bigint, bucket string, object_key string, size_bytes bigint, last_modified timestamp_ntz, arrived_at timestamp_ntz"
    spark.createDataFrame(OBJECTS, schema).write.parquet(f"{path}/store_objects.parquet")
    spark.createDataFrame(ROWS, "object_id bigint, line_no int, line string").write.parquet(f"{path}/object_lines.parquet")
    spark.createDataFrame(TEXTS, "object_id bigint, content string").write.parquet(f"{path}/object_texts.parquet")
    spark.createDataFrame(PAIRS, "key int, value int, load_batch bigint").write.parquet(f"{path}/kv_pairs.parquet")
    return path


EXPECTED = {
    "keep_digit_lines": [
        (1, 2, "1,5"), (1, 3, "1\t5"), (1, 4, "2,"), (2, 1, "0,9"), (2, 2, "3,4"), (2, 3, "3,4,x"), (2, 4, "7"), (2, 5, "8\tz"),
        (3, 1, "1,5"), (9, 1, "1,5"), (9, 2, "1,5"),
    ],
    "split_fields": [
        (1, 1, ["key", "value"], 2), (1, 2, ["1", "5"], 2), (1, 3, ["1", "5"], 2), (1, 4, ["2", ""], 2), (1, 5, ["note"], 1), (1, 6, [""], 1),
        (2, 1, ["", "9"], 2), (2, 2, ["3", "4"], 2), (2, 3, ["3", "4", "x"], 3), (2, 4, ["7"], 1), (2, 5, ["8", "z"], 2),
        (3, 1, ["1", "5"], 2), (9, 1, ["1", "5"], 2), (9, 2, ["1", "5"], 2),
    ],
    "detect_delimiter": [
        (1, 1, "key,value", ","), (1, 2, "1,5", ","), (1, 3, "1\t5", "\t"), (1, 4, "2,", ","), (1, 5, "note", None), (1, 6, "", None),
        (2, 1, ",9", ","), (2, 2, "3,4", ","), (2, 3, "3,4,x", ","), (2, 4, "7", None), (2, 5, "8\tz", "\t"),
        (3, 1, "1,5", ","), (9, 1, "1,5", ","), (9, 2, "1,5", ","),
    ],
    "union_inputs": ROWS[:-1] + [(100, 1, "k,v"), (100, 2, "4,4")],
    # lines, blank, headers, comma, tab, carriage returns, byte-order mark, longest
    "object_line_profile": [(1, 6, 1, 2, 3, 1, True, True, 9), (2, 5, 0, 0, 3, 1, False, False, 5), (3, 1, 0, 0, 1, 0, False, False, 3), (9, 2, 0, 0, 2, 0, False, False, 3)],
    "mid_file_headers": [(1, 5, "note")],
    "extension_mismatch": [(2, "batch/b.TSV.gz", "tsv", 3, 1)],
    "listing_duplicates": [(1, 2, True)],
    "empty_objects": [(4, "landing", "batch/empty.csv", 0)],
    "skipped_hidden_objects": [(3, "landing", "batch/_tmp.csv", 1)],
    "unlisted_line_objects": [(9, 2)],
    # Object 2 came exactly a day later, which isn't late.
    "late_arrivals": [(3, "batch/_tmp.csv", datetime(2026, 1, 1, 8), datetime(2026, 1, 5, 8, 30, 1, 900000), 4 * 86400 + 1801)],
    "arrival_volume_hourly": [(datetime(2026, 1, 1, 8), 2, 6), (datetime(2026, 1, 2, 8), 1, 5), (datetime(2026, 1, 5, 8), 1, 1)],
    # lines, headers, parsed, no delimiter, too many fields, bad integers
    "reject_summary_by_object": [(1, 6, 3, 3, 0, 0, 0), (2, 5, 0, 2, 1, 1, 1), (3, 1, 0, 1, 0, 0, 0), (9, 2, 0, 2, 0, 0, 0)],
    "parse_mode_differences": [
        (2, 3, "3,4,x", 3, 4, None, None, "too_many_fields"), (2, 4, "7", 7, None, None, None, "no_delimiter"), (2, 5, "8\tz", 8, None, None, None, "bad_integer"),
    ],
    # (1, 5) occurs five times and (3, 4) twice.
    "line_contract_violations": [(3, 0, [])],
    "combined_odd_pairs": [(0, 9), (1, 5), (2, 0), (4, 4), (7, None), (8, None)],
    # Strictly, the line 3,4,x counts for nothing, which leaves one (3, 4).
    "mode_answer_differences": [(3, None, 4)],
    "null_pair_report": [(1, 4, 1, 0, 0), (2, 6, 1, 2, 1)],
    "contract_audit": [(1, 3, 2, 1, "one"), (3, 2, 2, 2, "several"), (4, 2, 1, 0, "none")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_answers_by_hand(spark, folder, name):
    assert sorted(map(tuple, getattr(landing, name)(spark, folder).collect()), key=str) == sorted(EXPECTED[name], key=str)


def test_odd_pairs_as_of_by_hand(spark, folder):
    # Objects 1 and 2 had arrived: (1, 5) and (3, 4) twice each.
    found = landing.odd_pairs_as_of(spark, folder, datetime(2026, 1, 2, 8))
    assert sorted(map(tuple, found.collect()), key=str) == [(0, 9), (2, 0), (7, None), (8, None)]


def test_listings_that_disagree(spark):
    rows = [(5, "x", 1), (5, "x", 2), (6, None, 1), (6, None, 1), (7, "y", 1)]
    listing = spark.createDataFrame(rows, "object_id bigint, object_key string, size_bytes int")
    assert sorted(map(tuple, R.listing_duplicates(listing).collect())) == [(5, 2, False), (6, 2, True)]
