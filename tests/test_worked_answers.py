"""Answers worked out by hand on small files made up for the tests."""

from __future__ import annotations

import os

from oddpairs.plans import uploads as U


def line_table(spark, files):
    rows = [(i, n, line) for i, lines in files.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "object_id bigint, line_no int, line string")


def test_a_file_uploaded_again_counts_once(spark):
    lines = line_table(spark, {
        1: ["bin,part", "4,9", "4,9", "4,9"],
        2: ["\ufeffbin,part\r", "4,9\r", "4,9\r", "4,9\r"],  # the same file with a mark and other line ends
        3: ["Bin,part", "4,9"],  # another header: another file
        4: ["4,9", "6,"],
        5: ["6,", "4,9"],  # another order: another file
    })
    # (4, 9): 3 + 1 + 1 + 1 lines; (6, 0): 2 lines
    assert U.odd_pairs_without_reuploads(lines).collect() == []
    more = lines.union(line_table(spark, {6: ["6,0"], 7: ["6,0"]})).union(lines)  # and every line delivered twice
    assert [tuple(r) for r in U.odd_pairs_without_reuploads(more).collect()] == [(6, 0)]


def test_sources_of_keys_with_several_odd_values(spark):
    lines = line_table(spark, {1: ["h", "5,1", "5,2", "5,2", "8,3"], 2: ["5,2", "5,1", "5,1"], 3: ["5,x", "8,4", "8,4"]})
    listing = spark.createDataFrame([(1, "a.csv"), (1, "a.csv")], "object_id bigint, object_key string")
    # Key 5 has 1 (once in file 1, twice in file 2) and 2 (twice, then once); key 8 only 3.
    got = sorted(tuple(r) for r in U.odd_value_sources(lines, listing).collect())
    assert got == [(5, 1, 1, "a.csv", 1), (5, 2, 2, None, 1)]


def test_a_broken_file_is_held_back_whole(spark, tmp_dir):
    # file 2 is deliberately malformed
    lines = line_table(spark, {1: ["k,v", "1,5", "1,3"], 2: ["1,2", "7,7", "9,9,9", "oops", "3"], 3: ["x,y", ""]})
    path = os.path.join(tmp_dir, "broken")
    assert [tuple(r) for r in U.strict_without_broken_files(lines, path).collect()] == [(1, 3)]
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 2)]


def test_no_lines_at_all(spark, tmp_dir):
    lines = line_table(spark, {1: ["1,2"]}).limit(0)
    assert U.odd_pairs_without_reuploads(lines).collect() == []
    assert U.strict_without_broken_files(lines, os.path.join(tmp_dir, "broken")).collect() == []


def test_repeated_deliveries_by_hand(spark):
    from oddpairs.operators.reports import duplicate_deliveries

    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (2, 1, "b"), (2, 1, "b "), (2, 1, "b")]
    lines = spark.createDataFrame(rows, "object_id bigint, line_no int, line string")
    assert sorted(tuple(r) for r in duplicate_deliveries(lines).collect()) == [(1, 1, 2, True), (2, 1, 3, False)]


def test_batch_replay_by_hand(spark):
    from oddpairs.plans.history import kv_batch_replay

    rows = [(1, 1, 1), (1, 1, 2), (1, 2, 2), (None, 3, 2), (1, 1, 3), (4, 4, 3), (4, 4, 3)]
    pairs = spark.createDataFrame(rows, "key int, value int, load_batch int")
    # after batch 1: (1,1); after 2: (1,2), (NULL,3); after 3: these and (1,1)
    assert sorted(tuple(r) for r in kv_batch_replay(pairs).collect()) == [(1, 1, 1), (2, 4, 2), (3, 7, 3)]


def test_folders_and_days_by_hand(spark):
    from datetime import date, datetime

    from oddpairs.plans.history import odd_pairs_per_folder, parity_changelog

    lines = line_table(spark, {1: ["k,v", "1,5"], 2: ["1,5", "2,6"], 3: ["1,5"], 4: ["9,9"]})
    listing = spark.createDataFrame(
        [(1, "b", "x/1", datetime(2026, 1, 1)), (2, "b", "x/2", datetime(2026, 1, 2)),
         (3, "b", "y/3", datetime(2026, 1, 2)), (4, "b", "y/_4", datetime(2026, 1, 3))],
        "object_id bigint, bucket string, object_key string, arrived_at timestamp",
    )
    folders = sorted(tuple(r) for r in odd_pairs_per_folder(listing, lines).collect())
    assert folders == [("b", "x", 2, 6), ("b", "y", 1, 5)]
    changes = sorted(tuple(r) for r in parity_changelog(listing, lines).collect())
    assert changes == [(date(2026, 1, 1), 1, 5, True), (date(2026, 1, 2), 2, 6, True), (date(2026, 1, 3), 9, 9, True)]
