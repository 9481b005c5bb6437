"""Merging into the published table, the change list, quarantine and run requests."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from oddpairs.plans import publish as PU
from oddpairs.plans import quarantine as QU
from oddpairs.plans.jobs import lenient_pairs, odd_occurrences_all
from oddpairs.operators import parity as Q

LINES = "object_id bigint, line_no int, line string"


def pairs(df):
    return sorted(((r["key"], r["value"]) for r in df.collect()), key=str)


def test_merge_is_symmetric_difference_and_idempotent(spark, tmp_dir):
    published = spark.createDataFrame(
        [(1, 2, datetime(2026, 1, 1), 1), (1, 2, datetime(2026, 1, 1), 1), (5, 5, datetime(2026, 1, 1), 1),
         (None, 3, datetime(2026, 1, 1), 1)],
        "key int, value int, published_at timestamp_ntz, publish_id bigint",
    )
    lines = spark.createDataFrame(
        [(1, 1, "1,2"), (1, 2, "7,8"), (1, 3, "x"), (1, 3, "x"), (2, 1, "1.5,abc")], LINES
    )
    root = os.path.join(tmp_dir, "published")
    first = pairs(PU.merge_published(published, lines, root))
    # (1,2) was published and is odd again: removed; (7,8) and (1,NULL) new; (5,5), (NULL,3) kept
    assert first == sorted([(5, 5), (None, 3), (7, 8), (1, None)], key=str)
    again = pairs(PU.merge_published(published, lines, root))
    assert again == first
    assert len(PU.committed_versions(spark, root)) == 1
    more = lines.unionByName(spark.createDataFrame([(3, 1, "7,8")], LINES))
    third = pairs(PU.merge_published(published, more, root))
    assert (7, 8) not in third and len(PU.committed_versions(spark, root)) == 2

    changes = PU.published_changes(published, lenient_pairs(lines))
    actions = {(r["key"], r["value"]): r["action"] for r in changes.collect()}
    assert actions[(1, 2)] == "delete" and actions[(7, 8)] == "insert"


def test_a_later_merge_parses_only_objects_with_new_lines(spark, tmp_dir, monkeypatch):
    published = spark.createDataFrame([], "key int, value int, published_at timestamp_ntz, publish_id bigint")
    lines = spark.createDataFrame([(1, 1, "1,2"), (2, 1, "3,4"), (3, 1, "k,v")], LINES)
    more = lines.unionByName(spark.createDataFrame([(2, 2, "5,6"), (4, 1, "7,8")], LINES))
    root, parsed = os.path.join(tmp_dir, "published"), []
    parse = PU.with_lenient_pair
    monkeypatch.setattr(PU, "with_lenient_pair", lambda df: parsed.append(df) or parse(df))
    PU.merge_published(published, lines, root)
    # The merges to come add to what was merged, so the rows that reach the parser are read at once.
    monkeypatch.setattr(PU, "with_lenient_pair", lambda df: parsed.append(df.select("object_id", "line_no").collect()) or parse(df))
    assert pairs(PU.merge_published(published, more, root)) == [(1, 2), (3, 4), (5, 6), (7, 8)]
    assert sorted(map(tuple, parsed[1])) == [(2, 1), (2, 2), (4, 1)]
    PU.merge_published(published, more, root)
    assert parsed[2] == []


def test_quarantine_keeps_every_data_line_once(spark, tmp_dir):
    # lines made up for the test, three of them deliberately malformed
    rows = [(1, 1, "h"), (1, 2, "1,2"), (1, 2, "1,2"), (1, 3, "1,abc"), (1, 4, "7"), (1, 5, "1,2,3"), (1, 6, ",")]
    lines = spark.createDataFrame(rows, LINES)
    path = os.path.join(tmp_dir, "q")
    typed = QU.quarantine_parse(lines, path)
    quarantine = QU.read_quarantine(spark, path)
    assert sorted((r["line_no"], r["key"], r["value"]) for r in typed.collect()) == [(2, 1, 2), (6, 0, 0)]
    assert sorted((r["line_no"], r["reason"]) for r in quarantine.collect()) == [
        (3, "bad_integer"), (4, "no_delimiter"), (5, "too_many_fields"),
    ]
    answer = QU.odd_occurrences_quarantined(lines, os.path.join(tmp_dir, "q2"))
    assert pairs(answer) == [(0, 0), (1, 2)]


def test_parity_operators_on_typed_pairs(spark):
    kv = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 6), (1, None), (2, 7), (2, 7), (None, 1), (3, None)],
        "key int, value int",
    )
    assert sorted(map(tuple, Q.odd_value_per_key(kv).collect()), key=str) == sorted(
        [(1, 6), (2, None), (3, None)], key=str
    )
    assert [tuple(r) for r in Q.resolved_keys(kv).collect()] == [(1, 6)]
    by_key = {r["key"]: r["values"] for r in Q.values_by_key(kv).collect()}
    assert by_key == {1: [5, 5, 6], 2: [7, 7], 3: []}
    hist = {r["key"]: r["histogram"] for r in Q.value_histogram(kv).collect()}
    assert hist == {1: {5: 2, 6: 1}, 2: {7: 2}, 3: {}}
    xor = {r["key"]: r["xor_value"] for r in Q.xor_shortcut(kv).collect()}
    assert xor == {1: 6}
    assert pairs(odd_occurrences_all(spark.createDataFrame([(1, 1, "1,6")], LINES))) == [(1, 6)]


def test_quarantine_of_headers_only_is_empty(spark, tmp_dir):
    from oddpairs.plans import quarantine

    schema = "object_id bigint, line_no int, line string"
    for name, rows in (("headers", [(1, 1, "stock,shelf")]), ("nothing", [])):
        path = f"{tmp_dir}/{name}"
        assert quarantine.quarantine_parse(spark.createDataFrame(rows, schema), path).count() == 0
        assert quarantine.read_quarantine(spark, path).count() == 0
