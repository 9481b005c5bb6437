"""Plan shape: built-in expressions only, pruned scans, and the expected shuffles."""

from __future__ import annotations

import pytest

from oddpairs.plans import landing
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The physical plan; for an executed adaptive plan, its final part only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        landing.odd_occurrences_all,
        landing.parse_pairs_lenient,
        landing.rejected_line_report,
        landing.hot_keys_top20,
        landing.object_line_profile,
        landing.odd_pairs,
    ],
)
def test_no_python_evaluation(spark, tables, job):
    text = plan_text(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_flagship_scans_three_columns_and_shuffles_twice(spark, tables):
    df = landing.odd_occurrences_all(spark, tables)
    df.collect()
    text = plan_text(df)
    assert "ReadSchema: struct<object_id:bigint,line_no:int,line:string>" in text or (
        "object_id:bigint,line_no:int,line:string" in text
    )
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in text


def test_typed_table_jobs_read_only_needed_columns(spark, tables):
    text = plan_text(landing.odd_pairs(spark, tables))
    assert "load_batch" not in text.split("ReadSchema")[1].split("\n")[0]


def test_prefix_selection_reaches_the_scan(spark, tables):
    text = plan_text(landing.scan_prefix_lines(spark, tables))
    assert "StringStartsWith(object_key," in text
    assert "EqualTo(bucket,landing)" in text
    assert "ReadSchema: struct<object_id:bigint,bucket:string,object_key:string>" in text


def test_strict_failure_fires_under_count(spark, tables):
    with pytest.raises(Exception, match="malformed data line"):
        landing.parse_pairs_strict(spark, tables).count()
    with pytest.raises(Exception, match="malformed data line"):
        landing.odd_occurrences_one(spark, tables).collect()


@pytest.mark.parametrize(
    "job,scans,shuffles",
    [(landing.duplicate_deliveries, 1, 1), (landing.odd_pairs_per_folder, 2, 5), (landing.parity_changelog, 2, 6)],
)
def test_scans_and_shuffles_without_broadcasts(spark, tables, job, scans, shuffles):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, tables)
        df.collect()
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (text.count("FileScan parquet"), text.count("Exchange hashpartitioning")) == (scans, shuffles)
