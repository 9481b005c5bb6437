"""Statistics against exact answers: sketches within their bounds, samples repeatable."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from oddpairs.operators import stats as S
from oddpairs.plans import landing
from oddpairs.sources import landing as src
from tests.conftest import data_dir


def test_approx_distinct_within_five_percent(spark):
    kv = src.kv_pairs(spark, data_dir("sf0.01"))
    est = S.approx_distinct_keys(kv).first()
    exact_keys = kv.where("key IS NOT NULL").select("key").distinct().count()
    exact_pairs = kv.where("key IS NOT NULL AND value IS NOT NULL").select("key", "value").distinct().count()
    assert abs(est["n_keys"] - exact_keys) <= 0.05 * exact_keys
    assert abs(est["n_pairs"] - exact_pairs) <= 0.05 * exact_pairs


def test_heavy_keys_exact_shares(spark):
    rows = [(7, i % 64) for i in range(3000)] + [(i, 1) for i in range(100, 5100)] + [(13, 1)] * 300
    rows += [(None, 1)] * 50
    kv = spark.createDataFrame(rows, "key int, value int")
    total = len(rows) - 50
    got = {r["key"]: r["share"] for r in S.approx_heavy_keys(kv).collect()}
    assert set(got) == {7, 13}
    assert math.isclose(got[7], 3000 / total) and math.isclose(got[13], 300 / total)


def test_heavy_keys_on_the_pair_table(spark):
    kv = src.kv_pairs(spark, data_dir("sf0.01"))
    total = kv.where("key IS NOT NULL").count()
    counts = {r["key"]: r["count"] / total for r in kv.where("key IS NOT NULL").groupBy("key").count().collect()}
    got = {r["key"]: r["share"] for r in S.approx_heavy_keys(kv).collect()}
    assert {k for k, s in counts.items() if s >= 0.01} <= set(got)
    assert all(counts[k] >= 0.009 and abs(s - counts[k]) <= 0.1 * counts[k] for k, s in got.items())


def test_sample_is_bernoulli_and_repeatable(spark):
    tables = data_dir("sf0.01")
    n = src.object_lines(spark, tables).select("object_id", "line_no").distinct().count()
    a = landing.sample_lines(spark, tables, 0.05, seed=3)
    b = landing.sample_lines(spark, tables, 0.05, seed=3)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    expected, sd = 0.05 * n, math.sqrt(n * 0.05 * 0.95)
    assert abs(len(rows_a) - expected) <= 4 * sd
    assert len({(r[0], r[1]) for r in rows_a}) == len(rows_a)
    other = landing.sample_lines(spark, tables, 0.05, seed=4).collect()
    assert sorted(map(tuple, other)) != rows_a


def test_object_size_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    sizes = sorted(
        r["n"]
        for r in src.object_lines(spark, tables)
        .select("object_id", "line_no")
        .distinct()
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    got = landing.object_size_quantiles(spark, tables).first()
    assert got["n_objects"] == len(sizes) and got["max"] == sizes[-1]
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        ranks = [i for i, s in enumerate(sizes) if s == got[name]]
        target = q * len(sizes)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(sizes) + 1


def test_top_keys_against_brute_force(spark):
    pairs = spark.createDataFrame(
        [(5, 1)] * 4 + [(3, 1)] * 4 + [(9, 1)] * 2 + [(None, 1)] * 9 + [(1, 1)], "key int, value int"
    )
    got = [(r["rank"], r["key"], r["n_lines"]) for r in S.top_keys(pairs, 3).collect()]
    assert got == [(1, 3, 4), (2, 5, 4), (3, 9, 2)]
