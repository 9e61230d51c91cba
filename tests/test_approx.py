"""Approximate jobs against exact answers computed the slow way."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.timeseries import pct_change
from tidemark.plans import reads
from tidemark.sources import responses as resp
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_dates_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    approx = {r.series_id: r.n_dates_approx for r in reads.approx_distinct_dates(spark, d).collect()}
    rows = resp.to_bronze_rows(resp.explode_observations(read_table(spark, d, "api_responses")))
    exact = {r.series_id: r.n for r in
             rows.groupBy("series_id").agg(F.count_distinct("ref_date").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for sid, n in exact.items():
        assert abs(approx[sid] - n) <= 0.05 * n, (sid, approx[sid], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.series_id: r for r in reads.approx_change_quantiles(spark, d).collect()}
    silver = read_table(spark, d, "series_daily").select("series_id", "ref_date", "value_num")
    changes = pct_change(silver, "value_num", by=("series_id",)).where(F.col("pct_change").isNotNull())
    exact = {}
    for r in changes.select("series_id", F.abs("pct_change").cast("double").alias("c")).collect():
        exact.setdefault(r.series_id, []).append(r.c)
    assert got.keys() == exact.keys()
    for sid, values in exact.items():
        values.sort()
        n = len(values)
        assert got[sid].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[sid][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (sid, col)
