"""Windows and the pivot on small made-up series."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import gold, silver
from tidemark.operators import timeseries


def months(n, start="2020-01-01"):
    y, m = int(start[:4]), int(start[5:7])
    out = []
    for _ in range(n):
        out.append(f"{y:04d}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_rolling_sum_counts_rows_not_months(spark):
    days = months(15)
    del days[5]  # a missing month
    rows = [(433, day, i + 1) for i, day in enumerate(days)]
    out = timeseries.rolling_sum(silver(spark, rows)).orderBy("ref_date").collect()
    assert [int(r.sum_12) for r in out] == [1, 3, 6, 10, 15, 21, 28, 36, 45, 55, 66, 78, 90, 102]


def test_macro_indicators_rows_and_partial_sums(spark):
    rows = [(433, day, i + 1) for i, day in enumerate(months(3))]
    rows += [(1, "2020-01-01", 5.0), (999, "2019-12-31", 7), (432, "2020-02-01", None)]
    out = {r.ref_date: r for r in timeseries.macro_indicators(silver(spark, rows)).collect()}
    assert len(out) == 4
    unmapped = out[dt.date(2019, 12, 31)]
    assert all(unmapped[c] is None for c in ("selic_meta_aa", "usd_brl_ptax", "ipca_mm", "ipca_12m"))
    assert out[dt.date(2020, 1, 1)].usd_brl_ptax == Decimal("5")
    assert out[dt.date(2020, 3, 1)].ipca_12m == Decimal("6")
    assert out[dt.date(2020, 2, 1)].selic_meta_aa is None


def test_forward_fill_reaches_seven_rows(spark):
    days = [(dt.date(2020, 1, 1) + dt.timedelta(days=30 * i)).isoformat() for i in range(10)]
    rows = [(day, None, None, 5 if i == 0 else None, None, None) for i, day in enumerate(days)]
    out = timeseries.forward_fill(gold(spark, rows)).orderBy("ref_date").collect()
    assert [r.usd_brl_ptax_ff for r in out] == [Decimal("5")] * 8 + [None, None]


def test_forward_fill_equals_lag_chain(spark):
    rows = []
    for sid in (1, 2):
        for i in range(40):
            day = (dt.date(2021, 1, 1) + dt.timedelta(days=i)).isoformat()
            rows.append((sid, day, None if (i * 7 + sid) % 3 else i))
    df = silver(spark, rows)
    w = Window.partitionBy("series_id").orderBy("ref_date")
    chain = F.coalesce(F.col("value_num"), *[F.lag("value_num", k).over(w) for k in range(1, 8)])
    want = df.select("series_id", "ref_date", chain.alias("value_ff"))
    got = timeseries.forward_fill(df, [("value_num", "value_ff")], by=("series_id",))
    assert sorted(got.select("series_id", "ref_date", "value_ff").collect()) == sorted(want.collect())


def test_pivot_equals_join_chain_and_ignores_partitioning(spark):
    rows = [(sid, (dt.date(2022, 1, 1) + dt.timedelta(days=i)).isoformat(), i * sid)
            for sid in (1, 11, 432, 433, 5) for i in range(0, 30, sid % 4 + 1)]
    df = silver(spark, rows)
    spine = timeseries.date_spine(df)
    joined = spine
    for sid, name in ((432, "selic_meta_aa"), (11, "selic_diaria_ad"), (1, "usd_brl_ptax"),
                      (433, "ipca_mm")):
        joined = joined.join(timeseries.series_slice(df, sid, name), "ref_date", "left")
    assert sorted(timeseries.pivot_series(df).collect()) == sorted(joined.collect())
    assert sorted(timeseries.pivot_series(df.repartition(7)).collect()) == \
        sorted(timeseries.pivot_series(df.coalesce(1)).collect())


def test_latest_observation_skips_nulls(spark):
    rows = [(1, "2024-01-01", 4.0), (1, "2024-01-02", None), (1, "2024-01-03", 4.2),
            (1, "2024-01-04", None), (2, "2024-01-01", 3.0)]
    got = {r.series_id: r for r in timeseries.latest_observation(silver(spark, rows)).collect()}
    assert (str(got[1].ref_date), got[1].value_num, got[1].prev_value) == \
        ("2024-01-03", Decimal("4.2"), Decimal("4"))
    assert got[2].prev_value is None
