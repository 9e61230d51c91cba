"""Writers that share a warehouse, streams over new years, and answers in unusual JSON.

All answers are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import TS, answers, d, events, gold, silver
from tests.test_merges import mart
from tidemark.operators import alerts, timeseries
from tidemark.plans import jobs
from tidemark.sources import responses as resp
from tidemark.sources.tables import StaleTable, TableStore
from tidemark.streaming import jobs as streams


def warehouse():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_two_writers_keep_each_others_rows(spark):
    folder, wh = mart(spark, []), warehouse()
    one, two = TableStore(spark, folder, wh), TableStore(spark, folder, wh)
    one.commits(), two.commits()
    one.write_stage("a", "s", append={"dm_events": events(spark, [(901, "2030-01-01", 1, "SPIKE_UP", TS)])})
    two.write_stage("b", "s", append={"dm_events": events(spark, [(902, "2030-01-02", 1, "SPIKE_UP", TS)])})
    ids = {r.event_id for r in TableStore(spark, folder, wh).read("dm_events").collect()}
    assert {901, 902} <= ids


def test_a_stage_over_changed_tables_is_refused(spark):
    folder, wh = mart(spark, []), warehouse()
    one, two = TableStore(spark, folder, wh), TableStore(spark, folder, wh)
    seen = two.read("dm_events")
    one.write_stage("a", "s", append={"dm_events": events(spark, [(901, "2030-01-01", 1, "SPIKE_UP", TS)])})
    with pytest.raises(StaleTable):
        two.write_stage("b", "s", overwrite={"dm_events": seen})


def test_stream_takes_failures_first_then_new_years(spark):
    folder, store = mart(spark, []), None
    store = TableStore(spark, folder, warehouse())
    batches = [[(1, 1, TS, None)], [(2, 1, TS, '[{"data":"01/01/2024","valor":"4"}]'), (1, 1, TS, None)],
               [(3, 1, TS, '[{"data":"01/01/2031","valor":"5"}]')]]
    for number, rows in enumerate(batches):
        streams.ingest_batch(store, answers(spark, rows), number, "q")
    raw = {(str(r.ref_date), r.value_raw) for r in store.read("series_raw").where("series_id = 1").collect()}
    assert {("2024-01-01", "4"), ("2031-01-01", "5")} <= raw
    assert [(r.request_seq, r.reason) for r in store.read("payload_rejects").collect()] == [(1, "no_body")]


@pytest.mark.parametrize("body, found", [
    ('[{"data":"01/01/2024","valor":1}] junk', []), ('[],[]', []), ('', []),
    ('[{"data":"01/01/2024","valor":1,"valor":2}]', ["2"]),
    ('[{"data":"01/01/2024","valor":5e-4}]', ["0.0005"]), ('[{"data":"01/01/2024","valor":1e20}]', ["1" + 20 * "0"]),
    ('[{"data":"01/01/2024","valor":1.5e1}]', ["15"]), ('[{"data":"01/01/2024","valor":null}]', ["null"]),
])
def test_unusual_bodies(spark, body, found):
    rows = answers(spark, [(1, 1, TS, body), (1, 1, TS, body)])
    assert [r.valor for r in resp.explode_observations(rows).collect()] == found


def test_extreme_values_stop_nothing(spark):
    rows = alerts.spike_events(gold(spark, [("2024-01-01", 0, 0, "0.000001", 0, 0), ("2024-01-02", 0, 0, 20000, 0, 0)]))
    assert [(r.event_type, r.zscore) for r in rows.collect()] == [("SPIKE_UP", None)]
    big = silver(spark, [(1, "2024-01-01", 999999999999), (1, "2024-01-02", 999999999999)])
    assert timeseries.rolling_sum(big).orderBy("ref_date").collect()[1].sum_12 is None


def test_pivot_and_fill_by_hand(spark):
    wide = {str(r.ref_date): r for r in timeseries.macro_indicators(silver(spark, [
        (1, "2024-01-01", 5), (432, "2024-01-02", 11), (433, "2024-01-01", 1), (433, "2024-02-01", 2),
        (433, "2024-03-01", None)])).collect()}
    assert set(wide) == {"2024-01-01", "2024-01-02", "2024-02-01", "2024-03-01"}
    assert (wide["2024-01-01"].usd_brl_ptax, wide["2024-01-01"].selic_meta_aa) == (5, None)
    assert [wide[day].ipca_12m for day in sorted(wide)] == [1, None, 3, 3]


def test_history_load_fetches_and_records_no_events(spark):
    asked = spark.sparkContext.accumulator(0)

    def api(url):
        asked.add(1)
        ok = "dataInicial=01/01/2015" in url
        return (200, '[{"data":"05/01/2015","valor":"2,5"}]', None) if ok else (500, None, "wrong window")

    folder, wh = mart(spark, []), warehouse()
    before = TableStore(spark, folder, wh).read("dm_events").count()
    wide = jobs.backfill_run(spark, folder, d("2015-01-01"), TS, wh, transport=api, as_of=dt.date(2024, 1, 2))
    assert asked.value > 0 and wide.where(F.col("ref_date") == "2015-01-05").count() == 1
    assert TableStore(spark, folder, wh).read("dm_events").count() == before


def test_second_ingest_adds_no_rejects(spark):
    folder, wh = mart(spark, [(1, 1, TS, "<html>"), (2, 1, TS, '[{"data":"31/02/2024","valor":"1"}]')]), warehouse()
    counts = []
    for hour in (11, 12):
        jobs.ingest_bronze(spark, folder, TS.replace(hour=hour), wh)
        counts.append(TableStore(spark, folder, wh).read("payload_rejects").count())
    assert counts == [2, 2]
