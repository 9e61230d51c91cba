"""Keyed writes through the table store: last write wins, revisions, reruns and deletes."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import TS, answers, bronze, catalog, d, events, gold, silver
from tidemark.operators import merge
from tidemark.plans import jobs
from tidemark.plans.jobs import STAGES
from tidemark.schemas import EVENTS, GOLD, SILVER, utc
from tidemark.sources.tables import TableStore


def base_folder(spark, **tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def body(*pairs):
    return json.dumps([{"data": d, "valor": v} for d, v in pairs])


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def mart(spark, answer_rows, raw_rows=(), silver_rows=(), gold_rows=(), event_rows=()):
    return base_folder(
        spark,
        series_catalog=catalog(spark, [(1, True, "daily", "https://api.example.invalid/1"),
                                       (432, True, "daily", "https://api.example.invalid/432"),
                                       (7, False, "daily", "https://api.example.invalid/7")]),
        api_responses=answers(spark, answer_rows),
        series_raw=bronze(spark, list(raw_rows)),
        series_daily=silver(spark, list(silver_rows)) if silver_rows else empty(spark, SILVER),
        dm_macro_daily=gold(spark, list(gold_rows)) if gold_rows else empty(spark, GOLD),
        dm_events=events(spark, list(event_rows)) if event_rows else empty(spark, EVENTS))


def test_last_write_wins_and_keeps_source(spark):
    folder = mart(spark, [(1, 1, TS, body(("02/01/2024", "4,80"), ("02/01/2024", "4,89")))],
                  raw_rows=[(1, "2024-01-02", "4,70", "MANUAL")])
    out = jobs.ingest_bronze(spark, folder).collect()
    assert len(out) == 1
    assert (out[0].value_raw, out[0].source) == ("4,89", "MANUAL")
    assert out[0].ingested_at.replace(tzinfo=dt.timezone.utc) == jobs.defaults.RUN_TS


def test_revisions_reach_silver_only_on_refresh(spark):
    folder = mart(spark, [], raw_rows=[(1, "2024-01-02", "4,95", ""), (1, "2024-01-03", "null", "")],
                  silver_rows=[(1, "2024-01-02", 4.89)])
    inc = {str(r.ref_date): r.value_num for r in jobs.build_silver(spark, folder).collect()}
    assert inc == {"2024-01-02": Decimal("4.89")}
    ref = {str(r.ref_date): r for r in jobs.build_silver_refresh(spark, folder).collect()}
    assert ref["2024-01-02"].value_num == Decimal("4.95") and ref["2024-01-02"].source == "BCB/SGS"
    assert "2024-01-03" not in ref


def test_pending_text_is_typed_once_it_parses(spark):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = mart(spark, [(1, 1, TS, body(("03/01/2024", "4,90")))],
                  raw_rows=[(1, "2024-01-03", "null", "BCB/SGS")])
    assert jobs.build_silver(spark, folder, warehouse=wh).count() == 0
    jobs.ingest_bronze(spark, folder, warehouse=wh)
    rows = jobs.build_silver(spark, folder, run_ts=utc(2024, 3, 2), warehouse=wh).collect()
    assert [r.value_num for r in rows] == [Decimal("4.9")]
    assert jobs.build_silver(spark, folder, run_ts=utc(2024, 3, 3), warehouse=wh).count() == 1


def test_gold_null_replaces_and_stale_dates_stay(spark):
    folder = mart(spark, [], silver_rows=[(1, "2024-01-02", None)],
                  gold_rows=[("2024-01-02", None, None, 4.5, None, None),
                             ("2023-12-31", None, None, 4.4, None, None)])
    out = {str(r.ref_date): r for r in jobs.build_gold(spark, folder).collect()}
    assert out["2024-01-02"].usd_brl_ptax is None
    assert out["2023-12-31"].usd_brl_ptax == Decimal("4.4")
    assert out["2023-12-31"].load_ts.replace(tzinfo=dt.timezone.utc) == TS


def test_alerts_twice_record_one_event(spark):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = mart(spark, [], gold_rows=[("2024-01-01", None, None, 4.0, None, None),
                                        ("2024-01-02", None, None, 4.1, None, None)],
                  event_rows=[(10, "2020-01-01", 1, "spike_up", TS)])
    jobs.detect_events(spark, folder, run_ts=utc(2024, 3, 1), warehouse=wh)
    out = jobs.detect_events(spark, folder, run_ts=utc(2024, 3, 2), warehouse=wh).collect()
    new = [r for r in out if r.event_id != 10]
    assert len(out) == 2 and len(new) == 1
    assert new[0].event_id == 11 and new[0].created_at.replace(tzinfo=dt.timezone.utc) == utc(2024, 3, 1)


def test_cascade_delete_removes_inactive_series_only(spark):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = mart(spark, [], raw_rows=[(1, "2024-01-02", "1", ""), (7, "2024-01-02", "1", ""),
                                       (99, "2024-01-02", "1", "")],
                  silver_rows=[(7, "2024-01-02", 1), (1, "2024-01-02", 1)],
                  gold_rows=[("2024-01-02", None, None, 1, None, None)])
    raw = jobs.cascade_delete(spark, folder, warehouse=wh)
    assert sorted(r.series_id for r in raw.collect()) == [1, 99]
    store = TableStore(spark, folder, wh)
    assert [r.series_id for r in store.read("series_daily").collect()] == [1]
    assert 7 not in [r.series_id for r in store.read("series_catalog").collect()]
    assert store.read("dm_macro_daily").count() == 1


def test_restart_after_each_stage_matches_one_run(spark):
    folder = mart(spark, [(1, 1, TS, body(("01/01/2024", "4,00"), ("02/01/2024", "4,10"))),
                          (2, 432, TS, body(("01/01/2024", "11,75"), ("02/01/2024", "11,25")))])
    whole = jobs.daily_run(spark, folder, warehouse=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    want = sorted(whole.collect())
    assert {r.event_type for r in want} == {"SPIKE_UP", "POLICY_CHANGE"}
    for stage in STAGES:
        wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        got = jobs.resume_after_stop(spark, folder, stop_after=stage, warehouse=wh)
        assert sorted(got.collect()) == want
        store = TableStore(spark, folder, wh)
        keys = store.read("series_raw").groupBy("series_id", "ref_date").count()
        assert keys.where(F.col("count") > 1).count() == 0


def test_unfinished_write_is_invisible(spark):
    folder = mart(spark, [], raw_rows=[(1, "2024-01-02", "1", "")])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, folder, wh)
    # A version folder written without its commit record, as a stopped job leaves it.
    bronze(spark, [(5, "2024-01-05", "9", "")]).write.parquet(f"{wh}/series_raw/stopped")
    assert [r.series_id for r in store.read("series_raw").collect()] == [1]
    assert store.finished_stages("any-run") == set()


def test_second_merge_rewrites_only_touched_years(spark):
    from tidemark.sources.tables import year_of_path
    folder = mart(spark, [(1, 1, TS, body(("02/01/2024", "4,89")))],
                  raw_rows=[(1, "2023-06-01", "4,00", "MANUAL"), (1, "2024-01-02", "4,70", "MANUAL")])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.ingest_bronze(spark, folder, run_ts=utc(2024, 3, 1), warehouse=wh)
    store = TableStore(spark, folder, wh)
    first = store.paths("series_raw")
    assert sorted(year_of_path(p) for p in first) == [2023, 2024]
    store.write_stage("load", "answers", overwrite={
        "api_responses": answers(spark, [(2, 1, TS, body(("01/06/2023", "4,10")))])})
    out = jobs.ingest_bronze(spark, folder, run_ts=utc(2024, 3, 2), warehouse=wh)
    got = {str(r.ref_date): (r.value_raw, r.source) for r in out.collect()}
    assert got == {"2023-06-01": ("4,10", "MANUAL"), "2024-01-02": ("4,89", "MANUAL")}
    second = TableStore(spark, folder, wh).paths("series_raw")
    kept = [p for p in second if year_of_path(p) == 2024]
    assert kept == [p for p in first if year_of_path(p) == 2024]
    assert [p for p in second if year_of_path(p) == 2023] != [p for p in first if year_of_path(p) == 2023]
    assert out.columns == ["series_id", "ref_date", "value_raw", "payload_json", "source", "ingested_at"]


def test_rerun_changes_only_load_times(spark):
    folder = mart(spark, [(1, 1, TS, body(("01/01/2024", "4,00"), ("02/01/2024", "4,10"))),
                          (2, 432, TS, body(("01/01/2024", "11,75"), ("02/01/2024", "11,25")))])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(jobs.daily_run(spark, folder, run_ts=utc(2024, 3, 1), warehouse=wh).collect())
    store = TableStore(spark, folder, wh)
    snap = {n: sorted(tuple(r) for r in store.read(n).drop(*drop).collect())
            for n, drop in (("series_raw", ["ingested_at"]), ("series_daily", ["load_ts"]),
                            ("dm_macro_daily", ["load_ts"]))}
    second = sorted(jobs.daily_run(spark, folder, run_ts=utc(2024, 3, 2), warehouse=wh).collect())
    assert second == first
    store = TableStore(spark, folder, wh)
    for n, drop in (("series_raw", ["ingested_at"]), ("series_daily", ["load_ts"]),
                    ("dm_macro_daily", ["load_ts"])):
        assert sorted(tuple(r) for r in store.read(n).drop(*drop).collect()) == snap[n]


def test_winners_keep_payloads_that_follow_from_the_value(spark):
    # Made-up payloads: the usual form, a number, a one-digit day, another text than the value, and none.
    payloads = ['{"data":"01/03/2024","valor":"1,5"}', '{"data":"02/03/2024","valor":1.5}', '{"data":"3/3/2024","valor":"1,5"}',
                '{"data":"04/03/2024","valor":"\\\\"1,5"}', None]
    rows = spark.createDataFrame([(1, d(f"2024-03-0{i + 1}"), seq, 0, "1,5" if seq else "9", p if seq else "old")
                                  for i, p in enumerate(payloads) for seq in (0, 7)],
                                 "series_id long, ref_date date, request_seq long, pos int, value_raw string, payload_json string")
    short = merge._short_payloads(rows.where("request_seq = 7")).orderBy("ref_date").collect()
    assert [r.payload_json for r in short] == [None, *payloads[1:]]
    assert [r.payload_json for r in merge.bronze_winners(rows).orderBy("ref_date").collect()] == payloads
