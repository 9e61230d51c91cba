"""Versions, vintages, late corrections and audits on hand-worked rows."""

import tempfile

import pytest

from tests.helpers import TS, answers, bronze, catalog, d, dec, events, gold, silver
from tests.test_merges import base_folder
from tidemark.operators import quality, revisions
from tidemark.plans import jobs
from tidemark.schemas import utc
from tidemark.sources import catalog as cat
from tidemark.sources import responses as resp
from tidemark.sources.tables import TableStore


def run(day):
    return utc(2024, 3, day)


def observations(spark):
    # Made-up answers: 1 March is revised and goes back, 2 March only changes its spelling.
    bodies = [(1, run(1), '[{"data":"01/03/2024","valor":"4,0"}]'),
              (2, run(2), '[{"data":"01/03/2024","valor":"5"},{"data":"01/03/2024","valor":"4,5"},{"data":"02/03/2024","valor":"7"}]'),
              (3, run(3), '[{"data":"01/03/2024","valor":"4"},{"data":"02/03/2024","valor":" 7,00 "}]'),
              (4, run(4), '[{"data":"01/03/2024","valor":"junk"},{"data":"05/03/2024","valor":"x"}]')]
    rows = [(seq, 1, ts, body) for seq, ts, body in bodies] + [(5, 77, run(3), '[{"data":"04/03/2024","valor":"1"}]')]
    saved = answers(spark, rows[::-1] + rows[1:2])
    return resp.to_bronze_rows(resp.explode_observations(saved, drop_copies=False, carry=["run_ts"]), ["run_ts"])


def test_versions_follow_each_other(spark):
    got = {(r.series_id, str(r.ref_date), r.valid_from.day, r.valid_to and r.valid_to.day, float(r.value_num))
           for r in revisions.value_versions(observations(spark)).collect()}
    assert got == {(1, "2024-03-01", 1, 2, 4.0), (1, "2024-03-01", 2, 3, 4.5), (1, "2024-03-01", 3, None, 4.0),
                   (1, "2024-03-02", 2, None, 7.0), (77, "2024-03-04", 3, None, 1.0)}


def test_numbers_are_read_once(spark):
    plan = revisions.value_versions(observations(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "regexp_replace" in line for line in plan.splitlines())


def test_vintages_hold_what_was_known(spark):
    rows = revisions.macro_vintages(observations(spark), [utc(2024, 2, 1), run(1), run(2), run(4)]).collect()
    got = {(r.as_of.day, r.ref_date.day): r.usd_brl_ptax for r in rows}
    assert got == {(1, 1): dec(4), (2, 1): dec("4.5"), (2, 2): dec(7), (4, 1): dec(4), (4, 2): dec(7), (4, 4): None}


def test_vintages_parse_each_answer_once(spark):
    plan = revisions.macro_vintages(observations(spark), [run(1), run(2)])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode") == 1


def test_dated_values_are_the_raw_rows(spark):
    # Made-up answer with an impossible date and a missing value.
    saved = answers(spark, [(1, 1, run(1), '[{"data":"1/3/2024","valor":5.10},{"data":"31/02/2024","valor":"1"},{"data":"02/03/2024"},'
                                           '{"data":"03/03/2024","valor":null}]')])
    usable = resp.explode_observations(saved, carry=["run_ts"])
    values = resp.dated_values(usable, ["run_ts"])
    assert sorted(values.collect()) == sorted(resp.to_bronze_rows(usable, ["run_ts"]).select(*values.columns).collect())
    assert values.count() == 2


@pytest.mark.parametrize("by_year", [False, True])
def test_revisions_reach_only_what_they_change(spark, by_year):
    # Fifteen months of series 433; the second is revised, so that the sums of months 2 to 13 change.
    months = [f"{2020 + m // 12}-{m % 12 + 1:02}-01" for m in range(15)]
    typed = silver(spark, [(433, day, 1) for day in months] + [(1, "2021-06-01", None), (1, "2021-06-02", 4), (9, "2021-06-03", 1)])
    raw = bronze(spark, [(433, day, "3" if i == 1 else "1", "s") for i, day in enumerate(months)]
                 + [(1, "2021-06-01", "5", "s"), (1, "2021-06-02", "junk", "s"), (9, "2021-06-03", "2", "s"), (9, "2021-06-04", "2", "s")])
    stale = gold(spark, [(months[0], 9, 9, 9, 9, 9), (months[2], 9, None, None, 1, 3), ("2021-06-02", 1, 1, 1, 1, 1)])
    folder = base_folder(spark, series_raw=raw, series_daily=typed, dm_macro_daily=stale)
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, folder, warehouse)
    if by_year:
        store.write_stage("first", "load", overwrite={"series_daily": store.read("series_daily")})
    wide = {str(r.ref_date): r for r in jobs.apply_revisions(spark, folder, run(9), warehouse).collect()}
    touched = {*months[1:13], "2021-06-01"}
    assert {day for day, r in wide.items() if r.load_ts.day == 9} == touched and set(wide) == touched | {months[0], "2021-06-02"}
    assert (wide[months[2]].selic_meta_aa, wide[months[2]].ipca_12m) == (None, dec(5)) and wide[months[12]].ipca_12m == dec(14)
    store.refresh()
    values = {(r.series_id, str(r.ref_date)): (r.value_num, r.load_ts.day) for r in store.read("series_daily").collect()}
    assert len(values) == 18 and values[9, "2021-06-03"] == (dec(2), 9) and values[1, "2021-06-02"] == (dec(4), 1)
    assert quality.unapplied_revisions(store.read("series_raw"), store.read("series_daily")).count() == 0
    before = sorted(map(tuple, store.read("dm_macro_daily").collect()))
    assert sorted(map(tuple, jobs.apply_revisions(spark, folder, run(10), warehouse).collect())) == before


def test_audit_judges_each_record(spark):
    wide = gold(spark, [("2024-01-01", 10, None, 4, None, None), ("2024-01-02", 11, None, 5, None, None),
                        ("2024-01-03", 12, None, 5, None, None)])
    recorded = events(spark, [(1, "2024-01-02", 1, "SPIKE_UP", TS), (2, "2024-01-03", 1, "SPIKE_DOWN", TS),
                              (3, "2024-01-03", 1, "spike_up", TS)])
    right = spark.createDataFrame([(4, d("2024-01-02"), 1, "SPIKE_UP", dec(5), dec(25), None, TS),
                                   (5, d("2024-01-02"), 432, "POLICY_CHANGE", dec(11), None, None, TS)], recorded.schema)
    got = {(r.finding, r.event_id, str(r.ref_date), r.stored_value, r.computed_value)
           for r in quality.event_audit(wide, recorded.union(right)).collect()}
    assert got == {("changed", 1, "2024-01-02", dec(1), dec(5)), ("unfounded", 2, "2024-01-03", dec(1), None),
                   ("missing", None, "2024-01-03", None, dec(12))}


def test_number_series_are_read_with_a_dot(spark):
    raw = bronze(spark, [(5, "2024-01-01", "5.1", "s"), (5, "2024-01-02", " 6.25 ", "s"), (5, "2024-01-03", "x", "s"), (6, "2024-01-01", "1.000", "s")])
    payload = "CASE WHEN series_id = 6 THEN '{\"valor\":\"1.000\"}' WHEN day(ref_date) < 3 THEN '{\"valor\":5.1}' ELSE '{\"valor\":1}}' END"
    typed = silver(spark, [(5, "2024-01-01", 51), (5, "2024-01-02", "6.25"), (5, "2024-01-03", 3), (5, "2024-01-04", 44), (6, "2024-01-01", 1000)])
    folder = base_folder(spark, series_raw=raw.selectExpr("series_id", "ref_date", "value_raw", f"{payload} AS payload_json", "source", "ingested_at"),
                       series_daily=typed)
    got = {(r.series_id, r.ref_date.day): (r.value_num, r.load_ts.day) for r in jobs.repair_number_format(spark, folder, run(9)).collect()}
    assert got == {(5, 1): (dec("5.1"), 9), (5, 2): (dec("6.25"), 1), (5, 3): (dec(3), 1), (5, 4): (dec(44), 1), (6, 1): (dec(1000), 1)}


def test_catalog_exports_in_three_forms(spark):
    # Made-up exports: an omitted frequency takes the default, a null one stays null.
    texts = ['[{"series_id":1,"series_name":"A","source_url":"u","frequency":null,"unit":"%"},{"series_id":0,"source_url":"u"}]',
             '{"rows":[{"series_id":2,"series_name":"B","source_url":" "},{"series_id":3,"source_url":""},{"series_id":7,"source_url":"new"}]}',
             '{"data":[{"SERIES_ID":4,"SERIES_NAME":"D","SOURCE_URL":"u","FREQUENCY":"monthly"},{"SERIES_ID":4,"SERIES_NAME":"E","SOURCE_URL":"u"}]}',
             "not json", None]
    folder = base_folder(spark, series_catalog=catalog(spark, [(7, False, "daily", "old")]))
    exports = spark.createDataFrame([(t,) for t in texts], "json string")
    got = {r.series_id: r for r in jobs.import_catalog(spark, folder, exports, run(9)).collect()}
    assert set(got) == {1, 2, 4, 7}
    assert (got[1].frequency, got[1].unit, got[1].source, got[1].active, got[1].created_at.day) == (None, "%", "BCB/SGS", True, 9)
    assert (got[2].frequency, got[2].unit, got[4].frequency, got[4].series_name) == ("daily", None, "monthly", "D")
    assert (got[7].active, got[7].source_url) == (False, "old")


def test_only_missing_days_are_requested(spark):
    series = cat.normalize_catalog(catalog(spark, [(1, True, "", "u"), (2, True, "daily", "u"), (3, True, "daily", "u")]))
    windows = [(1, "2024-01-03", "2024-01-05", 200, "[]"), (1, "2024-01-06", "2024-01-08", 200, "[1]"), (1, "2024-01-04", "2024-01-04", 200, "[]"),
               (1, "2024-01-12", "2024-02-09", 200, "[]"), (1, "2024-01-01", "2024-01-31", 500, "[]"), (1, "2023-01-01", "2023-02-01", 200, "[]"),
               (1, "2024-01-01", "2024-01-31", 200, "[1"), (2, "2023-01-01", "2025-01-01", 200, "[]")]
    saved = spark.createDataFrame([(i, d(a), d(b), s, body) for i, a, b, s, body in windows],
                                  "series_id long, window_start date, window_end date, http_status int, body string")
    rows = cat.missing_window_requests(series, saved, d("2024-01-01"), d("2024-01-15")).collect()
    assert {(r.series_id, r.window_start.day, r.window_end.day) for r in rows} == {(1, 1, 2), (1, 9, 11), (3, 1, 15)}
    assert {r.url for r in rows if r.series_id == 3} == {"u?formato=json&dataInicial=01/01/2024&dataFinal=15/01/2024"}


def test_a_new_mart_needs_only_its_catalog(spark):
    folder = base_folder(spark, series_catalog=catalog(spark, [(1, True, "daily", "one"), (5, True, "daily", "bad")]))
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def api(url):  # made-up answers
        return (200, '[{"data":"01/03/2024","valor":"4,5"}]', None) if url.startswith("one") else (500, None, "HTTP 500")

    for _ in range(2):
        wide = jobs.backfill_run(spark, folder, d("2024-01-01"), run(9), warehouse, api, d("2024-03-05")).collect()
        assert [(str(r.ref_date), r.usd_brl_ptax) for r in wide] == [("2024-03-01", dec("4.5"))]
    store = TableStore(spark, folder, warehouse)
    assert sorted((r.series_id, r.error) for r in store.read("api_responses").collect()) == [(1, None), (5, "HTTP 500")]
    assert not store.exists("dm_events")
