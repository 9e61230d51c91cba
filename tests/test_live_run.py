"""A daily run that fetches its answers through a transport, saves them, then merges them."""

import datetime as dt
import json
import tempfile

from tests.test_merges import mart
from tidemark.plans import jobs
from tidemark.schemas import utc
from tidemark.sources.tables import TableStore

# Made-up API answers, keyed by series id in the request URL and by run date. The second
# run revises 2 Jan, which reaches the raw table but not the typed one.
ANSWERS = {
    ("1", "2024-01-02"): [{"data": "01/01/2024", "valor": "4,00"}, {"data": "02/01/2024", "valor": "4,10"}],
    ("432", "2024-01-02"): [{"data": "02/01/2024", "valor": "11,75"}],
    ("1", "2024-01-03"): [{"data": "02/01/2024", "valor": "4,12"}, {"data": "03/01/2024", "valor": "3,90"}],
    ("432", "2024-01-03"): [{"data": "03/01/2024", "valor": "11,25"}],
}


def fake_api(url: str):
    series = url.split("api.example.invalid/")[1].split("?")[0]
    end = url.split("dataFinal=")[1]
    day = dt.datetime.strptime(end, "%d/%m/%Y").date().isoformat()
    if (series, day) not in ANSWERS:
        return 404, '{"erro": "not found"}', "HTTP 404"
    return 200, json.dumps(ANSWERS[(series, day)]), None


def test_live_daily_runs(spark):
    folder = mart(spark, [])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
        events = jobs.daily_run(spark, folder, as_of=day, run_ts=utc(day.year, day.month, day.day, 10),
                                warehouse=wh, transport=fake_api, lookback_days=30)
    store = TableStore(spark, folder, wh)
    raw = {(r.series_id, str(r.ref_date)): r.value_raw for r in store.read("series_raw").collect()}
    assert raw == {(1, "2024-01-01"): "4,00", (1, "2024-01-02"): "4,12", (1, "2024-01-03"): "3,90",
                   (432, "2024-01-02"): "11,75", (432, "2024-01-03"): "11,25"}
    saved = store.read("api_responses").collect()
    assert len(saved) == 4 and len({r.request_seq for r in saved}) == 4
    got = sorted((str(r.ref_date), r.series_id, r.event_type) for r in events.collect())
    assert got == [("2024-01-02", 1, "SPIKE_UP"), ("2024-01-03", 1, "SPIKE_DOWN"),
                   ("2024-01-03", 432, "POLICY_CHANGE")]
