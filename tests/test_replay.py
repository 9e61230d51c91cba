"""The one-pass replay equals running the daily chain once per saved run, in run order."""

import json
import tempfile

from tests.helpers import answers
from tests.test_merges import mart
from tidemark.plans import jobs
from tidemark.plans.replay import replay_events
from tidemark.schemas import utc
from tidemark.sources.tables import TableStore, read_table


def body(*pairs):
    return json.dumps([{"data": d, "valor": v} for d, v in pairs])


# Made-up runs: each fetches one series; later runs revise, backfill and move the newest row.
RUNS = [
    (1, 1, utc(2024, 1, 3, 10), body(("01/01/2024", "4,00"), ("02/01/2024", "4,10"))),
    (2, 432, utc(2024, 1, 4, 10), body(("01/01/2024", "11,75"), ("03/01/2024", "11,75"))),
    (3, 1, utc(2024, 1, 5, 10), body(("02/01/2024", "4,50"), ("04/01/2024", "3,90"), ("03/01/2024", "4,00"))),
    (4, 432, utc(2024, 1, 6, 10), body(("05/01/2024", "11,25"), ("04/01/2024", "null"))),
    (5, 1, utc(2024, 1, 7, 10), body(("05/01/2024", "abc"), ("06/01/2024", "3,90"))),
    (6, 432, utc(2024, 1, 8, 10), body(("06/01/2024", "11,25"), ("04/01/2024", "12,00"))),
    (7, 1, utc(2024, 1, 9, 10), body(("08/01/2024", "4,50"))),
    (7, 1, utc(2024, 1, 9, 10), body(("08/01/2024", "4,50"))),
]


def test_replay_equals_run_by_run(spark):
    folder = mart(spark, RUNS)
    want = replay_events(read_table(spark, folder, "api_responses"),
                         read_table(spark, folder, "series_catalog"))
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, folder, wh)
    result = None
    for seq, sid, ts, text in RUNS[:-1]:
        store.write_stage(f"load-{seq}", "answers",
                          overwrite={"api_responses": answers(spark, [(seq, sid, ts, text)])})
        result = jobs.daily_run(spark, folder, as_of=ts.date(), run_ts=ts, warehouse=wh)
    got = sorted(tuple(r) for r in result.collect())
    expected = sorted(tuple(r) for r in want.collect())
    assert len(expected) >= 2
    assert got == expected
