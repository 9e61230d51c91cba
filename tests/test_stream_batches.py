"""A micro-batch delivered again after a restart is applied once."""

import json
import tempfile

from tests.helpers import TS, answers
from tests.test_merges import mart
from tidemark.sources.tables import TableStore
from tidemark.streaming.jobs import ingest_batch, spike_batch


def test_replayed_batches_apply_once(spark):
    folder = mart(spark, [])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, folder, wh)
    body = json.dumps([{"data": "02/01/2024", "valor": "4,89"}, {"data": "x", "valor": "1"}])
    batch = answers(spark, [(1, 1, TS, body)])
    for _ in range(2):
        ingest_batch(store, batch, 0, "ingest")
    assert [r.value_raw for r in store.read("series_raw").collect()] == ["4,89"]
    assert store.read("payload_rejects").count() == 1
    assert store.read("bronze_winners").columns == ["series_id", "ref_date", "request_seq", "pos"]
    rows = store.read("series_raw").selectExpr("series_id", "ref_date", "CAST(4.89 AS DECIMAL(18,6)) AS value_num")
    for _ in range(2):
        spike_batch(store, rows, 0, "spikes")
    assert store.read("spike_series_state").count() == 1
    written = sorted(c["table_name"] for c in store.commits() if c["run_id"] == "spikes-0")
    assert written == ["spike_events_live", "spike_series_state"]
