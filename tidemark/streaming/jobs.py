"""Structured Streaming jobs: answers and rows read as they land, results kept exact.

Two patterns are used:

* Native streaming state where Spark's operators express the job: counting fetch outcomes
  after ``dropDuplicates`` on the request number, and appending quarantine rows to a file
  sink. The checkpoint makes both exactly-once across restarts.
* ``foreachBatch`` into the ``TableStore`` where a micro-batch must be merged with a
  table (upserts, inserts of new keys, recomputing a series after a late row). Each
  micro-batch commits under an id derived from its batch number, so a batch replayed
  after a restart finds its commit and is skipped instead of being applied twice.

Every job runs with ``trigger(availableNow=True)`` by default: it processes what has
landed, in as many micro-batches as the source options allow, and stops. Pass
``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts, merge, typing
from tidemark.plans.jobs import merge_raw_winners, of_fetchable, raw_write_plan, redo, unrecorded
from tidemark.schemas import BRONZE, RESPONSES, SILVER
from tidemark.session import new_warehouse
from tidemark.sources import responses as resp
from tidemark.sources.tables import TableStore

WINNERS = "bronze_winners"
FILES_PER_BATCH = 1000


def read_landing(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = FILES_PER_BATCH):
    """A stream of Parquet files landing in ``landing_dir``, read with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _batch_done(store: TableStore, run_id: str) -> bool:
    return bool(store.finished_stages(run_id))


# -- raw ingest -------------------------------------------------------------------------
def ingest_batch(store: TableStore, answers: DataFrame, batch_id: int, query_name: str) -> None:
    """Merge one micro-batch of answers into the raw table.

    ``bronze_winners`` keeps, per key, the greatest ``(request_seq, pos)`` seen so far; a key
    changes only when a batch brings a greater one, so arrival order and repeated landings do
    not matter. Changed keys are merged into the raw table, which alone holds their texts, with
    the batch's processing time. Both tables are kept in year folders, and a batch rewrites only
    the years its observations fall in.
    """
    run_id = f"{query_name}-{batch_id}"
    if _batch_done(store, run_id):
        return
    ts = _now()
    parsed = store.stage(of_fetchable(resp.parse_answers(answers), store), run_id, "parsed")
    usable = resp.usable_rows(parsed)
    years = [r[0] for r in usable.select(F.year("ref_date")).distinct().collect()]
    changed = merge.bronze_winners(usable)
    place = F.struct("request_seq", "pos")
    if store.exists(WINNERS):
        old = store.read(WINNERS, years).select(*merge.KEY, "request_seq", "pos")
        changed = (changed.join(old.select(*merge.KEY, place.alias("_old")), merge.KEY, "left")
                   .where(F.col("_old").isNull() | (place > F.col("_old"))).drop("_old"))
    changed = store.stage(changed, run_id, "changed")
    winners = changed.select(*merge.KEY, "request_seq", "pos")
    if store.exists(WINNERS):
        both = old.unionByName(winners).groupBy(*merge.KEY).agg(F.max(place).alias("_best"))
        state_write = {"replace_years": {WINNERS: (both.select(*merge.KEY, "_best.*"), years)}}
    else:
        state_write = {"overwrite": {WINNERS: winners}}
    raw = merge_raw_winners(store, changed, ts)
    rejects = (unrecorded(store, "payload_rejects", resp.rejected_rows(parsed), ["request_seq", "pos"])
               .withColumn("run_id", F.lit(run_id)))
    out = raw_write_plan(raw)
    for kind, tables in state_write.items():
        out.setdefault(kind, {}).update(tables)
    store.write_stage(run_id, "ingest", overwrite=out.get("overwrite"),
                      append={"payload_rejects": rejects}, replace_years=out.get("replace_years"))


def stream_ingest_bronze_to(store: TableStore, answers_stream: DataFrame, checkpoint: str,
                            query_name: str = "stream_ingest_bronze", trigger: dict | None = None):
    """Start the continuous raw ingest of ``answers_stream`` into ``store``."""
    writer = (answers_stream.writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: redo(store, lambda: ingest_batch(store, df, bid, query_name))))
    return _run(writer, trigger)


# -- typing -------------------------------------------------------------------------------
def typing_batch(store: TableStore, raw_rows: DataFrame, batch_id: int, query_name: str) -> None:
    """Insert typed rows for the micro-batch's raw keys that the typed table lacks."""
    run_id = f"{query_name}-{batch_id}"
    if _batch_done(store, run_id):
        return
    ts = _now()
    raw_rows = raw_rows.dropDuplicates(merge.KEY)
    years = [r[0] for r in raw_rows.select(F.year("ref_date")).distinct().collect() if r[0] is not None]
    pending = typing.pending_rows(raw_rows, store.read("series_catalog"), store.read("series_daily", years))
    new_rows = merge.insert_new_silver(typing.to_silver_rows(pending), ts)
    store.write_stage(run_id, "typing", append={"series_daily": new_rows})


def stream_build_silver_to(store: TableStore, raw_stream: DataFrame, checkpoint: str,
                           query_name: str = "stream_build_silver", trigger: dict | None = None):
    """Start the continuous typing of ``raw_stream`` into the store's typed table."""
    writer = (raw_stream.writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: redo(store, lambda: typing_batch(store, df, bid, query_name))))
    return _run(writer, trigger)


# -- spike alerts ---------------------------------------------------------------------------
STATE = "spike_series_state"
EVENTS = "spike_events_live"


def spike_batch(store: TableStore, rows: DataFrame, batch_id: int, query_name: str) -> None:
    """Fold a micro-batch of typed rows into per-series state and refresh its series' events.

    The state holds every row seen so far; a series touched by the batch has its events
    recomputed from its whole state, so an event invalidated by a late row disappears and
    one created by it appears. Series untouched by the batch keep their events.
    """
    run_id = f"{query_name}-{batch_id}"
    if _batch_done(store, run_id):
        return
    fresh = rows.select("series_id", "ref_date", "value_num").dropDuplicates(merge.KEY)
    if store.exists(STATE):
        fresh = fresh.join(store.read(STATE).select(*merge.KEY), merge.KEY, "left_anti")
        state = store.read(STATE).unionByName(fresh)
    else:
        state = fresh
    touched = fresh.select("series_id").distinct()
    recomputed = alerts.spike_events_all_series(state.join(touched, "series_id", "left_semi"))
    if store.exists(EVENTS):
        kept = store.read(EVENTS).join(touched, "series_id", "left_anti")
        events = kept.unionByName(recomputed)
    else:
        events = recomputed
    store.write_stage(run_id, "spikes", overwrite={EVENTS: events}, append={STATE: fresh})


def stream_spike_alerts_to(store: TableStore, rows_stream: DataFrame, checkpoint: str,
                           query_name: str = "stream_spike_alerts", trigger: dict | None = None):
    """Start continuous spike alerts over ``rows_stream``."""
    writer = (rows_stream.writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: redo(store, lambda: spike_batch(store, df, bid, query_name))))
    return _run(writer, trigger)


# -- native streaming state -----------------------------------------------------------------
def response_health_stream(answers_stream: DataFrame) -> DataFrame:
    """Running fetch outcomes per series; a request number is counted once, however late."""
    classified = (resp.classify_bodies(answers_stream.select(
        "request_seq", "series_id", "run_ts", "http_status", "body"))
        .select("request_seq", "series_id", "run_ts", "http_status", "body_class")
        .dropDuplicates(["request_seq"]))
    ok = F.coalesce((F.col("http_status") == 200) & (F.col("body_class") == "array"), F.lit(False))
    empty = F.col("body_class") == "empty_array"
    return classified.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_if(ok).alias("n_ok"),
        F.count_if(empty & ~ok).alias("n_empty"), F.count_if(~ok & ~empty).alias("n_failed"),
        F.max(F.when(ok, F.col("run_ts"))).alias("last_ok_run_ts"))


def stream_response_health_to(store: TableStore, answers_stream: DataFrame, checkpoint: str,
                              query_name: str = "stream_response_health",
                              trigger: dict | None = None):
    """Keep the store's ``response_health`` table equal to the counts over all landed answers."""
    def publish(df: DataFrame, batch_id: int) -> None:
        run_id = f"{query_name}-{batch_id}"
        if not _batch_done(store, run_id):
            store.write_stage(run_id, "health", overwrite={"response_health": df})

    writer = (response_health_stream(answers_stream).writeStream.queryName(query_name)
              .outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _run(writer, trigger)


def stream_payload_rejects_to(output_dir: str, answers_stream: DataFrame, checkpoint: str,
                              query_name: str = "stream_payload_rejects",
                              trigger: dict | None = None):
    """Append quarantine rows of landed answers to a Parquet folder, each exactly once."""
    writer = (resp.payload_rejects(answers_stream).writeStream.queryName(query_name)
              .format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, trigger)


# -- jobs over a landing folder and a table folder -------------------------------------------
def _store(spark, tables_dir, warehouse):
    return TableStore(spark, tables_dir, warehouse or new_warehouse(spark, "stream"))


def stream_ingest_bronze(spark, landing_dir, tables_dir, warehouse=None, files_per_batch=FILES_PER_BATCH):
    """Ingest answers landing in ``landing_dir`` into the raw table until caught up."""
    store = _store(spark, tables_dir, warehouse)
    stream = read_landing(spark, landing_dir, RESPONSES, files_per_batch)
    stream_ingest_bronze_to(store, stream, f"{store.warehouse_dir}/_streams/ingest")
    return store.read("series_raw")


def stream_build_silver(spark, landing_dir, tables_dir, warehouse=None, files_per_batch=FILES_PER_BATCH):
    """Type raw rows landing in ``landing_dir`` into the typed table until caught up."""
    store = _store(spark, tables_dir, warehouse)
    stream = read_landing(spark, landing_dir, BRONZE, files_per_batch)
    stream_build_silver_to(store, stream, f"{store.warehouse_dir}/_streams/typing")
    return store.read("series_daily")


def stream_spike_alerts(spark, landing_dir, tables_dir, warehouse=None, files_per_batch=FILES_PER_BATCH):
    """Spike events over typed rows landing in ``landing_dir``, exact after late rows."""
    store = _store(spark, tables_dir, warehouse)
    stream = read_landing(spark, landing_dir, SILVER, files_per_batch)
    stream_spike_alerts_to(store, stream, f"{store.warehouse_dir}/_streams/spikes")
    return store.read(EVENTS)


def stream_response_health(spark, landing_dir, tables_dir, warehouse=None, files_per_batch=FILES_PER_BATCH):
    """Fetch-outcome counts over answers landing in ``landing_dir``."""
    store = _store(spark, tables_dir, warehouse)
    stream = read_landing(spark, landing_dir, RESPONSES, files_per_batch)
    stream_response_health_to(store, stream, f"{store.warehouse_dir}/_streams/health")
    return store.read("response_health")


def stream_payload_rejects(spark, landing_dir, tables_dir, warehouse=None, files_per_batch=FILES_PER_BATCH):
    """Quarantine rows of answers landing in ``landing_dir``, appended as they arrive."""
    warehouse = warehouse or new_warehouse(spark, "stream")
    out = f"{warehouse}/payload_rejects_live"
    stream = read_landing(spark, landing_dir, RESPONSES, files_per_batch)
    stream_payload_rejects_to(out, stream, f"{warehouse}/_streams/rejects")
    return spark.read.parquet(out)
