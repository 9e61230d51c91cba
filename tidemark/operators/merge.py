"""Keyed merges that give Parquet tables upsert and insert-if-new semantics.

Each merge is one equi-join on the table key, choosing every column by a presence flag,
never by ``coalesce(new, old)``, so a NULL in the batch replaces an old value where the
rule says so. Batches are reduced to one row per key before the join with an aggregate
that combines map-side and so tolerates a hot series or date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_SOURCE, GOLD_MEASURES

KEY = ["series_id", "ref_date"]
EVENT_KEY = ["ref_date", "series_id", "event_type"]


def _pick(in_batch: Column, new: Column, old: Column) -> Column:
    return F.when(in_batch, new).otherwise(old)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (the last write wins)."""
    best = F.max(F.struct(*order, *(c for c in columns if c not in order))).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                        for c in columns])


def _plain_payload() -> Column:
    """The payload of most rows: the date as day/month/year and the value's text in quotes."""
    day = F.col("ref_date").cast("string")
    return F.concat(F.lit('{"data":"'), F.substring(day, 9, 2), F.lit("/"), F.substring(day, 6, 2), F.lit("/"),
                    F.substring(day, 1, 4), F.lit('","valor":"'), F.col("value_raw"), F.lit('"}'))


def _short_payloads(rows: DataFrame) -> DataFrame:
    """``rows`` for a shuffle: payloads that follow from date and value are left out and marked ``_plain``."""
    return (rows.withColumn("_plain", F.col("payload_json").eqNullSafe(_plain_payload()))
            .withColumn("payload_json", F.when(~F.col("_plain"), F.col("payload_json"))))


def _whole_payloads(rows: DataFrame) -> DataFrame:
    """``rows`` with the payloads that ``_short_payloads`` left out."""
    payload = F.when(F.col("_plain"), _plain_payload()).otherwise(F.col("payload_json"))
    return rows.withColumn("payload_json", payload).drop("_plain")


def merge_bronze(bronze: DataFrame, batch_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert parsed observations into the raw table.

    ``batch_rows`` are raw-row candidates with ``request_seq`` and ``pos``; per key the
    greatest ``(request_seq, pos)`` wins, so a later element of one body beats an earlier
    one and repeated landings change nothing. A matched key takes the new text, payload
    and ``ingested_at`` but keeps its source; a new key gets the default source.
    """
    return merge_bronze_winners(bronze, bronze_winners(batch_rows), run_ts)


def bronze_winners(batch_rows: DataFrame) -> DataFrame:
    """One row per key of a batch: the observation with the greatest ``(request_seq, pos)``."""
    best = latest_per_key(_short_payloads(batch_rows), KEY, ["request_seq", "pos"],
                          ["value_raw", "payload_json", "_plain", "request_seq", "pos"])
    return _whole_payloads(best)


def merge_bronze_winners(bronze: DataFrame, winners: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``merge_bronze`` for a batch that already holds one row per key."""
    ts = F.lit(run_ts).cast("timestamp")
    b = _short_payloads(winners).withColumn("_in_batch", F.lit(True)).alias("b")
    o = _short_payloads(bronze).withColumn("_in_old", F.lit(True)).alias("o")
    joined = o.join(b, KEY, "full")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    in_old = F.coalesce(F.col("o._in_old"), F.lit(False))
    merged = joined.select(
        "series_id", "ref_date",
        _pick(in_batch, F.col("b.value_raw"), F.col("o.value_raw")).alias("value_raw"),
        _pick(in_batch, F.col("b.payload_json"), F.col("o.payload_json")).alias("payload_json"),
        F.when(in_old, F.col("o.source")).otherwise(F.lit(DEFAULT_SOURCE)).alias("source"),
        _pick(in_batch, ts, F.col("o.ingested_at")).alias("ingested_at"),
        _pick(in_batch, F.col("b._plain"), F.col("o._plain")).alias("_plain"))
    return _whole_payloads(merged)


def insert_new_silver(new_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Typed rows for keys the table lacks, stamped with ``load_ts``; to be appended."""
    return new_rows.select("series_id", "series_name", "ref_date", "value_num", "unit",
                           "source", F.lit(run_ts).cast("timestamp").alias("load_ts"))


def merge_silver(silver: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert typed rows: a matched key takes name, value, unit, source and ``load_ts``."""
    ts = F.lit(run_ts).cast("timestamp")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = silver.alias("o").join(b, KEY, "full")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    picked = {c: _pick(in_batch, F.col(f"b.{c}"), F.col(f"o.{c}")).alias(c)
              for c in ("series_name", "value_num", "unit", "source")}
    return joined.select(
        "series_id", picked["series_name"], "ref_date", picked["value_num"], picked["unit"],
        picked["source"], _pick(in_batch, ts, F.col("o.load_ts")).alias("load_ts"))


def merge_gold(gold: DataFrame, computed: DataFrame, run_ts: dt.datetime,
               measures: Sequence[str] = GOLD_MEASURES) -> DataFrame:
    """Upsert computed wide rows: every computed date takes all measures, even NULL ones.

    Dates that are no longer computed keep their old row and ``load_ts``; nothing is
    deleted.
    """
    ts = F.lit(run_ts).cast("timestamp")
    b = computed.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = gold.alias("o").join(b, ["ref_date"], "full")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    return joined.select(
        "ref_date",
        *[_pick(in_batch, F.col(f"b.{m}"), F.col(f"o.{m}")).alias(m) for m in measures],
        _pick(in_batch, ts, F.col("o.load_ts")).alias("load_ts"))


def new_events(events: DataFrame, candidates: DataFrame, run_ts: dt.datetime,
               max_event_id: int | None) -> DataFrame:
    """Candidates whose ``(ref_date, series_id, event_type)`` is new, ready to append.

    The first write wins: an existing event keeps its values, id and time. New ids follow
    ``max_event_id`` consecutively in natural-key order, so a recomputed task or a rerun
    gives the same ids. Alert candidates come from the wide table, at most a few per
    date, so numbering them in one ordered window stays small however large the long
    tables grow.
    """
    fresh = (candidates.dropDuplicates(EVENT_KEY)
             .join(events.select(*EVENT_KEY), EVENT_KEY, "left_anti"))
    order = Window.orderBy(*EVENT_KEY)
    base = max_event_id or 0
    return fresh.select(
        (F.lit(base).cast("bigint") + F.row_number().over(order)).alias("event_id"),
        "ref_date", F.col("series_id").cast("bigint").alias("series_id"), "event_type",
        "event_value", "zscore", "details",
        F.lit(run_ts).cast("timestamp").alias("created_at"))


def max_event_id(events: DataFrame) -> int | None:
    """The current greatest event id: one scalar aggregated on the cluster."""
    return events.agg(F.max("event_id").alias("m")).first()["m"]
