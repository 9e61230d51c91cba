"""Rebuild the event history the daily runs would have recorded, in one distributed pass.

Replaying thousands of runs one after another would mean thousands of jobs. Instead the
replay uses what the daily chain implies, starting from empty tables:

* a run merges its answers into the raw table, so after run ``r`` a key holds the
  winner (greatest ``(request_seq, pos)``) of the latest run up to ``r`` that saw it;
* the typed table only gains keys, and gains a key at the first run whose winner for it
  parses; that value never changes afterwards;
* the wide table is recomputed from the typed table, so its exchange-rate and policy
  columns after run ``r`` are exactly the typed rows of series 1 and 432 gained by ``r``;
* the alerts test the newest row of each column against the row before it, and the
  first run that records an event keeps it.

Each step is a grouped aggregate over all answers. Only the last one, walking each alert
series' typed rows in the order runs gained them while keeping the two newest dates, is
sequential; it runs per series in ``applyInPandas``, and a series holds at most one row
per date.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import number_value
from tidemark.operators import alerts, merge, timeseries
from tidemark.schemas import DEC_STR, POLICY_SERIES, SPIKE_SERIES
from tidemark.session import ship_package
from tidemark.sources import catalog as cat
from tidemark.sources import responses as resp
from tidemark.sources.tables import read_table

TOP2_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("prev", T.StringType()),
])


def typed_arrivals(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per key, the run that first typed it and the typed value: ``(series_id, ref_date, run_ts, value_num)``."""
    fetchable = cat.normalize_catalog(catalog).select("series_id")
    # Bodies are parsed where they are scanned; only the narrow rows meet the catalog.
    obs = (resp.to_bronze_rows(resp.explode_observations(answers, drop_copies=False, carry=["run_ts"]), ["run_ts"])
           .join(fetchable, "series_id", "left_semi"))
    per_run = merge.latest_per_key(obs, ["series_id", "ref_date", "run_ts"],
                                   ["request_seq", "pos"], ["value_raw"])
    known = per_run.join(catalog.select("series_id"), "series_id", "left_semi")
    value = number_value(F.col("value_raw"))
    parsed = known.withColumn("value_num", value).where(F.col("value_num").isNotNull())
    return (parsed.groupBy("series_id", "ref_date")
            .agg(F.min_by(F.struct("run_ts", "value_num"), "run_ts").alias("_first"))
            .select("series_id", "ref_date", "_first.run_ts", "_first.value_num"))


def _newest_two(rows: pd.DataFrame) -> pd.DataFrame:
    """Walk one series' rows in arrival order; after each run emit its two newest dates."""
    rows = rows.sort_values(["run_ts", "ref_date"])
    top, second = None, None
    out = []
    for run_ts, batch in rows.groupby("run_ts", sort=True):
        for d, v in zip(batch["ref_date"], batch["value_num"]):
            if top is None or d > top[0]:
                top, second = (d, v), top
            elif second is None or d > second[0]:
                second = (d, v)
        out.append((run_ts, top[0], str(top[1]), None if second is None else str(second[1])))
    frame = pd.DataFrame(out, columns=["run_ts", "ref_date", "value", "prev"])
    frame.insert(0, "series_id", rows["series_id"].iloc[0])
    return frame


def replay_events(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The events table the daily runs would have built from ``answers``, from empty tables."""
    ship_package(answers.sparkSession)
    arrivals = typed_arrivals(answers, catalog).where(
        F.col("series_id").isin(SPIKE_SERIES, POLICY_SERIES))
    states = (arrivals.select("series_id", "run_ts", "ref_date", F.col("value_num").cast("string"))
              .groupBy("series_id").applyInPandas(_newest_two, TOP2_SCHEMA))
    value, prev = F.col("value").cast(DEC_STR), F.col("prev").cast(DEC_STR)
    spikes = states.where(F.col("series_id") == SPIKE_SERIES).where(
        alerts.qualifies_spike(value, prev))
    pct = F.round(timeseries.percent_change(value, prev), 6).try_cast(DEC_STR)
    spike_rows = spikes.select(
        "run_ts", "ref_date", "series_id",
        F.when(timeseries.percent_change(value, prev) > 0, F.lit("SPIKE_UP"))
        .otherwise(F.lit("SPIKE_DOWN")).alias("event_type"),
        value.alias("event_value"), pct.alias("zscore"),
        F.to_json(F.struct(pct.alias("pct_change"))).alias("details"))
    changes = states.where(F.col("series_id") == POLICY_SERIES).where(
        prev.isNotNull() & (value != prev))
    change_rows = changes.select(
        "run_ts", "ref_date", "series_id", F.lit("POLICY_CHANGE").alias("event_type"),
        value.alias("event_value"), F.lit(None).cast(DEC_STR).alias("zscore"),
        F.to_json(F.struct(prev.alias("previous"), value.alias("current"))).alias("details"))
    firsts = (spike_rows.unionByName(change_rows)
              .groupBy("ref_date", "series_id", "event_type")
              .agg(F.min_by(F.struct("run_ts", "event_value", "zscore", "details"), "run_ts")
                   .alias("_e"))
              .select("ref_date", "series_id", "event_type", "_e.*"))
    order = Window.orderBy("run_ts", "ref_date", "series_id", "event_type")
    return firsts.select(
        F.row_number().over(order).cast("bigint").alias("event_id"), "ref_date",
        F.col("series_id").cast("bigint").alias("series_id"), "event_type", "event_value",
        "zscore", "details", F.col("run_ts").alias("created_at"))


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event history of replaying every saved run's answers in run order."""
    return replay_events(read_table(spark, tables_dir, "api_responses"),
                         read_table(spark, tables_dir, "series_catalog"))
