"""Alert rules: percent-change spikes and level changes.

The spike threshold is inclusive and tested in exact decimal arithmetic as
``|value - prev| * 100 >= threshold * |prev|``, so a move from 4.0 to 4.1 is exactly 2.5
percent and qualifies, which floating point would miss. A zero previous value gives no
change and no event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.timeseries import pct_change, previous_value
from tidemark.schemas import (DEC_STR, POLICY_COLUMN, POLICY_SERIES, SPIKE_COLUMN,
                              SPIKE_SERIES, SPIKE_THRESHOLD_PCT)

EVENT_COLUMNS = ("ref_date", "series_id", "event_type", "event_value", "zscore", "details")


def qualifies_spike(value: Column, prev: Column, threshold_pct: str = SPIKE_THRESHOLD_PCT) -> Column:
    """Inclusive exact test of a move of at least ``threshold_pct`` percent."""
    thr = F.lit(threshold_pct).cast("decimal(10,4)")
    return (prev.isNotNull() & (prev != 0)
            & (F.abs(value - prev) * 100 >= thr * F.abs(prev)))


def _spike_fields(value: Column, pct: Column) -> list[Column]:
    return [
        F.when(pct > 0, F.lit("SPIKE_UP")).otherwise(F.lit("SPIKE_DOWN")).alias("event_type"),
        value.cast(DEC_STR).alias("event_value"),
        F.round(pct, 6).try_cast(DEC_STR).alias("zscore"),
    ]


def spike_events(gold: DataFrame, column: str = SPIKE_COLUMN, series_id: int = SPIKE_SERIES,
                 threshold_pct: str = SPIKE_THRESHOLD_PCT, by: Sequence[str] = ()) -> DataFrame:
    """Spike events over the wide table's ``column``: one per qualifying date.

    ``zscore`` holds the percent change rounded half away from zero to six places (the
    column keeps its historical name; no z-score is computed; NULL when it exceeds the type) and ``details`` is
    ``{"pct_change": ...}`` holding that same six-place value.
    """
    changes = pct_change(gold.select(*by, "ref_date", column), column, by)
    hits = changes.where(qualifies_spike(F.col(column), F.col("prev"), threshold_pct))
    return hits.select(
        "ref_date", F.lit(series_id).cast("bigint").alias("series_id"),
        *_spike_fields(F.col(column), F.col("pct_change"))).withColumn(
        "details", F.to_json(F.struct(F.col("zscore").alias("pct_change"))))


def change_events(gold: DataFrame, column: str = POLICY_COLUMN, series_id: int = POLICY_SERIES,
                  by: Sequence[str] = ()) -> DataFrame:
    """Level-change events: dates whose value differs from the previous known value."""
    prev = previous_value(gold.select(*by, "ref_date", column), column, by)
    hits = prev.where(F.col("prev").isNotNull() & (F.col(column) != F.col("prev")))
    return hits.select(
        "ref_date", F.lit(series_id).cast("bigint").alias("series_id"),
        F.lit("POLICY_CHANGE").alias("event_type"),
        F.col(column).cast(DEC_STR).alias("event_value"),
        F.lit(None).cast(DEC_STR).alias("zscore"),
        F.to_json(F.struct(F.col("prev").alias("previous"),
                           F.col(column).alias("current"))).alias("details"))


def spike_events_all_series(silver: DataFrame,
                            threshold_pct: str = SPIKE_THRESHOLD_PCT) -> DataFrame:
    """The spike rule on every series of the long table, each series on its own."""
    changes = pct_change(silver.select("series_id", "ref_date", "value_num"), "value_num",
                         by=("series_id",))
    hits = changes.where(qualifies_spike(F.col("value_num"), F.col("prev"), threshold_pct))
    return hits.select("series_id", "ref_date",
                       *_spike_fields(F.col("value_num"), F.col("pct_change")))


def policy_changes_all_series(silver: DataFrame) -> DataFrame:
    """The level-change rule on every series of the long table."""
    prev = previous_value(silver.select("series_id", "ref_date", "value_num"), "value_num",
                          by=("series_id",))
    hits = prev.where(F.col("prev").isNotNull() & (F.col("value_num") != F.col("prev")))
    return hits.select("series_id", "ref_date", F.lit("POLICY_CHANGE").alias("event_type"),
                       F.col("value_num").alias("event_value"), F.col("prev").alias("previous"))


def latest_only(events: DataFrame, gold: DataFrame, column: str) -> DataFrame:
    """Keep only the event on the newest date where ``column`` is not NULL.

    Alerts in the daily run test just that row, so an event on an earlier date is never
    recorded by it. The newest date is one scalar aggregated over the wide table.
    """
    newest = gold.where(F.col(column).isNotNull()).agg(F.max("ref_date").alias("_newest"))
    return events.join(F.broadcast(newest), events["ref_date"] == newest["_newest"],
                       "left_semi")


def approx_change_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of absolute day-over-day percent change per series.

    ``percentile_approx`` keeps a bounded sketch per series and merges partial sketches
    map-side, so a large series never gathers its rows in one place.
    """
    changes = pct_change(silver.select("series_id", "ref_date", "value_num"), "value_num",
                         by=("series_id",))
    change = F.abs(F.col("pct_change")).cast("double")
    q = F.percentile_approx(change, [0.5, 0.9, 0.99], accuracy)
    return (changes.where(F.col("pct_change").isNotNull())
            .groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("series_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
