"""How values change after they were first known: versions, late corrections, past states."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import computed, number_value
from tidemark.operators.merge import KEY, latest_per_key
from tidemark.operators.timeseries import macro_indicators, pivot_series, rolling_sum
from tidemark.schemas import DEFAULT_MEASURES, GOLD_MEASURES, ROLLING_COLUMN, ROLLING_SERIES
from tidemark.sources.responses import parse_whole


def _numbers(observations: DataFrame) -> DataFrame:
    value = number_value(F.col("value_raw")).alias("value_num")
    return computed(observations.select(*KEY, "run_ts", "request_seq", "pos", value)).where(F.col("value_num").isNotNull())


def value_versions(observations: DataFrame) -> DataFrame:
    """The spans in which each value was the known one: ``valid_from`` up to ``valid_to``.

    ``observations`` are raw-table rows with the ``run_ts`` of their answer. Of one run, the
    greatest ``(request_seq, pos)`` counts. Runs that repeat a number prolong its span, however it
    is written; a number that comes back after another one starts a new span. The last span of
    a series and date is open. Copies and the order of arrival don't matter.
    """
    # One shuffle by key serves the choice within a run and the windows over the runs.
    per_run = latest_per_key(_numbers(observations).repartition(*KEY), [*KEY, "run_ts"], ["request_seq", "pos"], ["value_num"])
    return _spans(per_run)


def _spans(per_run: DataFrame) -> DataFrame:
    """``value_versions`` of rows that are one per key and run."""
    runs = Window.partitionBy(*KEY).orderBy("run_ts")
    changes = (per_run.withColumn("_before", F.lag("value_num").over(runs))
               .where(F.col("_before").isNull() | (F.col("value_num") != F.col("_before"))))
    return changes.select(*KEY, F.col("run_ts").alias("valid_from"), F.lead("run_ts").over(runs).alias("valid_to"), "value_num")


def macro_vintages(observations: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The wide table as it was known at each of ``moments``, one row per moment and known date.

    Only the series with a column of their own are rebuilt from their versions. Of all others it
    matters when a date was first known, since a known date stays known: they count as one series
    without an id that has a single run per date. The observations are read once, and the rolling
    sum is taken over the wide rows that hold a month.
    """
    moment = F.array(*(F.lit(m).cast("timestamp") for m in moments))
    mapped = F.col("series_id").isin([series for series, _ in DEFAULT_MEASURES])
    runs = _numbers(observations).groupBy(
        F.when(mapped, F.col("series_id")).alias("series_id"), "ref_date", F.when(mapped, F.col("run_ts")).alias("_run")).agg(
        F.min("run_ts").alias("run_ts"), F.max_by("value_num", F.struct("request_seq", "pos")).alias("value_num"))
    known = F.filter(moment, lambda m: (F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (F.col("valid_to") > m)))
    values = _spans(runs.drop("_run")).select(F.explode(known).alias("as_of"), *KEY, "value_num")
    month = dict(DEFAULT_MEASURES)[ROLLING_SERIES]
    wide = pivot_series(values, by=("as_of",)).withColumn("_month", F.col(month).isNotNull())
    return rolling_sum(wide, month, by=("as_of", "_month"), out=ROLLING_COLUMN).drop("_month")


def with_values(silver: DataFrame, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Typed rows with the ``value_num`` of ``changes`` (one row per key, no NULLs) and a new ``load_ts``."""
    new = changes.select(*KEY, F.col("value_num").alias("_new"))
    changed = F.col("_new").isNotNull()
    return silver.join(new, KEY, "left").select(*(
        F.when(changed, F.col("_new")).otherwise(F.col(c)).alias(c) if c == "value_num" else
        F.when(changed, F.lit(run_ts).cast("timestamp")).otherwise(F.col(c)).alias(c) if c == "load_ts" else
        F.col(c) for c in silver.columns))


def changed_indicators(before: DataFrame, after: DataFrame) -> DataFrame:
    """The wide rows computed from ``after`` whose measures differ from those of ``before``.

    A revised month of the summed series changes the sums of later rows too, so both sides are
    computed for the mapped series: one row a day and series, whatever else the table holds.
    """
    mapped = F.col("series_id").isin([series for series, _ in DEFAULT_MEASURES])
    old, new = (macro_indicators(side.where(mapped)) for side in (before, after))
    differs = [~F.col(f"n.{m}").eqNullSafe(F.col(f"o.{m}")) for m in GOLD_MEASURES]
    joined = new.alias("n").join(old.alias("o"), "ref_date", "left")
    return joined.where(F.greatest(*differs)).select("ref_date", *(F.col(f"n.{m}") for m in GOLD_MEASURES))


def number_series(bronze: DataFrame) -> DataFrame:
    """Ids of series whose payloads hold more plain JSON numbers than strings."""
    payloads = parse_whole(bronze.select("series_id", "payload_json"), "payload_json")
    kind = F.schema_of_variant(F.when(F.col("_valid"), F.try_variant_get("_doc", "$[0].valor", "variant")))
    counts = payloads.select("series_id", kind.alias("kind")).groupBy("series_id").agg(
        F.count_if(F.col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")).alias("numbers"),
        F.count_if(F.col("kind") == "STRING").alias("strings"))
    return counts.where("numbers > strings").select("series_id")


def misread_numbers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Typed keys of number series with the value that their raw text means, where it differs."""
    right = bronze.join(number_series(bronze), "series_id", "left_semi").select(
        *KEY, number_value(F.col("value_raw"), "dot").alias("value_num")).where(F.col("value_num").isNotNull())
    typed = silver.select(*KEY, F.col("value_num").alias("_old"))
    return right.join(typed, KEY).where(~F.col("value_num").eqNullSafe(F.col("_old"))).drop("_old")
