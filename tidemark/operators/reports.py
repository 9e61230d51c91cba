"""Read-only reports over the mart: views, recent rows, dashboard cards and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import GOLD_MEASURES


def macro_daily_view(gold: DataFrame) -> DataFrame:
    """The wide table in ascending date order."""
    return gold.orderBy("ref_date")


def recent_macro_days(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest dates of the wide table, newest first (a top-k, not a full sort)."""
    return gold.orderBy(F.col("ref_date").desc()).limit(n)


def recent_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently recorded events without their ids.

    Events of one run share ``created_at``, so ties break by newest date, then series id,
    then event type in byte order.
    """
    ordered = events.orderBy(F.col("created_at").desc(), F.col("ref_date").desc(),
                             F.col("series_id").asc(), F.col("event_type").asc())
    return ordered.limit(n).drop("event_id")


def latest_values(gold: DataFrame, measures=GOLD_MEASURES) -> DataFrame:
    """One row: each measure's value on the newest date where it is not NULL."""
    return gold.agg(*[F.max_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("ref_date"))).alias(m)
                      for m in measures])


def event_counts(events: DataFrame) -> DataFrame:
    """Events per series, exact event type and year of reference date."""
    return (events.groupBy("series_id", "event_type", F.year("ref_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def series_coverage(bronze: DataFrame) -> DataFrame:
    """First date, last date and row count of every series of the raw table."""
    return bronze.groupBy("series_id").agg(
        F.min("ref_date").alias("min_date"), F.max("ref_date").alias("max_date"),
        F.count(F.lit(1)).alias("n"))
