"""Which series move ahead of the main indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_MEASURES

INDICATORS = tuple(series for series, _ in DEFAULT_MEASURES)


def monthly_changes(silver: DataFrame) -> DataFrame:
    """Change of each series' last value in a month against the month before; gaps give none.

    ``month`` counts months since year 0.
    """
    month = (F.year("ref_date") * 12 + F.month("ref_date")).alias("month")
    last = (silver.where(F.col("value_num").isNotNull() & F.col("ref_date").isNotNull()).groupBy("series_id", month)
            .agg(F.max_by("value_num", "ref_date").alias("value")))
    before = Window.partitionBy("series_id").orderBy("month")
    change = F.when(F.lag("month").over(before) == F.col("month") - 1, F.col("value") - F.lag("value").over(before))
    return last.select("series_id", "month", change.alias("change")).where(F.col("change").isNotNull())


def leading_indicators(silver: DataFrame, indicators: Sequence[int] = INDICATORS, max_lag: int = 12) -> DataFrame:
    """Correlation of every series' monthly changes with each indicator's changes up to ``max_lag`` months later.

    Pairs of series, indicator and lag with fewer than two common months are left out. The
    correlation is NULL where one side never varies.
    """
    changes = monthly_changes(silver)
    later = monthly_changes(silver.where(F.col("series_id").isin(list(indicators)))).select(
        F.col("series_id").alias("indicator_id"), F.col("month").alias("_at"), F.col("change").alias("later"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months"))
    # A row per indicator, month and lag: its size depends on the years covered alone.
    later = F.broadcast(later.withColumn("month", F.col("_at") - F.col("lag_months")).drop("_at"))
    pairs = changes.join(later, "month").where(F.col("series_id") != F.col("indicator_id"))
    constant = (F.min("change") == F.max("change")) | (F.min("later") == F.max("later"))
    x, y = F.col("change").cast("double"), F.col("later").cast("double")
    # corr() fails on a side without variance before the condition can leave it out.
    correlation = F.round(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), 6)
    return (pairs.groupBy("series_id", "indicator_id", "lag_months")
            .agg(F.count("*").alias("n"), F.when(~constant, correlation).alias("correlation")).where(F.col("n") >= 2))
