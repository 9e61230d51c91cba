"""Aligning series by date and the windows over them.

Long tables hold at most one row per ``(series_id, ref_date)``, so a series has at most
one row per calendar day: windows partitioned by series are bounded by the date span
(about 36,500 rows a century) however many series or rows the table holds. The wide
table has one row per date for the same reason, so its unpartitioned windows are bounded
too; pass ``by`` for a wide table that carries several entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import (DEC_STR, DEFAULT_MEASURES, FILL_ROWS, FILLED_MEASURES,
                              ROLLING_COLUMN, ROLLING_ROWS, ROLLING_SERIES)


def _window(by: Sequence[str], order: str = "ref_date"):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(order)


def date_spine(silver: DataFrame) -> DataFrame:
    """Distinct observation dates of all series; not a dense calendar."""
    return silver.where(F.col("ref_date").isNotNull()).select("ref_date").distinct()


def series_slice(silver: DataFrame, series_id: int = 1, alias: str = "usd_brl_ptax") -> DataFrame:
    """One series as ``(ref_date, <alias>)``; NULL values are kept."""
    return silver.where(F.col("series_id") == series_id).select(
        "ref_date", F.col("value_num").alias(alias))


def _measure_of(series_col: Column, measures: Sequence[tuple[int, str]]) -> Column:
    expr = None
    for sid, name in measures:
        expr = (F.when(series_col == sid, F.lit(name)) if expr is None
                else expr.when(series_col == sid, F.lit(name)))
    return expr if expr is not None else F.lit(None).cast("string")


def _pivot_long(tagged: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per date from ``(ref_date, measure, value)`` rows; one aggregate, one shuffle."""
    aggs = [F.max(F.when(F.col("measure") == c, F.col("value"))).cast(DEC_STR).alias(c)
            for c in columns]
    return tagged.groupBy(*by, "ref_date").agg(*aggs)


def pivot_series(silver: DataFrame,
                 measures: Sequence[tuple[int, str]] = DEFAULT_MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """One row per date of any series, one column per mapped series.

    Written as one conditional aggregate grouped by date, which equals left-joining each
    series onto the date spine (keys are unique) but scans and shuffles the table once.
    A date held only by unmapped series gives a row of NULLs. ``by`` names columns that tell
    several states of the typed table apart, each of which gets rows of its own.
    """
    tagged = silver.where(F.col("ref_date").isNotNull()).select(
        *by, "ref_date", _measure_of(F.col("series_id"), measures).alias("measure"),
        F.col("value_num").alias("value"))
    return _pivot_long(tagged, [name for _, name in measures], by)


def rolling_sum(df: DataFrame, value: str = "value_num", rows: int = ROLLING_ROWS,
                by: Sequence[str] = ("series_id",), out: str = "sum_12") -> DataFrame:
    """Sum of the non-null values of each row and its ``rows - 1`` predecessors.

    Rows, not months: a missing month is skipped. The first rows get partial sums; the
    sum is NULL when every value in the frame is NULL or the sum exceeds the column's type.
    """
    w = _window(by).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.sum(value).over(w).try_cast(DEC_STR))


def macro_indicators(silver: DataFrame,
                     measures: Sequence[tuple[int, str]] = DEFAULT_MEASURES,
                     rolling_series: int = ROLLING_SERIES,
                     rolling_column: str = ROLLING_COLUMN,
                     rows: int = ROLLING_ROWS) -> DataFrame:
    """The wide table computed from the typed table, without writing it.

    Mapped series become columns; the rolling series' twelve-row sum, taken on its own
    rows before the pivot, becomes ``rolling_column`` on that series' dates only. Both
    feed a single aggregate grouped by date.
    """
    base = silver.where(F.col("ref_date").isNotNull()).select("series_id", "ref_date", "value_num")
    tagged = base.select("ref_date", _measure_of(F.col("series_id"), measures).alias("measure"),
                         F.col("value_num").alias("value"))
    rolled = (rolling_sum(base.where(F.col("series_id") == rolling_series), rows=rows,
                          out="value").select("ref_date", F.lit(rolling_column).alias("measure"), "value"))
    columns = [name for _, name in measures] + [rolling_column]
    return _pivot_long(tagged.unionByName(rolled), columns)


def forward_fill(df: DataFrame, columns: Sequence[tuple[str, str]] = FILLED_MEASURES,
                 max_rows: int = FILL_ROWS, by: Sequence[str] = (),
                 order: str = "ref_date") -> DataFrame:
    """Add filled columns: the first non-null of a row's value and its ``max_rows`` predecessors.

    Rows count, not days, and filled values are not carried further. Equal to a chain of
    ``coalesce(c, lag(c, 1), ..., lag(c, max_rows))`` but evaluated as one frame.
    """
    w = _window(by, order).rowsBetween(-max_rows, 0)
    return df.select("*", *[F.last(src, ignorenulls=True).over(w).alias(dst)
                            for src, dst in columns])


def previous_value(df: DataFrame, value: str, by: Sequence[str] = (),
                   out: str = "prev") -> DataFrame:
    """Drop NULL values, then attach the preceding remaining value."""
    return (df.where(F.col(value).isNotNull())
            .withColumn(out, F.lag(value).over(_window(by))))


def percent_change(value: Column, prev: Column) -> Column:
    """``(value / prev - 1) * 100`` in decimal arithmetic; NULL when prev is NULL or 0.

    The ratio keeps 19 decimal places and the result 15 (``decimal(38,15)``), far below
    the six places the alerts round to.
    """
    hundred = F.lit(100).cast("decimal(3,0)")
    return F.when(prev != 0, F.try_divide(value - prev, prev) * hundred)


def pct_change(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Drop NULL values, then add ``prev`` and the exact decimal ``pct_change``."""
    return (previous_value(df, value, by)
            .withColumn("pct_change", percent_change(F.col(value), F.col("prev"))))


def latest_observation(silver: DataFrame, value: str = "value_num",
                       by: Sequence[str] = ("series_id",)) -> DataFrame:
    """Newest non-null row of every series with the value before it.

    The rank filter keeps two rows per series and plans as a per-partition group limit,
    so only those rows reach the final aggregate.
    """
    w = Window.partitionBy(*by).orderBy(F.col("ref_date").desc())
    top2 = (silver.where(F.col(value).isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2))
    return top2.groupBy(*by).agg(
        F.max("ref_date").alias("ref_date"),
        F.max_by(value, F.col("ref_date")).alias(value),
        F.max(F.when(F.col("_rn") == 2, F.col(value))).alias("prev_value"))
