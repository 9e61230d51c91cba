"""The series catalog: which series exist, which to fetch, and the requests to send.

The catalog is a dimension table with one row per series. It grows with the number of
series, which at cluster scale can reach millions, so joins against it carry no broadcast
hint: adaptive execution broadcasts it only when its measured size is below the
session's broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import CATALOG, DEFAULT_FREQUENCY, DEFAULT_SOURCE
from tidemark.sources.responses import classify_bodies

FETCH_FIELDS = ("series_id", "series_name", "source_url", "frequency")

# Default series installed by ``seed_catalog``: (series_id, series_name, unit, frequency).
DEFAULT_SEEDS: tuple[tuple[int, str, str | None, str], ...] = (
    (1, "FX_SELL", "R$/US$", "daily"),
    (11, "DAILY_RATE", "% a.d.", "daily"),
    (432, "POLICY_TARGET", "% a.a.", "daily"),
    (433, "PRICES_MM", "% a.m.", "monthly"),
    (20, "NEW_SERIES", None, "daily"),
)
# Base URL of a seeded series; ``{id}`` is its series id.
SEED_URL = "https://api.example.invalid/dados/serie/sgs.{id}/dados"


def list_catalog(catalog: DataFrame) -> DataFrame:
    """The whole catalog, inactive series included, ordered by id."""
    return catalog.orderBy("series_id")


def active_series(catalog: DataFrame) -> DataFrame:
    """Active catalog rows with their fetch fields, unchanged, ordered by id."""
    return catalog.where(F.col("active")).select(*FETCH_FIELDS).orderBy("series_id")


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Fetchable series: active rows with a non-zero id and a non-empty URL.

    A NULL frequency becomes ``daily``; other values, blank or odd case, are kept.
    """
    return (catalog.where(F.col("active"))
            .where(F.col("series_id").isNotNull() & (F.col("series_id") != 0))
            .where(F.col("source_url").isNotNull() & (F.col("source_url") != ""))
            .select("series_id", "series_name", "source_url",
                    F.coalesce(F.col("frequency"), F.lit(DEFAULT_FREQUENCY)).alias("frequency")))


def _field(el, name: str, kind: str):
    """A field read case-insensitively: lower-case name first, then upper-case."""
    return F.coalesce(F.try_variant_get(el, f"$.{name}", kind),
                      F.try_variant_get(el, f"$.{name.upper()}", kind))


def catalog_rows_from_json(texts: DataFrame, column: str = "json") -> DataFrame:
    """Catalog rows from JSON exports, one export per row of ``texts``.

    An export is a bare array of series objects or an object whose ``rows`` or ``data``
    key holds that array; field names may be upper-case. A field that an object omits takes the
    table's default, while a null stays NULL. Times of creation are left to the write.
    """
    doc = F.try_parse_json(F.col(column))
    arr = F.coalesce(F.try_variant_get(doc, "$", "array<variant>"),
                     F.try_variant_get(doc, "$.rows", "array<variant>"),
                     F.try_variant_get(doc, "$.data", "array<variant>"),
                     F.try_variant_get(doc, "$.ROWS", "array<variant>"),
                     F.try_variant_get(doc, "$.DATA", "array<variant>"))
    els = texts.select(F.explode(arr).alias("el"))

    def given(name: str, kind: str, default):
        return F.when(_field(F.col("el"), name, "variant").isNull(), F.lit(default)).otherwise(_field(F.col("el"), name, kind))

    return els.select(
        _field(F.col("el"), "series_id", "bigint").alias("series_id"),
        _field(F.col("el"), "series_name", "string").alias("series_name"),
        _field(F.col("el"), "unit", "string").alias("unit"),
        given("frequency", "string", DEFAULT_FREQUENCY).alias("frequency"),
        given("source", "string", DEFAULT_SOURCE).alias("source"),
        _field(F.col("el"), "source_url", "string").alias("source_url"),
        given("active", "boolean", True).alias("active"))


def catalog_from_json(texts: DataFrame, column: str = "json") -> DataFrame:
    """Fetchable series from JSON catalog exports, by the rules of ``normalize_catalog``."""
    return normalize_catalog(catalog_rows_from_json(texts, column))


def new_series(catalog: DataFrame, imported: DataFrame) -> DataFrame:
    """Imported rows with a usable id and URL whose id the catalog lacks, one per id.

    Of several rows with one id, the first in order of their values is taken.
    """
    usable = imported.where((F.col("series_id") != 0) & (F.col("source_url") != ""))
    rest = [c for c in imported.columns if c != "series_id"]
    return (usable.groupBy("series_id").agg(F.min(F.struct(*rest)).alias("_row")).select("series_id", "_row.*")
            .join(catalog.select("series_id"), "series_id", "left_anti"))


def build_requests(series: DataFrame, as_of: dt.date, lookback_days: int = 365,
                   start: dt.date | None = None) -> DataFrame:
    """One request per series: a window ending on ``as_of`` and the request URL.

    The window starts ``lookback_days`` before ``as_of``, or on ``start`` for a history
    load. An empty frequency becomes ``daily``. The URL appends ``formato=json`` and the
    window as ``dataInicial`` and ``dataFinal`` in ``dd/MM/yyyy``.
    """
    end = F.lit(as_of).cast("date")
    begin = F.lit(start).cast("date") if start is not None else F.date_sub(end, lookback_days)
    return _addressed(series.withColumn("window_start", begin).withColumn("window_end", end))


def _addressed(windows: DataFrame) -> DataFrame:
    """Requests for the ``window_start`` and ``window_end`` of fetchable series."""
    return windows.select(
        "series_id", "series_name", "source_url",
        F.when(F.col("frequency") == "", F.lit(DEFAULT_FREQUENCY)).otherwise(F.col("frequency")).alias("frequency"),
        "window_start", "window_end",
        F.concat(F.col("source_url"), F.lit("?formato=json&dataInicial="), F.date_format("window_start", "dd/MM/yyyy"),
                 F.lit("&dataFinal="), F.date_format("window_end", "dd/MM/yyyy")).alias("url"))


def missing_window_requests(series: DataFrame, answers: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Requests for the days from ``start`` to ``as_of`` that no usable saved answer covers.

    An answer covers its window if it came with status 200 and an array, even an empty one.
    Windows are first reduced to the longest per series and first day, so a series that was
    fetched very often has no more rows to put in order than there are days.
    """
    first, last = (F.lit(day).cast("date") for day in (start, as_of))
    usable = classify_bodies(answers.where(F.col("http_status") == 200).select("series_id", "window_start", "window_end", "body"))
    covered = (usable.where(F.col("body_class").isin("array", "empty_array"))
               .select("series_id", F.greatest("window_start", first).alias("begin"), F.least("window_end", last).alias("end"))
               .where(F.col("begin") <= F.col("end")).groupBy("series_id", "begin").agg(F.max("end").alias("end")))
    # The days before and after the wanted range bound the first and the last gap.
    edges = series.select("series_id", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("begin"))
    windows = edges.withColumn("end", F.col("begin")).unionByName(covered)
    earlier = Window.partitionBy("series_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (windows.withColumn("until", F.max("end").over(earlier)).where(F.col("begin") > F.date_add("until", 1))
            .select("series_id", F.date_add("until", 1).alias("window_start"), F.date_sub("begin", 1).alias("window_end")))
    return _addressed(gaps.join(series, "series_id"))


def seed_rows(spark: SparkSession, run_ts: dt.datetime,
              seeds=DEFAULT_SEEDS, url_template: str = SEED_URL) -> DataFrame:
    """Catalog rows for ``seeds``, active, stamped with ``run_ts``."""
    rows = [(sid, name, unit, freq, DEFAULT_SOURCE, url_template.format(id=sid), True,
             run_ts, run_ts) for sid, name, unit, freq in seeds]
    return spark.createDataFrame(rows, CATALOG)


def seed_catalog(catalog: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add seed rows whose id is absent; existing catalog rows win.

    Only the seed side, a handful of rows, is broadcast: the catalog is scanned once for
    the seed ids it already holds.
    """
    seed_ids = seeds.select("series_id")
    present = catalog.select("series_id").join(F.broadcast(seed_ids), "series_id", "left_semi")
    missing = seeds.join(F.broadcast(present), "series_id", "left_anti")
    return catalog.unionByName(missing.select(*catalog.columns))
