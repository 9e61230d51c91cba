"""Read-only jobs: each takes a session and a folder of mart tables and returns a DataFrame.

Nothing here writes. Every job reads whole tables with their declared schemas; filters
and column selections reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_date
from tidemark.operators import alerts, leads, quality, reports, revisions, timeseries, typing
from tidemark.plans import defaults
from tidemark.schemas import FILLED_MEASURES, GOLD_MEASURES
from tidemark.sources import catalog as cat
from tidemark.sources import responses as resp
from tidemark.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- catalog ----------------------------------------------------------------------------
def list_catalog(spark, tables_dir):
    """The whole catalog, inactive series included."""
    return cat.list_catalog(_t(spark, tables_dir, "series_catalog"))


def active_series(spark, tables_dir):
    """Active series with their fetch fields."""
    return cat.active_series(_t(spark, tables_dir, "series_catalog"))


def normalize_catalog(spark, tables_dir):
    """Fetchable series: active, with a usable id and URL."""
    return cat.normalize_catalog(_t(spark, tables_dir, "series_catalog"))


def build_requests(spark, tables_dir, as_of: dt.date = defaults.AS_OF,
                   lookback_days: int = defaults.LOOKBACK_DAYS):
    """One request per fetchable series for a window ending on ``as_of``."""
    series = cat.normalize_catalog(_t(spark, tables_dir, "series_catalog"))
    return cat.build_requests(series, as_of, lookback_days)


def missing_window_requests(spark, tables_dir, start: dt.date = defaults.HISTORY_START,
                            as_of: dt.date = defaults.AS_OF):
    """Requests for only the days that no usable saved answer covers."""
    series = cat.normalize_catalog(_t(spark, tables_dir, "series_catalog"))
    return cat.missing_window_requests(series, _t(spark, tables_dir, "api_responses"), start, as_of)


# -- saved answers ------------------------------------------------------------------------
def explode_observations(spark, tables_dir):
    """Usable array elements of saved answers, one row each."""
    obs = resp.explode_observations(_t(spark, tables_dir, "api_responses"))
    return obs.select("series_id", "request_seq", "pos", "data", "valor")


def clean_dates(spark, tables_dir):
    """Element dates parsed from day/month/year text, rejects flagged."""
    obs = resp.explode_observations(_t(spark, tables_dir, "api_responses"))
    ref_date, reason = clean_date(F.col("data"))
    return obs.select("request_seq", "pos", "data", ref_date.alias("ref_date"),
                      reason.alias("reject_reason"))


def to_bronze_rows(spark, tables_dir):
    """Raw-table rows from usable elements with valid dates."""
    obs = resp.explode_observations(_t(spark, tables_dir, "api_responses"))
    return resp.to_bronze_rows(obs)


def payload_rejects(spark, tables_dir):
    """Quarantine report: bodies and elements that yield no raw row."""
    return resp.payload_rejects(_t(spark, tables_dir, "api_responses"))


def response_health(spark, tables_dir):
    """Fetch outcomes per series."""
    return resp.response_health(_t(spark, tables_dir, "api_responses"))


def duplicate_landings(spark, tables_dir):
    """Answers saved more than once under one request number."""
    return resp.duplicate_landings(_t(spark, tables_dir, "api_responses"))


def observation_revisions(spark, tables_dir):
    """Series and dates whose value text changed between saved answers."""
    obs = resp.explode_observations(_t(spark, tables_dir, "api_responses"))
    return resp.observation_revisions(resp.to_bronze_rows(obs))


def approx_distinct_dates(spark, tables_dir):
    """Estimated distinct dates each series delivered across all saved answers."""
    obs = resp.explode_observations(_t(spark, tables_dir, "api_responses"), drop_copies=False)
    return resp.approx_distinct_dates(resp.to_bronze_rows(obs))


def _dated_observations(spark, tables_dir):
    """Dated values of all saved answers with the time of their run; copies are harmless."""
    answers = _t(spark, tables_dir, "api_responses")
    return resp.dated_values(resp.explode_observations(answers, drop_copies=False, carry=["run_ts"]), ["run_ts"])


def value_versions(spark, tables_dir):
    """Each value of every series and date with the span in which it was the known one."""
    return revisions.value_versions(_dated_observations(spark, tables_dir))


def macro_vintages(spark, tables_dir, moments=defaults.VINTAGES):
    """The wide table as it was known at each of ``moments``."""
    return revisions.macro_vintages(_dated_observations(spark, tables_dir), moments)


# -- raw and typed tables ---------------------------------------------------------------
def clean_numbers(spark, tables_dir):
    """Raw value text parsed as Brazilian-format numbers."""
    return typing.clean_numbers(_t(spark, tables_dir, "series_raw"), "pt_br")


def clean_numbers_dot(spark, tables_dir):
    """Raw value text parsed with a decimal dot and comma thousands marks."""
    return typing.clean_numbers(_t(spark, tables_dir, "series_raw"), "dot")


def enrich_with_catalog(spark, tables_dir):
    """Raw rows of known series with catalog name and unit."""
    return typing.enrich_with_catalog(_t(spark, tables_dir, "series_raw"),
                                      _t(spark, tables_dir, "series_catalog"))


def pending_rows(spark, tables_dir):
    """Raw rows still waiting for the typed table."""
    return typing.pending_rows(_t(spark, tables_dir, "series_raw"),
                               _t(spark, tables_dir, "series_catalog"),
                               _t(spark, tables_dir, "series_daily"))


def to_silver_rows(spark, tables_dir):
    """Typed rows from every parseable raw row of a known series."""
    enriched = typing.enrich_with_catalog(_t(spark, tables_dir, "series_raw"),
                                          _t(spark, tables_dir, "series_catalog"))
    return typing.to_silver_rows(enriched)


def typing_rejects(spark, tables_dir):
    """Raw rows of known series whose text does not parse, with the reason; they stay pending."""
    enriched = typing.enrich_with_catalog(_t(spark, tables_dir, "series_raw"),
                                          _t(spark, tables_dir, "series_catalog"))
    return typing.typing_rejects(enriched)


def series_coverage(spark, tables_dir):
    """First date, last date and row count per series of the raw table."""
    return reports.series_coverage(_t(spark, tables_dir, "series_raw"))


# -- time series on the typed table -------------------------------------------------------
def date_spine(spark, tables_dir):
    """Distinct observation dates of all series."""
    return timeseries.date_spine(_t(spark, tables_dir, "series_daily"))


def series_slice(spark, tables_dir, series_id: int = 1, alias: str = "usd_brl_ptax"):
    """One series as a date and a value column named for the wide table."""
    return timeseries.series_slice(_t(spark, tables_dir, "series_daily"), series_id, alias)


def pivot_series(spark, tables_dir):
    """One row per date, one column per mapped series."""
    return timeseries.pivot_series(_t(spark, tables_dir, "series_daily"))


def macro_indicators(spark, tables_dir):
    """The wide table computed from the typed table, without writing."""
    return timeseries.macro_indicators(_t(spark, tables_dir, "series_daily"))


def rolling_sum(spark, tables_dir, series_id: int = 433, rows: int = 12):
    """Twelve-row running sum of the monthly price series."""
    silver = _t(spark, tables_dir, "series_daily").where(F.col("series_id") == series_id)
    return timeseries.rolling_sum(silver.select("series_id", "ref_date", "value_num"),
                                  rows=rows).select("ref_date", "value_num", "sum_12")


def rolling_sum_all_series(spark, tables_dir, rows: int = 12):
    """Twelve-row running sum of every series."""
    silver = _t(spark, tables_dir, "series_daily").select("series_id", "ref_date", "value_num")
    return timeseries.rolling_sum(silver, rows=rows)


def forward_fill_by_series(spark, tables_dir, max_rows: int = 7):
    """Seven-row fill of every series of the typed table."""
    silver = _t(spark, tables_dir, "series_daily").select("series_id", "ref_date", "value_num")
    return timeseries.forward_fill(silver, [("value_num", "value_ff")], max_rows,
                                   by=("series_id",))


def latest_observation(spark, tables_dir):
    """Newest non-null observation of every series with the value before it."""
    return timeseries.latest_observation(_t(spark, tables_dir, "series_daily"))


def spike_events_all_series(spark, tables_dir):
    """The spike rule on every series."""
    return alerts.spike_events_all_series(_t(spark, tables_dir, "series_daily"))


def policy_changes_all_series(spark, tables_dir):
    """The level-change rule on every series."""
    return alerts.policy_changes_all_series(_t(spark, tables_dir, "series_daily"))


def approx_change_quantiles(spark, tables_dir):
    """Approximate quantiles of absolute day-over-day percent change per series."""
    return alerts.approx_change_quantiles(_t(spark, tables_dir, "series_daily"))


def leading_indicators(spark, tables_dir):
    """Series whose monthly changes run ahead of the main indicators."""
    return leads.leading_indicators(_t(spark, tables_dir, "series_daily"))


# -- wide table -------------------------------------------------------------------------
def macro_daily_view(spark, tables_dir):
    """The wide table in date order."""
    return reports.macro_daily_view(_t(spark, tables_dir, "dm_macro_daily"))


def recent_macro_days(spark, tables_dir, n: int = defaults.TOP_N):
    """The newest dates of the wide table."""
    return reports.recent_macro_days(_t(spark, tables_dir, "dm_macro_daily"), n)


def latest_values(spark, tables_dir):
    """Dashboard cards: each measure's latest known value."""
    return reports.latest_values(_t(spark, tables_dir, "dm_macro_daily"))


def forward_fill(spark, tables_dir, max_rows: int = 7):
    """The wide table's filled view."""
    gold = _t(spark, tables_dir, "dm_macro_daily").select("ref_date", *GOLD_MEASURES)
    return timeseries.forward_fill(gold, FILLED_MEASURES, max_rows)


def pct_change(spark, tables_dir):
    """Day-over-day percent change of the exchange rate, skipping missing days."""
    gold = _t(spark, tables_dir, "dm_macro_daily").select("ref_date", "usd_brl_ptax")
    out = timeseries.pct_change(gold, "usd_brl_ptax")
    return out.select("ref_date", "usd_brl_ptax", "prev",
                      F.col("pct_change").cast("double").alias("pct_change"))


def previous_value(spark, tables_dir):
    """The policy target rate with its preceding non-null value."""
    gold = _t(spark, tables_dir, "dm_macro_daily").select("ref_date", "selic_meta_aa")
    return timeseries.previous_value(gold, "selic_meta_aa")


def spike_events(spark, tables_dir):
    """Exchange-rate spike events over the whole wide table."""
    return alerts.spike_events(_t(spark, tables_dir, "dm_macro_daily"))


def change_events(spark, tables_dir):
    """Policy-rate change events over the whole wide table."""
    return alerts.change_events(_t(spark, tables_dir, "dm_macro_daily"))


# -- events -----------------------------------------------------------------------------
def recent_events(spark, tables_dir, n: int = defaults.TOP_N):
    """The most recently recorded events without ids."""
    return reports.recent_events(_t(spark, tables_dir, "dm_events"), n)


def event_counts(spark, tables_dir):
    """Events per series, type and year."""
    return reports.event_counts(_t(spark, tables_dir, "dm_events"))


# -- checks -----------------------------------------------------------------------------
def constraint_violations(spark, tables_dir):
    """Counts of rows breaking each integrity rule of the mart."""
    return quality.constraint_violations(*[_t(spark, tables_dir, n) for n in (
        "series_catalog", "series_raw", "series_daily", "dm_macro_daily", "dm_events")])


def catalog_orphans(spark, tables_dir):
    """Series ids used by other tables but unknown to the catalog."""
    tables = {n: _t(spark, tables_dir, n).select("series_id")
              for n in ("api_responses", "series_raw", "series_daily", "dm_events")}
    return quality.catalog_orphans(_t(spark, tables_dir, "series_catalog"), tables)


def layer_reconciliation(spark, tables_dir):
    """How raw and typed rows line up per series."""
    return quality.layer_reconciliation(_t(spark, tables_dir, "series_raw"),
                                        _t(spark, tables_dir, "series_daily"))


def unapplied_revisions(spark, tables_dir):
    """Raw revisions that never reached the typed table."""
    return quality.unapplied_revisions(_t(spark, tables_dir, "series_raw"),
                                       _t(spark, tables_dir, "series_daily"))


def gold_consistency_check(spark, tables_dir):
    """Where the stored wide table differs from a fresh computation."""
    return quality.gold_consistency_check(_t(spark, tables_dir, "dm_macro_daily"),
                                          _t(spark, tables_dir, "series_daily"))


def event_audit(spark, tables_dir):
    """Recorded alerts that the wide table as it stands does not bear out, and missing ones."""
    return quality.event_audit(_t(spark, tables_dir, "dm_macro_daily"), _t(spark, tables_dir, "dm_events"))


def stale_series(spark, tables_dir, as_of: dt.date = defaults.AS_OF):
    """Newest typed date of every active series and its delay."""
    return quality.stale_series(_t(spark, tables_dir, "series_catalog"),
                                _t(spark, tables_dir, "series_daily"), as_of)


def series_gaps(spark, tables_dir, max_days: int = 7):
    """Holes longer than the filled view bridges in daily series."""
    return quality.series_gaps(_t(spark, tables_dir, "series_catalog"),
                               _t(spark, tables_dir, "series_daily"), max_days)
