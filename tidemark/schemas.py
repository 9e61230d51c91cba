"""Table schemas, defaults and the series-to-column mapping of the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
DEC_STR = "decimal(18,6)"

# Default source label written when a row has none.
DEFAULT_SOURCE = "BCB/SGS"
# Frequency given to a catalog row with none.
DEFAULT_FREQUENCY = "daily"

# Wide-table measures fed by one series each: (series_id, column).
DEFAULT_MEASURES: tuple[tuple[int, str], ...] = (
    (432, "selic_meta_aa"),
    (11, "selic_diaria_ad"),
    (1, "usd_brl_ptax"),
    (433, "ipca_mm"),
)
# The monthly price series whose twelve-row sum becomes ipca_12m.
ROLLING_SERIES = 433
ROLLING_COLUMN = "ipca_12m"
ROLLING_ROWS = 12

GOLD_MEASURES = ("selic_meta_aa", "selic_diaria_ad", "usd_brl_ptax", "ipca_mm", "ipca_12m")
# Measures of the filled view and the names of their filled columns.
FILLED_MEASURES: tuple[tuple[str, str], ...] = (
    ("selic_meta_aa", "selic_meta_ff"),
    ("selic_diaria_ad", "selic_diaria_ff"),
    ("usd_brl_ptax", "usd_brl_ptax_ff"),
    ("ipca_12m", "ipca_12m_ff"),
)
FILL_ROWS = 7

# Alert rules: exchange-rate spikes and policy-rate changes.
SPIKE_SERIES = 1
SPIKE_COLUMN = "usd_brl_ptax"
SPIKE_THRESHOLD_PCT = "2.5"
POLICY_SERIES = 432
POLICY_COLUMN = "selic_meta_aa"

# Event types the events table accepts (case-sensitive).
EVENT_TYPES = ("SPIKE_UP", "SPIKE_DOWN", "POLICY_CHANGE", "CROSS_MM")

CATALOG = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("payload_json", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SILVER = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("value_num", DEC),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
])

GOLD = T.StructType(
    [T.StructField("ref_date", T.DateType())]
    + [T.StructField(m, DEC) for m in GOLD_MEASURES]
    + [T.StructField("load_ts", T.TimestampType())]
)

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_value", DEC),
    T.StructField("zscore", DEC),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Tables that the jobs create on their first write.
WINNERS = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("ref_date", T.DateType()),
    T.StructField("request_seq", T.LongType()), T.StructField("pos", T.IntegerType()),
])
PAYLOAD_REJECTS = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("series_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()), T.StructField("run_id", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "series_catalog": CATALOG,
    "api_responses": RESPONSES,
    "series_raw": BRONZE,
    "series_daily": SILVER,
    "dm_macro_daily": GOLD,
    "dm_events": EVENTS,
    "bronze_winners": WINNERS,
    "payload_rejects": PAYLOAD_REJECTS,
}

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "series_catalog": ("series_id",),
    "series_raw": ("series_id", "ref_date"),
    "series_daily": ("series_id", "ref_date"),
    "dm_macro_daily": ("ref_date",),
    "dm_events": ("ref_date", "series_id", "event_type"),
}


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """A timezone-aware UTC timestamp, safe to pass to ``F.lit`` under any session zone."""
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)
