"""Small tables built in tests, with the mart's schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.schemas import BRONZE, CATALOG, EVENTS, GOLD, RESPONSES, SILVER, utc

TS = utc(2024, 3, 1, 10, 30)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


def silver(spark, rows):
    """rows: (series_id, 'YYYY-MM-DD', value)."""
    return spark.createDataFrame(
        [(sid, f"S{sid}", d(day), dec(v), "u", "BCB/SGS", TS) for sid, day, v in rows], SILVER)


def gold(spark, rows):
    """rows: ('YYYY-MM-DD', selic_meta, selic_diaria, usd, ipca_mm, ipca_12m)."""
    return spark.createDataFrame(
        [(d(r[0]), *[dec(x) for x in r[1:6]], TS) for r in rows], GOLD)


def bronze(spark, rows):
    """rows: (series_id, 'YYYY-MM-DD', value_raw, source)."""
    return spark.createDataFrame(
        [(sid, d(day), raw, None, src, TS) for sid, day, raw, src in rows], BRONZE)


def catalog(spark, rows):
    """rows: (series_id, active, frequency, source_url)."""
    return spark.createDataFrame(
        [(sid, f"S{sid}", None, freq, "BCB/SGS", url, active, TS, TS)
         for sid, active, freq, url in rows], CATALOG)


def answers(spark, rows):
    """rows: (request_seq, series_id, run_ts, body)."""
    return spark.createDataFrame(
        [(seq, ts, sid, "https://api.example.invalid/x", d("2024-01-01"), d("2024-01-31"),
          200, ts, body, None) for seq, sid, ts, body in rows], RESPONSES)


def events(spark, rows):
    """rows: (event_id, 'YYYY-MM-DD', series_id, type, created_at)."""
    return spark.createDataFrame(
        [(eid, d(day), sid, typ, dec(1), None, None, ts) for eid, day, sid, typ, ts in rows], EVENTS)
