"""Run parameters used when a job is started without its own.

Jobs take the run date and the run timestamp as arguments so a run can be repeated
exactly; these are the values the packaged jobs use by default.
"""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import utc

AS_OF = dt.date(2026, 7, 1)
RUN_TS = utc(2026, 7, 1, 10, 30)
# Start of a full-history load.
HISTORY_START = dt.date(2015, 1, 1)
LOOKBACK_DAYS = 365
TOP_N = 20
# The first of every month from February 2016 to July 2026.
VINTAGES = tuple(utc(2016 + m // 12, m % 12 + 1, 1) for m in range(1, 127))


def run_id(kind: str, run_ts: dt.datetime) -> str:
    """A stable name for one run, so a restart finds the stages it already finished."""
    return f"{kind}-{run_ts.astimezone(dt.timezone.utc):%Y%m%dT%H%M%SZ}"
