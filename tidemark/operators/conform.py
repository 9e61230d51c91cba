"""Shaping rows to a table's schema before a write.

Parquet enforces no column defaults, so ``conform`` does what the table definitions
promise: every column of the table is present with its declared type, decimals are
rounded half away from zero to six places, and a column the input omits gets its
default. A column that is present but NULL stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_FREQUENCY, DEFAULT_SOURCE, TABLES


def column_defaults(run_ts: dt.datetime) -> dict[str, dict[str, Column]]:
    """Defaults of omitted columns, per table."""
    ts = F.lit(run_ts).cast("timestamp")
    return {
        "series_catalog": {"frequency": F.lit(DEFAULT_FREQUENCY), "source": F.lit(DEFAULT_SOURCE),
                           "active": F.lit(True), "created_at": ts, "updated_at": ts},
        "series_raw": {"source": F.lit(DEFAULT_SOURCE), "ingested_at": ts},
        "series_daily": {"source": F.lit(DEFAULT_SOURCE), "load_ts": ts},
        "dm_macro_daily": {"load_ts": ts},
        "dm_events": {"created_at": ts},
    }


def conform(df: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """``df`` with exactly the columns of ``table``, cast, rounded and defaulted."""
    defaults = column_defaults(run_ts).get(table, {})
    cols = []
    for field in TABLES[table]:
        if field.name in df.columns:
            value = F.col(field.name)
            if field.dataType.typeName() == "decimal":
                value = F.round(value.cast("decimal(38,18)"), 6)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
