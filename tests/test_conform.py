"""Schema conformance with defaults, and JSON catalog exports."""

import json
from decimal import Decimal

from tests.helpers import TS
from tidemark.operators.conform import conform
from tidemark.sources.catalog import catalog_from_json


def test_conform_defaults_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, "2024-01-02", "1.0000005", None)],
                               "series_id int, ref_date string, value_num string, unit string")
    row = conform(df, "series_daily", TS).collect()[0]
    assert row.value_num == Decimal("1.000001") and row.unit is None
    assert row.source == "BCB/SGS" and row.series_name is None
    assert str(row.ref_date) == "2024-01-02"


def test_catalog_exports_in_any_envelope(spark):
    series = [{"series_id": 1, "series_name": "A", "source_url": "https://api.example.invalid/1",
               "frequency": None},
              {"SERIES_ID": 11, "SERIES_NAME": "B", "SOURCE_URL": "https://api.example.invalid/11",
               "FREQUENCY": "monthly"},
              {"series_id": 0, "source_url": "https://api.example.invalid/0"},
              {"series_id": 5, "source_url": ""}]
    texts = [json.dumps(series[:2]), json.dumps({"rows": series[2:]}), json.dumps({"data": [series[0]]})]
    df = spark.createDataFrame([(t,) for t in texts], "json string")
    got = sorted((r.series_id, r.frequency) for r in catalog_from_json(df).collect())
    assert got == [(1, "daily"), (1, "daily"), (11, "monthly")]
