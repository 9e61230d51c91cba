"""Physical plans: no Python in the core jobs, windows partitioned by series on long tables,
filters and column pruning reaching the Parquet scan."""

import contextlib
import io

import pytest

from tidemark.plans import jobs, reads

LONG_TABLE_WINDOWS = ["rolling_sum_all_series", "forward_fill_by_series", "spike_events_all_series",
                      "policy_changes_all_series", "latest_observation", "series_gaps"]
NO_PYTHON = ["macro_indicators", "explode_observations", "payload_rejects", "response_health",
             "to_silver_rows", "constraint_violations", "gold_consistency_check",
             "spike_events_all_series", "observation_revisions", "upsert_bronze"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_core_jobs_stay_in_the_jvm(spark, data_root, name):
    fn = getattr(reads, name, None) or getattr(jobs, name)
    text = plan(fn(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, name


@pytest.mark.parametrize("name", LONG_TABLE_WINDOWS)
def test_long_table_windows_are_partitioned(spark, data_root, name):
    text = plan(getattr(reads, name)(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in text, name


def test_series_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan(reads.series_slice(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(series_id), EqualTo(series_id,1)]" in text
    assert "ReadSchema: struct<series_id:bigint,ref_date:date,value_num:decimal(18,6)>" in text
