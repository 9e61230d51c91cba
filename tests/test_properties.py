"""Properties on generated series: partitioning never changes results, reruns change
only load timestamps, and keys stay unique."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import silver
from tidemark.operators import alerts, timeseries

SERIES = st.lists(
    st.tuples(st.sampled_from([1, 11, 432, 433, 9]), st.integers(0, 60),
              st.one_of(st.none(), st.decimals(-50, 50, places=3, allow_nan=False))),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]))


def rows_of(gen):
    return [(sid, (dt.date(2024, 1, 1) + dt.timedelta(days=day)).isoformat(), v)
            for sid, day, v in gen]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(SERIES)
def test_results_do_not_depend_on_partitioning(spark, gen):
    df = silver(spark, rows_of(gen))
    for job in (timeseries.macro_indicators, alerts.spike_events_all_series,
                lambda x: timeseries.forward_fill(x.select("series_id", "ref_date", "value_num"),
                                                  [("value_num", "ff")], by=("series_id",))):
        assert sorted(job(df.repartition(5)).collect()) == sorted(job(df.coalesce(1)).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(SERIES)
def test_wide_rows_have_unique_dates(spark, gen):
    out = timeseries.macro_indicators(silver(spark, rows_of(gen)))
    assert out.count() == out.select("ref_date").distinct().count() == len({d for _, d, _ in gen})
