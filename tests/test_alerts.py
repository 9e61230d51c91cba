"""Alert rules: the inclusive 2.5 percent boundary, zero previous values and the latest scope."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import gold
from tidemark.plans.jobs import event_candidates


def spike_gold(spark, values, column="usd"):
    rows = []
    for i, v in enumerate(values):
        day = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows.append((day, v, None, None, None, None) if column == "selic"
                    else (day, None, None, v, None, None))
    return gold(spark, rows)


@pytest.mark.parametrize("values,want", [
    ([4.0, 4.1], [("SPIKE_UP", "4.1", "2.5")]),
    ([4.0, 3.9], [("SPIKE_DOWN", "3.9", "-2.5")]),
    ([4.0, 4.099999], []),
    ([4.0, None, 4.2, None], [("SPIKE_UP", "4.2", "5")]),
    ([4.0, 4.4, 4.41], []),
    ([4.0], []),
    ([0, 4.0], []),
])
def test_spikes_latest(spark, values, want):
    out = event_candidates(spike_gold(spark, values), "latest").collect()
    got = [(r.event_type, str(r.event_value.normalize()), str(r.zscore.normalize())) for r in out]
    assert got == want


def test_spike_all_scope_finds_earlier_dates(spark):
    out = event_candidates(spike_gold(spark, [4.0, 4.4, 4.41]), "all").collect()
    assert [(str(r.ref_date), r.event_type) for r in out] == [("2024-01-02", "SPIKE_UP")]
    assert out[0].zscore == Decimal("10")


@pytest.mark.parametrize("values,want", [([11.75, 11.25], 1), ([11.75, 11.25, 11.25], 0)])
def test_policy_change_latest(spark, values, want):
    out = event_candidates(spike_gold(spark, values, "selic"), "latest").collect()
    assert len(out) == want
    if want:
        assert out[0].event_type == "POLICY_CHANGE" and out[0].event_value == Decimal("11.25")
        assert '"previous":11.750000' in out[0].details
