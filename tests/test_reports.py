"""Reports and checks on small hand-worked tables."""

import pytest

from tests.helpers import TS, answers, bronze, catalog, d, dec, events, gold, silver
from tests.test_merges import base_folder
from tidemark.plans import jobs, reads
from tidemark.schemas import utc


@pytest.fixture(scope="module")
def tables(spark):
    """A made-up mart with one fault of each kind."""
    return base_folder(
        spark,
        series_catalog=catalog(spark, [(1, True, "daily", "u1"), (11, False, " Daily ", "u11"), (5, True, "monthly", "")]),
        api_responses=answers(spark, [(1, 1, TS, '[{"data":"01/01/2024","valor":"4"}]'), (1, 1, TS, '[{"data":"01/01/2024","valor":"4"}]'),
                                      (2, 1, TS, '[{"data":"01/01/2024","valor":"5"},{"data":"02/01/2024","valor":"6"}]'), (3, 99, TS, "[]")]),
        series_raw=bronze(spark, [(1, "2024-01-01", "5", "s"), (1, "2024-01-02", "x", "s"), (1, "2024-01-20", "7", "s"), (98, "2024-01-01", "1", "s")]),
        series_daily=silver(spark, [(1, "2024-01-01", 4), (1, "2024-01-20", 7), (11, "2024-01-02", 1), (11, "2024-01-03", 2), (11, "2024-01-04", None),
                                    (11, "2024-01-05", 2), (97, "2024-01-02", 1)]),
        dm_macro_daily=gold(spark, [("2024-01-20", None, None, 8, None, None), ("2024-01-01", 10, None, 4, None, None)]),
        dm_events=events(spark, [(1, "2023-12-31", 1, "SPIKE_UP", TS), (2, "2024-01-20", 1, "SPIKE_UP", utc(2024, 3, 2)),
                                 (3, "2024-01-19", 1, "SPIKE_UP", utc(2024, 3, 2)), (4, "2024-01-19", 96, "odd", TS)]))


def rows(df, *columns):
    return sorted((tuple(str(r[c]) if hasattr(r[c], "year") else r[c] for c in columns) for r in df.collect()), key=str)


def test_catalog_reports(spark, tables):
    assert [r.series_id for r in reads.list_catalog(spark, tables).collect()] == [1, 5, 11]
    active = reads.active_series(spark, tables)
    assert active.columns == ["series_id", "series_name", "source_url", "frequency"]
    assert rows(active, "series_id", "source_url") == [(1, "u1"), (5, "")]


def test_seeds_fill_gaps_only(spark, tables):
    assert rows(jobs.seed_catalog(spark, tables), "series_id", "source_url") == sorted(
        [(1, "u1"), (11, "u11"), (5, "")] + [(i, f"https://api.example.invalid/dados/serie/sgs.{i}/dados") for i in (432, 433, 20)], key=str)


def test_coverage_and_catalog_fields(spark, tables):
    coverage = reads.series_coverage(spark, tables)
    assert [tuple(map(str, r)) for r in coverage.orderBy("series_id").collect()] == \
        [("1", "2024-01-01", "2024-01-20", "3"), ("98", "2024-01-01", "2024-01-01", "1")]
    assert rows(reads.enrich_with_catalog(spark, tables), "series_id", "ref_date", "series_name", "unit") == \
        [(1, f"2024-01-{day}", "S1", None) for day in ("01", "02", "20")]


def test_wide_table_reports(spark, tables):
    assert [str(r.ref_date) for r in reads.macro_daily_view(spark, tables).collect()] == ["2024-01-01", "2024-01-20"]
    assert [str(r.ref_date) for r in reads.recent_macro_days(spark, tables, 1).collect()] == ["2024-01-20"]
    latest = [tuple(r) for r in reads.latest_values(spark, tables).collect()]
    assert latest == [(dec(10), None, dec(8), None, None)]


def test_event_reports(spark, tables):
    recent = reads.recent_events(spark, tables, 3)
    assert "event_id" not in recent.columns
    assert [r.created_at.day for r in recent.collect()] == [2, 2, 1]
    assert sorted(tuple(r)[-1] for r in reads.event_counts(spark, tables).collect()) == [1, 1, 2]


def test_integrity_checks(spark, tables):
    found = {tuple(r) for r in reads.catalog_orphans(spark, tables).collect()}
    assert found == {("api_responses", 99, 1), ("series_raw", 98, 1), ("series_daily", 97, 1), ("dm_events", 96, 1)}
    broken = {r[0]: r[1] for r in reads.constraint_violations(spark, tables).collect() if r[1]}
    assert broken == {"raw_orphan_series": 1, "daily_orphan_series": 1, "daily_null_value": 1, "events_bad_type": 1}


def test_layers_are_compared(spark, tables):
    lined_up = rows(reads.layer_reconciliation(spark, tables), "series_id", "n_raw", "n_daily", "n_pending", "n_daily_only")
    assert lined_up == sorted([(1, 3, 2, 1, 0), (11, 0, 4, 0, 4), (97, 0, 1, 0, 1), (98, 1, 0, 1, 0)], key=str)
    assert rows(reads.unapplied_revisions(spark, tables), "series_id", "ref_date", "raw_value", "daily_value") == [(1, "2024-01-01", dec(5), dec(4))]
    assert rows(reads.typing_rejects(spark, tables), "ref_date", "reject_reason") == [("2024-01-02", "not_a_number")]
    stale = rows(reads.gold_consistency_check(spark, tables), "ref_date", "measure", "stored_value", "computed_value")
    assert ("2024-01-20", "usd_brl_ptax", dec(8), dec(7)) in stale and ("2024-01-01", "selic_meta_aa", dec(10), None) in stale
    assert ("2024-01-02", "selic_diaria_ad", None, dec(1)) in stale and len(stale) == 5


def test_freshness_and_gaps(spark, tables):
    assert rows(reads.stale_series(spark, tables, d("2024-01-21")), "series_id", "last_date", "days_behind") == [(1, "2024-01-20", 1), (5, None, None)]
    assert rows(reads.series_gaps(spark, tables), "series_id", "gap_start", "gap_end", "gap_days") == [(1, "2024-01-01", "2024-01-20", 19)]


def test_repeated_and_revised_answers(spark, tables):
    assert rows(reads.duplicate_landings(spark, tables), "request_seq", "series_id", "copies") == [(1, 1, 2)]
    assert rows(reads.observation_revisions(spark, tables), "ref_date", "n_obs", "n_values", "first_value", "last_value") == \
        [("2024-01-01", 2, 2, "4", "5")]


def test_level_changes_skip_missing_values(spark, tables):
    assert rows(reads.policy_changes_all_series(spark, tables), "series_id", "ref_date", "event_value", "previous") == \
        [(1, "2024-01-20", dec(7), dec(4)), (11, "2024-01-03", dec(2), dec(1))]
