"""The mart's writing jobs and the daily chain built from them.

Each job reads the current version of its input tables from a ``TableStore``, builds one
logical plan and publishes its output as a new table version (or an appended folder)
with one commit record. Stages of a chain talk only through written tables, so each
write also cuts the lineage for the next stage.

A run has a stable id derived from its parameters. The commit log records which of its
stages finished, so starting the same run again skips those stages and redoes only the
rest; a stage that stopped in the middle of a write left no commit and is redone from
the same inputs, giving the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts, merge, quality, revisions, timeseries, typing
from tidemark.operators.conform import conform
from tidemark.plans import defaults
from tidemark.session import new_warehouse
from tidemark.sources import catalog as cat
from tidemark.sources import responses as resp
from tidemark.sources.fetch import Transport, fetch_series, http_get
from tidemark.sources.tables import StaleTable, TableStore, read_table

# Adds the answers' columns to requests; by default one GET per request.
Fetch = Callable[[DataFrame], DataFrame]

STAGES = ("bronze", "silver", "gold", "events")
LIVE_STAGES = ("fetch",) + STAGES


def open_store(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> TableStore:
    """A store over ``tables_dir``; writes go to ``warehouse`` or a fresh shared folder."""
    return TableStore(spark, tables_dir, warehouse or new_warehouse(spark))


# -- stage builders: each returns the DataFrames one stage writes ---------------------------
def fetch_stage(store: TableStore, run_id: str, as_of: dt.date, run_ts: dt.datetime,
                transport: Transport | None = None, lookback_days: int = defaults.LOOKBACK_DAYS,
                start: dt.date | None = None, parallelism: int | None = None,
                fetch: Fetch | None = None) -> dict[str, dict[str, DataFrame]]:
    """Fetch one answer per fetchable series and save it before anything parses it.

    Request numbers continue above the greatest saved one, so answers of later runs win
    the raw-table merge. Saving first means a retried or restarted run parses the same
    answers instead of fetching again.
    """
    series = cat.normalize_catalog(store.read("series_catalog"))
    requests = cat.build_requests(series, as_of, lookback_days, start)
    answers = fetch(requests) if fetch else fetch_series(requests, transport or http_get, parallelism)
    saved = store.read("api_responses").agg(F.max("request_seq").alias("m")).first()["m"] or 0
    numbered = answers.select(
        (F.lit(saved + 1).cast("bigint") + F.monotonically_increasing_id()).alias("request_seq"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"), "series_id", "url", "window_start",
        "window_end", "http_status", "received_at", "body", "error")
    return {"append": {"api_responses": numbered}}


def _answers(store: TableStore, window_start: dt.date | None, run_id: str | None = None) -> DataFrame:
    answers = store.added("api_responses", run_id) if run_id else store.read("api_responses")
    if window_start is not None:
        answers = answers.where(F.col("window_start") == F.lit(window_start).cast("date"))
    return answers


def of_fetchable(parsed: DataFrame, store: TableStore) -> DataFrame:
    """Parsed rows of series the catalog lists as fetchable."""
    fetchable = cat.normalize_catalog(store.read("series_catalog")).select("series_id")
    return parsed.join(fetchable, "series_id", "left_semi")


def unrecorded(store: TableStore, name: str, rejects: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rejects`` whose keys the quarantine table ``name`` lacks; nulls are equal."""
    if not store.exists(name):
        return rejects
    old = store.read(name).select(*(F.col(k).alias(f"_old_{k}") for k in keys))
    return rejects.join(old, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys], "left_anti")


def merge_raw_winners(store: TableStore, staged: DataFrame,
                      run_ts: dt.datetime) -> dict[str, tuple[DataFrame, list[int]] | DataFrame]:
    """Merge one-row-per-key raw winners into the raw table, rewriting only touched years.

    The winners have been staged, so the batch is computed once; the years they touch
    (at most a few dozen values) decide which year folders are rewritten.
    """
    if not store.fully_year_partitioned("series_raw"):
        return {"series_raw": merge.merge_bronze_winners(store.read("series_raw"), staged, run_ts)}
    years = [r[0] for r in staged.select(F.year("ref_date")).distinct().collect()]
    merged = merge.merge_bronze_winners(store.read("series_raw", years), staged, run_ts)
    return {"series_raw": (merged, years)}


def raw_write_plan(merged: dict) -> dict[str, dict]:
    value = merged["series_raw"]
    if isinstance(value, tuple):
        return {"replace_years": {"series_raw": value}}
    return {"overwrite": {"series_raw": value}}


def bronze_stage(store: TableStore, run_id: str, run_ts: dt.datetime, catalog_filter: bool = True,
                 window_start: dt.date | None = None,
                 only_this_run: bool = False) -> dict[str, dict[str, DataFrame]]:
    """Merge parsed answers into the raw table and quarantine what could not be parsed.

    By default every saved answer is merged; ``only_this_run`` takes just the answers this
    run fetched.
    """
    answers = _answers(store, window_start, run_id if only_this_run else None)
    # Bodies are parsed once; the batch and the quarantine both read the staged result.
    parsed = resp.parse_answers(answers)
    parsed = store.stage(of_fetchable(parsed, store) if catalog_filter else parsed, run_id, "parsed")
    winners = merge.bronze_winners(resp.usable_rows(parsed))
    out = raw_write_plan(merge_raw_winners(store, store.stage(winners, run_id, "bronze-batch"), run_ts))
    rejects = unrecorded(store, "payload_rejects", resp.rejected_rows(parsed), ["request_seq", "pos"]) \
        .withColumn("run_id", F.lit(run_id))
    out["append"] = {"payload_rejects": rejects}
    return out


def silver_stage(store: TableStore, run_id: str, run_ts: dt.datetime,
                 refresh: bool = False) -> dict[str, dict[str, DataFrame]]:
    """Type raw rows into the typed table.

    Incremental (default): only raw keys absent from the typed table are parsed and
    appended; rows that fail to parse are kept in ``typing_rejects`` and stay pending.
    ``refresh``: every parseable raw row of a known series is upserted.
    """
    bronze, catalog, silver = (store.read(n) for n in ("series_raw", "series_catalog",
                                                         "series_daily"))
    if refresh:
        batch = typing.to_silver_rows(typing.enrich_with_catalog(bronze, catalog))
        return {"overwrite": {"series_daily": merge.merge_silver(silver, batch, run_ts)}}
    pending = typing.pending_rows(bronze, catalog, silver)
    new_rows = merge.insert_new_silver(typing.to_silver_rows(pending), run_ts)
    rejects = unrecorded(store, "typing_rejects", typing.typing_rejects(pending),
                         ["series_id", "ref_date", "value_raw"]).withColumn("run_id", F.lit(run_id))
    return {"append": {"series_daily": new_rows, "typing_rejects": rejects}}


def typed_values_stage(store: TableStore, changes: DataFrame, run_ts: dt.datetime) -> dict[str, dict]:
    """Give typed rows the values of ``changes``, rewriting only the years they fall in."""
    years = [r[0] for r in changes.select(F.year("ref_date")).distinct().collect()]
    if not years:
        return {}
    if store.fully_year_partitioned("series_daily"):
        return {"replace_years": {"series_daily": (
            revisions.with_values(store.read("series_daily", years), changes, run_ts), years)}}
    return {"overwrite": {"series_daily": revisions.with_values(store.read("series_daily"), changes, run_ts)}}


def revisions_stage(store: TableStore, run_id: str, run_ts: dt.datetime) -> dict[str, dict]:
    """Carry revised raw values into the typed table and the wide rows that they change.

    Both tables are published together: a typed table alone would hide from the next run which
    wide rows are still to be changed.
    """
    typed = store.read("series_daily")
    revised = quality.unapplied_revisions(store.read("series_raw"), typed)
    changes = store.stage(revised.select(*merge.KEY, F.col("raw_value").alias("value_num")), run_id, "revised")
    out = typed_values_stage(store, changes, run_ts)
    if out:
        wide = revisions.changed_indicators(typed, revisions.with_values(typed, changes, run_ts))
        out.setdefault("overwrite", {})["dm_macro_daily"] = merge.merge_gold(store.read("dm_macro_daily"), wide, run_ts)
    return out


def gold_stage(store: TableStore, run_id: str, run_ts: dt.datetime) -> dict[str, dict[str, DataFrame]]:
    """Recompute the wide table from the typed table and upsert every computed date."""
    computed = timeseries.macro_indicators(store.read("series_daily"))
    merged = merge.merge_gold(store.read("dm_macro_daily"), computed, run_ts)
    return {"overwrite": {"dm_macro_daily": merged}}


def event_candidates(gold: DataFrame, scope: str = "latest") -> DataFrame:
    """Spike and policy-change candidates; ``latest`` tests only each column's newest row."""
    spikes = alerts.spike_events(gold)
    changes = alerts.change_events(gold)
    if scope == "latest":
        spikes = alerts.latest_only(spikes, gold, "usd_brl_ptax")
        changes = alerts.latest_only(changes, gold, "selic_meta_aa")
    elif scope != "all":
        raise ValueError("scope must be 'latest' or 'all'")
    return spikes.unionByName(changes)


def events_stage(store: TableStore, run_id: str, run_ts: dt.datetime,
                 scope: str = "latest") -> dict[str, dict[str, DataFrame]]:
    """Append new alert events; existing events keep their ids, values and times."""
    events = store.read("dm_events")
    fresh = merge.new_events(events, event_candidates(store.read("dm_macro_daily"), scope),
                             run_ts, merge.max_event_id(events))
    return {"append": {"dm_events": fresh}}


def redo(store: TableStore, attempt: Callable[[], None], tries: int = 5) -> None:
    """Run a stage, again from the current tables if another writer came first."""
    for left in reversed(range(tries)):
        store.refresh()
        try:
            return attempt()
        except StaleTable:
            if not left:
                raise


def _publish(store: TableStore, run_id: str, stage: str, build: Callable[[], dict]) -> None:
    redo(store, lambda: store.write_stage(run_id, stage, **build()))


def run_stages(store: TableStore, run_id: str, run_ts: dt.datetime, stages, builders,
               stop_after: str | None = None) -> None:
    """Run ``stages`` in order, skipping those this run already finished."""
    done = store.finished_stages(run_id)
    for stage in stages:
        if stage not in done:
            _publish(store, run_id, stage, builders[stage])
        if stage == stop_after:
            return


# -- single-stage jobs ---------------------------------------------------------------------
def ingest_bronze(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                  warehouse: str | None = None, transport: Transport | None = None,
                  as_of: dt.date = defaults.AS_OF, lookback_days: int = defaults.LOOKBACK_DAYS,
                  start: dt.date | None = None, parallelism: int | None = None,
                  fetch: Fetch | None = None) -> DataFrame:
    """Ingest answers of fetchable series into the raw table.

    Without ``transport`` or ``fetch`` all saved answers are merged. With one, the job first
    fetches the window that ends on ``as_of`` (from ``start``, or of ``lookback_days``) and merges
    that. Failed requests stay in ``api_responses`` with their error.
    """
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("ingest", run_ts)
    live = bool(transport or fetch)
    builders = {
        "fetch": lambda: fetch_stage(store, rid, as_of, run_ts, transport, lookback_days, start, parallelism, fetch),
        "bronze": lambda: bronze_stage(store, rid, run_ts, only_this_run=live),
    }
    if live:
        run_stages(store, rid, run_ts, ("fetch", "bronze"), builders)
    else:
        _publish(store, rid, "bronze", builders["bronze"])
    return store.read("series_raw")


def upsert_bronze(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS) -> DataFrame:
    """The raw table merged with every parsed observation of all saved answers (no write)."""
    answers = read_table(spark, tables_dir, "api_responses")
    rows = resp.to_bronze_rows(resp.explode_observations(answers, drop_copies=False))
    return merge.merge_bronze(read_table(spark, tables_dir, "series_raw"), rows, run_ts)


def build_silver(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                 warehouse: str | None = None) -> DataFrame:
    """Incremental typing: append typed rows for raw keys the typed table lacks."""
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("silver", run_ts)
    _publish(store, rid, "silver", lambda: silver_stage(store, rid, run_ts))
    return store.read("series_daily")


def build_silver_refresh(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                         warehouse: str | None = None) -> DataFrame:
    """Full refresh of the typed table, so raw revisions reach it."""
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("silver-refresh", run_ts)
    _publish(store, rid, "silver", lambda: silver_stage(store, rid, run_ts, refresh=True))
    return store.read("series_daily")


def build_gold(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
               warehouse: str | None = None) -> DataFrame:
    """Refresh the wide table from the typed table; no date is ever deleted."""
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("gold", run_ts)
    _publish(store, rid, "gold", lambda: gold_stage(store, rid, run_ts))
    return store.read("dm_macro_daily")


def detect_events(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                  warehouse: str | None = None, scope: str = "latest") -> DataFrame:
    """Daily alerts on the newest exchange-rate and policy-rate rows."""
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id(f"events-{scope}", run_ts)
    _publish(store, rid, "events", lambda: events_stage(store, rid, run_ts, scope))
    return store.read("dm_events")


def detect_events_all(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                      warehouse: str | None = None) -> DataFrame:
    """Alerts over the whole history: every qualifying spike and change, if new."""
    return detect_events(spark, tables_dir, run_ts, warehouse, scope="all")


def seed_catalog(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                 warehouse: str | None = None) -> DataFrame:
    """Install the default series where their id is absent; existing rows win."""
    store = open_store(spark, tables_dir, warehouse)
    _publish(store, defaults.run_id("seed", run_ts), "catalog", lambda: {"overwrite": {
        "series_catalog": cat.seed_catalog(store.read("series_catalog"), cat.seed_rows(spark, run_ts))}})
    return store.read("series_catalog")


def cascade_delete(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                   warehouse: str | None = None) -> DataFrame:
    """Remove inactive series from the catalog with their raw and typed rows.

    The three rewritten tables are published by one commit, so readers see all of them
    before or all of them after the delete. The wide table and events are untouched.
    """
    store = open_store(spark, tables_dir, warehouse)

    def build():
        catalog = store.read("series_catalog")
        doomed = catalog.where(~F.col("active")).select("series_id")
        left = quality.cascade_delete(catalog, store.read("series_raw"), store.read("series_daily"), doomed)
        return {"overwrite": dict(zip(("series_catalog", "series_raw", "series_daily"), left))}

    _publish(store, defaults.run_id("delete", run_ts), "delete", build)
    return store.read("series_raw")


def import_catalog(spark, tables_dir, exports: DataFrame, run_ts: dt.datetime = defaults.RUN_TS,
                   warehouse: str | None = None) -> DataFrame:
    """Add the series of JSON catalog exports (column ``json``, one export per row) that are new.

    Existing rows win, so a series that was switched off stays off.
    """
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("import", run_ts)

    def build():
        new = cat.new_series(store.read("series_catalog"), cat.catalog_rows_from_json(exports))
        return {"append": {"series_catalog": conform(new, "series_catalog", run_ts)}}

    _publish(store, rid, "catalog", build)
    return store.read("series_catalog")


def apply_revisions(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                    warehouse: str | None = None) -> DataFrame:
    """Carry revised raw values through the typed and the wide table; returns the wide one.

    Only rows that a revision changes are touched, among them later twelve-row sums. A second
    run finds nothing to do.
    """
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("revisions", run_ts)
    _publish(store, rid, "revisions", lambda: revisions_stage(store, rid, run_ts))
    return store.read("dm_macro_daily")


def repair_number_format(spark, tables_dir, run_ts: dt.datetime = defaults.RUN_TS,
                         warehouse: str | None = None) -> DataFrame:
    """Correct typed values of series that the API sends as plain JSON numbers (5.1 read as 51).

    Values are read anew from the raw text; rows without one, or already right, stay as they are.
    """
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id("repair", run_ts)

    def build():
        misread = revisions.misread_numbers(store.read("series_raw"), store.read("series_daily"))
        return typed_values_stage(store, store.stage(misread, rid, "misread"), run_ts)

    _publish(store, rid, "repair", build)
    return store.read("series_daily")


# -- chains --------------------------------------------------------------------------------
def daily_run(spark, tables_dir, as_of: dt.date = defaults.AS_OF,
              run_ts: dt.datetime = defaults.RUN_TS, warehouse: str | None = None,
              stop_after: str | None = None, transport: Transport | None = None,
              lookback_days: int = defaults.LOOKBACK_DAYS, parallelism: int | None = None) -> DataFrame:
    """The daily chain: raw ingest, typing, wide table and alerts, each written in turn.

    Without ``transport`` the ingest merges the saved answers. With one, the run first
    fetches a ``lookback_days`` window ending on ``as_of`` for every fetchable series,
    saves the answers, and merges just those.

    Starting the same run again (same ``as_of``, ``run_ts`` and warehouse) finishes the
    stages a stopped start left, so the tables equal those of one uninterrupted run.
    ``stop_after`` ends the run after the named stage.
    """
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id(f"daily-{as_of:%Y%m%d}", run_ts)
    live = transport is not None
    builders = {
        "fetch": lambda: fetch_stage(store, rid, as_of, run_ts, transport, lookback_days, None, parallelism),
        "bronze": lambda: bronze_stage(store, rid, run_ts, only_this_run=live),
        "silver": lambda: silver_stage(store, rid, run_ts),
        "gold": lambda: gold_stage(store, rid, run_ts),
        "events": lambda: events_stage(store, rid, run_ts, "latest"),
    }
    run_stages(store, rid, run_ts, LIVE_STAGES if live else STAGES, builders, stop_after)
    return store.read("dm_events")


def backfill_run(spark, tables_dir, start: dt.date = defaults.HISTORY_START,
                 run_ts: dt.datetime = defaults.RUN_TS, warehouse: str | None = None,
                 transport: Transport | None = None, as_of: dt.date = defaults.AS_OF,
                 parallelism: int | None = None, fetch: Fetch | None = None) -> DataFrame:
    """History load: answers from ``start`` on are ingested, typed and pivoted; no alerts.

    With ``transport`` or ``fetch`` the answers are fetched first, which also fills a new mart
    that has only its catalog; without, saved ones are used.
    """
    live = bool(transport or fetch)
    store = open_store(spark, tables_dir, warehouse)
    rid = defaults.run_id(f"backfill-{start:%Y%m%d}", run_ts)
    builders = {
        "fetch": lambda: fetch_stage(store, rid, as_of, run_ts, transport, start=start, parallelism=parallelism,
                                     fetch=fetch),
        "bronze": lambda: bronze_stage(store, rid, run_ts, window_start=start, only_this_run=live),
        "silver": lambda: silver_stage(store, rid, run_ts),
        "gold": lambda: gold_stage(store, rid, run_ts),
    }
    run_stages(store, rid, run_ts, ("fetch",) * live + ("bronze", "silver", "gold"), builders)
    return store.read("dm_macro_daily")


def resume_after_stop(spark, tables_dir, as_of: dt.date = defaults.AS_OF,
                      run_ts: dt.datetime = defaults.RUN_TS, stop_after: str = "silver",
                      warehouse: str | None = None) -> DataFrame:
    """A daily run stopped after ``stop_after`` and started again with the same parameters."""
    warehouse = warehouse or new_warehouse(spark, "resume")
    daily_run(spark, tables_dir, as_of, run_ts, warehouse, stop_after=stop_after)
    return daily_run(spark, tables_dir, as_of, run_ts, warehouse)
