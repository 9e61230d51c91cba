"""Integrity and reconciliation checks across the mart's layers.

Parquet tables enforce no keys, required columns or foreign keys, so these checks are
jobs: each scans a table once, groups it by its key and reports counts rather than rows
wherever a count answers the question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import number_value
from tidemark.operators.alerts import change_events, spike_events
from tidemark.operators.merge import EVENT_KEY
from tidemark.operators.timeseries import macro_indicators
from tidemark.schemas import EVENT_TYPES, GOLD_MEASURES

KEY = ["series_id", "ref_date"]


def _any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _key_stats(df: DataFrame, keys: list[str], **flags: Column) -> DataFrame:
    """Per key: row count and counts of rows meeting each flag."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                 *[F.count_if(c).alias(n) for n, c in flags.items()])


def _rule_rows(stats: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Sum per-key stats into one ``(rule, n)`` row per rule."""
    summed = stats.agg(*[F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name)
                         for name, expr in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return summed.select(F.expr(f"stack({len(rules)}, {pairs}) as (rule, n)"))


def _with_catalog_flag(stats: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    known = catalog_ids.select("series_id").distinct().withColumn("_known", F.lit(True))
    return stats.join(known, "series_id", "left").withColumn(
        "_orphan", F.col("_known").isNull())


def constraint_violations(catalog: DataFrame, bronze: DataFrame, silver: DataFrame,
                          gold: DataFrame, events: DataFrame) -> DataFrame:
    """One ``(rule, n)`` row per integrity rule, zero counts included.

    Duplicate rules count every row beyond the first per key; orphan rules count rows
    whose series the catalog lacks; ``events_bad_type`` is case-sensitive.
    """
    cat = _key_stats(catalog, ["series_id"], _nulls=_any_null(
        "series_name", "frequency", "source", "source_url", "active", "created_at",
        "updated_at"))
    cat_rules = _rule_rows(cat, {
        "catalog_duplicate_id": F.col("_rows") - 1,
        "catalog_null_required": F.col("_nulls")})

    raw = _with_catalog_flag(_key_stats(bronze, KEY, _nulls=_any_null(
        "value_raw", "source", "ingested_at")), catalog)
    raw_rules = _rule_rows(raw, {
        "raw_duplicate_key": F.col("_rows") - 1,
        "raw_null_required": F.col("_nulls"),
        "raw_orphan_series": F.when(F.col("_orphan"), F.col("_rows")).otherwise(0)})

    daily = _with_catalog_flag(_key_stats(
        silver, KEY, _nulls=_any_null("series_name", "source", "load_ts"),
        _null_value=F.col("value_num").isNull()), catalog)
    daily_rules = _rule_rows(daily, {
        "daily_duplicate_key": F.col("_rows") - 1,
        "daily_null_required": F.col("_nulls"),
        "daily_null_value": F.col("_null_value"),
        "daily_orphan_series": F.when(F.col("_orphan"), F.col("_rows")).otherwise(0)})

    gold_rules = _rule_rows(_key_stats(gold, ["ref_date"]), {
        "gold_duplicate_date": F.col("_rows") - 1})

    ev = _key_stats(events, ["ref_date", "series_id", "event_type"],
                    _bad=~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)))
    ev_rules = _rule_rows(ev, {
        "events_duplicate_key": F.col("_rows") - 1,
        "events_bad_type": F.col("_bad")})

    return (cat_rules.unionByName(raw_rules).unionByName(daily_rules)
            .unionByName(gold_rules).unionByName(ev_rules))


def catalog_orphans(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(source_table, series_id, n)`` for ids a table uses but the catalog lacks.

    Each table is first reduced to one count per id, so only those counts meet the
    catalog in the anti-join.
    """
    ids = catalog.select("series_id")
    parts = [df.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
             .join(ids, "series_id", "left_anti")
             .select(F.lit(name).alias("source_table"), "series_id", "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per series: raw rows, typed rows, raw keys not typed, typed keys without a raw row."""
    r = bronze.select(*KEY).withColumn("_r", F.lit(1))
    d = silver.select(*KEY).withColumn("_d", F.lit(1))
    both = r.join(d, KEY, "full")
    in_r, in_d = F.col("_r").isNotNull(), F.col("_d").isNotNull()
    return both.groupBy("series_id").agg(
        F.count_if(in_r).alias("n_raw"), F.count_if(in_d).alias("n_daily"),
        F.count_if(in_r & ~in_d).alias("n_pending"),
        F.count_if(in_d & ~in_r).alias("n_daily_only"))


def unapplied_revisions(bronze: DataFrame, silver: DataFrame,
                        number_format: str = "pt_br") -> DataFrame:
    """Typed keys whose raw text now parses to a different value (NULL counts as different)."""
    value = number_value(F.col("value_raw"), number_format)
    raw = bronze.select(*KEY, "value_raw", value.alias("raw_value")).where(
        F.col("raw_value").isNotNull())
    daily = silver.select(*KEY, F.col("value_num").alias("daily_value"))
    return (raw.join(daily, KEY, "inner")
            .where(~F.col("raw_value").eqNullSafe(F.col("daily_value"))))


def gold_consistency_check(gold: DataFrame, silver: DataFrame,
                           measures=GOLD_MEASURES) -> DataFrame:
    """``(ref_date, measure, stored_value, computed_value)`` where the wide table is stale.

    A date missing on one side counts as all NULLs there; NULL against NULL is equal.
    """
    computed = macro_indicators(silver).alias("c")
    stored = gold.alias("s")
    joined = stored.join(computed, ["ref_date"], "full")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"),
                               F.col(f"s.{m}").alias("stored_value"),
                               F.col(f"c.{m}").alias("computed_value")) for m in measures])
    return (joined.select("ref_date", F.inline(pairs))
            .where(~F.col("stored_value").eqNullSafe(F.col("computed_value"))))


def event_audit(gold: DataFrame, events: DataFrame) -> DataFrame:
    """Where the recorded alerts disagree with those that the wide table gives today.

    ``missing``: due but not recorded; ``unfounded``: recorded but not due; ``changed``: recorded
    with another value or percent change. Every recorded row is judged on its own. Event types
    without a rule are left out.
    """
    due = spike_events(gold).unionByName(change_events(gold)).select(
        *EVENT_KEY, F.col("event_value").alias("computed_value"), F.col("zscore").alias("computed_change"),
        F.lit(True).alias("_due"))
    recorded = events.where(F.col("event_type").isin("SPIKE_UP", "SPIKE_DOWN", "POLICY_CHANGE")).select(
        *EVENT_KEY, "event_id", F.col("event_value").alias("stored_value"), F.col("zscore").alias("stored_change"),
        F.lit(True).alias("_recorded"))
    same = (F.col("stored_value").eqNullSafe(F.col("computed_value"))
            & F.col("stored_change").eqNullSafe(F.col("computed_change")))
    finding = (F.when(F.col("_recorded").isNull(), "missing").when(F.col("_due").isNull(), "unfounded")
               .when(~same, "changed"))
    return (due.join(recorded, EVENT_KEY, "full").withColumn("finding", finding).where(F.col("finding").isNotNull())
            .select(*EVENT_KEY, "event_id", "finding", "stored_value", "computed_value", "stored_change", "computed_change"))


def stale_series(catalog: DataFrame, silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Active series with their newest typed date and days behind ``as_of``."""
    last = silver.groupBy("series_id").agg(F.max("ref_date").alias("last_date"))
    active = catalog.where(F.col("active")).select("series_id", "frequency")
    return (active.join(last, "series_id", "left")
            .select("series_id", "frequency", "last_date",
                    F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).alias("days_behind")))


def daily_series_ids(catalog: DataFrame) -> DataFrame:
    """Ids of series whose frequency, trimmed and lower-cased, is ``daily`` or blank."""
    freq = F.lower(F.trim(F.col("frequency")))
    return catalog.where(freq.isin("daily", "")).select("series_id")


def series_gaps(catalog: DataFrame, silver: DataFrame, max_days: int = 7) -> DataFrame:
    """Holes longer than ``max_days`` between consecutive rows of daily series."""
    w = Window.partitionBy("series_id").orderBy("ref_date")
    rows = silver.select(*KEY).join(daily_series_ids(catalog), "series_id", "left_semi")
    with_prev = rows.withColumn("gap_start", F.lag("ref_date").over(w))
    gaps = with_prev.select(
        "series_id", "gap_start", F.col("ref_date").alias("gap_end"),
        F.datediff("ref_date", "gap_start").alias("gap_days"))
    return gaps.where(F.col("gap_days") > max_days)


def cascade_delete(catalog: DataFrame, bronze: DataFrame, silver: DataFrame,
                   series_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove ``series_ids`` from the catalog and their raw and typed rows.

    The wide table and events are not touched. Rows of ids unknown to the catalog stay.
    """
    ids = series_ids.select("series_id").distinct()
    return tuple(df.join(ids, "series_id", "left_anti") for df in (catalog, bronze, silver))
