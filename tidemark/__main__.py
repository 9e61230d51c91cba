"""Command line: run a mart job over a table folder, e.g. from spark-submit.

    python -m tidemark daily --tables /data/mart --warehouse /shared/mart \\
        --as-of 2026-07-01 --run-ts 2026-07-01T10:30:00Z --live --lookback-days 30

Jobs: daily, backfill, ingest, silver, silver-refresh, gold, alerts, alerts-all, seed,
import, delete, revisions, repair, replay. Writing jobs publish new table versions under --warehouse (default: a
fresh folder under spark.checkpoint.dir); the command prints the resulting row count.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tidemark.plans import defaults, jobs, replay
from tidemark.session import build_session
from tidemark.sources.fetch import http_get


def _ts(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["daily", "backfill", "ingest", "silver", "silver-refresh",
                                        "gold", "alerts", "alerts-all", "seed", "import", "delete",
                                        "revisions", "repair", "replay"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--warehouse", default=None, help="shared folder for written versions")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=defaults.AS_OF)
    parser.add_argument("--run-ts", type=_ts, default=defaults.RUN_TS)
    parser.add_argument("--start", type=dt.date.fromisoformat, default=defaults.HISTORY_START)
    parser.add_argument("--live", action="store_true",
                        help="daily, backfill, ingest: fetch answers from the API instead of using saved ones")
    parser.add_argument("--lookback-days", type=int, default=defaults.LOOKBACK_DAYS)
    parser.add_argument("--parallelism", type=int, default=None,
                        help="requests sent at once (default: the session's shuffle partitions)")
    parser.add_argument("--exports", help="import: folder of JSON catalog exports, one per file")
    args = parser.parse_args(argv)
    if args.job == "import" and not args.exports:
        parser.error("import needs --exports")

    spark = build_session(app_name=f"tidemark-{args.job}")
    t, w, ts = args.tables, args.warehouse, args.run_ts
    transport = http_get if args.live else None
    run = {
        "daily": lambda: jobs.daily_run(spark, t, args.as_of, ts, w,
                                        transport=transport, lookback_days=args.lookback_days,
                                        parallelism=args.parallelism),
        "backfill": lambda: jobs.backfill_run(spark, t, args.start, ts, w, transport, args.as_of, args.parallelism),
        "ingest": lambda: jobs.ingest_bronze(spark, t, ts, w, transport, args.as_of, args.lookback_days,
                                             parallelism=args.parallelism),
        "silver": lambda: jobs.build_silver(spark, t, ts, w),
        "silver-refresh": lambda: jobs.build_silver_refresh(spark, t, ts, w),
        "gold": lambda: jobs.build_gold(spark, t, ts, w),
        "alerts": lambda: jobs.detect_events(spark, t, ts, w),
        "alerts-all": lambda: jobs.detect_events_all(spark, t, ts, w),
        "seed": lambda: jobs.seed_catalog(spark, t, ts, w),
        "import": lambda: jobs.import_catalog(
            spark, t, spark.read.text(args.exports, wholetext=True).withColumnRenamed("value", "json"), ts, w),
        "delete": lambda: jobs.cascade_delete(spark, t, ts, w),
        "revisions": lambda: jobs.apply_revisions(spark, t, ts, w),
        "repair": lambda: jobs.repair_number_format(spark, t, ts, w),
        "replay": lambda: replay.replay_daily_runs(spark, t),
    }[args.job]
    print(f"{args.job}: {run().count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
