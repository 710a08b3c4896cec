"""Command line for the daily run.

    python -m spinrate daily    --tables DIR --state DIR [--as-of YYYY-MM-DD]
    python -m spinrate resume   --tables DIR --state DIR [--as-of YYYY-MM-DD]
    python -m spinrate backfill --tables DIR --state DIR --first YYYY-MM-DD --last YYYY-MM-DD

(or ``spark-submit --py-files spinrate.zip spinrate/__main__.py daily ...``).

``--tables`` holds one ``<name>.parquet`` per input table; ``--state`` is the
snapshot store the run writes and publishes to. The run date defaults to
today's UTC date. Prints the run id and the published snapshot folder.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from spinrate.jobs import run_date, state_tables
from spinrate.plans import runner
from spinrate.sources.snapshots import SnapshotStore


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="spinrate")
    parser.add_argument("command", choices=["daily", "resume", "backfill"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--state", required=True)
    parser.add_argument("--as-of", type=date.fromisoformat)
    parser.add_argument("--first", type=date.fromisoformat)
    parser.add_argument("--last", type=date.fromisoformat)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spinrate-{args.command}").getOrCreate()
    tables = state_tables(spark, args.tables)
    store = SnapshotStore(spark, args.state)
    if args.command == "daily":
        result = runner.run_daily(tables, run_date(args.as_of), store)
    elif args.command == "resume":
        result = runner.resume_daily(tables, run_date(args.as_of), store)
    else:
        if args.first is None or args.last is None:
            parser.error("backfill needs --first and --last")
        result = runner.backfill(tables, args.first, args.last, store)
    print(result.run_id, store.run_dir(result.as_of, result.run_id))


if __name__ == "__main__":
    main()
