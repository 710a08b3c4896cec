"""Jobs over the fact table and the raw event feed.

Jobs that rebuild a table publish it under its name in ``named_tables(spark,
root)``, where ``read`` finds the newest version; the tables in ``tables_dir``
stay as they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinrate.jobs import job_dir, load, named_tables, run_date, table_path
from spinrate.operators import audit, events, facts
from spinrate.operators.keyed import unmatched_detail
from spinrate.schema import LISTENER_KEY
from spinrate.sources.parquet import (
    load_listen_counts as load_declared_facts,
    read_partitioned_facts,
    write_partitioned_facts as write_facts,
)


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = job_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts built from the raw feed, each event counted once."""
    return events.build_listen_counts(load(spark, tables_dir, "listen_log"))


def merge_listen_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The fact table with freshly built day rows upserted by bucket, written in one step.

    The new rows are staged first, so building them from the feed happens
    once although the merge reads them twice (for their date range and rows).
    """
    new_rows = _written(spark, events.build_listen_counts(load(spark, tables_dir, "listen_log")),
                        "merge_listen_counts_new")
    merged = facts.merge_listen_counts(load(spark, tables_dir, "listen_counts"), new_rows)
    return named_tables(spark, root).replace("listen_counts", merged)


def compact_listen_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One fact row per bucket, repeated rows added up, written as the new fact table."""
    compacted = facts.compact_listen_counts(load(spark, tables_dir, "listen_counts"))
    return named_tables(spark, root).replace("listen_counts", compacted)


def purge_expired_facts(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                        root: str | None = None) -> DataFrame:
    """The fact table without daily rows older than the rollover window, rewritten."""
    kept = facts.purge_expired_facts(load(spark, tables_dir, "listen_counts"), run_date(as_of))
    return named_tables(spark, root).replace("listen_counts", kept)


def validate_listen_counts(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                           root: str | None = None) -> DataFrame:
    """Quarantined fact rows with their reason.

    Published as ``quarantined_listen_counts``, and the clean rows as ``valid_listen_counts``.
    """
    clean, quarantined = facts.validate_listen_counts(load(spark, tables_dir, "listen_counts"), run_date(as_of),
                                                      lambda df: _written(spark, df, "fact_buckets"))
    tables = named_tables(spark, root)
    tables.replace("valid_listen_counts", clean)
    return tables.replace("quarantined_listen_counts", quarantined)


def orphan_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose listener key has no state row."""
    return unmatched_detail(load(spark, tables_dir, "listen_counts"), load(spark, tables_dir, "listener_state"),
                            LISTENER_KEY)


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and active listeners per group and day."""
    return facts.daily_active_listeners(load(spark, tables_dir, "listen_counts"))


def station_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums and active listeners per station."""
    return facts.station_daily_totals(load(spark, tables_dir, "listen_counts"))


def weekly_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rows that disagree with the daily rows of their listener and week."""
    return facts.weekly_grain_check(load(spark, tables_dir, "listen_counts"))


def rebuild_track_totals(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                         root: str | None = None) -> DataFrame:
    """Track context rebuilt from the facts and written as the new table."""
    totals = facts.rebuild_track_totals(load(spark, tables_dir, "listen_counts"), run_date(as_of))
    return named_tables(spark, root).replace("track_totals", totals)


def rebuild_track_listener_totals(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                                  root: str | None = None) -> DataFrame:
    """Track-listener context rebuilt from the facts and written as the new table."""
    totals = facts.rebuild_track_listener_totals(load(spark, tables_dir, "listen_counts"), run_date(as_of))
    return named_tables(spark, root).replace("track_listener_totals", totals)


def station_counters_from_facts(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Station week and month counters computed from the facts alone."""
    return facts.station_counters_from_facts(load(spark, tables_dir, "listen_counts"), run_date(as_of))


def load_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact files read with their declared schema."""
    return load_declared_facts(spark, table_path(tables_dir, "listen_counts"))


def write_partitioned_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table stored partitioned by grain and date, read back."""
    path = job_dir(spark, "write_partitioned_facts")
    write_facts(load(spark, tables_dir, "listen_counts"), path)
    return read_partitioned_facts(spark, path)


def dedup_listen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once, as its first-arrived copy, written and read back."""
    return _written(spark, events.dedup_listen_log(load(spark, tables_dir, "listen_log")), "dedup_listen_log")


def quarantine_listen_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantined event occurrences with a reason.

    Published as ``quarantined_listen_log``, and the clean events as ``valid_listen_log``.
    """
    clean, quarantined = events.quarantine_listen_log(load(spark, tables_dir, "listen_log"),
                                                      lambda df: _written(spark, df, "event_copies"))
    tables = named_tables(spark, root)
    tables.replace("valid_listen_log", clean)
    return tables.replace("quarantined_listen_log", quarantined)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, delayed events and too-late events per group and event day."""
    return events.late_event_report(load(spark, tables_dir, "listen_log"))


def frozen_listener_rows(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Stale listener rows without recent facts."""
    return audit.frozen_listener_rows(load(spark, tables_dir, "listener_state"),
                                      load(spark, tables_dir, "listen_counts"), run_date(as_of))


def _appended(spark: SparkSession, tables_dir: str, name: str, new_rows: DataFrame, root: str | None) -> DataFrame:
    """Publish the given table ``name`` with ``new_rows`` added. Only these are written, and returned."""
    tables = named_tables(spark, root)
    folder = tables.write(name, new_rows)
    tables.publish(name, table_path(tables_dir, name), folder)
    return spark.read.schema(new_rows.schema).parquet(folder)


def seed_missing_listener_state(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                                root: str | None = None) -> DataFrame:
    """New listener rows for keys with recent facts and no state row, appended to ``listener_state``."""
    new_rows = audit.seed_missing_listener_state(load(spark, tables_dir, "listener_state"),
                                                 load(spark, tables_dir, "listen_counts"), run_date(as_of))
    return _appended(spark, tables_dir, "listener_state", new_rows, root)


def seed_missing_station_state(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                               root: str | None = None) -> DataFrame:
    """New station rows for station-track pairs with listener rows, appended to ``station_track_state``."""
    new_rows = audit.seed_missing_station_state(load(spark, tables_dir, "station_track_state"),
                                                load(spark, tables_dir, "listener_state"), run_date(as_of))
    return _appended(spark, tables_dir, "station_track_state", new_rows, root)
