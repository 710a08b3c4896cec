"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables (one
``<name>.parquet`` per table) and returns its result as a DataFrame. Jobs
that write (snapshots, partitioned facts, streaming sinks) work below the
session's ``spark.checkpoint.dir``, the shared folder a cluster names for
durable intermediate data.

The run date of date-bound jobs is, in order: the ``as_of`` argument, the
default set with :func:`set_default_run_date`, or today's UTC date.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from spinrate.plans.maintenance import StateTables
from spinrate.sources.named import NamedTables
from spinrate.sources.parquet import read_named_table

_default_run_date: date | None = None


def set_default_run_date(as_of: date | None) -> None:
    """Fix the run date used by jobs called without ``as_of`` (None: today, UTC)."""
    global _default_run_date
    _default_run_date = as_of


def run_date(as_of: date | None = None) -> date:
    if as_of is not None:
        return as_of
    if _default_run_date is not None:
        return _default_run_date
    return datetime.now(timezone.utc).date()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema."""
    return read_named_table(spark, table_path(tables_dir, name), name)


def state_tables(spark: SparkSession, tables_dir: str) -> StateTables:
    return StateTables(
        listener_state=load(spark, tables_dir, "listener_state"),
        station_track_state=load(spark, tables_dir, "station_track_state"),
        listen_counts=load(spark, tables_dir, "listen_counts"),
        track_totals=load(spark, tables_dir, "track_totals"),
        track_listener_totals=load(spark, tables_dir, "track_listener_totals"),
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/spinrate/{job}/{uuid.uuid4().hex}"


def named_tables(spark: SparkSession, root: str | None = None) -> NamedTables:
    """Where jobs publish the tables they rebuild, by default below the shared folder."""
    return NamedTables(spark, root or f"{shared_dir(spark)}/spinrate/tables")


def reference_sql(name: str, as_of: date | None = None) -> str:
    """The SQL statement of what job ``name`` returns, over tables registered by name."""
    text = resources.files("spinrate.jobs").joinpath("sql", f"{name}.sql").read_text()
    return text.replace("{as_of}", run_date(as_of).isoformat())
