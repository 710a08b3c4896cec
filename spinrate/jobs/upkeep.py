"""Jobs that change several tables at once, and jobs over several runs.

Jobs with ``root`` keep the tables they change there, by default in a new
folder below the shared one, and publish them in one step. Called again with
the same ``root`` they work on what they published. The tables in
``tables_dir`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.jobs import job_dir, load, run_date, state_tables
from spinrate.jobs.daily import daily_run
from spinrate.operators import periods
from spinrate.plans import catalogue, history, nightly
from spinrate.plans.changelog import StateLog
from spinrate.sources.snapshots import SnapshotStore
from spinrate.sources.table_set import TableSet


def table_set(spark: SparkSession, tables_dir: str, job: str, root: str | None = None) -> TableSet:
    return TableSet(spark, root or job_dir(spark, job), lambda name: load(spark, tables_dir, name))


def published_tables(spark: SparkSession, tables_dir: str, job: str, as_of: date, root: str | None = None) -> TableSet:
    """The tables after a daily run for ``as_of``, which is done first unless ``root`` has state tables already."""
    tables = table_set(spark, tables_dir, job, root)
    if tables.newest() is None:
        run = daily_run(spark, tables_dir, as_of, f"{tables.root}/daily")
        published = {nightly.LISTENERS: run.listeners, nightly.STATIONS: run.stations}
        tables.given = lambda name: published[name] if name in published else load(spark, tables_dir, name)
    return tables


def daily_run_from_events(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """The new station table after the whole night's work: facts from the event feed, missing rows, rollover and scores."""
    tables = table_set(spark, tables_dir, "daily_run_from_events", root)
    nightly.run_from_events(tables, run_date(as_of))
    return tables.read(nightly.STATIONS)


def partitioned_fact_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The fact table after the facts counted from the event feed have replaced those of their buckets.

    Under ``root`` it lies in folders by grain and date. The first run writes
    all of them, later ones only the days that the feed has events of.
    """
    tables = table_set(spark, tables_dir, "partitioned_fact_merge", root)
    nightly.merge_events_by_day(tables)
    return tables.read(nightly.FACTS)


def context_from_state(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """The new station table of a daily run that rebuilds the cross-station context from its own listeners."""
    tables = table_set(spark, tables_dir, "context_from_state", root)
    nightly.run_with_own_context(tables, run_date(as_of))
    return tables.read(nightly.STATIONS)


def repair_after_corrections(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """The published station table after facts that the event feed corrects have reached it."""
    as_of = run_date(as_of)
    tables = published_tables(spark, tables_dir, "repair_after_corrections", as_of, root)
    nightly.repair_after_corrections(tables, as_of)
    return tables.read(nightly.STATIONS)


def update_lifetime_totals(spark: SparkSession, tables_dir: str, day: date | None = None, root: str | None = None) -> DataFrame:
    """The listener table with the likes and dislikes of ``day``, by default the day before the run date, in its totals."""
    tables = table_set(spark, tables_dir, "update_lifetime_totals", root)
    nightly.update_lifetime_totals(tables, day or run_date() - timedelta(days=1))
    return tables.read(nightly.LISTENERS)


def scores_without_bots(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """Published scores of the station-tracks that bots listen to, and what they would be without them.

    The bots' days are kept as the table ``bot_days``.
    """
    as_of = run_date(as_of)
    tables = published_tables(spark, tables_dir, "scores_without_bots", as_of, root)
    change = tables.change()
    bots = change.keep("bot_days", nightly.too_busy(tables.read(nightly.FACTS), as_of))
    found = nightly.scores_without_bots(tables.read(nightly.STATIONS), tables.read(nightly.LISTENERS), bots, tables.read(nightly.TRACKS))
    change.publish("bot_days")
    return found


def erase_listeners(spark: SparkSession, tables_dir: str, erased: DataFrame, root: str | None = None) -> DataFrame:
    """The new station table after the users in ``erased`` (group_id, user_id) are deleted from every table."""
    tables = table_set(spark, tables_dir, "erase_listeners", root)
    nightly.erase_listeners(tables, erased)
    return tables.read(nightly.STATIONS)


def merge_duplicate_tracks(spark: SparkSession, tables_dir: str, pairs: DataFrame, root: str | None = None) -> DataFrame:
    """The new listener table after track ids that mean the same song are made one in every table.

    ``pairs`` has two columns of ids.
    """
    tables = table_set(spark, tables_dir, "merge_duplicate_tracks", root)
    catalogue.merge_duplicate_tracks(tables, pairs)
    return tables.read(nightly.LISTENERS)


def build_period_counts(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """Weekly and monthly fact rows built from the daily ones, which replace the old ones in the fact table."""
    tables = table_set(spark, tables_dir, "build_period_counts", root)
    change = tables.change()
    new, facts = periods.build_period_counts(tables.read(nightly.FACTS), run_date(as_of))
    new = change.keep("period_counts", new)
    change.keep(nightly.FACTS, facts, F.col("date_type") != "D")
    change.publish(nightly.FACTS, "period_counts")
    return new


# Several runs

def changed_rows_log(spark: SparkSession, tables_dir: str, first: date | None = None, last: date | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Listener rows changed by the daily runs from ``first`` to ``last``, each as it was logged last.

    By default these are the three days up to the run date. The log under
    ``store_root`` also has the changed station rows.
    """
    last = run_date(last)
    day = first or last - timedelta(days=2)
    log = StateLog(state_tables(spark, tables_dir), SnapshotStore(spark, store_root or job_dir(spark, "changed_rows_log")))
    while day <= last:
        log.run(day)
        day += timedelta(days=1)
    return log.changes(nightly.LISTENERS)


def score_history(spark: SparkSession, tables_dir: str, days: Sequence[date] | None = None, snapshots: int = 3,
                  store_root: str | None = None) -> DataFrame:
    """Each station-track's scores in the newest snapshots after daily runs on ``days``.

    By default these are the run date and 3, 4 and 6 days before it.
    """
    days = days or [run_date() - timedelta(days=n) for n in (6, 4, 3, 0)]
    store = SnapshotStore(spark, store_root or job_dir(spark, "score_history"))
    history.run_on(state_tables(spark, tables_dir), days, store)
    return history.score_history(store, snapshots)
