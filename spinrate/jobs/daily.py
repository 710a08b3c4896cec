"""Jobs of the daily rollover and scoring run, and of its building blocks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.jobs import job_dir, load, run_date, state_tables
from spinrate.operators import counters, keyed, scoring
from spinrate.plans import maintenance, runner
from spinrate.schema import LISTENER_COUNTERS, LISTENER_KEY, SCORE, STATION_KEY
from spinrate.sources.snapshots import SnapshotStore


# Building blocks

def stale_listener_rows(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Listener rows a rollover may touch: state date set and not the run date."""
    return counters.stale_rows(load(spark, tables_dir, "listener_state"), run_date(as_of))


def stale_station_rows(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Station-track rows whose state date is set and differs from the run date."""
    return counters.stale_rows(load(spark, tables_dir, "station_track_state"), run_date(as_of))


def recent_daily_facts(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Daily-grain facts inside the 40-day window a rollover reads."""
    return counters.recent_buckets(load(spark, tables_dir, "listen_counts"), run_date(as_of))


def reset_listener_day_counters(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Every listener row stamped with the run date and its five day counters zeroed."""
    return counters.reset_period(load(spark, tables_dir, "listener_state"), run_date(as_of),
                                 maintenance.LISTENER_DAY)


def reset_station_day_counters(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Every station-track row stamped with the run date and its ten day counters zeroed."""
    return counters.reset_period(load(spark, tables_dir, "station_track_state"), run_date(as_of),
                                 maintenance.STATION_DAY)


def zero_fill_listener_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener rows with NULL counters and scores replaced by zero."""
    return counters.fill_zero(load(spark, tables_dir, "listener_state"), LISTENER_COUNTERS + [SCORE])


def trailing_listener_sums(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Trailing 7- and 30-day sums of the five measures per listener key."""
    return counters.listener_fact_sums(load(spark, tables_dir, "listen_counts"), run_date(as_of))


def station_counter_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener week and month counters added up per station and track."""
    return counters.rollup_sums(load(spark, tables_dir, "listener_state"), STATION_KEY,
                                maintenance.STATION_SUMMED)


def station_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners with a positive week or month counter, per station, track and metric."""
    return counters.active_counts(load(spark, tables_dir, "listener_state"), STATION_KEY,
                                  maintenance.STATION_ACTIVE)


def facts_with_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose listener key has a state row; each fact kept once."""
    return keyed.match_detail(load(spark, tables_dir, "listen_counts"),
                              load(spark, tables_dir, "listener_state"), LISTENER_KEY)


def station_track_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station keys with the cross-station figures of their track."""
    spec = scoring.STATION_EVIDENCE
    return keyed.attach_context(
        load(spark, tables_dir, "station_track_state"), load(spark, tables_dir, "track_totals"),
        spec.context_keys, dict(zip(spec.context_names, spec.context_columns)), STATION_KEY)


def listener_track_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener keys with their cross-station figures for the same track."""
    spec = scoring.LISTENER_EVIDENCE
    return keyed.attach_context(
        load(spark, tables_dir, "listener_state"), load(spark, tables_dir, "track_listener_totals"),
        spec.context_keys, dict(zip(spec.context_names, spec.context_columns)), LISTENER_KEY)


def station_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted positive and negative audience evidence per station-track row with context."""
    return scoring.audience_evidence(load(spark, tables_dir, "station_track_state"),
                                     load(spark, tables_dir, "track_totals"))


def listener_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted positive and negative play evidence per listener row with context."""
    return scoring.listener_evidence(load(spark, tables_dir, "listener_state"),
                                     load(spark, tables_dir, "track_listener_totals"))


def wilson_of_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilson lower bound of lifetime likes against lifetime dislikes per listener row."""
    return scoring.lifetime_scores(load(spark, tables_dir, "listener_state"))


def update_or_zero_listeners(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Trailing sums written onto every listener row, zero where there are no recent facts."""
    sums = counters.listener_fact_sums(load(spark, tables_dir, "listen_counts"), run_date(as_of))
    return keyed.update_or_zero(load(spark, tables_dir, "listener_state"), sums, LISTENER_KEY,
                                maintenance.LISTENER_ROLLED)


# The four steps of the run

def rollover_listeners(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Stale listener rows with recent facts rolled forward to the run date."""
    return maintenance.rollover_listeners(load(spark, tables_dir, "listener_state"),
                                          load(spark, tables_dir, "listen_counts"), run_date(as_of))


def rollover_stations(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Stale station rows rolled up from their listener rows as given."""
    return maintenance.rollover_stations(load(spark, tables_dir, "station_track_state"),
                                         load(spark, tables_dir, "listener_state"), run_date(as_of))


def score_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station-track row with track context rescored."""
    return maintenance.score_stations(load(spark, tables_dir, "station_track_state"),
                                      load(spark, tables_dir, "track_totals"))


def score_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener row with track-listener context rescored."""
    return maintenance.score_listeners(load(spark, tables_dir, "listener_state"),
                                       load(spark, tables_dir, "track_listener_totals"))


# Weights a caller may choose instead of the fixed ones: all ten 1, constant 0.5, z = 2.576.
EQUAL_WEIGHTS = scoring.EvidenceWeights(weights=(1,) * 10, constant=0.5, z=2.576)


def score_stations_custom_weights(spark: SparkSession, tables_dir: str,
                                  weights: scoring.EvidenceWeights = EQUAL_WEIGHTS) -> DataFrame:
    """Station-track rows rescored with caller-chosen weights, constant and z."""
    return maintenance.score_stations(load(spark, tables_dir, "station_track_state"),
                                      load(spark, tables_dir, "track_totals"), weights)


def score_listeners_custom_weights(spark: SparkSession, tables_dir: str,
                                   weights: scoring.EvidenceWeights = EQUAL_WEIGHTS) -> DataFrame:
    """Listener rows rescored with caller-chosen weights, constant and z."""
    return maintenance.score_listeners(load(spark, tables_dir, "listener_state"),
                                       load(spark, tables_dir, "track_listener_totals"), weights)


# The whole run

def daily_run(spark: SparkSession, tables_dir: str, as_of: date | None = None,
              store_root: str | None = None) -> runner.RunResult:
    """Check, stage and publish one daily run into a snapshot store."""
    store = SnapshotStore(spark, store_root or job_dir(spark, "daily"))
    return runner.run_daily(state_tables(spark, tables_dir), run_date(as_of), store)


def daily_maintenance_listeners(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The published listener table of a full daily run."""
    return daily_run(spark, tables_dir, as_of).listeners


def daily_maintenance_stations(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The published station table of a full daily run."""
    return daily_run(spark, tables_dir, as_of).stations


def refresh_stale_listeners(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Change set of the stale listener rows, refreshed, rescored, zero where missing."""
    t = state_tables(spark, tables_dir)
    return maintenance.refresh_stale_listeners(t.listener_state, t.listen_counts, t.track_listener_totals,
                                               run_date(as_of))


def refresh_stale_stations(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Change set of the stale station rows, rolled up from the refreshed stale listeners only."""
    return maintenance.refresh_stale(state_tables(spark, tables_dir), run_date(as_of))[1]


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = job_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def apply_listener_changes(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                           refreshed: DataFrame | None = None) -> DataFrame:
    """The listener table with the refresh change set merged in by key, written and read back.

    ``refreshed`` is that change set, if :func:`refresh_stale_listeners` has made it already.
    """
    if refreshed is None:
        refreshed = refresh_stale_listeners(spark, tables_dir, as_of)
    return _write_and_read(spark, keyed.apply_changes(load(spark, tables_dir, "listener_state"), refreshed, LISTENER_KEY),
                           "apply_listener_changes")


def apply_station_changes(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                          refreshed: DataFrame | None = None) -> DataFrame:
    """The station table with the refresh change set merged in by key, written and read back.

    ``refreshed`` is the change set of the listeners, if :func:`refresh_stale_listeners` has made it already.
    """
    t = state_tables(spark, tables_dir)
    if refreshed is None:
        changes = maintenance.refresh_stale(t, run_date(as_of))[1]
    else:
        changes = maintenance.refresh_stale_stations(t.station_track_state, refreshed, t.track_totals, run_date(as_of))
    return _write_and_read(spark, keyed.apply_changes(t.station_track_state, changes, STATION_KEY),
                           "apply_station_changes")


def daily_run_summary(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """What became of each of the four steps of a run, and how many rows it matched.

    The run carries on past a failed step and publishes into a folder of its own.
    """
    tables, as_of = state_tables(spark, tables_dir), run_date(as_of)
    store = SnapshotStore(spark, job_dir(spark, "daily_run_summary"))
    result = runner.run_daily(tables, as_of, store, check=False, on_error="continue")
    return maintenance.step_match_counts(tables, as_of, result.failed_steps)


def state_change_set(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """New listener rows that differ from the input row in any column."""
    tables = state_tables(spark, tables_dir)
    old = tables.listener_state
    new = maintenance.rolled_and_scored_listeners(tables, run_date(as_of))
    prefix = "__old_"
    value_cols = [c for c in old.columns if c not in LISTENER_KEY]
    joined = new.join(old.select(*LISTENER_KEY, *[F.col(c).alias(prefix + c) for c in value_cols]),
                      list(LISTENER_KEY), "inner")
    return joined.filter(keyed.rows_differ(value_cols, prefix)).select(*old.columns)


def backfill_daily_runs(spark: SparkSession, tables_dir: str, first: date | None = None,
                        last: date | None = None, store_root: str | None = None) -> DataFrame:
    """The listener table after daily runs for every date from ``first`` to ``last``.

    By default the run covers the week ending on the run date.
    """
    last = run_date(last)
    first = first or last - timedelta(days=6)
    store = SnapshotStore(spark, store_root or job_dir(spark, "backfill"))
    return runner.backfill(state_tables(spark, tables_dir), first, last, store).listeners


def write_state_snapshot(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                         store_root: str | None = None) -> DataFrame:
    """Both new state tables as Parquet snapshots under a new folder for the run date.

    Publishing a run of a date that already has a snapshot replaces it as a
    whole; earlier folders are left as they are. Returns the published
    listener snapshot, read back.
    """
    as_of = run_date(as_of)
    store = SnapshotStore(spark, store_root or job_dir(spark, "snapshots"))
    runner.run_daily(state_tables(spark, tables_dir), as_of, store)
    return store.read("listener_state", as_of)
