"""Jobs that learn from listening: similar tracks, recommendations, sessions and tests of the scores."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spinrate.jobs import job_dir, load, named_tables, run_date, state_tables
from spinrate.jobs.daily import apply_listener_changes, apply_station_changes, daily_run, refresh_stale_listeners
from spinrate.operators import sessions, similarity, versions
from spinrate.plans import history
from spinrate.schema import LISTENER_KEY, STATION_KEY


def _kept(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write what several steps read, and read it back."""
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def similar_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each track, the tracks most liked by the same listeners."""
    likes = _kept(spark, similarity.liked_tracks(load(spark, tables_dir, "listen_counts")), "liked_tracks")
    return similarity.similar_tracks(likes, k)


def recommend_unheard_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each listener, tracks they never heard that are most similar to those they like."""
    facts = load(spark, tables_dir, "listen_counts")
    likes = _kept(spark, similarity.liked_tracks(facts), "liked_tracks")
    return similarity.recommend_unheard_tracks(likes, similarity.similar_tracks(likes), facts, k)


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long listeners stay with a station, and what they hear and skip."""
    return sessions.listening_sessions(load(spark, tables_dir, "listen_log"))


def _past(as_of: date | None) -> date:
    """A date whose following week is over by the run date."""
    return as_of or run_date() - timedelta(days=7)


def backtest_scores(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """How tracks fared in the week after ``as_of``, by the score known then. By default that week ends on the run date."""
    tables, as_of = state_tables(spark, tables_dir), _past(as_of)
    return history.backtest_scores(history.stations_as_known(tables, as_of), tables.listen_counts, as_of)


def compare_score_weights(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """How the best tracks by each of several sets of weights fared in the week after ``as_of``."""
    tables, as_of = state_tables(spark, tables_dir), _past(as_of)
    stations = _kept(spark, history.stations_as_known(tables, as_of), "stations_as_known")
    return history.compare_score_weights(stations, tables.track_totals, tables.listen_counts, as_of)


def compare_state_versions(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """Where the state tables of the refresh of stale rows and of the full daily run disagree, column by column.

    The keys that only one has and all differing values are published by name,
    as ``<table>_in_one_version`` and ``<table>_differing_values``.
    """
    as_of, named = run_date(as_of), named_tables(spark, root)
    run = daily_run(spark, tables_dir, as_of)
    # Both tables of the refresh need its listener rows.
    refreshed = _kept(spark, refresh_stale_listeners(spark, tables_dir, as_of), "refreshed_listeners")
    found = None
    for table, keys, old, new in (
        ("listeners", LISTENER_KEY, apply_listener_changes(spark, tables_dir, as_of, refreshed), run.listeners),
        ("stations", STATION_KEY, apply_station_changes(spark, tables_dir, as_of, refreshed), run.stations),
    ):
        matched = _kept(spark, versions.matched_versions(old, new, keys), f"matched_{table}")
        named.replace(f"{table}_in_one_version", versions.keys_in_one_version(matched))
        named.replace(f"{table}_differing_values", versions.differing_values(matched))
        counts = versions.difference_counts(matched, [c for c in new.columns if c not in keys], table)
        found = counts if found is None else found.unionByName(counts)
    return found
