"""Audit, ranking and approximate reports over the state tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinrate.jobs import load, run_date
from spinrate.jobs.daily import daily_run
from spinrate.operators import approx, audit, ranking


def check_state_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State keys held more than once; a daily run refuses such tables."""
    return audit.check_state_keys(load(spark, tables_dir, "listener_state"),
                                  load(spark, tables_dir, "station_track_state"))


def station_counter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored station counters that differ from their listener rows' totals."""
    return audit.station_counter_audit(load(spark, tables_dir, "station_track_state"),
                                       load(spark, tables_dir, "listener_state"))


def week_month_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener rows whose day, week and month counters are out of order."""
    return audit.week_month_consistency(load(spark, tables_dir, "listener_state"))


def top_tracks_per_station(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each station's best-scored tracks."""
    return ranking.top_tracks_per_station(load(spark, tables_dir, "station_track_state"), k)


def top_tracks_per_listener(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each listener's best-scored station-track rows."""
    return ranking.top_tracks_per_listener(load(spark, tables_dir, "listener_state"), k)


def top_tracks_per_group(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each group's tracks with the best station score."""
    return ranking.top_tracks_per_group(load(spark, tables_dir, "station_track_state"), k)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-track rows per group and score bin."""
    return ranking.score_histogram(load(spark, tables_dir, "station_track_state"))


def score_movers(spark: SparkSession, tables_dir: str, as_of: date | None = None, k: int = 10) -> DataFrame:
    """Per station, the tracks whose score rose most in the day's run."""
    new = daily_run(spark, tables_dir, run_date(as_of)).stations
    return ranking.score_movers(load(spark, tables_dir, "station_track_state"), new, k)


def approx_track_listeners(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Estimated trailing-30-day listeners per group and track."""
    return approx.approx_track_listeners(load(spark, tables_dir, "listen_counts"), run_date(as_of))


def approx_station_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily listeners per station from the raw feed."""
    return approx.approx_station_daily_listeners(load(spark, tables_dir, "listen_log"))


def approx_listener_play_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of month plays per group."""
    return approx.approx_listener_play_quantiles(load(spark, tables_dir, "listener_state"))


def approx_top_tracks(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Tracks with more than one percent of their group's trailing-30-day plays."""
    return approx.heavy_hitter_tracks(load(spark, tables_dir, "listen_counts"), run_date(as_of))
