"""Listening sessions from the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinrate.functions.actions import normalized_action
from spinrate.functions.dates import MICROS_PER_HOUR, utc_date
from spinrate.operators.events import first_copies

LISTENER = ("group_id", "station_id", "user_id")
GAP = MICROS_PER_HOUR // 2


def _runs(rows: DataFrame, keys: tuple[str, ...], start: str, end: str, gap: int) -> DataFrame:
    """Numbers the runs of each key: a new one begins ``gap`` microseconds or more after all earlier rows ended."""
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros(start) - F.unix_micros(before) > gap, F.lit(True))
    return rows.withColumn("__begins", begins.cast("int")).withColumn("__run", F.sum("__begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))


def listening_sessions(log: DataFrame, gap: int = GAP) -> DataFrame:
    """One row per session: the events of a listener on a station, none more than ``gap`` microseconds after the one before.

    Every event with a user counts once, whatever its action. Sessions are
    found within each day first and then joined over midnight, so no task
    holds more than a day of one listener's events.
    """
    events = first_copies(log.select("event_id", "received_ts", "event_ts", *LISTENER, "track_id", "action"))
    events = events.filter(F.col("user_id").isNotNull()).withColumn("__day", utc_date("event_ts"))
    action = normalized_action("action")
    parts = _runs(events, (*LISTENER, "__day"), "event_ts", "event_ts", gap).groupBy(*LISTENER, "__day", "__run").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.collect_set("track_id").alias("__tracks"), F.count_if(action == "play").alias("plays"), F.count_if(action == "skip").alias("skips"))
    whole = _runs(parts.drop("__run"), LISTENER, "session_start", "session_end", gap).groupBy(*LISTENER, "__run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__tracks")))).cast("long").alias("tracks"),
        F.sum("plays").alias("plays"), F.sum("skips").alias("skips"))
    return whole.drop("__run")
