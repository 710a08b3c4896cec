"""Cleaning and reporting on the raw listening-event feed.

Copies of an event share its ``event_id`` and payload; redeliveries carry a
later ``received_ts``. Everything here reduces copies with aggregations that
Spark combines map-side (``min_by``, counts), so an event delivered very many
times never gathers all its copies in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.functions.actions import is_counted_action, normalized_action
from spinrate.functions.dates import MICROS_PER_HOUR, arrived_after, end_of_utc_day_plus, utc_date
from spinrate.operators.copies import repeated
from spinrate.schema import ACTION_MEASURE, FACT_MEASURES, LISTENER_KEY, LISTEN_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in LISTEN_LOG_SCHEMA.fields]
# Days after the end of an event's UTC day by which a copy must arrive to be counted.
ON_TIME_DAYS = 2


def first_copies(log: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first, all columns as stored."""
    others = [c for c in log.columns if c != "event_id"]
    first = F.min_by(F.struct(*others), F.col("received_ts"))
    return log.groupBy("event_id").agg(first.alias("__first")).select("event_id", "__first.*").select(*log.columns)


def arrived_too_late(event_ts: str = "event_ts", received_ts: str = "received_ts", days: int = ON_TIME_DAYS) -> Column:
    """A copy received more than ``days`` days after the end of its event's UTC day."""
    return arrived_after(received_ts, end_of_utc_day_plus(event_ts, days))


def counted_events(log: DataFrame) -> DataFrame:
    """Events that feed the daily facts: a known listener and a counted action.

    Columns: the listener key, ``startdate`` (UTC day of the event),
    ``event_id`` and the normalised ``action``.
    """
    return log.filter(F.col("user_id").isNotNull() & is_counted_action("action")).select(
        *LISTENER_KEY, utc_date("event_ts").alias("startdate"), "event_id",
        normalized_action("action").alias("action"),
    )


def count_events(events: DataFrame, keys=LISTENER_KEY + ("startdate",)) -> DataFrame:
    """Daily facts from counted events: distinct events per key, day and action.

    The first aggregation removes copies (hashing on the event id spreads a
    busy listener-day over many tasks); the second counts per action with a
    map-side partial aggregate.
    """
    distinct = events.select(*keys, "event_id", "action").distinct()
    counts = [
        F.count_if(F.col("action") == F.lit(action)).alias(measure)
        for action, measure in ACTION_MEASURE.items()
    ]
    return distinct.groupBy(*keys).agg(*counts).select(
        *LISTENER_KEY, F.lit("D").alias("date_type"), "startdate", *FACT_MEASURES
    )


def build_listen_counts(log: DataFrame) -> DataFrame:
    """Daily-grain facts from the raw feed; copies count once, arrival time is ignored."""
    return count_events(counted_events(log))


def dedup_listen_log(log: DataFrame) -> DataFrame:
    """Each event once, as its earliest-received copy; nothing else is cleaned."""
    return first_copies(log)


def quarantine_listen_log(log: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (clean, quarantined) row occurrences.

    Each occurrence takes the first rule it breaks: ``null_user``,
    ``unknown_action``, ``clock_skew`` (received before the event),
    ``too_late`` (more than two days after the end of the event's UTC day)
    and ``repeated_delivery`` (every copy but one earliest-received copy).
    Quarantined rows carry a ``reason`` column. Rows that an event has for the
    same arrival are copies, so one and a count stand for them. Both results
    read these, which ``keep`` may write and read back.
    """
    others = [c for c in LOG_COLUMNS if c not in ("event_id", "received_ts")]
    copies = log.groupBy("event_id", "received_ts").agg(F.any_value(F.struct(*others)).alias("__row"), F.count(F.lit(1)).alias("__n"))
    copies = keep(copies.select("event_id", "received_ts", "__row.*", "__n"))
    earliest = copies.groupBy("event_id").agg(F.min("received_ts").alias("__first_ts"))
    rows = copies.join(earliest, "event_id")
    rule = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(~is_counted_action("action"), F.lit("unknown_action"))
        .when(F.col("received_ts") < F.col("event_ts"), F.lit("clock_skew"))
        .when(arrived_too_late(), F.lit("too_late"))
    )
    is_first = F.col("received_ts") == F.col("__first_ts")
    rows = rows.withColumn("__rule", rule).withColumn("__is_first", is_first)
    quarantined_n = (
        F.when(F.col("__rule").isNotNull(), F.col("__n"))
        .when(F.col("__is_first"), F.col("__n") - 1)
        .otherwise(F.col("__n"))
    )
    quarantined = (
        repeated(rows.select(*LOG_COLUMNS, F.coalesce(F.col("__rule"), F.lit("repeated_delivery")).alias("reason"),
                             quarantined_n.alias("__surplus")), F.col("__surplus"))
        .drop("__surplus")
    )
    clean = rows.filter(F.col("__rule").isNull() & F.col("__is_first")).select(*LOG_COLUMNS)
    return clean, quarantined


def late_event_report(log: DataFrame, delay_hours: int = 1, late_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per group and UTC event day: events, those delayed over an hour, those too late to count."""
    first = first_copies(log.select("event_id", "event_ts", "received_ts", "group_id"))
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return first.groupBy("group_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(delay_hours * MICROS_PER_HOUR)).alias("delayed_events"),
        F.count_if(arrived_too_late(days=late_days)).alias("late_events"),
    )
