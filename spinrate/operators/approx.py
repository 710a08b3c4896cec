"""Approximate distinct counts and quantiles, and heavy-hitter tracks.

Distinct listeners use HyperLogLog sketches, which start small and grow up to
a fixed size, so the many groups with few listeners cost little. Quantiles use
Spark's mergeable percentile sketch. Both are aggregated partially on the map
side and merged, so their memory does not grow with the size of a group.
"""

from __future__ import annotations

from datetime import date
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.functions.actions import normalized_action
from spinrate.functions.dates import utc_date
from spinrate.operators.facts import month_facts

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is five deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10000


def _distinct(column: str, rsd: float) -> Column:
    """Estimated distinct values. A sketch of 2^k registers has a relative deviation of 1.04 / 2^(k/2)."""
    registers = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(registers)))


def approx_track_listeners(facts: DataFrame, as_of: date, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listeners per group and track over the trailing 30 days."""
    played = month_facts(facts, as_of).filter(F.col("streams_count") > 0)
    return played.groupBy("group_id", "track_id").agg(
        _distinct("user_id", rsd).alias("approx_listeners"))


def approx_station_daily_listeners(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listeners who played anything, per station and UTC day."""
    plays = log.filter(F.col("user_id").isNotNull() & (normalized_action("action") == F.lit("play")))
    return plays.groupBy("group_id", "station_id", utc_date("event_ts").alias("event_date")).agg(
        _distinct("user_id", rsd).alias("approx_listeners"))


def approx_listener_play_quantiles(listener_state: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                   column: str = "current_month_plays") -> DataFrame:
    """Per group, the 50th, 90th and 99th percentile of listeners' month plays."""
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    return (
        listener_state.filter(F.col(column).isNotNull())
        .groupBy("group_id").agg(q.alias("__q"))
        .select("group_id", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_hitter_tracks(facts: DataFrame, as_of: date, share: float = 0.01) -> DataFrame:
    """Tracks whose trailing-30-day plays exceed ``share`` of their group's plays.

    Plays per (group, track) are summed exactly with a partial aggregate, so
    the estimate is the exact sum and nothing above the share is missed.
    """
    per_track = month_facts(facts, as_of).groupBy("group_id", "track_id").agg(
        F.sum("streams_count").alias("plays"))
    totals = per_track.groupBy("group_id").agg(F.sum("plays").alias("__total"))
    return (
        per_track.join(totals, "group_id")
        .filter(F.col("plays").isNotNull() & (F.col("plays") > F.col("__total") * F.lit(share)))
        .select("group_id", "track_id", F.col("plays").alias("plays_estimate"))
    )
