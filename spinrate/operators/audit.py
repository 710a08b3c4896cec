"""Audits of state tables and seeding of missing state rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.operators.counters import recent_buckets, stale_rows, trailing_sums
from spinrate.operators.keyed import duplicate_keys, unmatched_detail
from spinrate.plans.maintenance import (
    LISTENER_DAY,
    STATION_ACTIVE,
    STATION_DAY,
    STATION_SUMMED,
    station_rollup_values,
)
from spinrate.schema import (
    LISTENER_KEY,
    LISTENER_STATE_SCHEMA,
    METRICS,
    SCORE,
    STATE_DATE,
    STATION_KEY,
    STATION_STATE_SCHEMA,
    TOTALS,
    counter,
)


def check_state_keys(listener_state: DataFrame, station_state: DataFrame) -> DataFrame:
    """Keys held more than once by either state table, with their number of copies."""
    listeners = duplicate_keys(listener_state, LISTENER_KEY).select(
        F.lit("listener_state").alias("table_name"), *LISTENER_KEY, "copies")
    stations = duplicate_keys(station_state, STATION_KEY).select(
        F.lit("station_track_state").alias("table_name"), *STATION_KEY,
        F.lit(None).cast("long").alias("user_id"), "copies")
    return listeners.unionByName(stations)


def frozen_listener_rows(listener_state: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Stale listener rows with no daily fact in the window: a rollover leaves them frozen."""
    recent = recent_buckets(facts, as_of).select(*LISTENER_KEY)
    return unmatched_detail(stale_rows(listener_state, as_of), recent, LISTENER_KEY)


def _unpivot(df: DataFrame, keys, name_col: str, pairs: dict[str, tuple]) -> DataFrame:
    """One row per key and entry of ``pairs``: name -> (first column, second column)."""
    first_name, second_name = "__a", "__b"
    arr = F.array(*[
        F.struct(F.lit(name).alias(name_col), a.alias(first_name), b.alias(second_name))
        for name, (a, b) in pairs.items()
    ])
    return df.select(*keys, F.inline(arr))


def station_counter_audit(station_state: DataFrame, listener_state: DataFrame) -> DataFrame:
    """Station week and month counters that differ from what their listener rows give."""
    expected = station_rollup_values(listener_state)
    prefix = "__exp_"
    names = STATION_SUMMED + list(STATION_ACTIVE)
    joined = station_state.select(*STATION_KEY, *names).join(
        expected.select(*STATION_KEY, *[F.col(c).alias(prefix + c) for c in names]), list(STATION_KEY), "inner")
    rows = _unpivot(joined, STATION_KEY, "counter_name",
                    {c: (F.col(c), F.col(prefix + c)) for c in names})
    return rows.filter(~F.col("__a").eqNullSafe(F.col("__b"))).select(
        *STATION_KEY, "counter_name", F.col("__a").alias("stored"), F.col("__b").alias("expected"))


def week_month_consistency(listener_state: DataFrame) -> DataFrame:
    """Listener rows and metrics whose day > week or week > month (both sides set)."""
    arr = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(counter("day", m)).alias("day_count"),
                 F.col(counter("week", m)).alias("week_count"), F.col(counter("month", m)).alias("month_count"))
        for m in METRICS
    ])
    rows = listener_state.select(*LISTENER_KEY, F.inline(arr))
    bad = F.coalesce(F.col("day_count") > F.col("week_count"), F.lit(False)) | F.coalesce(
        F.col("week_count") > F.col("month_count"), F.lit(False))
    return rows.filter(bad)


def _state_row(df: DataFrame, schema: T.StructType, as_of: date, zero: list[str]) -> DataFrame:
    given = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name == STATE_DATE:
            cols.append(F.lit(as_of).alias(STATE_DATE))
        elif f.name in zero or f.name in TOTALS:
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif f.name == SCORE:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in given:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            raise ValueError(f"no value for {f.name}")
    return df.select(*cols)


def seed_missing_listener_state(listener_state: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """New listener rows for keys with recent daily facts but no state row."""
    sums = trailing_sums(recent_buckets(facts, as_of), as_of, LISTENER_KEY)
    missing = unmatched_detail(sums, listener_state, LISTENER_KEY)
    return _state_row(missing, LISTENER_STATE_SCHEMA, as_of, LISTENER_DAY)


def seed_missing_station_state(station_state: DataFrame, listener_state: DataFrame, as_of: date) -> DataFrame:
    """New station rows for station-track pairs with listener rows but no station row."""
    sums = station_rollup_values(unmatched_detail(listener_state, station_state, STATION_KEY))
    return _state_row(sums, STATION_STATE_SCHEMA, as_of, STATION_DAY)
