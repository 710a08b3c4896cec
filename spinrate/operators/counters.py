"""Filters, resets and aggregations over counter tables.

All of them are plain DataFrame transformations. Bounds are date literals, so
grain and date filters reach the Parquet scan, and every aggregation is one
``groupBy().agg()`` that Spark splits into a map-side partial and a final
aggregate, which keeps popular keys from piling up in one task.
"""

from __future__ import annotations

from datetime import date
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.functions.dates import age_days_at_most
from spinrate.schema import (
    DAILY_GRAIN,
    HORIZONS,
    LISTENER_KEY,
    LOOKBACK_DAYS,
    METRIC_SOURCE,
    STATE_DATE,
    counter,
)


def stale_rows(state: DataFrame, as_of: date, date_col: str = STATE_DATE) -> DataFrame:
    """Rows whose state date is set and differs from ``as_of``, earlier or later."""
    return state.filter(is_stale(as_of, date_col))


def is_stale(as_of: date, date_col: str = STATE_DATE) -> Column:
    d = F.col(date_col)
    return d.isNotNull() & (d != F.lit(as_of))


def recent_buckets(
    facts: DataFrame, as_of: date, grain: str = DAILY_GRAIN, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Facts of one grain with ``startdate > as_of - lookback_days``; later dates pass."""
    return facts.filter(
        (F.col("date_type") == F.lit(grain)) & age_days_at_most("startdate", as_of, lookback_days - 1)
    )


def reset_period(
    state: DataFrame, as_of: date, columns: Sequence[str], date_col: str = STATE_DATE
) -> DataFrame:
    """Stamp every row with ``as_of`` and set ``columns`` to 0, keeping column types."""
    types = {f.name: f.dataType for f in state.schema.fields}
    if date_col not in types:
        raise ValueError(f"state table has no column {date_col!r}")
    changes = {date_col: F.lit(as_of).cast(types[date_col])}
    changes.update({c: F.lit(0).cast(types[c]) for c in columns})
    return state.withColumns(changes)


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL in ``columns`` with 0 of the column's own type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns})


def trailing_sums(
    facts: DataFrame,
    as_of: date,
    keys: Sequence[str] = LISTENER_KEY,
    measures: Mapping[str, str] = METRIC_SOURCE,
    horizons: Mapping[str, int] = HORIZONS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sum each measure over each trailing horizon, per key, in one pass.

    ``measures`` maps a metric name to its fact column and ``horizons`` a
    period name to its length in days; the output column for (period, metric)
    is ``current_<period>_<metric>``. A fact outside a horizon adds 0, a NULL
    measure adds nothing, so a sum is NULL only when every fact of the key is
    inside the horizon with a NULL measure. Callers pass already filtered facts.
    """
    aggs = []
    for period, days in horizons.items():
        inside = age_days_at_most("startdate", as_of, days - 1)
        for metric, column in measures.items():
            aggs.append(
                F.sum(F.when(inside, F.col(column)).otherwise(F.lit(0).cast("long")))
                .alias(counter(period, metric))
            )
    return facts.groupBy(*keys).agg(*aggs, *extra)


def rollup_sums(children: DataFrame, parent_keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add child counters up to the parent key; a sum over only NULLs is NULL."""
    return children.groupBy(*parent_keys).agg(*[F.sum(c).alias(c) for c in columns])


def active_count_columns(columns: Mapping[str, str]) -> list[Column]:
    """``count_if(child > 0)`` for each output name -> child counter; never NULL."""
    return [F.count_if(F.col(child) > 0).alias(out) for out, child in columns.items()]


def active_counts(children: DataFrame, parent_keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Count, per parent key, the children whose counter is above 0.

    A child row is one listener, so these are exact distinct-listener counts
    without a ``COUNT(DISTINCT)``.
    """
    return children.groupBy(*parent_keys).agg(*active_count_columns(columns))


def listener_fact_sums(facts: DataFrame, as_of: date, keys: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Week and month sums of the five metrics over the rollover's fact window."""
    return trailing_sums(recent_buckets(facts, as_of), as_of, keys)


__all__ = [
    "active_count_columns",
    "active_counts",
    "fill_zero",
    "is_stale",
    "listener_fact_sums",
    "recent_buckets",
    "reset_period",
    "rollup_sums",
    "stale_rows",
    "trailing_sums",
]
