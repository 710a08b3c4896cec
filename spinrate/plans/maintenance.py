"""The daily rollover and scoring run, as DataFrame plans.

Listener rows are rolled from daily facts, station-track rows are rolled up
from the rolled listener rows, then both are rescored with cross-station
context. Every function here is lazy and returns new snapshots; writing and
publishing them is :mod:`spinrate.plans.runner`'s job.

Plan shape per run (four joins, two fact-side aggregations):

* facts are filtered to the daily grain and the 40-day window at the scan,
  aggregated per listener key (partial + final hash aggregate), then left
  joined to the listener table;
* listener rows are aggregated per station key and left joined to the
  station table;
* each table takes one left join to its context to be rescored.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.operators.counters import (
    active_count_columns,
    fill_zero,
    is_stale,
    listener_fact_sums,
    reset_period,
    stale_rows,
)
from spinrate.operators.keyed import MATCHED, update_matched, update_or_zero
from spinrate.operators.scoring import (
    DEFAULT_WEIGHTS,
    LISTENER_EVIDENCE,
    STATION_EVIDENCE,
    EvidenceWeights,
    rescore,
)
from spinrate.schema import (
    AUDIENCES,
    LISTENER_KEY,
    METRICS,
    METRIC_AUDIENCE,
    SCORE,
    STATE_DATE,
    STATION_KEY,
    TOTALS,
    counter,
    counters,
)

ROLLED_PERIODS = ("week", "month")
LISTENER_DAY = counters(["day"], METRICS)
STATION_DAY = counters(["day"], METRICS) + counters(["day"], AUDIENCES)
LISTENER_ROLLED = counters(ROLLED_PERIODS, METRICS)
STATION_SUMMED = counters(ROLLED_PERIODS, METRICS)
STATION_ACTIVE = {
    counter(p, METRIC_AUDIENCE[m]): counter(p, m) for p in ROLLED_PERIODS for m in METRICS
}
# What a new state row has besides its counters.
NEVER_SCORED = {SCORE: None} | dict.fromkeys(TOTALS, 0)


@dataclass(frozen=True)
class StateTables:
    """The five inputs of a daily run."""

    listener_state: DataFrame
    station_track_state: DataFrame
    listen_counts: DataFrame
    track_totals: DataFrame
    track_listener_totals: DataFrame


def listener_rollover_values(listen_counts: DataFrame, as_of: date) -> DataFrame:
    """The new week and month counters per listener key with a recent fact."""
    return listener_fact_sums(listen_counts, as_of)


def rollover_listeners(listener_state: DataFrame, listen_counts: DataFrame, as_of: date, seed: bool = False) -> DataFrame:
    """Roll stale listener rows that have a recent daily fact forward to ``as_of``.

    Rolled rows get the run date, zero day counters and trailing week and
    month sums; all other rows keep every value. Facts are aggregated before
    the join, so each listener row meets at most one aggregate row.

    With ``seed`` the same join also adds the rows that
    :func:`~spinrate.operators.audit.seed_missing_listener_state` finds missing.
    """
    return roll_listeners_to(listener_state, listener_rollover_values(listen_counts, as_of), as_of, seed)


def roll_listeners_to(listener_state: DataFrame, sums: DataFrame, as_of: date, seed: bool = False) -> DataFrame:
    """The rollover of listener rows with sums that :func:`listener_rollover_values` has made already."""
    changes = sums.select(
        *LISTENER_KEY,
        F.lit(as_of).alias(STATE_DATE),
        *[F.lit(0).cast("long").alias(c) for c in LISTENER_DAY],
        *LISTENER_ROLLED,
    )
    return update_matched(
        listener_state, changes, LISTENER_KEY,
        [STATE_DATE] + LISTENER_DAY + LISTENER_ROLLED, where=is_stale(as_of), inserted=NEVER_SCORED if seed else None,
    )


def station_rollup_values(listener_state: DataFrame, *extra: Column) -> DataFrame:
    """Week and month sums and active-listener counts per station key, and any ``extra`` aggregates."""
    return listener_state.groupBy(*STATION_KEY).agg(
        *[F.sum(c).alias(c) for c in STATION_SUMMED],
        *active_count_columns(STATION_ACTIVE),
        *extra,
    )


def rollover_stations(station_state: DataFrame, listener_state: DataFrame, as_of: date, seed: bool = False) -> DataFrame:
    """Roll stale station rows that have listener rows up from all those listener rows.

    With ``seed`` the same join also adds the rows that
    :func:`~spinrate.operators.audit.seed_missing_station_state` finds missing.
    """
    sums = station_rollup_values(listener_state)
    rolled = STATION_SUMMED + list(STATION_ACTIVE)
    changes = sums.select(
        *STATION_KEY,
        F.lit(as_of).alias(STATE_DATE),
        *[F.lit(0).cast("long").alias(c) for c in STATION_DAY],
        *rolled,
    )
    return update_matched(
        station_state, changes, STATION_KEY,
        [STATE_DATE] + STATION_DAY + rolled, where=is_stale(as_of), inserted=NEVER_SCORED if seed else None,
    )


def score_listeners(listener_state: DataFrame, track_listener_totals: DataFrame,
                    weights: EvidenceWeights = DEFAULT_WEIGHTS, scorer=None) -> DataFrame:
    return rescore(listener_state, track_listener_totals, LISTENER_EVIDENCE, weights, scorer)


def score_stations(station_state: DataFrame, track_totals: DataFrame,
                   weights: EvidenceWeights = DEFAULT_WEIGHTS, scorer=None) -> DataFrame:
    return rescore(station_state, track_totals, STATION_EVIDENCE, weights, scorer)


def today_utc() -> date:
    return datetime.now(timezone.utc).date()


def daily_maintenance(tables: StateTables, as_of: date | None = None, weights: EvidenceWeights = DEFAULT_WEIGHTS,
                      scorer=None) -> tuple[DataFrame, DataFrame]:
    """The whole run as two lazy plans: (new listener table, new station table).

    ``as_of`` defaults to today's UTC date.

    Stations roll up from the rolled listener rows. Scoring changes only the
    score, so rolling stations up from the scored listener table gives the
    same counters; the runner uses that to read listener rows once from the
    written snapshot instead of recomputing the rollover.
    """
    as_of = as_of or today_utc()
    rolled = rollover_listeners(tables.listener_state, tables.listen_counts, as_of)
    listeners = score_listeners(rolled, tables.track_listener_totals, weights, scorer)
    stations = stations_after(tables, rolled, as_of, weights, scorer)
    return listeners, stations


def rolled_and_scored_listeners(tables: StateTables, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS,
                                scorer=None) -> DataFrame:
    """The new listener table: rollover, then scoring.

    Each join is on its full key. Hashing both on (group, track, user) would
    save one shuffle of the listener table, but would compare every pair of
    rows sharing a (group, track, user) across stations, which a listener on
    very many stations would make quadratic; the scoring join instead leaves
    such a hot key to AQE's skew handling, which splits it.
    """
    rolled = rollover_listeners(tables.listener_state, tables.listen_counts, as_of)
    return score_listeners(rolled, tables.track_listener_totals, weights, scorer)


def stations_after(tables: StateTables, rolled_listeners: DataFrame, as_of: date,
                   weights: EvidenceWeights = DEFAULT_WEIGHTS, scorer=None) -> DataFrame:
    """The new station table, given the run's rolled listener table."""
    rolled = rollover_stations(tables.station_track_state, rolled_listeners, as_of)
    return score_stations(rolled, tables.track_totals, weights, scorer)


# The translated script's variant: a change set of stale rows only.

def refreshed_listener_counters(listener_state: DataFrame, listen_counts: DataFrame, as_of: date) -> DataFrame:
    """Stale listener rows with new counters and their old scores; zero for missing activity."""
    stale = reset_period(stale_rows(listener_state, as_of), as_of, LISTENER_DAY)
    return update_or_zero(stale, listener_rollover_values(listen_counts, as_of), LISTENER_KEY, LISTENER_ROLLED)


def refresh_stale_listeners(listener_state: DataFrame, listen_counts: DataFrame,
                            track_listener_totals: DataFrame, as_of: date,
                            weights: EvidenceWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Refresh and rescore only stale listener rows; zero for missing activity or context."""
    refreshed = refreshed_listener_counters(listener_state, listen_counts, as_of)
    scored = rescore(refreshed, track_listener_totals, LISTENER_EVIDENCE, weights,
                     unmatched=F.lit(0.0))
    return fill_zero(scored, [SCORE])


def refresh_stale_stations(station_state: DataFrame, refreshed_listeners: DataFrame,
                           track_totals: DataFrame, as_of: date,
                           weights: EvidenceWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Refresh stale station rows from the refreshed stale listeners only."""
    stale = reset_period(stale_rows(station_state, as_of), as_of, STATION_DAY)
    refreshed = update_or_zero(stale, station_rollup_values(refreshed_listeners), STATION_KEY,
                               STATION_SUMMED + list(STATION_ACTIVE))
    scored = rescore(refreshed, track_totals, STATION_EVIDENCE, weights, unmatched=F.lit(0.0))
    return fill_zero(scored, [SCORE])


def refresh_stale(tables: StateTables, as_of: date | None = None,
                  weights: EvidenceWeights = DEFAULT_WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Both change sets: (stale listener rows, stale station rows), refreshed.

    ``as_of`` defaults to today's UTC date.
    """
    as_of = as_of or today_utc()
    listeners = refresh_stale_listeners(tables.listener_state, tables.listen_counts,
                                        tables.track_listener_totals, as_of, weights)
    # Stations need the listeners' counters only, not their scores.
    counters = refreshed_listener_counters(tables.listener_state, tables.listen_counts, as_of)
    stations = refresh_stale_stations(tables.station_track_state, counters, tables.track_totals, as_of, weights)
    return listeners, stations


def step_match_counts(tables: StateTables, as_of: date, failed: Collection[str] = ()) -> DataFrame:
    """(step, status, rows_matched) of the four steps: how many rows each updates, none if it is among ``failed``."""
    facts = listener_rollover_values(tables.listen_counts, as_of).select(*LISTENER_KEY)
    rolled_listeners = (
        stale_rows(tables.listener_state, as_of).select(*LISTENER_KEY)
        .join(facts, list(LISTENER_KEY), "left_semi")
    )
    # The rollover keeps every listener key, so the input keys stand for the rolled table.
    rolled_stations = (
        stale_rows(tables.station_track_state, as_of).select(*STATION_KEY)
        .join(tables.listener_state.select(*STATION_KEY), list(STATION_KEY), "left_semi")
    )
    scored_stations = tables.station_track_state.select(*STATION_EVIDENCE.context_keys).join(
        tables.track_totals.select(*STATION_EVIDENCE.context_keys), list(STATION_EVIDENCE.context_keys), "left_semi")
    scored_listeners = tables.listener_state.select(*LISTENER_EVIDENCE.context_keys).join(
        tables.track_listener_totals.select(*LISTENER_EVIDENCE.context_keys),
        list(LISTENER_EVIDENCE.context_keys), "left_semi")
    parts = [
        ("rollover_listeners", rolled_listeners),
        ("rollover_stations", rolled_stations),
        ("score_stations", scored_stations),
        ("score_listeners", scored_listeners),
    ]
    out = None
    for step, df in parts:
        status = "failed" if step in failed else "ok"
        counted = df.filter(F.lit(step not in failed)).agg(F.count(F.lit(1)).alias("rows_matched")).select(
            F.lit(step).alias("step"), F.lit(status).alias("status"), "rows_matched")
        out = counted if out is None else out.unionByName(counted)
    return out


__all__ = [
    "MATCHED",
    "StateTables",
    "daily_maintenance",
    "refresh_stale",
    "refresh_stale_listeners",
    "refresh_stale_stations",
    "rollover_listeners",
    "rollover_stations",
    "score_listeners",
    "score_stations",
    "station_rollup_values",
    "stations_after",
    "step_match_counts",
]
