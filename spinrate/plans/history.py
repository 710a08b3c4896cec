"""Scores over time: several runs in a row, their history, and how well scores foretell reception."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.operators.facts import daily_facts
from spinrate.operators.ranking import score_bin, top_k
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans.maintenance import StateTables, daily_maintenance, score_stations
from spinrate.plans.runner import STATIONS, resume_daily
from spinrate.schema import METRIC_SOURCE, SCORE, STATION_KEY, TRACK_KEY
from spinrate.sources.snapshots import SnapshotStore

OUTCOMES = ("plays", "skips", "likes", "dislikes")


def run_on(tables: StateTables, days: Iterable[date], store: SnapshotStore, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
    """The daily run for each of these days in order, each on the state that the one before it published."""
    for day in sorted(days):
        result = resume_daily(tables, day, store, weights)
        tables = replace(tables, listener_state=result.listeners, station_track_state=result.stations)


def score_history(store: SnapshotStore, snapshots: int = 3) -> DataFrame:
    """Each station-track's scores in the newest published snapshots: ``score_1`` is the newest.

    A score is NULL where a snapshot lacks the row or has no score for it.
    """
    days = sorted(store.published_dates(), reverse=True)[:snapshots]
    if not days:
        raise LookupError(f"nothing published under {store.root}")
    parts = [store.read(STATIONS, day).select(*STATION_KEY, SCORE, F.lit(i).alias("__at")) for i, day in enumerate(days, 1)]
    scores = [F.max(F.when(F.col("__at") == i, F.col(SCORE))).alias(f"score_{i}") for i in range(1, snapshots + 1)]
    return reduce(DataFrame.unionByName, parts).groupBy(*STATION_KEY).agg(*scores)


# Scores against what happened next

def stations_as_known(tables: StateTables, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The station table that a daily run gives for a past date from the facts up to that date alone."""
    known = tables.listen_counts.filter(F.col("startdate") <= F.lit(as_of))
    return daily_maintenance(replace(tables, listen_counts=known), as_of, weights)[1]


def outcomes(facts: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Plays, skips, likes and dislikes of each station-track over the days after ``as_of``."""
    after = daily_facts(facts).filter(F.col("startdate").between(F.lit(as_of + timedelta(days=1)), F.lit(as_of + timedelta(days=days))))
    return after.groupBy(*STATION_KEY).agg(*[F.sum(METRIC_SOURCE[name]).alias(name) for name in OUTCOMES])


def _reception(rows: DataFrame, results: DataFrame, by: list[Column | str], count: str) -> DataFrame:
    """Number of rows and their added-up outcomes in each group; a row without outcomes adds nothing but itself."""
    sums = [F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name) for name in OUTCOMES]
    found = rows.join(results, list(STATION_KEY), "left").groupBy(*by).agg(F.count(F.lit(1)).alias(count), *sums)
    return found.withColumn("skip_rate", F.when(F.col("plays") > 0, F.try_divide(F.col("skips").cast("double"), F.col("plays"))))


def backtest_scores(stations: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """How the tracks in each bin of scores, known on ``as_of``, fared in the following week."""
    return _reception(stations, outcomes(facts, as_of), ["group_id", score_bin(F.col(SCORE)).alias("bin")], "station_rows")


def without_weights(weights: EvidenceWeights, *terms: int) -> EvidenceWeights:
    """The same weights but for these terms, counted from 1, which are 0."""
    return replace(weights, weights=tuple(0 if i in terms else w for i, w in enumerate(weights.weights, 1)))


WEIGHT_SETS = {
    "default": DEFAULT_WEIGHTS,
    "equal": replace(DEFAULT_WEIGHTS, weights=(1,) * 10),
    "no_context": without_weights(DEFAULT_WEIGHTS, 1, 6),
    "no_totals": without_weights(DEFAULT_WEIGHTS, 5, 10),
}


def compare_score_weights(stations: DataFrame, tracks: DataFrame, facts: DataFrame, as_of: date,
                          weight_sets: Mapping[str, EvidenceWeights] = WEIGHT_SETS, k: int = 10) -> DataFrame:
    """How the ``k`` best tracks of each station, by each set of weights, fared in the week after ``as_of``.

    Tracks without context, which weights can't score, are left out. ``stations`` is read once for each set.
    """
    known = stations.join(tracks.select(*TRACK_KEY), list(TRACK_KEY), "left_semi")
    picked = []
    for name, weights in weight_sets.items():
        scored = score_stations(known, tracks, weights).select(*STATION_KEY, F.round(SCORE, 9).alias(SCORE)).filter(F.col(SCORE).isNotNull())
        best = top_k(scored, ["group_id", "station_id"], [F.col(SCORE).desc(), F.col("track_id").asc()], k)
        picked.append(best.select(F.lit(name).alias("weight_set"), *STATION_KEY))
    return _reception(reduce(DataFrame.unionByName, picked), outcomes(facts, as_of), ["weight_set", "group_id"], "picked_rows")
