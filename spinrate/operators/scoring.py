"""Weighted evidence and Wilson scoring of station-track and listener rows.

A score blends a row's own counters with cross-station context for the same
track (stations) or the same track and listener (listeners). Positive and
negative evidence are exact weighted sums; the score is the Wilson lower
bound of the two, computed natively so whole-stage codegen is never broken
by a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.functions.evidence import weighted_sum
from spinrate.functions.wilson import DEFAULT_Z, wilson_lower_bound
from spinrate.operators.keyed import MATCHED
from spinrate.schema import LISTENER_KEY, SCORE, STATION_KEY, TRACK_KEY, TRACK_LISTENER_KEY

CONTEXT_PREFIX = "context_"


@dataclass(frozen=True)
class EvidenceWeights:
    """Ten weights (five positive, five negative terms), a constant added to both sides and z."""

    weights: tuple = (0.1, 0.8, 1, 0.5, 1, 0.2, 1, 1, 1, 1)
    constant: float = 0.001
    z: float = DEFAULT_Z

    def __post_init__(self):
        if len(self.weights) != 10:
            raise ValueError("ten weights are required: five positive, five negative")

    @property
    def positive(self):
        return self.weights[:5]

    @property
    def negative(self):
        return self.weights[5:]


DEFAULT_WEIGHTS = EvidenceWeights()


@dataclass(frozen=True)
class EvidenceSpec:
    """Which columns make up each side of the evidence.

    The first term of each side is a context column (named ``context_<x>``
    after the join); the other four are the state row's own columns.
    """

    state_keys: tuple
    context_keys: tuple
    context_columns: tuple  # (positive source, negative source) in the context table
    positive_terms: tuple
    negative_terms: tuple

    @property
    def context_names(self):
        return tuple(CONTEXT_PREFIX + c.removeprefix("current_") for c in self.context_columns)


# Stations: audience counters, with the track's listeners across all stations.
STATION_EVIDENCE = EvidenceSpec(
    state_keys=STATION_KEY,
    context_keys=TRACK_KEY,
    context_columns=("current_month_users", "current_month_skipusers"),
    positive_terms=("current_day_users", "current_week_likeusers", "current_month_users", "total_likes"),
    negative_terms=("current_day_skipusers", "current_week_dislikeusers", "current_month_skipusers", "total_dislikes"),
)

# Listeners: event counters, with the listener's plays of the track across stations.
LISTENER_EVIDENCE = EvidenceSpec(
    state_keys=LISTENER_KEY,
    context_keys=TRACK_LISTENER_KEY,
    context_columns=("current_month_plays", "current_month_skips"),
    positive_terms=("current_day_plays", "current_week_likes", "current_month_plays", "total_likes"),
    negative_terms=("current_day_skips", "current_week_dislikes", "current_month_skips", "total_dislikes"),
)


def evidence_columns(spec: EvidenceSpec, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> tuple[Column, Column]:
    """(pos, neg) over a row that already carries its ``context_`` columns."""
    ctx_pos, ctx_neg = spec.context_names
    pos = weighted_sum(
        [F.col(ctx_pos)] + [F.col(c) for c in spec.positive_terms], weights.positive, weights.constant
    )
    neg = weighted_sum(
        [F.col(ctx_neg)] + [F.col(c) for c in spec.negative_terms], weights.negative, weights.constant
    )
    return pos, neg


def context_side(context: DataFrame, spec: EvidenceSpec, flag: bool = False) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in zip(spec.context_columns, spec.context_names)]
    if flag:
        cols.append(F.lit(True).alias(MATCHED))
    return context.select(*spec.context_keys, *cols)


def evidence(
    state: DataFrame, context: DataFrame, spec: EvidenceSpec, weights: EvidenceWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Key, pos and neg for every state row that has a context row (inner join)."""
    joined = state.join(context_side(context, spec), list(spec.context_keys), "inner")
    pos, neg = evidence_columns(spec, weights)
    return joined.select(*spec.state_keys, pos.alias("pos"), neg.alias("neg"))


def audience_evidence(station_state: DataFrame, track_totals: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return evidence(station_state, track_totals, STATION_EVIDENCE, weights)


def listener_evidence(listener_state: DataFrame, track_listener_totals: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return evidence(listener_state, track_listener_totals, LISTENER_EVIDENCE, weights)


Scorer = Callable[[Column, Column], Column]


def wilson_scores(
    df: DataFrame, pos: str = "pos", neg: str = "neg", z: float = DEFAULT_Z,
    scorer: Scorer | None = None, out: str = SCORE,
) -> DataFrame:
    """Score a whole table; ``scorer(pos, neg)`` replaces the Wilson bound when given."""
    expr = scorer(F.col(pos), F.col(neg)) if scorer else wilson_lower_bound(F.col(pos), F.col(neg), z)
    return df.withColumn(out, expr)


def rescore(
    state: DataFrame,
    context: DataFrame,
    spec: EvidenceSpec,
    weights: EvidenceWeights = DEFAULT_WEIGHTS,
    scorer: Scorer | None = None,
    unmatched: Column | None = None,
) -> DataFrame:
    """Rewrite the score of every state row that has context, in one left join.

    Rows without context keep their score, or take ``unmatched`` when given.
    Context keys must be unique.
    """
    joined = state.join(context_side(context, spec, flag=True), list(spec.context_keys), "left")
    pos, neg = evidence_columns(spec, weights)
    # Evidence in its own projection, so the bound reads each side once.
    joined = joined.withColumns({"__pos": pos, "__neg": neg})
    pos, neg = F.col("__pos"), F.col("__neg")
    score = scorer(pos, neg) if scorer else wilson_lower_bound(pos, neg, weights.z)
    keep = F.col(SCORE) if unmatched is None else unmatched
    new_score = F.when(F.col(MATCHED).isNotNull(), score).otherwise(keep).cast("double")
    return joined.select(*[new_score.alias(c) if c == SCORE else F.col(c) for c in state.columns])


def score_stations(station_state: DataFrame, track_totals: DataFrame, weights=DEFAULT_WEIGHTS, scorer=None) -> DataFrame:
    """Rescore every station-track row that has a track_totals row."""
    return rescore(station_state, track_totals, STATION_EVIDENCE, weights, scorer)


def score_listeners(listener_state: DataFrame, track_listener_totals: DataFrame, weights=DEFAULT_WEIGHTS, scorer=None) -> DataFrame:
    """Rescore every listener row that has a track_listener_totals row."""
    return rescore(listener_state, track_listener_totals, LISTENER_EVIDENCE, weights, scorer)


def lifetime_scores(listener_state: DataFrame, keys: Sequence[str] = LISTENER_KEY, z: float = DEFAULT_Z) -> DataFrame:
    """Wilson bound of lifetime likes against lifetime dislikes, per row."""
    return listener_state.select(
        *keys, wilson_lower_bound(F.col("total_likes"), F.col("total_dislikes"), z).alias("lifetime_score")
    )
