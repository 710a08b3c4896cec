"""Rankings and distributions of stored scores.

Top-k lists use ``row_number() <= k`` over a window. Spark plans that with a
partial per-partition limit before the shuffle (``WindowGroupLimit``), so
even a station or group holding a large share of all rows sends only ``k``
rows per map task to the ranking task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinrate.schema import SCORE, STATION_KEY


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in ``order_by`` order, numbered 1..k."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def scored(df: DataFrame) -> DataFrame:
    """Rows with a real score: not NULL and not negative (-1 marks unscored rows)."""
    return df.filter(F.col(SCORE).isNotNull() & (F.col(SCORE) >= 0))


def top_tracks_per_station(station_state: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(scored(station_state), ["group_id", "station_id"],
                   [F.col(SCORE).desc(), F.col("track_id").asc()], k)
    return ranked.select("group_id", "station_id", "rank", "track_id", SCORE)


def top_tracks_per_listener(listener_state: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(scored(listener_state), ["group_id", "user_id"],
                   [F.col(SCORE).desc(), F.col("station_id").asc(), F.col("track_id").asc()], k)
    return ranked.select("group_id", "user_id", "rank", "station_id", "track_id", SCORE)


def top_tracks_per_group(station_state: DataFrame, k: int = 20) -> DataFrame:
    """Tracks ranked per group by their best station score, with their number of scored stations."""
    best = scored(station_state).groupBy("group_id", "track_id").agg(
        F.max(SCORE).alias("best_score"), F.count(F.lit(1)).alias("stations"))
    ranked = top_k(best, ["group_id"], [F.col("best_score").desc(), F.col("track_id").asc()], k)
    return ranked.select("group_id", "rank", "track_id", "best_score", "stations")


def score_bin(score: Column, bins: int = 10) -> Column:
    """Equal-width bin of a score in [0, 1]; 1 goes to the last bin; NULL or negative is -1."""
    return (
        F.when(score.isNull() | (score < 0), F.lit(-1))
        .otherwise(F.least(F.floor(score * F.lit(bins)).cast("int"), F.lit(bins - 1)))
    )


def score_histogram(station_state: DataFrame, bins: int = 10) -> DataFrame:
    return station_state.groupBy("group_id", score_bin(F.col(SCORE), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("station_rows"))


def score_movers(old_state: DataFrame, new_state: DataFrame, k: int = 10,
                 keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Per station, the tracks whose score rose most between two snapshots."""
    old = scored(old_state).select(*keys, F.col(SCORE).alias("old_score"))
    new = scored(new_state).select(*keys, F.col(SCORE).alias("new_score"))
    moves = old.join(new, list(keys), "inner").withColumn("change", F.col("new_score") - F.col("old_score"))
    ranked = top_k(moves, ["group_id", "station_id"], [F.col("change").desc(), F.col("track_id").asc()], k)
    return ranked.select("group_id", "station_id", "rank", "track_id", "old_score", "new_score", "change")
