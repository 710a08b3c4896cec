"""Tracks liked by the same listeners, and recommendations drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinrate.functions.wilson import wilson_lower_bound
from spinrate.operators.facts import daily_facts
from spinrate.operators.ranking import top_k
from spinrate.operators.sizing import tasks_for
from spinrate.schema import TRACK_LISTENER_KEY

# A listener's liked tracks are paired in blocks of about so many, each pair of blocks in a task of its own.
BLOCK = 1000


def liked_tracks(facts: DataFrame) -> DataFrame:
    """(group_id, track_id, user_id) of listeners whose likes of a track add up above 0 over all stations and days."""
    # Rows without likes change no sum, and most rows have none.
    likes = daily_facts(facts).filter(F.col("likes_count") != 0).groupBy(*TRACK_LISTENER_KEY).agg(F.sum("likes_count").alias("__likes"))
    return likes.filter(F.col("__likes") > 0).select(*TRACK_LISTENER_KEY)


def shared_listeners(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """(group_id, track_id, other_id, shared, only_one) for track_id < other_id with any listener who likes both.

    ``shared`` listeners like both tracks and ``only_one`` like one of the two.

    The tracks of a listener who likes very many are dealt to blocks, and two
    tracks meet where their blocks do, so that every pair is counted once.
    Few likes make very many pairs. The pairs are therefore counted first, and
    the number of tasks follows from them, not from the size of the likes.
    """
    listener = ["group_id", "user_id"]
    lists = likes.groupBy(*listener).agg(F.count(F.lit(1)).alias("__n"))
    tasks = tasks_for(lists.agg(F.sum(F.expr("__n * (__n - 1) div 2"))).first()[0])
    long_lists = lists.filter(F.col("__n") > block).select(*listener, F.ceil(F.col("__n") / block).alias("__blocks"))
    likers = likes.groupBy("group_id", "track_id").agg(F.count(F.lit(1)).alias("__likers"))
    placed = likes.join(likers, ["group_id", "track_id"]).join(long_lists, listener, "left").fillna(1, ["__blocks"])
    placed = placed.withColumn("__block", F.pmod(F.xxhash64("track_id"), F.col("__blocks")))
    low = placed.select(*listener, "track_id", "__likers", F.col("__block").alias("__low"),
                        F.explode(F.sequence("__block", F.col("__blocks") - 1)).alias("__high"))
    high = placed.select(*listener, F.col("track_id").alias("other_id"), F.col("__likers").alias("__others"), F.col("__block").alias("__high"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "__block")).alias("__low"))
    meeting = [*listener, "__low", "__high"]
    pairs = low.repartition(tasks, *meeting).join(high.repartition(tasks, *meeting), meeting)
    pairs = pairs.filter((F.col("__low") != F.col("__high")) | (F.col("track_id") < F.col("other_id")))
    ordered = pairs.select("group_id", F.least("track_id", "other_id").alias("track_id"),
                           F.greatest("track_id", "other_id").alias("other_id"),
                           (F.col("__likers") + F.col("__others")).alias("__likes"))
    pair = ["group_id", "track_id", "other_id"]
    counted = ordered.repartition(tasks, *pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("shared"), F.max("__likes").alias("__likes"))
    return counted.select(*pair, "shared", (F.col("__likes") - 2 * F.col("shared")).alias("only_one"))


def similar_tracks(likes: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """Per track, the ``k`` tracks most liked by the same listeners.

    Listeners who like both count for a pair and those who like only one of
    the two against it; ``similarity`` is the Wilson lower bound, so a pair
    that few listeners speak for ranks low. ``likes`` is read several times.
    """
    pairs = shared_listeners(likes, block).withColumn("similarity", wilson_lower_bound(F.col("shared"), F.col("only_one")))
    both_ways = F.array(F.struct("track_id", F.col("other_id").alias("similar_track_id")),
                        F.struct(F.col("other_id").alias("track_id"), F.col("track_id").alias("similar_track_id")))
    found = pairs.select("group_id", F.inline(both_ways), F.col("shared").alias("shared_listeners"), "similarity")
    ranked = top_k(found, ["group_id", "track_id"], [F.col("similarity").desc(), F.col("similar_track_id").asc()], k)
    return ranked.select("group_id", "track_id", "rank", "similar_track_id", "shared_listeners", "similarity")


def candidate_tracks(likes: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """(group_id, track_id, user_id, score, liked_tracks) of the tracks similar to those each listener likes.

    A track's score is the sum of its similarities to the listener's liked
    tracks that list it, rounded so that the order of adding doesn't matter.
    Each like brings about ``k`` tracks, and the number of tasks follows from that.
    """
    listed = similar.select("group_id", "track_id", F.col("similar_track_id").alias("__similar"), "similarity")
    found = likes.join(listed, ["group_id", "track_id"]).select("group_id", "user_id", F.col("__similar").alias("track_id"), "similarity")
    return found.repartition(tasks_for(k * likes.count()), *TRACK_LISTENER_KEY).groupBy(*TRACK_LISTENER_KEY).agg(
        F.round(F.sum("similarity"), 9).alias("score"), F.count(F.lit(1)).alias("liked_tracks"))


def recommend_unheard_tracks(likes: DataFrame, similar: DataFrame, facts: DataFrame, k: int = 10) -> DataFrame:
    """Per listener, the ``k`` tracks most similar to those they like and that they have never heard."""
    heard = daily_facts(facts).select(*TRACK_LISTENER_KEY)
    unheard = candidate_tracks(likes, similar, k).join(heard, list(TRACK_LISTENER_KEY), "left_anti")
    ranked = top_k(unheard, ["group_id", "user_id"], [F.col("score").desc(), F.col("track_id").asc()], k)
    return ranked.select("group_id", "user_id", "rank", "track_id", "score", "liked_tracks")
