"""Combining tracks that the catalogue lists under several ids.

Ids linked by pairs, through chains of any length, are one song, known by the
smallest of them. Pairs hold in all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinrate.plans.nightly import FACTS, LISTENERS, STATIONS, TRACK_LISTENERS, TRACKS, track_context
from spinrate.schema import (
    LISTENER_KEY,
    METRIC_AUDIENCE,
    PERIODS,
    SCORE,
    STATE_DATE,
    STATION_KEY,
    TRACK_KEY,
    TRACK_LISTENER_KEY,
    counter,
)
from spinrate.sources.table_set import Change, TableSet


def songs_of(pairs: DataFrame, change: Change) -> DataFrame:
    """(track_id, song) of every id in a pair with another, the songs themselves included.

    ``pairs`` has two columns of ids; order, repeats, pairs of equal ids and
    nulls don't matter. In each round every id moves to the smallest id that
    its neighbours know, first the larger ones and then the id itself (the
    alternating star method of Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The rounds grow with the logarithm of the
    longest chain, the links never do.
    """
    a, b = pairs.columns
    links = pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("track_id"), F.least(a, b).alias("song"))
    links, rounds, before = change.keep("track_links_0", links.distinct()), 0, None
    content = [F.count("*"), F.bit_xor(F.xxhash64("track_id", "song"))]
    while (now := links.agg(*content).first()) != before:
        before, rounds = now, rounds + 1
        known = links.groupBy("track_id").agg(F.min("song").alias("smallest"))
        links = links.join(known.withColumnRenamed("track_id", "song"), "song", "left").select("track_id", F.coalesce("smallest", "song").alias("song")).distinct()
        known = links.groupBy("track_id").agg(F.min("song").alias("smallest"))
        others = links.join(known, "track_id").where("song != smallest").select("song", "smallest")
        links = change.keep(f"track_links_{rounds}", known.union(others).toDF("track_id", "song").distinct())
    return links.union(links.select("song", "song").distinct())


def with_songs(table: DataFrame, songs: DataFrame) -> DataFrame:
    """The same rows under the ids of their songs."""
    named = table.join(songs, "track_id", "left").withColumn("track_id", F.coalesce("song", "track_id"))
    return named.select(*table.columns)


def merged_rows(table: DataFrame, songs: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per ``key`` with the song's id, and ``__merged``, whether it was made from several.

    Such a row has the sums of all counters (null if all are null), the oldest
    state date and no score. Only rows of ids in ``songs`` are shuffled.
    """
    named = table.join(songs, "track_id", "left")
    several = F.count("*") > 1
    value = {STATE_DATE: F.min(STATE_DATE), SCORE: F.when(~several, F.first(SCORE))}
    values = [value.get(c, F.sum(c)).alias(c) for c in table.columns if c not in key]
    merged = named.where("song is not null").drop("track_id").withColumnRenamed("song", "track_id").groupBy(*key).agg(*values, several.alias("__merged"))
    return named.where("song is null").select(*table.columns, F.lit(False).alias("__merged")).unionByName(merged)


def _recounted(rows: DataFrame, counts: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``rows`` of :func:`merged_rows`; those made from several get their numbers of listeners from ``counts``, or 0."""
    audiences = [c for c in counts.columns if c not in key]
    found = rows.where("__merged").drop(*audiences).join(counts, list(key), "left").fillna(0, audiences)
    return rows.where("not __merged").unionByName(found).drop("__merged")


def merge_duplicate_tracks(tables: TableSet, pairs: DataFrame) -> None:
    """Give every table the songs' ids, and make one row of the state and context rows that then share a key.

    A listener of several merged tracks counts once for the song. Facts and
    events keep their rows: two facts of one bucket are added up by every
    rollover, and ``compact_listen_counts`` makes them one.
    """
    change = tables.change()
    songs = change.keep("songs", songs_of(pairs, change))
    for name in (FACTS, "listen_log"):
        change.keep(name, with_songs(tables.read(name), songs))
    listeners = change.keep(LISTENERS, merged_rows(tables.read(LISTENERS), songs, LISTENER_KEY).drop("__merged"))
    context = change.keep(TRACK_LISTENERS, merged_rows(tables.read(TRACK_LISTENERS), songs, TRACK_LISTENER_KEY).drop("__merged"))

    ids = songs.select(F.col("song").alias("track_id")).distinct()
    active = [F.count_if(F.col(counter(p, metric)) > 0).alias(counter(p, audience)) for p in PERIODS for metric, audience in METRIC_AUDIENCE.items()]
    counts = listeners.join(ids, "track_id", "left_semi").groupBy(*STATION_KEY).agg(*active)
    change.keep(STATIONS, _recounted(merged_rows(tables.read(STATIONS), songs, STATION_KEY), counts, STATION_KEY))
    counts = track_context(context.join(ids, "track_id", "left_semi"))
    change.keep(TRACKS, _recounted(merged_rows(tables.read(TRACKS), songs, TRACK_KEY), counts, TRACK_KEY))
    change.publish(FACTS, "listen_log", LISTENERS, TRACK_LISTENERS, STATIONS, TRACKS)
