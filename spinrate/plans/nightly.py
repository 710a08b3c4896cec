"""Runs that change more than the two state tables, published in one step.

Each function works on a :class:`TableSet`, writes the tables it changes and
publishes them together at the end. A failed step therefore leaves every
table as it was. All of them can be repeated: on their own results they
change nothing more.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.functions.dates import age_days_at_most
from spinrate.operators.counters import listener_fact_sums
from spinrate.operators.events import build_listen_counts
from spinrate.operators.facts import daily_facts, merge_by_day
from spinrate.operators.keyed import require_unique_all, update_matched
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans.maintenance import (
    LISTENER_DAY,
    LISTENER_ROLLED,
    STATION_ACTIVE,
    STATION_SUMMED,
    rollover_listeners,
    rollover_stations,
    score_listeners,
    score_stations,
    station_rollup_values,
)
from spinrate.schema import (
    LISTENER_KEY,
    LOOKBACK_DAYS,
    SCORE,
    STATE_DATE,
    STATION_KEY,
    TRACK_KEY,
    TRACK_LISTENER_KEY,
    counter,
)
from spinrate.sources.parquet import FACT_PARTITIONS
from spinrate.sources.table_set import Change, TableSet

LISTENERS, STATIONS, FACTS = "listener_state", "station_track_state", "listen_counts"
TRACKS, TRACK_LISTENERS = "track_totals", "track_listener_totals"


def check_keys(tables: TableSet) -> None:
    """Fail if a state table holds a key twice."""
    require_unique_all([(tables.read(LISTENERS), LISTENER_KEY, LISTENERS), (tables.read(STATIONS), STATION_KEY, STATIONS)])


def days_of(facts: DataFrame) -> Column:
    """True for rows of a grain and date that ``facts`` has rows of."""
    days = defaultdict(list)
    for grain, day in facts.select(*FACT_PARTITIONS).distinct().collect():
        days[grain].append(day)
    return reduce(or_, [(F.col("date_type") == grain) & F.col("startdate").isin(of) for grain, of in days.items()], F.lit(False))


def _facts_with_events(tables: TableSet, change: Change) -> tuple[DataFrame, DataFrame]:
    """(new facts, all facts): those counted from the event feed replace the facts of their buckets.

    Only the days that have new facts are written.
    """
    new = change.keep("new_listen_counts", build_listen_counts(tables.read("listen_log")))
    return new, change.keep(FACTS, merge_by_day(tables.read(FACTS), new), days_of(new), gathered=True)


def merge_events_by_day(tables: TableSet) -> None:
    """Bring the fact table up to date with the event feed. Days without events in the feed stay as they are stored."""
    change = tables.change()
    _facts_with_events(tables, change)
    change.publish(FACTS)


# The whole night's work

def run_from_events(tables: TableSet, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
    """From the raw event feed to scored state tables, which also get the rows they lack."""
    check_keys(tables)
    change = tables.change()
    _, facts = _facts_with_events(tables, change)
    # Missing rows are added by the joins of the rollovers, which have their counters at hand.
    rolled = rollover_listeners(tables.read(LISTENERS), facts, as_of, seed=True)
    # Scoring leaves keys and counters alone, so stations can be rolled up from the scored table.
    listeners = change.keep(LISTENERS, score_listeners(rolled, tables.read(TRACK_LISTENERS), weights))
    stations = rollover_stations(tables.read(STATIONS), listeners, as_of, seed=True)
    change.keep(STATIONS, score_stations(stations, tables.read(TRACKS), weights))
    change.publish(FACTS, LISTENERS, STATIONS)


# Context from the run's own listeners

def track_listener_context(listeners: DataFrame) -> DataFrame:
    """Per group, track and user: month plays and skips over all stations."""
    return listeners.groupBy(*TRACK_LISTENER_KEY).agg(*[F.sum(c).alias(c) for c in (counter("month", "plays"), counter("month", "skips"))])


def track_context(track_listeners: DataFrame) -> DataFrame:
    """Per group and track: users with month plays, and with month skips. A user on several stations counts once."""
    return track_listeners.groupBy(*TRACK_KEY).agg(
        F.count_if(F.col(counter("month", "plays")) > 0).alias(counter("month", "users")),
        F.count_if(F.col(counter("month", "skips")) > 0).alias(counter("month", "skipusers")),
    )


def run_with_own_context(tables: TableSet, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
    """The daily run, with both context tables rebuilt from the freshly rolled listeners before anything is scored."""
    check_keys(tables)
    change = tables.change()
    rolled = rollover_listeners(tables.read(LISTENERS), tables.read(FACTS), as_of)
    track_listeners = change.keep(TRACK_LISTENERS, track_listener_context(rolled))
    tracks = change.keep(TRACKS, track_context(track_listeners))
    listeners = change.keep(LISTENERS, score_listeners(rolled, track_listeners, weights))
    stations = rollover_stations(tables.read(STATIONS), listeners, as_of)
    change.keep(STATIONS, score_stations(stations, tracks, weights))
    change.publish(TRACK_LISTENERS, TRACKS, LISTENERS, STATIONS)


# Repair of published tables

def restated_stations(stations: DataFrame, listeners: DataFrame, touched: DataFrame, tracks: DataFrame,
                      weights: EvidenceWeights = DEFAULT_WEIGHTS, dated_only: bool = True) -> DataFrame:
    """Station rows of the keys in ``touched`` get their week and month counters anew from their listeners, and a new score.

    Without any listener left these counters are 0. All other rows and
    columns stay. ``dated_only`` leaves out rows without a state date.
    """
    rolled = STATION_SUMMED + list(STATION_ACTIVE)
    keys = touched.select(*STATION_KEY).distinct()
    sums = station_rollup_values(listeners.join(keys, list(STATION_KEY), "left_semi"))
    # Flagged on both sides: a touched key may have no listener left.
    sums = keys.join(sums.withColumn("__listeners", F.lit(True)), list(STATION_KEY), "left")
    sums = sums.select(*STATION_KEY, *[F.when(F.col("__listeners"), F.col(c)).otherwise(0).alias(c) for c in rolled], F.lit(True).alias("__new"))
    where = F.col(STATE_DATE).isNotNull() if dated_only else None
    restated = update_matched(stations.withColumn("__new", F.lit(False)), sums, STATION_KEY, [*rolled, "__new"], where)
    changed = score_stations(restated.filter("__new"), tracks, weights)
    return restated.filter("NOT __new").unionByName(changed).drop("__new")


def repaired_listeners(listeners: DataFrame, facts: DataFrame, corrected: DataFrame, context: DataFrame, as_of: date,
                       weights: EvidenceWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Listener rows with corrected facts in the rollover window, rolled and scored anew even if they are of ``as_of`` already.

    ``__new`` tells these rows from all others, which stay as they are.
    """
    keys = corrected.filter(age_days_at_most("startdate", as_of, LOOKBACK_DAYS - 1)).select(*LISTENER_KEY).distinct()
    # Summed before the join, as sums take less room in a shuffle than the facts.
    sums = listener_fact_sums(facts, as_of).join(keys, list(LISTENER_KEY), "left_semi").withColumn("__new", F.lit(True))
    rolled = update_matched(listeners.withColumn("__new", F.lit(False)), sums, LISTENER_KEY, [*LISTENER_ROLLED, "__new"], F.col(STATE_DATE).isNotNull())
    new_day = F.col("__new") & (F.col(STATE_DATE) != F.lit(as_of))
    rolled = rolled.withColumns({c: F.when(new_day, F.lit(0).cast("long")).otherwise(F.col(c)) for c in LISTENER_DAY}
                                | {STATE_DATE: F.when(F.col("__new"), F.lit(as_of)).otherwise(F.col(STATE_DATE))})
    return rolled.filter("NOT __new").unionByName(score_listeners(rolled.filter("__new"), context, weights))


def repair_after_corrections(tables: TableSet, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
    """Bring state tables that were published for ``as_of`` in line with facts that the event feed corrects.

    Only rows that a corrected fact affects are computed and scored again.
    """
    change = tables.change()
    corrected, facts = _facts_with_events(tables, change)
    repaired = repaired_listeners(tables.read(LISTENERS), facts, corrected, tables.read(TRACK_LISTENERS), as_of, weights)
    repaired = change.keep("repaired_listeners", repaired)
    listeners = change.keep(LISTENERS, repaired.drop("__new"))
    change.keep(STATIONS, restated_stations(tables.read(STATIONS), listeners, repaired.filter("__new"), tables.read(TRACKS), weights))
    change.publish(FACTS, LISTENERS, STATIONS)


# Lifetime totals

def _with_likes(state: DataFrame, facts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """State rows whose lifetime totals have grown by the likes and dislikes in ``facts``."""
    added = facts.groupBy(*keys).agg(F.sum("likes_count").alias("__likes"), F.sum("dislikes_count").alias("__dislikes"))
    joined = state.join(added, list(keys), "left")
    grown = {f"total_{x}": F.col(f"total_{x}") + F.coalesce(f"__{x}", F.lit(0)) for x in ("likes", "dislikes")}
    return joined.withColumns(grown).select(*state.columns)


def update_lifetime_totals(tables: TableSet, day: date) -> None:
    """Add the likes and dislikes of a finished day to the lifetime totals of listeners and stations, once for each day.

    The day is noted in the same step that publishes the totals, so neither a
    stopped nor a repeated job can lose it or add it twice.
    """
    done = tables.notes("days_in_totals")
    if day.isoformat() in done:
        return
    change = tables.change()
    facts = daily_facts(tables.read(FACTS)).filter(F.col("startdate") == F.lit(day))
    change.keep(LISTENERS, _with_likes(tables.read(LISTENERS), facts, LISTENER_KEY))
    change.keep(STATIONS, _with_likes(tables.read(STATIONS), facts, STATION_KEY))
    change.publish(LISTENERS, STATIONS, days_in_totals=sorted([*done, day.isoformat()]))


# Erasing listeners

def erase_listeners(tables: TableSet, erased: DataFrame) -> None:
    """Delete the users in ``erased`` (group_id, user_id) from every table, and count their stations anew without them."""
    change = tables.change()
    erased = change.keep("erased_users", erased.select("group_id", "user_id").distinct())
    gone = tables.read(LISTENERS).join(erased, ["group_id", "user_id"], "left_semi").select(*STATION_KEY)
    kept = {}
    for name in (LISTENERS, FACTS, TRACK_LISTENERS, "listen_log"):
        table = tables.read(name)
        kept[name] = change.keep(name, table.join(erased, ["group_id", "user_id"], "left_anti").select(*table.columns))
    change.keep(STATIONS, restated_stations(tables.read(STATIONS), kept[LISTENERS], gone, tables.read(TRACKS), dated_only=False))
    change.publish(*kept, STATIONS)


def too_busy(facts: DataFrame, as_of: date, most_plays: int = 2880) -> DataFrame:
    """(group_id, user_id, startdate, plays) of days in the last 30 with more plays than a person can listen to.

    The default is one play every 30 seconds around the clock.
    """
    recent = daily_facts(facts).filter(F.col("startdate") > F.lit(as_of - timedelta(days=30)))
    return recent.groupBy("group_id", "user_id", "startdate").agg(F.sum("streams_count").alias("plays")).filter(F.col("plays") > most_plays)


def scores_without_bots(stations: DataFrame, listeners: DataFrame, bots: DataFrame, tracks: DataFrame) -> DataFrame:
    """For each station row with a bot among its listeners: how many there are, its score, and its score without them.

    One pass over the listeners counts them all and sums up those who are no
    bots. A station without any of these gets counters of 0.
    """
    marked = listeners.join(bots.select("group_id", "user_id").distinct().withColumn("__bot", F.lit(True)), ["group_id", "user_id"], "left")
    people = marked.withColumns({c: F.when(F.col("__bot").isNull(), F.col(c)) for c in STATION_SUMMED})
    counted = station_rollup_values(people, F.count(F.lit(1)).alias("listeners"), F.count_if("__bot").alias("bots")).filter("bots > 0")
    rolled = STATION_SUMMED + list(STATION_ACTIVE)
    counted = counted.withColumns({c: F.when(F.col("bots") < F.col("listeners"), F.col(c)).otherwise(0) for c in rolled})
    touched = stations.drop(*rolled).join(counted, list(STATION_KEY)).withColumn("score", F.col(SCORE))
    clean = score_stations(touched, tracks)
    return clean.select(*STATION_KEY, "listeners", "bots", "score", F.col(SCORE).alias("clean_score"))
