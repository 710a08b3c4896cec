"""Maintenance and reports over the daily fact table ``listen_counts``.

Fact tables are the largest input. Operators here filter by grain and date
with literals (partition pruning on a partitioned store), aggregate with
map-side partial aggregates, and never gather a bucket, listener or group in
one task: per-listener figures are computed first, then rolled up.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinrate.functions.dates import age_days_at_most, days_before
from spinrate.operators.copies import repeated
from spinrate.operators.counters import recent_buckets, trailing_sums
from spinrate.operators.sizing import tasks_for
from spinrate.schema import (
    BUCKET_KEY,
    DAILY_GRAIN,
    FACT_MEASURES,
    GRAINS,
    LISTEN_COUNTS_SCHEMA,
    LISTENER_KEY,
    LOOKBACK_DAYS,
    METRICS,
    METRIC_AUDIENCE,
    METRIC_SOURCE,
    STATION_KEY,
    counter,
)

FACT_COLUMNS = [f.name for f in LISTEN_COUNTS_SCHEMA.fields]


def daily_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("date_type") == F.lit(DAILY_GRAIN))


def month_facts(facts: DataFrame, as_of: date) -> DataFrame:
    """Daily facts aged at most 29 days, later dates included."""
    return daily_facts(facts).filter(age_days_at_most("startdate", as_of, 29))


def compact_listen_counts(facts: DataFrame) -> DataFrame:
    """One row per bucket, each count summed over the bucket's rows."""
    return facts.groupBy(*BUCKET_KEY).agg(*[F.sum(m).alias(m) for m in FACT_MEASURES]).select(*FACT_COLUMNS)


def purge_expired_facts(facts: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Facts without the daily rows no rollover at ``as_of`` or later can read."""
    expired = (F.col("date_type") == F.lit(DAILY_GRAIN)) & (
        F.col("startdate") <= F.lit(days_before(as_of, lookback_days))
    )
    return facts.filter(~expired)


def merge_listen_counts(facts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: buckets present in ``new_rows`` keep only the new row.

    New rows must hold one row per bucket. Old rows dated outside the new
    rows' date range pass without a join; only the overlapping range takes
    the anti-join, which on a date-partitioned store reads only those days.
    """
    span = new_rows.agg(F.min("startdate").alias("lo"), F.max("startdate").alias("hi")).first()
    if span is None or span["lo"] is None:
        return facts
    inside = F.col("startdate").between(F.lit(span["lo"]), F.lit(span["hi"]))
    untouched = facts.filter(~inside)
    overlapping = facts.filter(inside).join(new_rows.select(*BUCKET_KEY), list(BUCKET_KEY), "left_anti")
    return untouched.unionByName(overlapping).unionByName(new_rows.select(*FACT_COLUMNS))


def merge_by_day(facts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows that :func:`merge_listen_counts` gives, with those of a grain and date together in few tasks.

    Old and new rows are dealt by grain, date and listener, so one shuffle
    serves both the merge and a store in folders by date. A large day gets as
    many tasks as its rows need.
    """
    both = facts.select(*FACT_COLUMNS, F.lit(False).alias("__new")).unionByName(new_rows.select(*FACT_COLUMNS, F.lit(True).alias("__new")))
    largest = both.groupBy("date_type", "startdate").count().agg(F.max("count")).first()[0]
    part = F.pmod(F.xxhash64(*LISTENER_KEY), F.lit(tasks_for(largest))).alias("__part")
    dealt = both.select("*", part).repartition("date_type", "startdate", "__part")
    replaced = F.max("__new").over(Window.partitionBy("date_type", "startdate", "__part", *LISTENER_KEY))
    # A key with a NULL equals no other.
    unequal = reduce(or_, [F.col(k).isNull() for k in BUCKET_KEY])
    return dealt.withColumn("__replaced", replaced).filter(F.col("__new") | ~F.col("__replaced") | unequal).select(*FACT_COLUMNS)


def validate_listen_counts(facts: DataFrame, as_of: date, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Split facts into (clean, quarantined) row occurrences with a ``reason``.

    Rules, first broken wins: ``bad_grain``, ``future_date``,
    ``null_measure``, ``negative_measure``, ``conflicting_key`` (the bucket
    holds two or more different count tuples) and ``repeated_row`` (all but
    one copy of a row).

    One aggregation per bucket tells whether all its rows are equal. If so,
    one row and a count stand for them; only rows of the other buckets are
    looked up again. Both results read the aggregated buckets, which ``keep``
    may write and read back, so that they are worked out once. Nearly every
    row is a bucket of its own, so rows are brought together before they are
    aggregated, in as many tasks as their number needs.
    """
    constant = F.lit(True)
    for m in FACT_MEASURES:
        constant = constant & F.coalesce((F.min(m) == F.max(m)) & (F.count(m) == F.count(F.lit(1))), F.count(m) == 0)
    buckets = facts.repartition(tasks_for(facts.count()), *BUCKET_KEY).groupBy(*BUCKET_KEY).agg(
        F.count(F.lit(1)).alias("__n"), constant.alias("__constant"), *[F.min(m).alias(m) for m in FACT_MEASURES])
    buckets = keep(buckets)

    any_null = F.lit(False)
    any_negative = F.lit(False)
    for m in FACT_MEASURES:
        any_null = any_null | F.col(m).isNull()
        any_negative = any_negative | F.coalesce(F.col(m) < 0, F.lit(False))
    rule = (
        F.when(~F.coalesce(F.col("date_type").isin(*GRAINS), F.lit(False)), F.lit("bad_grain"))
        .when(F.col("startdate") > F.lit(as_of), F.lit("future_date"))
        .when(any_null, F.lit("null_measure"))
        .when(any_negative, F.lit("negative_measure"))
    )
    equal = buckets.filter("__constant").withColumn("reason", rule)
    clean = equal.filter(F.col("reason").isNull()).select(*FACT_COLUMNS)
    surplus = F.when(F.col("reason").isNull(), F.col("__n") - 1).otherwise(F.col("__n"))
    several = repeated(
        equal.select(*FACT_COLUMNS, F.coalesce("reason", F.lit("repeated_row")).alias("reason"), surplus.alias("__surplus")),
        F.col("__surplus")).drop("__surplus")
    conflicts = buckets.filter("NOT __constant").select(*[F.col(k).alias(f"__{k}") for k in BUCKET_KEY])
    same_bucket = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in BUCKET_KEY]
    conflicting = facts.join(conflicts, same_bucket, "left_semi").select(
        *FACT_COLUMNS, F.coalesce(rule, F.lit("conflicting_key")).alias("reason"))
    return clean, several.unionByName(conflicting)


def daily_active_listeners(facts: DataFrame) -> DataFrame:
    """Per group and day: plays, and listeners whose plays that day add up above 0."""
    per_user = daily_facts(facts).groupBy("group_id", "startdate", "user_id").agg(
        F.sum("streams_count").alias("__plays"))
    return per_user.groupBy("group_id", "startdate").agg(
        F.sum("__plays").alias("plays"),
        F.count_if(F.col("__plays") > 0).alias("active_listeners"),
    )


def station_daily_totals(facts: DataFrame) -> DataFrame:
    """Per station and day: the five sums and listeners with plays above 0."""
    names = dict(zip(METRICS, FACT_MEASURES))
    per_user = daily_facts(facts).groupBy("group_id", "station_id", "startdate", "user_id").agg(
        *[F.sum(col).alias(f"__{m}") for m, col in names.items()])
    return per_user.groupBy("group_id", "station_id", "startdate").agg(
        *[F.sum(f"__{m}").alias(m) for m in METRICS],
        F.count_if(F.col("__plays") > 0).alias("listeners"),
    )


def weekly_grain_check(facts: DataFrame, week_days: int = 7) -> DataFrame:
    """Weekly rows that disagree with the daily rows of the same listener and week.

    Time is cut into stretches of ``week_days``. A week touches two of them at
    most, so an equi-join on listener and stretch, with the dates compared
    after it, replaces a range join and copies no daily row.
    """
    weeks = facts.filter(F.col("date_type") == F.lit("W")).select(*FACT_COLUMNS).distinct()
    stretch = lambda day: F.floor(F.unix_date(day) / week_days)
    last = F.date_add("week_start", week_days - 1)
    wanted = weeks.select(*LISTENER_KEY, F.col("startdate").alias("week_start")).distinct().withColumn(
        "__stretch", F.explode(F.array_distinct(F.array(stretch("week_start"), stretch(last)))))
    days = daily_facts(facts).withColumn("__stretch", stretch("startdate"))
    sums = (
        days.join(wanted, [*LISTENER_KEY, "__stretch"]).filter(F.col("startdate").between(F.col("week_start"), last))
        .groupBy(*LISTENER_KEY, "week_start").agg(*[F.sum(m).alias(f"__d_{m}") for m in FACT_MEASURES])
    )
    joined = weeks.withColumnRenamed("startdate", "week_start").join(
        sums, list(LISTENER_KEY) + ["week_start"], "left")
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("weekly_value"),
                 F.coalesce(F.col(f"__d_{m}"), F.lit(0).cast("long")).alias("daily_sum"))
        for m in FACT_MEASURES
    ])
    out = joined.select(*LISTENER_KEY, "week_start", F.inline(pairs))
    return out.filter(F.col("weekly_value").isNull() | (F.col("weekly_value") != F.col("daily_sum")))


def rebuild_track_totals(facts: DataFrame, as_of: date) -> DataFrame:
    """Per group and track: listeners whose month plays (skips) across stations add up above 0."""
    per_user = month_facts(facts, as_of).groupBy("group_id", "track_id", "user_id").agg(
        F.sum("streams_count").alias("__plays"), F.sum("skips_count").alias("__skips"))
    return per_user.groupBy("group_id", "track_id").agg(
        F.count_if(F.col("__plays") > 0).alias(counter("month", "users")),
        F.count_if(F.col("__skips") > 0).alias(counter("month", "skipusers")),
    )


def rebuild_track_listener_totals(facts: DataFrame, as_of: date) -> DataFrame:
    """Per group, track and listener: month plays and skips across all stations."""
    return month_facts(facts, as_of).groupBy("group_id", "track_id", "user_id").agg(
        F.sum("streams_count").alias(counter("month", "plays")),
        F.sum("skips_count").alias(counter("month", "skips")),
    )


def station_counters_from_facts(facts: DataFrame, as_of: date) -> DataFrame:
    """Station-track week and month counters and active listeners straight from facts."""
    per_user = trailing_sums(recent_buckets(facts, as_of), as_of, LISTENER_KEY, METRIC_SOURCE)
    periods = ("week", "month")
    sums = [F.sum(counter(p, m)).alias(counter(p, m)) for p in periods for m in METRICS]
    active = [F.count_if(F.col(counter(p, m)) > 0).alias(counter(p, METRIC_AUDIENCE[m]))
              for p in periods for m in METRICS]
    return per_user.groupBy(*STATION_KEY).agg(*sums, *active)
