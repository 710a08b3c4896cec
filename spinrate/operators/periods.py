"""Weekly and monthly fact rows built from the daily ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.operators.facts import FACT_COLUMNS, daily_facts
from spinrate.schema import FACT_MEASURES, LISTENER_KEY


def _first_day(grain: str, day: Column) -> Column:
    return F.trunc(day, "week" if grain == "W" else "month")


def _built(grain: str, start: Column, oldest: date, as_of: date) -> Column:
    """True for first days of periods that are over before ``as_of`` and begin no earlier than the daily rows."""
    last = F.date_add(start, 6) if grain == "W" else F.last_day(start)
    return (start == _first_day(grain, start)) & (start >= F.lit(oldest)) & (last < F.lit(as_of))


def build_period_counts(facts: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """(new weekly and monthly rows, the whole fact table with them in place of the old ones).

    Weeks run from Monday to Sunday, dated by the Monday, and months are
    dated by their first day. Only periods whose days are all over and still
    in the table are built, so that purged days never shrink a total. The
    counts add up all daily rows; repeated ones each count and NULL adds nothing.
    """
    oldest = daily_facts(facts).agg(F.min("startdate")).first()[0]
    if oldest is None:
        return facts.limit(0), facts
    # Daily rows before the first whole period of either grain, and those after the last, aren't read.
    days = daily_facts(facts).filter(F.col("startdate") < F.lit(as_of))
    by_day = days.groupBy(*LISTENER_KEY, "startdate").agg(*[F.sum(m).alias(m) for m in FACT_MEASURES])
    starts = F.array(*[F.struct(F.lit(g).alias("date_type"), _first_day(g, F.col("startdate")).alias("__start")) for g in "WM"])
    placed = by_day.select(*LISTENER_KEY, *FACT_MEASURES, F.inline(starts))

    def built(start: Column) -> Column:
        return F.when(F.col("date_type") == "W", _built("W", start, oldest, as_of)).when(F.col("date_type") == "M", _built("M", start, oldest, as_of)).otherwise(False)

    sums = [F.coalesce(F.sum(m), F.lit(0).cast("long")).alias(m) for m in FACT_MEASURES]
    new = placed.filter(built(F.col("__start"))).groupBy(*LISTENER_KEY, "date_type", F.col("__start").alias("startdate")).agg(*sums).select(*FACT_COLUMNS)
    return new, facts.filter(~built(F.col("startdate"))).unionByName(new)
