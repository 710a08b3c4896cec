"""Column expressions: UTC days and hours, action normalisation, exact weighted sums."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from spinrate.functions.actions import is_counted_action, normalized_action
from spinrate.functions.dates import utc_date, utc_hour_start
from spinrate.functions.evidence import _in_whole_numbers, weighted_sum


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = datetime(2026, 11, 30, 2, 30, tzinfo=timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        (row,) = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")).collect()
        assert row.d == date(2026, 11, 30)
        assert row.h == int(datetime(2026, 11, 30, 2, tzinfo=timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_action_normalisation(spark):
    # messy action strings made up for the test
    values = [" Play", "SKIP\t", "like ", "\nDislike", "share", "seek", "pause", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "action string")
    got = [(r.n, r.c) for r in df.select(normalized_action("action").alias("n"),
                                         is_counted_action("action").alias("c")).collect()]
    assert got == [("play", True), ("skip", True), ("like", True), ("dislike", True), ("share", True),
                   ("seek", False), ("pause", False), (None, False), ("", False)]


def test_weighted_sums_are_exact(spark):
    (large,) = spark.range(1).select(weighted_sum([F.lit(2**62)], [4], 0.001).alias("x")).first()
    assert large == float(2**64)
    df = spark.createDataFrame([(3, 7)], "a long, b long")
    (fast, slow) = df.select(
        weighted_sum([F.col("a"), F.col("b")], [0.1, 0.2], 0.001).alias("fast"),
        weighted_sum([F.col("a"), F.col("b")], [Decimal("0.1234567"), Decimal("0.2")], 0.001).alias("slow"),
    ).first()
    assert fast == float(Decimal("0.3") + Decimal("1.4") + Decimal("0.001"))
    assert slow == float(Decimal("0.3703701") + Decimal("1.4") + Decimal("0.001"))
    (none,) = df.select(weighted_sum([F.col("a"), F.lit(None).cast("long")], [1, 1]).alias("x")).first()
    assert none is None


def test_usual_counters_are_summed_without_decimals(spark):
    weights, constant = [Decimal("0.1"), Decimal("0.8"), Decimal(1)], Decimal("0.001")
    terms = [F.col(c) for c in "abc"]
    most = (2**53 - 1) // 1900
    rows = [(0, 0, 0), (3, 7, 1), (-5, 2, 0), (most, most, most), (-most, 1, most), (most + 1, 1, 1), (1, -most - 1, 1), (2**62, 2**61, 3)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    small, total = _in_whole_numbers(terms, weights, constant)
    got = df.select(*terms, small.alias("small"), F.when(small, total).alias("fast"), weighted_sum(terms, weights, constant).alias("sum")).collect()
    for row in got:
        exact = float(sum((n * w for n, w in zip(row[:3], weights)), constant))
        assert row.small == all(abs(n) <= most for n in row[:3])
        assert row.sum == exact and row.fast == (exact if row.small else None)
    assert _in_whole_numbers(terms, [Decimal(repr(1 / 3))] * 3, constant) is None
