"""Streaming jobs on small feeds built here, cut into files in arrival order.

The events are made up for the tests: a few listeners on one station, with
repeated deliveries, late copies, clock skew and messy action strings.
"""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import events, fact_row, facts
from spinrate.operators.events import build_listen_counts, dedup_listen_log
from spinrate.operators.counters import listener_fact_sums
from spinrate.streaming import dedup, feeds

AS_OF = date(2026, 11, 30)
T0 = datetime(2026, 11, 28, 23, 30, tzinfo=timezone.utc)


def ev(event_id, minutes, received_minutes, action="play", user=1, station=1, track=1):
    return {"event_id": event_id, "event_ts": T0 + timedelta(minutes=minutes),
            "received_ts": T0 + timedelta(minutes=received_minutes), "group_id": 1, "station_id": station,
            "track_id": track, "user_id": user, "action": action, "position_ms": 1, "client": "app\tv1 é"}


FEED = [
    ev(1, 0, 1),
    ev(1, 0, 5),                        # redelivery
    ev(2, 10, 11, " Play"),
    ev(3, 20, 21, "SKIP", user=2),
    ev(4, 40, 41, "Like ", user=2),     # next day, UTC
    ev(5, 45, 40, "share"),             # clock skew: arrives before it happened
    ev(6, 50, 51, "seek"),
    ev(7, 55, 56, None),
    ev(8, 60, 61, "play", user=None),   # anonymous
    ev(9, 70, 60 * 24 * 4),             # too late for its day
    ev(10, 80, 81, "dislike", user=3),
    ev(10, 80, 60 * 24 * 4),            # late copy of an event already counted
    ev(11, 90, 60 * 24 * 2, "play", user=3),  # late but within two days after its day
]


def write_feed(spark, rows, folder, files):
    df = events(spark, rows).orderBy("received_ts")
    ordered = sorted(rows, key=lambda r: r["received_ts"])
    size = -(-len(ordered) // files)
    for i in range(0, len(ordered), size):
        events(spark, ordered[i:i + size]).coalesce(1).write.mode("append").parquet(folder)
    return df


def on_time(rows, deadline):
    return [r for r in rows if r["received_ts"] <= deadline(r)]


def day_deadline(r):
    day = r["event_ts"].replace(hour=0, minute=0, second=0, microsecond=0)
    return day + timedelta(days=3)


@pytest.mark.parametrize("files", [1, 4, 13])
def test_stream_listen_counts_ignores_batching(spark, scratch, files):
    write_feed(spark, FEED, f"{scratch}/feed", files)
    got = feeds.stream_listen_counts(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"),
                                     files_per_batch=1)
    expected = build_listen_counts(events(spark, on_time(FEED, day_deadline)))
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("files", [1, 5])
def test_stream_dedup_emits_first_copies(spark, scratch, files):
    write_feed(spark, FEED, f"{scratch}/feed", files)
    got = dedup.stream_dedup_listen_log(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"),
                                        files_per_batch=1)
    assert sorted(got.collect()) == sorted(dedup_listen_log(events(spark, FEED)).collect())


def test_stream_restart_neither_loses_nor_double_counts(spark, scratch):
    ordered = sorted(FEED, key=lambda r: r["received_ts"])
    paths = feeds.StreamPaths.under(f"{scratch}/out")
    folder = f"{scratch}/feed"
    write_feed(spark, ordered[:6], folder, 2)
    feeds.stream_listen_counts(spark, folder, paths, files_per_batch=1)
    write_feed(spark, ordered[6:], folder, 3)
    got = feeds.stream_listen_counts(spark, folder, paths, files_per_batch=1)
    expected = build_listen_counts(events(spark, on_time(FEED, day_deadline)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_hourly_plays_count_anonymous_plays_once(spark, scratch):
    write_feed(spark, FEED, f"{scratch}/feed", 3)
    got = feeds.stream_hourly_station_plays(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"),
                                            files_per_batch=1)
    counts = {r.window_start.replace(tzinfo=None): r.plays for r in got.collect()}
    # hour 23:00 on the 28th: events 1 and 2; hour 00:00: event 8 (anonymous); event 9 too late; 11 late
    assert counts == {datetime(2026, 11, 28, 23, 0): 2, datetime(2026, 11, 29, 0, 0): 1}


def test_live_day_counters_for_the_run_date(spark, scratch):
    write_feed(spark, FEED, f"{scratch}/feed", 2)
    got = feeds.live_day_counters(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"),
                                  date(2026, 11, 29), files_per_batch=1)
    by_user = {r.user_id: (r.current_day_plays, r.current_day_likes, r.current_day_dislikes, r.current_day_shares)
               for r in got.collect()}
    assert by_user == {2: (0, 1, 0, 0), 1: (0, 0, 0, 1), 3: (1, 0, 1, 0)}


def test_trailing_counts_over_arriving_fact_rows(spark, scratch):
    rows = [fact_row(u, AS_OF, age, plays) for u, age, plays in
            [(1, 0, 1), (1, 0, 1), (1, 6, 2), (1, 7, 4), (2, 29, 5), (2, 39, 6), (2, 40, 7), (3, -2, 8)]]
    rows.append(fact_row(1, AS_OF, 3, 100, grain="W"))
    folder = f"{scratch}/facts"
    # the oldest rows arrive last
    for chunk in (rows[4:], rows[:4]):
        facts(spark, chunk).coalesce(1).write.mode("append").parquet(folder)
    got = feeds.stream_listener_trailing_counts(spark, folder, feeds.StreamPaths.under(f"{scratch}/out"), AS_OF,
                                                files_per_batch=1)
    expected = listener_fact_sums(facts(spark, rows), AS_OF)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    plays = {r.user_id: (r.current_week_plays, r.current_month_plays) for r in got.collect()}
    assert plays == {1: (4, 8), 2: (0, 5), 3: (8, 8)}


def test_live_maintenance_equals_a_run_over_all_facts(spark, scratch):
    from pyspark.sql import functions as F

    from spinrate.plans.maintenance import StateTables, daily_maintenance
    from spinrate.streaming.maintenance import stream_daily_maintenance
    from test_golden import AS_OF as GOLDEN_DAY, golden_tables

    tables = golden_tables(spark)
    late = F.col("startdate") >= F.lit(GOLDEN_DAY - timedelta(days=1))
    base = StateTables(tables.listener_state, tables.station_track_state, tables.listen_counts.filter(~late),
                       tables.track_totals, tables.track_listener_totals)
    folder = f"{scratch}/facts"
    # two arrivals: yesterday's rows, then today's and later ones
    for day in (F.col("startdate") == F.lit(GOLDEN_DAY - timedelta(days=1)),
                F.col("startdate") >= F.lit(GOLDEN_DAY)):
        tables.listen_counts.filter(day).coalesce(1).write.mode("append").parquet(folder)
    live = stream_daily_maintenance(spark, base, folder, GOLDEN_DAY, f"{scratch}/live", files_per_batch=1)
    listeners, stations = daily_maintenance(tables, GOLDEN_DAY)
    assert sorted(live.listeners.collect()) == sorted(listeners.collect())
    assert sorted(live.stations.collect()) == sorted(stations.collect())


def test_state_partitions_leave_the_session_alone(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    write_feed(spark, FEED, f"{scratch}/feed", 2)
    got = feeds.stream_listen_counts(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"),
                                     files_per_batch=1, state_partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    expected = build_listen_counts(events(spark, on_time(FEED, day_deadline)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_an_event_ten_days_ahead_counts_once_and_closed_days_are_appended_once(spark, scratch):
    day = 60 * 24
    rows = [ev(1, 0, 1), ev(20, 10 * day, 2), ev(2, 5, 6), ev(20, 10 * day, 7 * day), ev(3, 8 * day, 8 * day + 1)]
    write_feed(spark, rows, f"{scratch}/feed", 5)
    paths = feeds.StreamPaths.under(f"{scratch}/out")
    got = feeds.stream_listen_counts(spark, f"{scratch}/feed", paths, files_per_batch=1)
    assert sorted((r.startdate.isoformat(), r.streams_count) for r in got.collect()) == [
        ("2026-11-28", 2), ("2026-12-06", 1), ("2026-12-08", 1)]
    closed = spark.read.parquet(f"{paths.sink}/closed")
    assert [(r.startdate.isoformat(), r.streams_count) for r in closed.collect()] == [("2026-11-28", 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_dedup_appends_each_event_once_in_any_time_zone(spark, scratch, zone):
    rows = [ev(1, 0, 1), ev(2, 5, 6), ev(1, 0, 68 * 60)]
    write_feed(spark, rows, f"{scratch}/feed", 3)
    paths = feeds.StreamPaths.under(f"{scratch}/out")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        dedup.stream_dedup_listen_log(spark, f"{scratch}/feed", paths, files_per_batch=1)
        raw = spark.read.parquet(paths.sink).select("event_id", F.unix_micros("received_ts").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r.event_id, r.t) for r in raw) == [
        (i, int((T0 + timedelta(minutes=m)).timestamp() * 1_000_000)) for i, m in ((1, 1), (2, 6))]


def test_a_day_without_events_gives_no_counters(spark, scratch):
    write_feed(spark, FEED, f"{scratch}/feed", 2)
    got = feeds.live_day_counters(spark, f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out"), date(2020, 1, 1))
    assert got.collect() == []


def test_on_time_events_read_after_their_day_closed_are_counted(spark, scratch):
    folder, paths = f"{scratch}/feed", feeds.StreamPaths.under(f"{scratch}/out")
    early, late = [ev(1, 0, 1), ev(20, 60 * 24 * 6, 60 * 24 * 6)], [ev(2, 10, 11), ev(3, 20, 21, "skip", user=2)]
    for rows in (early, late):
        events(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        got = feeds.stream_listen_counts(spark, folder, paths)
    assert sorted(got.collect()) == sorted(build_listen_counts(events(spark, early + late)).collect())
