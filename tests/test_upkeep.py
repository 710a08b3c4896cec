"""Jobs that publish several tables at once, and runs that log what they change."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import builders as b
from builders import AS_OF
from spinrate.jobs import load, state_tables
from spinrate.operators.audit import seed_missing_listener_state, seed_missing_station_state
from spinrate.operators.events import build_listen_counts
from spinrate.operators.facts import merge_by_day, merge_listen_counts
from spinrate.plans import catalogue, changelog, nightly, runner
from spinrate.plans.changelog import StateLog
from spinrate.plans.maintenance import daily_maintenance, rolled_and_scored_listeners, rollover_listeners, rollover_stations, score_stations
from spinrate.sources.snapshots import SnapshotStore
from spinrate.sources.table_set import OutdatedChange, TableSet
from spinrate.streaming.feeds import StreamPaths
from spinrate.streaming.scores import live_station_scores

NAMES = ("listener_state", "station_track_state", "listen_counts", "track_totals", "track_listener_totals", "listen_log")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def table_set(spark, scratch):
    def make(**tables):
        empty = {"listener_state": b.listeners, "station_track_state": b.stations, "listen_counts": b.facts, "track_totals": b.track_totals, "track_listener_totals": b.track_listener_totals, "listen_log": b.events}
        given = {name: build(spark, tables.get(name, [])) for name, build in empty.items()}
        return TableSet(spark, scratch, given.__getitem__)
    return make


@pytest.fixture()
def bundled(spark, scratch, tiny_dir):
    return TableSet(spark, scratch, lambda name: load(spark, tiny_dir, name))


def event(number, user=1, action="play", day=AS_OF, hours=1, track=1, station=1, delay=0):
    at = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(hours=hours)
    return {"event_id": number, "event_ts": at, "received_ts": at + timedelta(hours=delay), "group_id": 1, "station_id": station, "track_id": track, "user_id": user, "action": action}


def test_changes_appear_together(spark, table_set):
    tables = table_set(track_totals=[{"group_id": 1, "track_id": 1}])
    change, late = tables.change(), tables.change()
    change.keep("track_totals", tables.read("track_totals").limit(0))
    assert tables.read("track_totals").count() == 1
    change.publish("track_totals", done=["x"])
    assert tables.read("track_totals").count() == 0 and tables.notes("done") == ["x"]
    with pytest.raises(OutdatedChange):
        late.publish()


def test_lifetime_totals_grow_once_for_each_day(table_set):
    tables = table_set(
        listener_state=[b.listener_row(1, None, total_likes=5, total_dislikes=None), b.listener_row(2, AS_OF, total_likes=1)],
        station_track_state=[b.station_row(AS_OF, total_likes=7)],
        listen_counts=[b.fact_row(1, AS_OF, 1, 0, likes_count=2, dislikes_count=1), b.fact_row(1, AS_OF, 1, 0, likes_count=2, dislikes_count=1), b.fact_row(1, AS_OF, 1, 0, likes_count=None),
                       b.fact_row(3, AS_OF, 1, 0, likes_count=1), b.fact_row(1, AS_OF, 2, 0, likes_count=90), b.fact_row(1, AS_OF, 1, 0, likes_count=90, grain="W")])
    day = AS_OF - timedelta(days=1)
    for _ in range(2):
        nightly.update_lifetime_totals(tables, day)
        found = {row.user_id: (row.total_likes, row.total_dislikes) for row in tables.read("listener_state").collect()}
        assert found == {1: (9, None), 2: (1, 0)}
        assert [(row.total_likes, row.total_dislikes) for row in tables.read("station_track_state").collect()] == [(12, 2)]
    nightly.update_lifetime_totals(tables, day - timedelta(days=1))
    assert tables.read("station_track_state").first().total_likes == 102 and len(tables.notes("days_in_totals")) == 2


def test_context_counts_a_user_on_two_stations_once(table_set):
    listeners = [b.listener_row(1, AS_OF, current_month_plays=2), b.listener_row(1, AS_OF, station=2, current_month_plays=3, current_month_skips=None),
                 b.listener_row(2, AS_OF, current_month_plays=None, current_month_skips=1), b.listener_row(3, AS_OF, track=2, current_month_plays=None)]
    tables = table_set(listener_state=listeners, station_track_state=[b.station_row(AS_OF), b.station_row(AS_OF, track=9, wilson_score=0.5)])
    nightly.run_with_own_context(tables, AS_OF)
    assert rows(tables.read("track_totals")) == [(1, 1, 1, 1), (1, 2, 0, 0)]
    assert rows(tables.read("track_listener_totals")) == [(1, 1, 1, 5, 0), (1, 1, 2, None, 1), (1, 2, 3, None, 0)]
    scores = {row.track_id: row.wilson_score for row in tables.read("station_track_state").collect()}
    assert scores[9] == 0.5 and 0 < scores[1] < 1


def test_night_run_adds_what_is_missing(table_set):
    log = [event(1), event(1, delay=30), event(2, action=" Like"), event(3, user=2, track=2), event(4, user=None)]
    tables = table_set(listener_state=[b.listener_row(1, AS_OF - timedelta(days=1))], listen_log=log, listen_counts=[b.fact_row(1, AS_OF, 0, 50), b.fact_row(1, AS_OF, 3, 5)],
                       track_totals=[{"group_id": 1, "track_id": 1, "current_month_users": 1, "current_month_skipusers": 0}])
    for _ in range(2):
        nightly.run_from_events(tables, AS_OF)
        assert {(row.user_id, row.track_id): (row.state_date, row.current_week_plays, row.current_week_likes) for row in tables.read("listener_state").collect()} == {(1, 1): (AS_OF, 6, 1), (2, 2): (AS_OF, 1, 0)}
        stations = {row.track_id: row for row in tables.read("station_track_state").collect()}
        assert [(stations[t].current_month_plays, stations[t].current_month_users, stations[t].wilson_score is None) for t in (1, 2)] == [(6, 1, False), (1, 1, True)]
        assert tables.read("listen_counts").count() == 3


def test_failed_night_run_changes_nothing(bundled):
    given, read = bundled.given, lambda name: rows(bundled.read(name))
    bundled.given = lambda name: given(name).withColumn("current_month_users", F.raise_error(F.lit("stop")).cast("long")) if name == "track_totals" else given(name)
    with pytest.raises(Exception, match="stop"):
        nightly.run_from_events(bundled, AS_OF)
    assert bundled.newest() is None and read("listener_state") == rows(given("listener_state"))


def test_night_run_on_its_own_results_changes_nothing(bundled):
    nightly.run_from_events(bundled, AS_OF)
    before = [rows(bundled.read(name)) for name in NAMES[:3]]
    nightly.run_from_events(bundled, AS_OF)
    assert [rows(bundled.read(name)) for name in NAMES[:3]] == before


def test_repair_equals_a_run_on_corrected_facts(spark, scratch, tiny_dir):
    given = state_tables(spark, tiny_dir)
    # Rows of the run date are left alone by a run, but not by a repair.
    other_day = F.coalesce(F.col("state_date") != F.lit(AS_OF), F.lit(True))
    given = replace(given, listener_state=given.listener_state.filter(other_day), station_track_state=given.station_track_state.filter(other_day))
    published = runner.run_daily(given, AS_OF, SnapshotStore(spark, f"{scratch}/daily"))
    current = {"listener_state": published.listeners, "station_track_state": published.stations}
    tables = TableSet(spark, scratch, lambda name: current[name] if name in current else load(spark, tiny_dir, name))
    nightly.repair_after_corrections(tables, AS_OF)
    repaired = rows(tables.read("listener_state")), rows(tables.read("station_track_state"))
    expected = daily_maintenance(replace(given, listen_counts=tables.read("listen_counts")), AS_OF)
    assert repaired == tuple(map(rows, expected)) and repaired[1] != rows(published.stations)
    nightly.repair_after_corrections(tables, AS_OF)
    assert (rows(tables.read("listener_state")), rows(tables.read("station_track_state"))) == repaired


def test_erased_users_leave_every_table(spark, table_set):
    users = (1, 2, 3)
    tables = table_set(
        listener_state=[b.listener_row(u, AS_OF, current_month_plays=10 * u) for u in users] + [b.listener_row(2, AS_OF, track=2, current_month_plays=4), b.listener_row(2, AS_OF, group=2, current_month_plays=9)],
        station_track_state=[b.station_row(None, current_month_plays=60, current_day_plays=3), b.station_row(AS_OF, track=2, current_month_plays=4), b.station_row(AS_OF, track=3, current_month_plays=77), b.station_row(AS_OF, group=2, current_month_plays=5)],
        listen_counts=[b.fact_row(u, AS_OF, 1, u) for u in (1, 2, 2, 3)], listen_log=[event(1, user=2), event(2, user=None), event(3, user=None)],
        track_listener_totals=[{"group_id": 1, "track_id": 1, "user_id": u} for u in users])
    for _ in range(2):
        nightly.erase_listeners(tables, spark.createDataFrame([(1, 2), (1, 2), (1, 99)], "group_id long, user_id long"))
        left = [[row.user_id for row in tables.read(name).collect() if row.group_id == 1] for name in ("listener_state", "listen_counts", "track_listener_totals", "listen_log")]
        assert [sorted(users, key=str) for users in left] == [[1, 3], [1, 3], [1, 3], [None, None]]
        found = {(row.group_id, row.track_id): (row.current_month_plays, row.current_month_users, row.current_day_plays) for row in tables.read("station_track_state").collect()}
        assert found == {(1, 1): (40, 2, 3), (1, 2): (0, 0, 0), (1, 3): (77, 0, 0), (2, 1): (5, 0, 0)}


def test_tracks_listed_twice_become_one(spark, table_set):
    day = AS_OF - timedelta(days=9)
    tables = table_set(
        listener_state=[b.listener_row(1, AS_OF, track=3, current_month_plays=2, current_day_likes=None, wilson_score=0.5), b.listener_row(1, day, track=5, current_month_plays=4, current_day_likes=None, total_likes=7, wilson_score=0.4),
                        b.listener_row(1, None, track=9, current_month_plays=None, wilson_score=0.3), b.listener_row(2, None, track=9, current_month_plays=1, wilson_score=0.2), b.listener_row(2, AS_OF, track=4, wilson_score=0.1)],
        station_track_state=[b.station_row(AS_OF, track=5, current_month_plays=6, current_month_users=1), b.station_row(None, track=9, current_month_plays=1, current_month_users=1), b.station_row(AS_OF, track=9, station=2, current_month_users=8, wilson_score=0.6), b.station_row(AS_OF, track=4, wilson_score=0.7)],
        listen_counts=[b.fact_row(1, AS_OF, 1, 2, track=t) for t in (3, 9, 4)], listen_log=[event(1, track=9), event(2, track=4, user=None)],
        track_listener_totals=[{"group_id": 1, "track_id": t, "user_id": u, "current_month_plays": 1} for t, u in ((3, 1), (5, 1), (9, 2), (4, 2))],
        track_totals=[{"group_id": 1, "track_id": t, "current_month_users": 1, "current_month_skipusers": 1} for t in (3, 5, 4)])
    pairs = spark.createDataFrame([(9, 5), (5, 9), (3, 5), (4, 4), (None, 4), (77, 78)], "track_id long, same_as long")
    for _ in range(2):
        catalogue.merge_duplicate_tracks(tables, pairs)
        found = {(row.track_id, row.user_id): (row.state_date, row.current_month_plays, row.current_day_likes, row.total_likes, row.wilson_score) for row in tables.read("listener_state").collect()}
        assert found == {(3, 1): (day, 6, 0, 7, None), (3, 2): (None, 1, 0, 0, 0.2), (4, 2): (AS_OF, 0, 0, 0, 0.1)}
        found = {(row.station_id, row.track_id): (row.state_date, row.current_month_plays, row.current_month_users, row.wilson_score) for row in tables.read("station_track_state").collect()}
        assert found == {(1, 3): (AS_OF, 7, 2, None), (2, 3): (AS_OF, 0, 8, 0.6), (1, 4): (AS_OF, 0, 0, 0.7)}
        assert rows(tables.read("track_totals")) == [(1, 3, 2, 0), (1, 4, 1, 1)]
        assert rows(tables.read("track_listener_totals")) == [(1, 3, 1, 2, None), (1, 3, 2, 1, None), (1, 4, 2, 1, None)]
        assert [sorted(row.track_id for row in tables.read(name).collect()) for name in ("listen_counts", "listen_log")] == [[3, 3, 4], [3, 4]]


def test_songs_of_long_chains(spark, table_set):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)] + [(200 + i, 200) for i in range(1, 30)] + [(300, 301)]
    songs = catalogue.songs_of(spark.createDataFrame(chain, "a long, b long"), table_set().change())
    assert sorted(map(tuple, songs.collect())) == [(i, 0) for i in range(101)] + [(200 + i, 200) for i in range(30)] + [(300, 300), (301, 300)]


def test_scores_without_bots(spark):
    facts = b.facts(spark, [b.fact_row(1, AS_OF, 29, 2000), b.fact_row(1, AS_OF, 29, 881, station=2), b.fact_row(2, AS_OF, 1, 2880), b.fact_row(3, AS_OF, 30, 9999)])
    bots = nightly.too_busy(facts, AS_OF)
    assert rows(bots) == [(1, 1, AS_OF - timedelta(days=29), 2881)]
    listeners = b.listeners(spark, [b.listener_row(u, AS_OF, current_month_plays=u) for u in (1, 2)] + [b.listener_row(2, AS_OF, track=2)])
    stations = b.stations(spark, [b.station_row(AS_OF, wilson_score=0.75, current_month_users=2), b.station_row(AS_OF, track=2)])
    tracks = b.track_totals(spark, [{"group_id": 1, "track_id": 1, "current_month_users": 0, "current_month_skipusers": 0}])
    found = nightly.scores_without_bots(stations, listeners, bots, tracks).collect()
    assert [tuple(row)[:6] for row in found] == [(1, 1, 1, 2, 1, 0.75)] and 0 < found[0].clean_score < 0.75
    assert nightly.scores_without_bots(stations, listeners, bots, tracks.limit(0)).first().clean_score == 0.75


def test_scores_without_bots_of_stations_with_bots_only(spark):
    listeners = b.listeners(spark, [b.listener_row(1, AS_OF, current_month_plays=5)])
    stations = b.stations(spark, [b.station_row(AS_OF, wilson_score=0.75, current_month_users=1)])
    tracks = b.track_totals(spark, [{"group_id": 1, "track_id": 1, "current_month_users": 0, "current_month_skipusers": 0}])
    found = nightly.scores_without_bots(stations, listeners, spark.createDataFrame([(1, 1)], "group_id long, user_id long"), tracks)
    none_left = score_stations(stations.withColumn("current_month_users", F.lit(0).cast("long")), tracks).first().wilson_score
    assert rows(found) == [(1, 1, 1, 1, 1, 0.75, none_left)]
    # Joined to the counts by key, a union of rows may fail on large tables: its parts can be dealt anew while it runs.
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_changed_rows_are_found_without_scoring_in_the_filter(spark, tiny_dir):
    tables = state_tables(spark, tiny_dir)
    tables = replace(tables, listener_state=changelog._tracked(tables.listener_state, "listener_state"))
    changed = changelog._changed(rolled_and_scored_listeners(tables, AS_OF), "listener_state")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = changed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    filters = [line for line in plan if "Filter " in line]
    assert filters and not [line for line in filters if "SQRT" in line.upper()]


def test_log_of_changed_rows(spark, scratch, tiny_dir):
    tables = state_tables(spark, tiny_dir)
    first = AS_OF - timedelta(days=1)
    log = StateLog(tables, SnapshotStore(spark, f"{scratch}/log"))
    for day in (first, AS_OF):
        log.run(day)
    expected = runner.backfill(tables, first, AS_OF, SnapshotStore(spark, f"{scratch}/whole"))
    assert rows(log.current("listener_state")) == rows(expected.listeners)
    assert rows(log.current("station_track_state")) == rows(expected.stations)
    changes = rows(log.changes("listener_state"))
    given = {row[:4]: row for row in map(tuple, tables.listener_state.collect())}
    assert changes and {row[0] for row in changes} <= {first, AS_OF}
    logged = log.store.read("listener_state", first).collect()
    assert logged and all(given[tuple(row)[:4]] != tuple(row) for row in logged)
    log.run(AS_OF)
    assert rows(log.changes("listener_state")) == changes
    with pytest.raises(ValueError, match="build on"):
        log.run(first)


def test_live_scores_survive_a_restart(spark, scratch):
    stations = b.stations(spark, [b.station_row(AS_OF, current_day_plays=70, wilson_score=0.25), b.station_row(AS_OF, track=2, wilson_score=0.25), b.station_row(AS_OF, track=3)])
    tracks = b.track_totals(spark, [{"group_id": 1, "track_id": 1, "current_month_users": 3, "current_month_skipusers": 1}])
    feed, paths = f"{scratch}/feed", StreamPaths.under(f"{scratch}/live")

    def arrive(*events):
        b.events(spark, list(events)).write.mode("append").parquet(feed)
        found = live_station_scores(spark, feed, stations, tracks, paths, AS_OF, state_partitions=2)
        return {row.track_id: (row.current_day_plays, row.current_day_users, row.current_day_skips, row.current_day_skipusers, row.wilson_score) for row in found.collect()}

    once = arrive(event(1), event(2), event(2, delay=1), event(3, user=2, action="SKIP "), event(4, track=9), event(5, track=3, day=AS_OF - timedelta(days=1)), event(6, track=2, delay=100))
    assert set(once) == {1} and once[1][:4] == (2, 1, 1, 1)
    twice = arrive(event(1, delay=3), event(7, user=3), event(8, user=1), event(6, track=2), event(9, user=None))
    assert twice[1][:4] == (4, 2, 1, 1) and twice[2] == (1, 1, 0, 0, 0.25) and set(twice) == {1, 2}
    assert twice[1][4] > once[1][4]
    assert arrive(event(7, user=3, delay=2)) == twice


def test_merging_events_writes_only_their_days(spark, table_set, scratch):
    log = [event(1), event(2), event(3, user=2, day=AS_OF - timedelta(days=2))]
    facts = [b.fact_row(1, AS_OF, 0, 50), b.fact_row(1, AS_OF, 0, 50), b.fact_row(3, AS_OF, 0, 7), b.fact_row(1, AS_OF, 9, 5), b.fact_row(1, AS_OF, 0, 90, grain="W")]
    tables = table_set(listen_log=log, listen_counts=facts)
    expected = rows(merge_listen_counts(tables.read("listen_counts"), build_listen_counts(tables.read("listen_log"))))

    def versions():
        return tables.content(tables.newest())["tables"]["listen_counts"]["folders"]

    nightly.merge_events_by_day(tables)
    first = versions()
    assert rows(tables.read("listen_counts")) == expected and len(expected) == 5
    assert tables.read("listen_counts").schema == b.facts(spark, []).schema
    nightly.merge_events_by_day(tables)
    assert rows(tables.read("listen_counts")) == expected
    changed = {folder for folder, version in versions().items() if first[folder] != version}
    assert changed == {f"date_type=D/startdate={AS_OF - timedelta(days=n)}" for n in (0, 2)} and len(first) == 4


def test_folders_without_rows_left_disappear(spark, table_set):
    tables = table_set(listen_counts=[b.fact_row(1, AS_OF, n, 1) for n in (0, 1, 2)])
    for where, left in ((None, 3), (F.col("startdate") == F.lit(AS_OF), 2), (F.lit(False), 2), (None, 0)):
        change, now = tables.change(), tables.read("listen_counts")
        change.keep("listen_counts", now.filter(~where) if where is not None else now.limit(left), where)
        assert left == 3 or tables.read("listen_counts").count() > 0
        change.publish("listen_counts")
        assert tables.read("listen_counts").count() == left


def exchanges(df):
    """How often the plan of ``df`` shuffles rows by key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_missing_rows_are_seeded_by_the_join_of_the_rollover(spark, table_set):
    tables = table_set(
        listener_state=[b.listener_row(1, AS_OF - timedelta(days=1), total_likes=5, wilson_score=0.5), b.listener_row(2, AS_OF, current_month_plays=9), b.listener_row(3, None)],
        station_track_state=[b.station_row(AS_OF - timedelta(days=1), total_likes=7)],
        listen_counts=[b.fact_row(u, AS_OF, 1, u) for u in (1, 2, 3, 4)] + [b.fact_row(5, AS_OF, 1, 5, track=2), b.fact_row(6, AS_OF, 50, 6)])
    known, facts = tables.read("listener_state"), tables.read("listen_counts")
    listeners = rollover_listeners(known, facts, AS_OF, seed=True)
    added = seed_missing_listener_state(known, facts, AS_OF)
    assert added.count() == 2 and rows(listeners) == rows(rollover_listeners(known.unionByName(added), facts, AS_OF))
    known = tables.read("station_track_state")
    stations = rollover_stations(known, listeners, AS_OF, seed=True)
    added = seed_missing_station_state(known, listeners, AS_OF)
    assert added.count() == 1 and rows(stations) == rows(rollover_stations(known.unionByName(added), listeners, AS_OF))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # The listeners and the sums of their facts, each once.
        assert exchanges(rollover_listeners(tables.read("listener_state"), facts, AS_OF, seed=True)) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_facts_are_merged_and_gathered_by_day_in_one_shuffle(spark):
    old = b.facts(spark, [b.fact_row(u, AS_OF, age, 1) for u in (1, 2, 2, None) for age in (0, 1)] + [b.fact_row(1, AS_OF, 0, 7, grain="W")])
    new = b.facts(spark, [b.fact_row(u, AS_OF, 0, 5) for u in (2, 3, None)])
    merged = merge_by_day(old, new)
    assert rows(merged) == rows(merge_listen_counts(old, new)) and merged.count() == 10
    assert exchanges(merge_by_day(old, new)) == 1
    assert merge_by_day(old.limit(0), new.limit(0)).count() == 0
