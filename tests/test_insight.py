"""Similar tracks, recommendations, sessions, period counts and tests of the scores."""

from datetime import date, datetime, timedelta, timezone

import pytest

import builders as b
from builders import AS_OF
from oracle import check_against_sql
from spinrate.jobs import daily, insight, reference_sql, upkeep
from spinrate.operators import similarity, sizing, versions
from spinrate.operators.periods import build_period_counts
from spinrate.operators.sessions import listening_sessions
from spinrate.plans import history, maintenance
from spinrate.schema import STATION_KEY
from spinrate.sources.snapshots import SnapshotStore


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job", [insight.similar_tracks, insight.listening_sessions, upkeep.build_period_counts])
def test_job_matches_reference_sql(spark, request, tables, job):
    tables_dir = request.getfixturevalue(tables)
    named = {"as_of": AS_OF} if job is upkeep.build_period_counts else {}
    assert check_against_sql(job(spark, tables_dir, **named), tables_dir, reference_sql(job.__name__, AS_OF)) > 0


def test_blocks_of_a_long_list_lose_no_pair(spark):
    likes = [(1, track, 7) for track in range(40)] + [(1, track, user) for user in range(3) for track in range(user, 9, 2)] + [(2, 1, 7), (2, 2, 7)]
    likes = spark.createDataFrame(likes, "group_id long, track_id long, user_id long")
    whole, parts = (sorted(similarity.shared_listeners(likes, block).collect()) for block in (1000, 6))
    assert whole == parts and len(whole) == 40 * 39 // 2 + 1


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    likes = spark.createDataFrame([(1, track, 7) for track in range(100)], "group_id long, track_id long, user_id long")
    pairs = similarity.shared_listeners(likes)
    assert pairs.count() == 100 * 99 // 2
    assert b.largest_task(pairs) < 400


def test_tasks_follow_the_number_of_candidates(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    likes = spark.createDataFrame([(1, track, 7) for track in range(100)], "group_id long, track_id long, user_id long")
    similar = spark.createDataFrame([(1, t, 100 + 10 * t + n, 0.5) for t in range(100) for n in range(10)], "group_id long, track_id long, similar_track_id long, similarity double")
    candidates = similarity.candidate_tracks(likes, similar)
    assert candidates.count() == 1000
    assert b.largest_task(candidates) < 400


def test_recommendations(spark):
    likes = spark.createDataFrame([(1, 1, 7), (1, 2, 7), (1, 1, 8)], "group_id long, track_id long, user_id long")
    similar = spark.createDataFrame([(1, 1, 3, 0.25), (1, 2, 3, 0.5), (1, 1, 4, 0.75), (1, 1, 5, 0.1), (2, 1, 9, 1.0)], "group_id long, track_id long, similar_track_id long, similarity double")
    heard = b.facts(spark, [b.fact_row(7, AS_OF, 3, 0, track=5), b.fact_row(8, AS_OF, 3, 1, track=3, station=2), b.fact_row(8, AS_OF, 3, 1, grain="W", track=4)])
    found = similarity.recommend_unheard_tracks(likes, similar, heard, 2)
    assert sorted(found.collect()) == [(1, 7, 1, 3, 0.75, 2), (1, 7, 2, 4, 0.75, 1), (1, 8, 1, 4, 0.75, 1), (1, 8, 2, 5, 0.1, 1)]


def test_sessions_end_after_more_than_half_an_hour(spark):
    midnight = datetime(2026, 11, 2, tzinfo=timezone.utc)

    def event(number, minutes, user=7, track=1, action=" Play", late=0, micros=0):
        at = midnight + timedelta(minutes=minutes, microseconds=micros)
        return {"event_id": number, "event_ts": at, "received_ts": at + timedelta(hours=late), "group_id": 1, "station_id": 1, "track_id": track, "user_id": user, "action": action}

    rows = [event(1, -20), event(2, 10, track=2, action="SKIP"), event(2, 10, track=2, action="SKIP", late=5), event(3, 40, micros=1), event(4, 70, action=None), event(5, 0, user=None), event(6, 0, user=8)]
    found = sorted(tuple(row)[2:3] + tuple(row)[5:] + ((row.session_end - row.session_start).total_seconds(),) for row in listening_sessions(b.events(spark, rows)).collect())
    assert found == [(7, 2, 1, 1, 0, 1799.999999), (7, 2, 2, 1, 1, 1800.0), (8, 1, 1, 1, 0, 0.0)]


def test_periods_are_built_whole(spark):
    # 2026-11-30 is a Monday.
    rows = [b.fact_row(1, AS_OF, 1, 2), b.fact_row(1, AS_OF, 1, 2), b.fact_row(1, AS_OF, 7, 3, skips_count=None), b.fact_row(1, AS_OF, 0, 50), b.fact_row(1, AS_OF, 8, 9),
            b.fact_row(1, AS_OF, 7, 99, grain="W"), b.fact_row(2, AS_OF, 14, 98, grain="W"), b.fact_row(2, AS_OF, 29, 97, grain="M"), b.fact_row(2, AS_OF, 7, 96, grain="X")]
    new, table = build_period_counts(b.facts(spark, rows), AS_OF)
    assert [(row.date_type, row.startdate, row.streams_count, row.skips_count) for row in new.collect()] == [("W", date(2026, 11, 23), 7, 0)]
    assert sorted(row.streams_count for row in table.collect()) == [2, 2, 3, 7, 9, 50, 96, 97, 98]
    assert sorted(build_period_counts(table, AS_OF)[1].collect()) == sorted(table.collect())


def test_scores_against_the_next_week(spark):
    past = AS_OF - timedelta(days=7)
    stations = b.stations(spark, [b.station_row(past, wilson_score=0.31), b.station_row(past, track=2, wilson_score=0.39), b.station_row(past, track=3, wilson_score=None), b.station_row(past, track=4)])
    facts = b.facts(spark, [b.fact_row(1, AS_OF, 0, 4, skips_count=1), b.fact_row(2, AS_OF, 6, 6, likes_count=None), b.fact_row(2, AS_OF, 7, 100), b.fact_row(2, AS_OF, -1, 100), b.fact_row(1, AS_OF, 1, 100, grain="W"),
                            b.fact_row(1, AS_OF, 1, 0, track=3, skips_count=2, dislikes_count=1), b.fact_row(1, AS_OF, 1, 100, track=9)])
    assert sorted(history.backtest_scores(stations, facts, past).collect()) == [(1, -1, 2, 0, 2, 0, 1, None), (1, 3, 2, 10, 1, 0, 0, 0.1)]
    tracks = b.track_totals(spark, [{"group_id": 1, "track_id": t, "current_month_users": 10 * t, "current_month_skipusers": 1} for t in (1, 2, 3)])
    found = history.compare_score_weights(stations, tracks, facts, past, {"all": history.WEIGHT_SETS["equal"], "none": history.WEIGHT_SETS["no_context"]}, k=1)
    # With context, track 3 has the most listeners. Without it all are alike and the smallest id wins.
    assert sorted(found.collect()) == [("all", 1, 1, 0, 2, 0, 1, None), ("none", 1, 1, 10, 1, 0, 0, 0.1)]


def test_score_history_counts_published_snapshots(spark, scratch):
    store = SnapshotStore(spark, scratch)

    def publish(day, *rows):
        run = store.new_run_id()
        store.stage(b.stations(spark, [b.station_row(AS_OF, track=track, wilson_score=score) for track, score in rows]), day, run, "station_track_state")
        store.publish(day, run, ["station_track_state"])

    days = [AS_OF - timedelta(days=n) for n in (9, 4, 0)]
    publish(days[0], (1, 0.1), (2, 0.2), (9, 0.9))
    publish(days[1], (1, 0.3))
    assert sorted(tuple(row)[2:] for row in history.score_history(store, 3).collect()) == [(1, 0.3, 0.1, None), (2, None, 0.2, None), (9, None, 0.9, None)]
    publish(days[2], (1, None), (2, -1.0), (3, 0.5))
    publish(days[1], (1, 0.4))
    assert sorted(tuple(row)[2:] for row in history.score_history(store, 2).collect()) == [(1, None, 0.4), (2, -1.0, None), (3, 0.5, None)]


def test_versions_are_compared_by_column(spark):
    old = b.stations(spark, [b.station_row(AS_OF), b.station_row(None, track=2, wilson_score=0.5), b.station_row(AS_OF, track=3)])
    new = b.stations(spark, [b.station_row(AS_OF, current_day_plays=None), b.station_row(AS_OF, track=2, wilson_score=0.5 + 1e-10), b.station_row(AS_OF, track=4)])
    matched = versions.matched_versions(old, new, STATION_KEY)
    columns = old.columns[3:]
    counts = {row.column_name: (row.table_name, row.rows_compared, row.rows_different) for row in versions.difference_counts(matched, columns, "x").collect()}
    assert counts == {c: ("x", 2, int(c in ("current_day_plays", "state_date"))) for c in columns}
    assert sorted(tuple(row)[2:] for row in versions.keys_in_one_version(matched).collect()) == [(3, "old"), (4, "new")]
    assert sorted(tuple(row)[2:] for row in versions.differing_values(matched).collect()) == [(1, "current_day_plays", "0", None), (2, "state_date", None, "2026-11-30")]


def test_versions_sum_the_facts_once_for_each_version(spark, tiny_dir, scratch, monkeypatch):
    made = []
    sums = maintenance.listener_rollover_values
    monkeypatch.setattr(maintenance, "listener_rollover_values", lambda *args: made.append(args) or sums(*args))
    found = insight.compare_state_versions(spark, tiny_dir, AS_OF, scratch).collect()
    assert len(made) == 2 and {row.table_name for row in found} == {"listeners", "stations"}
    old = daily.apply_station_changes(spark, tiny_dir, AS_OF), daily.daily_maintenance_stations(spark, tiny_dir, AS_OF)
    expected = versions.difference_counts(versions.matched_versions(*old, STATION_KEY), [c for c in old[0].columns if c not in STATION_KEY], "stations")
    assert sorted(row for row in found if row.table_name == "stations") == sorted(expected.collect())
