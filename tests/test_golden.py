"""A hand-worked case through the whole daily run and its change-set variant.

One group, station and track; run date 2024-02-27. Listeners 1-7 start with
9 plays in each period; listener 8 has facts but no state row. Facts sit at
ages around every cutoff (-1, 0, 6, 7, 29, 30, 39, 40), plus a weekly-grain
row that must be ignored.
"""

from datetime import date, timedelta

import pytest

from builders import fact_row, facts, listener_row, listeners, station_row, stations, track_listener_totals, track_totals
from spinrate.plans.maintenance import StateTables, daily_maintenance, refresh_stale
from spinrate.plans.runner import run_daily
from spinrate.sources.snapshots import SnapshotStore

AS_OF = date(2024, 2, 27)


def D(days):
    return AS_OF + timedelta(days=days)


def golden_tables(spark) -> StateTables:
    nine = dict(current_day_plays=9, current_week_plays=9, current_month_plays=9)
    listener_rows = [
        listener_row(1, D(-1), **nine),
        listener_row(2, D(-1), **nine),
        listener_row(3, D(-1), **nine),
        listener_row(4, D(0), **nine),
        listener_row(5, None, **nine),
        listener_row(6, D(1), **nine),
        listener_row(7, D(-1), **nine),
    ]
    fact_rows = [fact_row(1, AS_OF, age, plays) for age, plays in
                 [(-1, 128), (0, 1), (6, 2), (7, 4), (29, 8), (30, 16), (39, 32), (40, 64)]]
    fact_rows += [
        fact_row(1, AS_OF, 1, 256, grain="W"),
        fact_row(2, AS_OF, 39, 5),
        fact_row(3, AS_OF, 40, 5),
        fact_row(4, AS_OF, 1, 5),
        fact_row(5, AS_OF, 1, 5),
        fact_row(6, AS_OF, 1, 5),
        fact_row(7, AS_OF, 1, None),
        fact_row(8, AS_OF, 1, 5),
    ]
    context = [
        {"group_id": 1, "track_id": 1, "user_id": u, "current_month_plays": p, "current_month_skips": s}
        for u, p, s in [(1, 200, 10), (4, 10, 0), (7, 1, 0)]
    ]
    return StateTables(
        listener_state=listeners(spark, listener_rows),
        station_track_state=stations(spark, [station_row(D(-1), total_likes=3, total_dislikes=1)]),
        listen_counts=facts(spark, fact_rows),
        track_totals=track_totals(spark, [{"group_id": 1, "track_id": 1, "current_month_users": 10,
                                          "current_month_skipusers": 5}]),
        track_listener_totals=track_listener_totals(spark, context),
    )


EXPECTED_LISTENERS = {
    # user: (day, week, month plays, state date, score)
    1: (0, 131, 143, D(0), 0.925314),
    2: (0, 0, 0, D(0), -1.0),
    3: (9, 9, 9, D(-1), -1.0),
    4: (9, 9, 9, D(0), 0.767668),
    5: (9, 9, 9, None, -1.0),
    6: (0, 5, 5, D(0), -1.0),
    7: (0, None, None, D(0), None),
}


def check_listeners(rows):
    got = {r.user_id: r for r in rows}
    assert set(got) == set(EXPECTED_LISTENERS)
    for user, (day, week, month, state_date, score) in EXPECTED_LISTENERS.items():
        r = got[user]
        assert (r.current_day_plays, r.current_week_plays, r.current_month_plays) == (day, week, month), user
        assert r.state_date == state_date, user
        if score is None:
            assert r.wilson_score is None, user
        else:
            assert r.wilson_score == pytest.approx(score, abs=5e-7), user


def check_station(rows):
    (s,) = rows
    assert s.state_date == D(0)
    assert (s.current_week_plays, s.current_month_plays) == (163, 175)
    assert (s.current_week_users, s.current_month_users) == (5, 5)
    assert s.current_day_users == 0
    assert s.wilson_score == pytest.approx(0.431697, abs=5e-7)


def test_daily_maintenance_plans(spark):
    new_listeners, new_stations = daily_maintenance(golden_tables(spark), AS_OF)
    check_listeners(new_listeners.collect())
    check_station(new_stations.collect())


def test_daily_run_through_snapshots(spark, scratch):
    store = SnapshotStore(spark, scratch)
    result = run_daily(golden_tables(spark), AS_OF, store)
    check_listeners(result.listeners.collect())
    check_station(result.stations.collect())
    assert store.published_run(AS_OF) == result.run_id
    check_station(store.read("station_track_state", AS_OF).collect())


def test_rerun_changes_nothing(spark, scratch):
    tables = golden_tables(spark)
    first = run_daily(tables, AS_OF, SnapshotStore(spark, scratch + "/a"))
    again = StateTables(first.listeners, first.stations, tables.listen_counts, tables.track_totals,
                        tables.track_listener_totals)
    second = run_daily(again, AS_OF, SnapshotStore(spark, scratch + "/b"))
    assert sorted(first.listeners.collect()) == sorted(second.listeners.collect())
    assert sorted(first.stations.collect()) == sorted(second.stations.collect())


def test_change_set_variant(spark):
    changed_listeners, changed_stations = refresh_stale(golden_tables(spark), AS_OF)
    got = {r.user_id: r for r in changed_listeners.collect()}
    assert set(got) == {1, 2, 3, 6, 7}
    assert all(r.state_date == D(0) and r.current_day_plays == 0 for r in got.values())
    assert (got[3].current_week_plays, got[3].current_month_plays) == (0, 0)
    assert (got[7].current_week_plays, got[7].current_month_plays) == (0, 0)
    assert got[1].wilson_score == pytest.approx(0.925314, abs=5e-7)
    for user in (2, 3, 6):
        assert got[user].wilson_score == 0.0
    (s,) = changed_stations.collect()
    assert (s.current_week_plays, s.current_month_plays) == (136, 148)
    assert (s.current_week_users, s.current_month_users) == (2, 2)


def test_step_match_counts(spark):
    from spinrate.plans.maintenance import step_match_counts

    got = {r.step: (r.status, r.rows_matched) for r in step_match_counts(golden_tables(spark), AS_OF).collect()}
    assert got == {"rollover_listeners": ("ok", 4), "rollover_stations": ("ok", 1),
                   "score_stations": ("ok", 1), "score_listeners": ("ok", 3)}


def test_a_failed_step_matches_no_rows(spark):
    from spinrate.plans.maintenance import step_match_counts

    got = {r.step: (r.status, r.rows_matched) for r in step_match_counts(golden_tables(spark), AS_OF, ("score_stations",)).collect()}
    assert got == {"rollover_listeners": ("ok", 4), "rollover_stations": ("ok", 1),
                   "score_stations": ("failed", 0), "score_listeners": ("ok", 3)}
