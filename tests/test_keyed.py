"""Keyed joins, change sets, audits and custom scorers on rows written out by hand."""

from datetime import date, timedelta

from pyspark.sql import functions as F

import builders as b
from builders import AS_OF
from spinrate.operators import audit, keyed, scoring
from spinrate.operators.counters import trailing_sums
from spinrate.operators.facts import daily_active_listeners, station_counters_from_facts, station_daily_totals
from spinrate.operators.ranking import top_tracks_per_listener
from spinrate.plans.maintenance import score_stations
from spinrate.schema import LISTENER_KEY


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_matches_with_null_keys_repeats_and_clashing_names(spark):
    detail = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id long, value string")
    state = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (3, "w")], "id long, value string")
    assert rows(keyed.match_detail(detail, state, ["id"])) == [(1, "a"), (1, "a")]
    assert rows(keyed.unmatched_detail(detail, state, ["id"])) == [(2, "b"), (None, "c")]


def test_context_with_null_keys_repeats_and_clashing_names(spark):
    state = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (2, "c", 7), (None, "d", 8)], "id long, value string, more int")
    context = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "id long, value string")
    assert rows(keyed.attach_context(state, context, ["id"], {"other": "value"}, ["id", "value"])) == [(1, "a", "x"), (1, "b", "x")]


def test_changes_update_matched_rows_only(spark):
    target = b.listeners(spark, [b.listener_row(1, None, total_likes=3), b.listener_row(2, AS_OF, total_likes=4)])
    changes = b.listeners(spark, [b.listener_row(1, AS_OF, total_likes=None, current_day_plays=9), b.listener_row(7, AS_OF)])
    found = {row.user_id: (row.state_date, row.total_likes, row.current_day_plays) for row in keyed.apply_changes(target, changes, LISTENER_KEY).collect()}
    assert found == {1: (AS_OF, None, 9), 2: (AS_OF, 4, 0)}


def test_write_back_gives_zero_where_there_is_nothing(spark):
    target = b.listeners(spark, [b.listener_row(1, None, current_week_plays=3), b.listener_row(2, AS_OF, current_week_plays=4)])
    facts = b.facts(spark, [b.fact_row(1, AS_OF, 6, 2), b.fact_row(1, AS_OF, 6, 2), b.fact_row(1, AS_OF, 7, 5), b.fact_row(9, AS_OF, 0, 5)])
    sums = trailing_sums(facts, AS_OF)
    assert {row.user_id: (row.current_week_plays, row.current_month_plays) for row in sums.collect()} == {1: (4, 9), 9: (5, 5)}
    found = keyed.update_or_zero(target, sums, LISTENER_KEY, ["current_week_plays", "current_month_plays"])
    assert {row.user_id: (row.current_week_plays, row.current_month_plays) for row in found.collect()} == {1: (4, 9), 2: (0, 0)}


def test_a_scorer_of_ones_own_is_used(spark):
    table = spark.createDataFrame([(3.0, 1.0)], "pos double, neg double")
    assert scoring.wilson_scores(table, scorer=lambda pos, neg: pos - neg).first().wilson_score == 2.0
    stations = b.stations(spark, [b.station_row(AS_OF, total_likes=2), b.station_row(AS_OF, track=2, wilson_score=0.5)])
    tracks = b.track_totals(spark, [{"group_id": 1, "track_id": 1, "current_month_users": 10, "current_month_skipusers": 0}])
    found = score_stations(stations, tracks, scorer=lambda pos, neg: F.round(pos - neg, 6))
    assert {row.track_id: row.wilson_score for row in found.collect()} == {1: 3.0, 2: 0.5}


def test_listeners_without_recent_facts_are_frozen(spark):
    old = AS_OF - timedelta(days=3)
    state = b.listeners(spark, [b.listener_row(1, old), b.listener_row(2, old), b.listener_row(3, AS_OF), b.listener_row(4, None)])
    facts = b.facts(spark, [b.fact_row(1, AS_OF, 39, 0), b.fact_row(2, AS_OF, 40, 5), b.fact_row(2, AS_OF, 1, 5, grain="W")])
    assert [row.user_id for row in audit.frozen_listener_rows(state, facts, AS_OF).collect()] == [2]


def test_audits_list_what_disagrees(spark):
    listeners = b.listeners(spark, [b.listener_row(1, AS_OF, current_week_plays=2, current_month_plays=1), b.listener_row(2, AS_OF, current_day_skips=1, current_week_skips=None), b.listener_row(2, AS_OF, current_day_likes=1)])
    assert rows(audit.week_month_consistency(listeners)) == [(1, 1, 1, 1, "plays", 0, 2, 1), (1, 1, 1, 2, "likes", 1, 0, 0)]
    assert rows(audit.check_state_keys(listeners, b.stations(spark, [b.station_row(AS_OF)]))) == [("listener_state", 1, 1, 1, 2, 2)]
    stations = b.stations(spark, [b.station_row(AS_OF, current_week_plays=2, current_week_users=None, current_month_plays=1, current_month_users=1), b.station_row(AS_OF, track=2, current_week_plays=5)])
    assert rows(audit.station_counter_audit(stations, listeners)) == [(1, 1, 1, "current_week_users", None, 1)]


def test_daily_totals_and_active_listeners(spark):
    facts = b.facts(spark, [b.fact_row(1, AS_OF, 0, 2), b.fact_row(1, AS_OF, 0, -2, station=2), b.fact_row(2, AS_OF, 0, None, skips_count=4), b.fact_row(3, AS_OF, 0, 5), b.fact_row(3, AS_OF, 0, 5, grain="M")])
    assert rows(daily_active_listeners(facts)) == [(1, AS_OF, 5, 1)]
    assert rows(station_daily_totals(facts)) == [(1, 1, AS_OF, 7, 4, 0, 0, 0, 2), (1, 2, AS_OF, -2, 0, 0, 0, 0, 0)]
    counters = {row.station_id: (row.current_week_plays, row.current_month_users, row.current_week_skipusers) for row in station_counters_from_facts(facts, AS_OF).collect()}
    assert counters == {1: (7, 2, 1), 2: (-2, 0, 0)}


def test_best_tracks_of_a_listener(spark):
    listeners = b.listeners(spark, [b.listener_row(1, date(2026, 1, 1), track=t, station=s, wilson_score=score) for t, s, score in ((1, 1, 0.5), (2, 1, 0.5), (3, 2, 0.9), (4, 1, None), (5, 1, -1.0), (6, 1, 0.1))])
    assert rows(top_tracks_per_listener(listeners, 3)) == [(1, 1, 1, 2, 3, 0.9), (1, 1, 2, 1, 1, 0.5), (1, 1, 3, 1, 2, 0.5)]
