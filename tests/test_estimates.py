"""Estimates against exact answers computed here over the same tables."""

from datetime import date

from pyspark.sql import functions as F

from spinrate.functions.actions import normalized_action
from spinrate.functions.dates import utc_date
from spinrate.jobs import load
from spinrate.operators import approx
from spinrate.operators.facts import month_facts

AS_OF = date(2026, 11, 30)


def within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_track_listeners(spark, sf_dir):
    fact_df = load(spark, sf_dir, "listen_counts")
    est = {(r.group_id, r.track_id): r.approx_listeners for r in approx.approx_track_listeners(fact_df, AS_OF).collect()}
    exact = {(r.group_id, r.track_id): r.n for r in month_facts(fact_df, AS_OF).filter(F.col("streams_count") > 0)
             .groupBy("group_id", "track_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k]) for k in exact)


def test_station_daily_listeners(spark, sf_dir):
    log = load(spark, sf_dir, "listen_log")
    est = {tuple(r[:3]): r[3] for r in approx.approx_station_daily_listeners(log).collect()}
    plays = log.filter(F.col("user_id").isNotNull() & (normalized_action("action") == "play"))
    exact = {tuple(r[:3]): r[3] for r in plays.groupBy("group_id", "station_id", utc_date("event_ts").alias("d"))
             .agg(F.countDistinct("user_id")).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k]) for k in exact)


def test_play_quantiles(spark, sf_dir):
    state = load(spark, sf_dir, "listener_state")
    rows = approx.approx_listener_play_quantiles(state).collect()
    values = {}
    for r in state.filter(F.col("current_month_plays").isNotNull()).select("group_id", "current_month_plays").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {r.group_id for r in rows} == set(values)
    for r in rows:
        vs = values[r.group_id]
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vs) / n <= q + 0.01
            assert sum(x <= v for x in vs) / n >= q - 0.01


def test_heavy_hitters(spark, sf_dir):
    fact_df = load(spark, sf_dir, "listen_counts")
    got = {(r.group_id, r.track_id): r.plays_estimate for r in approx.heavy_hitter_tracks(fact_df, AS_OF).collect()}
    per_track = month_facts(fact_df, AS_OF).groupBy("group_id", "track_id").agg(F.sum("streams_count").alias("p"))
    totals = dict(per_track.groupBy("group_id").agg(F.sum("p")).collect())
    for r in per_track.collect():
        t = totals[r.group_id]
        if r.p is not None and r.p > 0.01 * t:
            assert abs(got[(r.group_id, r.track_id)] - r.p) <= 0.001 * t
        if r.p is None or r.p <= 0.005 * t:
            assert (r.group_id, r.track_id) not in got
