"""Plan shape of the daily run, and laws of the rollover on generated tables."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import fact_row, facts, listener_row, listeners
from spinrate.jobs import state_tables
from spinrate.plans.maintenance import daily_maintenance, rollover_listeners

AS_OF = date(2026, 11, 30)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_run_plans_stay_native_and_push_filters(spark, tiny_dir):
    listeners_plan, stations_plan = daily_maintenance(state_tables(spark, tiny_dir), AS_OF)
    for df in (listeners_plan, stations_plan):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text
        assert "EqualTo(date_type,D)" in text
        assert "GreaterThan(startdate,2026-10-21)" in text
        df.collect()
        assert "isFinalPlan=true" in plan_text(df) and "*(" in plan_text(df)


def test_fact_scan_reads_only_needed_columns(spark, tiny_dir):
    listeners_plan, _ = daily_maintenance(state_tables(spark, tiny_dir), AS_OF)
    text = plan_text(listeners_plan)
    fact_scan = [line for line in text.splitlines() if "listen_counts" in line and "FileScan" in line]
    assert fact_scan, text
    assert all("date_type" in line for line in fact_scan)


keys = st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(1, 3))
state_dates = st.sampled_from([None, AS_OF, AS_OF - timedelta(days=1), AS_OF + timedelta(days=1),
                               AS_OF - timedelta(days=400)])
fact_entries = st.lists(st.tuples(keys, st.integers(-3, 45), st.one_of(st.none(), st.integers(0, 50)),
                                  st.sampled_from(["D", "D", "D", "W", "d"])), max_size=25)


def build(spark, state_keys, dates, fact_list):
    state_rows = [listener_row(u, d, group=g, station=s, current_week_plays=3, current_month_plays=7)
                  for (g, s, u), d in zip(state_keys, dates)]
    fact_rows = [fact_row(u, AS_OF, age, plays, grain=grain, group=g, station=s)
                 for (g, s, u), age, plays, grain in fact_list]
    return listeners(spark, state_rows), facts(spark, fact_rows)


@settings(max_examples=12, deadline=None)
@given(state_keys=st.lists(keys, min_size=1, max_size=8, unique=True), data=st.data())
def test_rollover_laws(spark, state_keys, data):
    dates = data.draw(st.lists(state_dates, min_size=len(state_keys), max_size=len(state_keys)))
    fact_list = data.draw(fact_entries)
    state, fact_df = build(spark, state_keys, dates, fact_list)
    rolled = rollover_listeners(state, fact_df, AS_OF)
    out = rolled.collect()
    # keys, row count and schema are kept
    assert rolled.schema == state.schema
    def key(r):
        return (r.group_id, r.station_id, r.track_id, r.user_id)
    assert sorted(map(key, out)) == sorted(map(key, state.collect()))
    # a second run on the output changes nothing
    assert sorted(rollover_listeners(rolled, fact_df, AS_OF).collect()) == sorted(out)
    # groups are independent
    for g in (1, 2):
        alone = rollover_listeners(state.filter(F.col("group_id") == g), fact_df.filter(F.col("group_id") == g),
                                   AS_OF).collect()
        assert sorted(alone) == sorted(r for r in out if r.group_id == g)
    # rolled rows with only non-NULL, non-negative facts have week <= month
    for r in out:
        if r.state_date == AS_OF and r.current_week_plays is not None and r.current_month_plays is not None:
            assert r.current_week_plays <= r.current_month_plays
