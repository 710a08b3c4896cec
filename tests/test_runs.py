"""Runs of the daily maintenance: checks, failures, resume and backfill."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spinrate.jobs import state_tables
from spinrate.operators.keyed import DuplicateKeys
from spinrate.operators.scoring import EvidenceWeights
from spinrate.plans import runner
from spinrate.plans.maintenance import StateTables, daily_maintenance, rollover_listeners, score_listeners
from spinrate.schema import SchemaMismatch
from spinrate.sources.snapshots import SnapshotStore

AS_OF = date(2026, 11, 30)


def rows(df):
    return sorted(df.collect())


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return state_tables(spark, tiny_dir)


@pytest.fixture(scope="module")
def expected(tables):
    listeners, stations = daily_maintenance(tables, AS_OF)
    return rows(listeners), rows(stations)


def test_run_equals_plans(spark, tables, expected, scratch):
    result = runner.run_daily(tables, AS_OF, SnapshotStore(spark, scratch))
    assert (rows(result.listeners), rows(result.stations)) == expected


def test_duplicate_keys_stop_the_run(spark, tables, scratch):
    doubled = StateTables(tables.listener_state.union(tables.listener_state.limit(1)), tables.station_track_state,
                          tables.listen_counts, tables.track_totals, tables.track_listener_totals)
    store = SnapshotStore(spark, scratch)
    with pytest.raises(DuplicateKeys):
        runner.run_daily(doubled, AS_OF, store)
    assert store.published_run(AS_OF) is None


def test_schema_mismatch_stops_the_run(spark, tables, scratch):
    broken = StateTables(tables.listener_state, tables.station_track_state,
                         tables.listen_counts.withColumn("startdate", F.col("startdate").cast("timestamp")),
                         tables.track_totals, tables.track_listener_totals)
    with pytest.raises(SchemaMismatch, match="startdate"):
        runner.run_daily(broken, AS_OF, SnapshotStore(spark, scratch))


def test_failed_step_leaves_published_tables(spark, tables, scratch):
    store = SnapshotStore(spark, scratch)
    first = runner.run_daily(tables, AS_OF, store)
    failing = StateTables(tables.listener_state, tables.station_track_state, tables.listen_counts,
                          tables.track_totals.withColumn("current_month_users", F.raise_error(F.lit("stop"))),
                          tables.track_listener_totals)
    with pytest.raises(Exception):
        runner.run_daily(failing, AS_OF, store, check=False)
    assert store.published_run(AS_OF) == first.run_id


@pytest.mark.parametrize("left_behind", ["nothing", "listeners", "listeners_and_partial_stations", "both"])
def test_resume_gives_the_uninterrupted_tables(spark, tables, expected, scratch, left_behind):
    store = SnapshotStore(spark, scratch)
    run = store.new_run_id()
    if left_behind != "nothing":
        rolled = rollover_listeners(tables.listener_state, tables.listen_counts, AS_OF)
        store.stage(score_listeners(rolled, tables.track_listener_totals), AS_OF, run, runner.LISTENERS)
        runner.mark_checked(store, tables, AS_OF, run)
    if left_behind == "listeners_and_partial_stations":
        spark.range(1).write.parquet(store.table_path(AS_OF, run, runner.STATIONS) + "/part-0")
    if left_behind == "both":
        listeners = store.read_staged(AS_OF, run, runner.LISTENERS)
        store.stage(runner.stations_after(tables, listeners, AS_OF), AS_OF, run, runner.STATIONS)
    result = runner.resume_daily(tables, AS_OF, store)
    assert (rows(result.listeners), rows(result.stations)) == expected
    again = runner.resume_daily(tables, AS_OF, store)
    assert again.run_id == result.run_id


def test_backfill_chains_runs(spark, tables, scratch):
    first, last = AS_OF - timedelta(days=2), AS_OF
    result = runner.backfill(tables, first, last, SnapshotStore(spark, scratch + "/fill"))
    current = tables
    day = first
    while day <= last:
        listeners, stations = daily_maintenance(current, day)
        current = StateTables(listeners, stations, tables.listen_counts, tables.track_totals,
                              tables.track_listener_totals)
        day += timedelta(days=1)
    assert rows(result.listeners) == rows(current.listener_state)
    assert rows(result.stations) == rows(current.station_track_state)


def test_backfill_of_one_day_is_the_daily_run(spark, tables, expected, scratch):
    result = runner.backfill(tables, AS_OF, AS_OF, SnapshotStore(spark, scratch))
    assert rows(result.listeners) == expected[0]


def test_backfill_resumes_after_a_stop(spark, tables, scratch):
    store = SnapshotStore(spark, scratch)
    runner.backfill(tables, AS_OF - timedelta(days=1), AS_OF - timedelta(days=1), store)
    done = store.published_run(AS_OF - timedelta(days=1))
    result = runner.backfill(tables, AS_OF - timedelta(days=1), AS_OF, store)
    assert store.published_run(AS_OF - timedelta(days=1)) == done
    reference = runner.backfill(tables, AS_OF - timedelta(days=1), AS_OF, SnapshotStore(spark, scratch + "/ref"))
    assert rows(result.listeners) == rows(reference.listeners)


def test_snapshot_of_a_date_is_replaced_as_a_whole(spark, tiny_dir, expected, scratch):
    from spinrate.jobs.daily import write_state_snapshot

    first = write_state_snapshot(spark, tiny_dir, AS_OF, store_root=scratch)
    store = SnapshotStore(spark, scratch)
    first_run = store.published_run(AS_OF)
    again = write_state_snapshot(spark, tiny_dir, AS_OF, store_root=scratch)
    assert store.published_run(AS_OF) != first_run
    assert rows(again) == rows(first) == expected[0]
    assert store.is_complete(AS_OF, first_run, runner.LISTENERS)


def test_command_line_daily_run(spark, tiny_dir, expected, scratch):
    from spinrate.__main__ import main

    main(["daily", "--tables", tiny_dir, "--state", scratch, "--as-of", AS_OF.isoformat()])
    assert rows(SnapshotStore(spark, scratch).read("station_track_state", AS_OF)) == expected[1]


def test_continue_on_error_keeps_a_failed_steps_table(spark, tables, scratch):
    from spinrate.plans.maintenance import rollover_listeners, rollover_stations, score_listeners

    failing = StateTables(tables.listener_state, tables.station_track_state, tables.listen_counts,
                          tables.track_totals.withColumn("current_month_users",
                                                         F.raise_error(F.lit("stop")).cast("long")),
                          tables.track_listener_totals)
    result = runner.run_daily(failing, AS_OF, SnapshotStore(spark, scratch), on_error="continue")
    assert result.failed_steps == ("score_stations",)
    rolled = rollover_listeners(tables.listener_state, tables.listen_counts, AS_OF)
    # stations keep their rolled values and old scores; listeners are rolled and scored
    assert rows(result.stations) == rows(rollover_stations(tables.station_track_state, rolled, AS_OF))
    assert rows(result.listeners) == rows(score_listeners(rolled, tables.track_listener_totals))


def test_continue_on_error_with_every_step_passing_equals_the_plain_run(spark, tables, expected, scratch):
    result = runner.run_daily(tables, AS_OF, SnapshotStore(spark, scratch), on_error="continue")
    assert result.failed_steps == ()
    assert (rows(result.listeners), rows(result.stations)) == expected


def test_resume_ignores_what_a_failed_check_or_other_weights_left(spark, tables, expected, scratch):
    store = SnapshotStore(spark, scratch)
    doubled = StateTables(tables.listener_state.union(tables.listener_state.limit(5)), tables.station_track_state,
                          tables.listen_counts, tables.track_totals, tables.track_listener_totals)
    with pytest.raises(Exception):
        runner.run_daily(doubled, AS_OF, store)
    run = store.new_run_id()
    store.stage(tables.listener_state, AS_OF, run, runner.LISTENERS)
    runner.mark_checked(store, tables, AS_OF, run, EvidenceWeights(constant=5))
    result = runner.resume_daily(tables, AS_OF, store)
    assert (rows(result.listeners), rows(result.stations)) == expected


def test_a_step_that_fails_while_writing_is_reported_with_its_error(spark, tables, scratch):
    store = SnapshotStore(spark, scratch)
    real = store.stage

    def stage(df, as_of, run_id, table):
        if table == runner.STATIONS and not marks:
            marks.append(run_id)
            spark.range(1).write.parquet(store.table_path(as_of, run_id, table) + "/part")
            raise RuntimeError("lost while writing")
        return real(df, as_of, run_id, table)

    marks = []
    store.stage = stage
    result = runner.run_daily(tables, AS_OF, store, on_error="continue")
    assert result.failed_steps == ("score_stations",)
    assert result.errors == {"score_stations": "lost while writing"}
    assert store.published_run(AS_OF) == result.run_id != marks[0]
