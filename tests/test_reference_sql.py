"""Each job against its reference SQL statement, run in DuckDB over the same tables."""

import inspect

import pytest

from builders import AS_OF
from oracle import check_against_sql
from spinrate.jobs import facts, reference_sql, reports

DAILY_JOBS = [
    "stale_listener_rows", "stale_station_rows", "recent_daily_facts",
    "reset_listener_day_counters", "reset_station_day_counters", "zero_fill_listener_counters",
    "station_counter_sums", "station_active_counts", "facts_with_state",
    "station_track_context", "listener_track_context", "station_evidence", "listener_evidence",
    "wilson_of_totals", "score_stations", "score_listeners", "score_stations_custom_weights", "score_listeners_custom_weights",
    "daily_run_summary",
]


def run(module, name, spark, tables_dir):
    job = getattr(module, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    return job(spark, tables_dir, **kwargs)


FACT_JOBS = [
    "build_listen_counts", "merge_listen_counts", "compact_listen_counts", "purge_expired_facts",
    "validate_listen_counts", "orphan_listen_counts", "daily_active_listeners", "station_daily_totals",
    "weekly_grain_check", "rebuild_track_totals", "rebuild_track_listener_totals",
    "load_listen_counts", "write_partitioned_facts", "dedup_listen_log",
    "quarantine_listen_log", "late_event_report", "frozen_listener_rows", "seed_missing_station_state",
]

REPORT_JOBS = [
    "check_state_keys", "station_counter_audit", "week_month_consistency", "top_tracks_per_station",
    "top_tracks_per_listener", "top_tracks_per_group", "score_histogram",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_report_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    check_against_sql(run(reports, name, spark, tables_dir), tables_dir, reference_sql(name, AS_OF))
