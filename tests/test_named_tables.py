"""Rebuilt tables, read back by name."""

from datetime import date

import pytest

from builders import AS_OF, fact_row, facts, listener_row, listeners, station_row, stations
from spinrate.jobs import facts as jobs
from spinrate.jobs import load, named_tables
from spinrate.operators.copies import COPIES_AT_ONCE, repeated
from spinrate.schema import BUCKET_KEY, LISTENER_KEY, STATION_KEY


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def tables_dir(spark, scratch):
    """Listener 1 has state, listener 2 only facts; station 2 has listeners but no state."""
    yesterday = date(2026, 11, 29)
    tables = {
        "listen_counts": facts(spark, [
            fact_row(1, AS_OF, 1, 5), fact_row(1, AS_OF, 1, 5), fact_row(2, AS_OF, 2, 7, skips_count=3),
            fact_row(1, AS_OF, 50, 2), fact_row(1, AS_OF, 3, -1)]),
        "listener_state": listeners(spark, [listener_row(1, yesterday), listener_row(3, yesterday, station=2, current_week_plays=4)]),
        "station_track_state": stations(spark, [station_row(yesterday)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


@pytest.mark.parametrize("job, name, expected", [
    (jobs.compact_listen_counts, "listen_counts", [(1, 3, -1), (1, 1, 10), (1, 50, 2), (2, 2, 7)]),
    (jobs.purge_expired_facts, "listen_counts", [(1, 1, 5), (1, 1, 5), (1, 3, -1), (2, 2, 7)]),
    (jobs.validate_listen_counts, "valid_listen_counts", [(1, 1, 5), (1, 50, 2), (2, 2, 7)]),
    (jobs.validate_listen_counts, "quarantined_listen_counts", [(1, 1, 5), (1, 3, -1)]),
])
def test_fact_tables_are_replaced(spark, tables_dir, scratch, job, name, expected):
    kwargs = {} if job is jobs.compact_listen_counts else {"as_of": AS_OF}
    for _ in range(2):
        job(spark, tables_dir, root=scratch, **kwargs)
        table = named_tables(spark, scratch).read(name)
        found = [(r.user_id, (AS_OF - r.startdate).days, r.streams_count) for r in table.collect()]
        assert sorted(found) == sorted(expected)
    assert ("reason" in table.columns) == name.startswith("quarantined")


def test_context_tables_are_replaced(spark, tables_dir, scratch):
    for _ in range(2):
        jobs.rebuild_track_totals(spark, tables_dir, AS_OF, scratch)
        jobs.rebuild_track_listener_totals(spark, tables_dir, AS_OF, scratch)
        (track,) = named_tables(spark, scratch).read("track_totals").collect()
        assert (track.current_month_users, track.current_month_skipusers) == (2, 1)
        found = named_tables(spark, scratch).read("track_listener_totals").collect()
        assert sorted((r.user_id, r.current_month_plays, r.current_month_skips) for r in found) == [(1, 9, 0), (2, 7, 3)]


def test_missing_state_is_appended(spark, tables_dir, scratch):
    for _ in range(2):
        (listener,) = jobs.seed_missing_listener_state(spark, tables_dir, AS_OF, scratch).collect()
        assert (listener.user_id, listener.state_date, listener.current_day_plays) == (2, AS_OF, 0)
        assert (listener.current_week_plays, listener.current_month_skips, listener.wilson_score) == (7, 3, None)
        (station,) = jobs.seed_missing_station_state(spark, tables_dir, AS_OF, scratch).collect()
        assert (station.station_id, station.current_week_plays, station.current_week_users) == (2, 4, 1)
        tables = named_tables(spark, scratch)
        assert sorted(r.user_id for r in tables.read("listener_state").select(*LISTENER_KEY).collect()) == [1, 2, 3]
        assert sorted(r.station_id for r in tables.read("station_track_state").select(*STATION_KEY).collect()) == [1, 2]


def test_a_failed_write_leaves_the_table(spark, scratch):
    tables = named_tables(spark, scratch)
    tables.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        tables.replace("numbers", spark.range(3).selectExpr("assert_true(id < 2, 'made up') AS id"))
    assert rows(tables.read("numbers")) == rows(spark.range(3))
    with pytest.raises(LookupError):
        tables.read("letters")


def test_frequent_rows_are_repeated_in_portions(spark):
    counted = spark.createDataFrame([(1, 2 * COPIES_AT_ONCE + 1), (2, 1), (3, 0), (4, None)], "id long, n long")
    found = repeated(counted, counted.n).groupBy("id").count().collect()
    assert sorted((r.id, r["count"]) for r in found) == [(1, 2 * COPIES_AT_ONCE + 1), (2, 1)]


def test_given_tables_stay(spark, tables_dir, scratch):
    before = rows(load(spark, tables_dir, "listen_counts"))
    jobs.compact_listen_counts(spark, tables_dir, scratch)
    assert rows(load(spark, tables_dir, "listen_counts")) == before
    assert named_tables(spark, scratch).read("listen_counts").groupBy(*BUCKET_KEY).count().filter("count > 1").isEmpty()
