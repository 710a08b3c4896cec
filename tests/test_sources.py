"""Parquet, catalog and snapshot sources and sinks."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from builders import fact_row, facts
from spinrate.schema import LISTEN_COUNTS_SCHEMA, SchemaMismatch
from spinrate.sources.catalog import MissingTable, read_table
from spinrate.sources.parquet import (
    load_listen_counts,
    read_partitioned_facts,
    write_partitioned_facts,
)
from spinrate.sources.snapshots import SnapshotStore

AS_OF = date(2026, 11, 30)


def test_declared_schema_read_refuses_missing_and_mistyped_columns(spark, scratch):
    good = facts(spark, [fact_row(1, AS_OF, 0, 3)])
    good.withColumn("extra", F.lit("x")).write.parquet(f"{scratch}/extra")
    assert load_listen_counts(spark, f"{scratch}/extra").columns == [f.name for f in LISTEN_COUNTS_SCHEMA]
    good.drop("skips_count").write.parquet(f"{scratch}/missing")
    with pytest.raises(SchemaMismatch, match="skips_count"):
        load_listen_counts(spark, f"{scratch}/missing")
    good.withColumn("streams_count", F.col("streams_count").cast("int")).write.parquet(f"{scratch}/int")
    with pytest.raises(SchemaMismatch, match="streams_count"):
        load_listen_counts(spark, f"{scratch}/int")


@pytest.mark.parametrize("files", [3, 70])
def test_one_bad_file_among_many_is_found(spark, scratch, files):
    good = facts(spark, [fact_row(user, AS_OF, 0, 3) for user in range(files)])
    bad = {"missing": good.limit(1).drop("skips_count"), "int": good.limit(1).withColumn("skips_count", F.lit(1))}
    for name, rows in bad.items():
        folder = f"{scratch}/{name} 100%"
        good.repartition(files, "user_id").write.option("maxRecordsPerFile", 1).parquet(folder)
        assert load_listen_counts(spark, folder).count() == files
        rows.write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch, match="skips_count"):
            load_listen_counts(spark, folder)


def test_declared_schema_read_keeps_values_as_stored(spark, scratch):
    rows = [fact_row(1, AS_OF, 0, 3, grain=" d"), fact_row(1, AS_OF, 0, 3, grain=" d"), fact_row(2, AS_OF, 5, None)]
    facts(spark, rows).write.parquet(f"{scratch}/f")
    back = load_listen_counts(spark, f"{scratch}/f").collect()
    assert sorted(r.date_type for r in back) == [" d", " d", "D"]
    assert sorted((r.streams_count is None) for r in back) == [False, False, True]


def test_partitioned_facts_round_trip_and_day_replacement(spark, scratch):
    path = f"{scratch}/facts"
    rows = [fact_row(1, AS_OF, age, plays) for age, plays in [(0, 1), (0, 1), (1, 2), (2, 3)]]
    rows.append(fact_row(1, AS_OF, 0, 7, grain="W"))
    write_partitioned_facts(facts(spark, rows), path)
    back = read_partitioned_facts(spark, path)
    assert back.schema == LISTEN_COUNTS_SCHEMA
    assert sorted(back.collect()) == sorted(facts(spark, rows).collect())
    # replace the daily partition of one day only
    write_partitioned_facts(facts(spark, [fact_row(1, AS_OF, 0, 9)]), path, replace_partitions=True)
    after = sorted((r.date_type, r.startdate, r.streams_count) for r in read_partitioned_facts(spark, path).collect())
    assert after == sorted([("D", AS_OF, 9), ("D", date(2026, 11, 29), 2), ("D", date(2026, 11, 28), 3),
                            ("W", AS_OF, 7)])
    pruned = read_partitioned_facts(spark, path).filter((F.col("date_type") == "D") & (F.col("startdate") > date(2026, 11, 28)))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "startdate" in plan


def test_catalog_tables_by_qualified_name(spark, scratch):
    facts(spark, [fact_row(1, AS_OF, 0, 3)]).write.parquet(f"{scratch}/t")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cat_a LOCATION '{scratch}/cat_a.db'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS cat_a.listen_counts USING parquet LOCATION '{scratch}/t'")
    assert read_table(spark, "cat_a.listen_counts", "listen_counts").count() == 1
    with pytest.raises(MissingTable, match="cat_missing"):
        read_table(spark, "cat_missing.listen_counts")
    with pytest.raises(MissingTable, match="cat_a.nothing"):
        read_table(spark, "cat_a.nothing")


def test_snapshot_publication_is_all_or_nothing(spark, scratch):
    store = SnapshotStore(spark, scratch)
    run = store.new_run_id()
    df = spark.range(3)
    store.stage(df, AS_OF, run, "a")
    with pytest.raises(RuntimeError):
        store.publish(AS_OF, run, ["a", "b"])
    assert store.published_run(AS_OF) is None
    store.stage(df, AS_OF, run, "b")
    store.publish(AS_OF, run, ["a", "b"])
    assert store.published_run(AS_OF) == run
    newer = store.new_run_id()
    store.stage(spark.range(5), AS_OF, newer, "a")
    store.stage(spark.range(5), AS_OF, newer, "b")
    assert store.read("a", AS_OF).count() == 3
    store.publish(AS_OF, newer, ["a", "b"])
    assert store.read("a").count() == 5
    with pytest.raises(Exception):
        store.stage(df, AS_OF, newer, "a")
    assert os.path.isdir(store.run_dir(AS_OF, run))


def test_small_days_are_written_as_one_file_each(spark, scratch):
    rows = [fact_row(u, AS_OF, age, 1) for u in range(1, 40) for age in (0, 1)]
    path = f"{scratch}/facts"
    write_partitioned_facts(facts(spark, rows).repartition(6), path)
    files = [os.path.dirname(f) for f in spark.read.parquet(path).inputFiles()]
    assert len(files) == len(set(files)) == 2


def test_jdbc_column_types_are_declared_from_the_schema():
    from spinrate.sources.jdbc import _ddl
    from spinrate.schema import TRACK_TOTALS_SCHEMA

    assert _ddl(TRACK_TOTALS_SCHEMA) == ("group_id BIGINT, track_id BIGINT, current_month_users BIGINT, "
                                         "current_month_skipusers BIGINT")


def test_every_file_of_a_table_must_have_the_declared_columns(spark, scratch):
    good = facts(spark, [fact_row(1, AS_OF, 0, 3)])
    for number, bad in enumerate((good.drop("skips_count"), good.withColumn("skips_count", F.col("skips_count").cast("int")))):
        folder = f"{scratch}/{number}"
        good.write.mode("append").parquet(folder)
        bad.write.mode("append").parquet(folder)
        with pytest.raises(Exception, match="skips_count"):
            load_listen_counts(spark, folder)
