"""Catalog tables addressed by database and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinrate.schema import TABLE_SCHEMAS, check_schema


class MissingTable(LookupError):
    """A database or table named by the caller does not exist."""


def read_table(spark: SparkSession, qualified_name: str, table: str | None = None) -> DataFrame:
    """Scan a catalog table by ``database.table`` name; the two parts may be any database.

    When ``table`` names one of the known tables, its declared columns are
    checked and selected.
    """
    parts = qualified_name.split(".")
    if len(parts) >= 2:
        database = ".".join(parts[:-1])
        if not spark.catalog.databaseExists(database):
            raise MissingTable(f"database {database!r} does not exist (table {qualified_name!r})")
    if not spark.catalog.tableExists(qualified_name):
        raise MissingTable(f"table {qualified_name!r} does not exist")
    df = spark.table(qualified_name)
    if table is not None:
        schema = TABLE_SCHEMAS[table]
        check_schema(df, schema, qualified_name)
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_state_tables(spark: SparkSession, listener_table: str, station_table: str) -> tuple[DataFrame, DataFrame]:
    """Both state tables of one run, each resolved by its own qualified name."""
    return (
        read_table(spark, listener_table, "listener_state"),
        read_table(spark, station_table, "station_track_state"),
    )
