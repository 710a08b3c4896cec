"""State tables kept in a relational database, read and replaced over JDBC.

Connection settings and credentials always come from the caller.

Reads are split into parallel ranges of a numeric column: Spark opens one
connection per range, and the first and last ranges are open-ended (the
first also takes NULLs), so every row is read exactly once whatever the
bounds. Without a split column a table is read by a single task.

Publishing never truncates a table the job may still be reading. The new
rows are first written to Parquet (cutting the lineage back to the
database), loaded into a staging table, and then, inside one database
transaction, the targets' rows are deleted and re-inserted from staging with
``INSERT ... SELECT``. The target tables keep their definitions, several
targets are replaced together, and a failure before the commit leaves every
target with its old rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Connection:
    """Where a database is and how to log in; supplied by the caller."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, **dict(self.properties)}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def column_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**conn.options()).option("dbtable", query).load().first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, conn: Connection, table: str, partition_column: str | None = None,
              num_partitions: int = 16, lower=None, upper=None, schema: T.StructType | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when given.

    ``schema`` fixes the Spark types of the listed columns (for example
    bigint ids where the database declares NUMERIC); other columns keep the
    type mapped from the database.
    """
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if schema is not None:
        reader = reader.option("customSchema", _ddl(schema))
    if partition_column:
        if lower is None or upper is None:
            lo, hi = column_bounds(spark, conn, table, partition_column)
            lower = lo if lower is None else lower
            upper = hi if upper is None else upper
        if lower is not None and upper is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower)).option("upperBound", str(upper))
                      .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


class _Database:
    """A driver-side connection for the few statements publishing needs."""

    def __init__(self, spark: SparkSession, conn: Connection):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in conn.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in conn.properties:
            jvm.java.lang.Class.forName(conn.properties["driver"])
        self._conn = jvm.java.sql.DriverManager.getConnection(conn.url, props)

    def run_in_transaction(self, statements: list[str]) -> None:
        self._conn.setAutoCommit(False)
        try:
            stmt = self._conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            self._conn.commit()
        except Exception:
            self._conn.rollback()
            raise
        finally:
            self._conn.setAutoCommit(True)

    def drop_table(self, table: str) -> None:
        stmt = self._conn.createStatement()
        stmt.executeUpdate(f"DROP TABLE {table}")

    def close(self) -> None:
        self._conn.close()


def publish_jdbc(spark: SparkSession, conn: Connection, tables: Mapping[str, DataFrame], stage_dir: str,
                 batch_size: int = 10_000) -> None:
    """Replace the rows of each target table (name -> new rows) in one transaction.

    ``stage_dir`` is a new folder on shared storage for the Parquet copies.
    """
    run = uuid.uuid4().hex[:8]
    staged = {}
    for target, df in tables.items():
        path = f"{stage_dir.rstrip('/')}/{target.replace('.', '_')}"
        df.write.mode("errorifexists").parquet(path)
        staged[target] = spark.read.parquet(path)
    staging_names = {target: f"{target}_staging_{run}" for target in tables}
    db = _Database(spark, conn)
    created = []
    try:
        for target, df in staged.items():
            (df.write.format("jdbc").options(**conn.options()).option("dbtable", staging_names[target])
             .option("batchsize", str(batch_size)).mode("errorifexists").save())
            created.append(staging_names[target])
        statements = []
        for target, df in staged.items():
            cols = ", ".join(df.columns)
            statements.append(f"DELETE FROM {target}")
            statements.append(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging_names[target]}")
        db.run_in_transaction(statements)
    finally:
        for name in created:
            db.drop_table(name)
        db.close()


def write_jdbc(spark: SparkSession, df: DataFrame, conn: Connection, table: str, stage_dir: str) -> None:
    """Replace one database table's rows with ``df``, staged as :func:`publish_jdbc` does."""
    publish_jdbc(spark, conn, {table: df}, stage_dir)
