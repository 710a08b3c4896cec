"""Parquet tables: declared-schema reads, snapshot writes and partitioned facts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.schema import LISTEN_COUNTS_SCHEMA, TABLE_SCHEMAS, check_schema

FACT_PARTITIONS = ("date_type", "startdate")
# Up to so many footers are read faster at once than by starting tasks for them.
FEW_FILES = 64


def partition_columns(root: str, file: str) -> set[str]:
    """Names of the partition folders between ``root`` and a file below it."""
    return {part.split("=", 1)[0] for part in file.split(root.rstrip("/").rsplit("/", 1)[-1], 1)[-1].split("/") if "=" in part}


def _stored_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The schema in the footer of each file in the column ``file``."""
    for batch in batches:
        schemas = []
        for uri in batch.column("file").to_pylist():
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                schemas.append(str(pq.read_schema(file).remove_metadata()))
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(schemas, pa.string())], ["file", "stored"])


def _readable_in_tasks(uri: str) -> bool:
    """False for stores that only Spark's own readers know."""
    try:
        store, path = fs.FileSystem.from_uri(uri)
        return store.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def _files_by_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different schema among the footers of ``files``.

    The footers of many files are read in tasks, which return the different
    schemas only.
    """
    if len(files) < 2:
        return []
    if len(files) > FEW_FILES and _readable_in_tasks(files[0]):
        names = spark.createDataFrame(pa.table({"file": files}))
        names = names.repartition(min(len(files), 4 * spark.sparkContext.defaultParallelism))
        stored = names.mapInArrow(_stored_schemas, "file string, stored string")
        return [row.file for row in stored.groupBy("stored").agg(F.min("file").alias("file")).collect()]

    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def stored_in(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return str(reader.getFileMetaData().getSchema().toString())
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=32) as pool:
        return list(dict(zip(pool.map(stored_in, files), files, strict=True)).values())


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read Parquet with a declared schema, failing on a missing or mistyped column of any file.

    The stored schemas come from the file footers only; rows are then read
    with the declared schema, so nothing is inferred, cast or trimmed and
    extra stored columns are dropped.
    """
    stored = spark.read.parquet(path)
    check_schema(stored, schema, table)
    for uri in _files_by_schema(spark, stored.inputFiles()):
        example = unquote(uri)
        # Partition columns are in the folder names, not in the files.
        present = set(spark.read.parquet(example).columns)
        inner = T.StructType([f for f in schema.fields if f.name in present or f.name not in partition_columns(path, example)])
        check_schema(spark.read.parquet(example), inner, f"{table} ({example})")
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def load_listen_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, LISTEN_COUNTS_SCHEMA, "listen_counts")


def read_named_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return read_declared(spark, path, TABLE_SCHEMAS[name], name)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table as Parquet. The default never replaces existing files."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned_facts(df: DataFrame, path: str, replace_partitions: bool = False) -> str:
    """Store facts partitioned by grain and start date.

    Rows are brought together by grain and date, and large days are split by
    size, so a day gets as many tasks and files as its rows need, and small
    days one each.

    With ``replace_partitions`` only the (date_type, startdate) partitions
    present in ``df`` are replaced (dynamic partition overwrite); all other
    partitions stay untouched. Otherwise the folder must be new or is added to.
    """
    writer = df.hint("rebalance", *FACT_PARTITIONS).write.partitionBy(*FACT_PARTITIONS)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
    return path


def read_partitioned_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read partitioned facts back with the declared types and column order.

    Filters on ``date_type`` and ``startdate`` prune partitions at planning time.
    """
    return (
        spark.read.schema(LISTEN_COUNTS_SCHEMA)
        .option("basePath", path)
        .parquet(path)
        .select(*[f.name for f in LISTEN_COUNTS_SCHEMA.fields])
    )
