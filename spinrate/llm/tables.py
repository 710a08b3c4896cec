"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinrate.jobs import job_dir, table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Workspace:
    """A new folder of one run below the cluster's shared folder.

    ``keep`` writes a table there and reads it back, which computes it once
    for all its readers and cuts its lineage durably: the rows survive the
    loss of any executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = job_dir(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        path = f"{self.path}/{self._tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
