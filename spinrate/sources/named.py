"""Tables under lasting names, each replaced or extended as a whole.

Layout under a root folder::

    <root>/data/<name>-<version>/        Parquet, written once and never changed
    <root>/current/<name>/<version>      the folders that make up the table

A table's newest marker names its folders. It appears only after all of them
are written, so readers see the old table or the new one, and a failed job
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinrate.sources.snapshots import HadoopPaths, SnapshotStore


class NamedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopPaths(spark)

    def write(self, name: str, df: DataFrame) -> str:
        """Store rows for table ``name`` in a new folder; readers don't see them until ``publish``."""
        folder = f"{self.root}/data/{name}-{SnapshotStore.new_run_id()}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def publish(self, name: str, *folders: str) -> None:
        """Make ``folders`` the current content of table ``name``."""
        self.fs.write_text(f"{self.root}/current/{name}/{SnapshotStore.new_run_id()}", "\n".join(folders))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make the rows of ``df`` the whole table ``name``. Returns them, read back."""
        folder = self.write(name, df)
        self.publish(name, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, name: str) -> DataFrame:
        markers = [n for n in self.fs.list_names(f"{self.root}/current/{name}") if ".tmp-" not in n]
        if not markers:
            raise LookupError(f"no table {name} under {self.root}")
        return self.spark.read.parquet(*self.fs.read_text(f"{self.root}/current/{name}/{markers[-1]}").split("\n"))
