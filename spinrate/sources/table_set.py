"""Tables that change together, under one root folder.

Layout::

    <root>/data/<name>-<version>/             Parquet, written once and never changed
    <root>/data/<name>/version=<version>/     the same, in folders by date, for the tables in FOLDERS
    <root>/versions/<version>                 where each table is, and notes, as JSON

A version appears in one step and only after all of its tables are written,
so readers see all changes of a job or none, and a failed job changes nothing.
Notes, such as the days a job has dealt with, become valid in the same step.

A table in folders takes each folder from the version that wrote it last, so a
job that changes a few days writes these and leaves all others where they are.
Spark sees the folders as partitions and reads only those a filter asks for.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.sources.parquet import FACT_PARTITIONS
from spinrate.sources.snapshots import HadoopPaths, SnapshotStore

# Tables stored in folders, and the columns these are named by.
FOLDERS = {"listen_counts": FACT_PARTITIONS}
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class TableSet:
    def __init__(self, spark: SparkSession, root: str, given: Callable[[str], DataFrame]):
        """``given`` reads a table by name that no job has changed yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = given
        self.fs = HadoopPaths(spark)

    def newest(self) -> str | None:
        versions = [n for n in self.fs.list_names(f"{self.root}/versions") if ".tmp-" not in n]
        return versions[-1] if versions else None

    def content(self, version: str | None) -> dict:
        if version is None:
            return {"tables": {}, "notes": {}}
        return json.loads(self.fs.read_text(f"{self.root}/versions/{version}"))

    def read(self, name: str) -> DataFrame:
        place = self.content(self.newest())["tables"].get(name)
        return self.open(name, place) if place else self.given(name)

    def open(self, name: str, place: str | dict) -> DataFrame:
        """The table at ``place``: a folder, or the version of each of its folders with the table's schema."""
        if isinstance(place, str):
            return self.spark.read.parquet(place)
        schema = T.StructType.fromJson(place["schema"])
        if not place["folders"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/data/{name}"
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        paths = [f"{base}/version={version}/{folder}" for folder, version in place["folders"].items()]
        return self.spark.read.schema(stored).option("basePath", base).parquet(*paths).select(*schema.names)

    def notes(self, name: str) -> list:
        return self.content(self.newest())["notes"].get(name, [])

    def change(self) -> Change:
        return Change(self)


class OutdatedChange(RuntimeError):
    """Another job published a version since this change began."""


class Change:
    """New versions of some tables, in preparation."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.base = tables.newest()
        self.version = SnapshotStore.new_run_id()
        self.places: dict[str, str | dict] = {}

    def keep(self, name: str, df: DataFrame, where: Column | None = None, gathered: bool = False) -> DataFrame:
        """Write a table of this change and read it back. Nobody else sees it before ``publish``.

        ``where`` is a condition on the columns that name the table's folders.
        It promises that ``df`` differs from the current table only in rows
        that meet it. Folders of other rows are then neither read nor written.
        ``gathered`` says that the rows of a folder are in few tasks already.
        """
        if name in FOLDERS:
            self.places[name] = self._write_folders(name, df, where, gathered)
        else:
            self.places[name] = f"{self.tables.root}/data/{name}-{self.version}"
            df.write.mode("errorifexists").parquet(self.places[name])
            return self.tables.spark.read.schema(df.schema).parquet(self.places[name])
        return self.tables.open(name, self.places[name])

    def _write_folders(self, name: str, df: DataFrame, where: Column | None, gathered: bool) -> dict:
        current = self.tables.content(self.base)["tables"].get(name)
        kept = {}
        if current and where is not None:
            kept = self._folders_outside(current, FOLDERS[name], where)
            df = df.filter(where)
        root = f"{self.tables.root}/data/{name}/version={self.version}"
        dealt = df if gathered else df.hint("rebalance", *FOLDERS[name])
        dealt.write.mode("errorifexists").partitionBy(*FOLDERS[name]).parquet(root)
        written = [""]
        for _ in FOLDERS[name]:
            written = [f"{path}/{folder}" for path in written for folder in self.tables.fs.list_names(root + path) if "=" in folder]
        return {"schema": df.schema.jsonValue(), "folders": kept | {path[1:]: self.version for path in written}}

    def _folders_outside(self, place: dict, by: tuple[str, ...], where: Column) -> dict[str, str]:
        """The current folders whose rows don't meet ``where``, with their versions."""
        values = [[unquote(part.split("=", 1)[1]) for part in folder.split("/")] for folder in place["folders"]]
        values = [[None if v == NULL_FOLDER else v for v in row] + [folder] for row, folder in zip(values, place["folders"], strict=True)]
        types = T.StructType.fromJson(place["schema"])
        names = self.tables.spark.createDataFrame(values, ", ".join(f"{c} string" for c in (*by, "__folder")))
        names = names.select(*[F.col(c).cast(types[c].dataType).alias(c) for c in by], "__folder")
        met = {row["__folder"] for row in names.filter(where).collect()}
        return {folder: version for folder, version in place["folders"].items() if folder not in met}

    def publish(self, *names: str, **notes: list) -> None:
        """Make the kept tables ``names`` and the notes current; all others stay as they are."""
        if self.tables.newest() != self.base:
            raise OutdatedChange(f"{self.tables.root} has a newer version than {self.base}")
        content = self.tables.content(self.base)
        content["tables"] |= {name: self.places[name] for name in names}
        content["notes"] |= notes
        self.tables.fs.write_text(f"{self.tables.root}/versions/{self.version}", json.dumps(content))
