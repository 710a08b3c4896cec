"""State tables kept as a dated log of the rows that each daily run changes.

The tables that the log begins with are never written again. A run adds the
new versions of the rows it changed, so a quiet day costs little, and the
current tables are the first ones with the newest version of each logged row.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.operators.keyed import apply_changes
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans.maintenance import StateTables, rolled_and_scored_listeners, stations_after
from spinrate.plans.runner import LISTENERS, STATIONS, TABLES
from spinrate.schema import LISTENER_KEY, STATION_KEY
from spinrate.sources.snapshots import SnapshotStore

KEYS = {LISTENERS: LISTENER_KEY, STATIONS: STATION_KEY}
OLD = "__old"


def _values(table: DataFrame, name: str) -> list[str]:
    return [c for c in table.columns if c not in KEYS[name] and c != OLD]


def _tracked(table: DataFrame, name: str) -> DataFrame:
    """The table with each row's values kept aside, so that the run's result needs no join with its input."""
    return table.withColumn(OLD, F.struct(*_values(table, name)))


def _changed(table: DataFrame, name: str) -> DataFrame:
    """Rows of a tracked table that a run has changed in any column; NULL equals only NULL.

    The row id, which is never negative, keeps the filter above the columns it
    compares. Below them it would work out the formula of the score once for
    each time that the formula uses its parts, and for every row.
    """
    changed = ~F.struct(*_values(table, name)).eqNullSafe(F.col(OLD)) & (F.monotonically_increasing_id() >= 0)
    return table.withColumn("__changed", changed).filter("__changed").drop(OLD, "__changed")


class StateLog:
    def __init__(self, first: StateTables, store: SnapshotStore):
        """``store`` holds the log of the changes to ``first``, one entry for each run date."""
        self.first = first
        self.store = store

    def changes(self, name: str, before: date | None = None) -> DataFrame:
        """The newest version of every row logged, with its ``change_date``."""
        columns = getattr(self.first, name).schema.fields
        logged = T.StructType([*columns, T.StructField("as_of", T.DateType()), T.StructField("run", T.StringType())])
        days = [day for day in self.store.published_dates() if before is None or day < before]
        folders = [self.store.table_path(day, self.store.published_run(day), name) for day in days]
        spark = self.store.spark
        log = spark.read.schema(logged).option("basePath", self.store.root).parquet(*folders) if folders else spark.createDataFrame([], logged)
        others = [c.name for c in columns if c.name not in KEYS[name]]
        newest = log.groupBy(*KEYS[name]).agg(F.max_by(F.struct(F.col("as_of").alias("change_date"), *others), "as_of").alias("__row"))
        return newest.select("__row.change_date", *KEYS[name], *[f"__row.{c}" for c in others])

    def current(self, name: str, before: date | None = None) -> DataFrame:
        """The whole table as the runs so far, or those before a date, left it."""
        table = getattr(self.first, name)
        return apply_changes(table, self.changes(name, before).select(*table.columns), KEYS[name])

    def run(self, as_of: date, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
        """The daily run for ``as_of``, logging changed rows only.

        The newest date can be repeated: its entry is replaced as a whole.
        """
        later = [day for day in self.store.published_dates() if day > as_of]
        if later:
            raise ValueError(f"runs up to {later[-1]} build on the state before {as_of}")
        run_id = self.store.new_run_id()
        listeners, stations = self.current(LISTENERS, before=as_of), self.current(STATIONS, before=as_of)
        tables = replace(self.first, listener_state=_tracked(listeners, LISTENERS), station_track_state=_tracked(stations, STATIONS))
        self.store.stage(_changed(rolled_and_scored_listeners(tables, as_of, weights), LISTENERS), as_of, run_id, LISTENERS)
        rolled = apply_changes(listeners, self.store.read_staged(as_of, run_id, LISTENERS), LISTENER_KEY)
        self.store.stage(_changed(stations_after(tables, rolled, as_of, weights), STATIONS), as_of, run_id, STATIONS)
        self.store.publish(as_of, run_id, TABLES)
