"""The daily run kept current while fact rows keep arriving.

The day starts with an ordinary daily run over the facts at hand. It
also stores each listener's sums over these facts, so that they are read once
a day. After that, each micro-batch of arriving fact rows re-rolls only what it
touches: the listener rows whose keys have new daily facts in the window,
rolled from the day's starting state with the stored sums and the facts that
arrived since, and the station rows of those listeners, rolled up from the
current listener rows; both are then rescored. The changed rows are appended to a change log keyed by batch id,
and the current tables are the start-of-day snapshot overlaid with the
newest change of each key. After every batch they equal a daily run over
the starting facts plus everything that has arrived.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.operators.counters import recent_buckets
from spinrate.operators.keyed import apply_changes
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans import runner
from spinrate.plans.maintenance import (
    LISTENER_ROLLED,
    StateTables,
    listener_rollover_values,
    roll_listeners_to,
    rollover_stations,
    score_listeners,
    score_stations,
)
from spinrate.schema import LISTEN_COUNTS_SCHEMA, LISTENER_KEY, STATION_KEY
from spinrate.sources.snapshots import SUCCESS, SnapshotStore
from spinrate.streaming.feeds import BATCH, read_feed

FACT_COLUMNS = [f.name for f in LISTEN_COUNTS_SCHEMA.fields]


@dataclass(frozen=True)
class LiveTables:
    listeners: DataFrame
    stations: DataFrame


class LiveMaintenance:
    """State of one day's continuous maintenance below ``root``."""

    def __init__(self, spark: SparkSession, tables: StateTables, as_of: date, root: str,
                 weights: EvidenceWeights = DEFAULT_WEIGHTS):
        self.spark = spark
        self.tables = tables
        self.as_of = as_of
        self.root = root.rstrip("/")
        self.weights = weights
        store = SnapshotStore(spark, f"{self.root}/start")
        self.fs = store.fs
        self.start = runner.resume_daily(tables, as_of, store, weights)
        self.start_sums = self._stored_sums()

    def _stored_sums(self) -> DataFrame:
        """Sums over the starting facts, from the first attempt that wrote them to the end."""
        sums = listener_rollover_values(self.tables.listen_counts, self.as_of)
        folder = self._log("start_sums")
        done = [n for n in self.fs.list_names(folder) if self.fs.exists(f"{folder}/{n}/{SUCCESS}")]
        if not done:
            done = [SnapshotStore.new_run_id()]
            sums.write.parquet(f"{folder}/{done[0]}")
        return self.spark.read.schema(sums.schema).parquet(f"{folder}/{done[0]}")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_log(self, name: str, upto: int | None, schema: T.StructType) -> DataFrame | None:
        if not self.fs.exists(self._log(name)):
            return None
        with_batch = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])
        log = self.spark.read.schema(with_batch).parquet(self._log(name))
        if upto is not None:
            log = log.filter(F.col(BATCH) <= upto)
        return log

    def _current(self, base: DataFrame, name: str, keys, upto: int | None) -> DataFrame:
        log = self._read_log(name, upto, base.schema)
        if log is None:
            return base
        others = [c for c in base.columns if c not in keys]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("__v")).select(
            *keys, "__v.*")
        return apply_changes(base, newest.select(*base.columns), keys)

    def current(self, upto: int | None = None) -> LiveTables:
        return LiveTables(
            self._current(self.start.listeners, "listener_changes", LISTENER_KEY, upto),
            self._current(self.start.stations, "station_changes", STATION_KEY, upto),
        )

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self._log(name)))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.select(*FACT_COLUMNS), "arrived_facts", batch_id)
        arrived = self._read_log("arrived_facts", batch_id, LISTEN_COUNTS_SCHEMA).select(*FACT_COLUMNS)
        touched = recent_buckets(batch.select(*FACT_COLUMNS), self.as_of).select(*LISTENER_KEY).distinct()
        start_listeners = self.tables.listener_state.join(touched, list(LISTENER_KEY), "left_semi")
        sums = self.start_sums.unionByName(listener_rollover_values(arrived, self.as_of))
        sums = sums.join(touched, list(LISTENER_KEY), "left_semi").groupBy(*LISTENER_KEY).agg(
            *[F.sum(c).alias(c) for c in LISTENER_ROLLED])
        rolled = roll_listeners_to(start_listeners, sums, self.as_of)
        changed_listeners = score_listeners(rolled, self.tables.track_listener_totals, self.weights)
        self._write(changed_listeners, "listener_changes", batch_id)

        stations = touched.select(*STATION_KEY).distinct()
        listeners_now = self._current(self.start.listeners, "listener_changes", LISTENER_KEY, batch_id)
        start_stations = self.tables.station_track_state.join(stations, list(STATION_KEY), "left_semi")
        rolled_stations = rollover_stations(
            start_stations, listeners_now.join(stations, list(STATION_KEY), "left_semi"), self.as_of)
        self._write(score_stations(rolled_stations, self.tables.track_totals, self.weights),
                    "station_changes", batch_id)


def stream_daily_maintenance(spark: SparkSession, tables: StateTables, facts_feed: str, as_of: date,
                             root: str, files_per_batch: int | None = None,
                             weights: EvidenceWeights = DEFAULT_WEIGHTS,
                             state_partitions: int | None = None) -> LiveTables:
    """Keep the run date's listener and station tables current as fact files arrive.

    Runs until the files present now are processed and returns the current tables.
    """
    live = LiveMaintenance(spark, tables, as_of, root, weights)
    feed = read_feed(spark, facts_feed, LISTEN_COUNTS_SCHEMA, files_per_batch, state_partitions)
    query = (feed.writeStream.foreachBatch(live.apply_batch)
             .option("checkpointLocation", f"{live.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return live.current()
