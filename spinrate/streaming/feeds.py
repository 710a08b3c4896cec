"""Structured Streaming jobs over the listening-event feed and the daily facts.

Every job reads a folder of Parquet files as a stream and writes Parquet keyed
by micro-batch id, so a restarted query replays a batch into the same place
and neither loses nor double-counts rows.

Counts over the event feed are kept by period, a UTC day or hour. On-time
events are stored as they arrive. A period closes when the feed's arrivals
have passed the period's deadline; then its events are counted and the counts
appended. If a later batch still brings on-time events of a closed period, as
files that overlap in arrival time do, the period is counted anew, and its
newest counts stand. The result is the closed periods plus a count of the open
ones, so an event whose clock runs ahead is simply in a period that stays open
for longer, and all its copies meet there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spinrate.functions.actions import is_counted_action, normalized_action
from spinrate.functions.dates import (
    MICROS_PER_DAY,
    end_of_utc_day_plus,
    end_of_utc_hour_plus,
    utc_date,
    utc_hour_start,
)
from spinrate.operators.counters import recent_buckets, trailing_sums
from spinrate.operators.events import ON_TIME_DAYS
from spinrate.schema import (
    ACTION_MEASURE,
    ACTIONS,
    FACT_MEASURES,
    LISTEN_COUNTS_SCHEMA,
    LISTEN_LOG_SCHEMA,
    LISTENER_KEY,
    METRICS,
    counter,
)
from spinrate.sources.snapshots import HadoopPaths

BATCH = "batch_id"
EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its state and writes its result."""

    checkpoint: str
    sink: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/sink")


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """The session a stream is built in.

    A stream keeps as many state partitions as shuffle partitions at its
    first run, for good. ``state_partitions`` sets that number in a child
    session, leaving the caller's session settings alone.
    """
    if not state_partitions:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def read_feed(spark: SparkSession, folder: str, schema=LISTEN_LOG_SCHEMA, files_per_batch: int | None = None,
              state_partitions: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest files first."""
    reader = stream_session(spark, state_partitions).readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(sink))
    return write


def run_to_end(query_df: DataFrame, paths: StreamPaths, output_mode: str = "update",
               available_now: bool = True, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start ``query_df`` into the batch-keyed sink; with ``available_now`` wait until all input is processed."""
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_batch_writer(paths.sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written to ``path`` so far; no rows if it has written nothing."""
    if not HadoopPaths(spark).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_rows(spark: SparkSession, sink: str, keys, columns, schema: T.StructType) -> DataFrame:
    """The newest version of each key written to a batch-keyed sink."""
    stored = stored_rows(spark, sink, T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    others = [c for c in columns if c not in keys]
    newest = F.max_by(F.struct(*others), F.col(BATCH))
    return stored.groupBy(*keys).agg(newest.alias("__v")).select(*keys, "__v.*").select(*columns)


# Counts by period

EVENT_COLUMNS = ["event_id", "event_ts", "group_id", "station_id", "track_id", "user_id", "action"]
EVENT_SCHEMA = T.StructType([LISTEN_LOG_SCHEMA[c] for c in EVENT_COLUMNS]
                            + [T.StructField("deadline", T.LongType()), T.StructField("day", T.DateType()),
                               T.StructField(BATCH, T.LongType())])


def _write_batch(df: DataFrame, path: str, *partitions: str) -> None:
    """Write one micro-batch, in place of what an earlier attempt at it wrote."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, *partitions).parquet(path)


@dataclass(frozen=True)
class PeriodCounts:
    """Counts over periods of the feed, kept under ``root``.

    ``deadline`` gives the last arrival, in epoch microseconds, that counts
    for an event's period; ``count`` turns distinct events into result rows,
    each of one period, and keeps its ``deadline``, which tells periods apart.
    No deadline is more than ``reach`` days after the day of its event, so
    only the days that can matter are read.
    """

    root: str
    deadline: Callable[[], Column]
    count: Callable[[DataFrame], DataFrame]
    reach: int

    def _events(self, spark: SparkSession, since: int = 0, until: int | None = None) -> DataFrame:
        """Stored events, at least those with deadlines from ``since`` to ``until``, in epoch microseconds."""
        events = stored_rows(spark, f"{self.root}/events", EVENT_SCHEMA)
        events = events.filter(F.col("day") >= F.lit(EPOCH + timedelta(days=since // MICROS_PER_DAY - self.reach)))
        return events if until is None else events.filter(F.col("day") <= F.lit(EPOCH + timedelta(days=until // MICROS_PER_DAY)))

    def _arrived(self, files: HadoopPaths, before: int | None = None) -> int:
        """The latest arrival in all batches, or in those before one."""
        done = [n for n in files.list_names(f"{self.root}/arrived") if ".tmp-" not in n]
        done = [n for n in done if before is None or int(n) < before]
        return int(files.read_text(f"{self.root}/arrived/{done[-1]}")) if done else 0

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's events, then count the periods that closed with it."""
        spark = batch.sparkSession
        files = HadoopPaths(spark)
        kept = batch.withColumn("deadline", self.deadline()).filter(F.unix_micros("received_ts") <= F.col("deadline"))
        kept = kept.select(*EVENT_COLUMNS, "deadline", utc_date("event_ts").alias("day"), F.lit(batch_id).alias(BATCH))
        _write_batch(kept, f"{self.root}/events", "day")
        before = self._arrived(files, batch_id)
        now = max(before, batch.agg(F.max(F.unix_micros("received_ts"))).first()[0] or 0)
        mine = stored_rows(spark, f"{self.root}/events", EVENT_SCHEMA).filter((F.col(BATCH) == batch_id) & (F.col("deadline") < before))
        again = [row.deadline for row in mine.select("deadline").distinct().collect()]
        closes = (F.col("deadline") >= before) & (F.col("deadline") < now)
        events = self._events(spark, min([before, *again]), now)
        closed = events.filter(closes | F.col("deadline").isin(again))
        counted = self.count(closed.dropDuplicates(["event_id"]))
        _write_batch(counted.withColumn(BATCH, F.lit(batch_id)), f"{self.root}/closed")
        if not files.exists(f"{self.root}/arrived/{batch_id:020d}"):
            files.write_text(f"{self.root}/arrived/{batch_id:020d}", str(now))

    def result(self, spark: SparkSession) -> DataFrame:
        """The closed periods as they were last counted, and the open ones as they stand."""
        arrived = self._arrived(HadoopPaths(spark))
        still_open = self._events(spark, arrived).filter(F.col("deadline") >= arrived)
        counted = self.count(still_open.dropDuplicates(["event_id"]))
        schema = T.StructType(counted.schema.fields + [T.StructField(BATCH, T.LongType())])
        closed = stored_rows(spark, f"{self.root}/closed", schema)
        newest = closed.groupBy("deadline").agg(F.max(BATCH).alias(BATCH))
        return closed.join(newest, ["deadline", BATCH], "left_semi").drop(BATCH).unionByName(counted).drop("deadline")

    def run(self, spark: SparkSession, feed: DataFrame, checkpoint: str) -> DataFrame:
        (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.add)
         .trigger(availableNow=True).start().awaitTermination())
        return self.result(spark)


def _counted(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("user_id").isNotNull() & is_counted_action("action"))


# Daily facts from the feed

FACT_COLUMNS = [f.name for f in LISTEN_COUNTS_SCHEMA.fields]


def _daily_facts(events: DataFrame) -> DataFrame:
    counts = [F.count_if(normalized_action("action") == F.lit(a)).alias(m) for a, m in ACTION_MEASURE.items()]
    return (events.groupBy(*LISTENER_KEY, F.col("day").alias("startdate"), "deadline").agg(*counts)
            .withColumn("date_type", F.lit("D")).select(*FACT_COLUMNS, "deadline"))


def stream_listen_counts(spark: SparkSession, feed_dir: str, paths: StreamPaths,
                         lateness_days: int = ON_TIME_DAYS, files_per_batch: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Daily facts per listener and UTC day. Finished days are appended to ``closed`` in the sink."""
    feed = read_feed(spark, feed_dir, files_per_batch=files_per_batch, state_partitions=state_partitions)
    periods = PeriodCounts(paths.sink, lambda: end_of_utc_day_plus("event_ts", lateness_days), _daily_facts, lateness_days + 1)
    return periods.run(spark, _counted(feed), paths.checkpoint)


# Hourly plays per station

def _hourly_plays(events: DataFrame) -> DataFrame:
    hour = utc_hour_start("event_ts").alias("window_start")
    return events.groupBy("group_id", "station_id", hour, "deadline").agg(F.count(F.lit(1)).alias("plays"))


def stream_hourly_station_plays(spark: SparkSession, feed_dir: str, paths: StreamPaths,
                                lateness_hours: int = 6, files_per_batch: int | None = None,
                                state_partitions: int | None = None) -> DataFrame:
    """Plays per station and UTC hour, anonymous plays included. Finished hours are appended to ``closed``."""
    feed = read_feed(spark, feed_dir, files_per_batch=files_per_batch, state_partitions=state_partitions)
    periods = PeriodCounts(paths.sink, lambda: end_of_utc_hour_plus("event_ts", lateness_hours), _hourly_plays, lateness_hours // 24 + 2)
    return periods.run(spark, feed.filter(normalized_action("action") == F.lit("play")), paths.checkpoint)


# Live day counters for the run date

DAY_COUNTERS = [counter("day", m) for m in METRICS]


def _day_counters(events: DataFrame) -> DataFrame:
    counts = [F.count_if(normalized_action("action") == F.lit(a)).alias(counter("day", m))
              for m, a in zip(METRICS, ACTIONS)]
    return events.groupBy(*LISTENER_KEY, "deadline").agg(*counts)


def live_day_counters(spark: SparkSession, feed_dir: str, paths: StreamPaths, as_of: date,
                      lateness_days: int = ON_TIME_DAYS, files_per_batch: int | None = None,
                      state_partitions: int | None = None) -> DataFrame:
    """Day counters per listener key for events on the UTC date ``as_of``."""
    feed = read_feed(spark, feed_dir, files_per_batch=files_per_batch, state_partitions=state_partitions)
    periods = PeriodCounts(paths.sink, lambda: end_of_utc_day_plus("event_ts", lateness_days), _day_counters, lateness_days + 1)
    return periods.run(spark, _counted(feed).filter(utc_date("event_ts") == F.lit(as_of)), paths.checkpoint)


# Trailing sums over arriving fact rows

TRAILING_COLUMNS = list(LISTENER_KEY) + [counter(p, m) for p in ("week", "month") for m in METRICS]


def trailing_counts_stream(facts: DataFrame, as_of: date) -> DataFrame:
    """Running trailing week and month sums per listener key; every arriving row counts."""
    return trailing_sums(recent_buckets(facts, as_of), as_of, LISTENER_KEY)


def stream_listener_trailing_counts(spark: SparkSession, facts_dir: str, paths: StreamPaths, as_of: date,
                                    files_per_batch: int | None = None,
                                    state_partitions: int | None = None) -> DataFrame:
    stream = read_feed(spark, facts_dir, LISTEN_COUNTS_SCHEMA, files_per_batch, state_partitions)
    sums = trailing_counts_stream(stream, as_of)
    run_to_end(sums, paths)
    return latest_rows(spark, paths.sink, list(LISTENER_KEY), TRAILING_COLUMNS, sums.schema)
