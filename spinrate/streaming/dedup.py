"""Continuous removal of repeated deliveries from the event feed.

Each event is appended once, as its earliest-received copy. Within a
micro-batch the copies of an event are reduced to that one; events already
appended within the memory before it are then left out. Rows are stored by
arrival day, so only the last few days are looked at.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.functions.dates import utc_day_index
from spinrate.schema import LISTEN_LOG_SCHEMA
from spinrate.streaming.feeds import BATCH, StreamPaths, read_feed, stored_rows

LOG_COLUMNS = [f.name for f in LISTEN_LOG_SCHEMA.fields]
SINK_SCHEMA = T.StructType(LISTEN_LOG_SCHEMA.fields
                           + [T.StructField("arrival_day", T.IntegerType()), T.StructField(BATCH, T.LongType())])


def _append_first_copies(sink: str, memory: timedelta):
    days = -(-memory // timedelta(days=1))

    def append(batch: DataFrame, batch_id: int) -> None:
        first_day = batch.agg(F.min(utc_day_index("received_ts"))).first()[0]
        if first_day is None:
            return
        others = F.struct(*[c for c in LOG_COLUMNS if c != "event_id"])
        firsts = batch.groupBy("event_id").agg(F.min_by(others, "received_ts").alias("first")).select("event_id", "first.*")
        known = stored_rows(batch.sparkSession, sink, SINK_SCHEMA)
        known = known.filter((F.col("arrival_day") >= first_day - days) & (F.col(BATCH) < batch_id)).select("event_id")
        new = firsts.join(known, "event_id", "left_anti").select(*LOG_COLUMNS)
        (new.withColumn("arrival_day", utc_day_index("received_ts")).withColumn(BATCH, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day", BATCH).parquet(sink))
    return append


def stream_dedup_listen_log(spark: SparkSession, feed_dir: str, paths: StreamPaths,
                            files_per_batch: int | None = None, state_partitions: int | None = None,
                            memory: timedelta = timedelta(days=3)) -> DataFrame:
    """Each event once, as its first-arrived copy; ids are remembered for ``memory`` at least."""
    feed = read_feed(spark, feed_dir, files_per_batch=files_per_batch, state_partitions=state_partitions)
    (feed.writeStream.option("checkpointLocation", paths.checkpoint)
     .foreachBatch(_append_first_copies(paths.sink, memory)).trigger(availableNow=True).start().awaitTermination())
    return stored_rows(spark, paths.sink, SINK_SCHEMA).select(*LOG_COLUMNS)
