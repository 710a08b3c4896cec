"""Station scores kept current during the day from the event feed.

A streaming query remembers which events and which users it has counted for a
station, track and action, so each batch adds only what is new, however often
a delivery is repeated. Stations that a batch touches get their day counters
from what all batches have added so far, and are scored again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinrate.functions.actions import is_counted_action, normalized_action
from spinrate.functions.dates import utc_date
from spinrate.operators.events import ON_TIME_DAYS, arrived_too_late
from spinrate.operators.keyed import update_matched
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans.maintenance import STATION_DAY, score_stations
from spinrate.schema import ACTIONS, AUDIENCES, METRICS, SCORE, STATION_KEY, STATION_STATE_SCHEMA, counter
from spinrate.streaming.feeds import BATCH, StreamPaths, latest_rows, read_feed, stored_rows

RESULT = [*STATION_KEY, *STATION_DAY, SCORE]
ADDED_SCHEMA = T.StructType([STATION_STATE_SCHEMA[c] for c in [*STATION_KEY, *STATION_DAY]] + [T.StructField(BATCH, T.LongType())])


def first_sightings(feed: DataFrame, as_of: date, lateness_days: int = ON_TIME_DAYS) -> DataFrame:
    """Each event and each user of ``as_of`` once for its station, track and action.

    Events are counted if a copy of them arrives in time. The memory of the
    stream is bounded by the events of one day, and spread by event and user.
    """
    counted = feed.filter(F.col("user_id").isNotNull() & is_counted_action("action") & ~arrived_too_late(days=lateness_days)
                          & (utc_date("event_ts") == F.lit(as_of)))
    sightings = F.array(F.struct(F.lit("event").alias("kind"), F.col("event_id").alias("id")), F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")))
    return counted.select(*STATION_KEY, normalized_action("action").alias("action"), F.inline(sightings)).dropDuplicates()


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what a batch adds, in place of an earlier attempt at it."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def live_station_scores(spark: SparkSession, feed_dir: str, stations: DataFrame, track_totals: DataFrame, paths: StreamPaths, as_of: date,
                        weights: EvidenceWeights = DEFAULT_WEIGHTS, lateness_days: int = ON_TIME_DAYS,
                        files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Day counters and scores of the rows in ``stations`` that events of ``as_of`` touch.

    ``stations`` is the table that the daily run published for ``as_of``. Runs
    until the files present now are processed; called again, it goes on from
    there. Events of stations and tracks without a row are ignored.
    """
    added, scores = f"{paths.sink}/added", f"{paths.sink}/scores"
    counts = [F.count_if((F.col("kind") == kind) & (F.col("action") == action)).alias(counter("day", name))
              for kind, names in (("event", METRICS), ("user", AUDIENCES)) for name, action in zip(names, ACTIONS)]

    def update(batch: DataFrame, batch_id: int) -> None:
        _write(batch.groupBy(*STATION_KEY).agg(*counts), added, batch_id)
        log = stored_rows(batch.sparkSession, added, ADDED_SCHEMA).filter(F.col(BATCH) <= batch_id)
        touched = log.filter(F.col(BATCH) == batch_id).select(*STATION_KEY)
        day = log.join(touched, list(STATION_KEY), "left_semi").groupBy(*STATION_KEY).agg(*[F.sum(c).alias(c) for c in STATION_DAY])
        rows = update_matched(stations.join(touched, list(STATION_KEY), "left_semi"), day, STATION_KEY, STATION_DAY)
        _write(score_stations(rows, track_totals, weights).select(*RESULT), scores, batch_id)

    feed = read_feed(spark, feed_dir, files_per_batch=files_per_batch, state_partitions=state_partitions)
    (first_sightings(feed, as_of, lateness_days).writeStream.outputMode("append").foreachBatch(update)
     .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination())
    return latest_rows(spark, scores, list(STATION_KEY), RESULT, T.StructType([STATION_STATE_SCHEMA[c] for c in RESULT]))
