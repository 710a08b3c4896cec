"""Small tables built in the tests, with the declared schemas."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from spinrate.schema import (
    LISTEN_COUNTS_SCHEMA,
    LISTEN_LOG_SCHEMA,
    LISTENER_STATE_SCHEMA,
    STATION_STATE_SCHEMA,
    TRACK_LISTENER_TOTALS_SCHEMA,
    TRACK_TOTALS_SCHEMA,
)

AS_OF = date(2026, 11, 30)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        out.append(tuple(r.get(n) for n in names))
    return out


def frame(spark, schema, rows):
    return spark.createDataFrame(_rows(schema, rows), schema)


def largest_task(df):
    """Rows of the task that makes the most rows of ``df``."""
    return df.select(F.spark_partition_id().alias("task")).groupBy("task").count().agg(F.max("count")).first()[0]


def listener_row(user, state_date, group=1, station=1, track=1, **values):
    row = {"group_id": group, "station_id": station, "track_id": track, "user_id": user, "state_date": state_date}
    for f in LISTENER_STATE_SCHEMA.fields[5:]:
        row[f.name] = 0 if f.name != "wilson_score" else -1.0
    row.update(values)
    return row


def station_row(state_date, group=1, station=1, track=1, **values):
    row = {"group_id": group, "station_id": station, "track_id": track, "state_date": state_date}
    for f in STATION_STATE_SCHEMA.fields[4:]:
        row[f.name] = 0 if f.name != "wilson_score" else -1.0
    row.update(values)
    return row


def fact_row(user, as_of: date, age: int, plays, grain="D", group=1, station=1, track=1, **values):
    row = {"group_id": group, "station_id": station, "track_id": track, "user_id": user,
           "date_type": grain, "startdate": as_of - timedelta(days=age), "streams_count": plays,
           "skips_count": 0, "likes_count": 0, "dislikes_count": 0, "shares_count": 0}
    row.update(values)
    return row


def listeners(spark, rows):
    return frame(spark, LISTENER_STATE_SCHEMA, rows)


def stations(spark, rows):
    return frame(spark, STATION_STATE_SCHEMA, rows)


def facts(spark, rows):
    return frame(spark, LISTEN_COUNTS_SCHEMA, rows)


def track_totals(spark, rows):
    return frame(spark, TRACK_TOTALS_SCHEMA, rows)


def track_listener_totals(spark, rows):
    return frame(spark, TRACK_LISTENER_TOTALS_SCHEMA, rows)


def events(spark, rows):
    return frame(spark, LISTEN_LOG_SCHEMA, rows)
