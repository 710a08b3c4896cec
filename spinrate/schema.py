"""Column names, table schemas and the presets that tie them together.

Every operator in the package takes its keys and column lists as arguments;
this module holds the listening-engagement preset those arguments default to:
five metrics, their active-listener audiences, three periods and the key
hierarchy (group, station, track, user) -> (group, station, track).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Metric names, in table order, and the fact column each one is counted from.
METRICS = ("plays", "skips", "likes", "dislikes", "shares")
FACT_MEASURES = ("streams_count", "skips_count", "likes_count", "dislikes_count", "shares_count")
METRIC_SOURCE = dict(zip(METRICS, FACT_MEASURES))

# Active-listener counter for each metric: listeners whose counter is above 0.
AUDIENCES = ("users", "skipusers", "likeusers", "dislikeusers", "shareusers")
METRIC_AUDIENCE = dict(zip(METRICS, AUDIENCES))

# Raw event actions, after trimming and lower-casing, and the metric each feeds.
ACTIONS = ("play", "skip", "like", "dislike", "share")
ACTION_MEASURE = dict(zip(ACTIONS, FACT_MEASURES))

PERIODS = ("day", "week", "month")
# Trailing horizons in days: a fact aged (as_of - startdate) below the horizon
# counts, so week covers ages <= 6 and month ages <= 29.
HORIZONS = {"week": 7, "month": 30}
# Facts older than this many days never reach a rollover.
LOOKBACK_DAYS = 40

DAILY_GRAIN = "D"
GRAINS = ("D", "W", "M")

STATE_DATE = "state_date"
LISTENER_KEY = ("group_id", "station_id", "track_id", "user_id")
STATION_KEY = ("group_id", "station_id", "track_id")
TRACK_KEY = ("group_id", "track_id")
TRACK_LISTENER_KEY = ("group_id", "track_id", "user_id")
BUCKET_KEY = LISTENER_KEY + ("date_type", "startdate")


def counter(period: str, name: str) -> str:
    """Name of a rolling counter, such as ``current_week_plays``."""
    return f"current_{period}_{name}"


def counters(periods, names) -> list[str]:
    return [counter(p, n) for p in periods for n in names]


LISTENER_COUNTERS = counters(PERIODS, METRICS)
STATION_METRIC_COUNTERS = counters(PERIODS, METRICS)
STATION_AUDIENCE_COUNTERS = counters(PERIODS, AUDIENCES)
STATION_COUNTERS = STATION_METRIC_COUNTERS + STATION_AUDIENCE_COUNTERS
TOTALS = ("total_likes", "total_dislikes")
SCORE = "wilson_score"
UNSCORED = -1.0

_L = T.LongType()


def _fields(names, dtype=_L):
    return [T.StructField(n, dtype, True) for n in names]


LISTEN_COUNTS_SCHEMA = T.StructType(
    _fields(LISTENER_KEY)
    + [T.StructField("date_type", T.StringType(), True), T.StructField("startdate", T.DateType(), True)]
    + _fields(FACT_MEASURES)
)

LISTENER_STATE_SCHEMA = T.StructType(
    _fields(LISTENER_KEY)
    + [T.StructField(STATE_DATE, T.DateType(), True)]
    + _fields(LISTENER_COUNTERS)
    + _fields(TOTALS)
    + [T.StructField(SCORE, T.DoubleType(), True)]
)

STATION_STATE_SCHEMA = T.StructType(
    _fields(STATION_KEY)
    + [T.StructField(STATE_DATE, T.DateType(), True)]
    + _fields(STATION_COUNTERS)
    + _fields(TOTALS)
    + [T.StructField(SCORE, T.DoubleType(), True)]
)

TRACK_TOTALS_SCHEMA = T.StructType(
    _fields(TRACK_KEY) + _fields([counter("month", "users"), counter("month", "skipusers")])
)

TRACK_LISTENER_TOTALS_SCHEMA = T.StructType(
    _fields(TRACK_LISTENER_KEY) + _fields([counter("month", "plays"), counter("month", "skips")])
)

LISTEN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _L, True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("received_ts", T.TimestampType(), True),
    ]
    + _fields(STATION_KEY + ("user_id",))
    + [
        T.StructField("action", T.StringType(), True),
        T.StructField("position_ms", _L, True),
        T.StructField("client", T.StringType(), True),
    ]
)

# Declared schema of every table the daily run reads, by table name.
TABLE_SCHEMAS = {
    "listen_counts": LISTEN_COUNTS_SCHEMA,
    "listener_state": LISTENER_STATE_SCHEMA,
    "station_track_state": STATION_STATE_SCHEMA,
    "track_totals": TRACK_TOTALS_SCHEMA,
    "track_listener_totals": TRACK_LISTENER_TOTALS_SCHEMA,
    "listen_log": LISTEN_LOG_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str = "table") -> None:
    """Fail, naming the column, when a declared column is missing or mistyped.

    Only names and data types are compared; nullability and extra columns are
    not an error.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def conform(df: DataFrame, expected: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``expected`` and project it to exactly those columns."""
    check_schema(df, expected, table)
    return df.select(*[f.name for f in expected.fields])
