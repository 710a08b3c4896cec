"""Column-by-column comparison of two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinrate.schema import SCORE

TOLERANCE = {SCORE: 1e-9}


def _differ(old: Column, new: Column, tolerance: float | None) -> Column:
    """NULL equals only NULL. With a tolerance, numbers differ if they are further apart than that."""
    unequal = ~old.eqNullSafe(new)
    return unequal if tolerance is None else unequal & F.coalesce(F.abs(old - new) > tolerance, F.lit(True))


def matched_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: Mapping[str, float] = TOLERANCE) -> DataFrame:
    """One row per key of either version: ``in_old``, ``in_new`` and ``differences``.

    These list each column that differs, with both values as text; there are
    none for a key that only one version has. Keys must be unique.
    """
    names = [c for c in old.columns if c not in keys]
    sides = [df.select(*keys, F.struct(*names).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    joined = sides[0].join(sides[1], list(keys), "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    found = F.array_compact(F.array(*[
        F.when(both & _differ(F.col(f"old.{c}"), F.col(f"new.{c}"), tolerance.get(c)), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"new.{c}").cast("string").alias("new_value")))
        for c in names
    ]))
    return joined.select(*keys, F.col("old").isNotNull().alias("in_old"), F.col("new").isNotNull().alias("in_new"), found.alias("differences"))


def difference_counts(matched: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """(table_name, column_name, rows_compared, rows_different) for each of ``columns``, also where nothing differs."""
    counts = matched.filter("in_old AND in_new").agg(
        F.count(F.lit(1)).alias("rows_compared"),
        *[F.count_if(F.array_contains("differences.column_name", c)).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows_different")) for c in columns])
    return counts.select("rows_compared", F.inline(rows)).select(F.lit(table).alias("table_name"), "column_name", "rows_compared", "rows_different")


def keys_in_one_version(matched: DataFrame) -> DataFrame:
    """Keys that only the old or only the new version has, with ``found_in`` saying which."""
    found_in = F.when(F.col("in_old"), F.lit("old")).otherwise(F.lit("new"))
    return matched.filter("NOT (in_old AND in_new)").withColumn("found_in", found_in).drop("in_old", "in_new", "differences")


def differing_values(matched: DataFrame) -> DataFrame:
    """One row per key and differing column, with both values as text."""
    keys = [c for c in matched.columns if c not in ("in_old", "in_new", "differences")]
    return matched.select(*keys, F.inline("differences"))
