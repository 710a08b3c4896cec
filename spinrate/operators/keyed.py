"""Keyed joins and keyed updates over snapshot tables.

Spark tables are immutable here, so an ``UPDATE ... FROM`` becomes one left
join that yields a new snapshot. Every join is an equi-join on the listed key
columns, which are never NULL in state tables; Spark (with AQE) picks the
algorithm from runtime sizes, so nothing here forces a broadcast.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "__matched"
KNOWN = "__known"


def match_detail(detail: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detail rows whose key occurs in ``state``, each kept once, however many state rows match."""
    return detail.join(state.select(*keys), list(keys), "left_semi")


def unmatched_detail(detail: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detail rows whose key occurs nowhere in ``state``."""
    return detail.join(state.select(*keys), list(keys), "left_anti")


def attach_context(
    state: DataFrame,
    context: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    state_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join adding context columns, renamed ``new name -> context column``.

    ``state_columns`` selects which state columns to keep (all by default).
    """
    ctx = context.select(*keys, *[F.col(src).alias(dst) for dst, src in columns.items()])
    kept = state if state_columns is None else state.select(*state_columns)
    return kept.join(ctx, list(keys), "inner").select(*kept.columns, *columns.keys())


def with_match_flag(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str) -> DataFrame:
    return changes.select(
        *keys, *[F.col(c).alias(prefix + c) for c in columns], F.lit(True).alias(MATCHED)
    )


def update_matched(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    inserted: Mapping[str, object] | None = None,
) -> DataFrame:
    """``UPDATE target SET columns = changes.columns FROM changes`` on equal keys.

    Matched rows (that also satisfy ``where``, evaluated on the target row)
    take the change row's values, NULLs included; other rows and columns stay.
    Nothing is deleted, and nothing inserted unless ``inserted`` is given: then
    a change whose key ``target`` lacks becomes a new row, with the values in
    ``inserted`` for all columns that ``changes`` doesn't set. ``changes`` must
    have unique keys.
    """
    if columns is None:
        columns = [c for c in changes.columns if c not in keys and c in target.columns]
    prefix = "__new_"
    types = {f.name: f.dataType for f in target.schema.fields}
    flagged = target if inserted is None else target.withColumn(KNOWN, F.lit(True))
    joined = flagged.join(with_match_flag(changes, keys, columns, prefix), list(keys), "left" if inserted is None else "full")
    hit = F.col(MATCHED).isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    if inserted is not None:
        hit = hit | F.col(KNOWN).isNull()
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(hit, F.col(prefix + c).cast(types[c])).otherwise(F.col(c)).alias(c))
        elif inserted is not None and c not in keys:
            out.append(F.when(F.col(KNOWN).isNull(), F.lit(inserted[c]).cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_or_zero(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Left-join write-back: every target row takes the new values, or 0 where there are none."""
    if columns is None:
        columns = [c for c in changes.columns if c not in keys and c in target.columns]
    prefix = "__new_"
    joined = target.join(
        changes.select(*keys, *[F.col(c).alias(prefix + c) for c in columns]), list(keys), "left"
    )
    types = {f.name: f.dataType for f in target.schema.fields}
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.coalesce(F.col(prefix + c).cast(types[c]), F.lit(0).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_changes(target: DataFrame, change_set: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a change set by key: matched rows take every column from it, others stay."""
    return update_matched(target, change_set, keys, [c for c in target.columns if c not in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their number of rows as ``copies``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


class DuplicateKeys(ValueError):
    """A state table holds a key more than once."""


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Fail when ``df`` holds a key twice. Reads only the key columns; one shuffle."""
    require_unique_all([(df, keys, table)])


def require_unique_all(tables: Sequence[tuple[DataFrame, Sequence[str], str]]) -> None:
    """Check several tables for repeated keys in one job; at most one row per table reaches the driver."""
    found = None
    for df, keys, table in tables:
        dup = duplicate_keys(df, keys).limit(1).select(
            F.lit(table).alias("table"),
            F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys]).alias("key"),
            "copies")
        found = dup if found is None else found.unionByName(dup)
    rows = found.collect() if found is not None else []
    if rows:
        row = rows[0]
        raise DuplicateKeys(f"{row['table']}: key ({row['key']}) occurs {row['copies']} times")


def rows_differ(left_cols: Sequence[str], right_prefix: str) -> Column:
    """True when any column differs from its prefixed twin; NULL equals only NULL."""
    cond = F.lit(False)
    for c in left_cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(right_prefix + c))
    return cond
