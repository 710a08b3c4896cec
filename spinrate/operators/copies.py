"""Turning counted rows back into single ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_AT_ONCE = 10_000


def repeated(df: DataFrame, copies: Column) -> DataFrame:
    """Each row of ``df`` as often as ``copies`` says, 0 and NULL meaning not at all.

    A row is first split into portions of ``COPIES_AT_ONCE`` copies, which are
    dealt over all tasks, so no task has to make all copies of a frequent row.
    """
    counted = df.withColumn("__copies", copies.cast("long")).filter(F.col("__copies") > 0)
    portions = counted.withColumn("__portion", F.explode(F.expr(f"sequence(0L, (__copies - 1) div {COPIES_AT_ONCE})")))
    here = F.least(F.lit(COPIES_AT_ONCE).cast("long"), F.col("__copies") - F.col("__portion") * COPIES_AT_ONCE)
    dealt = portions.repartition(*df.columns, "__portion")
    return dealt.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), here))).select(*df.columns)
