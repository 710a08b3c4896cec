"""Removing lines that spread over many sites, such as menus, licences and footers.

A HyperLogLog sketch of the sites is kept per line hash, which merges by
aggregation however often a line occurs. Only lines whose estimate is close
to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import Workspace, corpus_table

MIN_SITES = 10
# A sketch of 2^12 registers has a standard error of 1.6 %; estimates within three of them are checked.
SKETCH_BITS, MARGIN = 12, 0.05
# All characters that Unicode counts as white space, and the four ASCII separators. Spark's trim alone takes spaces only.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _stripped(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """(line, doc_id, site) of every line that isn't blank."""
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    return lines.where(_stripped(F.col("line")) != "").select(_line_hash(F.col("line")).alias("line"), "doc_id", "site")


def spread_lines(docs: DataFrame, space: Workspace, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """(line, keeper) of lines found on ``min_sites`` sites or more; ``keeper`` is the smallest doc_id that has the line."""
    lines = _lines(docs, site)
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("keeper"))
    spread = sketches.withColumn("sites", F.hll_sketch_estimate("sites"))
    margin = max(1.0, MARGIN * min_sites)
    spread = space.keep(spread.where(F.col("sites") >= min_sites - margin), "spread")
    near = F.col("sites") <= min_sites + margin
    exact = lines.join(spread.where(near).select("line"), "line").where("site is not null").select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("exact"))
    close = spread.where(near).join(exact.where(F.col("exact") >= min_sites), "line", "left_semi")
    return space.keep(spread.where(~near).union(close).select("line", "keeper"), "boilerplate")


def without_boilerplate(docs: DataFrame, space: Workspace, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_removed``, how many went.

    A line is boilerplate if it occurs on ``min_sites`` different values of
    ``site`` or more, ignoring white space around it. It stays in the document
    with the smallest doc_id that has it (in all rows that repeat that id), so
    nothing vanishes from the corpus and one of several equal documents keeps
    its text. Blank lines and all other lines stay as they are and in order.

    A null site counts as no site. Rows with a null text or doc_id are
    returned unchanged, with 0 lines removed. An empty table gives an empty one.
    """
    boilerplate = spread_lines(docs, space, min_sites, site)
    cuts = _lines(docs, site).join(boilerplate, "line").where("doc_id != keeper").groupBy("doc_id").agg(F.collect_set("line").alias("_cuts"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: (_stripped(line) == "") | ~F.array_contains("_cuts", _line_hash(line)))
    cut = F.col("_cuts").isNotNull() & F.col("text").isNotNull()
    joined = docs.join(cuts, "doc_id", "left").withColumn("_left", F.when(cut, left))
    columns = [F.when(cut, F.array_join("_left", "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.when(cut, F.size(lines) - F.size("_left")).otherwise(0).alias("lines_removed"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without cross-site boilerplate lines: (doc_id, text, lines_removed)."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs, Workspace(spark, "boilerplate")).select("doc_id", "text", "lines_removed")
