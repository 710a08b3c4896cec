"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.boilerplate import without_boilerplate
from spinrate.llm.contamination import without_contaminated
from spinrate.llm.near_duplicates import without_near_duplicates
from spinrate.llm.packing import TOKENIZER, packed
from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.tokens import tokenizer_json
from spinrate.llm.toxicity import trained_network, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, trained_network(spark, sf_dir))


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only texts change, and ``n_chars`` with them; a document stays even if no line is left."""
    cut = without_boilerplate(docs, Workspace(spark, "pipeline"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, Workspace(spark, "pipeline"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed(docs, Workspace(spark, "pipeline"), tokenizer_json(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each result is written as Parquet and read again."""
    docs, space = corpus_table(spark, sf_dir, "documents"), Workspace(spark, "pipeline")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
