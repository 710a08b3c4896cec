"""Secret scans over every version of every file, remembered in a ledger of blobs.

A blob is a text known by the hash of its content. The ledger has a row for
each blob and rule that was ever scanned, with the spans found, so a new scan
reads only texts that a rule's current version hasn't seen, however many
paths and versions share them. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import Workspace, corpus_table

SPANS = "array<struct<start:bigint,end:bigint>>"
TOGETHER = 256
LEDGER = f"blob binary, rule string, version int, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more. Raise ``version`` with any change."""

    name: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)


def spans_of(text: Column, rule: Rule) -> Column:
    """The rule's matches, leftmost first and not overlapping, as code point positions (end exclusive).

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions. Spans are collected in groups of
    ``TOGETHER`` matches, as each one added copies the group so far.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end")))
        kept = F.length(part["value"]) >= rule.least
        return F.struct(end.cast("bigint").alias("at"), F.when(kept, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def begin(at: Column, kind: str) -> Column:
        return F.struct(at.cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is worked out only once, however often it occurs there."""
        return F.transform(F.array(value), use)[0]

    def place_all(parts: Column) -> Column:
        def place_group(done: Column, first: Column) -> Column:
            group = F.aggregate(F.slice(parts, first, TOGETHER), begin(done["at"], SPANS), place)
            return once(group, lambda group: F.struct(group["at"].alias("at"), F.concat(done["spans"], F.array(group["spans"])).alias("spans")))

        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(TOGETHER))
        return F.aggregate(firsts, begin(F.lit(0), f"array<{SPANS}>"), place_group, lambda done: F.flatten(done["spans"]))

    return once(parts, place_all)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at path ``ledger`` hasn't seen, then return all findings by path.

    ``versions`` has ``path`` and ``text``, one row for each version of a
    file. The result has ``path``, ``blob`` (SHA-256 of the text) and
    ``findings``, an array of (start, rank, kind, end) in that order, where
    rank is the rule's place in ``rules``; one row per row of ``versions``. A
    null text counts as empty, a null path is a path like others, other columns
    are ignored, and an empty table gives an empty result.

    A scan appends whole ledger rows, so one that stops half way leaves
    nothing wrong behind: the next scan does what is missing.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2("text", 256)))
    # Creates the ledger if it isn't there.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    current = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version")) for rule in rules])

    def seen() -> DataFrame:
        known = spark.read.schema(LEDGER).parquet(ledger)
        return known.where(F.array_contains(current, F.struct("rule", "version")))

    # One path stands for all that hold a blob.
    holders = versions.groupBy("blob").agg(F.min("path").alias("path"))
    scanned = seen().groupBy("blob").agg(F.collect_set("rule").alias("done"))
    unseen = holders.join(scanned, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
    unseen = unseen.where(F.size("done") < len(rules)).withColumnRenamed("blob", "new_blob")
    texts = versions.join(unseen, (F.col("blob") == F.col("new_blob")) & versions["path"].eqNullSafe(unseen["path"]))
    results = F.array(*[
        F.when(~F.array_contains("done", rule.name), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), spans_of(F.col("text"), rule).alias("spans")))
        for rule in rules
    ])
    scans = texts.select("blob", F.explode(results).alias("result")).where("result is not null").select("blob", "result.*")
    # That path may have the blob in several versions.
    scans.dropDuplicates(["blob", "rule"]).write.mode("append").parquet(ledger)

    rank = F.create_map(*[F.lit(x) for number, rule in enumerate(rules) for x in (rule.name, number)])
    spans = seen().where(F.size("spans") > 0).select("blob", "rule", F.explode("spans").alias("span")).distinct()
    found = spans.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(F.col("span.start").alias("start"), rank[F.col("rule")].alias("rank"), F.col("rule").alias("kind"), F.col("span.end").alias("end")))).alias("findings"))
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return versions.select("path", "blob").join(found, "blob", "left").select("path", "blob", F.coalesce("findings", empty).alias("findings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as text, and the hash of that text."""
    docs = corpus_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, f"{Workspace(spark, 'secrets').path}/ledger")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.name))).cast("bigint").alias(f"n_{rule.name}") for rule in RULES]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
