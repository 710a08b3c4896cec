"""What each filter of a chain removes, in every order the filters could run in.

Filters are the players of a game: a coalition's worth is how many documents
it removes, that is, those that fail at least one of its filters. Documents
are counted by the set of filters that they fail, and everything else follows
from these few counts. A filter's step in some order is the difference of two
coalitions. Its fair share over all orders, the Shapley value, is the
potential of the whole game minus that of the game without it (Hart and
Mas-Colell, "Potential, Value, and Consistency", 1989).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.words import portions

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def coalition_worths(counts: np.ndarray) -> np.ndarray:
    """For every coalition, how many documents fail one of its filters at least.

    Entry m of ``counts`` is the number of documents that fail exactly the
    filters whose bits are set in m; coalitions are numbered likewise.
    """
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) > 0) @ counts


def potentials(worths: np.ndarray) -> list[int]:
    """The potential of the game restricted to each coalition, times the factorial of its size, which keeps it whole.

    A game's potential is its worth plus the potentials of all games with one
    player less, divided by the number of players.
    """
    found = [0] * len(worths)
    for players in range(1, len(worths)):
        without = [players & ~(1 << i) for i in range(players.bit_length()) if players >> i & 1]
        found[players] = factorial(len(without) - 1) * int(worths[players]) + sum(found[rest] for rest in without)
    return found


def shares(worths: np.ndarray, filters: int) -> list[int]:
    """What each filter removes, summed over all orders: its Shapley value times the number of orders."""
    potential, everyone = potentials(worths), len(worths) - 1
    return [potential[everyone] - filters * potential[everyone & ~(1 << i)] for i in range(filters)]


def filter_interactions(verdicts: DataFrame, filters: str = FILTERS, losses: tuple[str, ...] = ()) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``verdicts`` has a row per document: ``part``, ``fails`` (bit i is set if
    it fails the ith filter, each named by one letter of ``filters``) and a
    boolean column for each of ``losses``. A null part is the part "", a null
    loss counts as false and null ``fails`` as none failed; repeated rows count
    each, other columns are ignored, and an empty table gives no rows.

    ``filter_order`` names all filters as they run and ``step`` counts from 1;
    the other columns are about the filter at that step. ``kept`` documents
    are left after it and ``removed`` go in it; ``redundant`` ones fail it but
    went before. ``unique_fails`` fail no other filter. ``<loss>_lost`` counts
    the removed ones with that loss. ``shapley`` sums ``removed`` over all orders.
    """
    part, fails = F.coalesce("part", F.lit("")).alias("part"), F.coalesce("fails", F.lit(0)).alias("fails")
    # At most 2^filters rows per part remain, however many documents it has.
    counts = verdicts.groupBy(part, fails).agg(F.count("*").alias("documents"), *[F.count_if(F.col(name)).alias(f"{name}_lost") for name in losses])
    measures = ["documents", *[f"{name}_lost" for name in losses]]

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        fails, worths = part["fails"].to_numpy(), {}
        for measure in measures:
            known = np.zeros(1 << len(filters), np.int64)
            known[fails] = part[measure]
            worths[measure] = coalition_worths(known)
        removed, total = worths["documents"], int(part["documents"].sum())
        share, everyone, rows = shares(removed, len(filters)), len(removed) - 1, []
        for order in permutations(range(len(filters))):
            before, name = 0, "".join(filters[i] for i in order)
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                here = removed[after] - removed[before]
                lost = [worths[measure][after] - worths[measure][before] for measure in measures[1:]]
                rows.append((part["part"].iloc[0], name, step, total - removed[after], here, removed[1 << i] - here, removed[everyone] - removed[everyone & ~(1 << i)], *lost, share[i]))
                before = after
        return pd.DataFrame(rows, columns=columns)

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *measures[1:], "shapley"]
    kinds = ["string", "string", "int"] + ["bigint"] * (len(columns) - 3)
    return counts.groupBy("part").applyInPandas(steps, ", ".join(f"{name} {kind}" for name, kind in zip(columns, kinds, strict=True)))


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters A to D as bits of ``fails``, and a digest by which equal texts are found."""
    for batch in portions(batches):
        texts, lengths = batch.column("text").cast(pa.binary()).to_pylist(), pc.utf8_length(batch.column("text")).to_pylist()
        fails, digests = [], []
        for text, length in zip(texts, lengths, strict=True):
            words = text.split()  # of bytes: at ASCII white space only
            capitals = len(text) - len(text.translate(None, CAPITALS))
            verdicts = (
                len(words) < MIN_WORDS,
                100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
                100 * capitals > MAX_CAPITALS_PERCENT * length,
                len(text.translate(None, SYMBOLS)) < len(text),
            )
            fails.append(sum(failed << i for i, failed in enumerate(verdicts)))
            digests.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], names=["doc_id", "part", "fails", "digest"])


def quality_verdicts(docs: DataFrame, space: Workspace, part: str = "lang") -> DataFrame:
    """(doc_id, part, fails) of every document under the five quality filters.

    A document fails A with fewer than 100 words, B if under 80 % of its words
    are distinct, C if over 10 % of its characters are capitals from A to Z,
    D if it has one of the symbols ``# $ % & * |``, and E if a document with a
    smaller doc_id has the same text. Bits 0 to 4 of ``fails`` stand for them.

    A null text is an empty one. Rows that repeat a doc_id are judged one by
    one; a row with a null doc_id never fails E. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(part).cast("string").alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = space.keep(texts.mapInArrow(_judge, "doc_id bigint, part string, fails int, digest binary"), "judged")
    # Written first, so that the rows of a very common text can be dealt to many tasks in the join.
    firsts = space.keep(judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("holders")).where("holders > 1").drop("holders"), "firsts")
    repeated = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return judged.join(firsts, "digest", "left").select("doc_id", "part", F.col("fails").bitwiseOR(repeated * 16).alias("fails"))


def quality_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the five quality filters act on each language in every order, and how many good and toxic documents each removes."""
    verdicts = quality_verdicts(corpus_table(spark, tables_dir, "documents"), Workspace(spark, "filter_audit"))
    labels = corpus_table(spark, tables_dir, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_interactions(verdicts.join(labels, "doc_id", "left"), FILTERS, ("good", "toxic"))
