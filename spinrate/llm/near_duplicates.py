"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the weighted set of its word shingles, weighted by how often
each occurs. Darts are thrown at the plane of weight and rank of every
shingle, at places that its hash alone decides; a dart hits the document if it
lands below the shingle's weight. The earliest dart of each coordinate is the
signature, and two documents agree in a coordinate with the probability of
their weighted Jaccard similarity (Christiani, "DartMinHash: Fast Sketching
for Weighted Sets", 2020). Documents that agree in all coordinates of a band
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.words import GOLDEN, WordHashes, mixed, portions, ragged, shingles, signed

BANDS, ROWS = 25, 5
EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=256)
def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, ... darts in an area of this size."""
    k = range(int(mean + 12 * mean**0.5 + 20))
    return np.cumsum(np.exp([i * log(mean) - mean - lgamma(i + 1) for i in k]))


def _fraction(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures (sets x size) of weighted sets; the rows of sets without elements stay ``EMPTY``.

    ``element`` holds the hashes of the elements, each once per set, ``owner``
    the number of its set and ``weight`` its weight above 0. Ranks are
    searched in slices of growing width, and a set is done as soon as every
    coordinate has a dart, so small sets take no more darts than large ones.
    """
    signature = np.full(sets * size, EMPTY)
    # Weights are split into the intervals [0, 1), [1, 2), [2, 4), ..., whose darts are hashed on their own.
    levels = np.where(weight <= 1, 1, np.ceil(np.log2(np.maximum(weight, 1))) + 1).astype(np.int64)
    level = ragged(levels)
    owner, weight = np.repeat(owner, levels), np.repeat(weight, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    low = np.where(level > 0, width, 0.0)
    cell = mixed(np.repeat(element, levels) + level.astype(np.uint64) * GOLDEN)
    piece, span = 0, 0.25
    while len(cell):
        seed = mixed(cell + np.uint64(piece + 1))
        thrown = np.zeros(len(cell), np.int64)
        for w in np.unique(width):
            of = width == w
            thrown[of] = np.searchsorted(_poisson(float(w) * span), _fraction(seed[of]))
        dart = np.repeat(np.arange(len(cell)), thrown)
        name = mixed(seed[dart] + (ragged(thrown).astype(np.uint64) + np.uint64(1)) * GOLDEN)
        hit = low[dart] + width[dart] * _fraction(mixed(name + np.uint64(1))) < weight[dart]
        dart, name = dart[hit], name[hit]
        # Darts of later slices rank behind all earlier ones.
        rank = (np.uint64(piece) << np.uint64(58)) | (mixed(name + np.uint64(2)) >> np.uint64(6))
        np.minimum.at(signature, owner[dart] * size + (name % np.uint64(size)).astype(np.int64), rank)
        piece, span = piece + 1, span if piece == 0 else span * 2
        going = (signature.reshape(sets, size) == EMPTY).any(axis=1)[owner]
        owner, weight, width, low, cell = owner[going], weight[going], width[going], low[going], cell[going]
    return signature.reshape(sets, size)


def _bags(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, how often) of all distinct shingles of these texts."""
    owner, shingle, _ = shingles(texts, hashes)
    _, first, times = np.unique(shingle ^ mixed(owner.astype(np.uint64)), return_index=True, return_counts=True)
    return owner[first], shingle[first], times


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in portions(batches):
        texts = batch.column("text").to_pylist()
        owner, shingle, times = _bags(texts, hashes)
        darts = dart_signatures(owner, shingle, times.astype(np.float64), len(texts), BANDS * ROWS)
        bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mixed(bands * GOLDEN + darts[:, row::ROWS])
        # Equal weighted sets have equal sums of their scrambled elements.
        content = np.zeros((len(texts), 2), np.uint64)
        for half in range(2):
            np.add.at(content[:, half], owner, mixed(shingle + np.uint64(half)) * times.astype(np.uint64))
        same = [row.tobytes() for row in content]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(same, pa.binary()), pa.FixedSizeListArray.from_arrays(pa.array(signed(bands.ravel())), BANDS).cast(pa.list_(pa.int64()))],
            names=["doc_id", "version", "content", "bands"],
        )


@F.pandas_udf(DoubleType())
def shingle_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts' shingles."""
    hashes, found = WordHashes(), []
    for pair in zip(a, b, strict=True):
        _, shingle, times = _bags(list(pair), hashes)
        order = np.argsort(shingle, kind="stable")
        shingle, times = shingle[order], times[order]
        shared = np.flatnonzero(shingle[1:] == shingle[:-1])
        both = np.minimum(times[shared], times[shared + 1]).sum()
        found.append(both / (times.sum() - both) if len(times) else 1.0)
    return pd.Series(found)


def _elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each occurrence of a shingle, told apart by its number; ``size`` counts them."""
    hashes = WordHashes()
    for batch in portions(batches):
        owner, shingle, times = _bags(batch.column("text").to_pylist(), hashes)
        owner, element = np.repeat(owner, times), mixed(np.repeat(shingle, times) + ragged(times).astype(np.uint64))
        size = np.bincount(owner, minlength=batch.num_rows)[owner]
        yield pa.RecordBatch.from_arrays([pa.array(batch.column("node").to_numpy()[owner]), pa.array(signed(element)), pa.array(size)], names=["node", "element", "size"])


def similar_candidates(texts: DataFrame, nodes: DataFrame, space: Workspace, threshold: float) -> DataFrame:
    """All pairs (a, b) of different labels, one of them ``apart``, that can reach the threshold at all.

    ``nodes`` has (node, label, apart), ``texts`` their texts. This is an exact
    set-similarity join: with elements ordered from rare to common, two similar
    sets share an element early on in both, and how late it comes limits how
    much they can share in total. Texts that differ in many places begin with
    elements of their own and meet no other, however many they are.
    """
    elements = texts.join(nodes.select("node"), "node").select("node", "text").mapInArrow(_elements, "node bigint, element bigint, size bigint")
    elements = space.keep(elements, "elements")
    common = elements.groupBy("element").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("node").orderBy("holders", "element")
    first = elements.join(common.where("holders > 1"), "element", "left").fillna(1, ["holders"]).withColumn("at", F.row_number().over(order) - 1)
    first = first.where((F.col("at") <= F.col("size") * (1 - threshold) + 1e-6) & (F.col("holders") > 1)).join(nodes, "node")
    first = space.keep(first.select("element", "node", "size", "at", "label", "apart"), "prefixes")
    share = threshold / (1 + threshold)
    x, y = first.where(F.col("at") <= F.col("size") * (1 - 2 * share) + 1e-6).alias("x"), first.alias("y")
    fits = F.expr("x.element = y.element and x.label != y.label and x.size <= y.size") & (F.expr("least(x.size - x.at, y.size - y.at)") >= F.expr("x.size + y.size") * share - 1e-6)
    pairs = x.where("apart").join(y, fits).union(x.where("not apart").join(y.where("apart"), fits))
    return pairs.select(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b"))


def connected(links: DataFrame, space: Workspace) -> DataFrame:
    """(node, label) with the smallest node of each connected component, from links (a, b)."""
    both = space.keep(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    labels = space.keep(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # A node also takes over the label that its new label has by now.
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("after"))
        step = space.keep(step.join(jump, "next", "left").select("node", F.least("next", "after").alias("label"), (F.least("next", "after") != F.col("label")).alias("moved")), "labels")
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels


def _classes(docs: DataFrame, space: Workspace, threshold: float) -> DataFrame:
    """(doc_id, version, first) per row of ``docs``: the hash of its text, and the smallest (doc_id, version) of its class."""
    versions = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    texts = versions.where("doc_id is not null and text is not null")
    sketched = space.keep(texts.mapInArrow(_sketch, "doc_id bigint, version bigint, content binary, bands array<bigint>"), "sketches")
    copies = sketched.groupBy("content").agg(F.min(F.struct("doc_id", "version")).alias("first"))
    copies = space.keep(copies.withColumn("node", F.monotonically_increasing_id()), "copies")
    own = sketched.join(copies, "content").where("doc_id = first.doc_id and version = first.version").dropDuplicates(["node"])
    entries = own.select("node", F.explode("bands").alias("bucket"))
    # What is known of each bucket is written before it is joined, so that a very full one can be dealt to many tasks.
    shared = space.keep(entries.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1"), "shared")
    entries = space.keep(entries.join(shared, "bucket"), "entries")
    company = entries.groupBy("node").agg(F.sum("company").alias("total"))
    leaders = space.keep(entries.join(company, "node").groupBy("bucket").agg(F.max(F.struct("total", -F.col("node"))).alias("most")), "leaders")
    members = space.keep(entries.join(leaders, "bucket").select("bucket", "node", (-F.col("most.col2")).alias("leader")), "members")

    # Merged at every size: whether few or many documents are wanted, each text moves once.
    wanted = copies.join(members.select("node").distinct(), "node").select("first.*", "node")
    known = space.keep(texts.join(wanted.hint("merge"), ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("node", "text"), "texts")

    def compared(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar enough."""
        first, second = known.toDF("a", "text_a"), known.toDF("b", "text_b")
        return space.keep(pairs.distinct().join(first, "a").join(second, "b").where(shingle_similarity("text_a", "text_b") >= threshold).select("a", "b"), "similar")

    links = compared(members.where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")))
    labels = connected(links, space)
    placed = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    heads = labels.select(F.col("node").alias("leader"), F.col("label").alias("head"))
    placed = space.keep(placed.join(heads, "leader", "left").withColumn("head", F.coalesce("head", "leader")), "placed")
    mixed_buckets = placed.where("label != head").select("bucket").distinct()
    nodes = placed.join(mixed_buckets, "bucket").groupBy("node", "label").agg(F.max(F.col("label") != F.col("head")).alias("apart"))
    more = compared(similar_candidates(known, space.keep(nodes, "nodes"), space, threshold))
    if not more.isEmpty():
        labels = connected(links.union(more), space)
    linked = copies.join(labels, "node")
    names = linked.groupBy("label").agg(F.min("first").alias("name"))
    names = linked.join(names, "label").select("node", "name")
    classes = copies.join(names, "node", "left").select("content", F.coalesce("name", "first").alias("first"))
    grouped = sketched.select("doc_id", "version", "content").join(classes, "content").select("doc_id", "version", "first")
    alone = versions.where("doc_id is null or text is null").select("doc_id", "version", F.struct("doc_id", "version").alias("first"))
    return grouped.union(alone)


def near_duplicates(docs: DataFrame, space: Workspace, threshold: float = 0.8) -> DataFrame:
    """The class of near duplicates of each document: (doc_id, group_id), one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    texts are linked if the weighted Jaccard similarity of their five-word
    shingles (lower case, no punctuation) reaches ``threshold``; classes are
    the connected components, named by their smallest doc_id. Texts without
    any word are copies of each other; a row with a null text or doc_id is
    alone (``group_id`` is its doc_id). Repeated rows fall into one class; rows
    that share a doc_id but not their text are compared each on its own. An
    empty table gives an empty result.

    Equal documents are reduced to one before any join. In each bucket of a
    band, members are compared with one leader, the member with the most
    company over all bands. Those that stay apart from it may still be similar
    to another member; ``similar_candidates`` finds such pairs exactly. So each
    similar pair that shares a bucket ends up connected, and no bucket is
    expanded into all its pairs.
    """
    return _classes(docs, space, threshold).select("doc_id", F.col("first.doc_id").alias("group_id"))


def without_near_duplicates(docs: DataFrame, space: Workspace, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each class of near duplicates.

    Rows with a null doc_id stay; of rows that repeat a doc_id and its text, one stays.
    """
    key = ["doc_id", "_version"]
    rows = _classes(docs, space, threshold).withColumnRenamed("version", "_version")
    dropped = space.keep(rows.where("doc_id != first.doc_id or _version != first.version").select(key).distinct(), "dropped")
    repeated = space.keep(rows.where("doc_id is not null").groupBy(key).count().where("count > 1").select(key), "repeated")
    kept = docs.withColumn("_version", F.xxhash64("text")).join(dropped, key, "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    return kept.join(repeated, key, "left_anti").select(docs.columns).union(kept.join(repeated, key, "left_semi").dropDuplicates(key).select(docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: (doc_id, group_id, duplicate)."""
    groups = near_duplicates(corpus_table(spark, tables_dir, "documents"), Workspace(spark, "near_duplicates"))
    return groups.withColumn("duplicate", F.col("doc_id") != F.col("group_id"))
