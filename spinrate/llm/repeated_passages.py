"""Removing passages that repeat an earlier document, found through difference-cover anchors.

Hashing every window of 50 words would shuffle a row for each word. Instead,
shorter windows are hashed only where their position, modulo a period, lies in
a difference cover. Whatever the two positions of a repeated passage are, some
offset brings both into the cover, so any repeat of 50 words shares an aligned
anchor. Only windows around shared anchors are then extended to 50 words and
compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.words import WordHashes, portions, ragged, signed, window_hashes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 50
# Every difference modulo the period occurs between two of these positions.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1


class _Texts:
    """The words of some texts in one array, and which windows of it lie in a single text."""

    def __init__(self, texts: list[str], hashes: WordHashes):
        self.words = [WORDS.findall(text) for text in texts]
        self.counts = np.array([len(words) for words in self.words], np.int64)
        self.hashes = hashes.of([word for words in self.words for word in words])
        self.owner, self.position = np.repeat(np.arange(len(texts)), self.counts), ragged(self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of all windows of ``size`` words in texts of a whole window or more."""
        start = np.flatnonzero((self.counts[self.owner] - self.position >= size) & (self.counts[self.owner] >= WINDOW))
        return start, window_hashes(self.hashes, size)[start]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        start, found = self.windows(ANCHOR)
        aligned = np.isin(self.position[start] % PERIOD, COVER)
        return start[aligned], found[aligned]


def _rows(doc: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(signed(hashes))], names=["doc_id", "hash"])


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in portions(batches):
        texts = _Texts(batch.column("text").to_pylist(), hashes)
        start, found = texts.anchors()
        rows = _rows(batch.column("doc_id").to_numpy()[texts.owner[start]], found)
        yield rows.append_column("content", pa.array(batch.column("content").to_numpy()[texts.owner[start]]))


def _isin(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its owner, for values of ascending owners."""
    found = np.zeros(len(values), bool)
    edges = np.searchsorted(owner, np.arange(len(lists) + 1))
    for i in range(len(lists)):
        if lists[i].is_valid and edges[i] < edges[i + 1]:
            found[edges[i] : edges[i + 1]] = np.isin(values[edges[i] : edges[i + 1]], lists[i].values.to_numpy())
    return found


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 50-word windows that hold a shared anchor."""
    hashes = WordHashes()
    for batch in portions(batches):
        texts = _Texts(batch.column("text").to_pylist(), hashes)
        start, found = texts.anchors()
        shared = start[_isin(signed(found), texts.owner[start], batch.column("anchors"))]
        # A window at i holds the anchors that start from i to i + PERIOD - 1.
        marks = np.zeros(len(texts.hashes) + PERIOD + 1, np.int64)
        marks[shared] = 1
        total = np.concatenate([[0], np.cumsum(marks)])
        start, found = texts.windows(WINDOW)
        near = total[start + PERIOD] > total[start]
        yield _rows(batch.column("doc_id").to_numpy()[texts.owner[start[near]]], found[near])


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in portions(batches):
        texts = _Texts(batch.column("text").to_pylist(), hashes)
        start, found = texts.windows(WINDOW)
        start = start[_isin(signed(found), texts.owner[start], batch.column("repeats"))]
        ends = np.zeros(len(texts.hashes) + WINDOW + 1, np.int64)
        np.add.at(ends, start, 1)
        np.add.at(ends, start + WINDOW, -1)
        removed = np.cumsum(ends)[: len(texts.hashes)] > 0
        # A copy of an earlier document goes as a whole, if it has a window at all.
        removed |= batch.column("copy").to_numpy(zero_copy_only=False)[texts.owner] & (texts.counts[texts.owner] >= WINDOW)
        edges = np.cumsum(texts.counts) - texts.counts
        kept, gone = [], []
        for words, edge in zip(texts.words, edges.tolist(), strict=True):
            cut = removed[edge : edge + len(words)]
            gone.append(int(cut.sum()))
            kept.append(" ".join([word for word, out in zip(words, cut.tolist(), strict=True) if not out] if gone[-1] else words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(texts.counts), pa.array(gone, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, space: Workspace) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without what repeats an earlier one.

    A word goes if it is covered by a window of 50 consecutive words that also
    starts in a document with a smaller doc_id. Words are separated by ASCII
    white space and compared as they are; ``text`` has the words left, joined
    by single spaces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text has no words. Rows with a null doc_id are neither earlier nor later
    than others and stay whole; rows that repeat a doc_id are one document's
    texts, each kept apart from other doc_ids only. An empty table gives an
    empty result.

    Equal texts are found by one hash each, and only their first document
    takes part in the window comparison.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id is not null").withColumn("content", F.xxhash64("text"))

    # Copies of a text in an earlier document.
    contents = known.select("doc_id", "content", F.unhex(F.md5("text")).alias("b"))
    firsts = contents.groupBy("content", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = contents.join(firsts, ["content", "b"]).where("doc_id > first").select("doc_id", "content").distinct()
    copies = space.keep(copies, "copies")

    anchors = space.keep(known.mapInArrow(_anchors, "doc_id bigint, hash bigint, content bigint"), "cover")
    shared = anchors.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash")
    # Written first, as are the earliest windows, so that the rows of a very common hash can be dealt to many tasks in the join.
    shared = space.keep(shared, "shared")
    hits = anchors.join(shared, "hash").groupBy("doc_id", "content").agg(F.collect_set("hash").alias("anchors"))
    hits = space.keep(hits.join(copies, ["doc_id", "content"], "left_anti"), "anchors")

    windows = space.keep(known.join(hits, ["doc_id", "content"]).select("doc_id", "text", "anchors").mapInArrow(_windows, "doc_id bigint, hash bigint"), "windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash", "first")
    earliest = space.keep(earliest, "earliest")
    repeats = windows.join(earliest, "hash").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("hash").alias("repeats"))

    joined = texts.join(repeats, "doc_id", "left").join(copies.groupBy("doc_id").agg(F.collect_set("content").alias("copied")), "doc_id", "left")
    copy = F.coalesce(F.array_contains("copied", F.xxhash64("text")), F.lit(False))
    return joined.select("doc_id", "text", "repeats", copy.alias("copy")).mapInArrow(_keep, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the hash of what is left."""
    kept = without_repeats(corpus_table(spark, tables_dir, "documents"), Workspace(spark, "repeated_passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
