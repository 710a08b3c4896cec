"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in few bits are close in at least one of several
segments of their bits. Each segment has a vantage-point tree: every branch
splits fingerprints by their Hamming distance from a vantage point. By the
triangle inequality, partners of a fingerprint can only lie beyond the split
if its own distance is within the search radius of it; then it visits both
branches. A leaf is a shard that holds its own fingerprints and those visitors
from across its boundaries, and all pairs close enough are found in shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.near_duplicates import connected
from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.words import mixed, portions, signed

SHINGLE_WORDS, SEED, DISTANCE = 4, 42, 4
# (lowest bit, number of bits, search radius). Fingerprints outside all radii differ in 2 + 2 + 1 bits or more.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
# Trees are fitted to one distinct fingerprint in ``THINNED``, and to ``SAMPLE`` or so at most. A branch of
# ``LEAF`` of these isn't split further. Shards of more than ``SHARD`` fingerprints are compared in parts.
THINNED, SAMPLE, LEAF, SHARD = 64, 1 << 18, 48, 8192


def simhash(text: bytes, at_once: int = 1 << 16) -> int:
    """The fingerprint of a text: bits that are set in over half the hashes of its word shingles."""
    words = text.lower().split()  # of bytes: only A to Z change, and only ASCII white space splits
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), at_once):
        cut = zip(starts[i : i + at_once].tolist(), ends[i : i + at_once].tolist(), strict=True)
        hashes = np.array([digest(joined[start:end], SEED) for start, end in cut], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        found = np.array([simhash(text) for text in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(found))], names=["doc_id", "fingerprint"])


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class VantageTree:
    """A tree over some bits of fingerprints. Branch i has its children at ``near[i]`` and ``far[i]``; a negative child is leaf -1 - child."""

    mask: np.uint64
    radius: int
    points: list[np.uint64] = field(default_factory=list)
    splits: list[int] = field(default_factory=list)
    near: list[int] = field(default_factory=list)
    far: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fitted(cls, sample: np.ndarray, low: int, bits: int, radius: int) -> VantageTree:
        tree = cls(np.uint64((1 << bits) - 1 << low), radius)
        tree._grow(np.sort(sample & tree.mask), np.random.default_rng(7))
        return tree

    def _grow(self, values: np.ndarray, random: np.random.Generator) -> int:
        """Builds the branch of these values and returns its number."""
        best = None
        # Of a few vantage points, the one that splits into the most even halves.
        for point in random.choice(values, min(8, len(values)), replace=False) if len(values) > LEAF else ():
            away = distance(values, point)
            for split in {int(np.median(away)), int(np.median(away)) - 1}:
                uneven = abs(2 * int((away <= split).sum()) - len(values))
                if uneven < len(values) and (best is None or uneven < best[0]):
                    best = uneven, point, split
        if best is None:
            self.leaves += 1
            return -self.leaves
        _, point, split = best
        at = len(self.points)
        for part, value in ((self.points, point), (self.splits, split), (self.near, 0), (self.far, 0)):
            part.append(value)
        close = distance(values, point) <= split
        self.near[at], self.far[at] = self._grow(values[close], random), self._grow(values[~close], random)
        return at

    def shards(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(leaf, row number, whether it lives there) of all shards where each fingerprint lives or looks for partners.

        Two partners would visit each other, so only visits to leaves after a fingerprint's own are kept.
        """
        values, none = fingerprints & self.mask, np.empty(0, np.int64)
        found = [(none, none, none.astype(bool))]
        waiting = [(0 if self.points else -1, np.arange(len(values)), np.ones(len(values), bool))]
        while waiting:
            branch, rows, home = waiting.pop()
            if not len(rows):
                continue
            if branch < 0:
                found.append((np.full(len(rows), -1 - branch), rows, home))
                continue
            away = distance(values[rows], self.points[branch]).astype(np.int64)
            inside = away <= self.splits[branch]
            for child, there, reached in ((self.near[branch], inside, away - self.radius <= self.splits[branch]), (self.far[branch], ~inside, away + self.radius > self.splits[branch])):
                waiting.append((child, rows[reached], (home & there)[reached]))
        leaf, row, home = (np.concatenate(part) for part in zip(*found, strict=True))
        own = np.empty(len(values), np.int64)
        own[row[home]] = leaf[home]
        kept = leaf >= own[row]
        return leaf[kept], row[kept], home[kept]


def _entries(trees: list[VantageTree], batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shard, fingerprint, whether it lives there) over all trees, whose leaves are numbered one after another."""
    values, before, found = batch.column("fingerprint").to_numpy().view(np.uint64), 0, []
    for tree in trees:
        leaf, row, home = tree.shards(values)
        found.append((leaf + before, values[row], home))
        before += tree.leaves
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def spanning_links(values: np.ndarray, homes: int, most: int = DISTANCE) -> list[tuple[int, int]]:
    """Links (positions in ``values``) that connect all that pairs within ``most`` bits connect, without links to spare.

    At least one of a pair must be among the first ``homes`` values.
    """
    group, links = np.arange(len(values)), []
    for start in range(0, homes, 64):
        block = distance(values[start : min(start + 64, homes), None], values[start:]) <= most
        for i in np.flatnonzero(block.sum(axis=1) > 1).tolist():
            partners = np.flatnonzero(block[i]) + start
            partners = partners[group[partners] != group[start + i]]
            if len(partners):
                others, one_of_each = np.unique(group[partners], return_index=True)
                links += [(start + i, int(j)) for j in partners[one_of_each]]
                group[np.isin(group, others)] = group[start + i]
    return links


def close_fingerprints(nodes: DataFrame, space: Workspace) -> DataFrame:
    """Links (a, b) between the distinct values of ``fingerprint`` that connect all pairs within ``DISTANCE`` bits."""
    every = max(THINNED, nodes.count() // SAMPLE)
    sample = np.array([row[0] for row in nodes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).collect()], np.int64).view(np.uint64)
    trees = [VantageTree.fitted(sample, *segment) for segment in SEGMENTS]
    shared = nodes.sparkSession.sparkContext.broadcast(trees)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(sum(tree.leaves for tree in shared.value), np.int64)
        for batch in batches:
            sizes += np.bincount(_entries(shared.value, batch)[0], minlength=len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sizes)), pa.array(sizes[sizes > 0])], names=["shard", "size"])

    # The trees bound the number of shards.
    parts = np.ones(sum(tree.leaves for tree in trees), np.int64)
    for shard, size in nodes.mapInArrow(counted, "shard bigint, size bigint").groupBy("shard").agg(F.sum("size")).collect():
        parts[shard] = -(-size // SHARD)
    divided = nodes.sparkSession.sparkContext.broadcast(parts)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each entry with its cell. The parts of a large shard meet in pairs, each pair in a cell of its own."""
        for batch in batches:
            shard, value, home = _entries(shared.value, batch)
            count = divided.value[shard]
            part = (mixed(value) % count.astype(np.uint64)).astype(np.int64)
            for other in range(int(count.max(initial=1))):
                some = (other < count) & ((other != part) | (count == 1))
                low, high = np.minimum(part, other)[some], np.maximum(part, other)[some]
                yield pa.RecordBatch.from_arrays([pa.array(shard[some]), pa.array(low), pa.array(high), pa.array(signed(value[some])), pa.array(home[some])], names=["shard", "low", "high", "fingerprint", "home"])

    def compared(cell: pa.Table) -> pa.Table:
        home = cell.column("home").to_numpy()
        values = cell.column("fingerprint").to_numpy().view(np.uint64)[np.argsort(~home, kind="stable")]
        a, b = np.array(spanning_links(values, int(home.sum())), np.int64).reshape(-1, 2).T
        return pa.table({"a": signed(values[a]), "b": signed(values[b])})

    cells = nodes.mapInArrow(dealt, "shard bigint, low bigint, high bigint, fingerprint bigint, home boolean")
    return space.keep(cells.groupBy("shard", "low", "high").applyInArrow(compared, "a bigint, b bigint"), "close")


def simhash_components(docs: DataFrame, space: Workspace) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Texts are linked if their fingerprints differ in at most four bits; a
    component is what links connect, named by its smallest doc_id. Case from A
    to Z doesn't count, and white space only separates words.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text, like any without words, has the fingerprint 0. Each repeated row gets
    its row. Null doc_ids take part but name a component only if it has no
    other, and an empty table gives an empty result.

    Equal fingerprints are one node of the search, however many documents have them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = space.keep(texts.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"), "fingerprints")
    nodes = space.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    labels = connected(close_fingerprints(nodes.select("fingerprint"), space), space).toDF("fingerprint", "label")
    linked = nodes.join(labels, "fingerprint")
    names = linked.groupBy("label").agg(F.min("first").alias("name"))
    named = space.keep(linked.join(names, "label").select("fingerprint", "name"), "names")
    # Written first, so that the documents of a very common fingerprint can be dealt to many tasks in the join.
    components = space.keep(nodes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("name", "first").alias("component_id")), "components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component of near duplicates."""
    found = simhash_components(corpus_table(spark, tables_dir, "documents"), Workspace(spark, "simhash"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
