"""Document fingerprints from improbable byte windows, comparable without the texts.

Every window of 32 bytes has an entropy; how rare that entropy is in the whole
corpus ranks the window. Windows that are the rarest around them become
features, which are added to a chain of Bloom filters. Two documents are as
alike as the bits of their filters overlap beyond chance (compare Roussev,
"Data Fingerprinting with Similarity Digests", 2010).
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import corpus_table
from spinrate.llm.words import GOLDEN, mixed, portions, ragged

WINDOW = 32
LEVELS = 1000
# A feature is the rarest window in 16 or more of the stretches of 64 windows that hold it.
STRETCH, POPULAR = 64, 16
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5

_COUNTS = np.arange(WINDOW + 1)
_INFORMATION = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(np.int32)
_STEP = np.diff(_INFORMATION)  # what one more byte of a kind adds


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window, from 0 (one byte repeated) to 1000 (all different), in exact integers.

    Moving a window by a byte changes the counts of two byte values only, so
    the sums over all windows are differences of running totals.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    size = 1 << 14  # small enough for the processor's cache
    buffer = np.empty(size, bool)
    for block in range(0, len(data), size):
        for lag in range(1, min(WINDOW, len(data) - block)):
            end = min(block + size, len(data) - lag)
            same = np.equal(data[block + lag : end + lag], data[block:end], out=buffer[: end - block]).view(np.uint8)
            np.add(before[block + lag : end + lag], same, out=before[block + lag : end + lag])
            np.add(after[block:end], same, out=after[block:end])
    # The running totals may wrap around; their differences don't.
    gained = np.cumsum(_STEP[before], dtype=np.int32)
    lost = np.cumsum(_STEP[after], dtype=np.int32)
    total = gained[WINDOW - 1 :]
    total[1:] -= lost[: len(total) - 1]
    return LEVELS - total * LEVELS // _INFORMATION[WINDOW]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, (bytes, start of each, number of its windows), with a gap of zeros before each and at the end."""
    sizes = np.array([max(len(text), WINDOW) for text in texts], np.int64)
    gap = bytes(WINDOW + STRETCH)
    data = b"".join(gap + text.ljust(size, b"\0") for text, size in zip(texts, sizes.tolist(), strict=True)) + gap
    return np.frombuffer(data, np.uint8), np.cumsum(sizes + len(gap)) - sizes, sizes - WINDOW + 1


def digests(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """The fingerprint of each text: an array of Bloom filters (n x 256 bytes). ``rarity`` ranks entropy levels, rarest first."""
    data, starts, windows = _joined(texts)
    rank = np.full(len(data), LEVELS + 1, np.int64)
    inside = np.repeat(starts, windows) + ragged(windows)
    rank[inside] = rarity[entropy_levels(data)[inside]]
    rarest = (rank << 40) | np.arange(len(data))
    covered = 1
    while covered < STRETCH:
        rarest = np.minimum(rarest[:-covered], rarest[covered:])
        covered *= 2
    votes = np.bincount(rarest & ((1 << 40) - 1), minlength=len(data))
    chosen = votes >= POPULAR
    chosen = np.flatnonzero(chosen & (rank <= LEVELS))
    feature = np.zeros(len(chosen), np.uint64)
    parts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view(np.uint64)
    for part in parts.T:
        feature = mixed((feature ^ part) + GOLDEN)
    text = np.searchsorted(starts, chosen, "right") - 1
    _, first = np.unique(feature ^ mixed(text.astype(np.uint64)), return_index=True)
    first.sort()
    feature, text = feature[first], text[first]
    count = np.bincount(text, minlength=len(texts))
    chain = -(-count // FILTER_FEATURES)
    ends = np.cumsum(chain)
    bits = np.zeros((int(ends[-1]), FILTER_BITS), bool)
    row = (ends - chain)[text] + ragged(count) // FILTER_FEATURES
    for i in range(FEATURE_BITS):
        bits[row, (feature >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return np.split(np.packbits(bits, axis=1), ends[:-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How far the filters of two fingerprints overlap, from 0 (as by chance) to 1.

    Each filter of the shorter fingerprint counts with the best match among
    the other's, weighted by its bits.
    """
    a, b = sorted((a, b), key=len)
    if len(a) == len(b) and (a == b).all():
        return 1.0
    x, y = (np.unpackbits(side, axis=1).astype(np.float32) for side in (a, b))
    own, other = x.sum(axis=1), y.sum(axis=1)
    chance = np.outer(own, other) / FILTER_BITS
    best = (x @ y.T - chance) / np.maximum(np.minimum.outer(own, other) - chance, 1e-9)
    return float(np.clip((best.max(axis=1) * own).sum() / own.sum(), 0, 1))


def _levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS + 1, np.int64)
    for batch in portions(batches):
        data, starts, windows = _joined([text.encode() for text in batch.column("text").to_pylist()])
        counts += np.bincount(entropy_levels(data)[np.repeat(starts, windows) + ragged(windows)], minlength=LEVELS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS + 1), pa.int32()), pa.array(counts)], names=["level", "windows"])


def entropy_rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level by how few windows of the whole corpus have it, rarest first."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_levels, "level int, windows bigint").groupBy("level").agg(F.sum("windows")).collect()
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, windows in counted:  # 1,001 rows at most
        counts[level] = windows
    rarity = np.empty(LEVELS + 1, np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    return rarity


def fingerprints(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(doc_id, fingerprint) of every text, the filters as base64. See ``compared_neighbours`` for odd rows."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = digests([text.encode() for text in batch.column("text").to_pylist()], rarity)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b64encode(x.tobytes()).decode() for x in found])], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(of, "doc_id bigint, fingerprint string")


def _block(key: Column, splits: list[int], first: int = 0) -> Column:
    """How many of the ascending ``splits`` are at most ``key``, as a search tree."""
    if not splits:
        return F.lit(first)
    middle = len(splits) // 2
    return F.when(key < splits[middle], _block(key, splits[:middle], first)).otherwise(_block(key, splits[middle + 1 :], first + middle + 1))


def followed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in blocks sorted by descending doc_id, each ended by guests: copies of the next block's first rows.

    So each row's successor is the next row of its partition, and no task
    needs to hold more than its share. After the last document comes the first.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    docs = docs.withColumn("key", key)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(1, blocks)]
    splits = docs.agg(F.percentile_approx("key", shares or [0.5], 10_000)).first()[0] or []
    docs = docs.withColumn("block", _block(F.col("key"), sorted(set(splits))))
    heads = sorted(tuple(row) for row in docs.groupBy("block").agg(F.max("key")).collect())  # one for each block
    # The first row of a block is also wanted by the block before it in this order, the next higher one.
    wanted = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    host = F.lit(None).cast("int")
    if wanted:
        host = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[F.col("key")]
    places = F.array(F.struct(F.lit(False).alias("guest"), F.col("block").alias("block")), F.struct(F.lit(True).alias("guest"), host.alias("block")))
    rows = docs.select("doc_id", "text", "key", F.explode(places).alias("place")).where("place.block is not null").select("doc_id", "text", "key", "place.*")
    return rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "guest", F.desc("key"), "text")


def _comparer(rarity: np.ndarray):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[dict] = []
        for batch in portions(batches):
            rows = last + batch.select(["doc_id", "text", "guest"]).to_pylist()
            last = rows[-1:]
            changed = []
            for row, following in zip(rows, rows[1:], strict=False):
                cut = len(row["text"]) // 3
                changed.append(row["text"][: len(row["text"]) - cut] + following["text"][:cut])
            changed = [text.encode() for text in changed]
            own = digests([row["text"].encode() for row in rows], rarity)
            edited = digests(changed, rarity) if changed else []
            found = [
                (row["doc_id"], len(row["text"]), hashlib.sha256(changed[i]).hexdigest(), b64encode(own[i].tobytes()).decode(), b64encode(edited[i].tobytes()).decode(), likeness(own[i], edited[i]), likeness(own[i], own[i + 1]))
                for i, row in enumerate(rows[:-1])
                if not row["guest"]
            ]
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            columns = list(zip(*found, strict=True)) or [()] * len(types)
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return compare


def compared_neighbours(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, compared with that of the next document and of an edited text.

    The next document is that of the next smaller doc_id, and the first after
    the last. The edited text has its last third replaced by the beginning of
    the next document. ``near_edited`` and ``near_next`` are likenesses from 0
    to 1; equal texts have equal fingerprints.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Rows with a null doc_id come last, rows that repeat
    a doc_id follow each other by text. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return followed(texts).mapInArrow(
        _comparer(entropy_rarity(texts)),
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and to the next document."""
    return compared_neighbours(corpus_table(spark, tables_dir, "documents"))
