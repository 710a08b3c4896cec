"""Benchmark decontamination: test items that occur inside longer documents.

A short item inside a long document has a tiny Jaccard similarity to it, which
plain MinHash can't find. So items are partitioned by size, and for each size
class documents are searched in overlapping stretches of twice that size, in
which an item makes up a quarter at least. A stretch that agrees with an item
in any MinHash value makes the pair a candidate (compare Zhu et al., "LSH
Ensemble", 2016), and the share of the item's shingles that the document
really contains decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import corpus_table
from spinrate.llm.words import GOLDEN, SHINGLE_WORDS, WordHashes, mixed, portions, ragged, shingles

HASHES = 48
# Items are searched for in passes of so many bytes of item text, which every task holds in memory.
PASS_BYTES = 32_000_000
# An odd multiplier for each hash function.
MULTIPLIERS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def _spaced(text: str) -> str:
    """The text with each character of a script without spaces as a word of its own."""
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)


class ItemIndex:
    """The distinct shingles of each item, and its MinHash values by size class.

    ``short`` has the items of fewer words than a shingle: by their number of
    words, the ids of each word sequence's hash.
    """

    def __init__(self, items: list[tuple[int, str]]):
        texts, hashes = [_spaced(text) for _, text in items], WordHashes()
        owner, shingle, counts = shingles(texts, hashes)
        self.short: dict[int, dict[int, list[int]]] = {}
        for size in range(1, SHINGLE_WORDS):
            of = np.flatnonzero(counts == size)
            for number, value in zip(of.tolist(), shingles([texts[i] for i in of], hashes, size)[1].tolist(), strict=True):
                self.short.setdefault(size, {}).setdefault(value, []).append(items[number][0])
        whole = counts[owner] >= SHINGLE_WORDS
        owner, shingle = owner[whole], shingle[whole]
        self.ids, self.sets = [], []
        values: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        numbers, starts = np.unique(owner, return_index=True)
        for number, own in zip(numbers.tolist(), np.split(shingle, starts[1:]), strict=bool(len(numbers))):
            own = np.unique(own)
            size = 1 << int(len(own) - 1).bit_length()
            values.setdefault(size, []).append(((own[:, None] * MULTIPLIERS).min(axis=0), np.full(HASHES, len(self.ids))))
            self.ids.append(items[number][0])
            self.sets.append(own)
        self.tables = {}
        for size, found in sorted(values.items()):
            value, item = (np.concatenate(part) for part in zip(*found, strict=True))
            order = np.argsort(value)
            seen = np.zeros(1 << 20, bool)  # by the first 20 bits; most stretches end here
            seen[value >> np.uint64(44)] = True
            self.tables[size] = value[order], item[order], seen

    def candidates(self, owner: np.ndarray, shingle: np.ndarray) -> set[tuple[int, int]]:
        """(text, item number) pairs that agree in a MinHash value, from the shingles of consecutive texts."""
        if not self.tables or not len(shingle):
            return set()
        # Each text is filled up, with its last shingle, to whole stretches.
        texts, starts, lengths = np.unique(owner, return_index=True, return_counts=True)
        widest, base = max(self.tables), min(self.tables)
        filled = -(-lengths // widest) * widest
        text = np.repeat(texts, filled)
        shingle = shingle[np.repeat(starts, filled) + np.minimum(ragged(filled), np.repeat(lengths, filled) - 1)]
        pairs = set()
        for multiplier in MULTIPLIERS:
            least, size = (shingle * multiplier).reshape(-1, base).min(axis=1), base
            while size <= widest:
                if size in self.tables:
                    values, items, seen = self.tables[size]
                    stretch = np.minimum(least, np.append(least[1:], least[-1]))
                    at = np.flatnonzero(seen[stretch >> np.uint64(44)])
                    first, last = (np.searchsorted(values, stretch[at], side) for side in ("left", "right"))
                    times = last - first
                    item = items[np.repeat(first, times) + ragged(times)]
                    at = np.repeat(at, times) * size
                    # A stretch is two parts long, and the second may belong to the next text.
                    for part in (at, np.minimum(at + size, len(text) - 1)):
                        pairs.update(zip(text[part].tolist(), item.tolist(), strict=True))
                if size < widest:
                    least = np.minimum(least[::2], least[1::2])
                size *= 2
        return pairs


def _search(index, threshold: float):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = WordHashes(), index.value
        for batch in portions(batches):
            ids = batch.column("doc_id").to_pylist()
            texts = [_spaced(text) for text in batch.column("text").to_pylist()]
            owner, shingle, _ = shingles(texts, hashes)
            found = []
            for size, items in known.short.items():
                of, value, _ = shingles(texts, hashes, size)
                at = np.isin(value, np.fromiter(items, np.uint64, len(items)))
                for text, same in set(zip(of[at].tolist(), value[at].tolist(), strict=True)):
                    found.extend({"doc_id": ids[text], "item_id": item, "containment": 1.0} for item in items[same])
            for text, item in sorted(known.candidates(owner, shingle)):
                own = shingle[np.searchsorted(owner, text) : np.searchsorted(owner, text, "right")]
                share = float(np.isin(known.sets[item], own).mean())
                if share >= threshold:
                    found.append({"doc_id": ids[text], "item_id": known.ids[item], "containment": share})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())]))

    return search


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) of each item that a document contains.

    ``containment`` is the share of the item's distinct five-word shingles
    (lower case, no punctuation) that occur in the document, ``threshold`` or
    more. Items of fewer than five words must occur word for word. In scripts
    without spaces, each character is a word. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored. Rows with a null id or text and
    items without any word match nothing. Rows that repeat an id count
    as one, with their highest containment. An empty table gives no rows.

    Documents are only scanned, never shuffled. Items are held by every task
    in portions of bounded size, with one scan of the documents for each.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in part.collect()]))
        found.append(texts.mapInArrow(_search(index, threshold), "doc_id bigint, item_id bigint, containment double"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item. Rows with a null doc_id stay."""
    found = contained_items(docs, items, threshold).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document: (doc_id, item_id, containment)."""
    return contained_items(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
