"""Word hashing in numpy, shared by the operators that compare word sequences."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
# Words as near-duplicate and containment searches compare them: case and punctuation don't count.
PLAIN_WORDS = re.compile(r"\w+")
# Texts without spaces can be a single word. Words of more characters are rarely met again.
LONG_WORD = 64
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes by word. To bound memory, it keeps no long words and forgets all when it holds ``limit``."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ragged(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of these lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes: entry i covers words i to i + size - 1.

    A window's hash is a polynomial in its scrambled word hashes, built by
    doubling, so the work grows with the logarithm of ``size``.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    total, covered = np.zeros(len(words) - size + 1, np.uint64), 0
    power, width, multiplier = mixed(words + GOLDEN), 1, np.uint64(0xD6E8FEB86659FD93)
    while width <= size:
        if size & width:
            total = total * multiplier + power[covered : covered + len(total)]
            covered += width
        power = power[: len(power) - width] * multiplier + power[width:]
        multiplier = np.uint64(pow(int(multiplier), 2, 2**64))
        width *= 2
    return mixed(total)


def shingles(texts: Iterable[str], hashes: WordHashes, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, word count of each text) of all word shingles of these texts.

    A text of fewer than ``size`` words, but at least one, is padded to a single shingle.
    """
    found = [PLAIN_WORDS.findall(text.lower()) for text in texts]
    counts = np.array([len(words) for words in found], np.int64)
    padded = [hashes.of(words + [""] * (size - len(words))) for words in found if words]
    lengths = np.where(counts, np.maximum(counts, size), 0)
    if not padded:
        return np.empty(0, np.int64), np.empty(0, np.uint64), counts
    within = window_hashes(np.concatenate(padded), size)
    owner = np.repeat(np.arange(len(found)), lengths)[: len(within)]
    inside = (np.repeat(lengths, lengths) - ragged(lengths))[: len(within)] >= size
    return owner[inside], within[inside], counts


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers Spark stores."""
    return values.view(np.int64)
