"""Toxicity scores from a bidirectional gated recurrent network, trained and run in numpy.

A word enters the network as an embedding of the word and one of its
characters. Two recurrent passes read a window of words in both directions,
attention weighs their states, and a document's score is that of its worst
window. Windows overlap by half, so a phrase never falls between two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import corpus_table
from spinrate.llm.words import PLAIN_WORDS, mixed, portions, ragged

WINDOW, STRIDE = 32, 16
WORD_SIZE, CHAR_SIZE, STATE = 8, 8, 8
CHAR_GRAMS = 1 << 16
# A network learns from so many documents of each class at most. Of a text longer than all pieces together, it reads
# so many pieces of so many characters, spread evenly from its start to its end.
SAMPLE, PIECES, PIECE_CHARS = 2000, 10, 500
# Inputs are worked out for so many words at a time.
WORDS_AT_ONCE = 20_000
THRESHOLD = 0.3


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number) of all groups of 3, 5 and 7 neighbouring characters, word ends included, in order of the words."""
    codes = np.frombuffer("".join(f"\n{word or ' '}\n" for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([max(len(word), 1) + 2 for word in words], np.int64)
    owner, left = np.repeat(np.arange(len(words)), lengths), np.repeat(lengths, lengths) - ragged(lengths)
    found, of = [], []
    for size in (3, 5, 7):
        inside = np.flatnonzero(left >= size)
        value = np.full(len(inside), size, np.uint64)
        for i in range(size):
            value = value * np.uint64(0x100000001B3) + codes[inside + i]
        found.append((mixed(value) % np.uint64(CHAR_GRAMS)).astype(np.int64))
        of.append(owner[inside])
    order = np.argsort(np.concatenate(of), kind="stable")
    return np.concatenate(found)[order], np.concatenate(of)[order]


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, first word) of all windows of texts with so many words: one at least, and every word is in one."""
    number = np.maximum(1, -(-(counts - STRIDE) // STRIDE))
    return np.repeat(np.arange(len(counts)), number), ragged(number) * STRIDE


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """``vocabulary`` numbers the known words from 1; word 0 stands for all others."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, vocabulary: dict[str, int], words: np.ndarray, grams: np.ndarray, seed: int = 7) -> Network:
        """``words`` and ``grams``, how much likelier each is in toxic texts, are the start of their embeddings."""
        draw = np.random.default_rng(seed).normal
        size = WORD_SIZE + CHAR_SIZE
        weights = {"word": draw(0, 0.05, (len(vocabulary) + 1, WORD_SIZE)), "char": draw(0, 0.05, (CHAR_GRAMS, CHAR_SIZE))}
        weights["word"][:, 0], weights["word"][0], weights["char"][:, 0] = words, 0, grams
        for way in "fb":  # forwards, backwards
            weights |= {f"W{way}": draw(0, size**-0.5, (size, 3 * STATE)), f"U{way}": draw(0, STATE**-0.5, (STATE, 3 * STATE)), f"b{way}": np.zeros(3 * STATE)}
        weights |= {"attend": draw(0, 0.3, 2 * STATE), "out": draw(0, 0.3, 2 * STATE), "bias": np.full(1, -1.0)}
        return cls(vocabulary, {name: value.astype(np.float32) for name, value in weights.items()})

    def inputs(self, words: list[str]) -> np.ndarray:
        """What enters the network for each of these words."""
        if not words:
            return np.empty((0, WORD_SIZE + CHAR_SIZE), np.float32)
        if len(words) > WORDS_AT_ONCE:
            return np.concatenate([self.inputs(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        bucket, word = _grams(words)
        count = np.bincount(word)
        chars = np.add.reduceat(self.weights["char"][bucket], np.cumsum(count) - count) / np.sqrt(count)[:, None]
        return np.hstack([self.weights["word"][[self.vocabulary.get(word, 0) for word in words]], chars]).astype(np.float32)

    def states(self, entered: dict[str, np.ndarray], at: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (window x position x both directions) over rows ``at`` of the already weighted inputs."""
        found = np.empty((*at.shape, 2 * STATE), np.float32)
        for way, order, part in (("f", range(at.shape[1]), slice(0, STATE)), ("b", range(at.shape[1])[::-1], slice(STATE, None))):
            state, recur = np.zeros((len(at), STATE), np.float32), self.weights[f"U{way}"]
            for i in order:
                x, again = entered[way][at[:, i]], state @ recur
                gates = _sigmoid(x[:, : 2 * STATE] + again[:, : 2 * STATE])
                new = np.tanh(x[:, 2 * STATE :] + gates[:, STATE:] * again[:, 2 * STATE :])
                if trace is not None:
                    trace.append((way, i, state, gates, new, again[:, 2 * STATE :]))
                state = new + gates[:, :STATE] * (state - new)
                found[:, i, part] = state
        return found

    def pooled(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(logit, attention, pooled state) of each window; only ``real`` positions get attention."""
        attention = np.where(real, np.exp(np.clip(states @ self.weights["attend"], -30, 30)), 0)
        attention /= np.maximum(attention.sum(axis=1, keepdims=True), 1e-20)
        pooled = (attention[:, :, None] * states).sum(axis=1)
        return pooled @ self.weights["out"] + self.weights["bias"], attention, pooled

    def weighted(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {way: inputs @ self.weights[f"W{way}"] + self.weights[f"b{way}"] for way in "fb"}

    def gradients(self, words: list[str], at: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over windows ``at`` of these distinct words."""
        w, trace, inputs = self.weights, [], self.inputs(words)
        states = self.states(self.weighted(inputs), at, trace)
        logit, attention, pooled = self.pooled(states, real)
        error = (_sigmoid(logit) - labels) / len(at)
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        grad["out"], grad["bias"] = pooled.T @ error, error.sum(keepdims=True)
        along = error[:, None] * w["out"]
        lean = attention * ((states - pooled[:, None]) * along[:, None]).sum(axis=2)
        grad["attend"] = np.einsum("wp,wps->s", lean, states)
        upon = attention[:, :, None] * along[:, None] + lean[:, :, None] * w["attend"]
        entering = np.zeros_like(inputs)
        flow = {way: np.zeros((len(at), STATE), np.float32) for way in "fb"}
        for way, i, before, gates, new, again in reversed(trace):
            d = flow[way] + upon[:, i, :STATE] if way == "f" else flow[way] + upon[:, i, STATE:]
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            d_new = d * (1 - keep) * (1 - new * new)
            d_gates = np.hstack([d * (before - new), d_new * again]) * gates * (1 - gates)
            d_again = np.hstack([d_gates, d_new * reset])
            d_x = np.hstack([d_gates, d_new])
            flow[way] = d * keep + d_again @ w[f"U{way}"].T
            grad[f"U{way}"] += before.T @ d_again
            grad[f"W{way}"] += inputs[at[:, i]].T @ d_x
            grad[f"b{way}"] += d_x.sum(axis=0)
            np.add.at(entering, at[:, i], d_x @ w[f"W{way}"].T)
        np.add.at(grad["word"], [self.vocabulary.get(word, 0) for word in words], entering[:, :WORD_SIZE])
        grad["word"][0] = 0
        bucket, word = _grams(words)
        np.add.at(grad["char"], bucket, (entering[:, WORD_SIZE:] / np.sqrt(np.bincount(word))[:, None])[word])
        return grad


@dataclass
class Windows:
    """Windows over texts whose words are held one after another.

    ``rows`` has the table row of each word and ends with that of no word.
    Window i is one of text ``text[i]``, begins at ``start[i]`` in ``rows``
    and has ``length[i]`` words.
    """

    rows: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def taken(self, some: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(table rows of the words, which of them are words) of some windows."""
        within = np.arange(WINDOW)
        real = within < self.length[some][:, None]
        return self.rows[np.where(real, self.start[some][:, None] + within, -1)], real

    @classmethod
    def of(cls, reader: Reader, texts: list[str], at_once: int = 100) -> Windows:
        """All windows of many texts, of which only a few at a time are held as words."""
        parts, before = [], 0
        for i in range(0, len(texts), at_once):
            part = reader.arranged(texts[i : i + at_once])
            parts.append((part.rows[:-1], part.text + i, part.start + before, part.length))
            before += len(part.rows) - 1
        rows, *others = (np.concatenate(part) for part in zip(*parts, strict=True))
        return cls(np.append(rows, np.int32(0)), *others)


class Reader:
    """Scores whole texts with a network. Remembers the weighted inputs of words, up to ``limit`` of them."""

    def __init__(self, network: Network, limit: int = 300_000):
        self.network, self.limit = network, limit
        self.clear()

    def clear(self) -> None:
        self.rows = {"": 0}
        self.table = {way: x.repeat(1024, axis=0) for way, x in self.network.weighted(np.zeros((1, WORD_SIZE + CHAR_SIZE), np.float32)).items()}

    def arranged(self, texts: list[str]) -> Windows:
        """All windows of these texts."""
        found = [PLAIN_WORDS.findall(text.lower()) for text in texts]
        new = set().union(*found).difference(self.rows)
        if len(self.rows) + len(new) > self.limit:
            self.clear()
            new = set().union(*found)
        new, used = sorted(new), len(self.rows)
        self.rows.update(zip(new, range(used, used + len(new)), strict=True))
        for way, values in self.network.weighted(self.network.inputs(new)).items():
            if len(self.rows) > len(self.table[way]):
                self.table[way] = np.resize(self.table[way], (2 * len(self.rows), 3 * STATE))
            self.table[way][used : used + len(new)] = values
        counts = np.array([len(words) for words in found], np.int64)
        rows = np.fromiter((self.rows[word] for words in found for word in words), np.int32, counts.sum())
        text, first = windows(counts)
        return Windows(np.append(rows, np.int32(0)), text, first + (np.cumsum(counts) - counts)[text], np.minimum(counts[text] - first, WINDOW))

    def logits(self, found: Windows, block: int = 4096) -> np.ndarray:
        parts = []
        for i in range(0, len(found.text), block):
            at, real = found.taken(slice(i, i + block))
            parts.append(self.network.pooled(self.network.states(self.table, at), real)[0])
        return np.concatenate(parts)

    def scores(self, texts: list[str]) -> np.ndarray:
        found = self.arranged(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, found.text, self.logits(found))
        return _sigmoid(worst)


def _leaning(sets: Iterable[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Half the logarithm of how much likelier texts with label 1 are to have each feature, nearer to 0 for rare ones.

    ``sets`` has the features of each text, every one once.
    """
    count = np.zeros((2, size), np.int64)
    for found, label in zip(sets, labels.astype(int), strict=True):
        count[label, found] += 1
    rate = [(count[value] + 0.5) / ((labels == value).sum() + 1) for value in (0, 1)]
    total = count[0] + count[1]
    return np.log(rate[1] / rate[0]) / 2 * total / (total + 10)


def train(texts: list[str], labels: list[int], epochs: int = 12, seed: int = 7) -> Network:
    """A network that tells texts with label 1 from those with label 0.

    A toxic text needn't be toxic throughout, so the network learns from the
    window of each text that scores highest, found anew every few epochs, and
    from random windows of clean texts.
    """
    texts, labels = [*texts, ""], np.array([*labels, 0], np.float32)  # an empty text is clean
    random = np.random.default_rng(seed)
    # Found anew each time: held for all texts at once, the words would take many times the space of the texts.
    vocabularies = lambda: (sorted(set(PLAIN_WORDS.findall(text.lower()))) for text in texts)
    seen = Counter(word for words in vocabularies() for word in words)
    known = {word: i + 1 for i, word in enumerate(sorted(word for word, count in seen.items() if count >= 3))}
    words = _leaning((np.unique([known.get(word, 0) for word in words]).astype(np.int64) for words in vocabularies()), labels, len(known) + 1)
    grams = _leaning((np.unique(_grams(words)[0]) for words in vocabularies()), labels, CHAR_GRAMS)
    del seen
    network = Network.new(known, words, grams, seed)
    moment = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in network.weights.items()}
    step = 0
    for epoch in range(epochs):
        if epoch % 3 == 0:
            reader = Reader(network, limit=10**9)
            found = Windows.of(reader, texts)
            words, clean = list(reader.rows), np.flatnonzero(labels[found.text] == 0)
            order = np.lexsort([reader.logits(found), found.text])
            worst = order[np.append(np.flatnonzero(np.diff(found.text[order])), len(order) - 1)]
            del reader  # it holds the inputs of all words
        chosen = random.permutation(np.concatenate([worst, random.choice(clean, min(len(clean), len(texts) // 2), replace=False)]))
        for part in np.array_split(chosen, max(1, len(chosen) // 128)):
            at, real = found.taken(part)
            used, local = np.unique(at, return_inverse=True)
            grads = network.gradients([words[i] for i in used], local.reshape(at.shape), real, labels[found.text[part]])
            step += 1
            for name, grad in grads.items():
                first, second = moment[name]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad * grad - second)
                rate = 0.01 * (1 - epoch / epochs)
                network.weights[name] -= (rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return network


def _excerpt(text: str) -> Column:
    """The text of this column, or pieces from all over it if it is long. Words cut at the ends of a piece are left out."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.floor(i * (F.length(text) - PIECE_CHARS) / (PIECES - 1)).cast("int") + 1)
    pieces = F.transform(starts, lambda start: F.regexp_replace(F.substring(text, start, PIECE_CHARS), r"^\S{1,30}\s|\s\S{1,30}$", " "))
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, F.col(text)).otherwise(F.array_join(pieces, " "))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network trained on a bounded sample of labelled documents.

    These are ``sample`` of each class at most, chosen by a hash of doc_id and
    whatever their length. Long texts take part with pieces from all over them.
    """
    chosen = None
    for value in (0, 1):
        some = labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("doc_id", _excerpt("text").alias("text"), "toxic").collect()
    rows.sort()
    return train([row.text for row in rows], [row.toxic for row in rows])


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) of every whole text, from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text scores as an empty one. Null and repeated doc_ids are scored row by
    row; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(reader.scores(batch.column("text").to_pylist()), pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more. Nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in portions(batches):
            scores = reader.scores([text or "" for text in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)


HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"


def trained_network(spark: SparkSession, tables_dir: str) -> Network:
    """The network for this corpus, which learns from all labels but those of the held-out quarter."""
    labels = corpus_table(spark, tables_dir, "labels").where(f"not {HELD_OUT}")
    return train_on(corpus_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, from a network that never saw the labels of the held-out quarter."""
    scores = toxicity_scores(corpus_table(spark, tables_dir, "documents"), trained_network(spark, tables_dir))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
