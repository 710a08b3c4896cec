"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence fill sequences of their own; what remains of
each is shorter than one. The remainders' length histogram is packed by
non-negative least squares: of all combinations of two or three lengths that
fill a sequence exactly, it finds how often to repeat each so that together
they use up the histogram (compare Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Rounding leaves some remainders over,
which are packed one after another and cut where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.tokens import encoder, loaded, tokenizer_json
from spinrate.llm.words import portions

TOKENIZER, SEQUENCE, END = "byte_bpe_50k.json", 1024, 0


def _width(definition: str) -> int:
    """Bytes for each id: vocabularies of up to 65,536 entries need two."""
    return 2 if loaded(definition).get_vocab_size() <= 1 << 16 else 4


def _tokenizer(definition: str):
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoder(definition), f"<u{_width(definition)}"
        for batch in portions(batches):
            ids = [np.append(encode(text), END).astype(kind).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return tokenize


def exact_fills(size: int) -> np.ndarray:
    """All combinations of two or three lengths that add up to ``size``, ascending; 0 stands for no third."""
    a, b = np.meshgrid(np.arange(size), np.arange(1, size), indexing="ij")
    c = size - a - b
    return np.stack([a, b, c], axis=-1)[(a <= b) & (b <= c)]


def repeat_counts(histogram: np.ndarray, fills: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each fill: non-negative least squares against the histogram, rounded down to what is there.

    Solved by accelerated projected gradient steps; lengths that few
    documents have weigh as much as common ones.
    """
    stock = histogram.astype(np.float64)
    stock[0] = 0
    usable = (stock[fills] > 0) | (fills == 0)
    fills_at = np.flatnonzero(usable.all(axis=1))
    if not len(fills_at):
        return np.zeros(len(fills), np.int64)
    some, real = fills[fills_at], (fills[fills_at] > 0).astype(np.float64)
    degree = np.bincount(some.ravel(), real.ravel(), len(stock))
    step = 1 / (real * degree[some]).sum(axis=1)
    x = np.zeros(len(some))
    ahead, pace = x, 1.0
    for _ in range(rounds):
        left = stock - np.bincount(some.ravel(), (ahead[:, None] * real).ravel(), len(stock))
        after = np.maximum(0, ahead + step * (left[some] * real).sum(axis=1))
        quicker = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = np.maximum(0, after + (pace - 1) / quicker * (after - x)), after, quicker
    counts, remaining = np.zeros(len(fills), np.int64), histogram.astype(np.int64).copy()
    for at in np.argsort(-x, kind="stable"):
        wanted = int(np.ceil(x[at] - 0.01))
        if wanted <= 0:
            break
        lengths, times = np.unique(some[at][some[at] > 0], return_counts=True)
        counts[fills_at[at]] = used = min(wanted, int((remaining[lengths] // times).min()))
        remaining[lengths] -= used * times
    return counts


@dataclass
class Layout:
    """Where the remainders of each length go: the nth one of a length lies in the last range that starts at n or before."""

    starts: np.ndarray  # length * 2^40 + rank of the first remainder in the range, ascending
    sequences: np.ndarray  # sequence of that remainder; the next ones follow
    offsets: np.ndarray
    placed: np.ndarray  # by length, how many remainders the fills take
    used: int  # sequences

    @classmethod
    def of(cls, histogram: np.ndarray, size: int) -> Layout:
        fills = exact_fills(size)
        counts = repeat_counts(histogram, fills)
        placed, ranges, used = np.zeros(size, np.int64), [], 0
        for at in np.flatnonzero(counts):
            offset = 0
            for length in fills[at][fills[at] > 0].tolist():
                ranges.append(((length << 40) + int(placed[length]), used, offset))
                placed[length] += counts[at]
                offset += length
            used += int(counts[at])
        starts, sequences, offsets = (np.array(x, np.int64) for x in (zip(*sorted(ranges), strict=True) if ranges else ((), (), ())))
        return cls(starts, sequences, offsets, placed, used)


def _cutter(layout, size: int, leftover: int, full: int):
    """Cuts each document into its pieces. ``leftover``: tokens packed one after another; ``full``: sequences that lone documents fill."""
    known: Layout = layout.value
    # Sequences of the fills come first, then full ones, then leftovers; the last leftovers are cut into powers of two.
    edges = [leftover // size * size]
    for bit in reversed(range(size.bit_length())):
        if leftover % size >> bit & 1:
            edges.append(edges[-1] + (1 << bit))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "ids"):
            pieces = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * row["tokens"] else "<u4").astype("<u4")
                whole = row["tokens"] // size
                places = [(i * size, size, known.used + row["full_before"] + i, 0) for i in range(whole)]
                start, rest = whole * size, row["tokens"] % size
                if rest and row["rank"] < known.placed[rest]:
                    at = int(np.searchsorted(known.starts, (rest << 40) + row["rank"], "right")) - 1
                    passed = (rest << 40) + row["rank"] - int(known.starts[at])
                    places.append((start, rest, int(known.sequences[at]) + passed, int(known.offsets[at])))
                elif rest:
                    at = row["leftover_before"]
                    while rest:
                        last = max(i for i, edge in enumerate(edges) if edge <= at) if at >= edges[0] else -1
                        begin = edges[last] if last >= 0 else at // size * size
                        end = edges[last + 1] if last >= 0 else begin + size
                        length = min(rest, end - at)
                        number = edges[0] // size + last if last >= 0 else at // size
                        places.append((start, length, known.used + full + number, at - begin))
                        start, rest, at = start + length, rest - length, at + length
                for start, length, sequence, offset in places:
                    pieces.append((row["doc_id"], start, length, row["tokens"], sequence, offset, ids[start : start + length].tobytes()))
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(columns)], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut


def packed(docs: DataFrame, space: Workspace, definition: str, size: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents, placed in sequences of ``size`` tokens.

    A document is its text's tokens and an end token (id 0). Each piece has
    ``doc_id``, ``start`` and ``length`` in its document, ``doc_tokens``, the
    document's length, ``sequence_id``, ``offset`` in that sequence, and
    ``ids``, its tokens as little-endian unsigned 32-bit integers. Sequences
    are filled without gaps to ``size``; a last few, shorter ones have a power
    of two as their length.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and still gets its end token. Null and repeated
    doc_ids are packed row by row. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = texts.mapInArrow(_tokenizer(definition), "doc_id bigint, ids binary")
    tokens = tokens.select("doc_id", "ids", (F.octet_length("ids") / _width(definition)).cast("bigint").alias("tokens"), F.monotonically_increasing_id().alias("row"))
    tokens = space.keep(tokens, "tokens")

    # Rows were numbered by the task that wrote them. Ranks and running totals are taken
    # within each task's rows first, and then over the tasks' totals.
    rows = tokens.select("row", F.shiftright("row", 33).alias("part"), (F.col("tokens") % size).alias("rest"), F.expr(f"tokens div {size}").alias("full"))
    parts = space.keep(rows.groupBy("part", "rest").agg(F.count("*").alias("count"), F.sum("full").alias("full")), "parts")
    histogram = np.zeros(size, np.int64)
    for length, count in parts.groupBy("rest").agg(F.sum("count")).collect():  # at most ``size`` rows
        histogram[length] = count
    layout = Layout.of(histogram, size)
    placed = F.array(*[F.lit(int(x)) for x in layout.placed])

    by_length, by_part = Window.partitionBy("rest").orderBy("part"), Window.orderBy("part")
    ranks = parts.withColumn("before", F.sum("count").over(by_length) - F.col("count"))
    over = F.greatest(F.lit(0), F.least("count", F.col("before") + F.col("count") - placed[F.col("rest").cast("int")]))
    totals = ranks.groupBy("part").agg(F.sum("full").alias("full"), F.sum(over * F.col("rest")).alias("left"))
    totals = totals.select("part", (F.sum("full").over(by_part) - F.col("full")).alias("full_start"), (F.sum("left").over(by_part) - F.col("left")).alias("left_start"))
    within, among = Window.partitionBy("part").orderBy("row"), Window.partitionBy("part", "rest").orderBy("row")
    rows = rows.join(ranks.select("part", "rest", "before"), ["part", "rest"]).withColumn("rank", F.col("before") + F.row_number().over(among) - 1)
    rest = F.when(F.col("rank") >= placed[F.col("rest").cast("int")], F.col("rest")).otherwise(0)
    rows = rows.join(totals, "part").select(
        "row", "rank",
        (F.col("full_start") + F.sum("full").over(within) - F.col("full")).alias("full_before"),
        (F.col("left_start") + F.sum(rest).over(within) - rest).alias("leftover_before"),
    )
    leftover = int(((histogram - layout.placed) * np.arange(size)).sum())
    full = parts.agg(F.sum("full")).first()[0] or 0
    cut = _cutter(spark.sparkContext.broadcast(layout), size, leftover, full)
    return tokens.join(rows, "row").mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: a row for each piece, with the CRC-32 of its ids."""
    pieces = packed(corpus_table(spark, tables_dir, "documents"), Workspace(spark, "packing"), tokenizer_json(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
