"""Token counts and packing against the tokenizer library."""

import random

import numpy as np

from spinrate.llm.packing import TOKENIZER as BYTES
from spinrate.llm.packing import packed
from spinrate.llm.token_counts import TOKENIZER as WORDS
from spinrate.llm.token_counts import token_counts
from spinrate.llm.tokens import loaded, tokenizer_json
from texts import prose

PARTS = ["a", "b", "'s", "S", "don't", " ", "  ", "\n", "\t", "\r", "\x85", "　", "é", "İ", "Σσ", "1", "½", "#", "<|endoftext|>", "漢字", "é"]


def odd_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(1500)] + [" ".join(prose(1, 5000))]


def test_counts_equal_the_library(documents):
    texts, definition = odd_texts(), tokenizer_json(WORDS)
    expected = [len(x.ids) for x in loaded(definition).encode_batch(texts, add_special_tokens=False)]
    found = token_counts(documents(*enumerate(texts), (None, None)), definition).collect()
    counts = {row.doc_id: (row.n_bytes, row.n_tokens) for row in found}
    assert counts.pop(None) == (0, 0)
    assert counts == {i: (len(text.encode()), n) for i, (text, n) in enumerate(zip(texts, expected, strict=True))}


def test_packing_keeps_every_token_and_leaves_no_gap(documents, space):
    texts, definition = odd_texts(), tokenizer_json(BYTES)
    docs = documents(*enumerate(texts), (9999, None)).repartition(5)
    pieces = packed(docs, space, definition, size=64).collect()
    whole, sequences = {}, {}
    for row in sorted(pieces, key=lambda row: (row.doc_id, row.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(whole.setdefault(row.doc_id, [])) and row.length == len(ids)
        whole[row.doc_id] += ids
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert whole.pop(9999) == [0]
    assert whole == {i: x.ids + [0] for i, x in enumerate(loaded(definition).encode_batch(texts, add_special_tokens=False))}
    short = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
        short += [end] if end < 64 else []
    assert len(short) == len(set(short)) and all(size & (size - 1) == 0 for size in short)


def test_nothing_to_count_or_pack(documents, space):
    assert token_counts(documents(), tokenizer_json(WORDS)).collect() == []
    assert packed(documents(), space, tokenizer_json(BYTES)).collect() == []
