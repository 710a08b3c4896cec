"""Fingerprints and components against brute force."""

import random

import numpy as np
import xxhash

from spinrate.llm.simhash import SEGMENTS, VantageTree, close_fingerprints, simhash, simhash_components, spanning_links
from texts import prose


def slow_fingerprint(text):
    words = [word for word in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if word]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """The smallest position that each value reaches over steps of at most four bits."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints():
    texts = ["", "  \n", "One", "one two three", "A b\tC d", "É x É y z", "a b c d " * 9, " ".join(prose(1, 3000)), "\x1c x y \x85 z w"]
    assert [simhash(text.encode(), at_once=100) for text in texts] == [slow_fingerprint(text) for text in texts]


def crowd(seed, size):
    """Made-up fingerprints: some alone, some in chains of small steps, some crowded around a centre."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(size // 3)]
    while len(values) < size:
        values.append((values[0] if len(values) % 2 else rng.choice(values)) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 6))}))
    return sorted(set(values))


def test_close_fingerprints_meet_in_a_shard():
    values = np.array(crowd(1, 3000), np.uint64)
    trees = [VantageTree.fitted(values, *segment) for segment in SEGMENTS]
    assert all(tree.leaves > 20 for tree in trees)
    met = set()
    for tree in trees:
        leaf, row, home = tree.shards(values)
        assert sorted(row[home].tolist()) == list(range(len(values)))
        for shard in np.unique(leaf):
            own, every = row[(leaf == shard) & home], row[leaf == shard]
            a, b = np.nonzero(np.bitwise_count(values[own][:, None] ^ values[every]) <= 4)
            met |= {(min(x, y), max(x, y)) for x, y in zip(own[a].tolist(), every[b].tolist(), strict=True)}
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4))
    assert met == set(zip(a.tolist(), b.tolist(), strict=True))


def test_spanning_links_connect_what_pairs_connect():
    values = crowd(2, 400)
    links = spanning_links(np.array(values, np.uint64), len(values))
    group = list(range(len(values)))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        assert low != high
        group = [low if g == high else g for g in group]
    assert group == components(values)


def test_large_shards_are_compared_in_parts(spark, space, monkeypatch):
    values = crowd(3, 500)
    nodes = spark.createDataFrame([(int(np.uint64(value).astype(np.int64)),) for value in values], "fingerprint bigint")
    monkeypatch.setattr("spinrate.llm.simhash.SHARD", 60)
    monkeypatch.setattr("spinrate.llm.simhash.THINNED", 2)
    group = list(range(len(values)))
    at = {int(np.uint64(value).astype(np.int64)): i for i, value in enumerate(values)}
    for a, b in close_fingerprints(nodes, space).collect():
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    assert group == components(values)


def test_components_of_documents(documents, space):
    base = prose(1, 600)
    texts = [(i + 10, " ".join([*base[: i * 3], *prose(100 + i, 2), *base[i * 3 + 2 :]])) for i in range(30)]
    texts += [(5, ""), (7, None), (3, " ".join(base)), (3, " ".join(base)), (None, " ".join(base)), (None, "alone in the world"), *((100 + i, " ".join(prose(200 + i, 30))) for i in range(30))]
    found = simhash_components(documents(*texts), space).collect()
    values = sorted({slow_fingerprint(text or "") for _, text in texts})
    group = dict(zip(values, components(values), strict=True))
    first = {}
    for doc, text in texts:
        if doc is not None:
            g = group[slow_fingerprint(text or "")]
            first[g] = min(doc, first.get(g, doc))
    expected = [(doc, slow_fingerprint(text or ""), first.get(group[slow_fingerprint(text or "")])) for doc, text in texts]
    assert sorted(((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in found), key=str) == sorted(expected, key=str)
    assert simhash_components(documents(), space).collect() == []
