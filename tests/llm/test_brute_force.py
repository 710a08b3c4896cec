"""Searches over many small random texts against slow, plain versions of the same rules."""

import random
import re
from collections import Counter, defaultdict
from math import log2

import numpy as np

from spinrate.llm.boilerplate import without_boilerplate
from spinrate.llm.contamination import contained_items
from spinrate.llm.fingerprints import LEVELS, WINDOW, digests, entropy_levels, likeness
from spinrate.llm.near_duplicates import near_duplicates
from spinrate.llm.secret_scan import RULES, scan_versions
from spinrate.llm.toxicity import CHAR_GRAMS, Network
from texts import prose


def shingled(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_near_duplicate_classes(documents, space):
    rng, texts = random.Random(1), {}
    for base in range(9):
        for copy in range(8):
            words = prose(base, 120)
            for at in rng.sample(range(120), copy // 2):
                words[at] = f"changed{rng.randrange(10**9)}"
            texts[rng.randrange(10**6)] = words + words[:60] * (base % 2)  # repeats weigh more than once
    bags = {doc: shingled(words) for doc, words in texts.items()}
    group = {doc: doc for doc in sorted(texts)}
    for a in group:
        for b in group:
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if name == high else name for doc, name in group.items()}
    assert 9 < len(set(group.values())) < 60
    found = near_duplicates(documents(*[(doc, " ".join(words)) for doc, words in texts.items()]), space)
    assert dict(map(tuple, found.collect())) == group


def test_boilerplate_lines(documents, space):
    rng = random.Random(2)
    lines = [f"line {i}" for i in range(60)] + ["", "  "]
    docs = [(i, rng.choices(lines, weights=[1 / (n + 1) for n in range(62)], k=12), f"site{rng.randrange(25)}") for i in rng.sample(range(1000), 150)]
    sites, keeper = defaultdict(set), {}
    for doc, text, site in sorted(docs):
        for line in text:
            sites[line].add(site)
            keeper.setdefault(line, doc)
    spread = {line for line in sites if len(sites[line]) >= 10 and line.strip()}
    assert 5 < len(spread) < 55
    expected = {doc: "\n".join(line for line in text if line not in spread or keeper[line] == doc) for doc, text, _ in docs}
    found = without_boilerplate(documents(*[(doc, "\n".join(text), site) for doc, text, site in docs]), space, min_sites=10)
    assert {row.doc_id: row.text for row in found.collect()} == expected


def test_items_contained_in_documents(spark, documents):
    rng = random.Random(3)
    items = {i: prose(100 + i, rng.randint(12, 60)) for i in range(25)}
    docs = {}
    for doc in range(80):
        item = items[rng.randrange(25)]
        part = item[: len(item) - rng.randrange(len(item) // 2)]
        docs[doc] = prose(1000 + doc, rng.randint(0, 400)) + part + prose(2000 + doc, rng.randint(0, 400))
    expected = {}
    for doc, words in docs.items():
        known = shingled(words).keys()
        for item, text in items.items():
            own = shingled(text).keys()
            if len(own & known) >= 0.8 * len(own):
                expected[doc, item] = round(len(own & known) / len(own), 6)
    assert 20 < len(expected) < 80
    found = contained_items(documents(*[(doc, " ".join(words)) for doc, words in docs.items()]), spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string"))
    assert {(row.doc_id, row.item_id): round(row.containment, 6) for row in found.collect()} == expected


def test_secret_spans(spark, space):
    # Made-up credentials, whole and broken.
    rng = random.Random(4)
    pieces = ["password", "API_KEY", "apikey", "token", '"', "'", " ", "=", ":", "é", "😀", "\n", "abc", "123456", "x+/y_.=-", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "ffffffff"]
    texts = {f"file{i}": "".join(rng.choices(pieces, k=rng.randint(0, 60))) for i in range(300)}
    expected = {}
    for path, text in texts.items():
        expected[path] = sorted((x.start(), x.end(), rule.name) for rule in RULES for x in re.finditer(rule.pattern, text) if len(x[rule.group]) >= rule.least)
    assert {kind for spans in expected.values() for _, _, kind in spans} == {"assign", "access", "hex"}
    found = scan_versions(spark.createDataFrame(list(texts.items()), "path string, text string"), f"{space.path}/ledger", RULES)
    assert {row.path: sorted((x.start, x.end, x.kind) for x in row.findings) for row in found.collect()} == expected


def test_entropy_of_every_window():
    rng = np.random.default_rng(5)
    data = np.concatenate([rng.integers(0, top, 9000, dtype=np.uint8) for top in (2, 9, 255)])
    most = round(WINDOW * log2(WINDOW) * 1024)
    for at in range(0, len(data) - WINDOW + 1, 7):
        information = sum(round(n * log2(n) * 1024) for n in Counter(data[at : at + WINDOW].tolist()).values())
        assert entropy_levels(data[at : at + WINDOW])[0] == LEVELS - information * LEVELS // most
    every = entropy_levels(data)
    assert len(every) == len(data) - WINDOW + 1
    assert all(every[at] == entropy_levels(data[at : at + WINDOW])[0] for at in range(0, len(every), 7))


def test_likeness_falls_with_every_change():
    words, rarity = prose(6, 1000), np.arange(LEVELS + 1)
    texts = [" ".join(words[: 1000 - n] + prose(7, n)).encode() for n in (0, 100, 300, 600, 1000)]
    first, *others = digests(texts, rarity)
    found = [likeness(first, other) for other in others]
    assert found == sorted(found, reverse=True) and found[0] > 0.7 and found[-1] < 0.1


def test_gradients_are_slopes_of_the_loss():
    rng, words = np.random.default_rng(7), ["one", "two", "three", "unknown", "two2"]
    network = Network.new({"one": 1, "two": 2, "three": 3}, rng.normal(0, 1, 4), rng.normal(0, 1, CHAR_GRAMS))
    at, real, labels = rng.integers(0, 5, (6, 9)), np.arange(9) < rng.integers(2, 10, 6)[:, None], np.array([0, 1, 1, 0, 1, 0])

    def loss() -> float:
        logit = network.pooled(network.states(network.weighted(network.inputs(words)), at), real)[0].astype(float)
        return float(np.mean(np.logaddexp(0, logit) - labels * logit))

    for name, gradient in network.gradients(words, at, real, labels).items():
        weight = network.weights[name].reshape(-1)
        for i in np.argsort(-np.abs(gradient.reshape(-1)))[:5]:
            kept, found = weight[i], []
            for step in (0.01, -0.01):
                weight[i] = kept + step
                found.append(loss())
            weight[i] = kept
            assert abs((found[0] - found[1]) / 0.02 - gradient.reshape(-1)[i]) < 0.02 * abs(gradient.reshape(-1)[i]) + 1e-4, name
