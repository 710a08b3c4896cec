"""Filter orders against removing documents one filter after another."""

import random
from itertools import permutations

import numpy as np

from spinrate.llm.filter_audit import coalition_worths, filter_interactions, quality_verdicts, shares
from texts import prose


def test_shares_are_averages_over_all_orders():
    counts = np.random.default_rng(1).integers(0, 90, 16)
    worths = coalition_worths(counts)
    assert worths.tolist() == [sum(int(n) for fails, n in enumerate(counts) if fails & group) for group in range(16)]
    expected = [0] * 4
    for order in permutations(range(4)):
        before = 0
        for i in order:
            expected[i] += worths[before | 1 << i] - worths[before]
            before |= 1 << i
    assert shares(worths, 4) == expected


def test_every_order_of_three_filters(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de", "", None]), rng.choice([*range(8), None]), rng.choice([True, False, None])) for _ in range(300)] + [("fr", 0, True)]
    found = filter_interactions(spark.createDataFrame(rows, "part string, fails int, good boolean"), "XYZ", ("good",)).collect()
    expected, share = [], {}
    for part in ("", "de", "en", "fr"):
        docs = [(fails or 0, bool(good)) for lang, fails, good in rows if (lang or "") == part]
        for order in permutations("XYZ"):
            left = docs
            for step, name in enumerate(order, 1):
                bit = 1 << "XYZ".index(name)
                gone = [doc for doc in left if doc[0] & bit]
                left = [doc for doc in left if not doc[0] & bit]
                failing = sum(fails & bit > 0 for fails, _ in docs)
                share[part, name] = share.get((part, name), 0) + len(gone)
                expected.append([part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(fails == bit for fails, _ in docs), sum(good for _, good in gone)])
    expected = [(*row, share[row[0], row[1][row[2] - 1]]) for row in expected]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert filter_interactions(spark.createDataFrame([], "part string, fails int")).collect() == []


def test_verdicts(documents, space):
    words = prose(1, 100)
    good = " ".join(words)
    texts = {
        1: (good, 0), 2: (good, 16), 3: (" ".join(words[:99]), 1), 4: (" ".join(words[:79] + words[:21]), 2), 5: (" ".join(words[:80] + words[:20]), 0),
        6: ("A" + "b" * 9, 1), 7: ("AB" + "é" * 8, 5), 8: (good + " | ", 8), 9: (None, 1), 10: ("", 17), 11: (" ".join(words), 1), None: (good, 0),
    }
    found = quality_verdicts(documents(*((doc, text) for doc, (text, _) in texts.items()), (1, good)), space).collect()
    assert sorted(((row.doc_id, row.fails) for row in found), key=str) == sorted([*((doc, fails) for doc, (_, fails) in texts.items()), (1, 0)], key=str)
    assert quality_verdicts(documents(), space).collect() == []
