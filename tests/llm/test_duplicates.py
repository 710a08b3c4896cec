"""Near duplicates, repeated passages and boilerplate lines against brute force."""

import re

import numpy as np

from spinrate.llm.boilerplate import without_boilerplate
from spinrate.llm.near_duplicates import dart_signatures, near_duplicates, without_near_duplicates
from spinrate.llm.repeated_passages import COVER, PERIOD, without_repeats
from texts import prose


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(3)
    element = rng.integers(0, 2**63, 300, dtype=np.uint64)
    a, b = rng.integers(1, 6, 300).astype(float), rng.integers(1, 6, 300).astype(float)
    b[:200] = a[:200]
    x, y = dart_signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([a, b]), 2, 4000)
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicates_with_odd_rows(documents, space):
    base = prose(1, 300)
    near = [*base[:100], "changed", *base[101:]]
    chain = [*near[:250], "too", *near[251:]]
    docs = documents(
        (9, " ".join(base)), (4, " ".join(near)), (7, " ".join(chain)), (5, " ".join(base).upper() + "!"),
        (1, " ".join(prose(2, 300))), (2, "short text"), (3, "Short text."), (6, ""), (8, " \n"), (10, None),
        (None, "short text"), (11, " ".join(prose(3, 30_000))), (2, "short text"),
    )
    found = sorted(near_duplicates(docs, space).collect(), key=str)
    groups = {row.doc_id: row.group_id for row in found}
    assert len(found) == 13
    assert groups == {9: 4, 4: 4, 7: 4, 5: 4, 1: 1, 2: 2, 3: 2, 6: 6, 8: 6, 10: 10, None: None, 11: 11}
    kept = without_near_duplicates(docs, space)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id for row in kept.collect()), key=str) == [1, 10, 11, 2, 4, 6, None]


def test_no_documents(documents, space):
    empty = documents()
    assert near_duplicates(empty, space).collect() == []
    assert without_repeats(empty, space).collect() == []
    assert without_boilerplate(empty, space).collect() == []


def test_every_distance_lies_between_two_anchor_positions():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_equal_brute_force(documents, space):
    shared, other = prose(4, 70), prose(5, 50)
    texts = {
        3: " ".join(prose(6, 40) + shared + prose(7, 11)),
        8: " ".join(prose(8, 13) + shared[5:] + prose(9, 9) + other),
        5: " ".join(other[:49] + prose(10, 30)),
        6: "\t".join(prose(11, 3) + other + prose(12, 2)),
        9: " ".join(other), 10: " ".join(other), 11: " ".join(other[:49]), 12: " ".join(other[:49]),
        1: "", 2: None, 13: "word " * 120, 14: "word " * 60, 15: " ".join(prose(13, 20_000) + shared),
    }
    first, expected = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "") for i in sorted(texts)}
    for i, words in split.items():
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    for i, words in split.items():
        gone = {j for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for j in range(at, at + 50)}
        expected[i] = (" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone))
    expected[None] = (" ".join(other), 50, 0)
    found = without_repeats(documents(*texts.items(), (None, " ".join(other))), space).collect()
    assert {row.doc_id: (row.text, row.n_words, row.n_removed) for row in found} == expected


def test_boilerplate_goes_from_all_but_its_first_document(documents, space):
    docs = documents(
        *[(10 + i, f"own {i}\n  All rights reserved \n\nend {i}\nregional", f"site{i}") for i in range(12)],
        (5, "All rights reserved\nAll rights reserved", "site1"),
        *[(40 + i, "nine sites", f"site{i % 9}") for i in range(30)],
        (80, "nine sites", None), (81, None, "site1"), (None, "regional", "site1"), (82, "", "site3"),
    )
    found = {row.doc_id: row for row in without_boilerplate(docs, space, min_sites=10).collect()}
    assert len(found) == docs.count()
    assert found[5].text == "All rights reserved\nAll rights reserved"
    assert (found[10].text, found[10].lines_removed) == ("own 0\n\nend 0\nregional", 1)
    assert (found[11].text, found[11].lines_removed) == ("own 1\n\nend 1", 2)
    assert all(found[40 + i].text == "nine sites" for i in range(30))
    assert (found[81].text, found[None].text, found[82].text) == (None, "regional", "")


def test_any_white_space_around_boilerplate_is_ignored(documents, space):
    around = ["{}", "{}\r", "\t{}", "\u3000{} \r"]
    docs = documents(*[(i, f"own {i}\r\n\r\n\t\n{around[i % 4].format('All rights reserved')}\nend {i}\r", f"site{i}") for i in range(12)])
    found = {row.doc_id: (row.text, row.lines_removed) for row in without_boilerplate(docs, space, min_sites=10).collect()}
    assert found.pop(0) == ("own 0\r\n\r\n\t\nAll rights reserved\nend 0\r", 0)
    assert found == {i: (f"own {i}\r\n\r\n\t\nend {i}\r", 1) for i in range(1, 12)}


def test_near_duplicates_of_texts_that_share_an_id(documents, space):
    one, two, three = (" ".join(prose(seed, 100)) for seed in (21, 22, 23))
    docs = documents((1, one), (5, one), (5, two), (5, two), (5, three), (8, two + " more"), (9, three + " more"))
    assert sorted(map(tuple, near_duplicates(docs, space).collect())) == [(1, 1), (5, 1), (5, 5), (5, 5), (5, 5), (8, 5), (9, 5)]
    assert sorted((row.doc_id, row.text) for row in without_near_duplicates(docs, space).collect()) == sorted([(1, one), (5, two), (5, three)])


def test_repeats_of_a_text_that_shares_its_id_with_a_copy(documents, space):
    one, two, own = (" ".join(prose(seed, 80)) for seed in (31, 32, 33))
    docs = documents((1, one), (5, one), (5, two), (9, f"{own} {two}"))
    found = {(row.doc_id, row.text) for row in without_repeats(docs, space).collect()}
    assert found == {(1, one), (5, ""), (5, two), (9, own)}
