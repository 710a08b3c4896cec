"""The Wilson lower bound: published vectors, edge cases and monotonicity."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinrate.functions.wilson import wilson_lower_bound

VECTORS = [
    (0.001, 0.001, 0.000130),
    (0, 1, 0.0),
    (1, 0, 0.206543),
    (5, 5, 0.236590),
    (50, 50, 0.403830),
    (90, 10, 0.825633),
    (6.501, 2.001, 0.431697),
    (12.701, 0.001, 0.767668),
    (91.501, 2.001, 0.925314),
]


def textbook(pos, neg, z=1.96):
    n = pos + neg
    return (pos + z * z / 2 - z * math.sqrt(pos * neg / n + z * z / 4)) / (n + z * z)


def score(spark, pairs, z=1.96):
    df = spark.createDataFrame(pairs, "pos double, neg double")
    return [r[0] for r in df.select(wilson_lower_bound(F.col("pos"), F.col("neg"), z)).collect()]


def test_known_vectors(spark):
    got = score(spark, [(float(p), float(n)) for p, n, _ in VECTORS])
    for (p, n, expected), value in zip(VECTORS, got):
        assert value == pytest.approx(expected, abs=5e-7), (p, n)
        assert value == pytest.approx(textbook(p, n), abs=1e-12)


def test_edge_cases(spark):
    got = score(spark, [(0.0, 0.0), (None, 1.0), (1.0, None), (-1.0, 2.0), (2.0, -0.5)])
    assert got == [0.0, None, None, None, None]


def test_other_confidence_level(spark):
    (value,) = score(spark, [(5.0, 5.0)], z=2.576)
    assert value == pytest.approx(textbook(5, 5, 2.576), abs=1e-12)


counts = st.floats(min_value=0, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=40, deadline=None)
@given(pos=counts, neg=counts, extra=st.floats(min_value=0.5, max_value=100))
def test_bounds_and_monotonic(spark, pos, neg, extra):
    base, more_pos, more_neg = score(spark, [(pos, neg), (pos + extra, neg), (pos, neg + extra)])
    assert 0.0 <= base < 1.0
    assert more_pos >= base - 1e-12
    assert more_neg <= base + 1e-12
