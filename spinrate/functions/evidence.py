"""Exact weighted sums of counters.

Weights such as 0.1 are not exact binary fractions, so a sum is formed from
exact decimal terms and turned into a double once at the end: the result is
the correctly rounded double of the exact decimal sum, however large the
counters are. Decimals are slow, so rows whose counters are small enough are
summed in whole multiples of the weights' last decimal place, which gives the
same double.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add, and_
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DOUBLE = 2**53
# With more decimal places in the weights, hardly any counter would be small enough.
MOST_PLACES = 12


def as_decimal(value) -> Decimal:
    if isinstance(value, Decimal):
        return value
    if isinstance(value, float):
        return Decimal(repr(value))
    return Decimal(value)


def decimal_literal(value) -> Column:
    """A decimal literal holding exactly the decimal digits of ``value``."""
    return F.lit(as_decimal(value))


def _in_whole_numbers(terms: Sequence[Column], weights: Sequence[Decimal], constant: Decimal) -> tuple[Column, Column] | None:
    """(condition, sum): the sum is exact for rows that meet the condition. None if the weights have too many digits.

    Whole numbers up to 2^53 and powers of ten up to 10^22 are exact doubles,
    so dividing one by the other rounds once.
    """
    places = max(0, *[-int(d.normalize().as_tuple().exponent) for d in (*weights, constant)])
    *whole, start = [int(d.scaleb(places)) for d in (*weights, constant)]
    most = (EXACT_DOUBLE - abs(start)) // max(1, sum(map(abs, whole)))
    if places > MOST_PLACES or most < 1:
        return None
    small = reduce(and_, [term.between(-most, most) for term in terms])
    total = reduce(add, [term.cast("long") * F.lit(w).cast("long") for term, w in zip(terms, whole)], F.lit(start).cast("long"))
    return small, total.cast("double") / F.lit(float(10**places))


def weighted_sum(terms: Sequence[Column], weights: Sequence, constant=0) -> Column:
    """``sum(w_i * term_i) + constant`` as a double; NULL if any term is NULL."""
    if len(terms) != len(weights):
        raise ValueError("one weight per term is required")
    total = decimal_literal(constant)
    for term, weight in zip(terms, weights):
        total = total + term.cast("decimal(20,0)") * decimal_literal(weight)
    exact = total.cast("double")
    fast = _in_whole_numbers(terms, [as_decimal(w) for w in weights], as_decimal(constant))
    if fast is None:
        return exact
    # In a lambda, as this rare case would otherwise swell the code compiled for every row, which slows all of them.
    return F.when(*fast).otherwise(F.transform(F.array(F.lit(0)), lambda _: exact)[0])
