"""Wilson lower confidence bound, as a native column expression.

E. B. Wilson, "Probable Inference, the Law of Succession, and Statistical
Inference", JASA 22(158), 1927. For ``pos`` positive and ``neg`` negative
observations, ``n = pos + neg`` and normal quantile ``z``::

    lower = (pos + z²/2 - z·sqrt(pos·neg/n + z²/4)) / (n + z²)

evaluated in the algebraically equal form

    lower = (2·pos²/n) / (2·pos + z² + z·sqrt(z² + 4·pos·neg/n))

which never subtracts nearly equal numbers, so ``pos = 0`` gives exactly 0.
Inputs may be fractional. NULL or negative inputs give NULL; ``n = 0`` gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_Z = 1.96


def wilson_lower_bound(pos: Column, neg: Column, z: float = DEFAULT_Z) -> Column:
    pos = pos.cast("double")
    neg = neg.cast("double")
    zl = F.lit(float(z))
    n = pos + neg
    # NULL instead of 0 as divisor: ANSI mode raises on division by zero.
    safe_n = F.when(n > 0, n)
    bound = (F.lit(2.0) * pos * pos / safe_n) / (
        F.lit(2.0) * pos + zl * zl + zl * F.sqrt(zl * zl + F.lit(4.0) * pos * neg / safe_n)
    )
    invalid = pos.isNull() | neg.isNull() | (pos < 0) | (neg < 0)
    return (
        F.when(invalid, F.lit(None).cast("double"))
        .when(n == 0, F.lit(0.0))
        .otherwise(bound)
    )

