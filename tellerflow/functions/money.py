"""Money arithmetic in decimals, so results do not depend on partitioning.

Spark sums ``decimal(18,2)`` into ``decimal(28,2)`` exactly.  Means are taken
as ``sum / count`` in decimal (scale 12 or more), then rounded half away from
zero, which is what ``round`` does on decimals.  A double average would round
binary ties differently from the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

R2_TYPE = "decimal(38,2)"


def r2(c: Column) -> Column:
    """Round half away from zero to cents, typed ``decimal(38,2)``."""
    return F.round(c, 2).cast(R2_TYPE)


def exact_mean(c: Column) -> Column:
    """Mean of non-NULL values as a decimal quotient with at least 12 decimals (NULL if none).

    The sum of a ``decimal(18,2)`` column stays ``decimal(28,2)``; divided by a
    ``bigint`` count Spark keeps 12 decimals, so rounding to cents afterwards
    equals rounding the exact value for any count below 10**10.
    """
    return F.try_divide(F.sum(c).cast("decimal(28,2)"), F.count(c))


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for integral counts, with 18 decimals kept (NULL when ``den`` is 0)."""
    return F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))


def r2_mean(c: Column) -> Column:
    """Mean rounded half away from zero to cents from the exact value."""
    return r2(exact_mean(c))


def mean_double(c: Column) -> Column:
    """Unrounded mean as a double, computed from the exact decimal quotient."""
    return exact_mean(c).cast("double")


def exact_mean_over(c: Column, weight: Column) -> Column:
    """Mean of values that each count ``weight`` times (a whole number), as a decimal quotient."""
    total = F.sum((c * weight.cast("decimal(9,0)")).cast("decimal(26,2)")).cast("decimal(28,2)")
    return F.try_divide(total, F.sum(F.when(c.isNotNull(), weight)).cast("bigint"))
