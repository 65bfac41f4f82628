"""Money arithmetic on doubles, kept exact to the cent.

Line sales are ``quantity * price`` rounded to cents the way Python's
``round(x, 2)`` rounds a float: by the exact binary value of ``x``, ties to
even.  Spark's ``round`` and ``bround`` work on the shortest decimal text of
the double instead (``2.675`` is stored as 2.67499999..., yet both give 2.68),
so the rounding is built here from plain double arithmetic, which stays inside
whole-stage code generation.

Sums of cent values are exact, and so independent of the order in which partitions
are combined.  Amounts too large for that are summed beside them as doubles, so that a
single absurd price neither stops a job nor changes another total.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(38, 2)

# Veltkamp's splitting constant for doubles, 2**27 + 1.
_SPLIT = 134217729.0


def round_cents(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals by its exact value, ties to even.

    ``y = x * 10**places`` is rounded; Dekker's error-free product recovers
    the rounding error ``err`` so that ``y + err`` is the exact product.  Only
    when ``y`` lies exactly halfway between two integers can the error change
    the result, and then it decides the direction; a true tie (``err == 0``)
    goes to the even neighbour, which ``rint`` does.

    From ``2**(52 - floor(log2(10**places)))`` upwards (2**46 for cents)
    neighbouring doubles are further apart than one unit of the last place,
    so the double nearest to the rounded value is ``x`` itself; below that
    bound ``y`` stays under 2**53, where the error-free product is exact.
    """
    scale = float(10**places)
    exact_above = float(2 ** (52 - math.floor(math.log2(10**places))))
    y = x * F.lit(scale)
    big = x * F.lit(_SPLIT)
    hi = big - (big - x)
    lo = x - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    nearest = F.rint(y)
    halfway = F.abs(y - nearest) == F.lit(0.5)
    rounded = (
        F.when(halfway & (err > 0), y + F.lit(0.5))
        .when(halfway & (err < 0), y - F.lit(0.5))
        .otherwise(nearest)
    )
    return F.when(F.abs(x) >= F.lit(exact_above), x).otherwise(rounded / F.lit(scale))


#: From here on doubles are whole numbers more than a cent apart, and are summed as doubles.
EXACT_BELOW = 1e17
#: Below this, a double times 100 is exact enough to be counted in whole cents.
COUNTED_BELOW = float(2**46)
#: Stored totals may carry noise below a cent, which counts until the last rounding.
NOISY = DecimalType(38, 10)
_LOW_BITS = 20


def to_cents(x: Column, kind: DecimalType = CENTS) -> Column:
    """A double as an exact decimal, of cents by default; null if it is too large for that."""
    return F.when(F.abs(x) < EXACT_BELOW, x).cast(kind)


def _large_sum(x: Column) -> Column:
    return F.sum(F.when(F.abs(x) >= EXACT_BELOW, x))


def cents_parts(x: Column) -> tuple[Column, Column]:
    """Sums of the cent-rounded amounts below ``EXACT_BELOW`` (exact) and of the larger ones; both can be summed further.

    Nearly all amounts are counted in whole cents.  The low and the high bits of these numbers are summed apart, so that
    neither sum outgrows 64 bits; this takes a tenth of the time of decimal sums.
    """
    size = F.abs(x)
    cents = F.when(size < COUNTED_BELOW, F.rint(x * 100).cast("bigint"))
    high, low = F.sum(F.shiftright(cents, _LOW_BITS)), F.sum(cents.bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
    counted = (high.cast("decimal(22,0)") * F.lit(1 << _LOW_BITS) + low) * F.lit(Decimal("0.01"))
    others = F.sum(F.when((size >= COUNTED_BELOW) & (size < EXACT_BELOW), x).cast(CENTS))
    counted = counted.cast(CENTS)
    return F.coalesce(counted + others, counted, others).cast(CENTS), _large_sum(x)


def noisy_parts(x: Column) -> tuple[Column, Column]:
    """As ``cents_parts``, for stored totals that may carry noise below a cent."""
    return F.sum(to_cents(x, NOISY)), _large_sum(x)


def joined_cents(exact: Column, large: Column) -> Column:
    """One total, rounded to cents, from both sums of ``cents_parts`` or ``noisy_parts``."""
    exact = F.round(exact, 2).cast("double")
    return F.coalesce(exact + large, exact, large)


def cents_sum(x: Column) -> Column:
    """Sum of cent-rounded doubles: exact for all amounts below ``EXACT_BELOW``, to which larger ones are added."""
    return joined_cents(*cents_parts(x))


def noisy_sum(x: Column) -> Column:
    """Sum of stored totals, rounded to cents once at the end."""
    return joined_cents(*noisy_parts(x))
