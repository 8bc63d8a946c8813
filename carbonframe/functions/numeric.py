"""Exact arithmetic for reported figures.

Inputs are doubles. Before summing they are counted in whole billionths (kWh) or
millionths (degrees), far finer than meters and stations measure, so every sum is
exact and independent of row order and partitioning. Rounding is then half away
from zero on the exact value, and only the final figure becomes a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Factors to 1e-9 kg/kWh, and single temperatures to 1e-6 degrees.
FACTOR = DecimalType(14, 9)
DEGREES = DecimalType(18, 6)
# Accumulated kilograms: a kWh sum times a factor.
KG = DecimalType(38, 12)
# Kilograms narrowed before scaling to tonnes. Spark caps decimals at 38
# digits and would otherwise cut the product's scale to 6 digits, rounding
# once before the final rounding (2.8114999 t would become 2.812).
KG_NARROW = DecimalType(30, 12)


def nano(col: Column | str) -> Column:
    """A quantity in whole billionths (a long), so sums are exact and run on primitive longs.

    Sums stay exact up to 9.2e9 (9.2 TWh for kWh) per group and fail loudly
    beyond that under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 1e9).cast("long")


def micro(col: Column | str) -> Column:
    """Degrees or degree-hours as whole millionths (a long)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 1e6).cast("long")


def from_nano(total: Column) -> Column:
    """A sum of billionths back to an exact decimal with 9 places."""
    return (total.cast(DecimalType(19, 0)) * F.lit(Decimal("1e-9")).cast(DecimalType(10, 9))).cast(DecimalType(22, 9))


def from_micro(total: Column) -> Column:
    """A sum of millionths back to an exact decimal with 6 places."""
    return (total.cast(DecimalType(19, 0)) * F.lit(Decimal("1e-6")).cast(DecimalType(7, 6))).cast(DecimalType(18, 6))


def degrees(col: Column | str) -> Column:
    return F.col(col).cast(DEGREES) if isinstance(col, str) else col.cast(DEGREES)


def round_half_up(col: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(col, digits).cast("double")


def tonnes(kg: Column, digits: int = 3) -> Column:
    """Kilograms to tonnes, rounded half away from zero.

    Multiplying by 0.001 keeps the decimal scale; a division would let Spark
    drop a digit of scale before rounding.
    """
    return F.round(kg.cast(KG_NARROW) * F.lit(0.001).cast(DecimalType(4, 3)), digits).cast("double")


def exact_tonnes(kg: Column) -> Column:
    """Unrounded tonnes as an exact decimal, for comparisons and further sums."""
    return kg.cast(KG_NARROW) * F.lit(0.001).cast(DecimalType(4, 3))


def safe_pct_change(value: Column, prior: Column) -> Column:
    """(value - prior) / prior x 100 as a double; NULL for a zero or NULL prior."""
    return F.when(prior != 0, (value - prior) / prior * 100.0)


def mean_1dp(total: Column, count: Column) -> Column:
    """Mean of a decimal sum over a count, rounded to one decimal; NULL for no values."""
    return F.when(count > 0, F.round(total / count, 1).cast("double"))
