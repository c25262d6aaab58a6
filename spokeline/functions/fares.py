"""Trip fare: unlock fee plus a per-minute rate, prorated by the second.

Fee and rate are taken at four decimals (half up), so the exact amount is
``(fee * 60 + rate * seconds) / 60``; it is rounded half up to cents by
dividing last. The arithmetic runs on 64-bit integers in ten-thousandths of
the currency, which is exact and stays on Spark's fast fixed-width path
(wide decimals fall back to arbitrary-precision objects per row).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ten_thousandths(amount: Column) -> Column:
    """An amount at four decimals (half up), as a whole number of ten-thousandths."""
    return (amount.cast("decimal(12,4)") * F.lit(10000)).cast("bigint")


def fare_units(price: Column, price_per_min: Column) -> tuple[Column, Column]:
    """Plan terms as integers: (fee * 60, rate), both in ten-thousandths.

    Computing these once per plan row leaves only integer arithmetic per trip.
    """
    return _ten_thousandths(price) * F.lit(60), _ten_thousandths(price_per_min)


def fare_cents(price: Column, price_per_min: Column, seconds: Column) -> Column:
    """Fare in whole cents, rounded half up (away from zero); null if any input is null."""
    fee60, rate = fare_units(price, price_per_min)
    return fare_cents_from_units(fee60, rate, seconds)


def fare_cents_from_units(fee60: Column, rate: Column, seconds: Column) -> Column:
    """Fare in whole cents from precomputed plan units (see ``fare_units``)."""
    # Sixtieths of a ten-thousandth: fee * 60 + rate * seconds.
    n = fee60 + rate * seconds.cast("bigint")
    # One cent is 6000 such units; half up is floor((2n + 6000) / 12000) on |n|,
    # an integer division done exactly as (a - a mod m) / m.
    a = F.abs(n) * F.lit(2) + F.lit(6000)
    magnitude = ((a - F.pmod(a, F.lit(12000))) / F.lit(12000)).cast("bigint")
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def trip_fare(price: Column, price_per_min: Column, seconds: Column) -> Column:
    """Fare as ``decimal(16,2)``; null when any input is null."""
    return cents_to_amount(fare_cents(price, price_per_min, seconds), 16)


def cents_to_amount(cents: Column, precision: int = 26) -> Column:
    """Whole cents (e.g. a sum of ``fare_cents``) as ``decimal(precision, 2)``."""
    whole = cents.cast(f"decimal({precision - 2},0)")
    return (whole * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")
