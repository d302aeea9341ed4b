"""Exact integer arithmetic for results that must not be affected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.values import ColumnOrName, column


def div_trunc(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def div_floor(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return div_trunc(dividend - F.pmod(dividend, divisor), divisor)


def div_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding half up. Return null if the divisor is zero."""
    return F.when(divisor > 0, div_trunc(2 * dividend + divisor, 2 * divisor))


def div_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide like ``div_half_up``, but round half to even (banker's rounding)."""
    rounded = div_half_up(dividend, divisor)
    is_tie = 2 * F.try_mod(dividend, divisor) == divisor
    return F.when(is_tie, rounded - rounded % 2).otherwise(rounded)


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a value with two decimal places to an exact integer number of hundredths."""
    return F.rint(column(value) * 100).cast("long")


def shift_left(bits: Column | int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bits).cast("long"), num_bits.cast("int"))


def shift_right(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", bits, num_bits.cast("int"))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def hash_128(*values: ColumnOrName) -> dict[str, Column]:
    """Return the two halves of a 128-bit hash, wide enough to use as a key across 10**15 rows."""
    return {
        name: F.xxhash64(F.lit(name), *values) for name in ("hash_high", "hash_low")
    }


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct rows into its size and an order-independent 128-bit hash.

    It supports partial aggregation, so sets of any size can be compared without collecting them.
    """
    xor_hashes = (
        F.bit_xor(hash_col).alias(name) for name, hash_col in hash_128(*columns).items()
    )
    return F.struct(F.count("*").alias("size"), *xor_hashes)
