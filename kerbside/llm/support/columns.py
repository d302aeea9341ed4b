"""Column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_CHUNK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in small chunks, each offset by the
    total of the preceding chunks.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        return F.aggregate(
            chunk,
            F.array(initial).cast("array<long>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(values), F.lit(1)),
            F.lit(_PREFIX_SUM_CHUNK_SIZE),
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        zero = F.lit(0).cast("long")
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, zero), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    scan(chunk, offset), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    return bind_once(bind_once(numbers, split_into_chunks), scan_chunks)


def shift_left(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftleft", value, n_bits)


def shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)
