"""Parse raw strings into typed values.

The type-specific ``parse_*`` functions return null for malformed input, regardless of the
session's ANSI setting. ``parse_or_fail`` raises an error instead, for jobs that must fail fast.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str
type Parser = Callable[[ColumnOrName], Column]

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return column(text).isNotNull() & (column(text) != "")


def blank_to_null(text: ColumnOrName) -> Column:
    return F.when(column(text) != "", column(text))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer. Surrounding spaces are allowed, but ``3.0`` is rejected."""
    return F.when(column(text).rlike(_INTEGER_PATTERN), column(text).try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse plain decimal notation as a double. Exponents, commas and ``NaN`` are rejected."""
    return F.when(column(text).rlike(_DECIMAL_PATTERN), column(text).try_cast("double"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYYMMDD`` format."""
    text = column(text)
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_text.try_cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return F.when(column(text).rlike(_ISO_DATE_PATTERN), column(text).try_cast("date"))


def parse_or_fail(
    parser: Parser, name: str, context_col: str, text: Column | None = None
) -> Column:
    """Parse the column ``name`` (or ``text``, if given), failing the job on malformed input.

    The error message includes ``context_col``, which should come from the other side of the join
    that selects the relevant rows. This stops Catalyst from pushing a later filter on the parsed
    value below that join, where it would fail on rows that are out of scope for the job.
    """
    text = F.col(name) if text is None else text
    return F.coalesce(
        parser(text),
        F.when(text.isNotNull(), _conversion_error(name, text, context_col)),
    )


def malformed_text(parser: Parser, text: ColumnOrName) -> Column:
    """Return the text if it fails to parse, otherwise null."""
    return F.when(parser(text).isNull(), column(text))


def fail_if_malformed(
    value: Column, context_col: str, **malformed_cols: Column
) -> Column:
    """Return ``value``, or fail like ``parse_or_fail`` if any of ``malformed_cols`` is non-null."""
    for name, text in malformed_cols.items():
        value = F.when(
            text.isNotNull(), _conversion_error(name, text, context_col)
        ).otherwise(value)
    return value


def safe_partition_value(identifier: ColumnOrName) -> Column:
    """Return a filesystem-safe partition value: the id if it is already safe, else its hash."""
    identifier = column(identifier)
    return F.when(
        identifier.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"), identifier
    ).otherwise(F.concat(F.lit("~"), F.sha2(identifier, 256)))


def _conversion_error(name: str, text: Column, context_col: str) -> Column:
    return F.raise_error(
        F.format_string(
            f"Cannot convert {name} '%s' ({context_col} '%s')", text, context_col
        )
    )
