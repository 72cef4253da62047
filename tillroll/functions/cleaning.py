"""Cleaning rules for raw text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the receipt exports.
NULL_SENTINEL = "(null)"

# Exact type used for receipt totals, item prices and quantities.
MEASURE_TYPE = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The exact empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def sentinel_to_null(c: str | Column, sentinel: str = NULL_SENTINEL) -> Column:
    """The exact sentinel text becomes NULL; other text is kept as is."""
    return F.nullif(_col(c), F.lit(sentinel))


def to_decimal_strict(c: str | Column, data_type: str = MEASURE_TYPE) -> Column:
    """Parse text as an exact decimal; text that is not a number fails the job.

    The failure does not depend on the session's ANSI setting: a non-NULL input
    that does not parse raises an error instead of turning NULL.
    """
    text = _col(c)
    parsed = text.try_cast(data_type)
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit("not a number: "), text)))
            .otherwise(parsed))


def clean_measure(c: str | Column) -> Column:
    """Sentinel to NULL, then exact decimal: the rule for totals, prices and
    quantities."""
    return to_decimal_strict(sentinel_to_null(c))
