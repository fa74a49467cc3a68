"""Numeric parsing, growth rates and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    get,
    lit,
    rint,
    shiftright,
    signum,
    try_divide,
    try_element_at,
    when,
)

from revtide.functions.text import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Divisors from the stored unit (thousands of NTD) to each display unit: billions, hundred millions and thousands.
UNIT_DIVISORS = {"b": 1e6, "e": 1e5, "k": 1.0}
DEFAULT_UNIT = "b"

# Korean dashboard labels for the same units.
UNIT_LABELS = {"b": "십억 NTD", "e": "억 NTD", "k": "천 NTD"}

NTD_PER_STORED_UNIT = 1000.0


def is_finite(number: ColumnOrName) -> Column:
    """Return false for null, infinity and NaN, which Spark orders above infinity."""
    number = as_column(number)
    return number.isNotNull() & (F.abs(number) < math.inf)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double, or return null. A plain cast would accept ``nan`` and ``1d``."""
    number = when(as_column(text).rlike(DECIMAL_PATTERN), as_column(text)).try_cast(
        "double"
    )
    # Only infinity fails this check. Unlike a comparison with a constant, it lets Spark parse the text just once.
    return when(number - number == 0, number)


def growth(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the percent change from ``base`` to ``value``; null if either is null or the base is 0."""
    return (try_divide(value, base) - 1) * 100


def change_direction(change: ColumnOrName) -> Column:
    """Return ``up`` for a non-negative change, ``dn`` for a negative one, and an empty string for null."""
    change = as_column(change)
    return when(change >= 0, "up").when(change < 0, "dn").otherwise("")


def unit_divisor(unit: ColumnOrName) -> Column:
    """Return the divisor that converts stored amounts to ``unit``, or null for an unknown unit."""
    return _lookup_by_unit(UNIT_DIVISORS, unit)


def unit_label(unit: ColumnOrName) -> Column:
    """Return the display label for ``unit``, or null for an unknown unit."""
    return _lookup_by_unit(UNIT_LABELS, unit)


def _lookup_by_unit(values_by_unit: dict, unit: ColumnOrName) -> Column:
    lookup_map = create_map(
        *(lit(item) for pair in values_by_unit.items() for item in pair)
    )
    return try_element_at(lookup_map, coalesce(unit, lit(DEFAULT_UNIT)))


def round_to_bigint(amount: ColumnOrName) -> Column:
    """Round half to even and cast to bigint; null on overflow."""
    return rint(amount).try_cast("bigint")


def round_to_tenths(number: ColumnOrName) -> Column:
    """Round to one decimal place, half to even on the double's exact value.

    ``bround`` rounds the decimal string representation instead and turns 0.15, which is really 0.1499..., into 0.2.
    Scaling by ten can also create such a false tie, so the floating-point error of the scaling is recovered exactly
    (10x = 8x + 2x, and both terms are exact) and used to break the tie.
    """
    number = as_column(number)
    scaled = number * 10
    error = number * 2 - (scaled - number * 8)
    tie_adjustment = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 2
    ).otherwise(0.0)
    return when(
        F.abs(scaled) < 2.0**53, rint(scaled + tie_adjustment) / 10
    ).otherwise(number)


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount so it round-trips exactly. Integers use plain digits, where a cast would give ``1.2E7``."""
    amount, rounded = as_column(amount), round_to_bigint(amount)
    return when(rounded == amount, rounded.cast("string")).otherwise(
        amount.cast("string")
    )


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of an ascending array without nulls, or null if it is empty."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower + upper) / 2
