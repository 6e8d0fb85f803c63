"""Column expressions for monetary amounts, dimensions and weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, zeroifnull

from parcelshift.functions.columns import Expression, as_column, map_values

# Scales a value by a few ULPs so that ``rint`` rounds half away from zero instead of half to even.
_ROUND_HALF_UP_FACTOR = 1 + 2**-50


def to_fixed_point(value: Expression, decimals: int) -> Column:
    """Scale the value by ``10**decimals`` and round to a whole number, half away from zero.

    Whole numbers compare and add exactly, and this avoids the per-row decimal conversion of ``round``.
    """
    return rint(as_column(value) * (10**decimals * _ROUND_HALF_UP_FACTOR))


def cents(amount: Expression) -> Column:
    return to_fixed_point(amount, 2)


def total_charge(base: Expression, *surcharges: Expression) -> Column:
    """Add surcharges to a base amount. Null surcharges are treated as 0; a null base returns null."""
    return sum(
        (zeroifnull(as_column(surcharge)) for surcharge in surcharges), as_column(base)
    )


def sum_of_fees(*fees: Expression) -> Column:
    """Sum the fees, treating nulls as 0 (not charged)."""
    return total_charge(lit(0.0), *fees)


def volume(length: Expression, width: Expression, height: Expression) -> Column:
    return as_column(length) * as_column(width) * as_column(height)


def dim_weight(box_volume: Column, divisor: float) -> Column:
    """Compute the dimensional weight that a carrier bills for a box, rounded to whole pounds."""
    return to_fixed_point(box_volume / divisor, 0).cast("double")


def site_rate(site: Expression, rates: Mapping[str, float], default: float) -> Column:
    """Look up a site's variable cost per item, falling back to ``default`` for unmapped or null sites."""
    return coalesce(map_values(site, rates), lit(float(default)))
