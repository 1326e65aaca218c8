"""Markup corridor: the range of plausible prices for a product, based on our cost."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.schemas import MONEY


class Tier(NamedTuple):
    """A cost band and its allowed markup range, in percent with inclusive bounds."""

    number: int
    cost_up_to: int | None
    lowest_markup: int
    highest_markup: int


# Low-cost products allow a wider markup range than expensive ones.
TIERS = (
    Tier(1, 50, -17, 500),
    Tier(2, 250, -17, 100),
    Tier(3, 1000, -13, 90),
    Tier(4, None, -9, 80),
)

BELOW = "below"
INSIDE = "inside"
ABOVE = "above"
NO_COST = "no_cost"


def get_cost_tier(cost: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    """Return the tier number for a cost."""
    return _select_by_tier(cost, tiers, lambda tier: tier.number)


def markup(price: Column, cost: Column) -> Column:
    """Return the markup as a percentage of cost, or null if the cost is zero."""
    return F.try_divide((price - cost).cast("double"), cost.cast("double")) * 100


def compute_price_bounds(
    cost: Column, tiers: Sequence[Tier] = TIERS
) -> dict[str, Column]:
    """Compute the `lowest_price` and `highest_price` columns for a cost; null means unbounded.

    Prices are whole cents, so rounding the bounds inward keeps the comparison exact while the
    arithmetic runs once per product instead of once per offer. A negative cost rejects all
    positive prices. An upper bound that overflows the price type is also treated as unbounded.
    """
    nonzero_cost = F.when(cost != 0, cost)
    min_factor = _select_by_tier(
        cost, tiers, lambda tier: Decimal(100 + tier.lowest_markup).scaleb(-2)
    )
    max_factor = _select_by_tier(
        cost, tiers, lambda tier: Decimal(100 + tier.highest_markup).scaleb(-2)
    )
    upper_bound = F.floor(nonzero_cost * max_factor, 2).try_cast(MONEY)
    return {
        "lowest_price": F.ceil(nonzero_cost * min_factor, 2).try_cast(MONEY),
        "highest_price": F.when(cost < 0, 0).otherwise(upper_bound),
    }


def classify_price(price: Column) -> Column:
    """Classify a price as below, inside or above its row's bounds from `compute_price_bounds`."""
    return (
        F.when(price < F.col("lowest_price"), BELOW)
        .when(price > F.col("highest_price"), ABOVE)
        .otherwise(INSIDE)
    )


def _select_by_tier(
    cost: Column, tiers: Sequence[Tier], get_value: Callable[[Tier], object]
) -> Column:
    *bounded_tiers, top_tier = tiers
    case_expr = F.when(cost.isNull(), None)
    for tier in bounded_tiers:
        case_expr = case_expr.when(cost <= tier.cost_up_to, get_value(tier))
    return case_expr.otherwise(get_value(top_tier))
