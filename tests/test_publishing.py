"""Example-based tests for the publishing rules and successive runs against the same store."""

from datetime import timedelta

import pytest
from pricetide.plans.run import Run
from tests.support.tables import (
    DAY,
    MORNING,
    good,
    make_offer,
    rows,
)

CATALOG = {
    "feed_formats": [("feed", "iacsv", "7", "1", 70)],
    "price_lists": [(70, 5, 50, None)],
    "products": [good(1)],
    "product_costs": [(1, 100)],
}
STOCK_KEY = (DAY, 5, 50, "p", "m")
YESTERDAY = DAY - timedelta(1)


def make_stock_offers(*quantities: int, **overrides) -> list[dict]:
    return [
        make_offer(product_id="p", producer_id="m", qnt=qnt, **overrides)
        for qnt in quantities
    ]


def test_run_requires_timezone_aware_timestamp(spark):
    with pytest.raises(ValueError, match="time zone"):
        Run.open(spark, "anywhere", run_at=MORNING.replace(tzinfo=None))
