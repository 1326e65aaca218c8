"""Test the reports against hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

from pricetide.plans import (
    catalog_audits,
    history,
    link_audits,
    market,
    models,
    offer_audits,
)
from tests.support.tables import (
    DAY,
    EVENING,
    MORNING,
    assert_same_rows,
    barcode,
    good,
    make_offer,
)

BEFORE = DAY - timedelta(1)
AFTER = DAY + timedelta(1)

# Price lists 70 and 71 belong to competitor 5, and 80 to competitor 6. List 90 has no competitor.
CATALOG = {
    "feed_formats": [("feed", "iacsv", "7", "1", 70)],
    "price_lists": [(70, 5, 50, BEFORE), (71, 5, 51), (80, 6, 60), (90, None)],
    "products": [good(1), good(2), good(3)],
}
MARKET_PRICES = [
    (DAY, 70, 1, 120),
    (DAY, 71, 1, 100),
    (DAY, 80, 1, 400),
    (DAY, 90, 1, 1),
    (DAY, 70, 2, 50),
    (DAY, 80, 2, 50),
    (DAY, 80, 3, 7),
]


def test_offer_outcomes(spark, given):
    offers_by_outcome = {
        "low_level": [make_offer(lvl=0)],
        "hidden": [make_offer(lvl=2)],
        "outbid": [make_offer(code="2", lvl=2, price=101)],
        "no_list": [make_offer(id1="8")],
        "no_product": [make_offer(code="9"), make_offer(code=None)],
        "no_price": [make_offer(price=0)],
        "implausible": [make_offer(price=201)],
        "accepted": [make_offer(), make_offer(), make_offer(code="2", lvl=3)],
    }
    data_dir = given(
        offers=sum(offers_by_outcome.values(), []), product_costs=[(1, 100)], **CATALOG
    )
    expected = [
        ("feed", outcome, len(offers)) for outcome, offers in offers_by_outcome.items()
    ]
    assert_same_rows(offer_audits.count_offer_outcomes(spark, data_dir), expected)


def test_feed_coverage(spark, given):
    offers = [make_offer(code=code) for code in ("000001", "1", "1", "", None)]
    offers += [
        make_offer(code="2", dateprice=BEFORE),
        make_offer(id1="8"),
        make_offer(code="9", run_at=EVENING),
    ]
    expected = [
        (MORNING, 70, 6, 4, 2, BEFORE, DAY, False),
        (EVENING, 70, 1, 1, 0, DAY, DAY, False),
    ]
    assert_same_rows(
        offer_audits.feed_coverage(spark, given(offers=offers, **CATALOG)), expected
    )


def test_unconfigured_sellers(spark, given):
    offers = [make_offer(qnt=1), make_offer(id1="7 ", qnt=1), make_offer(id1=" 7")]
    offers += [make_offer(id1="7\t"), make_offer(id1="7\t", run_at=EVENING)]
    expected = [
        ("feed", "7 ", "1", "no_stock_match", 1, 1, MORNING),
        ("feed", "7\t", "1", "no_list", 2, 1, EVENING),
    ]
    data_dir = given(offers=offers, **CATALOG)
    assert_same_rows(offer_audits.find_unconfigured_sellers(spark, data_dir), expected)


def test_rechecked_prices(spark, given):
    prices = [
        (DAY, n, 1, price) for n, price in enumerate(["42.32", "42.33", 102, "102.01"])
    ]
    data_dir = given(
        stored_prices=[*prices, (DAY, 0, 2, 1)], product_costs=[(1, 51)], **CATALOG
    )
    expected = [
        (DAY, 0, 1, Decimal("42.32"), 51, 2, "below", 4232 / 51 - 100),
        (DAY, 3, 1, Decimal("102.01"), 51, 2, "above", 10201 / 51 - 100),
    ]
    assert_same_rows(catalog_audits.recheck_stored_prices(spark, data_dir), expected)


def test_price_outliers(spark, given):
    # The median is 12 and the median absolute deviation (MAD) is 2, so 32 is just within the
    # outlier threshold. Product 2 has a MAD of zero.
    prices = [
        (DAY, n, 1, price) for n, price in enumerate([10, 10, 11, 12, 13, 32, 33])
    ]
    prices += [(DAY, n, 2, price) for n, price in enumerate([5, 5, 500])]
    data_dir = given(stored_prices=prices, **CATALOG)
    report = catalog_audits.find_price_outliers_without_cost(spark, data_dir)
    assert_same_rows(report, [(DAY, 6, 1, 33, 12.0, 2.0)])


def test_ambiguous_links(spark, given):
    data_dir = given(
        products=[good(1), good(2), barcode(8, "460", 1), barcode(9, "460", 2)],
        competitor_links=[(1, "A7", 5), (2, "A7", 5), (2, "A7", 6), (404, "A7", 6)],
        platform_links=[
            (1, "iacsv", "p", ""),
            (8, "iacsv", "p", ""),
            (2, "manual", "p", ""),
        ],
    )
    expected = [
        ("barcode", None, None, "460", None, 2, 1, 2),
        ("competitor", 5, None, "A7", None, 2, 1, 2),
        ("platform", None, "iacsv", "p", "", 2, 1, 8),
    ]
    assert_same_rows(link_audits.find_ambiguous_links(spark, data_dir), expected)


def test_match_path_conflicts(spark, given):
    offers = [
        make_offer(extcode=code, product_id="p", producer_id="m") for code in "ABBCD"
    ]
    data_dir = given(
        offers=offers,
        competitor_links=[
            (1, "A", 5),
            (2, "B", 5),
            (1, "B", 5),
            (404, "C", 5),
            (2, "D", 6),
        ],
        platform_links=[(1, "iacsv", "p", "m"), (2, "manual", "p", "m")],
        **CATALOG,
    )
    expected = [
        (5, "B", "p", "m", 2, [1, 2], [1], False),
        (5, "C", "p", "m", 1, [404], [1], True),
    ]
    assert_same_rows(link_audits.find_match_path_conflicts(spark, data_dir), expected)


def test_rematched_offers(spark, given):
    offers = [
        make_offer(code="9", extcode="A7", price=30),
        make_offer(code=None, product_id="p", producer_id="m", price=20, lvl=2),
        make_offer(extcode="A7", price=10),
    ]
    platform_links = [
        (1, "iacsv", "p", "m"),
        (2, "iacsv", "p", "m"),
        (3, "manual", "p", "m"),
    ]
    competitor_links = [(1, "A7", 5)]
    data_dir = given(
        offers=offers,
        competitor_links=competitor_links,
        platform_links=platform_links,
        **CATALOG,
    )
    expected = [(DAY, 70, 1, 20, True, True), (DAY, 70, 2, 20, False, True)]
    assert_same_rows(link_audits.rematch_unresolved_offers(spark, data_dir), expected)


def test_market_summary(spark, given):
    data_dir = given(
        stored_prices=MARKET_PRICES, offers=[make_offer(price=91)], **CATALOG
    )
    expected = [
        (DAY, 1, 2, 91, 245.5, 400, 5),
        (DAY, 2, 2, 50, 50.0, 50, 5),
        (DAY, 3, 1, 7, 7.0, 7, 6),
    ]
    assert_same_rows(market.market_price_summary(spark, data_dir), expected)


def test_latest_prices(spark, given):
    prices = [(BEFORE, 70, 1, 80), (AFTER, 70, 1, None), (date(2024, 3, 26), 70, 1, 5)]
    data_dir = given(
        stored_prices=[*prices, (AFTER, 404, 1, 9)], offers=[make_offer()], **CATALOG
    )
    expected = [(70, 1, DAY, 100, 10, 80, BEFORE), (404, 1, AFTER, 9, 9, None, None)]
    assert_same_rows(market.latest_price_snapshot(spark, data_dir), expected)


def test_price_index_and_undercutting(spark, given):
    data_dir = given(stored_prices=MARKET_PRICES, **CATALOG)
    week_start = date(2024, 3, 11)
    indices = [(5, week_start, 2, 2, 1.0), (6, week_start, 2, 1, 2.0)]
    assert_same_rows(market.competitor_price_index(spark, data_dir), indices)
    assert_same_rows(
        market.competitor_undercut_matrix(spark, data_dir), [(5, 6, 2, 1, 0, 1, 0.5)]
    )


def test_assortment_changes(spark, given):
    prices_by_day = {
        BEFORE: {1: 5, 2: 5, 3: 5},
        DAY: {1: 6, 2: 5, 3: None, 4: 5},
        AFTER: {3: 5},
    }
    prices = [
        (day, 70, *item)
        for day, day_prices in prices_by_day.items()
        for item in day_prices.items()
    ]
    expected = [
        (70, BEFORE, None, 3, 0, 0, 0),
        (70, DAY, BEFORE, 1, 1, 2, 1),
        (70, AFTER, DAY, 1, 3, 0, 0),
    ]
    assert_same_rows(
        history.assortment_changes(spark, given(stored_prices=prices)), expected
    )


def test_stock_movements(spark, given):
    series = enumerate([10, 4, None, 0, 7, 7, 9])
    stocks = [(DAY + timedelta(2 * n), 5, 50, "p", "m", stock) for n, stock in series]
    report = history.stock_movements(spark, given(stored_stocks=stocks))
    assert_same_rows(report, [(5, 50, "p", "m", 6, 1, 10, 9, 2, 9)])


def test_stock_valuation(spark, given):
    stocks = [
        (DAY, 5, 50, "p", "m", 3),
        (DAY, 5, 50, "q", "m", 4),
        (BEFORE, 6, 60, "p", "m", 2),
    ]
    links = [(1, "iacsv", "p", "m"), (2, "iacsv", "p", "m")]
    prices = [*MARKET_PRICES, (BEFORE, 70, 1, 2), (AFTER, 70, 1, 2)]
    data_dir = given(
        stored_stocks=stocks, stored_prices=prices, platform_links=links, **CATALOG
    )
    expected = [(DAY, 5, 50, 2, 7, 1, 150), (BEFORE, 6, 60, 1, 2, 0, 0)]
    assert_same_rows(history.stock_valuation(spark, data_dir), expected)


def test_markup_curves(spark, given):
    # At cost 1 the geometric mean is 2, a factor of 2 from both prices. At cost 10 it is 200.
    prices = [(BEFORE, 70, 1, 1), (DAY, 70, 1, 4), (DAY, 70, 2, 200), (DAY, 80, 1, 3)]
    data_dir = given(stored_prices=prices, product_costs=[(1, 1), (2, 10)])
    expected = [(70, 3, math.log(2), 2.0, math.log(2) * math.sqrt(2 / 3))]
    assert_same_rows(models.fit_markup_curves(spark, data_dir), expected)
