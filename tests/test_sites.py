"""End-to-end tests for single-site and multi-site runs, archiving, and failure recovery."""

import pytest

from pricetide.layouts import Iacsv
from pricetide.layouts.text import TextLayout, field
from pricetide.plans import archive, feeds, sites
from pricetide.plans.run import Run
from pricetide.schemas import OFFER_SCHEMA
from pricetide.settings import DEFAULT_SITES, SettingsError, Sites, SiteSettings
from pricetide.statements import load_statement
from pricetide.stores.folder import Folder
from tests.support import reading
from tests.support.loading import LoadResult, InputDataset
from tests.support.tables import (
    DAY,
    EVENING,
    MORNING,
    add_rows,
    arrow_table,
    assert_same_rows,
    make_inbox_file,
    good,
    rows,
    run_job,
    run_sql,
)

WITH_STOCKS = SiteSettings(collect_stocks=True)
CATALOG = {
    "feed_formats": [("feed", "iacsv", "7", "1", 70)],
    "price_lists": [(70, 5, 50, None)],
    "products": [good(1)],
    "stored_stocks": [(DAY, 5, 50, "p", "m", 100)],
}


def make_feed_delivery(file_id: int, stock: int) -> dict:
    text = f"GCCODE;PRICE;STOCK;SUP_ID;PRICE_ID;PRODUCT_ID;PRODUCER_ID\n1;99;{stock};7;1;p;m"
    return make_inbox_file(file_id, "feed.csv", text.encode())


def compute_expected_staged_offers(data_dir: str, **options):
    dataset = InputDataset(data_dir)
    load_result = LoadResult(
        dataset, ["mapping", *reading.LAYOUTS], dataset.all_cells(), **options
    )
    offers = [
        {"run_at": MORNING} | {name: offer[name] for name in OFFER_SCHEMA}
        for offer in load_result.offers
    ]
    return arrow_table("offers", offers)


def test_single_site(spark, data_dir, output_dir):
    staged_offers = compute_expected_staged_offers(data_dir)

    prices = sites.run_site_batch(spark, data_dir, output_dir=output_dir)

    store = Run.open(spark, data_dir, output_dir=output_dir).store
    tables = {
        "published_prices": prices,
        "published_stocks": store.state("stored_stocks").read(),
        "published_freshness": store.state("price_lists").read(),
    }
    for name, table in tables.items():
        assert_same_rows(
            table,
            run_sql(data_dir, load_statement(name), offers=staged_offers).to_pylist(),
        )
    links = run_sql(data_dir, load_statement("published_links"), offers=staged_offers)
    key_columns = ("id", "extcode", "idrival")
    assert set(rows(links, *key_columns)) < set(
        rows(store.state("competitor_links").read(), *key_columns)
    )
    assert (
        sum(n for (n,) in rows(store.processed_files.read(), "offers"))
        == staged_offers.num_rows
    )


def test_all_sites(spark, messy_dir):
    def count_distinct_keys(offers, name: str, columns: str) -> int:
        query = f"select distinct {columns} from ({load_statement(name)})"
        return run_sql(messy_dir, query, offers=offers).num_rows

    expected = []
    for site, threshold in [("north", 200), ("south", 500)]:
        offers = compute_expected_staged_offers(
            messy_dir, site=site, threshold=threshold
        )
        statuses = [
            file.status for file in InputDataset(messy_dir).files if file.site == site
        ]
        stock_count = (
            count_distinct_keys(offers, "stock_reports", "* exclude (qnt)")
            if site == "north"
            else None
        )
        counts = (
            statuses.count("feed") + statuses.count("mapping"),
            offers.num_rows,
            count_distinct_keys(offers, "offered_links", "*"),
            count_distinct_keys(
                offers, "accepted_prices", "dateprice, kodpost, product_id"
            ),
        )
        expected.append((site, *counts, stock_count, 0))

    report = sites.run_all_sites(spark, messy_dir)

    assert rows(report) == expected
    assert sites.get_failed_sites(report, DEFAULT_SITES) == []


def test_site_report_counts_refreshed_price_lists(spark, given):
    lines = "".join(f"\n{code};99;9;7;1" for code in range(201))
    full_feed = make_inbox_file(
        1, "feed.csv", f"GCCODE;PRICE;STOCK;SUP_ID;PRICE_ID{lines}".encode()
    )
    inbox = [full_feed, make_feed_delivery(2, 40) | {"site": "west"}]
    report = run_job(sites.run_all_sites, spark, given(inbox_files=inbox, **CATALOG))
    assert rows(report) == [
        ("north", 1, 201, 0, 1, 0, 1),
        ("west", 1, 1, 0, 1, None, 0),
    ]


def test_site_failure_does_not_affect_other_sites(spark, given, caplog):
    inbox = [
        make_feed_delivery(1, 40) | {"site": "typo"},
        make_inbox_file(2, "notes.txt", site="../idle"),
    ]
    site_config = Sites(overrides={"typo": {"colect_stocks": True}})

    report = sites.run_all_sites(
        spark, given(inbox_files=inbox, **CATALOG), site_config
    )

    assert rows(report) == [("../idle", 0, 0, 0, 0, None, 0), ("typo", *[None] * 6)]
    assert sites.get_failed_sites(report, site_config) == ["typo"]
    assert "colect_stocks" in caplog.text
    assert (
        sites.site_folder(Folder(spark, "/out"), "../idle").path
        == "/out/site-..%2Fidle"
    )


def test_marketplace_files_require_own_seller_id(spark, messy_dir, given):
    no_seller_settings = SiteSettings(own_seller_id=None)
    with pytest.raises(SettingsError, match="own_seller_id"):
        feeds.feed_sklit_client(spark, messy_dir, settings=no_seller_settings)
    assert (
        rows(feeds.feed_sklit_client(spark, given(), settings=no_seller_settings)) == []
    )


def test_custom_layout(spark, given):
    class PriceFirst(TextLayout):
        name = "price_first"
        price_field, least_fields = 0, 2

        def fields(self):
            return {"code": field(1)}

    inbox = [make_inbox_file(1, "new.txt", b"12,5;000001\nbroken")]
    data_dir = given(inbox_files=inbox, feed_formats=[("new", "price_first")])
    assert rows(feeds.load_feed(spark, data_dir, PriceFirst), "code", "price") == [
        ("000001", 12.5)
    ]


def test_archiving(spark, given, output_dir):
    inbox = [
        make_inbox_file(1, "My feed.2.CSV", b"bytes"),
        make_inbox_file(2, "feed", arrived_at=EVENING),
        make_inbox_file(3, "a b.csv", folder="shops.1"),
        make_inbox_file(4, "TSK_Rival.xls"),
        make_inbox_file(5, "feed.zip"),
        make_inbox_file(6, "shops.csv"),
    ]
    feed_formats = [("feed", "iacsv"), ("shops", "mapteka")]
    data_dir = given(
        inbox_files=inbox, feed_formats=feed_formats, competitors=[(1, "Rival")]
    )
    expected = [
        (1, True, "north/parsed/20240315/My feed.2_20240315_070000.CSV"),
        (2, True, "north/parsed/20240315/feed_20240315_160000"),
        (3, True, "north/parsed/20240315/shops.1_20240315_070000/a b.csv"),
        (4, True, "north/parsed/20240315/TSK_Rival_20240315_070000.xls"),
        (5, False, None),
        (6, False, None),
    ]

    for _ in range(2):
        assert (
            rows(
                archive.archive_processed_files(spark, data_dir, output_dir=output_dir)
            )
            == expected
        )
    add_rows(data_dir, "inbox_files", [make_inbox_file(7, "feed", b"later")])
    archive.archive_processed_files(spark, data_dir, output_dir=output_dir)

    archive_table = Run.open(spark, data_dir, output_dir=output_dir).store.archive
    expected_contents = [(1, b"bytes"), (2, None), (3, None), (4, None), (7, b"later")]
    assert rows(archive_table.read(), "file_id", "content") == expected_contents
    assert archive_table.log.latest().number == 2
