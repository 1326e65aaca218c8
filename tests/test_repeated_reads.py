"""Test that ingestion avoids redundant table scans and that shared scans do not change results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pricetide.layouts import (
    DBF_LAYOUTS,
    POSITIONAL_LAYOUTS,
    WORKBOOK_LAYOUTS,
    CodeMapping,
)
from pricetide.layouts.inbox import Inbox
from pricetide.operators.resolution import (
    ANY_PLATFORM,
    OWN_PLATFORM,
    resolve_by_platform_key,
    partition_links_by_layout,
)
from pricetide.plans import sites
from pricetide.plans.run import Run
from pricetide.settings import Sites
from pricetide.sources.tables import Tables
from pricetide.stores.folder import Folder, scratch_folder
from tests.support import files
from tests.support.tables import DAY, make_inbox_file, good, rows


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def scans(written_plans, spark_conf):
    """Yield a function that counts the scans of a table in the captured plans."""

    def count_scans(table: str) -> int:
        return sum(
            len(re.findall(rf"FileScan .*/{table}\b", plan)) for plan in written_plans
        )

    with spark_conf("spark.sql.maxMetadataStringLength", 1000):
        yield count_scans


def open_site_store(spark, data_dir: str, output_dir: str, site: str):
    folder = sites.site_folder(Folder(spark, output_dir), site)
    return Run.open(spark, data_dir, output_dir=folder.path).store


def make_price_list(price: float | str) -> dict:
    return {"A": {(1, 0): "000001", (1, 2): price, (1, 3): "7"}}


def test_sites_share_sheet_cell_scans(spark, given, output_dir, scans):
    # Synthetic data: marketplace rows, a matrix with notes in its header, and edge-case workbooks.
    marketplace_cells = {
        (row, col): value
        for row, (seller, code) in enumerate([("Acme", "000001"), ("7", "A7")], 1)
        for col, value in {1: 50.0, 4: seller, 28: code, 37: 3.0, 38: 4.0}.items()
    }
    header = {(0, 6): "note", (1, 6): "note", (3, 6): "7", (4, 6): "15.03.2024"}
    matrix = {"A": header | {(6, 2): "000001", (6, 6): 60.0}}
    data_dir = given(
        inbox_files=[
            make_inbox_file(1, "hourly"),
            make_inbox_file(2, "matrix", site="south"),
            make_inbox_file(3, "hourly"),
            make_inbox_file(4, "market", site="south"),
            make_inbox_file(5, "book", files.xlsx(make_price_list(70.0))),
            make_inbox_file(6, "book", site="south"),
            make_inbox_file(7, "TSK_Rival", site="south"),
            make_inbox_file(8, "TSK_Rival"),
            make_inbox_file(None, "book", site="south"),
            make_inbox_file(9, "notes.txt", site="west"),
        ],
        sheet_cells=[
            *files.expected_sheet_cells(2, matrix),
            *files.expected_sheet_cells(4, {"A": marketplace_cells}),
            *files.expected_sheet_cells(6, make_price_list("none")),
            *files.expected_sheet_cells(7, {"A": {(1, 0): "000001"}}),
            *files.expected_sheet_cells(
                8, {CodeMapping.sheet: {(1, 0): "000001", (1, 1): "B7"}}
            ),
        ],
        feed_formats=[
            ("hourly", "iametr"),
            ("matrix", "pharmmarket", "7", None, 70),
            ("market", "medlineklg", "7", None, 71),
            ("book", "katrenvrn", "7", None, 72),
        ],
        price_lists=[(70, 5), (71, 5), (72, 5)],
        competitors=[(5, "Rival")],
        products=[good(1)],
    )
    site_config = Sites(overrides={"south": {"own_seller_name": "Acme"}})

    report = sites.run_all_sites(spark, data_dir, site_config, output_dir)

    assert scans("sheet_cells") == 3
    assert rows(report, "site", "files") == [("north", 4), ("south", 5), ("west", 0)]
    north, south = (
        open_site_store(spark, data_dir, output_dir, site)
        for site in ("north", "south")
    )
    assert rows(north.state("stored_prices").read()) == [(DAY, 72, 1, 70)]
    assert rows(south.state("stored_prices").read()) == [
        (DAY, 70, 1, 60),
        (DAY, 71, 1, 50),
    ]
    assert rows(north.state("competitor_links").read(), "extcode") == [("B7",)]
    assert rows(south.state("competitor_links").read(), "extcode") == [("A7",)]
    assert rows(north.quarantine.read(), "file_id", "reason") == [
        (1, "file"),
        (3, "file"),
    ]
    assert rows(south.quarantine.read(), "file_id", "reason") == [
        (6, "price"),
        (7, "sheet"),
    ]


@pytest.mark.parametrize("second_id", [1, 2], ids=["same id", "shared pass fails"])
def test_shared_workbook_scan_falls_back_to_per_site_scans(
    spark, given, output_dir, monkeypatch, caplog, second_id
):
    def raise_disk_full(*args):
        raise OSError("the disk is full")

    data_dir = given(
        inbox_files=[
            make_inbox_file(1, "book", files.xlsx(make_price_list(70.0))),
            make_inbox_file(
                second_id, "book", files.xlsx(make_price_list(80.0)), site="south"
            ),
        ],
        feed_formats=[("book", "katrenvrn", "7", None, 70)],
        products=[good(1)],
    )
    monkeypatch.setattr(Inbox, "save_workbooks_by_site", raise_disk_full)

    sites.run_all_sites(spark, data_dir, output_dir=output_dir)

    assert ("the disk is full" in caplog.text) == (second_id == 2)
    for site, price in {"north": 70, "south": 80}.items():
        prices = open_site_store(spark, data_dir, output_dir, site).state(
            "stored_prices"
        )
        assert rows(prices.read(), "price") == [(price,)]


def test_workbook_parsing_does_not_require_site_settings(spark, given):
    inbox = Inbox(
        Tables.open(spark, given()), [CodeMapping, *WORKBOOK_LAYOUTS], settings=None
    )
    assert rows(inbox.listings().all()) == []


def test_each_step_reads_only_its_own_listings(spark, given):
    def count_input_file_rows(df) -> int:
        paths = df.inputFiles()
        return spark.read.parquet(*paths).count() if paths else 0

    # Synthetic data: duplicate, malformed and empty lines, and files with a null ID or content.
    data_dir = given(
        inbox_files=[
            make_inbox_file(1, "short", b"A7;95\nA7;95\n;96\n\nA8;none"),
            make_inbox_file(None, "short", b"A9;97"),
            make_inbox_file(2, "short"),
            make_inbox_file(3, "dated", b"\n\n;000001;50;;;;15.03.2024;7"),
        ],
        feed_formats=[("short", "eprica"), ("dated", "april_krdcsv")],
    )
    with scratch_folder(spark) as scratch:
        listings = Inbox(
            Tables.open(spark, data_dir), POSITIONAL_LAYOUTS
        ).save_listings(scratch)
        short_feed, missing_feed, dated_feed = map(listings.readable, listings.layouts)

        assert rows(short_feed, "file_id", "extcode") == [
            (None, "A9"),
            (1, ""),
            (1, "A7"),
            (1, "A7"),
        ]
        assert rows(missing_feed) == [] and rows(dated_feed, "code") == [("000001",)]
        assert rows(listings.rejects(), "file_id", "reason") == [
            (1, "price"),
            (2, "file"),
        ]
        assert listings.all().count() == 7
        steps = (short_feed, missing_feed, dated_feed, listings.rejects())
        assert [count_input_file_rows(step) for step in steps] == [4, 0, 1, 2]


def test_layouts_share_one_join_of_links_and_products(spark, given, scans):
    # Synthetic data: duplicate links, null keys, orphaned links, and a product with a null code.
    field_widths = {
        "PRICERUB": 3,
        "NAME": 4,
        "CODE_OWN": 1,
        "CODEPOST": 2,
        "PRICEDATA": 8,
    }
    dbf_records = [
        {"PRICERUB": 9, "NAME": "7", "CODEPOST": code, "PRICEDATA": "20240315"}
        for code in ("A1", "A2", "A9")
    ]
    data_dir = given(
        inbox_files=[
            make_inbox_file(1, "short", b"A1;95\nA2;95\nA3;95\nA9;95"),
            make_inbox_file(2, "table", files.dbf(field_widths, dbf_records)),
        ],
        feed_formats=[
            ("short", "eprica", None, None, 70),
            ("table", "unico", "7", None, 71),
        ],
        price_lists=[(70, 5), (71, 5)],
        products=[good(1), good(1, "000011"), (3, None)],
        competitor_links=[
            *[(1, "A1", 5), (2, "A2", 5), (None, "A2", 5), (3, "A3", 5), (3, "A3", 5)],
            *[(1, None, 5), (1, "A9", None), (1, "A9", 6)],
        ],
    )
    tables = Tables.open(spark, data_dir)
    with scratch_folder(spark) as scratch:
        listings = Inbox(tables, [*POSITIONAL_LAYOUTS, *DBF_LAYOUTS]).save_listings(
            scratch
        )
        offers = listings.offers(tables, scratch)

        assert (
            scans("competitor_links"),
            scans("products"),
            scans("platform_links"),
        ) == (1, 1, 0)
        codes = ["000001", "000011"]
        expected = [(1, code) for code in [None, None, *codes]]
        expected += [(2, code) for code in [None, None, None, *codes]]
        assert rows(offers, "file_id", "code") == expected
        assert rows(offers) == rows(listings.offers(tables))


def test_shared_platform_links_match_full_table_resolution(spark, given):
    platforms = ["farmnet", "farmnet", "Аптека", "", None]
    data_dir = given(
        products=[good(1), (3, None)],
        platform_links=[
            (n, platform, "p", "m") for n in (1, 2, 3, None) for platform in platforms
        ],
    )
    tables = Tables.open(spark, data_dir)
    listings = spark.sql(
        "from values ('p', 'm'), (null, 'm') t(product_id, producer_id) select *"
    )
    resolve_by = {
        "farmnet": [OWN_PLATFORM],
        "unused": [OWN_PLATFORM],
        None: [ANY_PLATFORM],
    }
    with scratch_folder(spark) as scratch:
        shared_links = partition_links_by_layout(tables, resolve_by, scratch)
        for platform, match_count in {"farmnet": 2, "unused": 0, None: 5}.items():
            expected = [(None,)] * match_count + [("000001",)] * match_count
            assert (
                rows(
                    resolve_by_platform_key(listings, shared_links[platform], platform),
                    "code",
                )
                == expected
            )
            assert (
                rows(resolve_by_platform_key(listings, tables, platform), "code")
                == expected
            )
