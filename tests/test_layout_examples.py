"""Tests with one small, hand-written delivery per layout, each offering product 123 at 12.50."""

from datetime import date
from decimal import Decimal

import pytest

from pricetide.layouts import FEED_LAYOUTS, Katrenvrn
from pricetide.plans.ingest import ingest_mixed_feeds
from pricetide.settings import SiteSettings
from tests.support import files
from tests.support.tables import DAY, barcode, make_inbox_file, good, rows, write_tables

STATED_DATE = date(2023, 3, 15)
EXCEL_DATE_SERIAL = 45000.0


def workbook(grid: files.Grid) -> bytes:
    return files.xls({"North": grid})


def table(**record: str) -> bytes:
    return files.dbf(dict.fromkeys(record, 10), [record])


# Maps each layout to its file content and the expected offer's (id1, id2, extcode, date).
LAYOUT_EXAMPLES = {
    "iacsv": (
        b"GCCODE;PRICE;STOCK;SUP_ID;PRICE_ID;SUPCODE;DATE\n000123;12,50;40;7;1;A7;2023-03-15 09:00",
        ("7", "1", "A7", STATED_DATE),
    ),
    "eprica": (b"A7;12,50", (None, None, None, DAY)),
    "mapteka": (b"title\nheader\nA7;;;;;12,50", ("north.csv", None, None, DAY)),
    "april_krdcsv": (
        b"title\nheader\n;000123;12,50;;;;15.03.2023 09:00;Acme",
        ("Acme", None, None, STATED_DATE),
    ),
    "sklit_client": (
        table(
            ID_NAME="55",
            ID_MAK="9",
            PRICE0="12.5",
            ID_P="7",
            KOD="A7",
            ZAKAZ_MIN="",
            CNOTE="",
        ),
        ("7", None, "A7", DAY),
    ),
    "unico": (
        table(
            NAME="Альфа",
            PRICERUB="12.5",
            CODE_OWN="",
            CODEPOST="A7",
            PRICEDATA="20230315",
        ),
        ("Альфа", None, "A7", STATED_DATE),
    ),
    "iaprotek": (
        workbook({(5, 7): 1, (6, 0): "000123", (6, 7): 12.5}),
        ("North", None, None, DAY),
    ),
    "katrenvrn": (
        workbook({(1, 0): "000123", (1, 2): "12.5", (1, 3): "Acme"}),
        ("Acme", None, None, DAY),
    ),
    "april_krd": (
        workbook(
            {(1, 1): "000123", (1, 2): 12.5, (1, 6): EXCEL_DATE_SERIAL, (1, 7): "Acme"}
        ),
        ("Acme", None, None, STATED_DATE),
    ),
    "april": (
        workbook({(1, 2): 12.5, (1, 4): " Acme ", (1, 5): "4600000000123"}),
        ("Acme", None, None, DAY),
    ),
    "yugfarm": (workbook({(4, 3): 12.5, (4, 6): "A7"}), (None, None, None, DAY)),
    "manuscript": (
        workbook({(0, 0): "A7:1", (0, 3): 12.5}),
        ("retail", None, None, DAY),
    ),
    "medlineklg": (
        workbook(
            {(1, 1): 12.5, (1, 4): "Acme", (1, 28): "A7", (1, 37): 55, (1, 38): 9}
        ),
        ("Acme", None, None, DAY),
    ),
    "iafivemin": (
        workbook(
            {(0, 0): "Отчет создан 15.03.2023 09:00:00", (7, 0): 123, (7, 2): 12.5}
        ),
        ("North", "3", None, STATED_DATE),
    ),
    "iametr": (
        workbook(
            {
                (0, 11): "Acme",
                (1, 11): "15.03.2023 9:0:0",
                (3, 0): "123",
                (3, 11): 12.5,
                (3, 12): 9,
            }
        ),
        ("Acme", "North", None, STATED_DATE),
    ),
    "pharmmarket": (
        workbook(
            {
                (3, 6): "Acme",
                (4, 6): "15.03.2023",
                (6, 2): 123,
                (6, 6): 12.5,
                (6, 7): "9",
            }
        ),
        ("Acme", None, None, STATED_DATE),
    ),
    "top1000": (
        workbook({(3, 2): EXCEL_DATE_SERIAL, (7, 14): "123", (7, 15): 12.5}),
        ("16", None, None, STATED_DATE),
    ),
    "farmnet": (
        workbook({(0, 4): "Acme", (1, 0): 55, (1, 1): 123, (1, 4): 12.5, (1, 5): 0}),
        ("Acme", None, None, DAY),
    ),
    "fefivemin": (
        workbook(
            {(0, 0): "Отчет от 15.03.2023", (3, 0): "Регион: North", (4, 3): "Мин цена"}
            | {
                (5, 0): "Aspirin",
                (5, 1): 123,
                (5, 2): "Maker",
                (5, 3): 12.5,
                (5, 4): "Acme",
            }
        ),
        ("North", "Acme", None, STATED_DATE),
    ),
}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> list[tuple]:
    inbox, catalog = [], []
    for file_id, (layout, (content, (id1, id2, *_))) in enumerate(
        LAYOUT_EXAMPLES.items()
    ):
        mask = f"<{layout}>"
        folder, name = (mask, id1) if layout == "mapteka" else (None, mask)
        inbox.append(make_inbox_file(file_id, name, content, folder=folder))
        catalog.append((mask, layout, id1, id2, 70))
    data_dir = write_tables(
        tmp_path_factory.mktemp("examples"),
        inbox_files=inbox,
        feed_formats=catalog,
        price_lists=[(70, 5, 50, None)],
        products=[good(123), barcode(124, "4600000000123", 123)],
        competitor_links=[(123, "A7", 5, None)],
        platform_links=[
            (123, name, "55", "9", None) for name in ("sklit_client", "medlineklg")
        ],
    )
    offers_df = ingest_mixed_feeds(spark, data_dir)
    return rows(
        offers_df, "mask", "code", "price", "id1", "id2", "extcode", "dateprice"
    )


@pytest.mark.parametrize("layout", [layout.name for layout in FEED_LAYOUTS])
def test_layout_parses_example_delivery(staged, layout):
    _, expected = LAYOUT_EXAMPLES[layout]
    actual = [offer[1:] for offer in staged if offer[0] == f"<{layout}>"]
    assert actual == [("000123", Decimal("12.50"), *expected)]


def test_reading_undeclared_column_raises():
    with pytest.raises(ValueError, match="column 9"):
        Katrenvrn(SiteSettings()).cell(9)
