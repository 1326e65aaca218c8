"""Compare each ingestion job with a row-by-row reference implementation on the same files."""

from collections import Counter

import pytest

from pricetide.plans import catalog_audits, decoding, feeds, ingest
from pricetide.plans.run import TRIAL_RUN_AT, Run
from pricetide.schemas import COMPETITOR_LINK_KEY, PLATFORM_LINK_KEY
from pricetide.settings import SiteSettings
from pricetide.sources import xls, xlsx
from tests.support import files as written
from tests.support import reading, values
from tests.support.files import expected_sheet_cells
from tests.support.loading import LoadResult, InputDataset, easiest, index, is_good
from tests.support.tables import (
    EVENING,
    MORNING,
    assert_same_rows,
    make_inbox_file,
    rows,
    run_job,
)

WORKBOOK_LAYOUTS = [*reading.ROW_LAYOUTS, *reading.MATRIX_LAYOUTS]
RECORD_LAYOUTS = [
    layout for layout in reading.LAYOUTS if layout not in WORKBOOK_LAYOUTS
]


@pytest.fixture(scope="module")
def world(data_dir) -> InputDataset:
    return InputDataset(data_dir)


@pytest.fixture(scope="module")
def whole_inbox(world) -> LoadResult:
    return LoadResult(world, ["mapping", *reading.LAYOUTS], world.all_cells())


def get_expected_links(
    world: InputDataset, load_result: LoadResult, table: str
) -> list[tuple]:
    key_columns = (
        COMPETITOR_LINK_KEY if table == "competitor_links" else PLATFORM_LINK_KEY
    )
    learned_links = (
        load_result.competitor_lessons
        if table == "competitor_links"
        else load_result.platform_lessons
    )
    stored_links = {
        tuple(vars(row)[name] for name in key_columns): row.lastupd
        for row in getattr(world, table)
    }
    upserted_links = [
        link
        for link in learned_links
        if link not in stored_links or link in load_result.refreshed
    ]
    return [
        (*link, last_seen)
        for link, last_seen in (
            stored_links | dict.fromkeys(upserted_links, TRIAL_RUN_AT)
        ).items()
    ]


def test_routing(spark, data_dir, world):
    assert_same_rows(
        run_job(decoding.route_inbox, spark, data_dir), map(vars, world.files)
    )


@pytest.mark.parametrize(
    ("job", "layouts", "read"),
    [
        (decoding.scan_header_csv, ["iacsv"], reading.header_records),
        (decoding.scan_positional_text, reading.TEXT_LAYOUTS, reading.text_lines),
        (decoding.decode_dbf_records, reading.DBF_LAYOUTS, reading.dbf_records),
    ],
)
def test_scans(spark, data_dir, world, job, layouts, read):
    files = [
        file for file in world.files if file.status == "feed" and file.layout in layouts
    ]
    expected = [row for file in files for row in read(file) or ()]
    assert_same_rows(run_job(job, spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "decoder"),
    [(decoding.decode_xls_cells, xls), (decoding.decode_xlsx_cells, xlsx)],
)
def test_workbook_cells(spark, data_dir, world, job, decoder):
    assert_same_rows(
        run_job(job, spark, data_dir), map(vars, world.decoded_cells(decoder))
    )


def test_workbook_cells_round_trip(spark, given):
    workbook = {
        "Лист": {(0, 0): " код", (9, 200): written.DateSerial(45366)},
        "B": {(1, 1): 0.1},
    }
    inbox = [
        make_inbox_file(1, "a", written.xls(workbook, 1)),
        make_inbox_file(2, "b", written.xlsx(workbook)),
    ]
    data_dir = given(inbox_files=inbox)
    assert_same_rows(
        decoding.decode_xls_cells(spark, data_dir), expected_sheet_cells(1, workbook, 1)
    )
    assert_same_rows(
        decoding.decode_xlsx_cells(spark, data_dir), expected_sheet_cells(2, workbook)
    )


@pytest.mark.parametrize("layout", reading.LAYOUTS)
def test_single_feed(spark, data_dir, output_dir, world, layout):
    expected = LoadResult(world, [layout])
    assert expected.offers
    job = getattr(feeds, f"feed_{layout}")

    offers = run_job(job, spark, data_dir, output_dir=output_dir, run_at=TRIAL_RUN_AT)

    assert_same_rows(offers, expected.offers)
    store = Run.open(spark, data_dir, output_dir=output_dir).store
    rejects = store.quarantine.read().select(
        "file_id", "sheet", "row_no", "layout", "reason"
    )
    assert_same_rows(
        rejects, [(*row, reason) for row, reason in expected.rejects.items()]
    )
    for table in ("competitor_links", "platform_links"):
        assert_same_rows(
            store.state(table).read(), get_expected_links(world, expected, table)
        )


def test_new_links_can_be_deferred_to_later_runs(spark, messy_dir, output_dir):
    dataset = InputDataset(messy_dir)
    options = {"output_dir": output_dir, "settings": SiteSettings(use_new_links=False)}
    for run_at, uses_learned_links in [(MORNING, False), (EVENING, True)]:
        offers = feeds.feed_farmnet(spark, messy_dir, run_at=run_at, **options)
        assert_same_rows(
            offers, LoadResult(dataset, ["farmnet"], learn=uses_learned_links).offers
        )


def test_text_quarantine(spark, data_dir, world):
    rejects = LoadResult(world, RECORD_LAYOUTS).rejects.items()
    expected = [
        (file_id, row, layout, reason) for (file_id, _, row, layout), reason in rejects
    ]
    assert_same_rows(run_job(decoding.quarantine_text_rows, spark, data_dir), expected)


def test_sheet_quarantine(spark, data_dir, world):
    expected = [
        (*row, reason)
        for row, reason in LoadResult(world, WORKBOOK_LAYOUTS).rejects.items()
    ]
    assert_same_rows(run_job(decoding.quarantine_sheet_rows, spark, data_dir), expected)


def test_unreadable_workbooks_are_reported(spark, given, output_dir):
    truncated_files = [
        make_inbox_file(1, "a.xlsx", xls.SIGNATURE),
        make_inbox_file(2, "b.xls", xlsx.SIGNATURE),
    ]
    data_dir = given(
        inbox_files=[*truncated_files, make_inbox_file(3, "c.xls", b"plain text")]
    )

    for job in (decoding.decode_xls_cells, decoding.decode_xlsx_cells):
        assert rows(job(spark, data_dir, output_dir=output_dir, run_at=EVENING)) == []

    report = Run.open(spark, data_dir, output_dir=output_dir).store.unreadable_workbooks
    assert rows(report.read(), "file_id") == [(1,), (2,)]


def test_best_listing(spark, data_dir, world):
    all_listings = [
        row
        for _, listings in LoadResult(world, ["sklit_client"]).listings
        for row in listings
    ]
    key_columns = ("file_id", "id_p", "id_name", "id_mak", "kod")
    listings_by_item = index(
        all_listings, lambda row: tuple(row[name] for name in key_columns)
    )
    assert_same_rows(
        run_job(decoding.best_listing, spark, data_dir),
        map(easiest, listings_by_item.values()),
    )


def test_product_code_normalization(spark, data_dir, world):
    code_start_by_layout = {
        "iafivemin": (0, 7),
        "iametr": (0, 3),
        "farmnet": (1, 1),
        "pharmmarket": (2, 6),
    }
    code_start_by_file = {
        f.file_id: code_start_by_layout.get(f.layout)
        for f in world.files
        if f.status == "feed"
    }
    raw_code_counts = Counter(
        cell.cell_text
        for cell in world.sheet_cells
        if (start := code_start_by_file.get(cell.file_id))
        and cell.col_no == start[0]
        and cell.row_no >= start[1]
    )
    expected = [
        (raw_code, code, cell_count, any(map(is_good, world.coded.get(code, ()))))
        for raw_code, cell_count in raw_code_counts.items()
        for code in [values.normal_code(raw_code)]
    ]
    assert_same_rows(
        run_job(catalog_audits.normalize_product_codes, spark, data_dir), expected
    )


def test_mixed_inbox(spark, data_dir, output_dir, world, whole_inbox):
    options = {"output_dir": output_dir, "run_at": TRIAL_RUN_AT}
    offers = run_job(ingest.ingest_mixed_feeds, spark, data_dir, **options)

    assert_same_rows(offers, whole_inbox.offers)
    store = Run.open(spark, data_dir, output_dir=output_dir).store
    for table in ("competitor_links", "platform_links"):
        assert_same_rows(
            store.state(table).read(), get_expected_links(world, whole_inbox, table)
        )
    rejects = set(
        rows(store.quarantine.read(), "file_id", "sheet", "row_no", "layout", "reason")
    )
    row_level_rejects = {(*row, reason) for row, reason in whole_inbox.rejects.items()}
    assert row_level_rejects < rejects
    assert {reason for *_, reason in rejects - row_level_rejects} <= {"file", "sheet"}


def test_mixed_inbox_without_broadcasts(spark, spark_conf, messy_dir):
    dataset = InputDataset(messy_dir)
    expected = LoadResult(dataset, ["mapping", *reading.LAYOUTS], dataset.all_cells())
    with spark_conf("spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(ingest.ingest_mixed_feeds(spark, messy_dir), expected.offers)


def test_raw_workbooks(spark, data_dir, world):
    expected = LoadResult(world, ["mapping", *WORKBOOK_LAYOUTS], world.decoded_cells())
    assert_same_rows(
        run_job(ingest.ingest_raw_workbooks, spark, data_dir), expected.offers
    )


def test_offers_per_file(spark, data_dir, world, whole_inbox):
    counts = Counter(offer["file_id"] for offer in whole_inbox.offers)
    expected = [vars(file) | {"offers": counts[file.file_id]} for file in world.files]
    assert_same_rows(run_job(ingest.file_load_counts, spark, data_dir), expected)
