"""Tests for incremental inbox processing and the load error log."""

from datetime import timedelta

from pricetide.plans import draining, ingest
from pricetide.plans.run import Run
from pricetide.plans.sites import RunReport
from tests.support import files, reading
from tests.support.loading import LoadResult, InputDataset
from tests.support.tables import DAY, MORNING, make_inbox_file, good, rows, run_job


def test_second_run_loads_only_new_files_and_reuses_links(spark, given, output_dir):
    csv_with_link = (
        b"GCCODE;SELLER_CODE;PRICE;STOCK;SUP_ID;PRICE_ID\n000001;A7;99;9;7;1"
    )
    dependent_file = make_inbox_file(2, "short.txt", b"A7;95")
    data_dir = given(
        inbox_files=[
            make_inbox_file(1, "feed.csv", csv_with_link),
            dependent_file,
            make_inbox_file(3, "notes.doc"),
        ],
        later_files=[
            dependent_file | {"arrived_at": MORNING + timedelta(1)},
            make_inbox_file(3, "feed"),
        ],
        feed_formats=[
            ("feed", "iacsv", "7", "1", 70),
            ("short", "eprica", None, None, 71),
        ],
        price_lists=[(70, 5), (71, 5)],
        products=[good(1)],
    )
    expected = [
        ("inbox", 1, 1, 1, "north/parsed/20240315/feed_20240315_070000.csv"),
        ("inbox", 2, 1, 0, "north/parsed/20240315/short_20240315_070000.txt"),
        ("inbox", 3, None, 0, None),
        ("later", 2, 2, 1, "north/parsed/20240316/short_20240316_070000.txt"),
        ("later", 3, 2, 0, "north/parsed/20240315/feed_20240315_070000"),
    ]

    for _ in range(2):
        report = run_job(draining.drain_inbox, spark, data_dir, output_dir=output_dir)
        assert rows(report) == expected

    store = Run.open(spark, data_dir, output_dir=output_dir).store
    expected_prices = [(DAY, 70, 1, 99), (DAY + timedelta(1), 71, 1, 95)]
    assert rows(store.state("stored_prices").read()) == expected_prices
    assert rows(store.quarantine.read(), "file_id", "reason") == [(3, "file")]


def test_reports_both_publish_and_archive_failures(spark, given, monkeypatch):
    def raise_disk_full(run):
        raise OSError("the disk is full")

    publish_report = RunReport(1, 1, {"stored_prices": 1}, {"stored_stocks": OSError()})
    monkeypatch.setattr(draining, "run_site", lambda run: publish_report)
    monkeypatch.setattr(draining, "archive_files", raise_disk_full)

    report = draining.run_and_archive(Run.open(spark, given()))

    assert report.written == {"stored_prices": 1}
    assert list(report.failures) == ["stored_stocks", "archive"]


def test_error_log_includes_raw_text_and_error_message(spark, given):
    # Synthetic data: one delivery per failure mode.
    widths = {"PRICERUB": 3, "NAME": 4, "CODE_OWN": 1, "CODEPOST": 1, "PRICEDATA": 8}
    dbf_bytes = files.dbf(
        widths, [{"PRICERUB": 9, "NAME": "Юг", "PRICEDATA": "20241341"}]
    )
    contents = {
        "feed 1": 'PRICE;STOCK;LEVEL\r\n1;2;"пер;\nвый"\r\n'.encode("cp1251"),
        "feed 2": b"\x98",
        "short 1": b"A7; 1 250 \n",
        "short 2": None,
        "table 1": dbf_bytes,
        "table 2": dbf_bytes[:-5],
        "table 3": files.dbf({"NAME": 4}, []),
        "book 1": files.xlsx({"A": {(1, 10): "k", (1, 0): 1.0, (1, 2): "n/a"}}),
        "book 2": b"<html>",
        "TSK_Acme": files.xlsx({"A": {(1, 0): 1.0}}),
    }
    layouts = {
        "feed": "iacsv",
        "short": "eprica",
        "table": "unico",
        "book": "katrenvrn",
    }
    data_dir = given(
        inbox_files=[
            make_inbox_file(n, *file) for n, file in enumerate(contents.items())
        ],
        feed_formats=layouts.items(),
        competitors=[(5, "Acme")],
    )
    expected = [
        ("TSK_Acme", None, 0, "sheet", None, "втяжка"),
        ("book 1", "A", 1, "price", "0=1.0\t2=n/a\t10=k", "price"),
        ("book 2", None, 0, "file", None, "not a workbook"),
        ("feed 1", None, 1, "level", '1;2;"пер;\nвый"', "level"),
        ("feed 2", None, 0, "file", None, "windows-1251"),
        ("short 1", None, 1, "price", "A7; 1 250 ", "price"),
        ("short 2", None, 0, "file", None, "no content"),
        ("table 1", None, 1, "date", "9  Юг    20241341", "date"),
        ("table 2", None, 0, "file", None, "shorter"),
        ("table 3", None, 0, "file", None, "PRICERUB"),
    ]

    error_log = run_job(ingest.report_load_errors, spark, data_dir)

    actual = rows(
        error_log, "file_name", "sheet", "row_no", "reason", "raw_text", "error"
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        expected_row[-1] in row[-1] for row, expected_row in zip(actual, expected)
    )


def test_error_log_includes_all_rejects_from_reference_loader(spark, messy_dir):
    dataset = InputDataset(messy_dir)
    rejects = LoadResult(
        dataset, ["mapping", *reading.LAYOUTS], dataset.all_cells()
    ).rejects
    expected = {(*location[:3], reason) for location, reason in rejects.items()}

    error_log = ingest.report_load_errors(spark, messy_dir).collect()

    actual = {(row.file_id, row.sheet, row.row_no, row.reason) for row in error_log}
    assert len(actual) == len(error_log) and expected <= actual
    assert {reason for *_, reason in actual - expected} <= {"file", "sheet"}
    for row in error_log:
        assert row.error and (row.raw_text is None) == (row.reason in ("file", "sheet"))
