"""Tests for layout drift, unresolved listings and duplicate deliveries."""

from collections import Counter
from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from pricetide.operators import field_fits
from pricetide.operators.joins import lookup
from pricetide.plans import delivery_audits, drift
from pricetide.sources.tables import Tables
from tests.support import files
from tests.support.loading import LoadResult, InputDataset, index
from tests.support.tables import (
    DAY,
    MORNING,
    assert_same_rows,
    make_inbox_file,
    good,
    rows,
)


def test_detects_injected_layout_drift(spark, sample_dir):
    dataset, rng = InputDataset(sample_dir), Random(0)
    cell_counts = Counter(cell.file_id for cell in dataset.sheet_cells)
    workbooks = [
        f for f in dataset.files if f.status == "feed" and cell_counts[f.file_id] > 30
    ]
    sampled_pairs = [
        rng.sample(mask_files, 2)
        for mask_files in index(workbooks, lambda f: f.mask).values()
        if len(mask_files) > 4
    ]
    col_shifts = {first.file_id: rng.choice([1, 2]) for first, _ in sampled_pairs}
    dated_layouts = ("iafivemin", "iametr", "pharmmarket", "top1000", "fefivemin")
    row_shifted_ids = [
        file.file_id for _, file in sampled_pairs if file.layout in dated_layouts
    ]
    # Synthetic drift: some senders prepend columns, others prepend a banner row.
    tables = Tables.open(spark, sample_dir)
    shift = F.create_map(
        *(F.lit(number) for pair in col_shifts.items() for number in pair)
    )[F.col("file_id")]
    cells_df = tables.sheet_cells.withColumns(
        {
            "col_no": F.col("col_no") + F.zeroifnull(shift),
            "row_no": F.col("row_no")
            + F.col("file_id").isin(row_shifted_ids).cast("int"),
        }
    )

    report = drift.detect_layout_drift(
        spark, tables.replace(sheet_cells=cells_df)
    ).collect()

    injected_ids = {*col_shifts, *row_shifted_ids}
    flagged_ids = {row.file_id for row in report if row.drifted}
    assert len(injected_ids) >= 15
    assert len(flagged_ids & injected_ids) >= 0.9 * len(injected_ids)
    assert len(flagged_ids - injected_ids) <= 0.05 * len(report)
    correct_shifts = [
        row for row in report if row.column_shift == col_shifts.get(row.file_id)
    ]
    assert len(correct_shifts) >= 0.8 * len(col_shifts)


def test_persistent_drift_remains_flagged(spark, given):
    # Synthetic drift: from the third day on, one sender prepends five columns to its
    # workbook, and another swaps the two columns of its text file.
    inbox, cells = [], []
    for day in range(7):
        arrival, shift = {"arrived_at": MORNING + timedelta(day)}, 5 * (day >= 2)
        grid = {(row, shift): "000001" for row in range(1, 9)}
        cells += files.expected_sheet_cells(
            day, {"A": grid | {(row, shift + 2): 9.5 for row in range(1, 9)}}
        )
        text = (b"9,5;A7\n" if shift else b"A7;9,5\n") * 8
        inbox += [
            make_inbox_file(day, "book", **arrival),
            make_inbox_file(10 + day, "short", text, **arrival),
        ]
    data_dir = given(
        inbox_files=inbox,
        sheet_cells=cells,
        feed_formats=[("book", "katrenvrn"), ("short", "eprica")],
        layout_fields=[
            (1, "book", "code", 1, 0, False, "product"),
            (2, "book", "price", 1, 2, False, "number"),
            (3, "short", "price", 0, 1, False, "number"),
        ],
        products=[good(1)],
    )

    report_df = drift.detect_layout_drift(spark, data_dir)

    assert rows(report_df, "file_id", "drifted", "column_shift", "symptoms") == sorted(
        [(file_id, False, 0, ()) for file_id in (0, 1, 10, 11)]
        + [(day, True, 5, ("code", "price")) for day in range(2, 7)]
        + [(10 + day, True, -1, ("price",)) for day in range(2, 7)]
    )


def test_lookup_skips_cells_without_join_key(spark, given, monkeypatch):
    grid = {(0, 0): "55", (0, 1): "9,5", (1, 0): " 55 ", (1, 1): "none"}
    data_dir = given(
        sheet_cells=files.expected_sheet_cells(1, {"A": grid}),
        layout_fields=[
            (1, "book", "key", 0, 0, False, "platform_key"),
            (2, "book", "price", 0, 1, False, "number"),
        ],
        platform_links=[(1, "farmnet", "55", "")],
    )
    tables, keys = Tables.open(spark, data_dir), []

    def lookup_spy(facts, *args, **kwargs):
        keys.extend(rows(facts, "key"))
        return lookup(facts, *args, **kwargs)

    monkeypatch.setattr(field_fits, "lookup", lookup_spy)
    matches_df = field_fits.count_field_matches(
        tables.sheet_cells.withColumn("mask", F.lit("book")), tables
    )

    assert keys == [("55",), ("55",)]
    assert {row.field_id: row.hits for row in matches_df.collect()} == {
        1: {0: 2},
        2: {-1: 2, 0: 1},
    }


def test_reports_unresolved_listings(spark, given):
    shop_csv = b"banner\nbanner\nA7;;;;;9\nB8;;;;;9\nB8;;;;;8"
    fields = dict.fromkeys(
        ["PRICE0", "ID_NAME", "ID_MAK", "ID_P", "KOD", "ZAKAZ_MIN", "CNOTE"], 4
    )
    records = [
        {"PRICE0": 9, "ID_P": 31, "ID_MAK": 1, "ID_NAME": name, "KOD": code}
        for name, code in [(40, "C9"), (41, "A7"), (42, "D0")]
    ]
    shop_files = [
        make_inbox_file(n, f"{n}.csv", shop_csv, folder="shops") for n in (1, 2, 3)
    ]
    market_files = [
        make_inbox_file(4, "market", files.dbf(fields, records)),
        make_inbox_file(5, "summary"),
    ]
    data_dir = given(
        inbox_files=shop_files + market_files,
        sheet_cells=files.expected_sheet_cells(
            5,
            {
                "A": {
                    (1, 1): 9.0,
                    (1, 4): "Beta",
                    (1, 28): "E1",
                    (1, 37): 43.0,
                    (1, 38): 2.0,
                }
            },
        ),
        feed_formats=[
            ("shops", "mapteka", "1.csv", None, 70),
            ("shops", "mapteka", "2.csv", None, 80),
            ("market", "sklit_client", "31", None, 70),
            ("summary", "medlineklg", "Beta", None, 80),
        ],
        price_lists=[(70, 5), (80, 6)],
        products=[good(1)],
        competitor_links=[(1, "A7", 5), (404, "A7", 6)],
        platform_links=[(1, "sklit_client", "40", "1")],
    )

    assert rows(delivery_audits.find_unresolved_listings(spark, data_dir)) == [
        ("competitor", 5, None, "B8", None, 2, 1, DAY),
        ("competitor", 5, None, "D0", None, 1, 1, DAY),
        ("competitor", 6, None, "A7", None, 1, 1, DAY),
        ("competitor", 6, None, "B8", None, 2, 1, DAY),
        ("competitor", 6, None, "E1", None, 1, 1, DAY),
        ("platform", None, "medlineklg", "43", "2", 1, 1, DAY),
        ("platform", None, "sklit_client", "42", "1", 1, 1, DAY),
        ("seller", None, None, "shops", "3.csv", 3, 1, DAY),
    ]


def test_unresolved_counts_match_listings_dropped_by_load(spark, messy_dir):
    dataset = InputDataset(messy_dir)
    load = LoadResult(dataset, ["april", "farmnet"], dataset.all_cells(), learn=False)
    resolved = {
        (offer["file_id"], offer["sheet"], offer["row_no"]) for offer in load.offers
    }
    dropped_counts = Counter(
        listing["barcode"] if file.layout == "april" else listing["key"][0]
        for file, listings in load.listings
        for listing in listings
        if (file.file_id, listing["sheet"], listing["row_no"]) not in resolved
    )
    assert dropped_counts
    report_df = delivery_audits.find_unresolved_listings(spark, messy_dir)
    filtered_df = report_df.where("kind = 'barcode' or platform = 'farmnet'")
    assert_same_rows(
        filtered_df.groupBy("ext_key").sum("listings"), dropped_counts.items()
    )


def test_detects_duplicate_workbooks_across_formats(spark, given):
    sheets = {"A": {(1, 0): "000001", (1, 2): 9.5}}
    contents = [
        None,
        files.xls(sheets),
        files.xlsx(sheets),
        files.xlsx({"B": sheets["A"]}),
    ]
    data_dir = given(
        inbox_files=[
            make_inbox_file(n, "book", content) for n, content in enumerate(contents)
        ],
        sheet_cells=files.expected_sheet_cells(0, sheets),
        feed_formats=[("book", "katrenvrn")],
    )
    duplicates_df = delivery_audits.find_duplicate_deliveries(spark, data_dir)
    assert rows(duplicates_df, "file_id", "first_file_id") == [(1, 0), (2, 0)]


def test_detects_duplicate_deliveries(spark, sample_dir):
    dataset = InputDataset(sample_dir)
    cells_by_file = index(dataset.all_cells(), lambda cell: cell.file_id)

    def get_content(file):
        return (
            frozenset(
                tuple(vars(cell).values())[1:] for cell in cells_by_file[file.file_id]
            )
            or file.content
        )

    feeds = [
        file for file in dataset.files if file.status == "feed" and get_content(file)
    ]
    feeds.sort(key=lambda file: (file.arrived_at, file.file_id))
    groups = index(
        feeds, lambda f: (f.site, f.mask, f.folder and f.file_name, get_content(f))
    )
    expected = [
        (
            file.file_id,
            file.site,
            file.mask,
            file.arrived_at,
            first.file_id,
            first.arrived_at,
        )
        for first, *duplicates in groups.values()
        for file in duplicates
    ]
    assert expected
    assert_same_rows(
        delivery_audits.find_duplicate_deliveries(spark, sample_dir), expected
    )
