"""Schema drift detection for layouts whose fields are read by fixed position."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.layouts import POSITIONAL_LAYOUTS, WORKBOOK_LAYOUTS
from pricetide.layouts.base import WORKBOOK_COLUMNS, RoutedFiles, is_layout_in
from pricetide.layouts.inbox import Inbox
from pricetide.operators.field_fits import count_field_matches
from pricetide.operators.joins import lookup
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import checkpoint_result, scratch_folder

# A field fails if its match rate falls below this fraction of the expected rate. A column field
# must also be at least MIN_SHORTFALL matches short of the expected count.
FIT_RATIO_THRESHOLD = 1 / 3
MIN_SHORTFALL = 3


def detect_layout_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Flag workbooks and text files whose fields are no longer at their `layout_fields` positions.

    A field's baseline is its best match rate on any earlier day, so persistent drift stays flagged
    and later files never cause earlier ones to be flagged. Without history, a field is expected
    to match its configured column about as well as any other column.

    Returns one row per readable file: whether it has `drifted`, the failed fields as `symptoms`,
    and the `column_shift` at which they match best, or 0 if they match nowhere.
    """
    tables = Tables.open(spark, source)
    inbox = Inbox(tables, [*POSITIONAL_LAYOUTS, *WORKBOOK_LAYOUTS])
    with scratch_folder(spark) as scratch:
        deliveries = inbox.opened(scratch)
        text_files = deliveries.files.where(is_layout_in(POSITIONAL_LAYOUTS))
        files = deliveries.workbooks.select(WORKBOOK_COLUMNS).union(
            text_files.select(WORKBOOK_COLUMNS)
        )
        cells = scratch.save(_read_cells(inbox, deliveries), "cells")
        match_counts = count_field_matches(cells, tables).join(
            files.select("file_id", "arrived_on"), "file_id"
        )
        return checkpoint_result(
            files.join(
                _summarize_drift(
                    _flag_failed_fields(scratch.save(match_counts, "fits"))
                ),
                "file_id",
                "left",
            ).selectExpr(
                "file_id",
                "layout",
                "mask",
                "ifnull(column_shift, 0) as column_shift",
                "ifnull(symptoms, array()) as symptoms",
                "symptoms is not null as drifted",
            )
        )


def _read_cells(inbox: Inbox, deliveries: RoutedFiles) -> DataFrame:
    """Return all cells with their file's `mask`, treating each text file as a workbook sheet."""
    text_cells = (
        inbox.records()
        .where("not unreadable")
        .withColumn("row_no", F.col("row_no") - 1)
        .select(
            "file_id",
            "mask",
            "row_no",
            F.posexplode("fields").alias("col_no", "cell_text"),
        )
    )
    workbook_cells = deliveries.join_workbooks(
        deliveries.cells_for(dict.fromkeys(WORKBOOK_LAYOUTS, F.lit(True))),
        deliveries.workbooks.select("file_id", "mask"),
    )
    return workbook_cells.drop("cell_number", "datemode").unionByName(text_cells, True)


def _flag_failed_fields(match_counts: DataFrame) -> DataFrame:
    """Add the `expected` match rate and a `failed` flag for each file and field."""
    actual_hits = F.zeroifnull(F.try_element_at("hits", F.lit(0)))
    history_window = Window.partitionBy("field_id").orderBy("arrived_on")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    # Smooth the rate by adding one miss, so that a small sample cannot inflate the baseline.
    baselines = (
        match_counts.groupBy("field_id", "arrived_on")
        .agg((F.sum(actual_hits) / (F.sum("places") + 1)).alias("standard"))
        .withColumn("standard", F.max("standard").over(history_window))
    )
    best_column_rate = F.zeroifnull(F.array_max(F.map_values("hits"))) / F.col("places")
    expected_hits = F.col("expected") * F.col("places")
    is_significant = F.col("banner") | (expected_hits - actual_hits >= MIN_SHORTFALL)
    return (
        lookup(
            match_counts, baselines, ["field_id", "arrived_on"], spread_by=["file_id"]
        )
        .withColumn("expected", F.ifnull(F.nullifzero("standard"), best_column_rate))
        .withColumn(
            "failed",
            (actual_hits < expected_hits * FIT_RATIO_THRESHOLD) & is_significant,
        )
    )


def _summarize_drift(flagged_fields: DataFrame) -> DataFrame:
    """Return each drifted file's failed fields and the column shift that realigns most of them."""
    failed_fields = flagged_fields.where("failed")
    recovery_score = F.round(
        F.sum(F.least(F.expr("count / places / expected"), F.lit(1))), 1
    )
    shifts = (
        failed_fields.select("*", F.explode("hits").alias("shift", "count"))
        .where(f"count >= expected * places * {FIT_RATIO_THRESHOLD}")
        .groupBy("file_id", "shift")
        .agg(F.count("*").alias("fields"), recovery_score.alias("restored"))
        .groupBy("file_id")
        .agg(
            F.expr(
                "max(struct(fields, restored, -abs(shift), shift)).shift as column_shift"
            )
        )
    )
    symptoms = failed_fields.groupBy("file_id").agg(
        F.sort_array(F.collect_set("field")).alias("symptoms")
    )
    return symptoms.join(shifts, "file_id", "left")
