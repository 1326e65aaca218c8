"""The layout interface, and the conversion of records in any format to listings.

A *listing* is a price as it appears in a source file, with whichever keys that file provides. An
*offer* is a listing that has an internal product code.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_
from typing import ClassVar, NamedTuple, Self, TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricetide.functions.codes import normalize_code
from pricetide.functions.expressions import case_when, switch
from pricetide.operators.joins import lookup, prefilter_by_key
from pricetide.schemas import STAGED_OFFER_SCHEMA, conform_to_schema
from pricetide.settings import SiteSettings
from pricetide.sizes import get_broadcast_threshold
from pricetide.sources.tables import Tables

# `wanted` is false for valid rows that the layout filters out. `reason` names the failed
# validation rule. `raw_text` is set for invalid records, and `problem` for unreadable files.
LISTING_SCHEMA = STAGED_OFFER_SCHEMA | {
    "idrival": "bigint",
    "barcode": "string",
    "min_order": "int",
    "wanted": "boolean",
    "reason": "string",
    "raw_text": "string",
    "problem": "string",
}

# Columns that are constant within a file, for layouts without per-row dates and levels.
FILE_COLUMNS = ["file_id", "layout", "mask", "dateprice", "lvl"]

# Workbook metadata columns propagated to each listing.
WORKBOOK_COLUMNS = ["file_id", "mask", "idrival", "layout", "arrived_on"]

# Identifies the site of a workbook or listing when multiple sites are read together.
SITE_NO = "site_no"

L = TypeVar("L", bound="Layout")
Step = Callable[[DataFrame, Tables], DataFrame]

UNREADABLE_FILE = "file"

# Conservative estimate of the broadcast size of one workbook metadata row.
_BYTES_PER_WORKBOOK = 256


class ValidationRule(NamedTuple):
    """A SQL predicate that matches invalid listings, and the message for the error log."""

    condition: str
    error: str


# Row-level checks that a layout can enable. Only the first failure is reported for each row.
VALIDATION_RULES = {
    "short": ValidationRule(
        "is_short", "the record lacks the price or another field that is needed"
    ),
    "price": ValidationRule(
        "price is null", "the price is missing, no number, or too large"
    ),
    "date": ValidationRule(
        "dateprice is null", "the date is missing, misspelled, or no real day"
    ),
    "level": ValidationRule("lvl is null", "the level is missing or no whole number"),
    "banner": ValidationRule("id1 is null", "the banner names no region"),
    "key": ValidationRule(
        "wanted and (product_id is null or producer_id is null)",
        "the platform's product or maker key is missing or no whole number",
    ),
}


class WorkbookStats:
    """Workbook count and `file_id` range per layout, computed lazily and cached."""

    def __init__(self, workbooks: DataFrame):
        self._workbooks = workbooks

    def count(self) -> int:
        """Return the total number of workbooks."""
        return sum(stats.files for stats in self._by_layout.values())

    def may_hold(self, layout: "Layout | type[Layout]") -> Column:
        """Return a `file_id` range predicate covering the layout's workbooks, for pushdown."""
        stats = self._by_layout.get(layout.name)
        return (
            F.col("file_id").between(stats.low, stats.high) if stats else F.lit(False)
        )

    @cached_property
    def _by_layout(self) -> dict[str, Row]:
        stats_df = self._workbooks.groupBy("layout").agg(
            *map(
                F.expr,
                ("count(*) as files", "min(file_id) as low", "max(file_id) as high"),
            )
        )
        return {stats.layout: stats for stats in stats_df.collect()}


@dataclass(frozen=True)
class RoutedFiles:
    """A run's input files, each assigned to a layout.

    Attributes:
        files: `file_id`, `file_name`, `content`, `file_format`, `layout`, `mask`, `idrival` and
            `arrived_on`.
        workbooks: Readable workbooks, with the same columns except name, content and format. Once
            opened, each also has the `last_row` of its longest sheet and the layouts' `outline`
            columns.
        extents: Per-layout workbook statistics, used to prune cell scans.
        tables: The catalog. Its `sheet_cells` include the workbooks decoded in this run.
        damaged: Workbooks that failed to decode, or None if no decoding was attempted.
    """

    files: DataFrame
    workbooks: DataFrame
    extents: WorkbookStats
    tables: Tables
    damaged: DataFrame | None = None

    @property
    def kept_columns(self) -> list[str]:
        """Workbook metadata columns propagated to each listing."""
        return [*WORKBOOK_COLUMNS, *get_site_columns(self.workbooks)]

    def of_site(self, site_no: int) -> Self:
        """Filter the opened files of a multi-site run to a single site."""
        dataframes = {
            "files": self.files,
            "workbooks": self.workbooks,
            "damaged": self.damaged,
        }
        site_filter = F.col(SITE_NO) == site_no
        return replace(
            self, **{name: df.where(site_filter) for name, df in dataframes.items()}
        )

    def files_of(self, layouts: Sequence["Layout"]) -> DataFrame:
        """Return the files routed to the given layouts."""
        formats = sorted({layout.file_format for layout in layouts})
        return self.files.where(
            F.col("file_format").isin(formats) & is_layout_in(layouts)
        )

    def cells_for(self, cell_filters: Mapping["Layout", Column]) -> DataFrame:
        """Filter cells with per-layout pushdown predicates. May include other layouts' cells."""
        predicates = (
            self.extents.may_hold(layout) & predicate
            for layout, predicate in cell_filters.items()
        )
        return self.tables.sheet_cells.where(reduce(or_, predicates, F.lit(False)))

    def join_workbooks(
        self, df: DataFrame, workbooks: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on `file_id` to a DataFrame with at most one row per workbook in the run."""
        if self.extents.count() * _BYTES_PER_WORKBOOK <= get_broadcast_threshold(
            df.sparkSession
        ):
            return df.join(F.broadcast(workbooks), "file_id", how)
        if how == "inner":
            df = prefilter_by_key(df, workbooks, "file_id")
        hinted_workbooks = workbooks.hint("merge")
        return lookup(
            df,
            hinted_workbooks,
            ["file_id"],
            how,
            spread_by=["row_no"],
            broadcast_up_to=-1,
        )


class Layout(ABC):
    """A provider's price list layout: how to parse it, extract links and resolve product codes.

    To add a layout, subclass the base for its file format and pass it to the job with the others.

    Attributes:
        name: The catalog's `layout` value, in lowercase.
        file_format: The file format, set by the format's base class.
        in_folder: Whether a delivery is a folder of files rather than a single file.
        faults: Keys of the `VALIDATION_RULES` that quarantine a row on failure.
        code_separator: The delimiter for a multi-valued `code`, exploded to one listing per value.
        hand_typed_codes: Whether `code` is manually entered and needs normalization.
        competitor_links: A method that extracts competitor links from valid listings.
        platform_links: A method that extracts platform links from valid listings.
        refreshes_links: Whether extracting an existing link again updates its date.
        resolve: A method that converts `wanted` listings to offers; None if they already are.
        resolves_by: The link types that `resolve` reads, as defined in `operators.resolution`. It
            may then receive only these, prepared for that module's functions. Empty means all.
        outside_keys: A method that returns the listings to resolve, one row per candidate `key`.
    """

    name: ClassVar[str]
    file_format: ClassVar[str]
    in_folder: ClassVar[bool] = False
    faults: ClassVar[tuple[str, ...]] = ()
    code_separator: ClassVar[str | None] = None
    hand_typed_codes: ClassVar[bool] = False
    competitor_links: Step | None = None
    platform_links: Step | None = None
    refreshes_links: ClassVar[bool] = False
    resolve: Step | None = None
    resolves_by: ClassVar[tuple[str, ...]] = ()
    outside_keys: Step | None = None

    def __init__(self, settings: SiteSettings):
        self.settings = settings

    @staticmethod
    @abstractmethod
    def scan(layouts: Sequence[Self], routed_files: RoutedFiles) -> DataFrame:
        """Read records in a single pass for the given layouts, which share a file format."""

    @staticmethod
    def record_text(layouts: Sequence[Self]) -> Column | None:
        """Return a record's original text, or None if the scan does not preserve it."""
        return None

    def check_settings(self, files: DataFrame) -> None:
        """Raise SettingsError if this layout has files that the settings do not support."""

    def faulty_files(self, routed_files: RoutedFiles) -> DataFrame | None:
        """Return readable files that fail file-level validation, with `reason` and `error`."""
        return None

    def fields(self) -> dict[str, Column]:
        """Return derived `LISTING_SCHEMA` columns. Others come from the record, if present."""
        return {}


def get_site_columns(df: DataFrame) -> list[str]:
    """Return `[SITE_NO]` for a multi-site DataFrame, otherwise an empty list."""
    return [name for name in df.columns if name == SITE_NO]


def is_layout_in(layouts: Sequence[Layout]) -> Column:
    """Check whether a row's `layout` is one of the given layouts."""
    return F.col("layout").isin([layout.name for layout in layouts])


def select_by_layout(layouts: Sequence[L], get_value: Callable[[L], object]) -> Column:
    """Select `get_value(layout)` according to each row's `layout`."""
    return switch("layout", {layout.name: get_value(layout) for layout in layouts})


def to_listings(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Convert records to listings using each layout's field mappings, code rules and validation."""
    defaults = {
        "dateprice": F.col("arrived_on"),
        "lvl": F.lit(1),
        "wanted": F.lit(True),
    }
    existing_columns = records.columns
    records = records.withColumns(
        {n: value for n, value in defaults.items() if n not in existing_columns}
    )
    field_exprs: dict[str, dict[str, Column]] = {}
    for layout in layouts:
        for name, value in layout.fields().items():
            field_exprs.setdefault(name, {})[layout.name] = value
    existing_columns = records.columns
    listings = records.withColumns(
        {
            name: switch(
                "layout",
                layout_exprs,
                F.col(name) if name in existing_columns else None,
            )
            for name, layout_exprs in field_exprs.items()
        }
    )
    if "code" in listings.columns:
        listings = _expand_codes(listings, layouts)
    listings = listings.withColumn("reason", _first_validation_error(listings, layouts))
    if (text := layouts[0].record_text(layouts)) is not None:
        listings = listings.withColumn("raw_text", F.when(F.isnotnull("reason"), text))
    return conform_to_schema(
        listings, LISTING_SCHEMA | dict.fromkeys(get_site_columns(listings), "int")
    )


def _expand_codes(listings: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    code = F.col("code")
    split_codes = {
        layout.name: F.split(code, re.escape(layout.code_separator))
        for layout in layouts
        if layout.code_separator
    }
    if split_codes:
        listings = listings.withColumn(
            "code", F.explode(switch("layout", split_codes, F.array(code)))
        )
    if manual_code_layouts := [layout for layout in layouts if layout.hand_typed_codes]:
        normalized_code = F.when(
            is_layout_in(manual_code_layouts), normalize_code(code)
        ).otherwise(code)
        listings = listings.withColumn("code", normalized_code)
    return listings


def _first_validation_error(listings: DataFrame, layouts: Sequence[Layout]) -> Column:
    cases = (
        [(F.col("unreadable"), UNREADABLE_FILE)]
        if "unreadable" in listings.columns
        else []
    )
    for reason, (condition, _) in VALIDATION_RULES.items():
        if layouts_with_rule := [
            layout for layout in layouts if reason in layout.faults
        ]:
            cases.append((is_layout_in(layouts_with_rule) & F.expr(condition), reason))
    return case_when(cases)
