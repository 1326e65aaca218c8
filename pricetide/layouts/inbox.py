"""Ingest an inbox by layout: route files, decode, parse listings, extract links, resolve offers.

Each step processes all files as one batch, so results are independent of file order and the number
of Spark jobs does not grow with the file count.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import utc_clock
from pricetide.functions.expressions import switch
from pricetide.layouts import ALL_LAYOUTS, FEED_LAYOUTS, WORKBOOK_LAYOUTS, CodeMapping
from pricetide.layouts.base import (
    VALIDATION_RULES,
    SITE_NO,
    UNREADABLE_FILE,
    RoutedFiles,
    WorkbookStats,
    Layout,
    is_layout_in,
    get_site_columns,
    to_listings,
)
from pricetide.layouts.rows import WorkbookLayout
from pricetide.operators.joins import lookup_unbounded, prefilter_by_key
from pricetide.operators.resolution import partition_links_by_layout
from pricetide.operators.routing import FEED, MAPPING, route_files
from pricetide.operators.sheets import build_raw_row_text
from pricetide.schemas import (
    LOAD_ERROR_SCHEMA,
    REJECT_SCHEMA,
    STAGED_OFFER_SCHEMA,
    conform_to_schema,
    empty_dataframe,
)
from pricetide.session import map_concurrently, run_concurrently
from pricetide.settings import SiteSettings
from pricetide.sources.tables import Tables
from pricetide.sources.workbooks import decode_workbooks
from pricetide.stores.folder import Folder, Parts

# Layouts that share a file format and are read in a single scan.
LayoutGroup = tuple[Layout, ...]

# Partition for invalid rows. Valid listings are partitioned by their layout's index in the group.
_ERROR_PARTITION = -1


def route(tables: Tables, extra_layouts: Iterable[type[Layout]] = ()) -> DataFrame:
    """Return the inbox files with their `status`, `idrival`, `mask` and `layout`."""
    layouts = [
        layout
        for layout in (*FEED_LAYOUTS, *extra_layouts)
        if layout is not CodeMapping
    ]
    return route_files(
        tables.inbox_files,
        tables.feed_formats,
        tables.competitors,
        file_layouts=sorted(
            {layout.name for layout in layouts if not layout.in_folder}
        ),
        folder_layouts=sorted({layout.name for layout in layouts if layout.in_folder}),
    )


def stage_files(
    routed_files: DataFrame, layouts: Iterable[type[Layout]], scratch: Folder
) -> DataFrame:
    """Read file contents once into a staging table partitioned by site and file format."""
    files = _with_file_format(routed_files, layouts).withColumn(
        "site_key", F.xxhash64("site")
    )
    return scratch.save(files, "files", partition_by=["site_key", "file_format"])


def get_site_files(files: DataFrame, site: str) -> DataFrame:
    """Filter the staged files to one site."""
    return files.where(
        (F.col("site_key") == F.xxhash64(F.lit(site))) & (F.col("site") == site)
    )


def parse_workbooks_by_site(
    tables: Tables, files: DataFrame, sites: Sequence[str], scratch: Folder
) -> dict[str, "Listings"]:
    """Parse the staged workbooks of multiple sites in one batch and return listings by site.

    Cells have no site column, so processing sites separately would scan all cells for each one.
    Returns an empty dict if two sites share a file ID, the only join key between cells and files.
    """
    if len(sites) < 2:
        return {}
    site_no = F.array_position(F.lit(list(sites)), F.col("site")).cast("int") - 1
    files = files.withColumn(SITE_NO, site_no).where(F.col(SITE_NO) >= 0)
    inbox = Inbox(tables, [CodeMapping, *WORKBOOK_LAYOUTS], gathered=files)
    is_shared = (F.min(SITE_NO) < F.max(SITE_NO)).alias("is_shared")
    file_ids = inbox.deliveries.workbooks.groupBy("file_id").agg(is_shared)
    if not file_ids.where("is_shared").isEmpty():
        return {}
    return dict(zip(sites, inbox.save_workbooks_by_site(scratch, len(sites))))


@dataclass(frozen=True)
class Listings:
    """Parsed listings, one table per file format, with methods to derive rejects, links and offers."""

    frames: Mapping[LayoutGroup, DataFrame | Parts]
    deliveries: RoutedFiles

    @property
    def layouts(self) -> list[Layout]:
        return [layout for group in self.frames for layout in group]

    def with_settings(self, settings: SiteSettings) -> "Listings":
        """Return a copy that uses the given site settings for link extraction and resolution."""
        groups = (
            tuple(type(layout)(settings) for layout in group) for group in self.frames
        )
        return replace(self, frames=dict(zip(groups, self.frames.values())))

    def all(self) -> DataFrame:
        """Return all listings, including invalid ones and those not flagged as `wanted`."""
        return _union(
            self._rows(group, _ERROR_PARTITION, *range(len(group)))
            for group in self.frames
        )

    def readable(self, *layouts: Layout) -> DataFrame:
        """Return the valid listings for the given layouts."""
        dfs = [
            self._rows(group, *partitions)
            for group in self.frames
            if (
                partitions := [
                    index for index, layout in enumerate(group) if layout in layouts
                ]
            )
        ]
        return _union(dfs).where(is_layout_in(layouts)).where("reason is null")

    def rejects(self) -> DataFrame:
        """Return the deduplicated rejected files and rows with their `reason` and `error`."""
        error_messages = {
            reason: rule.error for reason, rule in VALIDATION_RULES.items()
        }
        error = switch("reason", error_messages, F.col("problem"))
        invalid = _union(self._rows(group, _ERROR_PARTITION) for group in self.frames)
        invalid = invalid.where("reason is not null").withColumn("error", error)
        return (
            conform_to_schema(invalid, REJECT_SCHEMA)
            .distinct()
            .unionByName(self.rejected_workbooks())
        )

    def error_log(self, rejects: DataFrame) -> DataFrame:
        """Enrich the saved `rejects` with file names and, for sheet rows, the full raw row text."""
        routed_files = self.deliveries
        row_key = ["file_id", "sheet", "row_no"]
        cells = routed_files.cells_for(dict.fromkeys(self.layouts, F.lit(True)))
        reject_keys = rejects.select(*row_key).dropna()
        row_texts = build_raw_row_text(
            lookup_unbounded(
                prefilter_by_key(cells, reject_keys, *row_key),
                reject_keys,
                row_key,
                "left_semi",
            )
        )
        enriched = (
            lookup_unbounded(
                rejects,
                row_texts.withColumnRenamed("raw_text", "cells"),
                row_key,
                "left",
            )
            .withColumn("raw_text", F.ifnull("raw_text", "cells"))
            .fillna({"row_no": 0})
        )
        file_names = routed_files.files.select("file_id", "file_name")
        load_errors = lookup_unbounded(
            enriched, file_names, ["file_id"], spread_by=["row_no"]
        )
        return conform_to_schema(load_errors, LOAD_ERROR_SCHEMA)

    def rejected_workbooks(self) -> DataFrame:
        """Return file-level rejects for unusable workbooks, which the listings do not record."""
        routed_files = self.deliveries
        invalid_files = [
            routed_files.damaged,
            *(layout.faulty_files(routed_files) for layout in self.layouts),
        ]
        rejects = [
            conform_to_schema(files, REJECT_SCHEMA)
            for files in invalid_files
            if files is not None
        ]
        return _union(
            rejects or [empty_dataframe(routed_files.files.sparkSession, REJECT_SCHEMA)]
        )

    def lessons(self, link_table: str) -> DataFrame | None:
        """Extract links for one of the two link tables, or return None if no layout populates it."""
        link_dfs = []
        for layout in self.layouts:
            if extract_links := getattr(layout, link_table):
                links = extract_links(self.readable(layout), self.deliveries.tables)
                link_dfs.append(
                    links.withColumn("refresh", F.lit(layout.refreshes_links))
                )
        return _union(link_dfs) if link_dfs else None

    def offers(self, tables: Tables, scratch: Folder | None = None) -> DataFrame:
        """Resolve listings flagged as `wanted` against the links in `tables`.

        With `scratch`, each layout's offers are materialized there separately, and the layouts
        share the linked product codes. Spark copies the full plan and rebuilds its description
        after each stage, which is memory-intensive if one plan contains the joins of all layouts.
        """
        resolution_by_layout = {
            layout.name: layout.resolves_by for layout in self._layouts_with_listings()
        }
        tables_by_layout = (
            partition_links_by_layout(tables, resolution_by_layout, scratch)
            if scratch
            else {}
        )

        def resolve_layout(layout: Layout) -> DataFrame:
            listings = self.readable(layout).where("wanted")
            offers = layout.resolve(listings, tables_by_layout.get(layout.name, tables))
            return (
                scratch.save(conform_to_schema(offers, STAGED_OFFER_SCHEMA), "offers")
                if scratch
                else offers
            )

        spark = self.deliveries.files.sparkSession
        offer_dfs = map_concurrently(
            spark, resolve_layout, [layout for layout in self.layouts if layout.resolve]
        )
        if passthrough_layouts := [
            layout for layout in self.layouts if not layout.resolve
        ]:
            offer_dfs.append(self.readable(*passthrough_layouts).where("wanted"))
        return _union(conform_to_schema(df, STAGED_OFFER_SCHEMA) for df in offer_dfs)

    def _layouts_with_listings(self) -> list[Layout]:
        """Return the layouts, excluding those known to have no valid listings."""
        return [
            layout
            for group, listings in self.frames.items()
            for index, layout in enumerate(group)
            if not isinstance(listings, Parts) or listings.has(index)
        ]

    def _rows(self, group: LayoutGroup, *partitions: int) -> DataFrame:
        """Read the given partitions of a group's listings, or all rows if unpartitioned."""
        listings = self.frames[group]
        return listings.read(*partitions) if isinstance(listings, Parts) else listings


class Inbox:
    """Routes inbox files and reads them with the given layouts. Files of other layouts are ignored.

    `gathered` supplies staged, already routed files to use instead of `tables.inbox_files`.
    `listed` supplies workbook listings from `parse_workbooks_by_site`, which are not saved again.
    """

    def __init__(
        self,
        tables: Tables,
        layouts: Sequence[type[Layout]] = ALL_LAYOUTS,
        settings: SiteSettings = SiteSettings(),
        gathered: DataFrame | None = None,
        listed: Listings | None = None,
    ):
        self._layouts = layouts
        self._settings = settings
        self._is_gathered = gathered is not None
        self._listed = listed
        self.routed = gathered or _with_file_format(route(tables, layouts), layouts)
        files = _select_files_to_read(self.routed)
        readers = [layout(settings) for layout in layouts]
        for layout in readers:
            layout.check_settings(files)
        self._of_workbooks = [
            layout for layout in readers if isinstance(layout, WorkbookLayout)
        ]
        self._workbook_groups = _group_by_format(self._of_workbooks)
        self._record_groups = _group_by_format(
            [layout for layout in readers if layout not in self._of_workbooks]
        )
        workbooks = files.where(is_layout_in(self._of_workbooks))
        workbooks = workbooks.drop("file_name", "content", "file_format")
        self.deliveries = RoutedFiles(
            files, workbooks, WorkbookStats(workbooks), tables
        )

    def records(self) -> DataFrame:
        """Return the raw file records. All layouts must share a single text or DBF format."""
        (group,) = self._record_groups
        return group[0].scan(group, self.deliveries)

    def listings(self) -> Listings:
        """Return lazy listings for a job that reads them once. Only decoded workbooks are included."""
        groups = self._record_groups + self._workbook_groups
        return Listings(
            {group: _read(group, self.deliveries) for group in groups}, self.deliveries
        )

    def save_listings(self, scratch: Folder, open_workbooks: bool = False) -> Listings:
        """Decode each file once and materialize the listings, processing all formats concurrently.

        With `open_workbooks`, workbooks that have no rows in `sheet_cells` are decoded too.
        """
        if (
            not self._is_gathered
            and len({layout.file_format for layout in self._layouts}) > 1
        ):
            files = stage_files(self.routed, self._layouts, scratch)
            inbox = Inbox(self.deliveries.tables, self._layouts, self._settings, files)
            return inbox.save_listings(scratch, open_workbooks)

        def load_record_listings() -> Listings:
            return _materialize_listings(self._record_groups, self.deliveries, scratch)

        def load_workbook_listings() -> Listings:
            if self._listed:
                return self._listed.with_settings(self._settings)
            routed_files = self.opened(scratch) if open_workbooks else self.deliveries
            return _materialize_listings(self._workbook_groups, routed_files, scratch)

        records, workbooks = run_concurrently(
            scratch.spark, load_record_listings, load_workbook_listings
        )
        return Listings({**records.frames, **workbooks.frames}, workbooks.deliveries)

    def save_workbooks_by_site(self, scratch: Folder, num_sites: int) -> list[Listings]:
        """Decode the workbooks and save their listings, partitioned by `SITE_NO`."""
        listings = _materialize_listings(
            self._workbook_groups, self.opened(scratch), scratch
        )
        return [
            Listings(
                {
                    group: partitions.within(site_no)
                    for group, partitions in listings.frames.items()
                },
                listings.deliveries.of_site(site_no),
            )
            for site_no in range(num_sites)
        ]

    def opened(self, scratch: Folder) -> RoutedFiles:
        """Return the routed files with all workbooks decoded and failures moved to `damaged`."""
        routed_files = self.deliveries
        tables = self.deliveries.tables
        cells = routed_files.cells_for(dict.fromkeys(self._of_workbooks, F.lit(True)))
        summaries = scratch.save(self._outlines(cells), "outlines")
        pending_files = routed_files.join_workbooks(
            routed_files.files_of(self._of_workbooks),
            summaries.select("file_id"),
            "left_anti",
        )
        decoded = decode_workbooks(pending_files, scratch)
        failures = decoded.failures.withColumnRenamed("problem", "error")
        summaries = summaries.unionByName(self._outlines(decoded.cells))
        statuses = lookup_unbounded(
            routed_files.workbooks, failures, ["file_id"], "left"
        )
        statuses = scratch.save(
            lookup_unbounded(statuses, summaries, ["file_id"], "left"), "workbooks"
        )
        has_error = F.isnotnull("error")
        return replace(
            routed_files,
            workbooks=statuses.where(~has_error).drop("error"),
            damaged=statuses.where(has_error).withColumn(
                "reason", F.lit(UNREADABLE_FILE)
            ),
            tables=tables.replace(
                sheet_cells=tables.sheet_cells.unionByName(decoded.cells)
            ),
        )

    def _outlines(self, cells: DataFrame) -> DataFrame:
        """Compute the aggregates the layouts require, one row per workbook that has cells."""
        aggregations = {"last_row": F.max("row_no")}
        for layout in self._of_workbooks:
            aggregations |= layout.outline()
        return cells.groupBy("file_id").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )


def _layout_to_read() -> Column:
    """Return the name of the layout used to read a routed file, or null if the file is skipped."""
    status = F.col("status")
    is_mapping = (status == MAPPING) & F.isnull("folder")
    return F.when(status == FEED, F.col("layout")).when(is_mapping, CodeMapping.name)


def _with_file_format(
    routed_files: DataFrame, layouts: Iterable[type[Layout]]
) -> DataFrame:
    format_by_layout = {layout.name: layout.file_format for layout in layouts}
    format_map = F.map_from_arrays(
        F.lit(list(format_by_layout)), F.lit(list(format_by_layout.values()))
    )
    return routed_files.withColumn(
        "file_format", F.try_element_at(format_map, _layout_to_read())
    )


def _select_files_to_read(routed_files: DataFrame) -> DataFrame:
    return routed_files.select(
        "file_id",
        "file_name",
        "content",
        "file_format",
        "mask",
        "idrival",
        _layout_to_read().alias("layout"),
        utc_clock("arrived_at").cast("date").alias("arrived_on"),
        *get_site_columns(routed_files),
    )


def _group_by_format(layouts: Sequence[Layout]) -> list[LayoutGroup]:
    scans = dict.fromkeys(layout.scan for layout in layouts)
    return [
        tuple(layout for layout in layouts if layout.scan is scan) for scan in scans
    ]


def _read(group: LayoutGroup, routed_files: RoutedFiles) -> DataFrame:
    return to_listings(group[0].scan(group, routed_files), group)


def _materialize_listings(
    groups: Sequence[LayoutGroup], routed_files: RoutedFiles, scratch: Folder
) -> Listings:
    def save_group(group: LayoutGroup) -> DataFrame | Parts:
        listings = _read(group, routed_files)
        site_columns = get_site_columns(listings)
        if len(group) == 1 and not site_columns:
            # A partitioned write requires a sort, so skip partitioning for a single layout.
            return scratch.save(listings, "listings")
        layout_index = switch(
            "layout", {layout.name: index for index, layout in enumerate(group)}
        )
        partition = F.when(F.isnull("reason"), layout_index).otherwise(_ERROR_PARTITION)
        return scratch.save_parts(
            listings.withColumn("part", partition), "listings", [*site_columns, "part"]
        )

    return Listings(
        dict(zip(groups, map_concurrently(scratch.spark, save_group, groups))),
        routed_files,
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
