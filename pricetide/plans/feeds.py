"""Jobs that load the files of a single layout.

Each writes the site's quarantine and staging tables, and the link tables if the layout provides
links. It returns the staged offers with the columns that its layout populates. Workbooks are read
from `sheet_cells`; `pricetide.plans.ingest` also decodes those missing from that table.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetide import layouts
from pricetide.layouts.base import Layout
from pricetide.layouts.inbox import Inbox
from pricetide.plans.loading import stage_offers
from pricetide.plans.run import Run
from pricetide.schemas import OFFER_SCHEMA
from pricetide.sources.tables import Source

_RECORD_POSITION_COLUMNS = ["file_id", "row_no as record_no"]
_LINE_POSITION_COLUMNS = ["file_id", "row_no as line_no"]
_ROW_POSITION_COLUMNS = ["file_id", "sheet", "row_no"]
_CELL_POSITION_COLUMNS = [*_ROW_POSITION_COLUMNS, "col_no"]

_MASK_OFFER_COLUMNS = ["code", "price", "mask", "dateprice"]
_SELLER_OFFER_COLUMNS = ["code", "price", "id1", "mask", "dateprice"]
_TWO_ID_OFFER_COLUMNS = ["code", "price", "id1", "id2", "mask", "dateprice"]
_EXTCODE_OFFER_COLUMNS = ["code", "price", "id1", "mask", "extcode", "dateprice"]


def load_feed(
    spark: SparkSession, source: Source, layout: type[Layout], **options
) -> DataFrame:
    """Load the files routed to `layout` and return their offers with all columns."""
    run = Run.open(spark, source, **options)
    return stage_offers(run, Inbox(run.tables, [layout], run.settings))


def feed_iacsv(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load header CSV exports with levels and stock, filtering out low-value rows."""
    offers = load_feed(spark, source, layouts.Iacsv, **options)
    return offers.selectExpr(*_RECORD_POSITION_COLUMNS, *OFFER_SCHEMA)


def feed_eprica(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load two-column text price lists, resolving competitor codes."""
    offers = load_feed(spark, source, layouts.Eprica, **options)
    return offers.selectExpr(*_LINE_POSITION_COLUMNS, *_MASK_OFFER_COLUMNS)


def feed_mapteka(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load folders of per-branch text files, resolving competitor codes."""
    offers = load_feed(spark, source, layouts.Mapteka, **options)
    return offers.selectExpr(*_LINE_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_april_krdcsv(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load UTF-8 text price lists with an internal product code and a date on each line."""
    offers = load_feed(spark, source, layouts.AprilKrdCsv, **options)
    return offers.selectExpr(*_LINE_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_sklit_client(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load marketplace DBFs, keeping the lot with the lowest minimum order per seller and product."""
    offers = load_feed(spark, source, layouts.SklitClient, **options)
    return offers.selectExpr("file_id", *_EXTCODE_OFFER_COLUMNS)


def feed_unico(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load CP866 DBF price lists, looking up the product for records with no internal code."""
    offers = load_feed(spark, source, layouts.Unico, **options)
    return offers.selectExpr(*_RECORD_POSITION_COLUMNS, *_EXTCODE_OFFER_COLUMNS)


def feed_iaprotek(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks with a regional price list on each sheet."""
    offers = load_feed(spark, source, layouts.Iaprotek, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_katrenvrn(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks with an internal product code, a price and a seller on each row."""
    offers = load_feed(spark, source, layouts.Katrenvrn, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_april_krd(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks with an Excel serial date on each row."""
    offers = load_feed(spark, source, layouts.AprilKrd, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_april(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks of barcodes, resolving each to its product."""
    offers = load_feed(spark, source, layouts.April, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_yugfarm(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load one competitor's workbooks, resolving its codes."""
    offers = load_feed(spark, source, layouts.Yugfarm, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_MASK_OFFER_COLUMNS)


def feed_manuscript(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load workbooks of suffixed competitor codes into every price list for their mask."""
    offers = load_feed(spark, source, layouts.Manuscript, **options)
    return offers.selectExpr(*_ROW_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_medlineklg(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load marketplace workbooks, using our own listings to resolve other sellers' rows."""
    offers = load_feed(spark, source, layouts.Medlineklg, **options)
    return offers.selectExpr("file_id", *_SELLER_OFFER_COLUMNS)


def feed_iafivemin(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load price matrices with catalog-defined price columns and the date in the banner."""
    offers = load_feed(spark, source, layouts.Iafivemin, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_TWO_ID_OFFER_COLUMNS)


def feed_iametr(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load price matrices with alternating price and quantity columns."""
    offers = load_feed(spark, source, layouts.Iametr, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_TWO_ID_OFFER_COLUMNS)


def feed_pharmmarket(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load price matrices with a seller and a date in each column header."""
    offers = load_feed(spark, source, layouts.Pharmmarket, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_top1000(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load best-seller price matrices, producing one offer per code listed in a row."""
    offers = load_feed(spark, source, layouts.Top1000, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_farmnet(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load a platform's price matrices, resolving its product IDs."""
    offers = load_feed(spark, source, layouts.Farmnet, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_SELLER_OFFER_COLUMNS)


def feed_fefivemin(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load market reviews, resolving products by name and manufacturer."""
    offers = load_feed(spark, source, layouts.Fefivemin, **options)
    return offers.selectExpr(*_CELL_POSITION_COLUMNS, *_TWO_ID_OFFER_COLUMNS)
