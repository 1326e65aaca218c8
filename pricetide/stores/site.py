"""The tables that one site maintains."""

from dataclasses import dataclass

from pricetide.schemas import (
    ARCHIVED_FILE_SCHEMA,
    LOAD_ERROR_SCHEMA,
    PROCESSED_FILE_SCHEMA,
    REJECT_SCHEMA,
    STAGED_OFFER_SCHEMA,
    STOCK_LEDGER_SCHEMA,
    TABLE_SCHEMAS,
    UNREADABLE_WORKBOOK_SCHEMA,
)
from pricetide.settings import SettingsError
from pricetide.sources.tables import Tables
from pricetide.stores.database import Database, DatabaseTable
from pricetide.stores.folder import Folder
from pricetide.stores.tables import CommitLog, Journal, StateTable

_STATE_TABLES = ("competitor_links", "platform_links", "stored_prices", "stored_stocks")
_DAY_COLUMNS = {"stored_prices": "dateprice", "stored_stocks": "datestock"}


@dataclass(frozen=True)
class SiteStore:
    """A site's output folder and, optionally, the database that holds its state tables.

    Parquet state tables are initialized from the tables of the same name in `opening`. This object
    holds only locations: all state needed to restart a job is stored in the tables themselves.
    """

    folder: Folder
    opening: Tables
    database: Database | None = None

    def state(self, name: str) -> StateTable | DatabaseTable:
        """Return a link, price, stock or price list table, from the database if configured."""
        if self.database:
            return DatabaseTable(self.database, name, _DAY_COLUMNS.get(name))
        return self.parquet_state(name)

    def parquet_state(self, name: str, **extra_columns: str) -> StateTable:
        """Return a Parquet state table, as required by jobs that add columns or rebuild days."""
        if self.database:
            raise SettingsError(
                f"this job keeps {name} in Parquet; run it without database_url"
            )
        schema = TABLE_SCHEMAS[name] | extra_columns
        initial_state = getattr(self.opening, name)
        return StateTable(
            self.folder / name, schema, initial_state, _DAY_COLUMNS.get(name)
        )

    def current_tables(self) -> Tables:
        """Return the input tables with the site's current links, prices and stocks."""
        return Tables(
            lambda name: (
                self.state(name).read()
                if name in _STATE_TABLES
                else getattr(self.opening, name)
            )
        )

    @property
    def stock_ledger(self) -> StateTable:
        """Per-run stock totals, used to recompute a day's blended stocks."""
        return StateTable(
            self.folder / "stock_ledger", STOCK_LEDGER_SCHEMA, day="datestock"
        )

    @property
    def staging(self) -> Journal:
        """The offers that each run read, ready to be published."""
        return Journal(self.folder / "staging", STAGED_OFFER_SCHEMA)

    @property
    def quarantine(self) -> Journal:
        """The files and rows that each run could not read, with the rejection reason."""
        return Journal(self.folder / "quarantine", REJECT_SCHEMA)

    @property
    def load_errors(self) -> Journal:
        """A human-readable log of quarantined records, with file names and sheet row text."""
        return Journal(self.folder / "load_errors", LOAD_ERROR_SCHEMA)

    @property
    def unreadable_workbooks(self) -> Journal:
        """Error details for workbooks that could not be decoded."""
        return Journal(self.folder / "unreadable_workbooks", UNREADABLE_WORKBOOK_SCHEMA)

    @property
    def archive(self) -> Journal:
        """Copies of the processed input files, partitioned by arrival date."""
        return Journal(self.folder / "archive", ARCHIVED_FILE_SCHEMA, day="day")

    @property
    def processed_files(self) -> Journal:
        """The files that each run loaded, with their offer counts. Later runs skip them."""
        return Journal(self.folder / "processed_files", PROCESSED_FILE_SCHEMA)

    @property
    def finished_runs(self) -> CommitLog:
        """The runs whose offers have been published to all target tables."""
        return CommitLog(self.folder / "finished_runs")
