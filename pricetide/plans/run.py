"""Run context for jobs that write tables: inputs, output folder, settings and run timestamp."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricetide.settings import SiteSettings
from pricetide.sources.tables import Source, Tables
from pricetide.stores.database import CATALOG_TABLES, Database, DatabaseTable
from pricetide.stores.folder import Folder
from pricetide.stores.site import SiteStore
from pricetide.stores.tables import Days, MergeRule, StateTable, WriteId

# Timestamp for trial runs, which modify no persistent tables. Fixed for reproducibility.
TRIAL_RUN_AT = datetime(2024, 3, 25, tzinfo=UTC)

INBOX = "inbox"


@dataclass(frozen=True)
class Run:
    """Context for a single run of one site.

    Attributes:
        at: The run timestamp. Identifies the run and is recorded on the links it learns.
        keeps_ledger: Whether the run's offers can be resubmitted as part of another run.
        may_grow: Whether a rerun with the same timestamp can add offers, rather than only retry.
        source: The name of the source table for the run's files. File IDs are unique within it.
    """

    inputs: Tables
    folder: Folder
    settings: SiteSettings = SiteSettings()
    at: datetime = TRIAL_RUN_AT
    keeps_ledger: bool = False
    may_grow: bool = False
    source: str = INBOX

    def __post_init__(self):
        if self.at.tzinfo is None:
            raise ValueError("the time of a run needs a time zone")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        *,
        output_dir: str | None = None,
        settings: SiteSettings = SiteSettings(),
        run_at: datetime | None = None,
    ) -> "Run":
        """Create a run over the tables in `source`.

        Args:
            output_dir: The directory for the site's tables. If omitted, this is a trial run that
                starts from the input tables in a new folder under `spark.checkpoint.dir`.
            settings: The site's settings.
            run_at: The run timestamp, defaulting to now. Reusing an earlier run's timestamp in
                the same folder retries that run and skips the writes it already committed.
        """
        folder = (
            Folder(spark, str(output_dir))
            if output_dir
            else Folder.fresh(spark, "output")
        )
        is_trial = not (output_dir or settings.database_url)
        run_at = run_at or (TRIAL_RUN_AT if is_trial else datetime.now(UTC))
        return cls(Tables.open(spark, source), folder, settings, run_at)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def database(self) -> Database | None:
        url = self.settings.database_url
        return Database(self.spark, url) if url else None

    @cached_property
    def tables(self) -> Tables:
        """The input tables, with the catalog read from the site's database if one is configured."""

        def open_table(name: str) -> DataFrame:
            if self.database and name in CATALOG_TABLES:
                return self.database.snapshot(name)
            return getattr(self.inputs, name)

        return Tables(open_table)

    @property
    def store(self) -> SiteStore:
        return SiteStore(self.folder, self.tables, self.database)

    @property
    def id(self) -> WriteId:
        return WriteId(self.at.astimezone(UTC).isoformat())

    def merge(
        self,
        table: StateTable | DatabaseTable,
        changes: DataFrame,
        rule: MergeRule,
        days: Days = None,
    ) -> int:
        """Merge `changes` using an idempotent rule. A retry skips an already committed merge."""
        if self.may_grow:
            return table.upsert(changes, rule, days)
        return table.merge(self.id, changes, rule, days)
