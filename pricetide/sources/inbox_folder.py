"""Read inbox files from the landing folders that senders deliver to.

Deliveries are `<root>/<site>/<file>` and `<root>/<site>/<folder>/<file>`. Deeper files are ignored,
and Spark skips empty files and names that start with "_" or ".". Batch runs warn of skipped files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import TABLE_SCHEMAS, empty_dataframe
from pricetide.sources.tables import Tables
from pricetide.stores.folder import Folder

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_inbox_folder(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read the files under `root` as `inbox_files` rows.

    `file_id` hashes the path, modification time and size, so batch runs treat an overwritten file
    as new. Streams track files by path only, so each delivery needs a unique name.
    """
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    files = (
        reader.schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(str(root))
    )
    prefix = f"{Folder(spark, str(root)).qualified_path().rstrip('/')}/"
    path_parts = F.split(F.substr("path", F.lit(len(prefix) + 1)), "/")
    return files.where(F.size(path_parts).between(2, 3)).select(
        F.xxhash64(path_parts, "modificationTime", "length").alias("file_id"),
        F.get(path_parts, 0).alias("site"),
        F.when(F.size(path_parts) == 3, F.get(path_parts, 1)).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        "content",
    )


def with_inbox_folder(
    spark: SparkSession, tables: Tables, root: str, streaming: bool = False
) -> Tables:
    """Return `tables` with `inbox_files` read from `root` and no pre-decoded `sheet_cells`."""
    files = read_inbox_folder(spark, root, streaming)
    if not streaming and (
        num_skipped := Folder(spark, str(root)).file_count() - files.count()
    ):
        logger.warning(
            "%d files in %s are empty, hidden or at a wrong depth", num_skipped, root
        )
    return tables.replace(
        inbox_files=files,
        sheet_cells=empty_dataframe(spark, TABLE_SCHEMAS["sheet_cells"]),
    )
