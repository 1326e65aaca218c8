"""Split files into records so that large files can be parsed in parallel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.sizes import cpu_bound_task_count

RECORDS_PER_BLOCK = 2048

NO_CONTENT = "the file has no content"


def split_records(files: DataFrame, record_pattern: Column) -> DataFrame:
    """Explode each file's `body` into rows with a `record` and a 1-based `row_no`.

    `record_pattern` is a regex that consumes one record and captures its content. The task that
    reads a file only splits it into blocks with a fixed record count; these are repartitioned and
    then split into records. A null body means an unreadable file, which produces one row with
    `row_no` 0, `unreadable` set and its `problem`. Other columns are repeated on each record.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    block_pattern = F.concat(
        F.lit(r"(?s)\G(?:"), record_pattern, F.lit(f"){{1,{RECORDS_PER_BLOCK}}}+")
    )
    null_placeholder = F.array(F.lit(None).cast("string"))
    blocks = F.coalesce(
        F.regexp_extract_all("body", block_pattern, 0), null_placeholder
    )
    records = F.regexp_extract_all(
        "block", F.concat(F.lit(r"(?s)\G"), record_pattern), 1
    )
    row_no = F.col("block_no") * RECORDS_PER_BLOCK + F.col("position") + 1
    return (
        files.select(*passthrough_cols, F.posexplode(blocks).alias("block_no", "block"))
        .repartition(cpu_bound_task_count(files), "file_id", "block_no")
        .select(
            *passthrough_cols,
            "block_no",
            F.posexplode_outer(records).alias("position", "record"),
        )
        .select(
            *passthrough_cols,
            "record",
            F.coalesce(row_no, F.lit(0)).alias("row_no"),
            F.isnull("record").alias("unreadable"),
        )
        .withColumn("problem", F.when(F.col("unreadable"), F.col("problem")))
    )
