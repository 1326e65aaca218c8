"""DataFrame transformations shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.joins import lookup
from pricetide.sizes import estimate_input_bytes

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 1_000_000

_MAX_REPARTITION_BYTES = 256 << 20


def words(text: Column | str) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: str
) -> DataFrame:
    """Select `doc_id`, `text` and the aliased `extra_cols`. Null text becomes an empty string."""
    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    aliased_cols = (F.col(column).alias(name) for name, column in extra_cols.items())
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), *aliased_cols
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, by struct ordering.

    Duplicates are detected from the id column alone, so only duplicated rows are shuffled in full.
    """
    df = df.where(F.isnotnull(key))
    duplicate_ids = df.select(key).groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    max_row = F.max(F.struct(*df.columns)).alias("row")
    deduplicated = (
        df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return (
        df.join(duplicate_ids, key, "left_anti").select(*df.columns).union(deduplicated)
    )


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small input with few files across all cores. Large inputs have enough splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= parallelism
        or estimate_input_bytes(df) > _MAX_REPARTITION_BYTES
    ):
        return df
    return df.repartition(parallelism, key)


def join_with_auto_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join wide rows to a narrow, materialized table, broadcasting it if small to avoid a shuffle."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return lookup(df, lookup_df, on, how, spread_by=spread_by, broadcast_up_to=-1)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add `before`, the sum of `value` over the preceding rows in a group of any size.

    `bucket` subdivides each group and must be non-decreasing in `order_cols`. A task sorts either
    one bucket's rows or one group's bucket totals, never an entire group.
    """
    df = df.withColumn("bucket", bucket)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "bucket")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    offsets = (
        df.groupBy(*group_cols, "bucket")
        .agg(F.sum(value).alias("before"))
        .withColumn("before", F.zeroifnull(F.sum("before").over(preceding_buckets)))
    )
    return (
        df.join(offsets.hint("shuffle_hash"), [*group_cols, "bucket"])
        .withColumn(
            "before", F.col("before") + F.zeroifnull(F.sum(value).over(preceding_rows))
        )
        .drop("bucket")
    )
