"""Skew-aware joins of a large fact table to a smaller dimension table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.sizes import get_broadcast_threshold, estimate_input_bytes, is_small
from pricetide.stores.folder import Folder

MAX_SALT_BUCKETS = 32

# The broadcast size of one 64-bit word of the prefilter bitmap.
_BYTES_PER_WORD = 64

# The approximate ratio of a table's broadcast size to its Parquet file size.
_DECOMPRESSION_FACTOR = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    broadcast_up_to: int | None = None,
) -> DataFrame:
    """Equi-join `facts` to `dimension`; `how` is inner, left, left_semi or left_anti.

    The dimension is broadcast if it `is_small`. Otherwise both sides are shuffled. To salt hot
    keys, set `spread_by` to narrow columns that vary within a key: those present in `facts` are
    hashed into salt buckets, and the dimension is replicated per bucket. Salting reads no other
    column and preserves predicate pushdown. Skew among rows that also share these column values
    is left to Spark's adaptive skew join handling.
    """
    if is_small(dimension, broadcast_up_to):
        return facts.join(F.broadcast(dimension), list(on), how)
    salt_cols = [name for name in facts.columns if name in spread_by]
    if not salt_cols:
        return facts.join(dimension, list(on), how)
    # The replicated dimension should be no larger than the facts. Even a single salt bucket gives
    # the join its own shuffles, which Spark requires in order to split a skewed partition.
    num_salts = min(
        max(estimate_input_bytes(facts) // max(estimate_input_bytes(dimension), 1), 1),
        MAX_SALT_BUCKETS,
    )
    salted = facts.withColumn("salt", F.pmod(F.hash(*salt_cols), F.lit(num_salts)))
    replicated = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    if num_salts > 1:
        # Spark's size estimate ignores the replication, so it would otherwise broadcast this side.
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def lookup_unbounded(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like `lookup`, for a dimension that grows with the number of deliveries or products.

    Files below the broadcast threshold can hold millions of such rows, so the dimension is
    broadcast only if its decompressed size fits the threshold. Otherwise a sort-merge hint stops
    Spark, which also estimates from file size, from broadcasting either side.
    """
    threshold = get_broadcast_threshold(facts.sparkSession) // _DECOMPRESSION_FACTOR
    if not is_small(dimension, threshold):
        dimension = dimension.hint("merge")
    return lookup(
        facts, dimension, on, how, spread_by=spread_by, broadcast_up_to=threshold
    )


def prefilter_by_key(
    facts: DataFrame, dimension: DataFrame, *key_cols: str
) -> DataFrame:
    """Filter `facts` to the keys in `dimension` without shuffling them, allowing false positives.

    This avoids shuffling rows that a later join would drop. As in a Bloom filter, keys are hashed
    into a bitmap, which fits the broadcast threshold regardless of their number. The key columns
    must have the same types on both sides.
    """
    num_words = get_broadcast_threshold(facts.sparkSession) // _BYTES_PER_WORD
    if num_words < 1:
        return facts
    word_index = F.pmod(F.shiftright(F.xxhash64(*key_cols), 6), F.lit(num_words))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({', '.join(key_cols)}) & 63))")
    bitmap = dimension.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    return (
        facts.join(F.broadcast(bitmap), word_index == F.col("sieve_word"))
        .where(F.col("sieve_bits").bitwiseAND(bit_mask) != 0)
        .drop("sieve_word", "sieve_bits")
    )


def materialize_for_size_estimate(df: DataFrame, scratch: Folder) -> DataFrame:
    """Materialize a result derived from large tables, so `lookup` uses its size and not theirs."""
    return df if is_small(df) else scratch.save(df, "digest")
