"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled per epoch, concatenated into one word stream and split into
fixed-size blocks. Schedule slots are points of the van der Corput sequence, and each is assigned to
the source whose cumulative weight interval contains it. A source's n-th slot holds its n-th block.
Any contiguous range of the schedule therefore matches the target weights to within a few blocks,
whereas the error of random sampling grows with the square root of the range length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.expressions import case_when
from pricetide.llm.frames import (
    WORD_PATTERN,
    join_with_auto_broadcast,
    deduplicate_by_id,
    with_exclusive_prefix_sum,
    select_texts,
)
from pricetide.stores.folder import checkpoint_result

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A weighted mix of sources.

    Attributes:
        documents: `doc_id`, `size`, `source`, `source_size` and the source's `target`.
        pieces: The schedule. Each row places `length` words of `doc_id`, starting at word `start`,
            at `offset` in the block for `slot`. It also includes the document's `source` and
            `size`, and the `epoch`. Slot numbers are not consecutive.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled, including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            {"taken": 0}
        )

    def draws(self) -> DataFrame:
        """Return `position`, words `taken` and `is_cut` (truncated) per document and epoch."""
        return self.pieces.groupBy("doc_id", "epoch").agg(
            F.min(F.struct("slot", "offset")).alias("position"),
            F.sum("length").alias("taken"),
            (F.sum("length") < F.max("size")).alias("is_cut"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Schedule the documents so that each source contributes its target, to the nearest word.

    The result depends only on the input rows and the seed. A null source is treated as a separate
    source. Null or empty texts have size 0 and are never sampled. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the text that sorts last.
    Texts of any length are read in full, other columns are ignored, and empty input returns no rows.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a list that is
            cycled over the sources in code point order, nulls last.
        budget: Word count of the mix, as a multiple of the corpus word count.
        most_epochs: Maximum number of times a document may be used. Any resulting shortfall of a
            source is redistributed among the others by weight.
        block_words: Words per block. Only the last block of a source may be shorter.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget) < 0
        or min(most_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and budget must not be negative, epochs and blocks not empty"
        )
    texts = deduplicate_by_id(select_texts(docs, id_col, text_col, source=source_col))
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = checkpoint_result(
        texts.select(
            "doc_id", word_count.alias("size"), F.struct("source").alias("origin")
        )
    )
    sources = checkpoint_result(
        _compute_source_targets(doc_sizes, weights, budget, most_epochs, block_words)
    )
    documents = join_with_auto_broadcast(
        doc_sizes, sources, ["origin"], spread_by=["doc_id"]
    )
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _assign_slots(sources), ["source_no", "block"]
    )
    return Mix(
        documents.select("doc_id", "size", "origin.source", "source_size", "target"),
        pieces.drop("source_no", "block"),
    )


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate the text after `max_words` words, or return it unchanged if no more words follow."""
    pattern = F.format_string(
        rf"\A(?:\s*+{WORD_PATTERN}+){{0,%d}}+(?:\s*+\z)?", max_words
    )
    return F.regexp_substr(text, pattern)


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    most_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return each source's `target`, its number of `blocks` and the `first_point` of its interval.

    Uses water-filling: the sources exhausted first contribute their full supply, and the others
    split the remaining budget. The correct cutoff is the one that maximises words per unit weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("origin.source"))
    by_supply = Window.orderBy(F.try_divide("supply", "weight"), "source_no")
    all_sources = by_supply.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.col("weight")
    supply = F.col("supply")
    blocks = F.col("blocks")
    remaining_budget = F.sum("source_size").over(all_sources) * budget - (
        F.sum(supply).over(by_supply) - supply
    )
    remaining_weight = F.sum(weight).over(all_sources) - (
        F.sum(weight).over(by_supply) - weight
    )
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", _get_source_weight(weights).cast("double"))
        .withColumn(
            "supply",
            F.when(weight > 0, F.col("source_size") * most_epochs).otherwise(0),
        )
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target", F.least(supply, weight * F.max("level").over(all_sources))
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("first_point", F.sum(blocks).over(by_name) - blocks)
        .drop("weight", "supply", "level")
    )


def _get_source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        return case_when(((source.eqNullSafe(s), w) for s, w in weights.items()), 0.0)
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("source_no") % len(weights)
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to each `block` of each source.

    Slot i maps to the point given by the bit reversal of i. The first 2^n slots cover each of the
    2^n points once, so a source gets exactly as many slots as it has blocks.
    """
    total_blocks, num_sources = sources.select(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()
    num_bits = max(total_blocks - 1, 1).bit_length()
    cell_size = total_blocks // max(num_sources, 1) + 1
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("bigint")
    points = sources.sparkSession.range(1 << num_bits).withColumn("point", point)
    cells_sql = f"sequence(first_point div {cell_size}, (first_point + blocks - 1) div {cell_size})"
    intervals = sources.where("blocks > 0").withColumn(
        "cell", F.explode(F.expr(cells_sql))
    )
    points = points.selectExpr("id as slot", "point", f"point div {cell_size} as cell")
    slots = (
        join_with_auto_broadcast(points, intervals, ["cell"])
        .where("point between first_point and first_point + blocks - 1")
        .select("source_no", "slot")
    )
    ranked = with_exclusive_prefix_sum(
        slots, ["source_no"], F.shiftright("slot", num_bits // 2), ["slot"], F.lit(1)
    )
    return ranked.withColumnRenamed("before", "block")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document pieces that make up each `block` of each source's shuffled stream."""
    doc_epochs = (
        documents.where("size > 0 and quota > 0")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
        )
        .withColumn("lot", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    )
    # Use roughly sqrt(n) buckets for n documents.
    bucket = F.expr("shiftright(lot, 63 - int(log2(documents) / 2))")
    return (
        with_exclusive_prefix_sum(
            doc_epochs, ["source_no", "epoch"], bucket, ["lot", "doc_id"], F.col("size")
        )
        .withColumn("begin", F.expr("epoch * source_size + before"))
        .where("begin < quota")
        .withColumn("stop", F.expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(begin div {block_words}, (stop - 1) div {block_words})"
                )
            ),
        )
        .withColumn("at", F.expr(f"greatest(begin, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            "origin.source",
            "doc_id",
            "size",
            "epoch",
            f"at % {block_words} as offset",
            "at - begin as start",
            f"least(stop, (block + 1) * {block_words}) - at as length",
        )
    )
