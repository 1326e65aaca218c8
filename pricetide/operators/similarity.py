"""Exact similarity join for finding near-duplicate names without comparing all pairs.

Two sets can only be similar if they have about the same size and share one of their few rarest
elements (length and prefix filtering), so names are joined on those elements and a size band
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

Drug names are built from few syllables, so these filters leave many false positives. A small bitmap
per name prunes nearly all of them inside the join, before any pair is emitted (Sandes et al.,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.expressions import evaluate_once, let
from pricetide.operators.joins import lookup, materialize_for_size_estimate
from pricetide.sizes import cpu_bound_task_count
from pricetide.stores.folder import Folder

_NGRAM_SIZE = 3
_BAND_RATIO = 1.25
_ROUNDING_TOLERANCE = 1e-9
_BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]


def trigrams(name: Column | str) -> Column:
    """Return the distinct character trigrams of a name, ignoring case and whitespace."""

    def extract_ngrams(normalized: Column) -> Column:
        pattern = F.lit(f"(?s).{{{_NGRAM_SIZE}}}")
        shifted = (
            F.substr(normalized, F.lit(start + 1)) for start in range(_NGRAM_SIZE)
        )
        return F.array_distinct(
            F.concat(*(F.regexp_extract_all(text, pattern, 0) for text in shifted))
        )

    return let(F.regexp_replace(F.lower(name), r"(?U)\s+", ""), extract_ngrams)


def find_similar_names(
    left: DataFrame, right: DataFrame, threshold: float, folder: Folder
) -> DataFrame:
    """Find name pairs in the same block with a trigram Jaccard similarity of at least `threshold`.

    Both inputs have the columns `block` and `name`. The result has `block`, `left_name`,
    `right_name` and `similarity`, one row per pair. Intermediate tables are written to `folder`.
    """
    left = folder.save(left.distinct().withColumn("side", F.lit("left")), "names")
    blocks = left.select("block").distinct()
    right = lookup(right.distinct(), blocks, ["block"], "left_semi", spread_by=["name"])
    names = left.unionByName(right.withColumn("side", F.lit("right")))
    names = names.repartition(cpu_bound_task_count(names), "block", "name")
    min_similarity = threshold - _ROUNDING_TOLERANCE
    prefixes = folder.save(_rarest_trigrams(names, min_similarity, folder), "prefixes")

    def select_side(side: str) -> DataFrame:
        aliases = (
            f"{name} as {side}_{name}"
            for name in ("name", "size", "rest", *_BITMAP_COLUMNS)
        )
        return prefixes.where(F.col("side") == side).selectExpr(
            "block", "trigram", *aliases
        )

    bands = F.sequence(
        *(
            _size_band(F.col("left_size") * ratio)
            for ratio in (min_similarity, 1 / min_similarity)
        )
    )
    left_prefixes = select_side("left").withColumn("band", F.explode(bands))
    right_prefixes = select_side("right").withColumn(
        "band", _size_band(F.col("right_size"))
    )
    total_size = F.col("left_size") + F.col("right_size")
    hamming_distance = F.expr(
        " + ".join(f"bit_count(left_{bits} ^ right_{bits})" for bits in _BITMAP_COLUMNS)
    )
    max_overlap = F.least(
        "left_rest", "right_rest", (total_size - hamming_distance) / 2
    )
    overlap = F.size(F.array_intersect(trigrams("left_name"), trigrams("right_name")))
    return (
        lookup(
            right_prefixes,
            left_prefixes,
            ["block", "trigram", "band"],
            spread_by=["right_name"],
        )
        .where(max_overlap / (total_size - max_overlap) >= threshold)
        .select("block", "left_name", "right_name", total_size.alias("sizes"))
        .distinct()
        .withColumn("shared", evaluate_once(overlap))
        .selectExpr(
            "block",
            "left_name",
            "right_name",
            "shared / (sizes - shared) as similarity",
        )
        .where(F.col("similarity") >= threshold)
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size))


def _rarest_trigrams(names: DataFrame, threshold: float, folder: Folder) -> DataFrame:
    """Return each name's rarest trigrams, along with its set `size` and bitmap.

    `rest` counts the trigrams from the current one onward. Each trigram flips one bit, so the
    Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    tokens = names.withColumn("trigram", F.explode(trigrams("name")))
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("count", "trigram")))[
        "trigram"
    ]
    bitmap = (
        F.expr(
            f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0)) as {name}"
        )
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    size = F.col("size")
    prefix = F.slice("ordered", 1, (size - F.ceil(size * threshold) + 1).cast("int"))
    counts = materialize_for_size_estimate(tokens.groupBy("trigram").count(), folder)
    return (
        lookup(tokens, counts, ["trigram"], spread_by=["name"])
        .withColumn("bit", F.pmod(F.hash("trigram"), F.lit(64 * len(_BITMAP_COLUMNS))))
        .groupBy(*names.columns)
        .agg(sorted_by_frequency.alias("ordered"), F.count("*").alias("size"), *bitmap)
        .select("*", F.posexplode(prefix).alias("position", "trigram"))
        .withColumn("rest", size - F.col("position"))
        .drop("ordered", "position")
    )
