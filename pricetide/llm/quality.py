"""Quality rules with adaptive thresholds per language and source, implemented in Spark SQL.

Signal distributions vary: German has longer words than English, and forums have more symbols than
newspapers. Each signal's quartiles are therefore estimated per language and source, from sketches
that each task builds and Spark merges. A document fails a rule if its signal is an outlier.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.frames import (
    WORD_PATTERN,
    join_with_auto_broadcast,
    repartition_if_small,
    select_texts,
    words,
)
from pricetide.stores.folder import checkpoint_result

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualityRule(NamedTuple):
    """A signal, as a SQL expression over the counts, and its allowed margin beyond the quartiles.

    `least_margin` is the minimum margin, so a low-variance source tolerates harmless variation.
    """

    signal: str
    least_margin: float
    is_two_sided: bool = False


RULES: Mapping[str, QualityRule] = {
    "word_length": QualityRule("word_chars / n_words", 2.0, is_two_sided=True),
    "symbols": QualityRule("n_symbols / n_words", 0.1),
    "capitals": QualityRule("n_capitals / word_chars", 0.2),
    "non_letters": QualityRule("n_non_letters / word_chars", 0.2),
    "repeated_lines": QualityRule("n_dup_lines / n_lines", 0.3),
    "repeated_words": QualityRule("n_repeat_words / n_words", 0.35),
}

_PERCENTILE_ACCURACY = 10_000

# Caps the number of sketches to merge per stratum, regardless of corpus size.
_MAX_SKETCHES = 2048

# A text's word trigrams with their positions, sorted so that duplicates are adjacent.
_SORTED_TRIGRAMS_SQL = """sort_array(cast(arrays_zip(
    slice(words, 1, greatest(size(words) - 2, 0)),
    slice(words, 2, greatest(size(words) - 2, 0)),
    slice(words, 3, size(words)),
    slice(sequence(0, size(words)), 4, size(words))
) as array<struct<a: string, b: string, c: string, at: int>>))"""

# Indices of the sorted trigrams that equal their predecessor.
_REPEATED_TRIGRAMS_SQL = """filter(
    slice(sequence(0, size(windows)), 2, greatest(size(windows) - 1, 0)),
    i -> windows[i].c = windows[i - 1].c
        and windows[i].b = windows[i - 1].b
        and windows[i].a = windows[i - 1].a
)"""

_REPEATED_WORD_COUNT_SQL = f"""size(array_distinct(flatten(transform({_REPEATED_TRIGRAMS_SQL}, i ->
    sequence(windows[i].at, windows[i].at + 2) || sequence(windows[i - 1].at, windows[i - 1].at + 2)
))))"""


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = 4.0,
    min_documents: int = 40,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Evaluate each document against the thresholds for its language and source.

    Each input row produces one output row, even with a null or duplicate id. A null text has no
    words and so fails the base rules. A null language or source forms its own group. Thresholds are
    inclusive. See `fit_thresholds` for `iqr_multiplier` and `min_documents`.
    Texts of any length are read in full, other columns are ignored, and empty input returns no rows.

    Returns:
        The columns of `count_signals`, plus `kept` and the names of the `failed_rules`.
    """
    texts = select_texts(docs, id_col, text_col, lang=lang_col, source=source_col)
    counts = checkpoint_result(count_signals(repartition_if_small(texts)))
    thresholds = checkpoint_result(
        fit_thresholds(counts, rules, iqr_multiplier, min_documents)
    )
    return apply_thresholds(counts, thresholds, rules)


def count_signals(texts: DataFrame) -> DataFrame:
    """Replace `text` with the counts used by the rules, and add the `base_failed` flag.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words in trigrams that occur more than once. The base rules apply to every language and source.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEATED_WORD_COUNT_SQL),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
    }
    is_repetitive = F.expr(f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return (
        texts.withColumns({"words": words("text"), "lines": lines})
        .withColumn("windows", F.expr(_SORTED_TRIGRAMS_SQL))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .drop("text", "words", "lines", "windows")
    )


def fit_thresholds(
    counts: DataFrame,
    rules: Mapping[str, QualityRule],
    iqr_multiplier: float,
    min_documents: int,
) -> DataFrame:
    """Compute every rule's `bounds` for each `stratum`, a (language, source) pair.

    Bounds lie `iqr_multiplier` interquartile ranges outside the quartiles of the documents that
    pass the base rules. Unlike a fixed percentile, this rejects nothing from a clean source. A
    stratum with fewer than `min_documents` falls back to language-wide, then corpus-wide bounds.
    """
    quartiles = (
        F.percentile_approx(
            F.expr(rule.signal), [0.25, 0.75], _PERCENTILE_ACCURACY
        ).alias(name)
        for name, rule in rules.items()
    )
    bounds = F.struct(
        *(_compute_bounds(name, rule, iqr_multiplier) for name, rule in rules.items())
    )
    scopes = (
        counts.where("not base_failed")
        .coalesce(_MAX_SKETCHES)
        .rollup("lang", "source")
        .agg(
            F.grouping_id().cast("int").alias("breadth"),
            F.count("*").alias("n"),
            *quartiles,
        )
        .select(
            F.struct("breadth", "lang", "source").alias("scope"),
            "n",
            bounds.alias("bounds"),
        )
    )
    strata = scopes.where("scope.breadth = 0").select(
        F.struct("scope.lang", "scope.source").alias("stratum"),
        F.explode(_rollup_scopes()).alias("scope"),
    )
    return (
        strata.join(scopes.where(f"n >= {min_documents} or scope.breadth = 3"), "scope")
        .groupBy("stratum")
        .agg(F.min_by("bounds", "scope.breadth").alias("bounds"))
    )


def apply_thresholds(
    counts: DataFrame, thresholds: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Add `kept` and `failed_rules`. Only the base rules apply to a stratum without thresholds."""
    failures = (
        F.when(F.col("base_failed"), None).when(
            ~F.expr(rule.signal).between(
                F.col(f"bounds.{name}.low"), F.col(f"bounds.{name}.high")
            ),
            name,
        )
        for name, rule in rules.items()
    )
    stratified = counts.withColumn("stratum", F.struct("lang", "source"))
    return (
        join_with_auto_broadcast(
            stratified, thresholds, ["stratum"], "left", spread_by=["doc_id"]
        )
        .select(
            *counts.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", F.expr("not base_failed and size(failed_rules) = 0"))
    )


def _rollup_scopes() -> Column:
    """Return the stratum, language and corpus `scope` keys, numbered to match `grouping_id`."""
    stratum = F.col("scope")
    language = stratum.withField("breadth", F.lit(1)).withField("source", F.lit(None))
    corpus = language.withField("breadth", F.lit(3)).withField("lang", F.lit(None))
    return F.array(stratum, language, corpus)


def _compute_bounds(name: str, rule: QualityRule, iqr_multiplier: float) -> Column:
    q1, q3 = F.col(name)[0], F.col(name)[1]
    margin = F.greatest((q3 - q1) * iqr_multiplier, F.lit(rule.least_margin))
    lower_bound = q1 - margin if rule.is_two_sided else F.lit(float("-inf"))
    return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(name)
