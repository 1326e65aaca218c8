"""Rule-based URL filtering, with character language models as a fallback where no rule matches.

The URLs that the rules allow and block each train a variable-order Markov model, smoothed by
Witten-Bell interpolation. A URL's score is the difference of its two log-likelihoods per character.
The models are n-gram count tables over all URLs, and everything runs in Spark SQL.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import join_with_auto_broadcast
from pricetide.operators.joins import lookup
from pricetide.stores.folder import checkpoint_result, scratch_folder

ALLOW, BLOCK = "allow", "block"

# One in this many rule-labelled URLs is held out of training to calibrate the scores.
_CALIBRATION_FOLDS = 5

# Start and end padding tokens, and the alphabet size used to smooth unseen characters.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256

_MIN_VARIANCE = 1e-4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """The table of rules given as pairs such as ("block", "example.org/es/")."""
    rows = [
        {"host": host.lower(), "path": slash + path, "verdict": verdict}
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 4,
    block_threshold: float = 0.5,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to the language models.

    Each input row yields one output row, regardless of its id. A URL that is null or lacks "://"
    has an empty host and path, and is classified by the models. Ties between equally long rules
    resolve to block. If either model has no training data, URLs without a rule are allowed.
    URLs are never truncated, other columns are ignored, and empty input yields empty output.

    Args:
        rules: `host`, `path` and `verdict`. A rule matches its host and all subdomains, if the
            URL's path starts with the rule's.
        order: The maximum context length of the models, in characters.
        block_threshold: The `block_probability` above which a URL without a rule is blocked.

    Returns:
        `page_id`, `host`, `path`, `rule`, `verdict`, `url`, the `log_ratio` per character in favour
        of allowing, and the calibrated `block_probability`.
    """
    urls = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url")
    )
    text = F.coalesce("url", F.lit(""))
    labelled = _with_longest_rule(urls.withColumn("key", F.unhex(F.md5(text))), rules)
    labelled = labelled.withColumn("held_out", F.crc32("key") % _CALIBRATION_FOLDS == 0)
    with scratch_folder(pages.sparkSession) as scratch:
        labelled = scratch.save(labelled, "ruled")
        ngrams = labelled.select(
            "key", "ruling", "held_out", _explode_ngrams(text, order).alias("gram")
        )
        training_label = F.when(~F.col("held_out"), F.col("ruling"))
        counts = ngrams.groupBy("gram").agg(
            *(
                F.count_if(training_label == model).alias(model)
                for model in (ALLOW, BLOCK)
            )
        )
        ratios = scratch.save(
            _compute_log_likelihood_ratios(scratch.save(counts, "counts"), order),
            "ratios",
        )
        scores = (
            join_with_auto_broadcast(ngrams, ratios, ["gram"], spread_by=["key"])
            .groupBy("key")
            .agg(F.avg("log_ratio").cast("double").alias("log_ratio"))
        )
        scored = checkpoint_result(
            lookup(labelled, scores, ["key"], spread_by=["page_id"])
        )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("block_probability", _block_probability(scored)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", model_verdict).alias("verdict"),
        "url",
        "log_ratio",
        "block_probability",
    )


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule` and its `ruling`, using an equi-join on host suffixes."""
    host, path = (
        F.ifnull(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit("")) for n in (1, 2)
    )
    urls = urls.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})
    rules = rules.selectExpr(
        "host as domain", "path as prefix", "verdict as ruling"
    ).dropna()
    (max_labels,) = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()
    suffixes = (
        F.substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    )
    domains = urls.withColumn("domain", F.explode(F.array_distinct(F.array(*suffixes))))
    rule = F.concat("domain", "prefix")
    longest_matches = (
        join_with_auto_broadcast(domains, rules, ["domain"], spread_by=["key"])
        .where(F.startswith("path", "prefix"))
        .groupBy("key")
        .agg(
            F.max(F.struct(F.length(rule), "ruling", rule.alias("rule"))).alias("best")
        )
        .select("key", "best.rule", "best.ruling")
    )
    return lookup(urls, longest_matches, ["key"], "left", spread_by=["page_id"])


def _explode_ngrams(text: Column, order: int) -> Column:
    """Emit one n-gram per character and for the end token, with `order` characters of context."""
    padded = F.concat(F.lit(_START * order), text, F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )


def _compute_log_likelihood_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow-to-block log-likelihood ratio of the last character of each `gram`.

    A context's backoff weight, given to the next shorter context, grows with the number of distinct
    characters seen after it. A context that a model never saw backs off entirely.
    """
    suffixes = counts.selectExpr(
        "*", f"explode(sequence(0, {order})) as depth"
    ).withColumn("suffix", F.expr("right(gram, depth + 1)"))
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))

    def interpolation_terms(model: str) -> Column:
        distinct_chars = F.count_if(F.col(model) > 0).over(context_window)
        total = F.sum(model).over(context_window) + distinct_chars
        discounted = F.try_divide(model, total)
        backoff = F.try_divide(distinct_chars, total)
        return F.array(F.zeroifnull(discounted), F.ifnull(backoff, F.lit(1.0))).alias(
            model
        )

    def probability(model: str) -> Column:
        return F.aggregate(
            f"steps.{model}", F.lit(1 / _ALPHABET_SIZE), lambda p, s: s[0] + s[1] * p
        )

    terms = (
        suffixes.groupBy("suffix")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        .select("suffix", interpolation_terms(ALLOW), interpolation_terms(BLOCK))
    )
    # Decimal addition is exact, so scores do not depend on row order.
    log_ratio = F.ln(probability(ALLOW) / probability(BLOCK)).cast("decimal(11,8)")
    return (
        lookup(suffixes.drop(ALLOW, BLOCK), terms, ["suffix"], spread_by=["gram"])
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", ALLOW, BLOCK))).alias("steps")
        )
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _block_probability(scored: DataFrame) -> Column:
    """Return the block posterior from two equal-prior Gaussians fitted to the held-out scores.

    If the held-out scores cannot separate the classes, the raw score is used as the log-odds.
    """
    stats = scored.where(F.col("ruling").isin(ALLOW, BLOCK)).groupBy(
        "held_out", "ruling"
    )
    stats = stats.agg(
        F.avg("log_ratio").alias("mean"), F.var_pop("log_ratio").alias("variance")
    )
    stats = {(row.held_out, row.ruling): row for row in stats.collect()}
    if not {(False, ALLOW), (False, BLOCK)} <= stats.keys():
        return F.lit(None).cast("double")
    allowed = stats.get((True, ALLOW))
    blocked = stats.get((True, BLOCK))
    midpoint = 0.0
    slope = 1.0
    if allowed and blocked and allowed.mean > blocked.mean:
        variance = max((allowed.variance + blocked.variance) / 2, _MIN_VARIANCE)
        midpoint = (allowed.mean + blocked.mean) / 2
        slope = (allowed.mean - blocked.mean) / variance
    return 1 / (1 + F.exp((F.col("log_ratio") - round(midpoint, 6)) * round(slope, 6)))
