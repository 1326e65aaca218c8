"""Lightweight models of price lists' pricing behavior, fitted on the full price store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.corridor import (
    INSIDE,
    classify_price,
    markup,
    compute_price_bounds,
)
from pricetide.operators.catalog import get_goods_with_costs, join_catalog
from pricetide.operators.joins import lookup
from pricetide.operators.statistics import k_means
from pricetide.sizes import cpu_bound_task_count
from pricetide.sources.tables import Source, Tables
from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder

PRICE_LEVEL_ITERATIONS = 10
NUM_PRICING_CLUSTERS = 4
CHEAP_PRODUCT_THRESHOLD = 250

COST_FOLDS = 5

# Ridge penalty that shrinks the slope toward zero for lists with few or low-variance prices.
_SLOPE_PENALTY = 2.0

# Decimal sums are exact, so they do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(18,9)"


def estimate_list_price_levels(
    spark: SparkSession, source: Source, num_iterations: int = PRICE_LEVEL_ITERATIONS
) -> DataFrame:
    """Estimate each list's price level as a factor around 1, controlling for product mix.

    Log prices are decomposed into product and list effects by alternating least squares. The price
    store is scanned once; the iterations use one aggregated row per list and product.
    """
    positive_prices = Tables.open(spark, source).stored_prices.where(F.col("price") > 0)
    price_stats = positive_prices.groupBy("kodpost", "product_id").agg(
        F.count("*").alias("prices"), F.sum(F.ln("price")).alias("logs")
    )
    with scratch_folder(spark) as scratch:
        effects = checkpoint_result(
            _fit_list_effects(
                scratch.save(price_stats, "cells"), num_iterations, scratch
            )
        )
    mean_effect = effects.selectExpr("sum(effect * prices) / sum(prices)").scalar()
    return effects.select(
        "kodpost", "prices", F.exp(F.col("effect") - mean_effect).alias("price_level")
    )


def fit_markup_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Regress ln(price) on ln(cost) by OLS for each list with at least two distinct costs."""
    y, x = F.ln("price"), F.ln("svss")
    residual_variance = F.var_pop(y) - F.regr_slope(y, x) * F.covar_pop(y, x)
    return (
        _prices_with_cost(Tables.open(spark, source))
        .groupBy("kodpost")
        .agg(
            F.count("*").alias("prices"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("slope"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            (F.min("svss") < F.max("svss")).alias("has_slope"),
        )
        .where("has_slope")
        .drop("has_slope")
    )


def estimate_missing_costs(
    spark: SparkSession, source: Source, num_folds: int = COST_FOLDS
) -> DataFrame:
    """Estimate costs from market prices, so goods with no known cost can get a price corridor.

    Each list's log markup is regressed on log price, using goods with a known cost and a price
    within the corridor. Subtracting the predicted markup gives one log cost prediction per list,
    and their median gives the estimate. Predictions are out-of-fold, so `known_cost` can be used
    for validation without leakage.
    """
    tables = Tables.open(spark, source)
    cost = F.col("svss")
    goods_with_costs = get_goods_with_costs(
        tables.products, tables.product_costs.where(cost > 0)
    ).drop("code")
    mean_log_prices = (
        tables.stored_prices.where(F.col("price") > 0)
        .groupBy(F.col("product_id").alias("id"), "kodpost")
        .agg(F.avg(F.ln("price").cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("x"))
    )
    is_in_corridor = classify_price(F.exp("x")) == INSIDE
    samples = lookup(
        mean_log_prices, goods_with_costs, ["id"], spread_by=["kodpost"]
    ).select(
        "id",
        "kodpost",
        "x",
        cost.alias("known_cost"),
        F.when(is_in_corridor, F.col("x") - F.ln(cost)).alias("y"),
        F.pmod(F.hash("id"), F.lit(num_folds)).alias("fold"),
    )
    model = F.coalesce("line", "overall")
    predicted_log_cost = F.col("x") - F.zeroifnull(
        model["intercept"] + model["slope"] * F.col("x")
    )
    with scratch_folder(spark) as scratch:
        samples = scratch.save(samples, "cells")
        models = scratch.save(
            _fit_markup_regressions(samples.where(F.isnotnull("y")), num_folds), "lines"
        )
        pooled_models = models.where(F.isnull("kodpost")).selectExpr(
            "fold", "line as overall"
        )
        samples_with_models = join_catalog(samples, models, ["fold", "kodpost"], "left")
        return checkpoint_result(
            join_catalog(samples_with_models, pooled_models, ["fold"], "left")
            .groupBy("id", "known_cost")
            .agg(F.exp(F.median(predicted_log_cost)).alias("estimated_cost"))
        )


def cluster_price_lists(
    spark: SparkSession, source: Source, num_clusters: int = NUM_PRICING_CLUSTERS
) -> DataFrame:
    """Cluster price lists with k-means on their mean markups for low- and high-cost products."""
    price, cost = F.col("price"), F.col("svss")
    exact_markup = markup(price, cost).cast(_EXACT_DECIMAL_TYPE)
    bands = {
        "cheap_markup": cost <= CHEAP_PRODUCT_THRESHOLD,
        "dear_markup": cost > CHEAP_PRODUCT_THRESHOLD,
    }
    mean_markups = (
        F.avg(F.when(band, exact_markup)).cast("double").alias(name)
        for name, band in bands.items()
    )
    valid_prices = _prices_with_cost(Tables.open(spark, source)).where(
        classify_price(price) == INSIDE
    )
    features = valid_prices.groupBy("kodpost").agg(*mean_markups).dropna()
    return k_means(checkpoint_result(features), list(bands), num_clusters, "style")


def _prices_with_cost(tables: Tables) -> DataFrame:
    cost = F.col("svss")
    costs = tables.product_costs.where(cost > 0).withColumns(compute_price_bounds(cost))
    positive_prices = tables.stored_prices.where(F.col("price") > 0).drop("dateprice")
    costs_by_product = costs.withColumnRenamed("id", "product_id")
    return lookup(
        positive_prices,
        costs_by_product,
        ["product_id"],
        spread_by=["kodpost", "price"],
    )


def _fit_list_effects(
    price_stats: DataFrame, num_iterations: int, scratch: Folder
) -> DataFrame:
    """Return each list's fitted `effect` and total price count.

    `price_stats` holds the price count (`prices`) and log price sum (`logs`) per list and product.
    """
    price_stats = price_stats.repartition(
        cpu_bound_task_count(price_stats), "product_id"
    ).persist()
    # Each window partition has at most one row per list, regardless of the product's price count.
    window = Window.partitionBy("product_id")
    residual_sum = F.sum(F.expr("logs - prices * effect")).over(window)
    current = price_stats.withColumn("effect", F.lit(0.0))
    try:
        for _ in range(num_iterations):
            effects = (
                current.withColumn(
                    "product_effect", residual_sum / F.sum("prices").over(window)
                )
                .groupBy("kodpost")
                .agg(
                    F.expr(
                        "sum(logs - prices * product_effect) / sum(prices) as effect"
                    ),
                    F.sum("prices").alias("prices"),
                )
            )
            effects = scratch.save(effects, "effects")
            current = join_catalog(price_stats, effects.drop("prices"), ["kodpost"])
    finally:
        price_stats.unpersist()
    return effects


def _fit_markup_regressions(samples: DataFrame, num_folds: int) -> DataFrame:
    """Fit a ridge regression of y on x for each fold and list, training on the other folds.

    `line` holds the coefficients. A null `kodpost` marks the model pooled across all lists.
    """
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    sums = (
        F.expr(f"sum(cast({term} as {_EXACT_DECIMAL_TYPE})) as {name}")
        for name, term in terms.items()
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    )
    return (
        samples.groupBy("fold", "kodpost")
        .agg(*sums)
        .withColumn("fold", other_folds)
        .rollup("fold", "kodpost")
        .agg(*(F.sum(name).cast("double").alias(name) for name in terms))
        .withColumn(
            "slope", F.expr(f"(xy - x * y / n) / (xx - x * x / n + {_SLOPE_PENALTY})")
        )
        .selectExpr(
            "fold", "kodpost", "struct((y - slope * x) / n as intercept, slope) as line"
        )
    )
