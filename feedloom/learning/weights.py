"""Estimate the shipping weight of every variant."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.products import Catalog, read_catalog
from feedloom.functions.commerce import grams
from feedloom.functions.numbers import money
from feedloom.functions.sql import or_no_items
from feedloom.functions.text import ascii_lower
from feedloom.learning.features import IS_HOLDOUT, TEXT_WEIGHTS, product_words
from feedloom.operators.joins import join_lookup
from feedloom.sinks.store import Store
from feedloom.workspace import stage

# Number of hashed term features. Keeps the model size independent of the number of variants.
TERM_FEATURES = 2**14
# L1 regularization drops the many words that do not predict weight. Like their noise, it shrinks with sample size.
REG_PARAM = 0.07
# Training stops when the relative improvement falls below this. Spark also needs maxIter; reaching it is reported.
TOLERANCE = 1e-4
MAX_ITERATIONS = 10_000
# Predictions are clamped to this range in case the terms of an unusual listing produce an extreme value.
MIN_GRAMS, MAX_GRAMS = 0.001, 1e9


def weight_examples(catalog: Catalog) -> DataFrame:
    """Build each variant's label (``known_grams``) and features: text and option ``terms``, and log price.

    ``influence`` is a sample weight that sums to 1 per product, since its variants all share the same text fields.
    """
    products = catalog.counted_products().selectExpr(
        *PRODUCT_KEY, "variant_count", f"{product_words()} AS words"
    )
    option = ascii_lower("concat_ws('=', trim(o.name), trim(o.value))")
    weight = "variant.inventoryItem.measurement.weight"
    price = money("variant.price")
    return join_lookup(catalog.variants(), products, PRODUCT_KEY, "inner").selectExpr(
        *VARIANT_KEY,
        f"{grams(f'{weight}.value', f'{weight}.unit')} AS known_grams",
        f"{IS_HOLDOUT} AS held_out",
        f"""concat(
            words,
            transform({or_no_items("variant.selectedOptions")}, o -> {option}),
            IF({price} > 0, array(), array('price=none'))) AS terms""",
        f"coalesce(ln({price}), 0) AS log_price",
        "1 / variant_count AS influence",
    )


def fit_weight_model(examples: DataFrame, total_sample_weight: float) -> PipelineModel:
    """Fit a lasso regression on log weight, so that each term has a multiplicative effect on the prediction."""
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="term_features",
                numFeatures=TERM_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["term_features", "log_price"], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_grams",
                weightCol="influence",
                regParam=REG_PARAM / math.sqrt(total_sample_weight),
                elasticNetParam=1.0,
                standardization=False,
                tol=TOLERANCE,
                maxIter=MAX_ITERATIONS,
            ),
        ]
    )
    return pipeline.fit(examples.selectExpr("*", "ln(known_grams) AS log_grams"))


def weight_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every variant's weight in grams, training on variants with a known weight.

    Publishes the ``model`` used for scoring and an ``evaluation`` that compares the median absolute log error on
    the holdout set with a baseline that always predicts the training median. ``fit`` records the number of
    iterations and whether training converged.
    """
    catalog = read_catalog(
        spark,
        data_dir,
        list(TEXT_WEIGHTS),
        ["inventoryItem", "price", "selectedOptions"],
    )
    variants = stage(weight_examples(catalog), "weight_examples")
    base_columns = [*VARIANT_KEY, "known_grams", "held_out"]
    training = variants.where("known_grams IS NOT NULL AND NOT held_out")
    median, total_sample_weight = training.selectExpr(
        "approx_percentile(known_grams, 0.5)", "sum(influence)"
    ).first()
    if median is None:
        return variants.selectExpr(
            *base_columns, "CAST(NULL AS DOUBLE) AS predicted_grams"
        )

    with Store(spark, out_dir).publish("weight_model") as release:
        model = fit_weight_model(training, total_sample_weight)
        model.save(release.add("model"))
        iterations = model.stages[-1].summary.totalIterations
        release.write(
            "fit",
            spark.range(1).selectExpr(
                f"{iterations} AS passes", f"{iterations < MAX_ITERATIONS} AS converged"
            ),
        )
        scored = PipelineModel.load(release.path("model")).transform(variants)
        estimate = f"exp(least(greatest(prediction, {math.log(MIN_GRAMS)}D), {math.log(MAX_GRAMS)}D))"
        predictions = release.write(
            "predictions",
            scored.selectExpr(*base_columns, f"{estimate} AS predicted_grams"),
        )

        evaluation = predictions.where(
            "held_out AND known_grams IS NOT NULL"
        ).selectExpr(
            "count(*) AS held_out_variants",
            "approx_percentile(abs(ln(predicted_grams / known_grams)), 0.5) AS error",
            f"approx_percentile(abs(ln({median}D / known_grams)), 0.5) AS baseline_error",
        )
        release.write("evaluation", evaluation)
    return predictions
