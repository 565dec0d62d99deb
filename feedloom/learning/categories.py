"""Predict a top-level category for every product from its text fields."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.catalog.categories import product_paths
from feedloom.catalog.keys import PRODUCT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.sql import literal
from feedloom.learning.features import IS_HOLDOUT, TEXT_WEIGHTS, weighted_product_words
from feedloom.sinks.store import Store
from feedloom.sources.tables import read_table
from feedloom.workspace import stage

# The number of hashed features scales with the vocabulary size and is capped to bound the model size.
FEATURES_PER_WORD = 4
MAX_FEATURES = 2**20


def fit_category_model(examples: DataFrame) -> PipelineModel:
    """Fit Naive Bayes to predict ``label`` from ``words``. It trains in one aggregation and tolerates label noise."""
    indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(examples)
    (vocab_size,) = (
        examples.selectExpr("explode(words) AS word")
        .selectExpr("approx_count_distinct(word)")
        .first()
    )
    num_features = min(FEATURES_PER_WORD * vocab_size, MAX_FEATURES)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            NaiveBayes(
                labelCol="label_no", smoothing=TEXT_WEIGHTS["title"] / FEATURES_PER_WORD
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    return pipeline.fit(indexer.transform(examples))


def category_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on merchant-assigned top-level categories and predict one for every product.

    Publishes the ``model`` used for scoring and an ``evaluation`` that compares holdout accuracy with a baseline
    that always predicts the most frequent training label.
    """
    catalog = read_catalog(spark, data_dir, product=list(TEXT_WEIGHTS))
    labels = product_paths(
        catalog.variants(), read_table(spark, data_dir, "category_nodes")
    )
    with_labels = catalog.products().join(labels, PRODUCT_KEY, "left")
    base_columns = [*PRODUCT_KEY, "label", f"{IS_HOLDOUT} AS held_out"]
    products = stage(
        with_labels.selectExpr(*base_columns, f"{weighted_product_words()} AS words"),
        "product_words",
    )
    training = products.where("label IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return products.selectExpr(
            *base_columns,
            "CAST(NULL AS STRING) AS predicted",
            "CAST(NULL AS DOUBLE) AS confidence",
        )

    with Store(spark, out_dir).publish("category_model") as release:
        fit_category_model(training).save(release.add("model"))
        model = PipelineModel.load(release.path("model"))
        confidence = F.array_max(vector_to_array(F.col("probability"))).alias(
            "confidence"
        )
        scored = model.transform(products).select(
            *PRODUCT_KEY, "label", "held_out", "predicted", confidence
        )
        predictions = release.write("predictions", scored)

        majority_label = model.stages[-1].getLabels()[0]
        evaluation = predictions.where("held_out AND label IS NOT NULL").selectExpr(
            "count(*) AS held_out_products",
            "avg(CAST(predicted = label AS DOUBLE)) AS accuracy",
            f"avg(CAST({literal(majority_label)} = label AS DOUBLE)) AS baseline_accuracy",
        )
        release.write("evaluation", evaluation)
    return predictions
