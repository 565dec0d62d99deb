"""Tests that compare approximate aggregates with exact values and evaluate models on holdout products."""

import math
import random
from collections import Counter
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from feedloom.catalog.categories import product_paths
from feedloom.catalog.products import read_catalog
from feedloom.jobs.metafields import approx_metafield_profile
from feedloom.jobs.profiles import PERCENTILES, approx_price_quantiles
from feedloom.learning.categories import category_prediction
from feedloom.learning.features import IS_HOLDOUT
from feedloom.learning.product_types import map_product_types, product_type_mapping
from feedloom.learning.weights import weight_imputation
from feedloom.sinks.store import Store
from feedloom.sources.tables import read_table
from tests.support import (
    category_node,
    run_expected_sql,
    make_export_rows,
    make_df,
    product,
    record,
    variant,
)


def test_price_quantiles_are_within_rank_tolerance(spark, make_data):
    rng = random.Random(1)
    prices_by_shop = {
        1: [f"{rng.lognormvariate(3, 1):.4f}" for _ in range(30_000)] + ["0"] * 10_000,
        2: ["999999999999.9999", "999999999999.9997", "", None],
        3: ["", None],
    }
    lines = []
    for shop_id, raw_prices in prices_by_shop.items():
        variants = [
            variant(variant_id, price=price)
            for variant_id, price in enumerate(raw_prices, 1)
        ]
        lines += make_export_rows(
            product(1), *variants, shop_id=shop_id, file_id=shop_id
        )
    result = approx_price_quantiles(spark, make_data(product_lines=lines)).collect()
    assert sorted(row.shop_id for row in result) == [1, 2]
    for row in result:
        prices = sorted(
            Decimal(price) for price in prices_by_shop[row.shop_id] if price
        )
        assert row[1:4] == (len(prices), prices[0], prices[-1])
        for percent in PERCENTILES:
            count_below = prices.index(row[f"p{percent}"])
            assert count_below <= (percent + 1) / 100 * len(prices) + 1
            assert (
                count_below + prices.count(row[f"p{percent}"])
                >= (percent - 1) / 100 * len(prices) - 1
            )


def test_metafield_estimates_are_within_tolerance(spark, make_data, messy_dir):
    metafields = {
        n: record("Metafield", n, key="k", value=str(n % 7000))
        for n in range(1, 20_000)
    }
    lines = [
        line for n, metafield in metafields.items() for line in (product(n), metafield)
    ]
    for data_dir in (messy_dir, make_data(metafield_lines=make_export_rows(*lines))):
        exact_counts = {
            row[:7]: row[7:]
            for row in run_expected_sql("exact_metafield_profile", data_dir)[1]
        }
        estimates = {
            row[:7]: row[7:]
            for row in approx_metafield_profile(spark, data_dir).collect()
        }
        assert estimates.keys() == exact_counts.keys()
        for key, counts in exact_counts.items():
            assert estimates[key] == pytest.approx(counts, rel=0.05)


def test_category_prediction_beats_majority_class_baseline(spark, samples, out_dir):
    rows = category_prediction(spark, str(samples / "sf0.01"), out_dir).collect()
    train_label_counts = Counter(
        row.label for row in rows if row.label and not row.held_out
    )
    holdout_rows = [row for row in rows if row.label and row.held_out]
    accuracy = mean(row.predicted == row.label for row in holdout_rows)
    baseline = mean(
        train_label_counts.most_common(1)[0][0] == row.label for row in holdout_rows
    )
    assert accuracy > baseline + 0.4
    assert all(
        row.predicted in train_label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    store = Store(spark, out_dir)
    assert tuple(store.latest("evaluation").first()) == pytest.approx(
        (len(holdout_rows), accuracy, baseline)
    )
    assert PipelineModel.load(store.paths("model")[-1]).stages


def test_holdout_labels_are_excluded_from_training(spark, make_data):
    lines = make_export_rows(
        product(1, title="Boot"),
        variant(1),
        product(2),
        product(5, title="Pen"),
        variant(5),
    )
    train_node = category_node(1, variant(1)["id"], "Wear")
    holdout_node = category_node(5, variant(5)["id"], "Desk")
    predictions_df = category_prediction(
        spark, make_data(product_lines=lines, category_nodes=[train_node, holdout_node])
    )
    assert {row.predicted for row in predictions_df.collect()} == {"Wear"}
    untrained_df = category_prediction(
        spark, make_data(product_lines=lines, category_nodes=[holdout_node])
    )
    assert untrained_df.schema.simpleString() == predictions_df.schema.simpleString()
    assert sorted(untrained_df.collect())[-1] == (1, 5, "Desk", True, None, None)


def test_weight_imputation_beats_median_baseline(spark, samples, out_dir):
    rows = weight_imputation(spark, str(samples / "sf0.1"), out_dir).collect()
    train_median = median(
        row.known_grams for row in rows if row.known_grams and not row.held_out
    )
    holdout_rows = [row for row in rows if row.known_grams and row.held_out]
    error = median(
        abs(math.log(row.predicted_grams / row.known_grams)) for row in holdout_rows
    )
    baseline = median(
        abs(math.log(train_median / row.known_grams)) for row in holdout_rows
    )
    assert error <= 0.8 * baseline
    assert all(0 < row.predicted_grams < math.inf for row in rows)
    evaluation = Store(spark, out_dir).latest("evaluation").first()
    assert tuple(evaluation) == pytest.approx(
        (len(holdout_rows), error, baseline), rel=0.01
    )
    assert Store(spark, out_dir).latest("fit").first().converged


def test_holdout_weights_are_excluded_from_training(spark, make_data):
    def make_variant(variant_id: int, weight: float, unit: str) -> dict:
        return variant(
            variant_id,
            inventoryItem={"measurement": {"weight": {"value": weight, "unit": unit}}},
        )

    holdout = [product(5), make_variant(5, 2, "POUNDS")]
    training = [
        product(1),
        make_variant(1, 0.5, "KILOGRAMS"),
        make_variant(2, 0, "GRAMS"),
        make_variant(3, 1, "STONE"),
        variant(4),
    ]
    predictions = sorted(
        weight_imputation(
            spark, make_data(product_lines=make_export_rows(*training, *holdout))
        ).collect()
    )
    assert [row.known_grams for row in predictions] == [
        500,
        None,
        None,
        None,
        907.18474,
    ]
    assert [row.predicted_grams for row in predictions] == pytest.approx([500] * 5)
    untrained_df = weight_imputation(
        spark, make_data(product_lines=make_export_rows(*holdout))
    )
    assert untrained_df.collect() == [(1, 5, 907.18474, True, None)]


@pytest.mark.parametrize(
    ("job", "records"),
    [(category_prediction, "stage_products"), (weight_imputation, "stage_variants")],
)
def test_every_messy_record_gets_a_prediction(spark, messy_dir, job, records):
    rows = job(spark, messy_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in run_expected_sql(records, messy_dir)[1]
    )
    assert all(0 < row[-1] < math.inf for row in rows)


def test_maps_product_types_to_categories(spark):
    boot = "Wear > Feet > Boot"
    trunk = "Car > Trunk"
    pen = "Desk > Pen"
    products = [
        *[(1, "Boot", boot)] * 40,
        *[(1, "Boot", "Wear")] * 20,
        (1, "Boot", pen),
        (2, " BOOTS!", None),
        *[(3, "boot", trunk)] * 10,
        *[(1, "General", path) for path in (boot, boot, trunk, pen)],
        (1, "Gadget", None),
        (1, " ", boot),
        (1, None, boot),
    ]
    rules_df = map_product_types(
        make_df(spark, products, "shop_id BIGINT, product_type STRING, path STRING")
    )
    assert sorted(
        rules_df.select(
            "shop_id", "product_type", "category_path", "review_reason"
        ).collect()
    ) == [
        (1, "Boot", boot, None),
        (1, "Gadget", None, "no_evidence"),
        (1, "General", "Wear", "low_confidence"),
        (2, " BOOTS!", boot, None),
        (3, "boot", trunk, None),
    ]


def test_confidence_accounts_for_all_low_frequency_categories(spark):
    products = [
        *((1, "Gift", f"Aisle {n:02}") for n in range(19)),
        (2, "Gift", "Aisle 00"),
        (3, "Gift", None),
    ]
    rules = map_product_types(
        make_df(spark, products, "shop_id BIGINT, product_type STRING, path STRING")
    ).collect()
    assert {(row.category_path, row.review_reason) for row in rules} == {
        ("Aisle 00", "low_confidence")
    }
    prior = 4 * 2 / 21
    assert [row.confidence for row in sorted(rules)] == pytest.approx(
        [(1 + prior) / 23, (1 + prior) / 5, prior / 4]
    )


def test_type_rules_generalize_to_holdout_products(spark, samples):
    data_dir = str(samples / "sf0.1")
    catalog = read_catalog(spark, data_dir, product=["productType"])
    paths_df = product_paths(
        catalog.variants(), read_table(spark, data_dir, "category_nodes")
    )
    products_df = catalog.products().selectExpr(
        "*", "product.productType AS product_type"
    )
    labeled_df = products_df.join(paths_df, ["shop_id", "product_id"])
    rules_df = map_product_types(
        labeled_df.selectExpr(
            "shop_id", "product_type", f"IF({IS_HOLDOUT}, NULL, path) AS path"
        )
    )
    holdout_rows = (
        labeled_df.where(IS_HOLDOUT)
        .join(rules_df, ["shop_id", "product_type"])
        .collect()
    )
    mapped_rows = [row for row in holdout_rows if not row.needs_review]
    assert len(mapped_rows) > 0.7 * len(holdout_rows)
    path_matches = [
        row.path.startswith(row.category_path) or row.category_path.startswith(row.path)
        for row in mapped_rows
    ]
    assert mean(path_matches) > 0.85
    assert mean(row.depth for row in mapped_rows) > 2.3


def test_rules_and_review_list_are_published(spark, messy_dir, out_dir):
    review_counts = Counter(
        row.needs_review
        for row in product_type_mapping(spark, messy_dir, out_dir).collect()
    )
    store = Store(spark, out_dir)
    assert (store.latest("rules").count(), store.latest("review_list").count()) == (
        review_counts[False],
        review_counts[True],
    )
