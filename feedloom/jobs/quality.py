"""Data quality checks that detect feed errors and causes of rejection before delivery."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.fields import get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.commerce import is_valid_gtin
from feedloom.functions.numbers import money, to_output_money
from feedloom.functions.sql import exprs
from feedloom.functions.text import ascii_lower, or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordered import ordered_groups
from feedloom.sources.formats import PRODUCT

_PRICE = money("variant.price")

# Conditions that cause a sales channel to reject a variant, keyed by issue code.
QUALITY_CHECKS = {
    "no_gtin": f"{or_empty('variant.barcode')} = ''",
    "bad_gtin": f"variant.barcode != '' AND NOT {is_valid_gtin('variant.barcode')}",
    "no_price": f"coalesce({_PRICE}, 0) = 0",
    "sale_not_lower": f"{_PRICE} >= {money('variant.compareAtPrice')}",
    "no_image": f"{or_empty('variant.image.url')} = '' AND has_media IS NULL",
    "no_description": "NOT has_description",
    "no_weight": """variant.inventoryItem.requiresShipping
        AND coalesce(variant.inventoryItem.measurement.weight.value, 0) = 0""",
}


def feed_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variant and issue that would cause a sales channel to reject it."""
    catalog = read_catalog(
        spark,
        data_dir,
        ["descriptionHtml", "media"],
        get_referenced_fields(QUALITY_CHECKS.values(), "variant"),
    )
    description_flags = catalog.export.first_records(PRODUCT).selectExpr(
        *PRODUCT_KEY, f"{or_empty('product.descriptionHtml')} != '' AS has_description"
    )
    products = description_flags.join(
        catalog.pictured_products().selectExpr("*", "true AS has_media"),
        PRODUCT_KEY,
        "left",
    )
    issues_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in QUALITY_CHECKS.items()
    )
    return join_lookup(catalog.variants(), products, PRODUCT_KEY).selectExpr(
        *VARIANT_KEY,
        f"explode(array_compact(array({issues_sql}))) AS issue",
        "product_id",
    )


def duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs shared by multiple variants within a shop, ignoring ASCII case and surrounding spaces."""
    variants = read_catalog(spark, data_dir, variant=["sku", "price"]).variants()
    return (
        variants.selectExpr(
            "*", f"{ascii_lower('trim(variant.sku)')} AS sku_key", f"{_PRICE} AS price"
        )
        .where("sku_key != ''")
        .groupBy("shop_id", "sku_key")
        .agg(
            *exprs(
                "count(*) AS variant_count",
                "count(DISTINCT product_id) AS product_count",
                "count(DISTINCT price) AS price_count",
                "min(variant_id) AS first_variant_id",
            )
        )
        .where("variant_count > 1")
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10, min_group: int = 5
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the exact median for their shop and product type."""
    group_key = ["shop_id", "product_type"]
    variants = read_catalog(
        spark, data_dir, ["productType"], ["price"]
    ).variants_with_products()
    prices = variants.selectExpr(
        *VARIANT_KEY,
        f"{or_empty('product.productType')} AS product_type",
        f"{_PRICE} AS price",
    )
    sorted_prices = ordered_groups(
        prices.where("price > 0"), group_key, ["price", "variant_id"]
    )
    median_records = (
        sorted_prices.numbered("place")
        .counted("group_size")
        .where("place = (group_size + 1) DIV 2")
    )
    medians = median_records.rows.where(f"group_size >= {min_group}").selectExpr(
        *group_key, "price AS median", "group_size"
    )
    return (
        join_lookup(sorted_prices.rows, medians, group_key, "inner")
        .where(f"price > median * {factor} OR price * {factor} < median")
        .selectExpr(
            *VARIANT_KEY,
            "product_type",
            f"{to_output_money('price')} AS price",
            f"{to_output_money('median')} AS median_price",
            "group_size",
        )
    )
