"""Reports comparing each shop's product coverage across exports."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.collections import read_collections
from feedloom.catalog.inventory import get_inventory_product_ids
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY
from feedloom.catalog.products import decode_products_without_children, read_products
from feedloom.catalog.translations import get_latest_values, read_translations
from feedloom.functions.sql import exprs, literal, struct
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import union_all
from feedloom.sources.formats import INVENTORY, METAFIELDS
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, stage


def module_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per shop and module, including those missing or extra relative to the product export."""
    readers = {
        "products": lambda: read_products(spark, data_dir),
        "meta": lambda: decode_products_without_children(
            read_table(spark, data_dir, METAFIELDS.table), export=METAFIELDS
        ),
        "inventory_item": lambda: get_inventory_product_ids(
            read_table(spark, data_dir, INVENTORY.table)
        ),
        "translations": lambda: read_translations(spark, data_dir).entries(),
        "collections": lambda: read_collections(spark, data_dir).members(),
    }
    module_products = union_all(
        df.selectExpr(*PRODUCT_KEY, f"'{module}' AS module")
        for module, df in zip(
            readers, run_concurrently(spark, readers.values()), strict=True
        )
    )
    products = module_products.groupBy(*PRODUCT_KEY).agg(
        *exprs(*(f"bool_or(module = '{module}') AS in_{module}" for module in readers))
    )
    count_exprs = [
        struct(
            module=literal(module),
            listed_count=f"count_if(in_{module})",
            lost_count=f"count_if(in_products AND NOT in_{module})",
            unknown_count=f"count_if(in_{module} AND NOT in_products)",
        )
        for module in readers
    ]
    shop_counts = products.groupBy(*SHOP_KEY).agg(
        *exprs(f"array({', '.join(count_exprs)}) AS modules")
    )
    return shop_counts.selectExpr("shop_id", "inline(modules)")


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of translated products per shop, locale and field."""
    products, translations = run_concurrently(
        spark,
        [
            lambda: stage(read_products(spark, data_dir), "product_ids"),
            lambda: read_translations(spark, data_dir),
        ],
    )
    latest_values = get_latest_values(translations.entries(), per=["locale", "key"])
    field_counts = (
        join_lookup(
            latest_values, products.selectExpr("*", "true AS is_known"), PRODUCT_KEY
        )
        .groupBy("shop_id", "locale", "key")
        .agg(
            *exprs(
                "count_if(value != '' AND is_known) AS translated_count",
                "count_if(value != '' AND is_known IS NULL) AS unknown_count",
            )
        )
    )
    return join_lookup(
        field_counts, products.groupBy(*SHOP_KEY).count(), SHOP_KEY
    ).selectExpr(
        "shop_id",
        "locale",
        "key AS field_key",
        "coalesce(count, 0) AS product_count",
        "translated_count",
        "unknown_count",
        "translated_count / count AS share",
    )
