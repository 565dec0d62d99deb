"""Roll up counts over the category hierarchy and propagate merchant categories to uncategorised products."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.categories import path_prefixes, product_paths, variant_paths
from feedloom.catalog.collections import read_collections
from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.sql import exprs
from feedloom.operators.graphs import propagate_labels
from feedloom.operators.joins import join_lookup
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, stage


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact variant, product and shop counts at every category level. Depth 0 means uncategorised."""
    paths = variant_paths(read_table(spark, data_dir, "category_nodes"))
    variants = read_catalog(spark, data_dir).variants().join(paths, VARIANT_KEY, "left")
    category_key = ["depth", "category_path"]
    # Aggregate by product, then by shop, to avoid the row expansion caused by multiple distinct counts.
    return (
        variants.selectExpr(
            *PRODUCT_KEY,
            f"posexplode_outer({path_prefixes('path')}) AS (level, ancestor)",
        )
        .selectExpr(
            *PRODUCT_KEY,
            "coalesce(level + 1, 0) AS depth",
            "coalesce(ancestor, '') AS category_path",
        )
        .groupBy(*category_key, *PRODUCT_KEY)
        .count()
        .groupBy(*category_key, "shop_id")
        .agg(*exprs("sum(count) AS variants", "count(*) AS products"))
        .groupBy(*category_key)
        .agg(
            *exprs(
                "sum(variants) AS variant_count",
                "sum(products) AS product_count",
                "count(*) AS shop_count",
            )
        )
    )


def category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing top-level categories by label propagation over each shop's collections."""
    catalog, collections = run_concurrently(
        spark,
        [
            lambda: read_catalog(spark, data_dir),
            lambda: read_collections(spark, data_dir),
        ],
    )
    labels = product_paths(
        catalog.variants(), read_table(spark, data_dir, "category_nodes")
    )
    node_expr = "struct(shop_id, product_id) AS node"
    products = stage(
        catalog.products()
        .join(labels, PRODUCT_KEY, "left")
        .selectExpr(node_expr, "label"),
        "labels",
    )
    members = collections.members().selectExpr(
        node_expr, "struct(shop_id, collection_id) AS group_id"
    )
    labelled = propagate_labels(
        products.where("label IS NOT NULL"),
        join_lookup(members, products, ["node"], "left_semi"),
    )
    product_labels = products.select("node").join(labelled, "node", "left")
    return product_labels.selectExpr("node.*", "label AS category", "wave AS round_no")
