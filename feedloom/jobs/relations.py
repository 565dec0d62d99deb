"""Product relationships based on collection membership and on barcodes shared across shops."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.collections import read_collections
from feedloom.catalog.fields import IS_OUT_OF_STOCK, get_referenced_fields
from feedloom.catalog.keys import COLLECTION_KEY, PRODUCT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.commerce import normalize_barcode
from feedloom.functions.numbers import money, to_output_money
from feedloom.functions.sql import exprs
from feedloom.operators.graphs import connected_components
from feedloom.operators.joins import join_lookup
from feedloom.operators.similarity import top_cooccurring_members, find_similar_sets
from feedloom.workspace import run_concurrently, stage


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's size, in-stock product count and price range."""
    price = money("variant.price")
    offer_aggs = [
        f"bool_or(NOT {IS_OUT_OF_STOCK}) AS in_stock",
        f"min({price}) AS lowest",
        f"max({price}) AS highest",
    ]
    catalog, collections = run_concurrently(
        spark,
        [
            lambda: read_catalog(
                spark, data_dir, variant=get_referenced_fields(offer_aggs, "variant")
            ),
            lambda: read_collections(spark, data_dir),
        ],
    )
    offers = catalog.variants().groupBy(*PRODUCT_KEY).agg(*exprs(*offer_aggs))
    products = (
        catalog.products()
        .selectExpr("*", "true AS is_known")
        .join(offers, PRODUCT_KEY, "left")
    )
    count_metrics = {
        "member_count": "count(*)",
        "known_count": "count(is_known)",
        "in_stock_count": "count_if(in_stock)",
    }
    metrics = count_metrics | {
        "min_price": to_output_money("min(lowest)"),
        "max_price": to_output_money("max(highest)"),
    }
    summaries = (
        join_lookup(collections.members(), products, PRODUCT_KEY)
        .groupBy(*COLLECTION_KEY)
        .agg(*exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in metrics.items())))
    )
    collection_stats = (
        collections.collections()
        .join(summaries, COLLECTION_KEY, "left")
        .fillna(0, list(count_metrics))
    )
    return collection_stats.select(*COLLECTION_KEY, "title", "kind", *metrics)


def _stage_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        read_collections(spark, data_dir).members().toDF("scope", "set_id", "member"),
        "memberships",
    )


def collection_overlap(
    spark: SparkSession, data_dir: str, *, min_percent: int = 50
) -> DataFrame:
    """Find all collection pairs within a shop whose Jaccard similarity is at least ``min_percent`` percent."""
    return find_similar_sets(
        _stage_memberships(spark, data_dir), min_percent
    ).selectExpr(
        "scope AS shop_id",
        "set_a AS collection_a",
        "set_b AS collection_b",
        "size_a",
        "size_b",
        "shared AS shared_count",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def related_products(
    spark: SparkSession, data_dir: str, *, count: int = 5, max_members: int = 250
) -> DataFrame:
    """Return the top ``count`` related products for each product, ranked by number of shared collections.

    Collections with more than ``max_members`` products are ignored because they are too broad to imply similarity.
    """
    top_related = top_cooccurring_members(
        _stage_memberships(spark, data_dir), count, max_members
    )
    return top_related.toDF(
        "shop_id", "product_id", "place", "related_id", "shared_count"
    )


def barcode_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same item across all shops, using connected components over shared barcodes."""
    catalog = read_catalog(spark, data_dir, variant=["barcode"])
    barcode_expr = normalize_barcode("variant.barcode")
    barcodes = (
        catalog.variants()
        .selectExpr(*PRODUCT_KEY, f"{barcode_expr} AS code")
        .where("code IS NOT NULL")
        .distinct()
    )
    shared_barcodes = stage(
        join_lookup(
            barcodes,
            barcodes.groupBy("code").count().where("count > 1"),
            ["code"],
            "left_semi",
        ),
        "barcodes",
    )
    # Use shared barcodes as graph nodes, so a barcode on a million listings is still a single node.
    # Linking each of a listing's barcodes to its minimum barcode gives the same connectivity as linking all pairs.
    min_barcodes = shared_barcodes.groupBy(*PRODUCT_KEY).agg(
        *exprs("min(code) AS node")
    )
    components = connected_components(
        join_lookup(shared_barcodes, min_barcodes, PRODUCT_KEY).selectExpr(
            "code AS a", "node AS b"
        )
    )
    members = join_lookup(min_barcodes, components, ["node"]).selectExpr(
        *PRODUCT_KEY, "coalesce(component, node) AS component"
    )

    groups = members.groupBy("component").agg(
        *exprs(
            "min(struct(product_id, shop_id)) AS first",
            "count(*) AS size",
            "count(DISTINCT shop_id) AS shops",
        )
    )
    product_groups = join_lookup(members, groups, ["component"])
    products = catalog.products().join(product_groups, PRODUCT_KEY, "left")
    return products.selectExpr(
        *PRODUCT_KEY,
        "coalesce(first.shop_id, shop_id) AS group_shop_id",
        "coalesce(first.product_id, product_id) AS group_product_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(shops, 1) AS shop_count",
    )
