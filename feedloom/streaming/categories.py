"""Streaming job for fetched category nodes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.categories import decode_nodes
from feedloom.catalog.keys import VARIANT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.gid import gid_id
from feedloom.operators.joins import join_lookup, matching
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable
from feedloom.streaming.runner import Loads, StreamJob
from feedloom.workspace import stage

CATEGORY_FEED = KeyedTable(
    name="category_feed",
    schema="""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, sku STRING, node_id BIGINT, category_id BIGINT,
        category STRING""",
    key=VARIANT_KEY,
    precedence=["node_id"],
)
UNMATCHED_NODES = KeyedTable(
    name="unmatched_nodes",
    schema="node_id BIGINT, shop_id BIGINT, variant_gid STRING, category_id BIGINT, category STRING",
    key=["node_id"],
)


def match_nodes(variants: DataFrame, batch: DataFrame, _: Store) -> Loads:
    """Upsert nodes that match ``variants`` into the category feed and route the rest to the unmatched nodes table."""
    nodes = decode_nodes(batch).selectExpr(
        "* EXCEPT (category)",
        f"{gid_id('category.id')} AS category_id",
        "category.fullName AS category",
    )
    # Filter the catalog to the batch's keys first, so a small batch only scans the catalog instead of shuffling it.
    referenced_variants = matching(variants, nodes.select(*VARIANT_KEY))
    joined = stage(join_lookup(nodes, referenced_variants, VARIANT_KEY), "batch_nodes")
    return [
        (CATEGORY_FEED, joined.where("product_id IS NOT NULL")),
        (UNMATCHED_NODES, joined.where("product_id IS NULL")),
    ]


def category_feed_job(spark: SparkSession, data_dir: str) -> StreamJob:
    """Build the category feed job, staging the catalog in ``data_dir`` once to avoid decoding it for every batch."""
    variants = read_catalog(spark, data_dir, variant=["sku"]).variants()
    staged = stage(
        variants.select(*VARIANT_KEY, "product_id", "variant.sku"), "catalog"
    )
    return StreamJob("category_nodes", "fetched_at", partial(match_nodes, staged))


def stream_category_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain a feed of each variant's latest category by joining incoming nodes to the catalog."""
    return CATEGORY_FEED.read(
        category_feed_job(spark, data_dir).replay(spark, data_dir, out_dir, batches)
    )
