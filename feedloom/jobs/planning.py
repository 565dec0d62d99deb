"""Compute catalog sizes and split catalogs into pages and date ranges for chunked pulls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.catalog.fields import get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY
from feedloom.catalog.products import Catalog, read_catalog, read_products
from feedloom.functions.sql import exprs, literal, struct
from feedloom.functions.times import parse_export_timestamp
from feedloom.operators.joins import join_lookup
from feedloom.operators.ranges import bisect_ranges
from feedloom.operators.selection import keyset_pages, offset_page
from feedloom.plans.filters import product_condition
from feedloom.sources.tables import Tables, read_table, open_tables

# Lower bound for shop creation timestamps, since no shop predates the platform.
PLATFORM_START = "2006-01-01T00:00:00Z"
# Above this many published products, a single export is likely to fail and the pull should be chunked.
LARGE_SHOP_PRODUCTS = 50_000

_CREATED_AT = parse_export_timestamp("product.createdAt")


def shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's details and catalog size."""
    return summarise_shops(open_tables(spark, data_dir))


def summarise_shops(tables: Tables) -> DataFrame:
    """Build the response to a summary request for each shop in ``tables``."""
    products = Catalog(
        tables("product_lines"), product=["publishedAt", "updatedAt"]
    ).counted_products()
    count_exprs = {
        "product_count": "count(*)",
        "published_count": "count(product.publishedAt)",
        "childless_count": "count_if(variant_count = 0)",
        "variant_count": "sum(variant_count)",
        "max_variants": "max(variant_count)",
    }
    metrics = count_exprs | {
        "last_updated_at": f"max({parse_export_timestamp('product.updatedAt')})"
    }
    catalog_stats = products.groupBy(*SHOP_KEY).agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in metrics.items()))
    )
    shops = (
        tables("shops")
        .join(catalog_stats, SHOP_KEY, "left")
        .fillna(0, list(count_exprs))
    )
    return shops.selectExpr(
        "shop_id",
        "domain",
        "country_code",
        *metrics,
        f"published_count > {LARGE_SHOP_PRODUCTS} AS needs_chunking",
    )


def filter_override_counts(
    spark: SparkSession, data_dir: str, *, created_since: str = "2023-01-01T00:00:00Z"
) -> DataFrame:
    """Count each shop's recent products and their variants with the published filter kept, replaced or removed."""
    base_filters = {"published_status": "published"}
    date_filter = {"created_at_min": created_since}
    overrides = {
        "kept": {},
        "replaced": {"published_status": "unpublished"},
        "removed": {"published_status": ""},
    }
    scenarios = [
        struct(
            override=literal(name),
            passes=product_condition(base_filters, date_filter | override),
        )
        for name, override in overrides.items()
    ]
    products = read_catalog(
        spark, data_dir, product=get_referenced_fields(scenarios, "product")
    ).counted_products()
    return (
        products.selectExpr(
            "shop_id", "variant_count", f"inline(array({', '.join(scenarios)}))"
        )
        .groupBy("shop_id", "override")
        .agg(
            *exprs(
                "count_if(passes) AS product_count",
                "sum(IF(passes, variant_count, 0)) AS variant_count",
            )
        )
    )


def newest_products_page(
    spark: SparkSession, data_dir: str, *, limit: int = 250, offset: int = 20
) -> DataFrame:
    """Return one page of active products across all shops, newest first."""
    products = read_products(
        spark, data_dir, ["title", "vendor", "status", "createdAt"]
    ).selectExpr(
        *PRODUCT_KEY,
        "product.title AS parent_title",
        "product.vendor AS brand",
        f"{_CREATED_AT} AS created_at",
        "product.status",
    )
    newest_first = [
        F.desc_nulls_last("created_at"),
        F.desc("product_id"),
        F.desc("shop_id"),
    ]
    return offset_page(
        products, {"status": "ACTIVE"}, newest_first, limit, offset
    ).drop("status")


def variant_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 50
) -> DataFrame:
    """Paginate each shop's variants by id and return each page's keyset cursor, id range and counts."""
    paged_variants = keyset_pages(
        read_catalog(spark, data_dir).variants(), SHOP_KEY, "variant_id", page_size
    )
    return paged_variants.groupBy("shop_id", "page_no").agg(
        *exprs(
            "min(previous_id) AS after_id",
            "min(variant_id) AS first_id",
            "max(variant_id) AS last_id",
            "count(*) AS variant_count",
            "count(DISTINCT product_id) AS product_count",
        )
    )


def created_range_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    until: str = "2024-04-01T00:00:00Z",
    chunk_days: int = 90,
) -> DataFrame:
    """Count published products and their variants in fixed-width creation date ranges over each shop's lifetime.

    Each product's range start is computed from its creation time, which allows an equi-join instead of a range join.
    """
    chunk_micros = timedelta(days=chunk_days) // timedelta(microseconds=1)
    shop_ranges = read_table(spark, data_dir, "shops").selectExpr(
        "shop_id",
        f"unix_micros(coalesce(created_at, TIMESTAMP '{PLATFORM_START}')) AS opened",
        f"unix_micros(TIMESTAMP {literal(until)}) AS closed",
    )
    chunk_starts = (
        f"IF(opened < closed, sequence(opened, closed - 1, {chunk_micros}), NULL)"
    )
    chunks = shop_ranges.selectExpr(
        "shop_id", "closed", f"posexplode({chunk_starts}) AS (place, start)"
    )
    products = read_catalog(
        spark, data_dir, product=["createdAt", "publishedAt"]
    ).counted_products()
    published = products.where("product.publishedAt IS NOT NULL").selectExpr(
        "shop_id", "variant_count", f"unix_micros({_CREATED_AT}) AS created"
    )
    counts = (
        join_lookup(published, shop_ranges, SHOP_KEY, "inner")
        .where("created >= opened AND created < closed")
        .groupBy(
            "shop_id", *exprs(f"created - (created - opened) % {chunk_micros} AS start")
        )
        .agg(*exprs("count(*) AS product_count", "sum(variant_count) AS variant_count"))
    )
    return chunks.join(counts, ["shop_id", "start"], "left").selectExpr(
        "shop_id",
        "place + 1 AS chunk_no",
        "timestamp_micros(start) AS range_start",
        f"timestamp_micros(least(start + {chunk_micros}, closed)) AS range_end",
        "coalesce(product_count, 0) AS product_count",
        "coalesce(variant_count, 0) AS variant_count",
    )


def adaptive_range_chunks(
    spark: SparkSession, data_dir: str, *, max_products: int = 10
) -> DataFrame:
    """Bisect date ranges until each has at most ``max_products``, for shops with skewed product creation times."""
    dated_products = read_products(spark, data_dir, ["createdAt"]).where(
        f"{_CREATED_AT} IS NOT NULL"
    )
    return bisect_ranges(
        dated_products, SHOP_KEY, f"unix_seconds({_CREATED_AT})", max_products
    ).selectExpr(
        "shop_id",
        "timestamp_seconds(low) AS range_start",
        "timestamp_seconds(high) AS range_end",
        "depth",
        "points AS product_count",
        f"points > {max_products} AS oversized",
    )
