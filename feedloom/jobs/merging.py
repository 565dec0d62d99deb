"""Merge products from bulk file exports and paginated pulls into one current catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.fields import PRODUCT_FIELDS, get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY
from feedloom.catalog.products import Catalog, add_products_without_variants
from feedloom.functions.commerce import normalize_inventory_management
from feedloom.functions.sql import struct
from feedloom.functions.text import ascii_lower
from feedloom.functions.times import parse_export_timestamp
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_last, union_all
from feedloom.sinks.quarantine import write_quarantine
from feedloom.sinks.store import Store
from feedloom.sinks.tables import ShopTable
from feedloom.sources.formats import PRODUCTS
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, frees_stages, stage

MERGED_CATALOG = ShopTable(
    name="merged_catalog",
    schema="""shop_id BIGINT, product_id BIGINT, variant_id BIGINT, source STRING, parent_admin_graphql_api_id STRING,
        parent_title STRING, brand STRING, status STRING, parent_created_at TIMESTAMP, parent_updated_at TIMESTAMP,
        child_title STRING, gtin STRING, sku STRING, price STRING, compare_at_price STRING, inventory_quantity BIGINT,
        inventory_policy STRING, inventory_management STRING""",
    id_column="variant_id",
    owner=PRODUCT_KEY,
)

# Output column -> (bulk export expression, paginated pull expression).
_PRODUCT_COLUMNS = {
    "source": ("'bulk'", "'paged'"),
    "parent_title": ("product.title", "title"),
    "brand": ("product.vendor", "vendor"),
    "status": (ascii_lower("product.status"), ascii_lower("status")),
    "parent_created_at": (parse_export_timestamp("product.createdAt"), "created_at"),
    "parent_updated_at": (parse_export_timestamp("product.updatedAt"), "updated_at"),
}
_VARIANT_COLUMNS = {
    "variant_id": ("variant_id", "variant.id"),
    "child_title": ("variant.title", "variant.title"),
    "gtin": ("variant.barcode", "variant.barcode"),
    "sku": ("variant.sku", "variant.sku"),
    "price": ("variant.price", "variant.price"),
    "compare_at_price": ("variant.compareAtPrice", "variant.compare_at_price"),
    "inventory_quantity": ("variant.inventoryQuantity", "variant.inventory_quantity"),
    "inventory_policy": (
        ascii_lower("variant.inventoryPolicy"),
        ascii_lower("variant.inventory_policy"),
    ),
    "inventory_management": (
        "IF(variant.inventoryItem.tracked, 'platform', '')",
        normalize_inventory_management("variant.inventory_management"),
    ),
}


@frees_stages
def merged_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge bulk exports and paginated pulls, keeping the most recently updated version of each product in full.

    Ties prefer the bulk export, and null timestamps sort as oldest. The table has one row per variant, with variant
    id 0 for products without variants. A rerun replaces all rows of the products it reads, leaving no stale variants.
    """
    store = Store(spark, out_dir)
    bulk_columns = [
        f"{bulk_expr} AS {name}" for name, (bulk_expr, _) in _PRODUCT_COLUMNS.items()
    ]
    paged_columns = [
        f"{paged_expr} AS {name}" for name, (_, paged_expr) in _PRODUCT_COLUMNS.items()
    ]
    bulk_variant = struct(
        **{name: bulk_expr for name, (bulk_expr, _) in _VARIANT_COLUMNS.items()}
    )
    paged_variant = struct(
        **{name: paged_expr for name, (_, paged_expr) in _VARIANT_COLUMNS.items()}
    )

    raw = read_table(spark, data_dir, PRODUCTS.table)
    catalog = Catalog(
        raw,
        get_referenced_fields(bulk_columns, "product"),
        get_referenced_fields([bulk_variant], "variant"),
        audited=True,
    )
    paged_products = read_table(spark, data_dir, "paged_products").selectExpr(
        *PRODUCT_KEY,
        *paged_columns,
        "fetch_id",
        f"transform(variants, variant -> {paged_variant}) AS children",
    )
    versions = union_all(
        [catalog.products().selectExpr(*PRODUCT_KEY, *bulk_columns), paged_products]
    )
    latest = stage(
        keep_last(
            versions, PRODUCT_KEY, ["parent_updated_at", "source = 'bulk'", "fetch_id"]
        ),
        "winners",
    )

    # A bulk-exported product can have any number of variants, so join them instead of collecting them into an array.
    variants = catalog.variants().selectExpr(*PRODUCT_KEY, f"{bulk_variant} AS child")
    bulk_rows = add_products_without_variants(variants, catalog.export)
    rows = union_all(
        [
            join_lookup(
                bulk_rows,
                latest.where("source = 'bulk'").drop("children"),
                PRODUCT_KEY,
                "inner",
            ),
            latest.where("source = 'paged'").selectExpr(
                "* EXCEPT (children)", "explode_outer(children) AS child"
            ),
        ]
    )
    admin_id_expr = f"{PRODUCT_FIELDS['parent_admin_graphql_api_id']} AS parent_admin_graphql_api_id"
    rows = rows.selectExpr("*", "child.*", admin_id_expr).fillna(0, ["variant_id"])
    with store.publish(MERGED_CATALOG.name) as release:
        writes = [
            partial(MERGED_CATALOG.load, release, rows),
            partial(write_quarantine, release, [catalog.export]),
        ]
        run_concurrently(spark, writes)
    return MERGED_CATALOG.read(store)
