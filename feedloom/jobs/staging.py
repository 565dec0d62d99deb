"""Load raw product exports into typed tables. A rerun overwrites the rows of the shops in its input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.fields import get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.products import Catalog
from feedloom.functions.gid import gid_id
from feedloom.functions.numbers import OUTPUT_MONEY, money
from feedloom.functions.sql import or_no_items, struct
from feedloom.functions.times import parse_export_timestamp
from feedloom.sinks.quarantine import write_quarantine
from feedloom.sinks.store import Store
from feedloom.sinks.tables import ShopTable
from feedloom.sources.exports import Export
from feedloom.sources.formats import PRODUCTS
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, frees_stages

STAGED_PRODUCTS = ShopTable(
    name="products",
    schema="""shop_id BIGINT, product_id BIGINT, title STRING, handle STRING, vendor STRING, status STRING,
        created_at TIMESTAMP, published_at TIMESTAMP, tags ARRAY<STRING>,
        media ARRAY<STRUCT<height: INT, width: INT, src: STRING, alt_text: STRING>>,
        publication_ids ARRAY<BIGINT>""",
    id_column="product_id",
)
STAGED_VARIANTS = ShopTable(
    name="variants",
    schema=f"""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, title STRING, sku STRING, barcode STRING,
        price {OUTPUT_MONEY}, compare_at_price {OUTPUT_MONEY}, inventory_quantity BIGINT,
        presentment ARRAY<STRUCT<currency: STRING, amount: {OUTPUT_MONEY}, compare_at_amount: {OUTPUT_MONEY}>>,
        media_urls ARRAY<STRING>""",
    id_column="variant_id",
)


@frees_stages
def stage_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the typed product table, with each product's media and publications as array columns."""
    columns = [
        "product.title",
        "product.handle",
        "product.vendor",
        "product.status",
        f"{parse_export_timestamp('product.createdAt')} AS created_at",
        f"{parse_export_timestamp('product.publishedAt')} AS published_at",
        f"{or_no_items('product.tags')} AS tags",
        "product.media",
        f"transform(product.publications, p -> {gid_id('p.id')}) AS publication_ids",
    ]
    raw = read_table(spark, data_dir, PRODUCTS.table)
    catalog = Catalog(
        raw, product=get_referenced_fields(columns, "product"), audited=True
    )
    products = catalog.products().selectExpr(*PRODUCT_KEY, *columns)
    return _overwrite_shops(
        Store(spark, out_dir), STAGED_PRODUCTS, products, catalog.export
    )


@frees_stages
def stage_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the typed variant table, with each variant's product id and its prices in other currencies."""
    price_struct = struct(
        currency="p.price.currencyCode",
        amount=money("p.price.amount"),
        compare_at_amount=money("p.compareAtPrice.amount"),
    )
    columns = [
        "variant.title",
        "variant.sku",
        "variant.barcode",
        f"{money('variant.price')} AS price",
        f"{money('variant.compareAtPrice')} AS compare_at_price",
        "variant.inventoryQuantity AS inventory_quantity",
        f"transform(variant.presentmentPrices, p -> {price_struct}) AS presentment",
        "variant.media.src AS media_urls",
    ]
    raw = read_table(spark, data_dir, PRODUCTS.table)
    catalog = Catalog(
        raw, variant=get_referenced_fields(columns, "variant"), audited=True
    )
    variants = catalog.variants().selectExpr(*VARIANT_KEY, "product_id", *columns)
    return _overwrite_shops(
        Store(spark, out_dir), STAGED_VARIANTS, variants, catalog.export
    )


def _overwrite_shops(
    store: Store, table: ShopTable, df: DataFrame, export: Export
) -> DataFrame:
    with store.publish(table.name) as release:
        writes = [
            partial(table.replace, release, df, export.raw),
            partial(write_quarantine, release, [export]),
        ]
        run_concurrently(store.spark, writes)
    return table.read(store)
