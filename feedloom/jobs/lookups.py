"""Serve product lookup and pagination requests from an index instead of the raw export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.numbers import clamp, parse_unsigned_int
from feedloom.functions.sql import exprs, or_no_items
from feedloom.functions.text import split_comma_list
from feedloom.operators.joins import join_lookup
from feedloom.plans.requests import option_value
from feedloom.sinks.indexes import IndexTable, PagedTable
from feedloom.sinks.layouts import SortedLayout
from feedloom.sinks.store import Store
from feedloom.sources.formats import PRODUCTS
from feedloom.sources.tables import read_table, table_version
from feedloom.workspace import run_concurrently, frees_stages, short_lived_stages, stage

# The platform's default and maximum page sizes.
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 250

INDEXED_PRODUCTS = PagedTable(
    name="indexed_products",
    schema="""shop_id BIGINT, product_id BIGINT, place BIGINT, previous_id BIGINT, title STRING,
        variant_count BIGINT""",
    id_column="product_id",
    layout=SortedLayout(PRODUCT_KEY),
)
INDEXED_VARIANTS = IndexTable(
    name="indexed_variants",
    schema="shop_id BIGINT, product_id BIGINT, variant_id BIGINT",
    id_column="product_id",
    layout=SortedLayout([*PRODUCT_KEY, "variant_id"]),
)


def _ensure_current_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    """Index the product export unless the latest index matches its current version, then return the store."""
    store = Store(spark, out_dir)
    label = f"index-{table_version(spark, data_dir, PRODUCTS.table)}"
    if [
        release.label
        for release in store.releases()
        if INDEXED_PRODUCTS.name in release.outputs
    ][-1:] == [label]:
        return store
    with short_lived_stages(), store.publish(label) as release:
        catalog = read_catalog(spark, data_dir, product=["title"])
        products = catalog.counted_products().select("*", "product.title")
        shops = catalog.export.raw
        writes = [
            partial(INDEXED_PRODUCTS.replace, release, products.drop("product"), shops),
            partial(INDEXED_VARIANTS.replace, release, catalog.variants(), shops),
        ]
        run_concurrently(spark, writes)
    return store


def catalog_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index each shop's products and variants in id order for lookups and pagination, and return the indexed products.

    The export is read only if its files have changed. Reindexing overwrites the entries of the shops in the export.
    """
    return INDEXED_PRODUCTS.read(_ensure_current_index(spark, data_dir, out_dir))


def look_up_products(store: Store, requests: DataFrame) -> DataFrame:
    """Look up each request by shop and product id, adding ``found``, ``title`` and sorted ``variant_ids``."""
    reads = [
        partial(table.lookup, store, requests)
        for table in (INDEXED_PRODUCTS, INDEXED_VARIANTS)
    ]
    products, variants = run_concurrently(store.spark, reads)
    variant_lists = variants.groupBy(*PRODUCT_KEY).agg(
        *exprs("sort_array(collect_list(variant_id)) AS ids")
    )
    return join_lookup(
        requests, products.join(variant_lists, PRODUCT_KEY, "left"), PRODUCT_KEY
    ).selectExpr(
        *requests.columns,
        "place IS NOT NULL AS found",
        "title",
        f"{or_no_items('ids')} AS variant_ids",
    )


def paginate_products(store: Store, cursors: DataFrame) -> DataFrame:
    """Join each cursor (``shop_id``, ``after_id``, ``page_size``) to the products on its page.

    A null page size uses the default, and out-of-range sizes are clamped to the platform's limits.
    """
    size_expr = f"int({clamp(f'coalesce(page_size, {DEFAULT_PAGE_SIZE})', 1, MAX_PAGE_SIZE)}) AS page_size"
    pages = INDEXED_PRODUCTS.pages(
        store, cursors.selectExpr("* EXCEPT (page_size)", size_expr)
    )
    return pages.select(
        *cursors.columns, "page_place", "product_id", "title", "variant_count"
    )


@frees_stages
def requested_product_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up all requested product ids in one batch, returning each product's title and sorted variant ids.

    Results are read from the :func:`catalog_index` in ``out_dir``.
    """
    raw_ids = split_comma_list(option_value("ids", "product_filters"))
    id_expr = f"explode(array_compact(transform({raw_ids}, element -> {parse_unsigned_int('element')}))) AS product_id"
    requests = (
        read_table(spark, data_dir, "export_requests")
        .selectExpr("shop_id", "request_id", id_expr)
        .distinct()
    )
    return look_up_products(
        _ensure_current_index(spark, data_dir, out_dir), stage(requests, "asked_ids")
    ).drop("shop_id")


@frees_stages
def requested_product_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a page of the shop's products for each request with a numeric ``since_id`` or ``limit`` filter.

    Pages start after ``since_id``, or at the first product by default. Other filters are ignored. Results are read
    from the :func:`catalog_index` in ``out_dir``.
    """
    since_id, limit = (
        parse_unsigned_int(option_value(name, "product_filters"))
        for name in ("since_id", "limit")
    )
    requests = read_table(spark, data_dir, "export_requests").where(
        f"coalesce({since_id}, {limit}) IS NOT NULL"
    )
    cursors = requests.selectExpr(
        "request_id",
        "shop_id",
        f"nvl({since_id}, 0) AS after_id",
        f"{limit} AS page_size",
    )
    return paginate_products(
        _ensure_current_index(spark, data_dir, out_dir),
        stage(cursors.distinct(), "cursors"),
    )
