"""Standard feed jobs. Each publishes one file per shop, quarantines invalid lines and returns what it wrote.

All jobs run the same export with different :class:`~feedloom.plans.settings.FeedSettings`.
"""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.collections import LIST_COLUMNS, META_COLUMNS
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.plans.export import export_feeds
from feedloom.plans.modules import DEFAULT_PRODUCT_COLUMNS
from feedloom.plans.settings import FeedSettings, parse_comma_separated
from feedloom.plans.stitch import count_filled_slots
from feedloom.sinks.delimited import SINGLE_LINE_TSV, Dialect
from feedloom.sinks.feeds import read_feed_lines
from feedloom.workspace import frees_stages

IDS = ("id", "item_group_id")
PRODUCT_FEED_COLUMNS = (*IDS, *DEFAULT_PRODUCT_COLUMNS, "presentment_prices")
INVENTORY_COLUMNS = (
    "inventory_item",
    "fulfillment_service",
    "inventory_management",
    "inventory_level",
)
TEXT_FIELDS = ("parent_title", "description", "brand", "child_title", "sku")


@frees_stages
def product_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Publish the default feed, with one row per variant and one per product without variants."""
    settings = FeedSettings(compressed=compressed)
    return export_feeds(spark, data_dir, settings, out_dir).select(
        *PRODUCT_FEED_COLUMNS
    )


@frees_stages
def full_catalog_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a feed of products, collections, inventory and metafields, with one row per variant with inventory."""
    settings = FeedSettings(
        modules=("products", "collections", "inventory_item", "meta"),
        with_levels=True,
        with_collection_meta=True,
    )
    extra_columns = (
        *LIST_COLUMNS,
        *META_COLUMNS,
        "inventory_item",
        "inventory_level",
        "product_meta",
        "variant_meta",
    )
    return export_feeds(spark, data_dir, settings, out_dir).select(
        *PRODUCT_FEED_COLUMNS, *extra_columns
    )


@frees_stages
def wide_catalog_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tax_countries: str = "US,CA",
) -> DataFrame:
    """Publish all modules, pivoted into the columns found in each shop's data, with a row per inventory location.

    Headers differ between shops, so this returns a summary of the feeds: the number of populated rows per column.
    """
    settings = FeedSettings(
        modules=("products", "collections", "inventory_item", "meta", "translations"),
        with_levels=True,
        with_collection_meta=True,
        metafields_split_columns=True,
        variant_names_split_columns=True,
        inventory_level_explode=True,
        use_gmc_transition_id=True,
        tax_countries=parse_comma_separated(tax_countries),
        compressed=True,
    )
    feeds = export_feeds(spark, data_dir, settings, out_dir).feeds
    columns = feeds.layouts.selectExpr(
        "shop_id", "row_count", "posexplode(header) AS (slot, column_name)"
    )
    return columns.join(
        count_filled_slots(feeds), [*SHOP_KEY, "slot"], "left"
    ).selectExpr(
        "shop_id",
        "slot + 1 AS column_no",
        "column_name",
        "row_count",
        "coalesce(count, 0) AS filled_count",
    )


@frees_stages
def inventory_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each variant's inventory item, inventory levels by location and fulfillment service."""
    settings = FeedSettings(modules=("inventory_item",), with_levels=True)
    return export_feeds(spark, data_dir, settings, out_dir).select(
        *IDS, *INVENTORY_COLUMNS
    )


@frees_stages
def location_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the local inventory feed: titles, prices and inventory, with one row per variant and location."""
    settings = FeedSettings(
        modules=("products", "inventory_item"),
        fields=(
            "parent_title",
            "child_title",
            "sku",
            "price",
            "sale_price",
            "availability",
        ),
        include_presentment_prices=False,
        with_levels=True,
        inventory_level_explode=True,
    )
    run = export_feeds(spark, data_dir, settings, out_dir)
    return run.select(
        "id", "level_no", "item_group_id", *settings.fields, *INVENTORY_COLUMNS
    )


@frees_stages
def metafield_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish product and variant metafields as two JSON arrays on each variant row."""
    run = export_feeds(spark, data_dir, FeedSettings(modules=("meta",)), out_dir)
    return run.select(*IDS, "product_meta", "variant_meta")


@frees_stages
def metafield_split_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a feed with one column per metafield name and return its populated cells, once per owner."""
    run = export_feeds(
        spark,
        data_dir,
        FeedSettings(modules=("meta",), metafields_split_columns=True),
        out_dir,
    )
    return run.modules["meta"].split_cells.select(
        "shop_id", "column_name", "owner_id", "cell"
    )


@frees_stages
def collection_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each product's custom and smart collections, including collection metafields."""
    settings = FeedSettings(modules=("collections",), with_collection_meta=True)
    return export_feeds(spark, data_dir, settings, out_dir).select(
        "item_group_id", *LIST_COLUMNS, *META_COLUMNS
    )


@frees_stages
def translation_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a feed with one column per locale and translated field, and return its cells."""
    run = export_feeds(
        spark, data_dir, FeedSettings(modules=("translations",)), out_dir
    )
    return run.modules["translations"].found_cells_by(PRODUCT_KEY)


@frees_stages
def option_split_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a variant feed with one column per option name instead of ``variant_names``, and return those cells."""
    settings = FeedSettings(
        variant_names_split_columns=True, with_childless_products=False
    )
    return (
        export_feeds(spark, data_dir, settings, out_dir)
        .modules["products"]
        .found_cells_by(VARIANT_KEY)
    )


@frees_stages
def extra_fields_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extra_parent_fields: str = "handle,status",
    extra_variant_fields: str = "position,taxCode,legacyResourceId,createdAt,parent_created_at,unknown_field",
) -> DataFrame:
    """Publish a feed of the requested export fields, with variant values overriding product values.

    The files use the field names as requested. The returned DataFrame uses snake case and prefixes a field with
    ``merged_`` if its ``parent_`` form is also requested. A field missing from all records yields an empty column.
    """
    extra_fields = parse_comma_separated(extra_parent_fields, extra_variant_fields)
    settings = FeedSettings(
        fields=IDS, extra_fields=extra_fields, include_presentment_prices=False
    )
    records = export_feeds(spark, data_dir, settings, out_dir).feeds.cells()
    field_names = [_snake_case(name) for name in dict.fromkeys((*IDS, *extra_fields))]
    output_columns = [
        f"merged_{name}" if f"parent_{name}" in field_names else name
        for name in field_names
    ]
    cells = records.selectExpr(
        "shop_id", *(f"cells[{index}]" for index in range(len(field_names)))
    )
    return cells.toDF("shop_id", *output_columns)


def _snake_case(name: str) -> str:
    return "".join(f"_{char.lower()}" if char.isupper() else char for char in name)


@frees_stages
def feed_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the text fields as CSV and return each shop's records as written, with the header as record 0."""
    settings = FeedSettings(fields=TEXT_FIELDS, include_presentment_prices=False)
    return export_feeds(spark, data_dir, settings, out_dir, numbered=True).records


@frees_stages
def feed_tsv_gzip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dialect: Dialect = SINGLE_LINE_TSV,
) -> DataFrame:
    """Publish a gzipped feed of the text fields in ``dialect`` and return the lines read back from the files."""
    settings = FeedSettings(
        fields=TEXT_FIELDS,
        include_presentment_prices=False,
        dialect=dialect,
        compressed=True,
    )
    return read_feed_lines(export_feeds(spark, data_dir, settings, out_dir).release)
