"""Jobs that compute subsets of fields for supplemental feeds. Each decodes only the fields its expressions use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.fields import (
    PRODUCT_FIELDS,
    VARIANT_FIELDS,
    get_referenced_fields,
)
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.catalog.metafields import read_metafields, add_column_name
from feedloom.catalog.products import Catalog, read_catalog
from feedloom.catalog.shops import tax_rates, join_shop_details
from feedloom.catalog.translations import read_translations
from feedloom.functions.commerce import color_key
from feedloom.functions.sql import (
    exprs,
    last_wins_map,
    or_no_items,
    struct,
    string_array,
)
from feedloom.functions.text import ascii_lower, or_empty
from feedloom.operators.joins import matching
from feedloom.operators.ordered import ordered_groups
from feedloom.operators.substrings import substring_join
from feedloom.plans.headers import find_first_occurrences
from feedloom.plans.settings import FeedSettings, Scope, parse_comma_separated
from feedloom.sinks.store import Store
from feedloom.sources.tables import Tables, read_table, open_tables
from feedloom.workspace import run_concurrently, frees_stages, stage


def variant_fields(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    settings: FeedSettings | None = None,
) -> DataFrame:
    """Return the named :data:`~feedloom.catalog.fields.VARIANT_FIELDS` for every variant, as strings."""
    return _variant_fields(open_tables(spark, data_dir), names, settings)


def _variant_fields(
    tables: Tables, names: Sequence[str], settings: FeedSettings | None = None
) -> DataFrame:
    field_exprs = [VARIANT_FIELDS[name] for name in names]
    product_fields = get_referenced_fields(field_exprs, "product")
    catalog = Catalog(
        tables("product_lines"),
        product_fields,
        get_referenced_fields(field_exprs, "variant"),
    )
    variants = catalog.with_indexed_urls(
        catalog.variants_with_products() if product_fields else catalog.variants()
    )
    if get_referenced_fields(field_exprs, "shop"):
        variants = join_shop_details(variants, tables("shops"))
    variants = Scope.everyone(settings or FeedSettings()).attach(variants)
    return variants.selectExpr(
        *VARIANT_KEY, *(f"{or_empty(VARIANT_FIELDS[name])} AS {name}" for name in names)
    )


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's text fields, tags, published status, images and sales channels as feed columns."""
    names = (
        "parent_title",
        "description",
        "brand",
        "product_type",
        "tags",
        "published_status",
        "image_link",
        "additional_image_link",
        "publications",
    )
    columns = [f"{or_empty(PRODUCT_FIELDS[name])} AS {name}" for name in names]
    products = read_catalog(
        spark, data_dir, product=get_referenced_fields(columns, "product")
    ).products()
    return products.selectExpr(*PRODUCT_KEY, *columns)


def variant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's regular price, sale price and price with the override disabled."""
    return variant_fields(
        spark, data_dir, ["price", "sale_price", "price_without_override"]
    )


def variant_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's availability and inventory fields."""
    names = [
        "availability",
        "inventory_quantity",
        "inventory_policy",
        "inventory_item_id",
    ]
    return variant_fields(spark, data_dir, names)


def variant_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's weight, shipping and tax fields."""
    names = ["weight", "weight_unit", "shipping_weight", "requires_shipping", "taxable"]
    return variant_fields(spark, data_dir, names)


@frees_stages
def variant_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each variant's storefront link and GMC transition id, and report shops with no country code for the id."""
    tables = open_tables(spark, data_dir)
    shops = tables("shops").select("shop_id", "shop_name", "country_code")
    export_shop_ids = tables("product_lines").select("shop_id").distinct()
    shops_without_country = shops.join(export_shop_ids, SHOP_KEY, "full").where(
        "coalesce(country_code, '') = ''"
    )
    with Store(spark, out_dir).publish("links") as release:
        links, _ = run_concurrently(
            spark,
            [
                lambda: _variant_fields(tables, ["link", "gmc_transition_id"]),
                lambda: release.write(
                    "shops_without_country", shops_without_country.drop("country_code")
                ),
            ],
        )
    return links


def variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's color, size and material, plus all its options as a JSON object."""
    return variant_fields(
        spark, data_dir, ["color", "size", "material", "variant_names"]
    )


def variant_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's image and the product media whose alt text contains its color."""
    return variant_fields(
        spark, data_dir, ["image_link", "additional_variant_image_link"]
    )


def color_picture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well image alt text matches variant colors, per shop and color.

    Counts the variants and products in each color, those products with a matching image (``pictured_products``), their
    matching images (``matched_pictures``), and matches on products not offered in that color (``stray_pictures``). A
    high ``stray_pictures`` count suggests mislabelled images or false substring matches, such as "red" in "layered".
    """
    catalog = read_catalog(
        spark, data_dir, product=["urls"], variant=["selectedOptions"]
    )
    join_key = [*PRODUCT_KEY, "needle"]
    color_expr = f"{color_key(VARIANT_FIELDS['color'])} AS needle"
    variant_colors = (
        catalog.variants().selectExpr(*PRODUCT_KEY, color_expr).where("needle != ''")
    )
    product_colors = stage(
        variant_colors.groupBy(*join_key).agg(*exprs("count(*) AS variants")),
        "product_colors",
    )
    alt_texts = stage(
        catalog.pictures().selectExpr(*PRODUCT_KEY, "lower_alt AS text"), "alt_texts"
    )
    matches = (
        substring_join(alt_texts, product_colors, SHOP_KEY)
        .groupBy(*join_key)
        .agg(*exprs("count(*) AS pictures"))
    )
    products = (
        product_colors.join(matches, join_key, "full")
        .fillna(0, ["variants", "pictures"])
        .withColumnRenamed("needle", "color")
    )
    return products.groupBy("shop_id", "color").agg(
        *exprs(
            "sum(variants) AS variant_count",
            "count_if(variants > 0) AS product_count",
            "count_if(variants > 0 AND pictures > 0) AS pictured_products",
            "sum(IF(variants > 0, pictures, 0)) AS matched_pictures",
            "sum(IF(variants > 0, 0, pictures)) AS stray_pictures",
        )
    )


def presentment_prices(
    spark: SparkSession, data_dir: str, *, currencies: str = ""
) -> DataFrame:
    """Return each variant's presentment prices as JSON, optionally filtered to the comma-separated ``currencies``."""
    settings = FeedSettings(currencies=parse_comma_separated(currencies))
    return variant_fields(spark, data_dir, ["presentment_prices"], settings)


def shop_tax_rates(
    spark: SparkSession, data_dir: str, *, countries: str = "US,CA"
) -> DataFrame:
    """Return each shop's tax rates for the comma-separated ``countries``, in the JSON format used in feed rows."""
    country_filter = (
        f"array_contains({string_array(parse_comma_separated(countries))}, code)"
    )
    rates = tax_rates(
        read_table(spark, data_dir, "tax_countries").where(country_filter)
    )
    shops = read_table(spark, data_dir, "shops").join(rates, SHOP_KEY, "left")
    return shops.selectExpr("shop_id", "coalesce(tax_rates, '[]') AS tax_rates")


def product_option_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's options by lowercase name, with the declared values that none of its variants use."""
    catalog = read_catalog(
        spark, data_dir, product=["options"], variant=["selectedOptions"]
    )
    named_options = "filter(product.options, o -> o.name IS NOT NULL)"
    options_by_name = last_wins_map(
        f"transform({named_options}, o -> {struct(key=ascii_lower('o.name'), value='o')})"
    )
    declared = catalog.products().selectExpr(
        *PRODUCT_KEY, f"explode({options_by_name}) AS (option_name, option)"
    )
    join_key = [*PRODUCT_KEY, "option_name"]
    selected = catalog.variants().selectExpr(
        *PRODUCT_KEY, "inline(variant.selectedOptions)"
    )
    selected = selected.selectExpr(
        *PRODUCT_KEY, f"{ascii_lower('name')} AS option_name", "value"
    )
    # Collect only declared values so the array size is bounded regardless of the product's variant count.
    used_values = matching(
        declared.selectExpr(*join_key, "explode(option.values) AS value"), selected
    )
    used_value_sets = used_values.groupBy(*join_key).agg(
        *exprs("collect_set(value) AS offered")
    )
    values_expr = or_no_items("option.values")
    return declared.join(used_value_sets, join_key, "left").selectExpr(
        *PRODUCT_KEY,
        "option_name",
        "option.position AS option_position",
        f"{values_expr} AS option_values",
        f"filter({values_expr}, value -> NOT array_contains({or_no_items('offered')}, value)) AS unused_values",
    )


def discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the option, metafield and translation columns of each shop's split feed, numbered in header order."""
    readers = {
        "option": lambda: read_catalog(
            spark, data_dir, variant=["selectedOptions"]
        ).option_names(),
        "meta": lambda: add_column_name(
            read_metafields(spark, data_dir, ["key", "namespace"]).attributes()
        ),
        "translation": lambda: read_translations(spark, data_dir).entries(),
    }
    columns = find_first_occurrences(
        dict(zip(readers, run_concurrently(spark, readers.values()), strict=True))
    )
    numbered_columns = (
        ordered_groups(columns, ["shop_id", "source"], ["first_seen"])
        .numbered("place")
        .rows
    )
    return numbered_columns.selectExpr(
        "shop_id", "source", "column_name", "CAST(place AS INT) AS column_no"
    )
