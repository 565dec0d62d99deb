"""Product filters: named predicates combined with AND."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from feedloom.catalog.collections import Collections
from feedloom.catalog.fields import get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY
from feedloom.catalog.products import decode_products_without_children
from feedloom.functions.numbers import parse_unsigned_int
from feedloom.functions.sql import literal, lookup, struct
from feedloom.functions.text import ascii_lower, split_comma_list
from feedloom.functions.times import parse_export_timestamp
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.ordered import ordered_groups
from feedloom.sources.formats import COLLECTIONS, PRODUCTS
from feedloom.sources.tables import Tables
from feedloom.workspace import stage

# The filter names that a request may use.
KNOWN_PRODUCT_FILTERS = (
    "ids",
    "limit",
    "since_id",
    "title",
    "vendor",
    "handle",
    "product_type",
    "status",
    "collection_id",
    "published_status",
    "fields",
    "presentment_currencies",
)

# Each entry builds a predicate on ``product_id`` and the ``product`` struct from a SQL expression for the filter value.
FILTER_CONDITIONS: dict[str, Callable[[str], str]] = {
    "ids": lambda value: f"array_contains({split_comma_list(value)}, CAST(product_id AS STRING))",
    "since_id": lambda value: f"coalesce(product_id > {parse_unsigned_int(value)}, true)",
    "title": lambda value: f"product.title = {value}",
    "vendor": lambda value: f"product.vendor = {value}",
    "product_type": lambda value: f"product.productType = {value}",
    "handle": lambda value: f"array_contains({split_comma_list(value)}, product.handle)",
    "status": lambda value: f"array_contains({split_comma_list(ascii_lower(value))}, {ascii_lower('product.status')})",
    "published_status": lambda value: lookup(
        value,
        {
            "published": "product.publishedAt IS NOT NULL",
            "unpublished": "product.publishedAt IS NULL",
        },
        default="true",
    ),
    "created_at_min": lambda value: f"{parse_export_timestamp('product.createdAt')} >= {parse_export_timestamp(value)}",
}
# Product-side join key for each list filter that can contain thousands of values.
_LIST_FILTER_COLUMNS = {"ids": "CAST(product_id AS STRING)", "handle": "product.handle"}


def _all_filters_condition(value_exprs: Mapping[str, str]) -> str:
    """Combine all filters into one SQL predicate. Null or empty filter values are ignored; null fields do not match."""
    predicates = [
        f"(coalesce({value}, '') = '' OR {FILTER_CONDITIONS[name](value)})"
        for name, value in value_exprs.items()
    ]
    return f"coalesce({' AND '.join(predicates) or 'true'}, false)"


def product_condition(
    base_filters: Mapping[str, str], overrides: Mapping[str, str] | None = None
) -> str:
    """Build a SQL predicate from literal filter values. An override replaces a base filter, or disables it if empty."""
    filters = {**base_filters, **(overrides or {})}
    if unknown := sorted(set(filters) - set(FILTER_CONDITIONS)):
        raise ValueError(f"Unknown product filters: {', '.join(unknown)}")
    return _all_filters_condition(
        {name: literal(value) for name, value in filters.items()}
    )


def select_products(tables: Tables, shop_filters: DataFrame) -> DataFrame:
    """Return the products that match their shop's ``filters`` struct, joined to the shop's other columns.

    The ``limit`` filter is applied last, and keeps the lowest product ids.
    """
    inline_filters = [
        name
        for name in FILTER_CONDITIONS
        if name in KNOWN_PRODUCT_FILTERS and name not in _LIST_FILTER_COLUMNS
    ]
    condition = _all_filters_condition(
        {name: f"filters.{name}" for name in inline_filters}
    )
    products = decode_products_without_children(
        tables(PRODUCTS.table),
        get_referenced_fields([condition, *_LIST_FILTER_COLUMNS.values()], "product"),
    )
    pruned_struct = struct(
        **{
            name: f"filters.{name}"
            for name in (*inline_filters, "collection_id", "limit")
        },
        **{
            f"has_{name}": f"coalesce(filters.{name}, '') != ''"
            for name in _LIST_FILTER_COLUMNS
        },
    )
    pruned_filters = shop_filters.selectExpr(
        "* EXCEPT (filters)", f"{pruned_struct} AS filters"
    )
    filtered = join_lookup(products, pruned_filters, SHOP_KEY, "inner").where(condition)
    for name in _LIST_FILTER_COLUMNS:
        filtered = _apply_list_filter(filtered, shop_filters, name)
    filtered = _apply_collection_filter(filtered, tables, shop_filters)

    filtered = stage(
        filtered.selectExpr(
            "* EXCEPT (filters)", f"{parse_unsigned_int('filters.limit')} AS most"
        ),
        "passing",
    )
    ranked = (
        ordered_groups(filtered.where("most IS NOT NULL"), SHOP_KEY, ["product_id"])
        .numbered("place")
        .rows
    )
    return (
        filtered.where("most IS NULL")
        .unionByName(ranked.where("place <= most").drop("place"))
        .drop("most")
    )


def _apply_list_filter(
    products: DataFrame, shop_filters: DataFrame, name: str
) -> DataFrame:
    """Apply a potentially long list filter by exploding it once per shop and joining on its values."""
    allowed_values = shop_filters.selectExpr(
        "shop_id",
        f"explode(array_distinct({split_comma_list(f'filters.{name}')})) AS entry",
    )
    candidates = products.selectExpr("*", f"{_LIST_FILTER_COLUMNS[name]} AS entry")
    joined = join_lookup(
        candidates,
        allowed_values.selectExpr("*", "true AS is_listed"),
        ["shop_id", "entry"],
    )
    return joined.where(f"is_listed OR NOT filters.has_{name}").select(
        *products.columns
    )


def _apply_collection_filter(
    products: DataFrame, tables: Tables, shop_filters: DataFrame
) -> DataFrame:
    """Apply the ``collection_id`` filter. The collection export is only read if at least one shop sets it."""
    collection_id = parse_unsigned_int("filters.collection_id")
    requested_collections = shop_filters.selectExpr(
        "shop_id", f"{collection_id} AS collection_id"
    ).dropna()
    if requested_collections.isEmpty():
        return products
    members = matching(
        Collections(tables(COLLECTIONS.table)).members(), requested_collections
    )
    joined = products.join(
        members.selectExpr(*PRODUCT_KEY, "true AS is_member"), PRODUCT_KEY, "left"
    )
    return joined.where(f"is_member OR {collection_id} IS NULL").drop("is_member")
