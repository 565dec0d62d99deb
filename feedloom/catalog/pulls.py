"""Paginated pulls: full product records in the platform's legacy nested schema, refetched every few days."""

from pyspark.sql import DataFrame

from feedloom.functions import commerce
from feedloom.functions.numbers import format_decimal
from feedloom.functions.sql import find_first
from feedloom.functions.text import format_boolean

IS_SOLD_OUT = commerce.is_sold_out(
    "variant.inventory_management != ''",
    "variant.inventory_quantity",
    "variant.inventory_policy",
)


def listings(fetches: DataFrame, *, keep_childless: bool = False) -> DataFrame:
    """Explode fetched products into one row per ``variant``. ``keep_childless`` retains products without variants."""
    explode_func = "explode_outer" if keep_childless else "explode"
    exploded = fetches.selectExpr(
        "* EXCEPT (variants)", f"{explode_func}(variants) AS variant"
    )
    return exploded.selectExpr("*", "variant.id AS variant_id")


def get_pull_numbers(fetches: DataFrame) -> list[int]:
    """Collect the distinct pull numbers, oldest first. The result grows with time, not with catalog size."""
    return sorted(row.pull_no for row in fetches.select("pull_no").distinct().collect())


def _variant_image(match_condition: str) -> str:
    return (
        find_first("images", f"image -> image.src != '' AND ({match_condition})")
        + ".src"
    )


def _option(name: str) -> str:
    when_clauses = " ".join(
        f"WHEN {position} THEN variant.option{position}" for position in (1, 2, 3)
    )
    return f"CASE {commerce.find_option('options', name)}.position {when_clauses} END"


_IMAGE_MATCHES_VARIANT = "array_contains(image.variant_ids, variant_id)"
_WEIGHT = format_decimal("variant.weight")

# Columns of the two legacy feed layouts, in output order.
V2_COLUMNS = (
    "item_group_id",
    "parent_title",
    "description",
    "brand",
    "product_type",
    "handle",
    "published_scope",
    "tags",
    "id",
    "product_id",
    "child_title",
    "price",
    "sku",
    "position",
    "grams",
    "inventory_policy",
    "compare_at_price",
    "fulfillment_service",
    "inventory_management",
    "option1",
    "option2",
    "option3",
    "requires_shipping",
    "taxable",
    "gtin",
    "inventory_quantity",
    "old_inventory_quantity",
    "weight",
    "weight_unit",
    "image_link",
    "additional_image_link",
)
V4_COLUMNS = (
    "item_group_id",
    "parent_title",
    "description",
    "brand",
    "product_type",
    "link",
    "tags",
    "id",
    "product_id",
    "child_title",
    "price",
    "sale_price",
    "sku",
    "fulfillment_service",
    "requires_shipping",
    "taxable",
    "gtin",
    "inventory_quantity",
    "inventory_management",
    "inventory_policy",
    "availability",
    "shipping_weight",
    "image_link",
    "additional_image_link",
    "published_status",
    "color",
    "size",
    "material",
)

PRODUCT_FIELDS = {
    "item_group_id": "product_id",
    "product_id": "product_id",
    "parent_title": "title",
    "description": "body_html",
    "brand": "vendor",
    "product_type": "product_type",
    "handle": "handle",
    "published_scope": "published_scope",
    "tags": "tags",
    "published_status": commerce.published_status("published_at"),
    "additional_image_link": commerce.join_links("images.src", "@@@"),
}

# Variant columns that do not map directly to a variant field of the same name.
V2_VARIANT_FIELDS = {
    "child_title": "variant.title",
    "gtin": "variant.barcode",
    "weight": _WEIGHT,
    "image_link": _variant_image(_IMAGE_MATCHES_VARIANT),
}
V4_VARIANT_FIELDS = V2_VARIANT_FIELDS | {
    "link": commerce.variant_link("shop.host", "handle", "variant_id"),
    "price": commerce.regular_price("variant.price", "variant.compare_at_price"),
    "sale_price": commerce.sale_price("variant.price", "variant.compare_at_price"),
    "requires_shipping": format_boolean("variant.requires_shipping"),
    "taxable": format_boolean("variant.taxable"),
    "availability": commerce.availability(IS_SOLD_OUT),
    "shipping_weight": commerce.shipping_weight(_WEIGHT, "variant.weight_unit"),
    "image_link": _variant_image(
        f"image.id = variant.image_id OR {_IMAGE_MATCHES_VARIANT}"
    ),
    "color": _option("color"),
    "size": _option("size"),
    "material": _option("material"),
}


def legacy_field_expr(name: str, variant_fields: dict[str, str]) -> str:
    """Build SQL for a legacy feed column, evaluated against the output of :func:`listings`."""
    if name in PRODUCT_FIELDS:
        return PRODUCT_FIELDS[name]
    return f"IF(variant IS NULL, NULL, {variant_fields.get(name, f'variant.{name}')})"
