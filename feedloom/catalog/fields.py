"""Feed field definitions for products and variants.

Each field is a SQL expression over a row with ``product_id``, ``variant_id``, the structs ``product``, ``variant``,
``shop`` and ``settings``, and the ``indexed_urls`` for the variant's color. Null represents an empty cell.
"""

import re
from collections.abc import Iterable

from feedloom.functions import commerce
from feedloom.functions.gid import gid_id, build_gid
from feedloom.functions.naming import option_column
from feedloom.functions.numbers import format_decimal
from feedloom.functions.sql import last_wins_map, struct
from feedloom.functions.text import ascii_lower, format_boolean, compact_json, or_empty

_WEIGHT = format_decimal("variant.inventoryItem.measurement.weight.value")
_WEIGHT_UNIT = commerce.weight_unit("variant.inventoryItem.measurement.weight.unit")
_SOLD_OUT = commerce.is_sold_out(
    "variant.inventoryItem.tracked",
    "variant.inventoryQuantity",
    "variant.inventoryPolicy",
)
_REQUESTED_PRICES = """filter(
    variant.presentmentPrices,
    p -> size(settings.currencies) = 0 OR array_contains(settings.currencies, p.price.currencyCode))"""


def _option(name: str) -> str:
    return commerce.find_option("variant.selectedOptions", name) + ".value"


IS_OUT_OF_STOCK = f"(variant.availableForSale <=> false OR {_SOLD_OUT})"

# The variant's options as a map from column name to value.
OPTION_CELLS = last_wins_map(
    f"transform(variant.selectedOptions, o -> {struct(key=option_column('o.name'), value=or_empty('o.value'))})"
)

PRODUCT_FIELDS = {
    "product_id": "product_id",
    "parent_title": "product.title",
    "description": "product.descriptionHtml",
    "brand": "product.vendor",
    "product_type": "product.productType",
    "tags": "array_join(product.tags, ', ')",
    "published_status": commerce.published_status("product.publishedAt"),
    "image_link": "product.firstUrl",
    "additional_image_link": commerce.join_links("product.urls"),
    "publications": f"IF(size(product.publications) > 0, {compact_json('product.publications')}, NULL)",
    "body_html": "product.descriptionHtml",
    "parent_created_at": "product.createdAt",
    "parent_updated_at": "product.updatedAt",
    "parent_admin_graphql_api_id": build_gid("Product", "product_id"),
}

VARIANT_FIELDS = {
    "child_title": "variant.title",
    "gtin": "variant.barcode",
    "sku": "variant.sku",
    "created_at": "variant.createdAt",
    "price": commerce.regular_price(
        "variant.price", "variant.compareAtPrice", "settings.compare_price_override"
    ),
    "price_without_override": "variant.price",
    "sale_price": commerce.sale_price("variant.price", "variant.compareAtPrice"),
    "presentment_prices": commerce.presentment_json(_REQUESTED_PRICES),
    "availability": commerce.availability(IS_OUT_OF_STOCK),
    "inventory_item_id": gid_id("variant.inventoryItem.id"),
    "inventory_quantity": "variant.inventoryQuantity",
    "inventory_policy": ascii_lower("variant.inventoryPolicy"),
    # These two fields are not in the product export; the inventory module populates them.
    "inventory_management": "NULL",
    "fulfillment_service": "NULL",
    "weight": _WEIGHT,
    "weight_unit": _WEIGHT_UNIT,
    "shipping_weight": commerce.shipping_weight(_WEIGHT, _WEIGHT_UNIT),
    "requires_shipping": format_boolean("variant.inventoryItem.requiresShipping"),
    "taxable": format_boolean("variant.taxable"),
    "link": commerce.variant_link("shop.host", "product.handle", "variant_id"),
    "gmc_transition_id": commerce.transition_id(
        "shop.country_code", "product_id", "variant_id"
    ),
    "color": _option("color"),
    "size": _option("size"),
    "material": _option("material"),
    "variant_names": commerce.options_json("variant.selectedOptions"),
    "image_link": "variant.image.url",
    "additional_variant_image_link": commerce.color_image_links(
        "variant.image.url", "product.pictures", _option("color"), "indexed_urls"
    ),
}


def feed_field_expr(name: str) -> str | None:
    """Build SQL for a feed field. Variant fields fall back to the product's value for products without variants."""
    product_expr = PRODUCT_FIELDS.get(name)
    if name not in VARIANT_FIELDS:
        return product_expr
    return f"IF(variant_id IS NULL, {product_expr or 'NULL'}, {VARIANT_FIELDS[name]})"


def get_referenced_fields(expressions: Iterable[str], struct_name: str) -> list[str]:
    """Return the fields of ``struct_name`` that the expressions reference and that therefore need decoding."""
    return sorted(
        {
            name
            for sql in expressions
            for name in re.findall(rf"(?<![\w.]){struct_name}\.(\w+)", sql)
        }
    )
