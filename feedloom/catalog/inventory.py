"""Inventory items and stock by location. Only each variant's first record and that record's levels are used."""

from pyspark.sql import DataFrame

from feedloom.catalog.keys import VARIANT_KEY
from feedloom.functions.gid import gid_id
from feedloom.functions.sql import exprs, find_first, struct
from feedloom.functions.text import ascii_lower, compact_json, or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_first
from feedloom.sources.exports import (
    FILE_ORDER,
    LINE_KEY,
    ChildList,
    Export,
    decode_in_blocks,
    load_export,
)
from feedloom.sources.formats import INVENTORY, INVENTORY_LEVEL, INVENTORY_VARIANT

ALL_FIELDS = {kind: list(kind.fields) for kind in INVENTORY.kinds}

_PARENT_LINE_KEY = ("file_id", "variant_line")
_PRODUCT_ID = f"{gid_id('variant.product.id')} AS product_id"
_LOCATION_ID = f"coalesce({gid_id('level.location.id')}, 0)"

# Null only if the level has no "available" quantity entry.
_AVAILABLE = (
    find_first(
        "transform(level.quantities, q -> struct(q.name AS name, coalesce(q.quantity, 0) AS quantity))",
        f"q -> {ascii_lower('q.name')} = 'available'",
    )
    + ".quantity"
)
_STOCK = f"coalesce({_AVAILABLE}, 0)"
_LEVEL = struct(
    location_id=_LOCATION_ID,
    available=_AVAILABLE,
    location_name=or_empty("level.location.name"),
    service="level.location.fulfillmentService",
)
_ITEM_COLUMNS = (*VARIANT_KEY, _PRODUCT_ID, "variant.inventoryItem AS item")

# Feed field expressions over the output of ``items_with_levels`` or ``items_by_level``.
_ITEM_ID = f"coalesce({gid_id('item.id')}, 0)"
_SINGLE_SERVICE = "IF(level_count = 1, get(levels, 0).service, NULL)"
_IS_THIRD_PARTY = f"{_SINGLE_SERVICE}.handle = 'THIRD_PARTY' AND NOT {_SINGLE_SERVICE}.permitsSkuSharing"
ITEM_JSON = compact_json(
    struct(
        id=_ITEM_ID,
        sku="item.sku",
        cost="item.unitCost.amount",
        currency="item.unitCost.currencyCode",
    )
)
FULFILLMENT_SERVICE = f"IF({_IS_THIRD_PARTY}, 'THIRD_PARTY', 'manual')"
INVENTORY_MANAGEMENT = (
    f"IF(item.tracked, IF({_IS_THIRD_PARTY}, 'THIRD_PARTY', 'platform'), '')"
)


def level_json(level: str) -> str:
    """Build SQL that serializes a level as JSON. The fulfillment service is an object, or ``""`` if null."""

    def build_json(service: str) -> str:
        field_exprs = {
            name: f"{level}.{name}"
            for name in ("location_id", "available", "location_name")
        }
        return compact_json(
            struct(
                inventory_item_id=_ITEM_ID, **field_exprs, fulfillment_service=service
            )
        )

    return f"""IF({level}.service IS NULL, {build_json("''")}, {build_json(f"{level}.service")})"""


def items_with_levels(export: Export) -> DataFrame:
    """Return each variant's ``product_id``, ``item``, ``level_count`` and ``levels`` (in reverse file order).

    The export must be loaded with all fields.
    """
    variants = export.first_records(
        INVENTORY_VARIANT,
        {"levels": ChildList(INVENTORY_LEVEL, tuple(INVENTORY_LEVEL.fields), _LEVEL)},
    )
    return variants.selectExpr(
        *_ITEM_COLUMNS,
        "size(variant.levels) AS level_count",
        "reverse(variant.levels) AS levels",
        "1 AS level_no",
    )


def items_by_level(export: Export) -> DataFrame:
    """Explode :func:`items_with_levels` into one row per inventory level.

    ``levels`` holds only that level and ``level_no`` is its 1-based position. A variant without levels keeps one row.
    """
    exploded = items_with_levels(export).selectExpr(
        "*", "posexplode_outer(levels) AS (place, level)"
    )
    return exploded.selectExpr(
        "* EXCEPT (levels, level_no, place, level)",
        "IF(place IS NULL, array(), array(level)) AS levels",
        "coalesce(place, 0) + 1 AS level_no",
    )


def get_item_keys(export: Export) -> DataFrame:
    """Return only the key columns of :func:`items_with_levels`."""
    records = export.records(INVENTORY_VARIANT).selectExpr(
        *LINE_KEY, "variant_id", _PRODUCT_ID
    )
    return keep_first(records, VARIANT_KEY, FILE_ORDER).drop(*FILE_ORDER)


def get_inventory_product_ids(raw: DataFrame) -> DataFrame:
    """Return the ``product_id`` of each variant that has one."""
    records = decode_in_blocks(
        raw, INVENTORY, {INVENTORY_VARIANT: ["product"]}, [INVENTORY_VARIANT]
    )
    variants = keep_first(
        records.selectExpr(*LINE_KEY, "record_id AS variant_id", _PRODUCT_ID),
        VARIANT_KEY,
        FILE_ORDER,
    )
    return variants.where("product_id IS NOT NULL").drop(*FILE_ORDER)


def stock_levels(raw: DataFrame) -> DataFrame:
    """Return one row per inventory level with its ``location_id``, ``item`` and ``stock`` (0 if missing)."""
    export = load_export(
        raw, INVENTORY, ALL_FIELDS | {INVENTORY_VARIANT: ["inventoryItem"]}
    )
    join_key = ["shop_id", *_PARENT_LINE_KEY]
    levels = export.records(INVENTORY_LEVEL).selectExpr(
        *join_key, f"{_LOCATION_ID} AS location_id", f"{_STOCK} AS stock"
    )
    items = export.first_records(INVENTORY_VARIANT).selectExpr(
        *VARIANT_KEY,
        "variant.inventoryItem AS item",
        "file_id",
        "line_no AS variant_line",
    )
    return join_lookup(levels, items, join_key, "inner").drop(*_PARENT_LINE_KEY)


def stock_totals(raw: DataFrame) -> DataFrame:
    """Return each variant's ``level_count`` and total stock as ``level_total``, which is null if it has no levels."""
    is_level = f"kind = '{INVENTORY_LEVEL.name}'"
    totals_per_record = (
        load_export(raw, INVENTORY, {INVENTORY_LEVEL: ["quantities"]})
        .records(INVENTORY_VARIANT, INVENTORY_LEVEL)
        .groupBy(*VARIANT_KEY, *_PARENT_LINE_KEY)
        .agg(
            *exprs(
                f"count_if({is_level}) AS level_count",
                f"sum(IF({is_level}, {_STOCK}, NULL)) AS level_total",
            )
        )
    )
    return keep_first(totals_per_record, VARIANT_KEY, _PARENT_LINE_KEY).drop(
        *_PARENT_LINE_KEY
    )
