"""Run jobs on small synthetic datasets and compare with expected rows derived by hand from each job's specification."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from feedloom.registry import discover_jobs
from tests.support import (
    NOON,
    REQUIRED_OPTIONS,
    collect_multiset,
    category_node,
    make_export_rows,
    fetch,
    gid,
    pairs,
    presentment,
    product,
    record,
    variant,
    write_tables,
)

EXAMPLES: dict[str, tuple[str, list[tuple], dict]] = {}
DAY = "2024-01-01T00:00:00Z"


def example(
    job_name: str, columns: str, expected_rows: list[tuple], **tables: list[dict]
) -> None:
    EXAMPLES[job_name] = columns, expected_rows, tables


def level(
    location_id: int, quantity: int | None, name: str = "Available", **location_fields
) -> dict:
    location = {"id": gid("Location", location_id), **location_fields}
    return record(
        "InventoryLevel",
        1,
        location=location,
        quantities=[{"name": name, "quantity": quantity}],
    )


def make_metafield(
    key: str, value: str | None = "v", namespace: str | None = "n", **fields
) -> dict:
    return record("Metafield", 1, key=key, value=value, namespace=namespace, **fields)


def make_image(url: str, alt_text: str | None = None) -> dict:
    return record("MediaImage", 1, preview={"image": {"url": url, "altText": alt_text}})


def collection(collection_id: int, *product_ids: int, **fields) -> list[dict]:
    parent = record("Collection", collection_id, **fields)
    return [parent, *(product(n, __parentId=parent["id"]) for n in product_ids)]


def make_translated_product(product_id: int, *entries: tuple) -> dict:
    return product(
        product_id,
        translations=[
            dict(zip(("locale", "key", "value"), entry, strict=True))
            for entry in entries
        ],
    )


def market(*prices: tuple[int, str], **export_kwargs) -> list[dict]:
    lines = (
        variant(
            n, contextualPricing={"price": {"amount": amount, "currencyCode": "EUR"}}
        )
        for n, amount in prices
    )
    return [
        row | {"country": "CA"} for row in make_export_rows(*lines, **export_kwargs)
    ]


def request(
    request_id: int, options: dict | None = None, filters: dict | None = None, **fields
) -> dict:
    params = {
        "connection_info": pairs(**REQUIRED_OPTIONS | (options or {})),
        "product_filters": pairs(**filters or {}),
    }
    return {
        "request_id": request_id,
        "shop_id": 1,
        "requested_at": NOON,
        **params,
        **fields,
    }


def poll(
    file_id: int, status: str, offset_seconds: float = 0, count: int | None = None
) -> dict:
    poll_fields = {
        "polled_at": NOON + timedelta(seconds=offset_seconds),
        "object_count": count,
    }
    return {
        "file_id": file_id,
        "shop_id": 1,
        "data_type": "products",
        "status": status,
        **poll_fields,
    }


def shop(shop_id: int, name: str = "a-shop", **fields) -> dict:
    return {"shop_id": shop_id, "shop_name": name, **fields}


def make_inventory_level_json(
    location_id: int, available: str, service: str = '""'
) -> str:
    ids = f'"inventory_item_id":0,"location_id":{location_id}'
    return f'{{{ids},"available":{available},"location_name":"","fulfillment_service":{service}}}'


TRACKED = {"tracked": True}
THIRD_PARTY_SERVICE = {"handle": "THIRD_PARTY", "permitsSkuSharing": False}
THIRD_PARTY_SERVICE_JSON = '{"handle":"THIRD_PARTY","inventoryManagement":null,"permitsSkuSharing":false,"serviceName":null,"type":null}'
STOCK_EXPORT = make_export_rows(
    variant(1),
    *(
        variant(2, inventoryItem=TRACKED, product={"id": gid("Product", 7)}),
        level(5, None),
        level(6, 9, "on_hand"),
    ),
    *(
        variant(3, inventoryItem=TRACKED),
        level(5, 4, fulfillmentService=THIRD_PARTY_SERVICE),
    ),
    *(variant(1), level(8, 1)),
)

example(
    "inventory_feed",
    "id item_group_id fulfillment_service inventory_management inventory_level",
    [
        ("1", "", "manual", "", "[[]]"),
        (
            "2",
            "7",
            "manual",
            "platform",
            f"[{make_inventory_level_json(6, 'null')},{make_inventory_level_json(5, '0')}]",
        ),
        (
            "3",
            "",
            "THIRD_PARTY",
            "THIRD_PARTY",
            f"[{make_inventory_level_json(5, '4', THIRD_PARTY_SERVICE_JSON)}]",
        ),
    ],
    inventory_lines=STOCK_EXPORT,
)
# Here and below, a second shop uses the same file id as the first.
example(
    "location_feed",
    "shop_id id level_no parent_title price inventory_level",
    [
        (1, "1", 1, "", "", "[]"),
        (1, "2", 1, "Boot", "5", make_inventory_level_json(6, "null")),
        (1, "2", 2, "Boot", "5", make_inventory_level_json(5, "0")),
        (
            1,
            "3",
            1,
            "",
            "",
            make_inventory_level_json(5, "4", THIRD_PARTY_SERVICE_JSON),
        ),
        (2, "1", 1, "", "", make_inventory_level_json(9, "2")),
    ],
    inventory_lines=STOCK_EXPORT + make_export_rows(variant(1), level(9, 2), shop_id=2),
    product_lines=make_export_rows(
        product(7, title="Boot"), variant(2, price="5"), variant(4)
    ),
)
TRACKED_WITH_COST = {
    "tracked": True,
    "unitCost": {"amount": "2.5", "currencyCode": "EUR"},
}
example(
    "location_stock_value",
    "*",
    [(1, 5, "EUR", 2, 1, 3, Decimal("7.5")), (2, 9, "", 1, 0, 2, 0)],
    inventory_lines=make_export_rows(
        variant(1, inventoryItem=TRACKED_WITH_COST),
        level(5, 3),
        level(5, -1),
        variant(2),
        level(5, 8),
    )
    + make_export_rows(variant(1, inventoryItem=TRACKED), level(9, 2), shop_id=2),
)
example(
    "inventory_reconciliation",
    "variant_id exported_quantity level_count level_total verdict",
    [(1, 1, 0, None, "no_levels"), (2, None, 2, 0, "equal"), (3, 5, 1, 4, "different")]
    + [(4, None, 0, None, "only_products"), (5, None, 0, None, "only_inventory")],
    inventory_lines=STOCK_EXPORT + make_export_rows(variant(5), file_id=2),
    product_lines=make_export_rows(
        product(7),
        variant(1, inventoryQuantity=1),
        variant(2),
        variant(3, inventoryQuantity=5),
        variant(4),
    ),
)
example(
    "variant_availability",
    "variant_id availability inventory_quantity inventory_policy",
    [
        (1, "out of stock", "", "deny"),
        (2, "in stock", "-2", "continue"),
        (3, "in stock", "0", "deny"),
    ]
    + [(4, "out of stock", "5", ""), (5, "in stock", "1", "deny")],
    product_lines=make_export_rows(
        product(1),
        variant(1, inventoryItem=TRACKED, inventoryPolicy="Deny"),
        variant(
            2, inventoryItem=TRACKED, inventoryPolicy="CONTINUE", inventoryQuantity=-2
        ),
        variant(3, inventoryPolicy="DENY", inventoryQuantity=0),
        variant(4, availableForSale=False, inventoryQuantity=5),
        variant(5, inventoryItem=TRACKED, inventoryPolicy="DENY", inventoryQuantity=1),
    ),
)
example(
    "variant_prices",
    "*",
    [(1, 1, "0.00", "5.50", "5.50"), (1, 2, "", "", ""), (1, 3, "7", "", "7")],
    product_lines=make_export_rows(
        *(product(1), variant(1, price="5.50", compareAtPrice="0.00")),
        *(variant(2, compareAtPrice="9"), variant(3, price="7")),
    ),
)
example(
    "variant_shipping",
    "*",
    [
        (1, 1, "2.0", "lb", "2.0 lb", "true", "false"),
        (1, 2, "0.25", "", "0.25", "false", "true"),
    ],
    product_lines=make_export_rows(
        product(1),
        variant(
            1,
            inventoryItem={
                "requiresShipping": True,
                "measurement": {"weight": {"value": 2, "unit": "POUNDS"}},
            },
        ),
        variant(
            2,
            taxable=True,
            inventoryItem={"measurement": {"weight": {"value": 0.25, "unit": "grams"}}},
        ),
    ),
)

OPTIONS_EXPORT = make_export_rows(
    product(
        1,
        options=[
            {"name": "COLOR", "position": 2, "values": ["Blue", "Red", "Green", "Red"]},
            {"position": 1},
        ],
    ),
    *(make_image("a", "layeRED"), make_image("b"), make_image("own", "RED")),
    variant(
        1,
        image={"url": "own"},
        selectedOptions=pairs(Color="Blue", Colour="x", color=" Red ", Size=None),
    ),
    make_image("of-the-variant", "red"),
    variant(2),
)
example(
    "variant_options",
    "variant_id color size variant_names",
    [
        (1, " Red ", "", '{"Color":"Blue","Colour":"x","color":" Red ","Size":null}'),
        (2, "", "", "{}"),
    ],
    product_lines=OPTIONS_EXPORT,
)
example(
    "variant_images",
    "*",
    [(1, 1, "own", "own,a"), (1, 2, "", "a,b,own")],
    product_lines=OPTIONS_EXPORT,
)
example(
    "product_feed",
    "id additional_variant_image_link",
    [("1", "own,a"), ("2", "a,b,own")],
    product_lines=OPTIONS_EXPORT,
)
example(
    "option_split_feed",
    "*",
    [
        (1, 1, "variant_color", " Red "),
        (1, 1, "variant_colour", "x"),
        (1, 1, "variant_size", ""),
    ],
    product_lines=OPTIONS_EXPORT,
)
example(
    "product_option_values",
    "option_name option_position unused_values",
    [("color", 2, ("Red", "Green", "Red"))],
    product_lines=OPTIONS_EXPORT,
)
example(
    "product_attributes",
    "parent_title brand tags published_status image_link additional_image_link publications",
    [
        (
            "Boot",
            "",
            "b, a",
            "published",
            "",
            "x,x",
            '[{"catalog":null,"id":"gid://platform/Channel/3","name":"Wéb"}]',
        )
    ],
    product_lines=make_export_rows(
        product(1, title="Boot", tags=["b", "a"], publishedAt=DAY),
        *(
            make_image(""),
            make_image("x"),
            make_image("x"),
            {"publication": {"id": gid("Channel", 3), "name": "Wéb"}},
        ),
        *(variant(1), make_image("y"), product(1, title="Later")),
    ),
)
example(
    "feed_quality_issues",
    "shop_id variant_id issue",
    [(1, 2, "bad_gtin"), (1, 2, "sale_not_lower"), (1, 2, "no_weight")]
    + [
        (2, 1, issue) for issue in ("no_gtin", "no_price", "no_image", "no_description")
    ],
    product_lines=make_export_rows(
        *(
            product(9),
            product(1, descriptionHtml="d"),
            make_image("x"),
            variant(1, barcode="96385074", price="1"),
        ),
        variant(
            2,
            barcode="96385075",
            price="10",
            compareAtPrice="9",
            inventoryItem={"requiresShipping": True},
        ),
    )
    + make_export_rows(
        product(1),
        product(1),
        make_image("of-a-later-line"),
        variant(1, price="0.00"),
        shop_id=2,
    ),
)
example(
    "duplicate_skus",
    "*",
    [(1, "ab", 3, 2, 1, 2)],
    product_lines=make_export_rows(
        *(
            product(1),
            variant(3, sku=" AB", price="1.0"),
            variant(2, sku="ab", price="1"),
            variant(5, sku="c"),
        ),
        *(
            product(2),
            variant(4, sku="aB ", price=""),
            variant(5, sku="c"),
            variant(6, sku=" "),
            variant(7, sku=""),
        ),
    ),
)
example(
    "price_outliers",
    "variant_id price median_price group_size",
    [(1, Decimal("0.99"), 10, 6), (6, Decimal("100.01"), 10, 6)],
    product_lines=make_export_rows(
        product(1),
        *(
            variant(n, price=price)
            for n, price in enumerate(
                ["0.99", "1", "10", "20", "100", "100.01", "0"], 1
            )
        ),
    ),
)
example(
    "barcode_product_groups",
    "*",
    [(1, 2, 2, 1, 3, 2), (1, 3, 2, 1, 3, 2), (2, 1, 2, 1, 3, 2), (1, 4, 1, 4, 1, 1)],
    product_lines=make_export_rows(
        *(
            product(2),
            variant(1, barcode="11111111"),
            variant(2, barcode="22222222"),
            variant(3, barcode="00000000"),
        ),
        *(
            product(3),
            variant(4, barcode="000011111111"),
            product(4),
            variant(5, barcode="00000000"),
        ),
    )
    + make_export_rows(product(1), variant(1, barcode="22222222"), shop_id=2),
)
example(
    "frequent_tags",
    "*",
    [("sale", 3, 300)],
    product_lines=make_export_rows(
        *(product(n, tags=[" Sale", "sale", " ", f"rare{n}"]) for n in (1, 2, 3)),
        *map(product, range(4, 301)),
    ),
)
example(
    "feed_tsv_gzip",
    "record_no record_text",
    [
        (
            0,
            '"id"\t"item_group_id"\t"parent_title"\t"description"\t"brand"\t"child_title"\t"sku"',
        ),
        (1, '\t"9"\t\t\t\t\t'),
        (2, '"3"\t"10"\t"a  \\"b\\\\"\t\t\t\t'),
    ],
    product_lines=make_export_rows(
        product(10, title='a\t\n"b\\'), variant(3), product(9)
    ),
)

METAFIELDS_EXPORT = make_export_rows(
    *(
        product(1),
        make_metafield("Fit-X", None, "feed-app"),
        make_metafield("fit_x", "2"),
        variant(5),
        variant(6),
    ),
    *(make_metafield("a.b", "3", "feed-app"), product(2)),
)
example(
    "metafield_feed",
    "id item_group_id variant_meta from_json(product_meta,'ARRAY<STRUCT<key:STRING>>').key",
    [
        ("5", "1", "[]", ("fit_x", "Fit-X")),
        (
            "6",
            "1",
            '[{"key":"a.b","value":"3","namespace":"feed-app","description":""}]',
            ("fit_x", "Fit-X"),
        ),
        ("", "2", "", ()),
    ],
    metafield_lines=METAFIELDS_EXPORT,
)
example(
    "namespace_metafields",
    "line_no variant_id column_name meta_value",
    [
        (2, None, "parent_meta_feedapp_fit_x", None),
        (6, 6, "variant_meta_feedapp_ab", "3"),
    ],
    metafield_lines=METAFIELDS_EXPORT,
)
example(
    "metafield_name_clashes",
    "*",
    [(1, "parent_meta_fit_x", 2, 1, 1)],
    metafield_lines=METAFIELDS_EXPORT,
)
example(
    "metafield_maps",
    "owner_id key_count attributes",
    [
        (
            1,
            1,
            r'{"parent_meta_n_k":"{\"value\":\"last\",\"namespace\":\"n\",\"description\":\"\"}"}',
        )
    ],
    metafield_lines=make_export_rows(
        product(1), make_metafield("k", "first"), make_metafield("K", "last")
    ),
)

TRANSLATIONS_EXPORT = make_export_rows(
    make_translated_product(1, ("pt-BR", "meta-title", "x"), ("fr", "title", "Botte")),
    make_translated_product(2, ("fr", "title", "Gant"), ("fr", "title", None)),
    make_translated_product(9, ("fr", "title", " ")),
    make_translated_product(3),
)
example(
    "translation_feed",
    "product_id column_name cell",
    [
        (1, "ptBR_metatitle", "x"),
        (1, "fr_title", "Botte"),
        (2, "fr_title", ""),
        (9, "fr_title", " "),
    ],
    translation_lines=TRANSLATIONS_EXPORT,
)
example(
    "translation_coverage",
    "*",
    [(1, "fr", "title", 4, 1, 1, 0.25), (1, "pt-BR", "meta-title", 4, 1, 0, 0.25)],
    translation_lines=TRANSLATIONS_EXPORT,
    product_lines=make_export_rows(*map(product, (1, 2, 3, 4))),
)
example(
    "discovered_columns",
    "source column_name column_no",
    [
        ("option", "variant_color", 1),
        ("option", "variant_colour", 2),
        ("option", "variant_size", 3),
    ]
    + [("meta", "parent_meta_fit_x", 1), ("meta", "variant_meta_ab", 2)]
    + [("translation", "ptBR_metatitle", 1), ("translation", "fr_title", 2)],
    product_lines=OPTIONS_EXPORT,
    metafield_lines=METAFIELDS_EXPORT,
    translation_lines=TRANSLATIONS_EXPORT,
)
example(
    "localized_market_feed",
    "*",
    [
        (1, 1, 1, "Botte", True, "7.00", "EUR", True),
        (1, 2, 2, "Glove", False, "4", "", False),
    ],
    product_lines=make_export_rows(
        *(
            product(1, publishedAt=DAY),
            variant(1),
            product(2, title="Glove", publishedAt=DAY),
            variant(2, price="4"),
        ),
        *(product(3), variant(3)),
    ),
    translation_lines=TRANSLATIONS_EXPORT,
    price_lines=market((1, "6"), (1, "7.00"), (2, "5"), (2, "")),
)
example(
    "market_price_gaps",
    "shop_id variant_id gap",
    [(1, 2, Decimal("-1.01"))],
    product_lines=make_export_rows(
        product(1),
        variant(1),
        presentment(1, "100"),
        presentment(1, "5"),
        variant(2),
        presentment(2, "100"),
    )
    + make_export_rows(
        product(1),
        product(2),
        variant(1),
        product(3),
        variant(1),
        presentment(1, "1"),
        shop_id=2,
    ),
    price_lines=market((1, "101"), (2, "98.99")) + market((1, "50"), shop_id=2),
)

COLLECTIONS_EXPORT = make_export_rows(
    *collection(20, 1, 2, 3, 1, title="Old"),
    *collection(10, 1, 2, handle="h"),
    *collection(30, 3, ruleSet={}, title="Smart"),
    make_metafield("k", None, __parentId=gid("Collection", 30)),
    *collection(20, title="A|B"),
    *collection(40),
)
example(
    "collection_feed",
    "item_group_id custom_collections_handle custom_collections_title custom_collections_meta smart_collections_meta",
    [
        ("1", "|h", "A|B|", '{"20":[],"10":[]}', "[]"),
        ("2", "|h", "A|B|", '{"20":[],"10":[]}', "[]"),
        (
            "3",
            "",
            "A|B",
            '{"20":[]}',
            '{"30":[{"key":"k","value":"","namespace":"n","description":""}]}',
        ),
    ],
    collection_lines=COLLECTIONS_EXPORT,
)
example(
    "collection_overlap",
    "*",
    [(1, 10, 20, 2, 3, 2, 2 / 3)],
    collection_lines=COLLECTIONS_EXPORT,
)
example(
    "related_products",
    "product_id place related_id shared_count",
    [
        (1, 1, 2, 2),
        (1, 2, 3, 1),
        (2, 1, 1, 2),
        (2, 2, 3, 1),
        (3, 1, 1, 1),
        (3, 2, 2, 1),
    ],
    collection_lines=COLLECTIONS_EXPORT,
)
example(
    "collection_summary",
    "collection_id kind member_count known_count in_stock_count min_price max_price",
    [(10, "custom", 2, 2, 1, 9, 10), (20, "custom", 3, 2, 1, 9, 10)]
    + [(30, "smart", 1, 0, 0, None, None), (40, "custom", 0, 0, 0, None, None)],
    collection_lines=COLLECTIONS_EXPORT,
    product_lines=make_export_rows(
        product(1),
        variant(1, price="10"),
        product(2),
        variant(2, price="9", availableForSale=False),
    ),
)
example(
    "module_coverage",
    "module listed_count lost_count unknown_count",
    [
        ("products", 2, 0, 0),
        ("meta", 2, 1, 1),
        ("inventory_item", 1, 1, 0),
        ("translations", 3, 1, 2),
    ]
    + [("collections", 3, 1, 2)],
    product_lines=make_export_rows(product(1), product(7), product(7)),
    metafield_lines=METAFIELDS_EXPORT,
    inventory_lines=STOCK_EXPORT,
    translation_lines=TRANSLATIONS_EXPORT,
    collection_lines=COLLECTIONS_EXPORT,
)
example(
    "category_rollup",
    "*",
    [(0, "", 1, 1, 1), (1, "A", 2, 1, 1), (2, "A > B", 1, 1, 1)],
    product_lines=make_export_rows(product(1), variant(1), variant(2), variant(3)),
    category_nodes=[
        category_node(index, variant(n)["id"], path)
        for index, (n, path) in enumerate(
            [(1, "Old"), (1, "A > B"), (2, "A"), (3, "Old"), (3, None), (4, "Z")]
        )
    ],
)

# The "{" line is intentionally truncated JSON.
MESSY_EXPORT = make_export_rows(
    *(
        variant(8),
        product(1),
        variant(2, __parentId=gid("Product", 9)),
        product(1),
        product(1, title="x"),
    ),
    *(record("Video", 1), "{", {"__parentId": gid("Product", 1)}, make_image("a")),
)
example(
    "line_quarantine",
    "shop_id line_no reason",
    [(1, 1, "orphan"), (1, 7, "bad_json")],
    product_lines=MESSY_EXPORT
    + make_export_rows(*map(product, range(1, 9)), shop_id=2),
)
example(
    "parent_link_mismatches",
    "*",
    [("product_lines", 1, 1, 3, "product", 1, "product", 9)],
    product_lines=MESSY_EXPORT * 2,
)
example(
    "duplicate_records",
    "*",
    [(1, "Product", 1, 3, 1, 1, 2)],
    product_lines=MESSY_EXPORT * 2,
)
example(
    "pull_statistics",
    "*",
    [(1, "products", 3, 1, 1, 2), (1, "categories", 0, 1, 0, 1)],
    product_lines=MESSY_EXPORT * 2,
    category_nodes=[category_node(1, variant(1)["id"]), category_node(2, "7")] * 2,
)
example(
    "export_module_statistics",
    "*",
    [
        (1, 1, "products", 9, 3, 1, 1, 1, 1, 2),
        (1, 1, "translations", 0, 0, 0, 0, 0, 0, 0),
    ],
    product_lines=MESSY_EXPORT * 2,
    export_requests=[request(1, {"data_types": "translations,products"})],
)
example(
    "file_completeness",
    "file_id lines_found lines_reported verdict",
    [
        (1, 1, 1, "complete"),
        (2, 1, 2, "short"),
        (3, 1, 0, "long"),
        (4, 1, None, "unreported"),
    ]
    + [(5, 1, None, "not_completed"), (6, 0, 3, "missing")],
    product_lines=[
        row for n in range(1, 6) for row in make_export_rows("{", file_id=n) * 2
    ],
    export_polls=[
        poll(n, "COMPLETED", count=count)
        for n, count in {1: 1, 2: 2, 3: 0, 4: None, 6: 3}.items()
    ]
    + [poll(1, "COMPLETED", 5, count=9), poll(5, "RUNNING", count=1)],
)
example(
    "strict_catalog_feed",
    "shop_id id product_id parent_title smart_collections_id product_meta variant_meta refused_files",
    [(1, "4", "1", "sound", "", "[]", "[]", 1), (1, "", "3", "", "30", "[]", "", 1)],
    product_lines=MESSY_EXPORT
    + make_export_rows(product(1, title="sound"), variant(4), product(3), file_id=2)
    + make_export_rows(product(1), shop_id=2, file_id=3),
    collection_lines=COLLECTIONS_EXPORT,
    metafield_lines=make_export_rows(make_metafield("orphan"), shop_id=2),
)

TIMESTAMPED_EXPORT = make_export_rows(
    product(
        1,
        createdAt="2023-12-01T00:00:00Z",
        publishedAt=DAY,
        updatedAt=DAY,
        handle="a",
        status="ACTIVE",
    ),
    *(variant(20), variant(3)),
    product(
        2,
        createdAt="2024-02-29T00:00:00Z",
        publishedAt=DAY,
        handle="b",
        status="DRAFT",
        title="Two",
    ),
    product(3, createdAt="2023-01-01T00:00:00Z", handle="b", status="DRAFT"),
    variant(4),
    *(
        product(n, publishedAt=DAY, handle=handle, status="DRAFT")
        for n, handle in enumerate("cbbb", 4)
    ),
)
FILTER_REQUESTS = [request(1, filters={"title": "x"}), request(3)]
FILTER_REQUESTS.append(
    request(
        2,
        filters={
            "ids": "1, 2,3,4,6,7,2",
            "handle": "a,b",
            "status": "draft",
            "limit": "2",
        },
    )
)
example(
    "filtered_products",
    "*",
    [(1, 2, 2, "Two"), (1, 6, 2, None)],
    product_lines=TIMESTAMPED_EXPORT,
    export_requests=FILTER_REQUESTS,
)
example(
    "filtered_product_feed",
    "item_group_id",
    [("2",), ("6",)],
    product_lines=TIMESTAMPED_EXPORT,
    export_requests=FILTER_REQUESTS,
)
example(
    "filter_override_counts",
    "*",
    [(1, "kept", 2, 2), (1, "replaced", 1, 1), (1, "removed", 3, 3)],
    product_lines=TIMESTAMPED_EXPORT,
)
example(
    "requested_product_lookup",
    "*",
    [
        (1, 1, True, None, (3, 20)),
        (1, 2, True, "Two", ()),
        (1, 99, False, None, ()),
        (2, 1, False, None, ()),
    ],
    product_lines=TIMESTAMPED_EXPORT,
    export_requests=[
        request(1, filters={"ids": "01, 1,2,x,99"}),
        request(2, filters={"ids": "1"}, shop_id=None),
    ],
)
example(
    "created_range_chunks",
    "chunk_no range_end product_count variant_count",
    [(1, datetime(2024, 2, 29), 1, 2), (2, datetime(2024, 4, 1), 1, 0)],
    product_lines=TIMESTAMPED_EXPORT,
    shops=[
        shop(1, created_at=datetime(2023, 12, 1)),
        shop(2, created_at=datetime(2024, 4, 1)),
    ],
)
example(
    "shop_summary",
    "*",
    [
        (1, "a.example", None, 7, 6, 5, 3, 2, datetime(2024, 1, 1), False),
        (2, None, None, 0, 0, 0, 0, 0, None, False),
    ],
    product_lines=TIMESTAMPED_EXPORT,
    shops=[shop(1, domain="a.example"), shop(2)],
)
example(
    "adaptive_range_chunks",
    "second(range_start) second(range_end) depth product_count oversized",
    [(0, 1, 2, 11, True), (2, 4, 1, 1, False)],
    product_lines=make_export_rows(
        *(product(n, createdAt=DAY) for n in range(1, 12)),
        product(12, createdAt="2024-01-01T00:00:03Z"),
        product(13),
    ),
)
example(
    "newest_products_page",
    "place product_id",
    [(21, 2), (22, 1), (23, 50)],
    product_lines=make_export_rows(
        *(product(n, createdAt=DAY, status="ACTIVE") for n in range(1, 23)),
        *(product(50, status="ACTIVE"), product(60, createdAt=DAY, status="active")),
    ),
)
example(
    "shop_tax_rates",
    "*",
    [
        (
            1,
            '{"US":{"name":"New","tax":0.0,"provinces":[]},"CA":{"name":"","tax":0.05,"provinces":[]}}',
        ),
        (2, "[]"),
    ],
    shops=[shop(1), shop(2)],
    tax_countries=[
        {"country_id": n, "shop_id": 1, "code": code, "name": name, "tax": tax}
        for n, (code, name, tax) in enumerate(
            [
                ("US", "Old", 0.1),
                ("CA", None, 0.05),
                ("US", "New", 0.0),
                ("us", "x", 0.2),
                ("CA", "x", None),
            ]
        )
    ],
)
example(
    "request_validation",
    "*",
    [
        (1, True, "", ""),
        (2, False, "client,token,product_filters,request_type", "Ids"),
        (3, False, "data_types", ""),
    ],
    export_requests=[
        request(1, {"client": "platform", "meta": " ON "}),
        request(
            2,
            {"client": "platform", "oauth_token": "", "password": "x"},
            {"Ids": "1"},
            request_type="put",
        ),
        request(3, {"data_types": "products,"}),
    ],
)
example(
    "request_settings",
    "modules driver with_levels with_collection_meta compare_price_override extra_parent_fields",
    [
        ("collections,products", "products", False, True, False, ("a", "b")),
        ("", "", True, False, True, ()),
    ],
    export_requests=[
        request(
            1,
            {
                "collections_meta": "yes",
                "compare_price_override": "2",
                "extra_parent_fields": " a,,b",
            },
        ),
        request(2, {"data_types": "inventory_level, meta"}),
    ],
)
example(
    "requested_feed_headers",
    "column_no column_name",
    list(
        enumerate(
            [
                "id",
                "item_group_id",
                "fr_title",
                "sku",
                "Fit",
                "tax_rates",
                "presentment_prices",
            ],
            1,
        )
    ),
    translation_lines=TRANSLATIONS_EXPORT,
    export_requests=[
        request(
            1,
            {
                "data_types": "translations,products",
                "translations_locale": "fr",
                "tax_rates": " ,",
            }
            | {"extra_variant_fields": "Fit,sku"},
            {"fields": "sku, id"},
        )
    ],
)
example(
    "request_dispatch",
    "*",
    [
        (1, 1, "superseded", None, None),
        (2, 1, "exported", None, 8),
        (3, 1, "listed", 7, None),
    ]
    + [
        (4, 1, "no_country", None, None),
        (5, 1, "invalid", None, None),
        (6, None, "unknown_shop", None, None),
    ],
    product_lines=TIMESTAMPED_EXPORT,
    shops=[shop(1), shop(2, "twin"), shop(3, "twin")],
    export_requests=[
        *(request(1), request(2, shop_id=9), request(3, request_type="list")),
        *(
            request(4, {"use_gmc_transition_id": "1"}),
            request(5, {"protocol": "x"}),
            request(6, {"shop_name": "twin"}),
        ),
    ],
)
example(
    "request_export_age",
    "request_id module file_id age_seconds",
    [(1, "products", 2, 59), (1, "meta", None, None), (2, "products", 5, 0)],
    export_requests=[
        request(1, {"meta": "1"}),
        request(2, requested_at=NOON + timedelta(seconds=1)),
    ]
    * 2,
    export_polls=[
        *(
            poll(1, "COMPLETED", -59.9),
            poll(2, "COMPLETED", -59.9),
            poll(3, "COMPLETED", -500),
        ),
        *(poll(4, "FAILED", -9), poll(4, "COMPLETED", -8), poll(5, "COMPLETED", 1)),
    ],
)
example(
    "legacy_v2_feed",
    "item_group_id parent_title id gtin weight taxable image_link additional_image_link",
    [
        ("1", "New", "7", "123", "2.0", "false", "b", "a@@@b@@@a"),
        ("2", "", "", "", "", "", "", ""),
    ],
    paged_products=[
        fetch(1, {"id": 6}, title="Old"),
        fetch(
            2,
            {"id": 7, "barcode": "123", "weight": 2.0, "taxable": False},
            title="New",
            images=[
                {"src": "", "variant_ids": [7]},
                {"src": "a"},
                {"src": "b", "variant_ids": [8, 7]},
                {"src": "a"},
            ],
        ),
        fetch(3, product_id=2),
    ],
)
example(
    "legacy_feed_migration",
    "item_group_id id column_name difference old_value new_value",
    [
        ("1", "", "parent_title", "changed", "boot", "Boot"),
        ("1", "", "brand", "emptied", "Acme", ""),
    ]
    + [("1", "", "tags", "filled", "", "x"), ("1", "", "image_link", "filled", "", "a")]
    + [("2", "7", "", "only_old", None, None), ("3", "", "", "only_new", None, None)],
    paged_products=[
        fetch(1, title="boot", vendor="Acme", images=[{"src": "a"}, {"src": "b"}]),
        fetch(2, {"id": 7}, product_id=2),
    ],
    product_lines=make_export_rows(
        product(1, title="Boot", tags=["x"]),
        make_image("a"),
        make_image("b"),
        product(3, title="N"),
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples in a thread pool, since query planning dominates the runtime on such small inputs."""
    jobs = discover_jobs()
    pool = ThreadPoolExecutor(max_workers=5)

    def run_example(name, input_dir):
        columns, _, tables = EXAMPLES[name]
        return collect_multiset(
            jobs[name](spark, write_tables(input_dir, **tables)).selectExpr(
                *columns.split()
            )
        )

    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == Counter(EXAMPLES[name][1])
