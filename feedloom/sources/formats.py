"""The platform's export formats: their record kinds, field schemas and ownership hierarchy."""

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Kind:
    """A record type within an export.

    ``name`` is the TYPE in its gid, ``column`` is the struct column that holds its decoded fields, and ``fields`` is
    its schema. ``owners`` lists the kinds it can belong to, innermost first, and is empty for top-level kinds.
    """

    name: str
    column: str
    fields: dict[str, str] = field(default_factory=dict, compare=False)
    owners: tuple["Kind", ...] = field(default=(), compare=False)


@dataclass(frozen=True)
class ExportFormat:
    """The format of an export. ``nesting`` lists the kinds that own subsequent lines, outermost first."""

    table: str
    data_type: str
    kinds: tuple[Kind, ...] = ()
    nesting: tuple[Kind, ...] = ()
    max_line_bytes: int = 1_310_700


_MONEY = "STRUCT<amount: STRING, currencyCode: STRING>"
_IMAGE = "STRUCT<altText: STRING, height: INT, width: INT, url: STRING>"
_INVENTORY_ITEM = (
    "STRUCT<id: STRING, measurement: STRUCT<weight: STRUCT<unit: STRING, value: DOUBLE>>,"
    f" requiresShipping: BOOLEAN, sku: STRING, tracked: BOOLEAN, unitCost: {_MONEY}>"
)
_FULFILLMENT_SERVICE = (
    "STRUCT<handle: STRING, inventoryManagement: BOOLEAN, permitsSkuSharing: BOOLEAN,"
    " serviceName: STRING, type: STRING>"
)

PRODUCT = Kind(
    "Product",
    "product",
    {
        "legacyResourceId": "STRING",
        "title": "STRING",
        "description": "STRING",
        "descriptionHtml": "STRING",
        "handle": "STRING",
        "vendor": "STRING",
        "productType": "STRING",
        "status": "STRING",
        "tags": "ARRAY<STRING>",
        "options": "ARRAY<STRUCT<name: STRING, position: INT, values: ARRAY<STRING>>>",
        "createdAt": "STRING",
        "updatedAt": "STRING",
        "publishedAt": "STRING",
        "seo": "STRUCT<description: STRING, title: STRING>",
        "templateSuffix": "STRING",
        "onlineStorePreviewUrl": "STRING",
    },
)
VARIANT = Kind(
    "ProductVariant",
    "variant",
    {
        "legacyResourceId": "STRING",
        "title": "STRING",
        "displayName": "STRING",
        "sku": "STRING",
        "barcode": "STRING",
        "position": "INT",
        "price": "STRING",
        "compareAtPrice": "STRING",
        "selectedOptions": "ARRAY<STRUCT<name: STRING, value: STRING>>",
        "availableForSale": "BOOLEAN",
        "inventoryQuantity": "BIGINT",
        "sellableOnlineQuantity": "BIGINT",
        "inventoryPolicy": "STRING",
        "taxable": "BOOLEAN",
        "taxCode": "STRING",
        "createdAt": "STRING",
        "updatedAt": "STRING",
        "image": _IMAGE,
        "inventoryItem": _INVENTORY_ITEM,
    },
    owners=(PRODUCT,),
)
MEDIA_IMAGE = Kind(
    "MediaImage",
    "medium",
    {"mediaContentType": "STRING", "preview": f"STRUCT<image: {_IMAGE}>"},
    owners=(VARIANT, PRODUCT),
)
PUBLICATION = Kind(
    "Publication",
    "listing",
    {
        "isPublished": "BOOLEAN",
        "publication": "STRUCT<catalog: STRUCT<title: STRING>, id: STRING, name: STRING>",
    },
    owners=(PRODUCT,),
)
PRESENTMENT_PRICE = Kind(
    "PresentmentPrice",
    "presentment",
    {"price": _MONEY, "compareAtPrice": _MONEY},
    owners=(VARIANT,),
)
METAFIELD = Kind(
    "Metafield",
    "metafield",
    {
        "key": "STRING",
        "value": "STRING",
        "namespace": "STRING",
        "description": "STRING",
    },
    owners=(VARIANT, PRODUCT),
)
INVENTORY_VARIANT = replace(
    VARIANT,
    fields={"product": "STRUCT<id: STRING>", "inventoryItem": _INVENTORY_ITEM},
    owners=(),
)
INVENTORY_LEVEL = Kind(
    "InventoryLevel",
    "level",
    {
        "quantities": "ARRAY<STRUCT<name: STRING, quantity: BIGINT>>",
        "location": f"STRUCT<id: STRING, name: STRING, fulfillmentService: {_FULFILLMENT_SERVICE}>",
    },
    owners=(INVENTORY_VARIANT,),
)
COLLECTION = Kind(
    "Collection",
    "collection",
    {
        "handle": "STRING",
        "title": "STRING",
        "ruleSet": "STRUCT<appliedDisjunctively: BOOLEAN>",
    },
)
COLLECTION_MEMBER = replace(PRODUCT, fields={}, owners=(COLLECTION,))
COLLECTION_METAFIELD = replace(METAFIELD, owners=(COLLECTION,))
TRANSLATED_PRODUCT = replace(
    PRODUCT,
    fields={
        "translations": "ARRAY<STRUCT<key: STRING, locale: STRING, value: STRING>>"
    },
)

PRODUCTS = ExportFormat(
    "product_lines",
    "products",
    kinds=(PRODUCT, VARIANT, MEDIA_IMAGE, PUBLICATION, PRESENTMENT_PRICE),
    nesting=(PRODUCT, VARIANT),
)
METAFIELDS = ExportFormat(
    "metafield_lines",
    "meta",
    kinds=(PRODUCT, VARIANT, METAFIELD),
    nesting=(PRODUCT, VARIANT),
    max_line_bytes=5_250_000,
)
INVENTORY = ExportFormat(
    "inventory_lines",
    "inventory_item",
    kinds=(INVENTORY_VARIANT, INVENTORY_LEVEL),
    nesting=(INVENTORY_VARIANT,),
    max_line_bytes=250_000,
)
COLLECTIONS = ExportFormat(
    "collection_lines",
    "collections",
    kinds=(COLLECTION, COLLECTION_MEMBER, COLLECTION_METAFIELD),
)
TRANSLATIONS = ExportFormat(
    "translation_lines", "translations", kinds=(TRANSLATED_PRODUCT,)
)

# Price lines are independent records with no kinds or owners.
PRICES = ExportFormat("price_lines", "prices")
PRICE_LINE_FIELDS = {"id": "STRING", "contextualPricing": f"STRUCT<price: {_MONEY}>"}

CATALOG_FORMATS = (PRODUCTS, METAFIELDS, INVENTORY, COLLECTIONS, TRANSLATIONS)
