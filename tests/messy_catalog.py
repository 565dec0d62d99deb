"""Generate a small random catalog with a high rate of data quality issues.

IDs are drawn from small ranges, so they collide within and across shops. Any field may be null or missing, and
any row may be duplicated. All data is synthetic, including the malformed lines and the credentials.
"""

import json
import random
from datetime import timedelta
from itertools import count

from tests.support import NOON, gid

SHOPS = (1, 2, 3, 4)
TEXTS = (
    "",
    " ",
    "Plain",
    'say "hi"',
    "a,b",
    "two\nlines\r\n",
    "tab\tstop",
    "back\\slash",
    "Écru 藍 🎁",
    "a/b|c",
    "[x]",
)
MONEY = (
    "",
    "0",
    "0.00",
    "0.995",
    "6.255",
    "19.99",
    "19.990",
    "20.15",
    "21",
    "1410.0",
    "999999999999.9999",
)
TIMES = (
    "2005-06-01T00:00:00Z",
    "2022-12-31T23:59:59Z",
    "2023-01-01T00:00:00Z",
    "2024-04-01T00:00:00Z",
)
OPTION_NAMES = (
    "Color",
    "COLOR",
    "color",
    "Colour",
    "Size",
    "material",
    "",
    "Échelle",
    "a, b",
    "Names",
    "meta_size",
)
OPTION_VALUES = ("Red", " red\t", "Écru", "", "XL", 'a"b')
BARCODES = (
    "",
    "00000000",
    "96385074",
    "000096385074",
    "4006381333932",
    " 96385074",
    "12345",
    "９６３８５０７４",
)
META_KEYS = (
    "size",
    "Size",
    "si ze",
    "care-note",
    "care_note",
    "Größe",
    "🎁",
    "",
    "$a,b",
    "é" * 130,
)
PATHS = (
    "Wear",
    "Wear > Feet",
    "Wear > Feet > Boot",
    "Desk > Pen",
    "Élan",
    "",
    "Wear >  > Sock",
    "Wear>Feet",
)
DATA_TYPES = (
    "products,meta",
    "collections,inventory_item,products,inventory_level",
    "meta,collections",
    "translations,collections_meta",
    "inventory_level",
)
BOOLEAN_STRINGS = ("1", " TRUE ", "On", "yes", "0", "no", "", "2")
MALFORMED_LINES = (
    "",
    "null",
    "[]",
    "<html>timed out</html>",
    "{}",
    '{"id":""}',
    '{"id":"gid://platform/Product/07"}',
    '{"id":"gid://platform/Product/7\\n"}',
    '{"id":"gid://platform/Product/1234567890123456789"}',
    '{"id":"gid://platform/Video/7","position":"first","tags":7}',
    '{"id":"gid://platform/Product/7"}{"id":"gid://platform/Product/8"}',
    '{"id":"gid://platform/Product/7"} and more',
    '{"id":"gid://platform/ProductVariant/7","title":"cut',
    '{"__parentId":"gid://platform/Product/7"}',
    '{"__parentId":"elsewhere"}',
    '{"publication":{"id":"elsewhere"}}',
)


class MessyCatalog:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.serial = count(1)

    def tables(self) -> dict[str, list[dict]]:
        line_tables = {
            "product_lines": self.files(self.product_line, 70),
            "metafield_lines": self.files(self.metafield_line, 50),
            "inventory_lines": self.files(self.inventory_line, 30),
            "collection_lines": self.files(self.collection_line, 30),
            "translation_lines": self.files(self.translation_line, 12),
            "price_lines": self.files(self.price_line, 60),
        }
        event_tables = line_tables | {
            "category_nodes": [self.category_node() for _ in range(90)],
            "paged_products": [self.fetch() for _ in range(120)],
            "export_requests": [self.request() for _ in range(120)],
            "export_polls": self.polls(line_tables),
        }
        with_duplicates = {
            name: self.deliver(rows) for name, rows in event_tables.items()
        }
        return with_duplicates | {
            "shops": self.shops(),
            "tax_countries": [self.tax_country() for _ in range(30)],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, *choices):
        return None if self.random.random() < 0.12 else self.pick(*choices)

    def some(self, make_item, max_items: int = 3) -> list | None:
        return self.maybe(
            [make_item() for _ in range(self.random.randint(0, max_items))]
        )

    def fields(self, **choices) -> dict:
        """Return a dict with a random choice for each field. Any field may be null or omitted."""
        return {
            name: self.maybe(*values)
            for name, values in choices.items()
            if self.random.random() > 0.05
        }

    def gid(self, kind: str, max_id: int = 20) -> str:
        cased_kind = self.pick(kind, kind, kind, kind.lower(), kind.upper())
        return gid(cased_kind, self.random.randint(1, max_id)) + self.pick(
            "", "", "", "", "?at=/1"
        )

    def loose_gid(self, kind: str, max_id: int = 20) -> str | None:
        return self.maybe(*(self.gid(kind, max_id) for _ in range(8)), "", "elsewhere")

    def time(self, steps: int = 40):
        return NOON + timedelta(
            minutes=self.random.randrange(steps) * 50 - 1000,
            microseconds=self.pick(0, 0, 999_999),
        )

    def deliver(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def files(self, make_line, line_count: int) -> list[dict]:
        rows = []
        for shop_id in (*self.random.sample(SHOPS, 3), 1, 1, 2):
            file = {
                "shop_id": shop_id,
                "file_id": next(self.serial),
                "country": self.maybe("CA", "CA", "US", "ca", ""),
            }
            for line_no in sorted(
                self.random.sample(range(line_count * 3 // 2), line_count)
            ):
                text = (
                    self.pick(*MALFORMED_LINES)
                    if self.random.random() < 0.1
                    else self.spell(make_line())
                )
                rows.append(
                    file
                    | {
                        "line_no": line_no,
                        "received_at": self.time(),
                        "line_text": text,
                    }
                )
        return rows

    def spell(self, record: dict) -> str:
        shuffled_items = self.random.sample(list(record.items()), len(record))
        separators = self.pick((",", ":"), (" , ", " : "))
        text = json.dumps(
            dict(shuffled_items),
            ensure_ascii=self.pick(True, False),
            separators=separators,
        )
        return self.pick(
            text,
            text,
            text.replace("/", "\\/"),
            text.replace("P", "\\u0050"),
            f" {text}\r",
        )

    def product_line(self) -> dict:
        return self.pick(
            self.product,
            self.variant,
            self.variant,
            self.medium,
            self.publication,
            self.presentment,
        )()

    def product(self) -> dict:
        def make_option():
            values = self.some(lambda: self.pick(*OPTION_VALUES))
            return self.fields(name=OPTION_NAMES, position=(1, 2), values=[values])

        return {"id": self.gid("Product", 30)} | self.fields(
            **dict.fromkeys(
                (
                    "title",
                    "description",
                    "descriptionHtml",
                    "vendor",
                    "legacyResourceId",
                ),
                TEXTS,
            ),
            **dict.fromkeys(("createdAt", "updatedAt", "publishedAt"), TIMES),
            handle=("boot", "a b", ""),
            productType=("Boot", "Boot", "boots", ""),
            status=("ACTIVE", "ACTIVE", "DRAFT"),
            tags=[self.some(lambda: self.pick("New", " new ", "", "Été", "a, b"))],
            options=[self.some(make_option)],
        )

    def variant(self) -> dict:
        options = self.some(
            lambda: self.fields(name=OPTION_NAMES, value=OPTION_VALUES), 4
        )
        return {
            "id": self.gid("ProductVariant", 50),
            "__parentId": self.loose_gid("Product"),
        } | self.fields(
            **dict.fromkeys(("title", "legacyResourceId", "taxCode"), TEXTS),
            **dict.fromkeys(("availableForSale", "taxable"), (True, True, False)),
            sku=("A-1", " a-1 ", "\ta-1", "É", "é", "", " "),
            barcode=(*BARCODES, *(f"{number:012d}" for number in range(20))),
            position=(1, 2),
            price=MONEY,
            compareAtPrice=MONEY,
            selectedOptions=[options],
            inventoryQuantity=(-3, 0, 1, 5),
            inventoryPolicy=("DENY", "Deny", "CONTINUE"),
            createdAt=TIMES,
            image=[self.image()],
            inventoryItem=[self.inventory_item()],
        )

    def image(self) -> dict:
        urls = ("", *(f"https://pictures.example/{number}.jpg" for number in range(4)))
        return self.fields(
            url=urls,
            altText=("layered", "RED", "écru", "Écru", ""),
            height=(1, 2),
            width=(3, 4),
        )

    def money(self) -> dict:
        return self.fields(amount=MONEY, currencyCode=("CAD", "CAD", "EUR", ""))

    def inventory_item(self) -> dict:
        weight = self.fields(
            unit=("GRAMS", "OUNCES", "POUNDS", "KILOGRAMS", "grams"),
            value=(0, 2, 2.5, 0.0005, 12e6),
        )
        return {"id": self.loose_gid("InventoryItem")} | self.fields(
            **dict.fromkeys(("requiresShipping", "tracked"), (True, True, False)),
            measurement=[self.fields(weight=[weight])],
            sku=TEXTS,
            unitCost=[self.money()],
        )

    def medium(self) -> dict:
        preview = self.fields(image=[self.image()])
        return {
            "id": self.gid("MediaImage"),
            "__parentId": self.loose_gid("Product"),
        } | self.fields(preview=[preview])

    def publication(self) -> dict:
        channel = {"id": self.gid("Publication")} | self.fields(
            name=TEXTS, catalog=[self.fields(title=TEXTS)]
        )
        return {
            "publication": channel,
            "__parentId": self.loose_gid("Product"),
        } | self.fields(id=[""])

    def presentment(self) -> dict:
        prices = self.fields(price=[self.money()], compareAtPrice=[self.money()])
        return {"__parentId": self.gid("ProductVariant", 50)} | prices

    def metafield(self, parent_gid: str | None) -> dict:
        oversized = "a" * self.random.randrange(4) + "🎁" * 16_400
        return {"id": self.gid("Metafield"), "__parentId": parent_gid} | self.fields(
            key=META_KEYS,
            value=(*TEXTS * 4, oversized),
            namespace=("feed-app", "Feed-App", ""),
            description=TEXTS,
        )

    def metafield_line(self) -> dict:
        return self.pick(
            {"id": self.gid("Product")},
            {
                "id": self.gid("ProductVariant", 30),
                "__parentId": self.loose_gid("Product"),
            },
            *(
                self.metafield(self.loose_gid(kind))
                for kind in ("Product", "Product", "ProductVariant")
            ),
        )

    def inventory_line(self) -> dict:
        if self.random.random() < 0.45:
            parent_product = {"id": self.loose_gid("Product")}
            details = self.fields(
                product=[parent_product], inventoryItem=[self.inventory_item()]
            )
            return {"id": self.gid("ProductVariant", 50)} | details
        service = self.fields(
            **dict.fromkeys(
                ("inventoryManagement", "permitsSkuSharing"), (True, False, False)
            ),
            handle=("THIRD_PARTY", "THIRD_PARTY", "manual"),
            serviceName=TEXTS,
            type=("MANUAL",),
        )
        quantities = self.some(
            lambda: self.fields(
                name=("available", "AVAILABLE", "reserved"), quantity=(-3, 0, 1, 5)
            )
        )
        location = self.fields(
            id=[self.loose_gid("Location", 3)], name=TEXTS, fulfillmentService=[service]
        )
        level = {
            "id": self.gid("InventoryLevel"),
            "__parentId": self.loose_gid("ProductVariant"),
        }
        return level | self.fields(quantities=[quantities], location=[location])

    def collection_line(self) -> dict:
        parent_gid = self.loose_gid("Collection", 6)
        details = self.fields(
            handle=TEXTS,
            title=TEXTS,
            ruleSet=(None, {}, {"appliedDisjunctively": False}),
        )
        member = {"id": self.gid("Product", 10), "__parentId": parent_gid}
        return self.pick(
            {"id": self.gid("Collection", 6)} | details,
            self.metafield(parent_gid),
            *[member] * 5,
        )

    def translation_line(self) -> dict:
        def make_translation():
            return self.fields(
                key=("title", "title", "meta-title", "metatitle", "size"),
                locale=locales,
                value=TEXTS,
            )

        locales = ("fr", "fr", "FR", "pt-BR", "variant")
        return {"id": self.gid("Product")} | self.fields(
            translations=[self.some(make_translation, 5)]
        )

    def price_line(self) -> dict:
        variant_id = self.maybe(
            *(self.gid("ProductVariant", 50) for _ in range(6)), "7", "007", "a/", ""
        )
        return {"id": variant_id} | self.fields(
            contextualPricing=[self.fields(price=[self.money()])]
        )

    def category_node(self) -> dict:
        node = self.fields(id=[self.loose_gid("ProductTaxonomyNode")], fullName=PATHS)
        return {
            "node_id": next(self.serial),
            "shop_id": self.pick(*SHOPS),
            "fetched_at": self.time(),
            "variant_gid": self.loose_gid(
                self.pick("ProductVariant", "ProductVariant", "Product"), 50
            ),
            "product": self.maybe(
                {"productCategory": self.fields(productTaxonomyNode=[node])}
            ),
        }

    def fetch(self) -> dict:
        def make_variant(variant_id: int) -> dict:
            return {"id": variant_id} | self.fields(
                **dict.fromkeys(
                    ("option1", "option2", "option3", "fulfillment_service"), TEXTS
                ),
                **dict.fromkeys(("title", "sku", "barcode"), ("same",)),
                **dict.fromkeys(
                    ("price", "compare_at_price"), ("1.0", "1.0", "1.00", "")
                ),
                **dict.fromkeys(
                    (
                        "inventory_quantity",
                        "old_inventory_quantity",
                        "grams",
                        "image_id",
                    ),
                    (-1, 0, 1),
                ),
                **dict.fromkeys(("requires_shipping", "taxable"), (True, False)),
                position=(1, 2),
                weight=(0.0, 2.0, 2.5, 0.0005, 12e6),
                weight_unit=("kg", ""),
                inventory_policy=("deny", "DENY", "continue"),
                inventory_management=("platform", "platform", ""),
            )

        def make_image():
            variant_ids = self.some(lambda: self.random.randint(1, 12))
            return self.fields(
                id=(0, 1), src=("", "a.jpg", "b.jpg"), variant_ids=[variant_ids]
            )

        variants = [
            make_variant(number)
            for number in self.random.sample(range(1, 13), self.random.randint(0, 3))
        ]
        return {
            "fetch_id": next(self.serial),
            "shop_id": self.pick(*SHOPS),
            "pull_no": self.pick(1, 2, 4),
            "fetched_at": self.time(),
            "product_id": self.random.randint(1, 30),
            "updated_at": self.time(steps=5),
        } | self.fields(
            **dict.fromkeys(("title", "body_html", "vendor", "product_type"), TEXTS),
            **dict.fromkeys(("handle", "published_scope", "tags"), TEXTS),
            **dict.fromkeys(("created_at", "published_at"), [NOON]),
            status=("active", "draft"),
            options=[
                self.some(
                    lambda: self.fields(name=OPTION_NAMES, position=(0, 1, 2, 3, 4))
                )
            ],
            images=[self.some(make_image)],
            variants=[variants],
        )

    def request(self) -> dict:
        required = {
            "protocol": (*["api"] * 9, "API"),
            "client": ("platformmodular", "platformmodular", "platform", "other"),
            self.pick("oauth_token", "password"): (*["made-up-secret"] * 9, ""),
            "shop_name": (*["a-shop_1"] * 9, "a shop", "shop\n"),
            "data_types": (*DATA_TYPES, "products, meta", "products,", None),
        }
        optional = {
            **dict.fromkeys(
                (
                    "meta",
                    "collections",
                    "collections_meta",
                    "inventory_level",
                    "inventory_item",
                ),
                BOOLEAN_STRINGS,
            ),
            **dict.fromkeys(
                ("inventory_level_explode", "metafields_split_columns"), BOOLEAN_STRINGS
            ),
            **dict.fromkeys(
                ("variant_names_split_columns", "include_presentment_prices"),
                BOOLEAN_STRINGS,
            ),
            **dict.fromkeys(
                (
                    "use_gmc_transition_id",
                    "use_metafield_namespaces",
                    "compare_price_override",
                ),
                BOOLEAN_STRINGS,
            ),
            **dict.fromkeys(("token", "Token", " token", None), ("made-up-value",)),
            "extra_parent_fields": (" vendor,,handle ,vendor", "", "it's ${odd}"),
        }
        filters = {
            "ids": ("1,2, 3 ,03,x,,3,4,5,6,7,8,9,10", "", "1234567890123456789"),
            "limit": ("2", "5", "-1", "", "007"),
            "since_id": ("3", "x"),
            "collection_id": ("1", "02", "x"),
            "status": ("active, Draft", "ACTIVE"),
            "handle": ("boot, a b",),
            "product_type": ("Boot", ""),
            "published_status": ("any", "any", "unpublished", ""),
            self.pick("fields", "fields", "colour", None): ("sku",),
        }

        def make_pair(choices: dict) -> dict:
            name = self.pick(*choices)
            return {"name": name, "value": self.maybe(*choices[name])}

        options = [
            {"name": name, "value": self.pick(*values)}
            for name, values in required.items()
        ]
        return {
            "request_id": next(self.serial),
            "shop_id": self.maybe(*SHOPS, 5),
            "requested_at": self.time(),
            "request_type": self.maybe(*["get"] * 6, "list", "GET"),
            "output_compressed": self.maybe(*BOOLEAN_STRINGS),
            "connection_info": self.maybe(
                options + (self.some(lambda: make_pair(optional), 9) or [])
            ),
            "product_filters": self.some(lambda: make_pair(filters)),
            "meta_filters": self.some(
                lambda: make_pair({self.maybe("namespace"): ("feed-app", "")}), 1
            ),
        }

    def polls(self, line_tables: dict[str, list[dict]]) -> list[dict]:
        data_types = (
            "products",
            "meta",
            "inventory_item",
            "collections",
            "translations",
            "prices",
        )
        files = {
            (1, next(self.serial), data_type) for data_type in (*data_types, "Products")
        }
        for data_type, rows in zip(data_types, line_tables.values(), strict=True):
            files |= {(row["shop_id"], row["file_id"], data_type) for row in rows}
        statuses = (
            "RUNNING",
            "COMPLETED",
            "COMPLETED",
            "COMPLETED",
            "completed",
            "CANCELING",
            "EXPIRED",
            "FAILED",
        )
        return [
            {
                "shop_id": shop_id,
                "file_id": file_id,
                "data_type": data_type,
                "polled_at": polled_at,
            }
            | self.fields(
                status=statuses,
                error_code=("TIMEOUT", None),
                object_count=(12, 30, 50, 60, 70),
            )
            for shop_id, file_id, data_type in sorted(files)
            for polled_at in sorted(set(self.some(self.time, 5) or []))
        ]

    def shops(self) -> list[dict]:
        domains = {1: "www.one.example", 2: "shop.wwww.ww.two.example", 3: "", 5: None}
        created_times = (
            NOON.replace(year=2022),
            NOON.replace(year=2022, microsecond=1),
            NOON.replace(month=4, hour=0),
        )
        return [
            {"shop_id": shop_id, "shop_name": f"shop-{shop_id}", "domain": domain}
            | self.fields(created_at=created_times, country_code=("US", "ca", ""))
            for shop_id, domain in domains.items()
        ]

    def tax_country(self) -> dict:
        rates = (0.0, 0.0625, 0.0005, 1.0)
        provinces = self.some(
            lambda: self.fields(tax=rates, name=TEXTS, tax_name=TEXTS)
        )
        country = {"country_id": next(self.serial), "shop_id": self.pick(*SHOPS)}
        return country | self.fields(
            code=("US", "CA", "us", "GB"), name=TEXTS, tax=rates, provinces=[provinces]
        )
