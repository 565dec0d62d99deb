"""Feed modules. Each transforms one export into rows, columns and cells."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from feedloom.catalog import collections, inventory, metafields, shops, translations
from feedloom.catalog.fields import OPTION_CELLS, feed_field_expr, get_referenced_fields
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.catalog.products import Catalog, add_products_without_variants
from feedloom.functions.sql import struct, string_array
from feedloom.functions.text import json_array
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import union_all
from feedloom.plans.settings import EXPORTED_FIELDS, MODULE_PRECEDENCE, Scope
from feedloom.sources import formats
from feedloom.sources.exports import Export, load_export
from feedloom.sources.tables import Tables
from feedloom.workspace import stage

# The first columns of every feed.
ID_COLUMNS = {"id": "variant_id", "item_group_id": "product_id"}

# The default columns of the products module, in feed order.
DEFAULT_PRODUCT_COLUMNS = (
    "parent_title",
    "description",
    "brand",
    "product_type",
    "tags",
    "published_status",
    "additional_image_link",
    "publications",
    "product_id",
    "child_title",
    "gtin",
    "requires_shipping",
    "taxable",
    "weight",
    "weight_unit",
    "price",
    "inventory_item_id",
    "inventory_quantity",
    "inventory_management",
    "inventory_policy",
    "fulfillment_service",
    "sku",
    "link",
    "sale_price",
    "availability",
    "shipping_weight",
    "image_link",
    "color",
    "size",
    "material",
    "additional_variant_image_link",
    "variant_names",
)

# Columns that serialize a product's arrays. They are computed once per product rather than once per feed row.
_LIST_COLUMNS = ("tags", "additional_image_link", "publications")

_EXPLODES_LEVELS = "(settings.with_levels AND settings.inventory_level_explode)"


def _names_if(condition: str, *names: str) -> str:
    return f"IF({condition}, {string_array(names)}, array())"


class Module(ABC):
    """Base class for feed modules. The constructor loads the module's export for the shops that request it.

    ``tables`` returns an input table by name. Any SQL a module returns may reference the ``settings`` struct.
    ``grouped_by`` is the key that :meth:`rows` is already partitioned by. Set it only if that key cannot be skewed.
    """

    format: formats.ExportFormat
    export: Export
    grouped_by: list[str] | None = None

    def __init__(self, tables: Tables, scope: Scope):
        self.tables = tables
        self.scope = scope
        self.name = self.format.data_type
        self.export = self.load(
            scope.attach(tables(self.format.table)).where(self.is_wanted)
        )

    @property
    def is_wanted(self) -> str:
        return f"array_contains(settings.modules, '{self.name}')"

    @abstractmethod
    def load(self, raw_lines: DataFrame) -> Export:
        """Decode and stage the module's records from raw lines that include their shop's ``settings``."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the feed rows to use when this is the lead module: the row ids plus all of the module's data."""

    def row_ids(self) -> DataFrame:
        """Return only the distinct ids of :meth:`rows`."""
        df = self.rows()
        return df.select(
            *(name for name in (*SHOP_KEY, *ID_COLUMNS.values()) if name in df.columns)
        )

    def bare_rows(self) -> DataFrame:
        """Return :meth:`rows` without the columns that :meth:`data_by` provides."""
        return self.row_ids()

    def data_by(self, key: list[str]) -> DataFrame | None:
        """Return the per-product or per-variant lookup table to join when another module is the lead."""
        return None

    def complete(self, df: DataFrame, leads: Sequence["Module"]) -> DataFrame:
        """Enrich the joined rows of ``leads`` with any other data this module's cells need, such as shop details."""
        return df

    def columns(self) -> str:
        """Return SQL for the module's fixed column names in a shop's header."""
        return string_array(())

    def cells(self) -> dict[str, str]:
        """Return the SQL expression for each fixed column, evaluated on a joined row."""
        return {}

    def cell_maps(self) -> dict[str, str]:
        """Return SQL over a joined row for the maps that hold the remaining fixed columns by name, in lookup order."""
        return {}

    def found_names(self) -> DataFrame | None:
        """Return every occurrence of a dynamic ``column_name``, with its position in the export files."""
        return None

    def found_cells_by(self, key: list[str]) -> DataFrame | None:
        """Return one ``cell`` per dynamic ``column_name`` for each product or variant."""
        return None


class ProductsModule(Module):
    """Products and variants with their computed commerce fields."""

    format = formats.PRODUCTS

    def load(self, raw_lines: DataFrame) -> Export:
        needs = self.scope.needs
        optional_fields = {
            "gmc_transition_id": needs.use_gmc_transition_id,
            "presentment_prices": needs.include_presentment_prices,
        }
        field_names = [*(needs.fields or DEFAULT_PRODUCT_COLUMNS), *needs.extra_fields]
        field_names += [name for name, enabled in optional_fields.items() if enabled]
        self._computed = {
            name: sql for name in field_names if (sql := feed_field_expr(name))
        }
        self._list_cells = {
            name: sql for name, sql in self._computed.items() if name in _LIST_COLUMNS
        }
        self._extras = (
            EXPORTED_FIELDS
            if set(field_names) - {*ID_COLUMNS, *self._computed}
            else None
        )
        field_exprs = [
            *self._computed.values(),
            *([OPTION_CELLS] if needs.variant_names_split_columns else []),
        ]
        referenced_fields = get_referenced_fields(
            field_exprs, "product"
        ), get_referenced_fields(field_exprs, "variant")
        self.catalog = Catalog(
            raw_lines, *referenced_fields, self._extras, audited=True
        )
        return self.catalog.export

    def rows(self) -> DataFrame:
        return join_lookup(
            self._with_childless(self.catalog.variants()), self._products(), PRODUCT_KEY
        )

    def row_ids(self) -> DataFrame:
        return self._with_childless(self.export.first_owners(formats.VARIANT))

    def data_by(self, key: list[str]) -> DataFrame:
        return (
            self._products()
            if key == PRODUCT_KEY
            else self.catalog.variants().drop("product_id")
        )

    def _with_childless(self, variants: DataFrame) -> DataFrame:
        return (
            add_products_without_variants(variants, self.export)
            if self.scope.needs.with_childless_products
            else variants
        )

    def _products(self) -> DataFrame:
        """Return products with their list cells precomputed, dropping the arrays that no other cell references."""
        products = self.catalog.products()
        if not self._list_cells:
            return products
        referenced_fields = get_referenced_fields(
            [*self.cells().values(), *self.cell_maps().values()], "product"
        )
        list_cell_exprs = {
            f"{name}_cell": sql for name, sql in self._list_cells.items()
        }
        fields = {
            name: f"product.{name}" for name in referenced_fields
        } | list_cell_exprs
        return products.selectExpr(*PRODUCT_KEY, f"{struct(**fields)} AS product")

    def complete(self, df: DataFrame, leads: Sequence[Module]) -> DataFrame:
        higher_precedence = MODULE_PRECEDENCE[: MODULE_PRECEDENCE.index(self.name)]
        df = self.catalog.with_indexed_urls(
            df, *(lead.row_ids() for lead in leads if lead.name in higher_precedence)
        )
        if get_referenced_fields(self._computed.values(), "shop"):
            df = shops.join_shop_details(df, self.tables("shops"))
        if self.scope.needs.tax_countries:
            is_requested = "array_contains(settings.tax_countries, code)"
            rates = shops.tax_rates(
                self.scope.where(self.tables("tax_countries"), is_requested)
            )
            df = join_lookup(df, rates, SHOP_KEY)
        return df

    def columns(self) -> str:
        column_arrays = [
            f"IF(size(settings.fields) > 0, settings.fields, {string_array(DEFAULT_PRODUCT_COLUMNS)})",
            "settings.extra_fields",
            _names_if("settings.use_gmc_transition_id", "gmc_transition_id"),
            _names_if("size(settings.tax_countries) > 0", "tax_rates"),
            _names_if("settings.include_presentment_prices", "presentment_prices"),
        ]
        excluded_columns = _names_if(
            "settings.variant_names_split_columns", "variant_names"
        )
        return f"array_except(concat({', '.join(column_arrays)}), {excluded_columns})"

    def cells(self) -> dict[str, str]:
        tax_cells = (
            {"tax_rates": "coalesce(tax_rates, '[]')"}
            if self.scope.needs.tax_countries
            else {}
        )
        return (
            self._computed
            | {name: f"product.{name}_cell" for name in self._list_cells}
            | tax_cells
        )

    def cell_maps(self) -> dict[str, str]:
        return (
            {"variant_extras": "variant.extras", "product_extras": "product.extras"}
            if self._extras
            else {}
        )

    def found_names(self) -> DataFrame | None:
        if not self.scope.needs.variant_names_split_columns:
            return None
        return self.scope.where(
            self.catalog.option_names(), "settings.variant_names_split_columns"
        )

    def found_cells_by(self, key: list[str]) -> DataFrame | None:
        if key != VARIANT_KEY or not self.scope.needs.variant_names_split_columns:
            return None
        return self.scope.where(
            self.catalog.option_cells(), "settings.variant_names_split_columns"
        )


class InventoryModule(Module):
    """Inventory items and stock levels. Always the lead module when requested, so it is never used as a lookup."""

    format = formats.INVENTORY
    grouped_by = VARIANT_KEY

    def load(self, raw_lines: DataFrame) -> Export:
        return load_export(raw_lines, self.format, inventory.ALL_FIELDS, audited=True)

    def rows(self) -> DataFrame:
        item_dfs = [
            inventory.items_with_levels(
                self._export_of_shops(f"NOT {_EXPLODES_LEVELS}")
            )
        ]
        if self.scope.needs.with_levels and self.scope.needs.inventory_level_explode:
            item_dfs.append(
                inventory.items_by_level(self._export_of_shops(_EXPLODES_LEVELS))
            )
        levels_expr = f"IF(level_count > 0, transform(levels, entry -> {inventory.level_json('entry')}), array('[]'))"
        return self.scope.attach(union_all(item_dfs)).selectExpr(
            *VARIANT_KEY,
            "product_id",
            "level_no",
            f"{inventory.ITEM_JSON} AS inventory_item",
            f"{inventory.FULFILLMENT_SERVICE} AS fulfillment_service",
            f"{inventory.INVENTORY_MANAGEMENT} AS inventory_management",
            f"IF({_EXPLODES_LEVELS}, {levels_expr}[0], {json_array(levels_expr)}) AS inventory_level",
        )

    def row_ids(self) -> DataFrame:
        """Return one row per variant, regardless of how many inventory levels it has."""
        return inventory.get_item_keys(self.export)

    def bare_rows(self) -> DataFrame:
        return self.rows()

    def _export_of_shops(self, condition: str) -> Export:
        return replace(
            self.export, lines=self.scope.where(self.export.lines, condition)
        )

    def columns(self) -> str:
        level_cols = _names_if(
            "settings.with_levels",
            "fulfillment_service",
            "inventory_management",
            "inventory_level",
        )
        return f"concat(array('inventory_item'), {level_cols})"

    def cells(self) -> dict[str, str]:
        names = (
            "inventory_item",
            "fulfillment_service",
            "inventory_management",
            "inventory_level",
        )
        return {name: name for name in names}


class MetafieldsModule(Module):
    """Metafields, as one JSON list per owner or as one column per name."""

    format = formats.METAFIELDS

    def load(self, raw_lines: DataFrame) -> Export:
        self.metafields = metafields.Metafields(raw_lines, audited=True)
        return self.metafields.export

    def _attributes(self, *, split: bool) -> DataFrame:
        attributes = self.scope.attach(self.metafields.attributes()).where(
            f"settings.metafields_split_columns = {split} AND settings.meta_namespace IN ('', namespace)"
        )
        return metafields.add_column_name(
            attributes, "settings.use_metafield_namespaces"
        )

    def rows(self) -> DataFrame:
        with_variant_meta = join_lookup(
            self.metafields.owners(), self.data_by(VARIANT_KEY), VARIANT_KEY
        )
        return join_lookup(with_variant_meta, self.data_by(PRODUCT_KEY), PRODUCT_KEY)

    def data_by(self, key: list[str]) -> DataFrame:
        attributes = self._attributes(split=False).where(
            f"owner_type = '{_owner_type(key)}'"
        )
        return metafields.attribute_lists(attributes, key).selectExpr(
            *key, f"meta AS {_owner_type(key)}_meta"
        )

    def columns(self) -> str:
        return _names_if(
            "NOT settings.metafields_split_columns", "product_meta", "variant_meta"
        )

    def cells(self) -> dict[str, str]:
        return {
            "product_meta": "coalesce(product_meta, '[]')",
            "variant_meta": "IF(variant_id IS NULL, NULL, coalesce(variant_meta, '[]'))",
        }

    def found_names(self) -> DataFrame | None:
        return (
            self._attributes(split=True)
            if self.scope.needs.metafields_split_columns
            else None
        )

    def found_cells_by(self, key: list[str]) -> DataFrame | None:
        return (
            _filter_by_owner_type(self.split_cells, key)
            if self.scope.needs.metafields_split_columns
            else None
        )

    @cached_property
    def split_cells(self) -> DataFrame:
        return stage(
            metafields.attribute_cells(self._attributes(split=True)), "metafield_cells"
        )


def _owner_type(key: list[str]) -> str:
    return "product" if key == PRODUCT_KEY else "variant"


def _filter_by_owner_type(df: DataFrame, key: list[str]) -> DataFrame:
    """Filter to the owner type that matches ``key`` and rename ``owner_id`` to the key's id column."""
    return df.where(f"owner_type = '{_owner_type(key)}'").withColumnRenamed(
        "owner_id", key[-1]
    )


class TranslationsModule(Module):
    """One column per locale and translated field."""

    format = formats.TRANSLATIONS

    def load(self, raw_lines: DataFrame) -> Export:
        self.translations = translations.Translations(raw_lines, audited=True)
        self._entries = self.scope.where(
            self.translations.entries(), "settings.translations_locale IN ('', locale)"
        )
        return self.translations.export

    def rows(self) -> DataFrame:
        """Return every translated product. The requested locale selects columns and never filters rows."""
        return self.translations.entries().select(*PRODUCT_KEY).distinct()

    def found_names(self) -> DataFrame:
        return self._entries

    def found_cells_by(self, key: list[str]) -> DataFrame | None:
        if key != PRODUCT_KEY:
            return None
        return translations.get_latest_values(
            self._entries, ["column_name"]
        ).withColumnRenamed("value", "cell")


class CollectionsModule(Module):
    """Each product's custom and smart collections."""

    format = formats.COLLECTIONS

    def load(self, raw_lines: DataFrame) -> Export:
        self.collections = collections.Collections(
            raw_lines, with_meta=self.scope.needs.with_collection_meta, audited=True
        )
        return self.collections.export

    def rows(self) -> DataFrame:
        return self.collections.by_product()

    def data_by(self, key: list[str]) -> DataFrame | None:
        return self.rows() if key == PRODUCT_KEY else None

    def columns(self) -> str:
        meta_cols = _names_if(
            "settings.with_collection_meta", *collections.META_COLUMNS
        )
        return f"concat({string_array(collections.LIST_COLUMNS)}, {meta_cols})"

    def cells(self) -> dict[str, str]:
        meta_cols = collections.META_COLUMNS if self.collections.with_meta else ()
        return {name: name for name in (*collections.LIST_COLUMNS, *meta_cols)}


# If two modules define the same column name, the value from the module listed first takes precedence.
MODULES: tuple[type[Module], ...] = (
    InventoryModule,
    MetafieldsModule,
    ProductsModule,
    TranslationsModule,
    CollectionsModule,
)
