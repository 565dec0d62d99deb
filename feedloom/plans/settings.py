"""Feed content and output settings, either shared by all shops or configured per shop."""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame

from feedloom.catalog.fields import PRODUCT_FIELDS, VARIANT_FIELDS
from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import dataclass_to_struct, string_array
from feedloom.operators.joins import join_lookup
from feedloom.sinks.delimited import CSV, Dialect
from feedloom.workspace import stage

# Modules in precedence order. The highest one requested is the lead module, which alone determines the feed's rows.
MODULE_PRECEDENCE = (
    "inventory_item",
    "products",
    "meta",
    "translations",
    "collections",
)

_REQUESTED_FIELDS = "concat(settings.fields, settings.extra_fields)"
_COMPUTED_FIELDS = string_array(
    ["id", "item_group_id", *PRODUCT_FIELDS, *VARIANT_FIELDS]
)
# Fields that a shop requests but that are not computed. They are looked up in the exported records.
EXPORTED_FIELDS = f"array_except({_REQUESTED_FIELDS}, {_COMPUTED_FIELDS})"


def parse_comma_separated(*values: str) -> tuple[str, ...]:
    """Split comma-separated options into trimmed elements, dropping blanks and duplicates."""
    elements = (element.strip(" ") for value in values for element in value.split(","))
    return tuple(dict.fromkeys(filter(None, elements)))


def lead_module(modules_expr: str) -> str:
    """Return SQL for the highest-precedence module in the array ``modules_expr``, or null if there is none."""
    return f"get(array_intersect({string_array(MODULE_PRECEDENCE)}, {modules_expr}), 0)"


@dataclass(frozen=True)
class FeedSettings:
    """Settings for a single feed."""

    modules: tuple[str, ...] = ("products",)
    """Modules to include. Their columns appear in this order."""
    with_levels: bool = False
    with_collection_meta: bool = False
    metafields_split_columns: bool = False
    variant_names_split_columns: bool = False
    inventory_level_explode: bool = False
    """Write one row per variant and stock location; requires ``with_levels``."""
    include_presentment_prices: bool = True
    compare_price_override: bool = True
    use_gmc_transition_id: bool = False
    use_metafield_namespaces: bool = False
    with_childless_products: bool = True
    fields: tuple[str, ...] = ()
    """Product and variant columns to write instead of the defaults."""
    extra_fields: tuple[str, ...] = ()
    """Exported fields to add under their own names; a variant's value overrides its product's."""
    tax_countries: tuple[str, ...] = ()
    currencies: tuple[str, ...] = ()
    """The presentment currencies to keep; empty keeps all."""
    meta_namespace: str = ""
    """The only metafield namespace to keep; empty keeps all."""
    translations_locale: str = ""
    """The only locale to keep; empty keeps all."""
    dialect: Dialect = CSV
    compressed: bool = False
    strict: bool = False
    """Publish nothing for a shop that has a corrupt file in any of its modules."""

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.modules) - set(MODULE_PRECEDENCE)):
            raise ValueError(f"Unknown modules: {', '.join(unknown)}")


class Scope:
    """The shops included in a run and their settings.

    Expressions read the ``settings`` struct on each row, so one set of Spark jobs serves any number of different
    requests. ``needs`` is the union of all shops' settings; steps that no shop needs are omitted from the plan.
    """

    def __init__(
        self, needs: FeedSettings, leads: Iterable[str], shops: DataFrame | None = None
    ):
        self.needs = needs
        self.leads = tuple(leads)
        self.shops = shops

    @classmethod
    def everyone(cls, settings: FeedSettings) -> Self:
        """Create a scope where all shops in the exports share the same settings, which Catalyst constant-folds."""
        return cls(
            settings,
            [name for name in MODULE_PRECEDENCE if name in settings.modules][:1],
        )

    @classmethod
    def per_shop(cls, shops: DataFrame) -> Self:
        """Create a scope for the given shops, each with its own ``settings`` struct.

        Shops may request any number of distinct exported fields and tax countries. The plan only depends on whether
        any are requested, so the names are not collected to the driver and ``needs`` holds a ``*`` wildcard instead.
        """
        shops = stage(shops, "shop_settings")
        extra_fields = f"concat(array_intersect({_COMPUTED_FIELDS}, {_REQUESTED_FIELDS}), {_wildcard_if_any(EXPORTED_FIELDS)})"
        flags = [field.name for field in fields(FeedSettings) if field.type is bool]
        summary = (
            shops.selectExpr(
                "settings", f"explode_outer({extra_fields}) AS extra_field"
            )
            .selectExpr(
                f"struct({', '.join(f'bool_or(settings.{name}) <=> true AS {name}' for name in flags)}) AS on",
                f"collect_set({lead_module('settings.modules')}) AS leads",
                f"{_array_union_agg('settings.modules')} AS modules",
                "sort_array(collect_set(extra_field)) AS extra_fields",
                f"{_array_union_agg(_wildcard_if_any('settings.tax_countries'))} AS tax_countries",
            )
            .first()
        )
        list_settings = {
            name: tuple(summary[name])
            for name in ("modules", "extra_fields", "tax_countries")
        }
        return cls(
            FeedSettings(**list_settings, **summary.on.asDict()),
            sorted(summary.leads),
            shops,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the shops in scope and add their ``settings`` column."""
        if self.shops is None:
            return df.selectExpr("*", f"{dataclass_to_struct(self.needs)} AS settings")
        return join_lookup(
            df, self.shops.select("shop_id", "settings"), SHOP_KEY, "inner"
        )

    def where(self, df: DataFrame, condition: str) -> DataFrame:
        """Filter ``df`` to the shops whose settings satisfy ``condition``."""
        return self.attach(df).where(condition).drop("settings")


def _array_union_agg(array_expr: str) -> str:
    return f"sort_array(array_distinct(flatten(collect_set({array_expr}))))"


def _wildcard_if_any(array_expr: str) -> str:
    return f"IF(size({array_expr}) > 0, array('*'), array())"
