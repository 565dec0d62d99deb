"""Validate export requests and parse their untyped name/value options into typed settings.

The rules are SQL expressions over an ``export_requests`` row, so they apply to a whole table or to a single request.
"""

from pyspark.sql import DataFrame

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import (
    dataclass_to_struct,
    literal,
    literals,
    or_no_items,
    struct,
    string_array,
)
from feedloom.functions.text import split_comma_list, is_on, filter_non_empty, or_empty
from feedloom.operators.keyed import keep_last
from feedloom.plans.filters import KNOWN_PRODUCT_FILTERS
from feedloom.plans.settings import MODULE_PRECEDENCE, FeedSettings
from feedloom.sinks.delimited import CSV

# Names accepted in a request: data types, legacy flags (mapped to the module each enables) and options.
DATA_TYPES = (*MODULE_PRECEDENCE, "inventory_level", "collections_meta")
LEGACY_FLAGS = {
    "meta": "meta",
    "collections": "collections",
    "collections_meta": "collections",
    "inventory_level": "inventory_item",
    "inventory_item": "inventory_item",
}
FEED_FLAGS = (
    "metafields_split_columns",
    "variant_names_split_columns",
    "inventory_level_explode",
    "include_presentment_prices",
    "compare_price_override",
    "use_gmc_transition_id",
    "use_metafield_namespaces",
)
STRICT_FLAG = "strict_export"
DIALECT_OPTIONS = {
    "delimiter": "delimiter",
    "enclosure": "enclosure",
    "escape": "escape",
    "strip_characters": "stripped",
    "replace": "replacement",
}

# Names of the options that hold credentials.
SECRET_OPTIONS = (
    "password",
    "oauth_token",
    "access_token",
    "client_secret",
    "auth_token",
    "refresh_token",
    "auth_consumer_key",
    "auth_consumer_secret",
    "auth_access_token",
    "auth_access_token_secret",
    "shared_secret",
    "private_key",
    "secret",
    "api_key",
    "token",
    "seller_token",
    "api_secret",
    "sp_api_refresh_token",
)


def option_value(name: str, options_col: str = "connection_info") -> str:
    """Return SQL for the value of the last option called ``name``, or null if it is absent."""
    return f"get(reverse({options_col}.value), CAST(array_position(reverse({options_col}.name), {literal(name)}) - 1 AS INT))"


def _option_flag(name: str, default: bool = False) -> str:
    return f"coalesce({is_on(option_value(name))}, {default})"


def _option_list(name: str, options_col: str = "connection_info") -> str:
    return or_no_items(
        filter_non_empty(split_comma_list(option_value(name, options_col)))
    )


_DATA_TYPES = f"split(coalesce({option_value('data_types')}, 'products'), ',')"
_HAS_MODULE_OPTIONS = " OR ".join(
    [f"{option_value('data_types')} IS NOT NULL", *map(_option_flag, LEGACY_FLAGS)]
)

INVALID_FILTERS = f"""filter(
    transform({or_no_items("product_filters")}, pair -> coalesce(pair.name, '<empty_filter_name>')),
    name -> name NOT IN ({literals(KNOWN_PRODUCT_FILTERS)}))"""

# Maps each error code to the condition a valid request must meet and the error message for the caller.
VALIDATION_CHECKS = {
    "protocol": (f"{option_value('protocol')} = 'api'", "protocol must be api"),
    "client": (
        f"{option_value('client')} IN ('platformmodular', IF({_HAS_MODULE_OPTIONS}, 'platform', NULL))",
        "client must be platformmodular, or platform together with data_types",
    ),
    "token": (
        f"coalesce({option_value('oauth_token')}, {option_value('password')}) != ''",
        "oauth_token is required",
    ),
    "shop_name": (
        rf"{option_value('shop_name')} RLIKE r'\A[A-Za-z0-9_-]+\z'",
        "shop_name must consist of letters, digits, - and _",
    ),
    "data_types": (
        f"forall({_DATA_TYPES}, name -> name IN ({literals(DATA_TYPES)}))",
        f"data_types may only list {', '.join(DATA_TYPES)}",
    ),
    "product_filters": (
        f"size({INVALID_FILTERS}) = 0",
        "product_filters may only hold known filters",
    ),
    "meta_filters": (
        f"forall({or_no_items('meta_filters')}, pair -> pair.name <=> 'namespace')",
        "meta_filters may only hold namespace",
    ),
    "request_type": (
        "coalesce(request_type, 'get') IN ('get', 'list')",
        "request_type must be get or list",
    ),
}

USES_TRANSITION_ID = _option_flag(
    "use_gmc_transition_id", FeedSettings.use_gmc_transition_id
)
EXTRA_PARENT_FIELDS = _option_list("extra_parent_fields")
PUBLIC_OPTIONS = f"""filter(
    {or_no_items("connection_info")}, pair -> pair.name IS NULL OR pair.name NOT IN ({literals(SECRET_OPTIONS)}))"""


def with_errors(requests: DataFrame) -> DataFrame:
    """Add an ``errors`` column with the codes of the validation checks that each request fails."""
    error_exprs = ", ".join(
        f"IF({condition}, NULL, '{code}')"
        for code, (condition, _) in VALIDATION_CHECKS.items()
    )
    return requests.selectExpr("*", f"array_compact(array({error_exprs})) AS errors")


def get_validation_errors(validated_requests: DataFrame) -> DataFrame:
    """Return an ``error_code`` and ``message`` for each request with ``errors``. Neither includes option values."""
    message_exprs = [
        f"IF(array_contains(errors, '{code}'), {literal(text)}, NULL)"
        for code, (_, text) in VALIDATION_CHECKS.items()
    ]
    unknown_filters_expr = (
        f"concat('unknown filters: ', nullif(array_join({INVALID_FILTERS}, ', '), ''))"
    )
    return validated_requests.where("size(errors) > 0").selectExpr(
        "request_id",
        "shop_id",
        "concat('invalid_', get(errors, 0)) AS error_code",
        f"concat_ws('; ', {', '.join(message_exprs)}, {unknown_filters_expr}) AS message",
    )


def with_settings(requests: DataFrame) -> DataFrame:
    """Add a ``settings`` struct column whose schema matches :class:`~feedloom.plans.settings.FeedSettings`."""
    defaults = FeedSettings()
    legacy_modules = ", ".join(
        f"IF({_option_flag(name)}, '{module}', NULL)"
        for name, module in LEGACY_FLAGS.items()
    )

    def is_requested_expr(name: str) -> str:
        return f"({_option_flag(name)} OR array_contains({_DATA_TYPES}, '{name}'))"

    dialect = {
        field: f"coalesce({option_value(option)}, {literal(getattr(CSV, field))})"
        for option, field in DIALECT_OPTIONS.items()
    }
    # An empty delimiter would leave fields unseparated, so fall back to the default.
    dialect["delimiter"] = (
        f"coalesce(nullif({option_value('delimiter')}, ''), {literal(CSV.delimiter)})"
    )
    # Any non-empty value enables the tax_rates column, even if it lists no country.
    tax_codes = _option_list("tax_rates")
    raw_tax_option = filter_non_empty(f"array({option_value('tax_rates')})")
    settings = dataclass_to_struct(
        defaults,
        modules=f"array_intersect(concat(array({legacy_modules}), {_DATA_TYPES}), {string_array(MODULE_PRECEDENCE)})",
        with_levels=is_requested_expr("inventory_level"),
        with_collection_meta=is_requested_expr("collections_meta"),
        **{name: _option_flag(name, getattr(defaults, name)) for name in FEED_FLAGS},
        fields=_option_list("fields", "product_filters"),
        extra_fields=f"array_union({EXTRA_PARENT_FIELDS}, {_option_list('extra_variant_fields')})",
        tax_countries=f"IF(size({tax_codes}) > 0, {tax_codes}, {raw_tax_option})",
        currencies=_option_list("presentment_currencies", "product_filters"),
        meta_namespace=or_empty(option_value("namespace", "meta_filters")),
        translations_locale=or_empty(option_value("translations_locale")),
        dialect=dataclass_to_struct(CSV, **dialect),
        compressed=f"coalesce({is_on('output_compressed')}, false)",
        strict=_option_flag(STRICT_FLAG),
    )
    return requests.selectExpr("*", f"{settings} AS settings")


def with_filters(requests: DataFrame) -> DataFrame:
    """Add a ``filters`` struct column with the value of each product filter, or null where it is absent."""
    filter_exprs = {
        name: option_value(name, "product_filters") for name in KNOWN_PRODUCT_FILTERS
    }
    fallback = option_value("product_published_status")
    filter_exprs["published_status"] = (
        f"coalesce({filter_exprs['published_status']}, {fallback}, 'published')"
    )
    return requests.selectExpr("*", f"{struct(**filter_exprs)} AS filters")


def get_latest_per_shop(requests: DataFrame) -> DataFrame:
    """Return the latest request for each shop, ignoring requests with a null ``shop_id``."""
    return keep_last(
        requests.where("shop_id IS NOT NULL"), SHOP_KEY, ["requested_at", "request_id"]
    )
