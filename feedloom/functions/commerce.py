"""Business rules for feed prices, availability, weights, links, options and images."""

from feedloom.functions.numbers import two_decimals
from feedloom.functions.sql import (
    find_last,
    last_wins_map,
    let,
    literal,
    lookup,
    or_no_items,
    struct,
)
from feedloom.functions.text import (
    ascii_lower,
    compact_json,
    filter_non_empty,
    or_empty,
    trim_whitespace,
)

# Feed abbreviations and gram conversion factors for the platform's weight units.
WEIGHT_UNIT_SYMBOLS = {"GRAMS": "g", "OUNCES": "oz", "POUNDS": "lb", "KILOGRAMS": "kg"}
GRAMS_PER_UNIT = {
    "GRAMS": 1.0,
    "OUNCES": 28.349523125,
    "POUNDS": 453.59237,
    "KILOGRAMS": 1000.0,
}


def _is_on_sale(price: str, compare_at: str) -> str:
    return f"{price} != '' AND {compare_at} != ''"


def regular_price(price: str, compare_at: str, override: str = "true") -> str:
    """Return the pre-sale price. If ``override`` is false, always return the exported price."""
    return f"IF({override} AND {_is_on_sale(price, compare_at)}, {compare_at}, {or_empty(price)})"


def sale_price(price: str, compare_at: str) -> str:
    """Return the exported price if a compare-at price is also set, otherwise an empty string."""
    return f"IF({_is_on_sale(price, compare_at)}, {price}, '')"


def is_sold_out(tracked: str, quantity: str, policy: str) -> str:
    """Check whether inventory is tracked, stock is depleted and overselling is denied. Never null."""
    return f"coalesce({tracked} AND coalesce({quantity}, 0) < 1 AND {ascii_lower(policy)} = 'deny', false)"


def availability(sold_out: str) -> str:
    return f"IF({sold_out}, 'out of stock', 'in stock')"


def normalize_inventory_management(code: str) -> str:
    """Lowercase the inventory management code; return an empty string if inventory is unmanaged."""
    return f"coalesce(nullif({ascii_lower(code)}, 'not_managed'), '')"


def published_status(published_at: str) -> str:
    return f"IF({published_at} IS NULL, 'unpublished', 'published')"


def weight_unit(unit: str) -> str:
    return lookup(
        unit,
        {name: literal(symbol) for name, symbol in WEIGHT_UNIT_SYMBOLS.items()},
        "''",
    )


def shipping_weight(weight: str, unit: str) -> str:
    """Join the weight and unit with a space, skipping empty values."""
    return f"concat_ws(' ', nullif({weight}, ''), nullif({unit}, ''))"


def grams(value: str, unit: str) -> str:
    """Convert a weight to grams; return null unless it is positive and its unit is known."""
    factor = lookup(
        unit, {name: f"{factor}D" for name, factor in GRAMS_PER_UNIT.items()}
    )
    return f"IF({value} > 0, {value} * {factor}, NULL)"


def storefront_host(domain: str) -> str:
    """Add ``www.`` to an apex domain or strip it from a subdomain; return null if the domain is missing."""
    bare_domain = f"replace(nullif({domain}, ''), 'www.')"
    return f"concat(IF({bare_domain} LIKE '%.%.%', '', 'www.'), {bare_domain})"


def variant_link(host: str, handle: str, variant_id: str) -> str:
    """Build the variant's page URL; return null if the host is null."""
    return f"concat('https://', {host}, '/products/', {or_empty(handle)}, '?variant=', {variant_id})"


def transition_id(country: str, product_id: str, variant_id: str) -> str:
    """Build the ID that identifies a variant in the platform's own advertising feed."""
    parts = [
        f"coalesce(nullif({country}, ''), 'xxx')",
        or_empty(product_id),
        or_empty(variant_id),
    ]
    return f"concat_ws('_', 'platform', {', '.join(parts)})"


def find_option(options: str, name: str) -> str:
    """Return the last option matching ``name``, ignoring ASCII case, or null. ``name`` must be lowercase."""
    return find_last(
        options, f"option -> {ascii_lower('option.name')} = {literal(name)}"
    )


def options_json(options: str) -> str:
    """Serialize the selected options as a JSON object mapping names to values."""
    entries = f"transform({or_no_items(options)}, o -> {struct(key=or_empty('o.name'), value='o.value')})"
    return compact_json(last_wins_map(entries))


def join_links(urls: str, separator: str = ",") -> str:
    return f"array_join({filter_non_empty(urls)}, {literal(separator)})"


def color_key(color: str) -> str:
    """Normalize a color for matching against lowercased alt text."""
    return ascii_lower(trim_whitespace(or_empty(color)))


def color_image_links(
    variant_image: str, images: str, color: str, extra_urls: str = "NULL"
) -> str:
    """Join the distinct URLs of the variant image, ``images`` with the color in ``lower_alt``, and ``extra_urls``."""
    matches = let(
        "color",
        color_key(color),
        f"filter({images}, picture -> contains(picture.lower_alt, color)).src",
    )
    urls = f"concat(array({variant_image}), {or_no_items(matches)}, {or_no_items(extra_urls)})"
    return join_links(f"array_distinct({urls})")


def presentment_json(prices: str) -> str:
    """Serialize presentment (multi-currency) prices as a JSON array, with amounts rounded to two decimals."""

    def format_price(price: str) -> str:
        return struct(
            amount=two_decimals(f"{price}.amount"),
            currency_code=f"{price}.currencyCode",
        )

    compare_at = (
        f"IF(p.compareAtPrice IS NULL, NULL, {format_price('p.compareAtPrice')})"
    )
    element = struct(price=format_price("p.price"), compare_at_price=compare_at)
    return compact_json(f"transform({or_no_items(prices)}, p -> {element})")


def normalize_barcode(barcode: str) -> str:
    """Parse a barcode of 8, 12, 13 or 14 digits as BIGINT, dropping leading zeros. Null if zero or malformed."""
    is_well_formed = rf"{barcode} RLIKE r'\A(?:[0-9]{{8}}|[0-9]{{12,14}})\z'"
    return f"IF({is_well_formed}, nullif(try_cast({barcode} AS BIGINT), 0), NULL)"


def is_valid_gtin(barcode: str) -> str:
    """Validate the GTIN checksum: the digits, weighted 1, 3, 1, 3, ... from the right, must sum to a multiple of 10."""
    checksum = " + ".join(
        f"{3 if position % 2 else 1} * (number DIV {10**position} % 10)"
        for position in range(14)
    )
    return f"coalesce({let('number', normalize_barcode(barcode), f'({checksum}) % 10 = 0')}, false)"
