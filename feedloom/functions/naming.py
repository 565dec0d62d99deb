"""Naming rules for dynamic feed columns derived from shop data."""

from feedloom.functions.text import ascii_lower, or_empty

# Column names may contain only ASCII letters, digits, commas, $, _ and U+0080 to U+FFFF.
INVALID_NAME_CHARS = r"[^0-9A-Za-z,$_\x{0080}-\x{FFFF}]"


def sanitize_name(name: str) -> str:
    return f"regexp_replace({name}, r'{INVALID_NAME_CHARS}', '')"


def option_column(name: str) -> str:
    return f"concat('variant_', {ascii_lower(or_empty(name))})"


def metafield_column(
    owner_type: str, namespace: str, key: str, namespaced: str = "false"
) -> str:
    """Build a column name from ``parent_meta_`` or ``variant_meta_``, the namespace (if ``namespaced``) and the key."""
    prefix = f"IF({owner_type} = 'variant', 'variant_meta_', 'parent_meta_')"
    namespace_prefix = f"IF({namespaced}, concat({or_empty(namespace)}, '_'), '')"
    return sanitize_name(
        f"concat({prefix}, {namespace_prefix}, replace({ascii_lower(or_empty(key))}, '-', '_'))"
    )


def translation_column(locale: str, key: str) -> str:
    return sanitize_name(f"concat({or_empty(locale)}, '_', {or_empty(key)})")
