"""String functions. Case and whitespace handling is ASCII-only, so results are locale-independent."""

import string

from feedloom.functions.sql import literal, literals

# Values that enable a boolean request flag.
TRUTHY_VALUES = ("1", "true", "on", "yes")


def or_empty(value: str) -> str:
    """Cast ``value`` to a string, replacing null with an empty string."""
    return f"coalesce(CAST({value} AS STRING), '')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(string.whitespace)})"


def format_boolean(flag: str) -> str:
    """Format a boolean as ``true`` or ``false``, treating null as false."""
    return f"IF({flag}, 'true', 'false')"


def filter_non_empty(values: str) -> str:
    """Remove nulls and empty strings from an array."""
    return f"filter({values}, element -> element != '')"


def split_comma_list(text: str) -> str:
    """Split on commas and trim spaces from each element; return null for null input."""
    return f"transform(split({text}, ','), element -> trim(element))"


def is_on(flag: str) -> str:
    """Check whether a string flag is truthy; return null for null input."""
    return f"({ascii_lower(f'trim({flag})')} IN ({literals(TRUTHY_VALUES)}))"


def truncate_to_bytes(text: str, max_bytes: int) -> str:
    """Truncate a string to at most ``max_bytes`` bytes of UTF-8 without splitting a character."""
    encoded = f"CAST({text} AS BINARY)"
    # An offset is a character boundary unless a continuation byte follows; a character has at most three of those.
    boundary_cases = " ".join(
        f"WHEN substring({encoded}, {size + 1}, 1) NOT BETWEEN X'80' AND X'BF' THEN {size}"
        for size in range(max_bytes, max(max_bytes - 4, -1), -1)
    )
    truncated = f"CAST(substring({encoded}, 1, CASE {boundary_cases} END) AS STRING)"
    return f"IF(octet_length({text}) > {max_bytes}, {truncated}, {text})"


def compact_json(value: str) -> str:
    """Serialize ``value`` as compact JSON, keeping null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def json_string(text: str) -> str:
    """Encode ``text`` as a quoted JSON string, using ``""`` for null."""
    return f"btrim(to_json(array({or_empty(text)})), '[]')"


def json_array(items: str) -> str:
    """Build a JSON array from an array of already serialized JSON values."""
    return f"concat('[', array_join({items}, ','), ']')"


def json_object_from_members(members: str) -> str:
    """Build a JSON object from an array of ``"key":value`` strings. Feeds serialize an empty object as ``[]``."""
    return (
        f"IF(size({members}) > 0, concat('{{', array_join({members}, ','), '}}'), '[]')"
    )
