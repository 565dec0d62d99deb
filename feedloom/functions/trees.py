"""Functions for semi-structured JSON stored in Spark's VARIANT type."""

from feedloom.functions.sql import let, literals, struct

# Maximum nesting depth that Spark's JSON parser accepts.
_MAX_DEPTH = 1000
# Type names by VARIANT schema prefix. All other schemas are numeric.
_TYPES = {
    "OBJ": "object",
    "ARR": "list",
    "VOI": "null",
    "STR": "text",
    "BOO": "boolean",
}
# A map lookup infers a value's schema only once, whereas a CASE would repeat it for each branch.
_TYPE_MAP = f"map({', '.join(map(literals, _TYPES.items()))})"
_LEAVES_SCHEMA = "ARRAY<STRUCT<path: STRING, type: STRING>>"
# Matches a JSON string. Possessive quantifiers avoid backtracking and stack overflows on long strings.
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def extract_fields(tree: str, names: str) -> str:
    """Extract the top-level fields in the array ``names`` as a string map. Arrays and objects become compact JSON."""
    return f"map_filter(try_cast({tree} AS MAP<STRING, STRING>), (name, text) -> array_contains({names}, name))"


def outline(json_text: str) -> str:
    """Replace numbers with 0 and non-empty string values with ``x`` in valid JSON, preserving its :func:`leaves`."""
    string_regex = (
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:|"")*+){_JSON_STRING_PATTERN}'
    )
    number_regex = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)[0-9-][0-9.eE+-]*+'
    return rf"""regexp_replace(regexp_replace({json_text}, r'{string_regex}', '$1"x"'), r'{number_regex}', r'$1\0')"""


def depth_bound(json_text: str) -> str:
    return rf"least(greatest(regexp_count({json_text}, r'[{{\[]'), 1), {_MAX_DEPTH})"


def leaves(tree: str, max_depth: str) -> str:
    """Return the ``path`` and ``type`` of every string, number and boolean in an object, down to ``max_depth``.

    Paths are dot-separated keys, with ``[]`` for each array. Empty strings have the type ``empty``.
    """

    def build_node(path: str, value: str) -> str:
        kind = f"coalesce(try_element_at({_TYPE_MAP}, coalesce(left(schema_of_variant({value}), 3), 'VOI')), 'number')"
        return struct(path=path, type=kind, value=value)

    member = build_node("concat_ws('.', parent.path, entry.key)", "entry.value")
    item = build_node("parent.path || '[]'", "item")
    children = f"""flatten(transform(walk.open, parent -> IF(parent.type = 'list',
        transform(try_cast(parent.value AS ARRAY<VARIANT>), item -> {item}),
        transform(map_entries(try_cast(parent.value AS MAP<STRING, VARIANT>)), entry -> {member}))))"""
    leaf = struct(
        path="one.path",
        type="IF(one.type = 'text' AND string(one.value) = '', 'empty', one.type)",
    )
    new_leaves = f"transform(filter(level, one -> one.type IN ('text', 'number', 'boolean')), one -> {leaf})"
    next_state = struct(
        open="filter(level, one -> one.type IN ('object', 'list'))",
        found=f"concat(walk.found, {new_leaves})",
    )
    root = struct(path="string(NULL)", type="'object'", value=tree)
    initial_state = struct(
        open=f"array({root})", found=f"CAST(array() AS {_LEAVES_SCHEMA})"
    )
    step = f"IF(size(walk.open) = 0, walk, {let('level', children, next_state)})"
    return f"aggregate(sequence(1, {max_depth}), {initial_state}, (walk, depth) -> {step}).found"
