"""Parse raw export lines and classify them by kind. Nothing here shuffles, so it also supports streaming."""

import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from feedloom.functions.gid import gid_id, gid_type
from feedloom.functions.sql import evaluate_once, literal, literals, lookup, struct
from feedloom.functions.text import ascii_lower
from feedloom.functions.trees import extract_fields
from feedloom.sources.formats import (
    PRESENTMENT_PRICE,
    PUBLICATION,
    VARIANT,
    ExportFormat,
    Kind,
)

type Fields = Mapping[Kind, Sequence[str]]

UNKNOWN = "unknown"
SKIPPED = "skipped"

# Names the array that wraps a line for parsing, and its last element. Randomized so input cannot spoof either.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', 'damage', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _struct_type(fields: Mapping[str, str]) -> str:
    return (
        "STRUCT<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def _parse_wrapped_json(fields: Mapping[str, str]) -> str:
    """Build SQL that parses the line as the first element of a two-element array.

    ``from_json`` ignores anything after the first value, so two concatenated records would parse as one.
    In an array, anything between the line's object and the sentinel causes an error or adds a third element.
    """
    schema = f"{_SENTINEL} ARRAY<{_struct_type({**fields, _SENTINEL: 'BOOLEAN'})}>, damage STRING"
    return f"""from_json(concat('{{"{_SENTINEL}":[', line_text, ',{{"{_SENTINEL}":true}}]}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""


def parse_objects(
    lines: DataFrame,
    fields: Mapping[str, str],
    *,
    where: str = "true",
    whole: str | None = None,
) -> DataFrame:
    """Parse ``fields`` from ``line_text`` into ``record``, which is null unless the line is exactly one JSON object.

    Lines matching the optional ``whole`` predicate are parsed into a schemaless VARIANT column ``tree`` instead, and
    ``record`` is derived from it. A line that VARIANT cannot represent, such as one with duplicate keys, gets a record
    but no tree, so ``whole`` never affects which lines are considered malformed.
    """
    is_single_object = (
        f"size(parsed.{_SENTINEL}) = 2 AND get(parsed.{_SENTINEL}, 1).{_SENTINEL}"
    )
    # A type mismatch also populates the corrupt record column, but should only set that field to null.
    is_well_formed = f"parsed.damage IS NULL OR {_parse_wrapped_json({'id': 'STRING'})}.damage IS NULL"
    record_expr = f"IF({is_single_object} AND ({is_well_formed}), get(parsed.{_SENTINEL}, 0), NULL)"
    if whole:
        lines = _with_json_trees(lines, f"({where}) AND ({whole})")
        where = f"({where}) AND tree IS NULL"
        record_expr = f"IF(tree IS NULL, {record_expr}, try_cast(tree AS {_struct_type({**fields, _SENTINEL: 'BOOLEAN'})}))"
    parsed = lines.selectExpr(
        "*",
        evaluate_once(f"IF({where}, {_parse_wrapped_json(fields)}, NULL)")
        + " AS parsed",
    )
    return parsed.selectExpr(*lines.columns, f"{evaluate_once(record_expr)} AS record")


def _with_json_trees(lines: DataFrame, where: str) -> DataFrame:
    """Add the VARIANT column ``tree``. This parser also ignores trailing content, so lines are wrapped in an array."""
    wrapped_expr = f"""try_parse_json(concat('[', line_text, ',"{_SENTINEL}"]'))"""
    parsed_expr = evaluate_once(
        rf"IF({where} AND line_text RLIKE r'^\s*\{{', {wrapped_expr}, NULL)"
    )
    tree_expr = f"IF(try_variant_get(parsed, '$[1]', 'STRING') = '{_SENTINEL}', variant_get(parsed, '$[0]'), NULL)"
    return lines.selectExpr("*", f"{parsed_expr} AS parsed").selectExpr(
        *lines.columns, f"{evaluate_once(tree_expr)} AS tree"
    )


def kind_prefilter(kinds: Collection[Kind]) -> str:
    """Build a raw text predicate that matches every valid line of ``kinds`` and is much cheaper than parsing.

    A valid line literally contains the field name and gid that determine its kind, unless it has a ``\\u`` escape,
    which can encode any of their characters.
    """
    slash = r"\\?/"

    def build_gid_pattern(field: str, types: Iterable[str]) -> str:
        return rf'"{field}"\s*:\s*"gid:{slash}{slash}platform{slash}(?i:{"|".join(types)}){slash}'

    patterns = [build_gid_pattern("id", sorted(kind.name for kind in kinds))]
    if PRESENTMENT_PRICE in kinds:
        patterns.append(build_gid_pattern("__parentId", [VARIANT.name]))
    if PUBLICATION in kinds:
        patterns.append(r'"publication"\s*:')
    return " OR ".join(
        [
            *(f"line_text RLIKE r'{pattern}'" for pattern in patterns),
            r"contains(line_text, r'\u')",
        ]
    )


def decode(
    lines: DataFrame, export: ExportFormat, fields: Fields, *, with_trees: bool = False
) -> DataFrame:
    """Decode the requested ``fields`` of each kind, keeping all input columns.

    Adds ``line_bytes``, ``reason`` (why the line is invalid), ``kind`` (null for invalid lines), ``record_id``,
    ``parent_gid``, and one struct per kind with requested fields (null for lines of other kinds). If ``with_trees``
    is set, also adds the full line as a VARIANT column ``tree``.

    If the input has an ``extra_names`` column, the product and variant fields it lists are extracted without a schema
    into a string map ``extras`` in the corresponding struct. Either way, each valid line is parsed once.
    """
    has_extras = "extra_names" in lines.columns
    needs_tree = (
        "true" if with_trees else "size(extra_names) > 0" if has_extras else None
    )
    within_size_limit = f"line_bytes <= {export.max_line_bytes}"
    has_kinds_without_id = PUBLICATION in export.kinds
    own_gid = "nullif(record.id, '')"
    publication_gid = (
        "nullif(record.publication.id, '')"
        if has_kinds_without_id
        else "CAST(NULL AS STRING)"
    )
    parent_gid = "nullif(record.__parentId, '')" if has_kinds_without_id else "NULL"
    routing_gid = f"coalesce({own_gid}, {publication_gid}, {parent_gid})"

    reason_expr = f"""CASE
        WHEN NOT {within_size_limit} THEN 'too_long'
        WHEN record IS NULL THEN 'bad_json'
        WHEN gid_type IS NOT NULL THEN NULL
        WHEN {routing_gid} IS NOT NULL THEN 'bad_gid'
        WHEN {has_kinds_without_id} THEN 'no_id' END"""
    kind_expr = f"""CASE
        WHEN gid_type IS NULL THEN IF({reason_expr} IS NULL, '{SKIPPED}', NULL)
        WHEN {own_gid} IS NOT NULL THEN {_kind_from_type_name('gid_type', export)}
        WHEN {publication_gid} IS NOT NULL THEN '{PUBLICATION.name}'
        WHEN {_kind_from_type_name('gid_type', export)} = '{VARIANT.name}' THEN '{PRESENTMENT_PRICE.name}'
        ELSE '{SKIPPED}' END"""
    record_gid = lookup(
        "kind",
        {PUBLICATION.name: publication_gid, PRESENTMENT_PRICE.name: "NULL"},
        own_gid,
    )

    lines_with_size = lines.selectExpr(
        "*", "CAST(octet_length(line_text) AS BIGINT) AS line_bytes"
    )
    return (
        parse_objects(
            lines_with_size,
            _merged_schema(export, fields),
            where=within_size_limit,
            whole=needs_tree,
        )
        .selectExpr("*", f"{evaluate_once(gid_type(routing_gid))} AS gid_type")
        .selectExpr("*", f"{evaluate_once(kind_expr)} AS kind")
        .selectExpr(
            *lines.columns,
            "line_bytes",
            f"{reason_expr} AS reason",
            "kind",
            f"{gid_id(record_gid)} AS record_id",
            "record.__parentId AS parent_gid",
            *_payload_exprs(export, fields, has_extras),
            *(["tree"] if with_trees else []),
        )
    )


def _kind_from_type_name(type_name: str, export: ExportFormat) -> str:
    """Build SQL that maps a gid TYPE to its kind. Case folding runs only for the rare values with no exact match."""
    names = [kind.name for kind in export.kinds]
    lowercase_lookup = lookup(
        ascii_lower(type_name),
        {name.lower(): literal(name) for name in names},
        literal(UNKNOWN),
    )
    return f"IF({type_name} IN ({literals(names)}), {type_name}, {lowercase_lookup})"


def _merged_schema(export: ExportFormat, fields: Fields) -> dict[str, str]:
    """Merge the schemas of the requested kinds so that a single parse can both classify and decode a line."""
    schema = {"id": "STRING", "__parentId": "STRING"}
    if PUBLICATION in export.kinds:
        schema["publication"] = "STRUCT<id: STRING>"
    for kind, names in fields.items():
        if kind != PRESENTMENT_PRICE:
            schema |= {name: kind.fields[name] for name in names}
    return schema


def _payload_exprs(export: ExportFormat, fields: Fields, has_extras: bool) -> list[str]:
    payloads = []
    for kind, names in fields.items():
        field_exprs = {name: f"record.{name}" for name in names}
        if has_extras and kind in export.nesting:
            field_exprs["extras"] = extract_fields("tree", "extra_names")
        if not field_exprs:
            continue
        payload = struct(**field_exprs)
        if kind == PRESENTMENT_PRICE:
            # Parse separately: these fields are objects, while the variant fields of the same names are strings.
            payload = f"from_json(line_text, '{_struct_type({name: kind.fields[name] for name in names})}')"
        payloads.append(f"IF(kind = '{kind.name}', {payload}, NULL) AS {kind.column}")
    return payloads
