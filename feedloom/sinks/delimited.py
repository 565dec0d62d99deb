"""Serialize delimited records with non-empty fields quoted and empty fields unquoted.

Spark's CSV writer cannot produce that combination, so the records are built as text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from feedloom.functions.sql import dataclass_to_struct, let, literal, struct


@dataclass(frozen=True)
class Dialect:
    """Formatting options for a delimited record.

    Each character in ``stripped`` is first replaced with ``replacement``. Every quote (``enclosure``) and escape
    character is then prefixed with ``escape``. An empty ``enclosure`` disables both quoting and escaping. A ``minimal``
    dialect quotes only the fields that could not be parsed otherwise.
    """

    delimiter: str = ","
    enclosure: str = '"'
    escape: str = '"'
    stripped: str = ""
    replacement: str = ""
    minimal: bool = False

    def __post_init__(self) -> None:
        if not self.delimiter:
            raise ValueError("A dialect needs a delimiter.")


CSV = Dialect()
STANDARD_CSV = Dialect(minimal=True)
BACKSLASH_CSV = Dialect(escape="\\")
SINGLE_LINE_TSV = Dialect(
    delimiter="\t", escape="\\", stripped="\t\r\n", replacement=" "
)


def record_text(cells: str, dialect: str) -> str:
    """Build SQL for one record, without a line feed, from a string array and a :class:`Dialect`-shaped struct."""
    return f"concat_ws({dialect}.delimiter, transform({cells}, cell -> {_format_field(dialect)}))"


def fixed_record_text(cells: Sequence[str], dialect: Dialect) -> str:
    """Specialize :func:`record_text` for fixed cells and dialect. Common dialects then avoid an interpreted lambda."""
    if dialect.stripped or dialect.minimal or not dialect.enclosure:
        return record_text(f"array({', '.join(cells)})", dataclass_to_struct(dialect))
    quote, fields = literal(dialect.enclosure), []
    for cell in cells:
        escaped = cell
        for special in dict.fromkeys([dialect.escape, dialect.enclosure]):
            escaped = f"replace({escaped}, {literal(special)}, {literal(dialect.escape + special)})"
        fields.append(f"IF({cell} != '', concat({quote}, {escaped}, {quote}), '')")
    return f"concat_ws({literal(dialect.delimiter)}, {', '.join(fields)})"


def sparse_record_text(cells: str, width: str, dialect: str) -> str:
    """Build SQL for a record of ``width`` fields from ``cells``, an array of unique ``slot`` and ``text`` pairs.

    Other fields are empty. A run of them is one repeated delimiter, so thousands of columns add little cost per row.
    """
    prefix = f"repeat({dialect}.delimiter, filled[n].slot - coalesce(get(filled, n - 1).slot, 0))"
    suffix = f"repeat({dialect}.delimiter, {width} - 1 - coalesce(try_element_at(filled, -1).slot, 0))"
    fields = f"transform(filled.text, (cell, n) -> concat({prefix}, {_format_field(dialect)}))"
    return let("filled", f"sort_array({cells})", f"concat_ws('', {fields}, {suffix})")


def mixed_record_text(
    cells: str, slots: str, sparse_cells: str, width: str, dialect: str
) -> str:
    """Build SQL for a record of ``width`` fields from the string array ``cells``, positioned at ascending ``slots``.

    A null cell is a placeholder for all fields up to the next slot. These are empty unless set in ``sparse_cells``.
    """
    start = f"{slots}[cell_no]"
    end = f"coalesce(get({slots}, cell_no + 1), {width})"
    cells_in_range = (
        f"filter(scattered, one -> one.slot >= {start} AND one.slot < {end})"
    )
    shifted = f"transform({cells_in_range}, one -> {struct(slot=f'one.slot - {start}', text='one.text')})"
    sparse_segment = sparse_record_text(shifted, f"{end} - {start}", dialect)
    fields = f"transform({cells}, (cell, cell_no) -> IF(cell IS NULL, {sparse_segment}, {_format_field(dialect)}))"
    return let("scattered", sparse_cells, f"concat_ws({dialect}.delimiter, {fields})")


def _format_field(dialect: str) -> str:
    """Build SQL that sanitizes, escapes and quotes the lambda variable ``cell``."""
    quote, escape, stripped = (
        f"{dialect}.{name}" for name in ("enclosure", "escape", "stripped")
    )
    strip_pattern = f"concat('[', {_regex_escape(stripped)}, ']')"
    replaced = f"regexp_replace(cell, {strip_pattern}, {_regex_escape(f'{dialect}.replacement')})"
    sanitized = f"IF({stripped} = '', cell, {replaced})"
    escapes_doubled = f"replace({sanitized}, IF({escape} = {quote}, '', {escape}), concat({escape}, {escape}))"
    # Most cells need no escaping, and checking with ``contains`` is much faster than running ``replace``.
    has_special = (
        f"contains(cell, {quote}) OR {escape} != {quote} AND contains(cell, {escape})"
    )
    fully_escaped = f"replace({escapes_doubled}, {quote}, concat({escape}, {quote}))"
    escaped = f"IF({stripped} != '' OR {has_special}, {fully_escaped}, cell)"
    special_chars = (f"{dialect}.delimiter", quote, escape, "chr(10)", "chr(13)")
    is_plain = " AND ".join(
        f"NOT contains({sanitized}, {special})" for special in special_chars
    )
    skip_quoting = f"{quote} = '' OR {dialect}.minimal AND {is_plain}"
    formatted = f"IF({skip_quoting}, {sanitized}, concat({quote}, {escaped}, {quote}))"
    # Only stripping without a replacement can empty a field.
    is_non_empty = f"cell != '' AND ({dialect}.replacement != '' OR {sanitized} != '')"
    return f"IF({is_non_empty}, {formatted}, '')"


def _regex_escape(text: str) -> str:
    return rf"regexp_replace({text}, r'(\p{{Punct}})', r'\\$1')"
