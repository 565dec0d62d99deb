"""Parsing and formatting of monetary amounts, numeric IDs and decimals."""

from feedloom.functions.sql import let

# Exported amounts have up to 12 integer and 4 fractional digits, so they fit in a long-backed decimal.
MONEY = "DECIMAL(16,4)"
OUTPUT_MONEY = "DECIMAL(38,4)"


def money(text: str) -> str:
    """Parse an exported amount as a decimal; return null if it is missing or empty."""
    return f"try_cast(nullif({text}, '') AS {MONEY})"


def to_output_money(amount: str) -> str:
    """Cast an amount to the decimal type used in output tables and reports."""
    return f"CAST({amount} AS {OUTPUT_MONEY})"


def two_decimals(text: str) -> str:
    """Format an exported amount with two decimals, rounding half up. A missing amount defaults to 0."""
    return f"CAST(round(coalesce({money(text)}, 0), 2) AS STRING)"


def parse_unsigned_int(text: str) -> str:
    """Parse 1 to 18 ASCII digits as a BIGINT; return null for any other input."""
    return rf"IF({text} RLIKE r'\A[0-9]{{1,18}}\z', try_cast({text} AS BIGINT), NULL)"


def clamp(value: str, lower: int, upper: int) -> str:
    """Clamp a value to the inclusive bounds, preserving nulls."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def format_decimal(value: str) -> str:
    """Format a double in its shortest non-scientific form, with at least one fractional digit: 2.0, 2.5, 0.0001."""
    as_string = f"CAST({value} AS STRING)"
    # The JVM formats some large doubles with extra digits, e.g. 2e23 as 1.9999999999999998E23.
    rounded = f"format_string('%.14E', abs({value}))"
    scientific = f"IF(CAST({rounded} AS DOUBLE) = abs({value}), {rounded}, CAST(abs({value}) AS STRING))"
    parts = let(
        "form",
        scientific,
        "struct(TRIM(TRAILING '0' FROM replace(substring_index(form, 'E', 1), '.')) AS digits,"
        " CAST(substring_index(form, 'E', -1) AS INT) + 1 AS point)",
    )
    fixed_point = """CASE
        WHEN n.point <= 0 THEN concat('0.', repeat('0', -n.point), n.digits)
        WHEN n.point >= length(n.digits) THEN concat(rpad(n.digits, n.point, '0'), '.0')
        ELSE concat(left(n.digits, n.point), '.', substring(n.digits, n.point + 1)) END"""
    signed = f"concat(IF({value} < 0, '-', ''), {let('n', parts, fixed_point)})"
    return f"IF(contains({as_string}, 'E'), {signed}, {as_string})"
