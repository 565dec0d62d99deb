"""Tests for scalar SQL expressions against hand-computed expected values."""

import pytest

from feedloom.functions import commerce, gid, naming, numbers, text, times
from feedloom.functions.sql import dataclass_to_struct, literal, string_array
from feedloom.sinks.delimited import (
    BACKSLASH_CSV,
    CSV,
    SINGLE_LINE_TSV,
    STANDARD_CSV,
    Dialect,
    fixed_record_text,
    mixed_record_text,
    record_text,
    sparse_record_text,
)


@pytest.fixture
def value_of(spark):
    return lambda sql: spark.sql(f"SELECT {sql}").first()[0]


@pytest.fixture
def applied(value_of):
    """Return a helper that builds a SQL expression from string arguments and evaluates it."""

    def evaluate(build_expr, *args):
        return value_of(
            build_expr(
                *(
                    "CAST(NULL AS STRING)" if arg is None else literal(arg)
                    for arg in args
                )
            )
        )

    return evaluate


@pytest.mark.parametrize(
    "value",
    ["", "it's", "back\\slash\\", "\\u0041", "${spark.app.name}", "a\nb", "🎁 %_"],
)
def test_string_literal_round_trips(value_of, value):
    assert value_of(literal(value)) == value


@pytest.mark.parametrize(
    ("value", "kind", "number"),
    [
        ("gid://platform/Product/12", "Product", 12),
        (
            "gid://platform/inventory_Level2/7?item=gid://platform/X/8",
            "inventory_Level2",
            7,
        ),
        ("gid://platform/Product/999999999999999999", "Product", 999999999999999999),
        ("gid://platform/Product/1999999999999999999", None, None),
        ("gid://platform/Product/012", None, None),
        ("gid://platform/Product/12\n", None, None),
        ("gid://platform/Prodüct/12", None, None),
        ("gid://Platform/Product/12", None, None),
        (" gid://platform/Product/12", None, None),
        (None, None, None),
    ],
)
def test_parses_gid_type_and_id(applied, value, kind, number):
    assert (applied(gid.gid_type, value), applied(gid.gid_id, value)) == (kind, number)


@pytest.mark.parametrize(
    ("number", "spelled"),
    [
        ("2", "2.0"),
        ("2.50", "2.5"),
        ("0", "0.0"),
        ("0.0001", "0.0001"),
        ("-1.25e-7", "-0.000000125"),
        ("1e7", "10000000.0"),
        ("12345678.9", "12345678.9"),
        ("123456789.12345678", "123456789.12345678"),
        ("2e23", "200000000000000000000000.0"),
    ],
)
def test_format_decimal_avoids_scientific_notation(value_of, number, spelled):
    assert value_of(numbers.format_decimal(f"{number}D")) == spelled


@pytest.mark.parametrize(
    ("amount", "rounded"),
    [
        ("6.255", "6.26"),
        ("1410.0", "1410.00"),
        ("", "0.00"),
        (None, "0.00"),
        ("999999999999.9999", "1000000000000.00"),
    ],
)
def test_two_decimals(applied, amount, rounded):
    assert applied(numbers.two_decimals, amount) == rounded


@pytest.mark.parametrize("limit", range(12))
def test_truncate_to_bytes_respects_character_boundaries(value_of, limit):
    value = "aé藍🎁"
    assert value_of(text.truncate_to_bytes(literal(value), limit)) == value.encode()[
        :limit
    ].decode(errors="ignore")


@pytest.mark.parametrize(
    ("price", "compare_at", "regular", "sale"),
    [
        ("5", "9", "9", "5"),
        ("5", "0.00", "0.00", "5"),
        ("5", "", "5", ""),
        ("5", None, "5", ""),
        (None, "9", "", ""),
    ],
)
def test_regular_and_sale_prices(applied, price, compare_at, regular, sale):
    assert applied(commerce.regular_price, price, compare_at) == regular
    assert applied(commerce.sale_price, price, compare_at) == sale


@pytest.mark.parametrize(
    ("domain", "host"),
    [
        ("a.example", "www.a.example"),
        ("www.a.example", "www.a.example"),
        ("www.shop.a.example", "shop.a.example"),
        ("awww.example", "www.aexample"),
        ("WWW.a.example", "WWW.a.example"),
        ("", None),
    ],
)
def test_storefront_host(applied, domain, host):
    assert applied(commerce.storefront_host, domain) == host


@pytest.mark.parametrize(
    ("barcode", "valid"),
    [
        ("96385074", True),
        ("036000291452", True),
        ("4006381333931", True),
        ("10614141000415", True),
        ("4006381333932", False),
        ("00000000", False),
        ("096385074", False),
        (None, False),
    ],
)
def test_gtin_validation(applied, barcode, valid):
    assert applied(commerce.is_valid_gtin, barcode) is valid


def test_duplicate_option_keeps_first_position_and_last_value(value_of):
    options = """CAST(array(('Size', 'S'), ('size', NULL), (NULL, 'é/'), ('Size', 'M'))
        AS ARRAY<STRUCT<name STRING, value STRING>>)"""
    assert (
        value_of(commerce.options_json(options)) == '{"Size":"M","size":null,"":"é/"}'
    )


@pytest.mark.parametrize(
    ("color", "links"), [(" Red\t", "b,a"), ("Écru", "b"), ("", "b,a,c")]
)
def test_media_are_matched_by_color(value_of, color, links):
    media = """CAST(array(('a', 'layered'), ('b', 'écru'), ('c', ''), ('', 'red'))
        AS ARRAY<STRUCT<src STRING, lower_alt STRING>>)"""
    assert value_of(commerce.color_image_links("'b'", media, literal(color))) == links


def test_column_names(applied):
    assert (
        applied(naming.metafield_column, "product", "app", "Care-Nöte É 🎁$,")
        == "parent_meta_care_nöteÉ$,"
    )
    assert applied(naming.translation_column, "pt-BR", "meta-title") == "ptBR_metatitle"
    assert applied(naming.option_column, "Finish, ÉTÉ") == "variant_finish, ÉtÉ"


def test_utc_functions_ignore_session_time_zone(cramped):
    timestamp = "TIMESTAMP '2024-02-29T23:59:59.999999Z'"
    hour = times.format_utc(
        times.truncate_to_utc_hour(timestamp), "yyyy-MM-dd HH:mm:ss"
    )
    month = times.format_utc(timestamp, "yyyy_MM")
    assert cramped.sql(f"SELECT {month}, {hour}").first() == (
        "2024_02",
        "2024-02-29 23:00:00",
    )


@pytest.mark.parametrize(
    ("dialect", "record"),
    [
        (CSV, '"a""b\\",,"\t","x\r\ny"'),
        (STANDARD_CSV, '"a""b\\",,\t,"x\r\ny"'),
        (BACKSLASH_CSV, '"a\\"b\\\\",,"\t","x\r\ny"'),
        (SINGLE_LINE_TSV, '"a\\"b\\\\"\t\t" "\t"x  y"'),
        (Dialect(delimiter="|", enclosure=""), 'a"b\\||\t|x\r\ny'),
        (Dialect(stripped="\t\\^]"), '"a""b",,,"x\r\ny"'),
        (Dialect(stripped="a-y", replacement='$1"'), '"$1""""b\\",,"\t","x\r\n$1"""'),
    ],
)
def test_dialects(value_of, dialect, record):
    assert (
        value_of(
            record_text(
                string_array(['a"b\\', "", "\t", "x\r\ny"]),
                dataclass_to_struct(dialect),
            )
        )
        == record
    )
    assert (
        value_of(
            fixed_record_text([*map(literal, ['a"b\\', "", "\t", "x\r\ny"])], dialect)
        )
        == record
    )


@pytest.mark.parametrize(
    ("slots", "record"), [((0, 5), '"a",,,,,"b"'), ((3, 2), ',,"b","a",,')]
)
def test_sparse_record_pads_missing_fields(value_of, slots, record):
    cells = "array(struct({} AS slot, 'a' AS text), struct({} AS slot, 'b' AS text))".format(
        *slots
    )
    assert value_of(sparse_record_text(cells, "6", dataclass_to_struct(CSV))) == record


def test_mixed_record_interleaves_sparse_and_fixed_cells(value_of):
    sparse_cells = "array(named_struct('slot', 6, 'text', 'z'), named_struct('slot', 2, 'text', 'y'))"
    record_expr = mixed_record_text(
        """array('a"b', NULL, '', NULL)""",
        "array(0, 1, 4, 5)",
        sparse_cells,
        "8",
        dataclass_to_struct(CSV),
    )
    assert value_of(record_expr) == '"a""b",,"y",,,,"z",'
