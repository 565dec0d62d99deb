"""Tests for reading exports: line classification, parent attribution and JSON Lines files."""

import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedloom import tuning
from feedloom.functions.trees import outline
from feedloom.jobs.audits import file_verdicts, line_attribution, line_quarantine
from feedloom.jobs.feeds import full_catalog_feed, product_feed
from feedloom.jobs.profiles import export_field_profile
from feedloom.sinks.store import Store
from feedloom.sources.decode import decode
from feedloom.sources.formats import (
    CATALOG_FORMATS,
    INVENTORY,
    PRODUCT,
    PRODUCTS,
    VARIANT,
)
from feedloom.sources.tables import read_table
from tests.meter import metered
from tests.support import (
    collect_multiset,
    run_expected_sql,
    make_export_rows,
    make_df,
    gid,
    presentment,
    product,
    record,
    variant,
)

# Pairs of input line and expected kind or reason. The malformed lines are synthetic.
ROUTES = [
    (product(1), "Product"),
    ({"id": "gid://platform/PRODUCTVARIANT/1?x"}, "ProductVariant"),
    (r' {"id" : "gid:\/\/platform\/Product\/1"} ', "Product"),
    ({"id": "", "publication": {"id": gid("Channel", 1)}}, "Publication"),
    (presentment(1), "PresentmentPrice"),
    ({"__parentId": gid("Product", 1)}, "skipped"),
    (record("Video", 1, publication=3), "unknown"),
    ({"id": None, "title": "x"}, "no_id"),
    ({"id": "7", "__parentId": gid("ProductVariant", 1)}, "bad_gid"),
    ({"__parentId": "7"}, "bad_gid"),
    *(
        (text, "bad_json")
        for text in (
            "",
            " ",
            "null",
            "7",
            "[{}]",
            "{",
            "{}}",
            "{} x",
            "{},{}",
            "{},null",
            "{}]",
        )
    ),
    *(
        (text, "bad_json")
        for text in (
            "{'id':'x'}",
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\t"}',
            '{"a":"\\q"}',
        )
    ),
    *(
        (json.dumps(product(1)) + suffix, "bad_json")
        for suffix in (",null]}junk", ',null],"x":[{}', '],"items":[{}')
    ),
]


@pytest.mark.parametrize("with_trees", [False, True])
def test_decode_assigns_kind_or_rejection_reason(spark, make_data, with_trees):
    raw_df = read_table(
        spark,
        make_data(product_lines=make_export_rows(*(line for line, _ in ROUTES))),
        "product_lines",
    )
    decoded_rows = (
        decode(raw_df, PRODUCTS, {}, with_trees=with_trees).orderBy("line_no").collect()
    )
    assert [row.kind or row.reason for row in decoded_rows] == [
        expected for _, expected in ROUTES
    ]


def test_tree_decoding_matches_schema_decoding(spark, messy_dir):
    raw_df = read_table(spark, messy_dir, "product_lines")
    fields = {kind: list(kind.fields) for kind in PRODUCTS.kinds}
    assert collect_multiset(
        decode(raw_df, PRODUCTS, fields, with_trees=True).drop("tree")
    ) == collect_multiset(decode(raw_df, PRODUCTS, fields))


def test_extra_fields_of_any_name_and_type_are_decoded_as_strings(spark, make_data):
    fields = {
        "a.b": "dotted",
        'it\'s "odd"?': True,
        "size": 100.5,
        "grams": 2000,
        "seo": {"title": [1]},
        "no": None,
    }
    # The second line intentionally contains a duplicate key.
    lines = make_export_rows(
        product(1, unasked="x", **fields),
        json.dumps(variant(2, size=1)).replace("{", '{"size": 0, '),
    )
    raw_df = read_table(spark, make_data(product_lines=lines), "product_lines")
    decoded_df = decode(
        raw_df.withColumn("extra_names", F.lit([*fields, "absent"])),
        PRODUCTS,
        {PRODUCT: [], VARIANT: []},
    )
    product_row, variant_row = decoded_df.orderBy("line_no").collect()
    expected_values = ["dotted", "true", "100.5", "2000", '{"title":[1]}', None]
    assert product_row.product.extras == dict(zip(fields, expected_values, strict=True))
    assert (variant_row.kind, variant_row.record_id, variant_row.variant.extras) == (
        "ProductVariant",
        2,
        None,
    )


def test_field_profile_matches_expected_counts(spark, make_data):
    nested_product = product(
        1,
        a={"b": "", "none": None},
        rows=[[1, "[2]"], [], {"ok": False}],
        **{"a.b": 2.5e300},
    )
    lines = make_export_rows(
        nested_product, record("Video", 1, unseen=1)
    ) * 2 + make_export_rows(product(1), shop_id=2, file_id=2)
    profile_df = export_field_profile(spark, make_data(product_lines=lines)).drop(
        "source_table", "kind"
    )
    assert sorted(profile_df.collect()) == [
        (1, "a.b", 1, 1, 1, 1, 0, 1),
        (1, "id", 1, 1, 1, 0, 0, 0),
        (1, "rows[].ok", 1, 1, 0, 0, 1, 0),
        (1, "rows[][]", 1, 1, 1, 1, 0, 0),
        (2, "a.b", 1, 0, 0, 0, 0, 0),
        (2, "id", 1, 1, 1, 0, 0, 0),
        (2, "rows[].ok", 1, 0, 0, 0, 0, 0),
        (2, "rows[][]", 1, 0, 0, 0, 0, 0),
    ]


def test_field_profile_deduplicates_lines_without_full_shuffle(spark, make_data):
    lines = make_export_rows(
        *(product(n, tags=["new"] * (n % 4)) for n in range(1, 20_001)), first_line=-70
    )
    lines[9]["line_no"] = None
    duplicates = [
        lines[1],
        lines[9],
        lines[133],
        *[lines[1001]] * 2,
        *[lines[2002]] * 3,
        lines[2003],
        *[lines[3003]] * 500,
    ]
    data_dir = make_data(product_lines=lines + duplicates)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    with metered(session) as metrics:
        profile_df = export_field_profile(session, data_dir).select(
            "field_path", "kind_lines", "line_count", "text_count"
        )
        assert sorted(profile_df.collect()) == [
            ("id", 20_000, 20_000, 20_000),
            ("tags[]", 20_000, 15_000, 30_000),
        ]
    assert metrics.totals["rows_shuffled"] < len(lines) / 10


def test_outline_preserves_keys_and_types_and_masks_values(spark):
    document = {
        'a1": 2': ['"k": 3', "", "\\", -2.5e-30, 10],
        "": {"": "", "b": '"\n' * 200_000},
        "-7": [True, None, ":"],
    }
    expected = {
        'a1": 2': ["x", "", "x", 0, 0],
        "": {"": "", "b": "x"},
        "-7": [True, None, "x"],
    }
    json_rows = [
        (json.dumps(document, separators=separators),)
        for separators in ((",", ":"), (" , ", "\t: "))
    ]
    outlines = (
        make_df(spark, json_rows, "line STRING").selectExpr(outline("line")).collect()
    )
    assert [json.loads(text) for (text,) in outlines] == [expected, expected]


def test_line_length_limit_is_measured_in_bytes(spark, make_data):
    def make_line(size_bytes: int) -> str:
        template = json.dumps(variant(1, note="é" * 1000 + "@"), ensure_ascii=False)
        return template.replace("@", "a" * (size_bytes - len(template.encode()) + 1))

    limit = INVENTORY.max_line_bytes
    data_dir = make_data(
        inventory_lines=make_export_rows(make_line(limit), make_line(limit + 1))
    )
    assert line_quarantine(spark, data_dir).collect() == [
        ("inventory_lines", 1, 1, 2, "too_long", limit + 1)
    ]


@pytest.mark.parametrize(
    ("block_lines", "gap"), [(1, 1), (7, 1), (100_000, 1), (7, 100_000), (2, 10**9)]
)
def test_line_attribution_matches_sequential_scan(spark, make_data, block_lines, gap):
    rng = random.Random(block_lines)
    rows, expected = [], []
    for file_id in (1, 2, 3):
        current_product_id = current_variant_id = None
        for position in sorted(rng.sample(range(-50, 900), 300)):
            line_no = position * gap
            record_id = position + 100
            kind = rng.choices(
                ["Product", "ProductVariant", "MediaImage", "Video"], [1, 4, 30, 5]
            )[0]
            rows += make_export_rows(
                record(kind, record_id), file_id=file_id, first_line=line_no
            ) * rng.randint(1, 2)
            if kind == "Product":
                current_product_id = record_id
                current_variant_id = None
            elif kind == "ProductVariant" and current_product_id:
                current_variant_id = record_id
            if kind != "Video":
                expected.append(
                    (
                        1,
                        file_id,
                        line_no,
                        kind,
                        record_id,
                        current_product_id,
                        current_variant_id,
                    )
                )
    rng.shuffle(rows)
    session = spark.newSession()
    session.conf.set(tuning.BLOCK_LINES, block_lines)
    assert (
        sorted(line_attribution(session, make_data(product_lines=rows)).collect())
        == expected
    )


def test_quarantine_preserves_full_line_text(spark, make_data, out_dir):
    # The last line is intentionally truncated.
    lines = make_export_rows(
        variant(1), presentment(1), product(1), '{"id":"' + "x" * 5000
    )
    line_quarantine(spark, make_data(product_lines=lines * 2), out_dir)
    quarantined_rows = (
        Store(spark, out_dir)
        .latest("quarantine")
        .orderBy("line_no")
        .select("reason", "line_text")
        .collect()
    )
    assert quarantined_rows == [
        (reason, lines[n]["line_text"])
        for n, reason in ((0, "orphan"), (1, "orphan"), (3, "bad_json"))
    ]


def test_only_accepted_files_are_published(spark, make_data, out_dir):
    valid_rows = make_export_rows(product(1), presentment(9), record("Video", 1))
    invalid_rows = make_export_rows(variant(2), product(2), file_id=2)
    file_verdicts(spark, make_data(product_lines=valid_rows + invalid_rows), out_dir)
    published_df = read_table(
        spark, Store(spark, out_dir).releases()[-1].folder, "product_lines"
    )
    assert [row.line_text for row in published_df.orderBy("line_no").collect()] == [
        row["line_text"] for row in valid_rows
    ]
    assert product_feed(spark, Store(spark, out_dir).releases()[-1].folder).count() == 1


def write_download_file(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


@pytest.fixture
def splitting(spark):
    """Return a session that reads even small files in multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_line_numbers_are_preserved_across_splits_part_files_and_gzip(
    splitting, tmp_path
):
    lines = [
        "" if number % 50 == 0 else f"line {number} é\r" * (number % 7)
        for number in range(1, 6001)
    ] + ["last"]
    partition_dir = tmp_path / "price_lines" / "shop_id=5" / "country=CA"
    write_download_file(partition_dir / "file_id=1", "export.jsonl", "\n".join(lines))
    write_download_file(
        partition_dir / "file_id=2", "part-9.jsonl.gz", "\n".join(lines[:100]) + "\n"
    )
    write_download_file(
        partition_dir / "file_id=2", "part-10.jsonl", "\n".join(lines[100:]) + "\n"
    )
    columns = ["shop_id", "country", "file_id", "line_no", "line_text"]
    lines_df = read_table(splitting, str(tmp_path), "price_lines").select(*columns)
    assert sorted(lines_df.collect()) == [
        (5, "CA", file_id, *line) for file_id in (1, 2) for line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize(
    ("name", "is_copied"), [("export.jsonl", False), ("export.jsonl.gz", True)]
)
def test_text_is_read_in_place_except_for_large_gzip_files(
    splitting, tmp_path, name, is_copied
):
    splitting.conf.set(tuning.DECOMPRESSED_BYTES, "50000")
    lines = [f"line {number}" for number in range(1, 10_001)]
    for shop_id in (1, 2):
        write_download_file(
            tmp_path / "product_lines" / f"shop_id={shop_id}" / "file_id=1",
            name,
            "\n".join(lines),
        )
    with metered(splitting) as metrics:
        lines_df = read_table(splitting, str(tmp_path), "product_lines")
        # Either the new partition size or the filter would change the input splits of a plain scan.
        splitting.conf.set("spark.sql.files.maxPartitionBytes", "7k")
        assert sorted(
            lines_df.where("shop_id = 2").select("line_no", "line_text").collect()
        ) == list(enumerate(lines, 1))
    assert (
        metrics.totals["rows_shuffled"] < 100
        and (metrics.totals["rows_written"] > 100) == is_copied
    )


def test_shop_filter_prunes_other_partitions(spark, tmp_path):
    table_dir = tmp_path / "product_lines"
    write_download_file(table_dir / "shop_id=1" / "file_id=1", "export.jsonl", "{}")
    # This dummy file is not valid gzip, so opening it would fail.
    (table_dir / "shop_id=2" / "file_id=1").mkdir(parents=True)
    (table_dir / "shop_id=2" / "file_id=1" / "export.jsonl.gz").write_text("plain")
    lines_df = read_table(spark, str(tmp_path), "product_lines", shop_id=1)
    assert lines_df.select("shop_id", "line_no", "line_text").collect() == [
        (1, 1, "{}")
    ]
    assert read_table(spark, str(tmp_path), "product_lines", shop_id=3).collect() == []


def test_feed_from_files_matches_feed_from_tables(spark, messy_dir, tmp_path):
    for export_format in CATALOG_FORMATS:
        lines_pdf = (
            read_table(spark, messy_dir, export_format.table)
            .distinct()
            .orderBy("line_no")
            .toPandas()
        )
        for (shop_id, file_id), file_pdf in lines_pdf.groupby(["shop_id", "file_id"]):
            partition_dir = (
                tmp_path
                / export_format.table
                / f"shop_id={shop_id}"
                / f"file_id={file_id}"
            )
            write_download_file(
                partition_dir,
                "export.jsonl.gz" if file_id % 2 else "export.jsonl",
                "\n".join(file_pdf.line_text) + "\n",
            )
    read_table(spark, messy_dir, "shops").write.parquet(str(tmp_path / "shops.parquet"))
    assert (
        collect_multiset(full_catalog_feed(spark, str(tmp_path)))
        == run_expected_sql("full_catalog_feed", messy_dir)[1]
    )
