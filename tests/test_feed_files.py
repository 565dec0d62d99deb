"""Tests for the files published by feed jobs, read as a downstream consumer would read them."""

import gzip
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from feedloom import tuning
from feedloom.files import SharedPath
from feedloom.jobs import feeds, fields, markets, pulls
from feedloom.plans.export import export_feeds
from feedloom.plans.settings import FeedSettings
from feedloom.sinks import concatenate
from feedloom.sinks.concatenate import FileWriter
from feedloom.sinks.feeds import FEED_INDEX, uniform_feeds
from feedloom.sinks.store import Store
from tests.support import (
    make_export_rows,
    find_feed_files,
    read_feed_texts,
    fetch,
    parse_csv,
    presentment,
    product,
    record,
    variant,
)


def test_writes_one_sorted_file_per_shop(spark, cramped, messy_dir, tmp_path):
    plain_dir = str(tmp_path / "whole")
    compressed_dir = str(tmp_path / "split")
    feed_df = feeds.product_feed(spark, messy_dir, plain_dir)
    rows = sorted(
        feed_df.collect(), key=lambda row: (int(row.item_group_id), int(row.id or 0))
    )
    texts = read_feed_texts(spark, plain_dir)
    assert set(texts) == {str(row.shop_id) for row in rows}
    for shop, text in texts.items():
        assert parse_csv(text) == [
            feed_df.columns[1:],
            *(list(row[1:]) for row in rows if row.shop_id == int(shop)),
        ]
    assert {file.name for file in find_feed_files(spark, plain_dir).values()} == {
        "feed.csv"
    }

    feeds.product_feed(cramped, messy_dir, compressed_dir, compressed=True)
    assert read_feed_texts(spark, compressed_dir) == texts


@pytest.fixture
def part_counts(monkeypatch) -> Counter:
    """Count the tasks that write a part file for each shop's feed."""
    counts = Counter()
    original_write = FileWriter.write

    def count_and_write(writer, records, **options) -> None:
        parts = records.selectExpr("file", "spark_partition_id()").distinct().collect()
        counts.update(part.file.split("/")[0] for part in parts)
        original_write(writer, records, **options)

    monkeypatch.setattr(FileWriter, "write", count_and_write)
    return counts


@pytest.fixture
def set_hadoop(spark, monkeypatch):
    """Override the Hadoop configuration for one test and prevent tasks from copying feed files."""
    monkeypatch.delattr("feedloom.sinks.concatenate._ArrowWriter")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_values = []

    def set_property(name: str, value: str) -> None:
        original_values.append((name, hadoop_conf.get(name)))
        hadoop_conf.set(name, value)

    yield set_property
    for name, original_value in original_values:
        if original_value is None:
            hadoop_conf.unset(name)
        else:
            hadoop_conf.set(name, original_value)


IDS_ONLY = FeedSettings(
    fields=("id",), include_presentment_prices=False, compressed=True
)
FORTY_PRODUCTS = make_export_rows(*map(product, range(1, 41)))
EXPECTED_FEED = '"id","item_group_id"\n' + "".join(
    f',"{product_id}"\n' for product_id in range(1, 41)
)


def test_uses_native_filesystem_concat_when_supported(
    cramped, make_data, out_dir, part_counts, set_hadoop
):
    # RawLocalFileSystem supports concat, like HDFS and unlike the default local filesystem.
    set_hadoop("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    set_hadoop("fs.file.impl.disable.cache", "true")
    export_feeds(cramped, make_data(product_lines=FORTY_PRODUCTS), IDS_ONLY, out_dir)
    assert part_counts["1"] > 1 and read_feed_texts(cramped, out_dir) == {
        "1": EXPECTED_FEED
    }


def test_writes_feed_to_hadoop_only_filesystem(
    cramped, make_data, tmp_path, part_counts, set_hadoop
):
    set_hadoop("fs.viewfs.mounttable.feeds.link./mounted", tmp_path.as_uri())
    export_feeds(
        cramped,
        make_data(product_lines=FORTY_PRODUCTS),
        IDS_ONLY,
        "viewfs://feeds/mounted/out",
    )
    (entry,) = FEED_INDEX.read(Store(cramped, "viewfs://feeds/mounted/out")).collect()
    assert part_counts["1"] == 1 and SharedPath(cramped, entry.file).exists()
    feed_path = tmp_path / entry.file.removeprefix("viewfs://feeds/mounted/")
    assert gzip.decompress(feed_path.read_bytes()).decode() == EXPECTED_FEED
    assert list(feed_path.parents[1].iterdir()) == [feed_path.parent]


@pytest.mark.parametrize(
    ("shared_writes", "unused"),
    [(True, "_stream_together"), (False, "_extend_first_parts")],
)
def test_large_feed_is_written_in_parallel_to_single_file(
    spark, tmp_path, part_counts, monkeypatch, shared_writes, unused
):
    spark = spark.newSession()
    spark.conf.set(tuning.SHARED_WRITES, shared_writes)
    monkeypatch.delattr(concatenate, unused)
    df = spark.range(200_010).selectExpr("IF(id < 10, 1L, 2L) AS shop_id", "id")
    out_dir = str(tmp_path / "a b%20é")
    uniform_feeds(df, ["id"], ["-id"]).publish(Store(spark, out_dir))
    assert part_counts["2"] > 1
    assert read_feed_texts(spark, out_dir) == {
        shop: "".join(f'"{cell}"\n' for cell in ["id", *reversed(ids)])
        for shop, ids in {"1": range(10), "2": range(10, 200_010)}.items()
    }


def test_part_concatenation_is_idempotent(spark, tmp_path):
    contents = [b"first\n", b"2", b"third" * 100_000, b"\n"]
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content)
    parts = [
        Row(part=str(tmp_path / str(index)), size=len(content))
        for index, content in enumerate(contents)
    ]
    concatenate._extend_first_parts(spark, [parts, parts])
    assert (tmp_path / "0").read_bytes() == b"".join(contents)


@pytest.mark.parametrize(
    ("master", "is_on"),
    [("local[2]", True), ("yarn", False), ("local-cluster[2,1,512]", False)],
)
def test_shared_writes_are_enabled_by_default_only_in_local_mode(master, is_on):
    assert (
        tuning.shared_writes(
            SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf={})
        )
        == is_on
    )


@pytest.mark.parametrize(
    ("job", "left"),
    [
        (feeds.feed_csv_lines, [variant(2)]),
        (markets.localized_market_feed, [product(1), variant(2)]),
    ],
)
def test_removes_stale_feed_when_shop_has_no_rows(spark, make_data, out_dir, job, left):
    published_records = [product(1, publishedAt="2024-01-01T00:00:00Z"), variant(2)]
    job(
        spark,
        make_data(
            product_lines=make_export_rows(*published_records)
            + make_export_rows(*published_records, shop_id=2)
        ),
        out_dir,
    )
    job(spark, make_data(product_lines=make_export_rows(*left)), out_dir)
    assert list(find_feed_files(spark, out_dir)) == ["2"]


def test_product_without_variants_keeps_product_level_columns(spark, make_data):
    image = record("MediaImage", 1, preview={"image": {"url": "a.jpg"}})
    data_dir = make_data(
        product_lines=make_export_rows(product(7), image, product(8), image, variant(9))
    )
    without_variant, with_variant = sorted(
        feeds.product_feed(spark, data_dir).drop("shop_id").collect()
    )
    assert {
        name: cell for name, cell in without_variant.asDict().items() if cell != ""
    } == {
        "item_group_id": "7",
        "product_id": "7",
        "published_status": "unpublished",
        "image_link": "a.jpg",
        "additional_image_link": "a.jpg",
    }
    assert (with_variant.id, with_variant.image_link, with_variant.availability) == (
        "9",
        "",
        "in stock",
    )


def test_returned_records_match_file_contents(spark, messy_dir, out_dir):
    records = sorted(feeds.feed_csv_lines(spark, messy_dir, out_dir).collect())
    for shop, text in read_feed_texts(spark, out_dir).items():
        assert text == "".join(
            row.record_text + "\n" for row in records if row.shop_id == int(shop)
        )


def test_wide_feed_column_stats_match_file_contents(spark, messy_dir, out_dir):
    reported_stats = sorted(
        feeds.wide_catalog_feed(spark, messy_dir, out_dir).collect()
    )
    file_stats = [
        (int(shop), position, name, len(cells), sum(cell != "" for cell in cells))
        for shop, text in sorted(read_feed_texts(spark, out_dir).items())
        for position, (name, *cells) in enumerate(zip(*parse_csv(text), strict=True), 1)
    ]
    assert reported_stats == file_stats
    assert {file.name for file in find_feed_files(spark, out_dir).values()} == {
        "feed.csv.gz"
    }


def test_metafields_are_split_into_columns_per_shop(spark, make_data, out_dir):
    def make_metafield(key: str, value: str) -> dict:
        return record("Metafield", 1, key=key, value=value, namespace="n")

    def format_cell(value: str) -> str:
        return f'{{"value":"{value}","namespace":"n","description":""}}'

    shop1_records = [
        product(1),
        make_metafield("Z", "1"),
        make_metafield("z", "2"),
        variant(20),
        variant(3),
        make_metafield("a", "3"),
    ]
    shop1_records.append(product(2))
    shop2_records = [product(1), make_metafield("É", "4"), make_metafield("é", "5")]
    data_dir = make_data(
        metafield_lines=make_export_rows(*shop1_records)
        + make_export_rows(*shop2_records, shop_id=2, file_id=2)
    )
    feeds.metafield_split_feed(spark, data_dir, out_dir)
    assert {
        shop: parse_csv(text) for shop, text in read_feed_texts(spark, out_dir).items()
    } == {
        "1": [
            ["id", "item_group_id", "parent_meta_z", "variant_meta_a"],
            ["3", "1", format_cell("1"), format_cell("3")],
            ["20", "1", format_cell("1"), ""],
            ["", "2", "", ""],
        ],
        "2": [
            ["id", "item_group_id", "parent_meta_É", "parent_meta_é"],
            ["", "1", format_cell("4"), format_cell("5")],
        ],
    }


def test_columns_follow_module_order(spark, make_data, out_dir):
    data_dir = make_data(
        product_lines=make_export_rows(
            product(1), variant(2, selectedOptions=[{"name": "Names", "value": "x"}])
        ),
        translation_lines=make_export_rows(
            product(1, translations=[{"locale": "fr", "key": "title", "value": "y"}])
        ),
    )
    settings = FeedSettings(
        modules=("translations", "products", "meta"),
        fields=("variant_names", "id", "availability"),
        variant_names_split_columns=True,
        include_presentment_prices=False,
    )
    export_feeds(spark, data_dir, settings, out_dir)
    assert parse_csv(read_feed_texts(spark, out_dir)["1"]) == [
        [
            "id",
            "item_group_id",
            "fr_title",
            "availability",
            "variant_names",
            "product_meta",
            "variant_meta",
        ],
        ["2", "1", "y", "in stock", "x", "[]", "[]"],
    ]


def test_locale_filter_selects_columns_without_dropping_rows(spark, make_data, out_dir):
    french, german = (
        {"locale": locale, "key": "title", "value": "x"} for locale in ("fr", "de")
    )
    lines = make_export_rows(
        product(1, translations=[german, french]), product(2, translations=[german])
    )
    settings = FeedSettings(modules=("translations",), translations_locale="fr")
    export_feeds(spark, make_data(translation_lines=lines), settings, out_dir)
    feed_rows = parse_csv(read_feed_texts(spark, out_dir)["1"])
    assert feed_rows == [
        ["id", "item_group_id", "fr_title"],
        ["", "1", "x"],
        ["", "2", ""],
    ]


def test_failed_run_publishes_nothing_and_rerun_overwrites_feed(
    spark, make_data, out_dir, monkeypatch
):
    def run_export(*lines: dict) -> None:
        settings = FeedSettings(fields=("id",), include_presentment_prices=False)
        export_feeds(spark, make_data(product_lines=list(lines)), settings, out_dir)

    def raise_disk_full(*_):
        raise OSError("disk full")

    header = '"id","item_group_id"\n'
    run_export(
        *make_export_rows(product(1), product(2)),
        *make_export_rows(product(9), shop_id=2, file_id=2),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("feedloom.plans.export.write_quarantine", raise_disk_full)
        run_export(*make_export_rows(product(3)))
    assert read_feed_texts(spark, out_dir) == {
        "1": header + ',"1"\n,"2"\n',
        "2": header + ',"9"\n',
    }

    # The last line is intentionally truncated.
    run_export(*make_export_rows(variant(7), product(3), presentment(7), "{"))
    assert read_feed_texts(spark, out_dir) == {
        "1": header + ',"3"\n',
        "2": header + ',"9"\n',
    }
    quarantined_rows = Store(spark, out_dir).latest("quarantine").collect()
    assert Counter(row.reason for row in quarantined_rows) == {
        "orphan": 2,
        "bad_json": 1,
    }


def test_market_prices_are_written_to_one_file_per_country(spark, make_data, out_dir):
    priced_variant = variant(
        7, contextualPricing={"price": {"amount": "1.50", "currencyCode": "CAD"}}
    )
    canada_lines = [
        row | {"country": "CA"}
        for row in make_export_rows(priced_variant, "[]", {"id": "3"})
    ]
    data_dir = make_data(
        price_lines=canada_lines + make_export_rows(variant(8), file_id=2)
    )
    markets.contextual_price_export(spark, data_dir, out_dir)
    assert read_feed_texts(spark, out_dir) == {
        "1/market=CA": 'id,contextual_price\n7,"{""price"":{""amount"":""1.50"",""currencyCode"":""CAD""}}"\n3,null\n',
        "1/market=unspecified": "id,contextual_price\n8,null\n",
    }
    store = Store(spark, out_dir)
    assert store.latest("odd_countries").collect() == [(1, None)]
    assert store.latest("quarantine").select("line_no", "line_text").collect() == [
        (2, "[]")
    ]


def test_legacy_v4_feed_uses_backslash_escaping(spark, messy_dir, out_dir):
    feed_df = (
        pulls.legacy_v4_feed(spark, messy_dir, out_dir)
        .where("shop_id = 1")
        .drop("shop_id")
    )
    header, *rows = parse_csv(
        read_feed_texts(spark, out_dir)["1"], escapechar="\\", doublequote=False
    )
    assert (header, sorted(rows)) == (
        feed_df.columns,
        sorted(map(list, feed_df.collect())),
    )


def test_feed_delta_lists_removals_and_is_empty_when_unchanged(
    spark, make_data, out_dir
):
    removal_fetches = [fetch(1, {"id": 1, "price": "2.0"}), fetch(2, pull_no=2)]
    unchanged_fetches = [
        fetch(3, {"id": 1}, shop_id=2),
        fetch(4, {"id": 1}, shop_id=2, pull_no=2),
    ]
    pulls.feed_delta(
        spark, make_data(paged_products=removal_fetches + unchanged_fetches), out_dir
    )
    deltas = {
        shop: parse_csv(text)[1:]
        for shop, text in read_feed_texts(spark, out_dir).items()
    }
    assert deltas == {"1": [["1", "removed", "", "2.0", "", "", ""]], "2": []}


def test_extra_fields_ignore_blanks_and_duplicates(spark, make_data):
    data_dir = make_data(
        product_lines=make_export_rows(
            product(1, fit="slim"), variant(2), variant(3, fit="", seenBy=4)
        )
    )
    feed_df = feeds.extra_fields_feed(
        spark,
        data_dir,
        extra_parent_fields=" fit,, ",
        extra_variant_fields="seenBy,fit",
    )
    assert feed_df.columns == ["shop_id", "id", "item_group_id", "fit", "seen_by"]
    assert sorted(feed_df.collect()) == [
        (1, "2", "1", "slim", ""),
        (1, "3", "1", "", "4"),
    ]


def test_presentment_prices_can_be_filtered_by_currency(spark, make_data):
    prices = [presentment(2), presentment(2, "6.255", "KWD")]
    data_dir = make_data(
        product_lines=make_export_rows(product(1), variant(2), *prices)
    )
    prices_json = (
        fields.presentment_prices(spark, data_dir, currencies="USD, KWD")
        .first()
        .presentment_prices
    )
    assert (
        prices_json
        == '[{"price":{"amount":"6.26","currency_code":"KWD"},"compare_at_price":null}]'
    )


def test_shops_without_a_country_are_reported(spark, make_data, out_dir):
    shops = [
        {"shop_id": n, "shop_name": "a", "country_code": code}
        for n, code in enumerate(["US", "", None], 1)
    ]
    fields.variant_links(
        spark,
        make_data(shops=shops, product_lines=make_export_rows(product(1), shop_id=9)),
        out_dir,
    )
    assert sorted(
        row.shop_id
        for row in Store(spark, out_dir).latest("shops_without_country").collect()
    ) == [2, 3, 9]


def test_unknown_modules_are_rejected():
    with pytest.raises(ValueError, match="orders"):
        FeedSettings(modules=("products", "orders"))
