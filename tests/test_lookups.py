"""Tests for point lookups and keyset pagination on tables sorted by ID."""

import json
import random

import pytest

from feedloom.cli import main
from feedloom.jobs import lookups
from feedloom.sinks.indexes import MAX_SPANS, PagedTable
from feedloom.sinks.layouts import SortedLayout
from feedloom.sinks.store import Store
from tests.meter import metered
from tests.support import NOON, make_export_rows, make_df, pairs, product, variant

ITEMS = PagedTable(
    name="items",
    schema="shop_id BIGINT, item BIGINT, place BIGINT, previous_id BIGINT",
    id_column="item",
    layout=SortedLayout(["shop_id", "item"]),
)
CURSOR = "shop_id BIGINT, after_id BIGINT, page_size INT"
# The data is skewed: shop 0 has nearly all rows. Each shop's IDs are 3, 6, 9 and so on.
ITEM_COUNTS_BY_SHOP = {0: 150_000} | dict.fromkeys(range(1, 101), 10)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    shops_df = make_df(
        spark, list(ITEM_COUNTS_BY_SHOP.items()), "shop_id BIGINT, size BIGINT"
    )
    store = Store(spark, str(tmp_path_factory.mktemp("index")))
    with store.publish("index") as release:
        ITEMS.replace(
            release,
            shops_df.selectExpr(
                "shop_id", "explode(sequence(3L, 3 * size, 3L)) AS item"
            ),
            shops_df,
        )
    return store


def test_lookup_and_pagination_avoid_full_scan_of_large_shop(spark, store):
    with metered(spark) as metrics:
        matched_df = ITEMS.lookup(
            store,
            make_df(
                spark, [(0, 30), (0, 31), (0, 449_997)], "shop_id BIGINT, item BIGINT"
            ),
        )
        assert sorted(matched_df.collect()) == [
            (0, 30, 10, 27),
            (0, 449_997, 149_999, 449_994),
        ]
        page_df = ITEMS.pages(store, make_df(spark, [(0, 200_000, 2)], CURSOR)).select(
            "page_place", "item"
        )
        assert sorted(page_df.collect()) == [(1, 200_001), (2, 200_004)]
    assert metrics.totals["rows_read"] < ITEM_COUNTS_BY_SHOP[0] / 10


@pytest.mark.parametrize(
    "shop_count", [3, MAX_SPANS + 30], ids=["a range per shop", "one range"]
)
def test_pages_match_slices_of_sorted_ids(spark, store, shop_count):
    rng = random.Random(0)
    cursors = {
        (n % shop_count, rng.randint(-2, 35), rng.randint(0, 12)) for n in range(300)
    }
    cursors |= {(0, 449_998, 5), (0, 450_000, 5), (999, 0, 5)}
    expected = [
        (shop_id, after_id, page_size, *entry)
        for shop_id, after_id, page_size in cursors
        for entry in enumerate(
            range(3, 3 * ITEM_COUNTS_BY_SHOP.get(shop_id, 0) + 1, 3)[
                max(after_id, 0) // 3 :
            ][:page_size],
            1,
        )
    ]
    pages_df = ITEMS.pages(
        store, make_df(spark, [*cursors, (None, 0, 5), (1, None, 5)], CURSOR)
    )
    assert sorted(
        pages_df.select(
            "shop_id", "after_id", "page_size", "page_place", "item"
        ).collect()
    ) == sorted(expected)


def test_export_is_reread_only_when_changed(
    spark, make_data, out_dir, monkeypatch, capsys
):
    requests = [
        {
            "request_id": 1,
            "shop_id": 1,
            "requested_at": NOON,
            "product_filters": pairs(ids="5, 7"),
        }
    ]
    lines = make_export_rows(
        product(5, title="Boot"), variant(20), variant(3), product(7), product(8)
    )
    data_dir = make_data(
        product_lines=lines + make_export_rows(product(1), shop_id=2, file_id=2),
        export_requests=requests,
    )
    lookups.catalog_index(spark, data_dir, out_dir)
    with monkeypatch.context() as patch:
        patch.delattr(lookups, "read_catalog")
        result_df = lookups.requested_product_lookup(spark, data_dir, out_dir)
    assert sorted(result_df.collect()) == [
        (1, 5, True, "Boot", [3, 20]),
        (1, 7, True, None, []),
    ]

    updated_data_dir = make_data(
        product_lines=make_export_rows(product(90), product(91)),
        export_requests=requests,
    )
    result_df = lookups.requested_product_lookup(spark, updated_data_dir, out_dir)
    assert sorted(result_df.collect()) == [
        (1, 5, False, None, []),
        (1, 7, False, None, []),
    ]

    assert (
        main(
            [
                "products",
                "--out",
                out_dir,
                "--shop",
                "1",
                "--after",
                "4",
                "--limit",
                "0",
            ]
        )
        == 0
    )
    assert main(["products", "--out", out_dir, "--shop", "2", "--ids", "1"]) == 0
    output_rows = [
        list(json.loads(line).values()) for line in capsys.readouterr().out.splitlines()
    ]
    assert output_rows == [[1, 4, 1, 1, 90, None, 0], [2, 1, True, None, []]]


def test_page_sizes_are_clamped_to_platform_limits(spark, make_data):
    filters = [
        {"limit": "0"},
        {"limit": "9000"},
        {"since_id": "10"},
        {"since_id": "298", "limit": "7"},
        {"limit": "x"},
    ]
    requests = [
        {
            "request_id": request_id,
            "shop_id": 1,
            "requested_at": NOON,
            "product_filters": pairs(**values),
        }
        for request_id, values in enumerate(filters)
    ]
    data_dir = make_data(
        product_lines=make_export_rows(*map(product, range(1, 301))),
        export_requests=requests,
    )
    ids_by_page = (
        lookups.requested_product_pages(spark, data_dir)
        .toPandas()
        .groupby(["request_id", "page_size"])
        .product_id
    )
    id_ranges = ids_by_page.agg(["min", "max"]).reset_index().to_numpy().tolist()
    assert id_ranges == [
        [0, 1, 1, 1],
        [1, 250, 1, 250],
        [2, 50, 11, 60],
        [3, 7, 299, 300],
    ]


def test_larger_pages_do_not_collect_more_data_to_driver(spark, store):
    bytes_collected = []
    for page_size in (1, 250):
        cursors_df = make_df(
            spark, [(0, 100 * n, page_size) for n in range(2000)], CURSOR
        )
        pages_df = ITEMS.pages(store, cursors_df)
        with metered(spark) as metrics:
            assert (
                pages_df.selectExpr("count(*)", "max(hash(*))").first()[0]
                == 2000 * page_size
            )
        bytes_collected.append(metrics.totals["bytes_collected"])
    assert bytes_collected[1] < bytes_collected[0] + 500_000
