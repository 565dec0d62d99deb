"""Tests for keyed loads: written results, scan pruning and shuffle volume."""

import re
from dataclasses import replace

import pytest

from feedloom import tuning
from feedloom.jobs import upserts
from feedloom.operators.keyed import union_all
from feedloom.operators.sieve import apply_bloom_filter
from feedloom.operators.spans import (
    MAX_COVERING_GROUPS,
    MAX_COVERING_SPANS,
    covering_condition,
)
from feedloom.sinks.layouts import PartitionedLayout
from feedloom.sinks.loads import (
    append_unique_batches,
    insert_ignore,
    upsert,
    compute_upsert_effects,
)
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable, Table
from tests.meter import metered
from tests.support import fetch, make_df

KEY = ["shop_id", "item"]
SCHEMA = "shop_id BIGINT, item BIGINT, pull_no INT, name STRING, price INT"
PRICES = KeyedTable(
    name="prices",
    schema=SCHEMA,
    key=KEY,
    precedence=["pull_no"],
    layout=PartitionedLayout(bucket_key=KEY),
)
REGISTRY = Table(name="registry", schema=SCHEMA, layout=PartitionedLayout())
HISTORY = Table(
    name="history", schema=SCHEMA, layout=PartitionedLayout(columns=["pull_no"])
)
STORED_ROW_COUNT = 60_000


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(tuning.TABLE_BUCKETS, "3")
    session.conf.set(tuning.SHOP_GROUPS, "4")
    return Store(session, str(tmp_path / "a b%20é"))


def items(store: Store, start: int, end: int, pull_no: str = "1"):
    columns = [
        "id % 20 AS shop_id",
        "id AS item",
        f"int({pull_no}) AS pull_no",
        "'a' AS name",
        "1 AS price",
    ]
    return store.spark.range(start, end, 1, 2).selectExpr(*columns)


def fill(store: Store, table: Table, pull_no: str = "1") -> None:
    with store.publish("fill") as release:
        table.load(release, items(store, 0, STORED_ROW_COUNT, pull_no))


def get_scanned_partitions(df, partition_column: str) -> set[str]:
    return {
        value
        for file in df.inputFiles()
        for value in re.findall(rf"/{partition_column}=(\d+)/", file)
    }


def test_upsert_does_not_shuffle_stored_rows(store, capsys):
    fill(store, PRICES, pull_no="0")
    fill(store, PRICES)
    updates_df = items(
        store, STORED_ROW_COUNT - 100, STORED_ROW_COUNT + 100, pull_no="2"
    ).drop("name")
    compute_upsert_effects(PRICES, store, updates_df).explain()
    plan = capsys.readouterr().out
    target_plan = plan[plan.index("SortAggregate") : plan.index("FileScan")]
    assert "Bucketed: true" in plan and "Exchange" not in target_plan

    with metered(store.spark) as metrics, store.publish("patch") as release:
        upsert(PRICES, release, updates_df)
    assert (
        metrics.totals["rows_shuffled"] <= 4 * 200
        and metrics.totals["rows_written"] == 200
    )
    counts_df = PRICES.read(store).groupBy("pull_no", "name").count()
    assert set(counts_df.collect()) == {
        (1, "a", STORED_ROW_COUNT - 100),
        (2, "a", 100),
        (2, None, 100),
    }
    assert not [
        table
        for table in store.spark.catalog.listTables()
        if table.name.startswith("feedloom")
    ]


def test_single_shop_upsert_scans_one_partition(store):
    fill(store, PRICES)
    effects_df = compute_upsert_effects(
        PRICES, store, items(store, 0, 1000).where("shop_id = 7")
    )
    assert (
        len(get_scanned_partitions(effects_df, "shop_group"))
        == 1
        < len(get_scanned_partitions(PRICES.read(store), "shop_group"))
    )
    assert effects_df.groupBy("effect").count().collect() == [("unchanged", 50)]


@pytest.mark.parametrize("max_loads", [1, 32])
def test_upsert_is_correct_after_bucket_config_changes(store, max_loads):
    table = replace(PRICES, max_loads=max_loads)
    with store.publish("first") as release:
        upsert(
            table,
            release,
            make_df(
                store.spark, [(1, item, 2, "kept", 5) for item in (1, 2, 3)], SCHEMA
            ),
        )
    store.spark.conf.set(tuning.TABLE_BUCKETS, "7")
    store.spark.conf.set(tuning.SHOP_GROUPS, "9")
    store = Store(store.spark, store.folder)

    rows = [(1, 1, 2, 5), (1, 2, 3, None), (1, 3, 1, 9), (1, 4, 3, 7)]
    updates_df = make_df(
        store.spark, rows, "shop_id BIGINT, item BIGINT, pull_no INT, price INT"
    )
    effects = compute_upsert_effects(table, store, updates_df).orderBy("item").collect()
    assert [row.effect for row in effects] == [
        "unchanged",
        "updated",
        "stale",
        "inserted",
    ]
    with store.publish("second") as release:
        upsert(table, release, updates_df)
    expected = [
        (1, 1, 2, "kept", 5),
        (1, 2, 3, "kept", None),
        (1, 3, 2, "kept", 5),
        (1, 4, 3, None, 7),
    ]
    assert sorted(table.read(store).collect()) == expected


def test_append_unique_batches_scans_only_matching_partitions(store):
    fill(store, HISTORY, pull_no="id % 3")
    incoming_rows = [
        (7, 1, 1, "new", 1),
        (7, 1, 5, "twice", 1),
        (7, 1, 5, "twice", 2),
        (7, 2, 5, "sound", 1),
    ]
    with metered(store.spark) as metrics, store.publish("pulls") as release:
        batch_results_df = append_unique_batches(
            HISTORY,
            release,
            make_df(store.spark, incoming_rows, SCHEMA),
            upserts.BATCH_KEY,
            "item",
        )
    assert sorted(batch_results_df.collect()) == [
        (7, 1, 1, 0, None, None),
        (7, 5, 3, 1, 1, 1),
    ]
    scanned_df = HISTORY.scan(store, batch_results_df)
    assert (
        get_scanned_partitions(scanned_df, "of_pull_no") == {"1"}
        and len(get_scanned_partitions(scanned_df, "shop_group")) == 1
    )
    assert metrics.totals["rows_read"] < scanned_df.count() + 50 < STORED_ROW_COUNT / 4
    assert HISTORY.read(store).count() == STORED_ROW_COUNT + 1


def test_insert_ignore_shuffle_is_proportional_to_input_size(store):
    fill(store, REGISTRY)
    with metered(store.spark) as metrics, store.publish("more") as release:
        insert_ignore(
            REGISTRY,
            release,
            items(store, STORED_ROW_COUNT - 500, STORED_ROW_COUNT + 500, pull_no="2"),
            KEY,
        )
    assert metrics.totals["rows_shuffled"] < 5 * 1000
    assert set(REGISTRY.read(store).groupBy("pull_no").count().collect()) == {
        (1, STORED_ROW_COUNT),
        (2, 500),
    }


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1 << 20, 800), (12_000, 20_000), (8, 80_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_strangers):
    session = spark.newSession()
    session.conf.set(tuning.FILTER_BYTES, limit)
    df = session.range(100_000)
    keys_df = session.range(0, 100_000, 5).selectExpr("int(id) AS id")
    true_positives, false_positives = (
        apply_bloom_filter(df, keys_df)
        .selectExpr("count_if(id % 5 = 0)", "count_if(id % 5 != 0)")
        .first()
    )
    assert true_positives == 20_000 and false_positives <= most_strangers


def make_single_shop_items(store: Store, *ranges: tuple[int, int], pull_no: str = "1"):
    df = union_all(items(store, *bounds, pull_no) for bounds in ranges)
    return df.selectExpr("7L AS shop_id", "* EXCEPT (shop_id)")


def test_upsert_into_large_shop_prunes_pages_by_key(store):
    with store.publish("fill") as release:
        PRICES.load(release, make_single_shop_items(store, (0, 300_000)))
    updates_df = make_single_shop_items(
        store, (50, 150), (150_000, 150_100), (299_950, 300_050), pull_no="2"
    )
    with metered(store.spark) as metrics:
        effect_counts = (
            compute_upsert_effects(PRICES, store, updates_df)
            .groupBy("effect")
            .count()
            .collect()
        )
    assert (
        dict(effect_counts) == {"updated": 250, "inserted": 50}
        and metrics.totals["rows_read"] < 300_000 / 15
    )


def test_insert_ignore_into_large_shop_prunes_pages_by_key(store):
    table = replace(REGISTRY, layout=PartitionedLayout(sort_key=KEY))
    with store.publish("fill") as release:
        table.load(release, make_single_shop_items(store, (0, 300_000)).repartition(5))
    incoming_df = make_single_shop_items(
        store, (50, 150), (299_950, 300_050), pull_no="2"
    )
    with metered(store.spark) as metrics, store.publish("more") as release:
        insert_ignore(table, release, incoming_df, KEY)
    assert metrics.totals["rows_read"] < 300_000 / 50
    assert dict(table.read(store).groupBy("pull_no").count().collect()) == {
        1: 300_000,
        2: 50,
    }


KEY_SETS = {
    "none": ([], 0),
    "nulls": ([(None, 1), (1, None)], 0),
    "extreme ids": ([(-1, -(2**63)), (-1, 2**63 - 1), (2, -5), (2, -5)], 0),
    "clusters": (
        [
            (shop, start + n)
            for shop in (1, 2)
            for start in (-900, 0, 900)
            for n in range(40)
        ],
        0,
    ),
    "too many clusters": (
        [(1, 3 * n) for n in range(100)] + [(1, -999), (1, 999)],
        200,
    ),
    "many shops": (
        [(2 * shop, shop) for shop in range(MAX_COVERING_SPANS + 1)],
        2 * MAX_COVERING_SPANS,
    ),
    "too many shops": (
        [(shop, 0) for shop in range(MAX_COVERING_GROUPS + 1)],
        4 * 2000,
    ),
}


@pytest.mark.parametrize("name", KEY_SETS)
def test_covering_condition_has_bounded_size_and_matches_all_keys(spark, name):
    keys, max_false_positives = KEY_SETS[name]
    non_null_keys = {key for key in keys if None not in key}
    schema = "shop_id BIGINT, item BIGINT"
    stored_keys = non_null_keys | {
        (shop, item) for shop in range(4) for item in range(-1000, 1000)
    }
    condition = covering_condition(make_df(spark, keys, schema), *KEY)
    matched_keys = set(
        make_df(spark, list(stored_keys), schema).where(condition).collect()
    )
    assert (
        non_null_keys <= matched_keys
        and len(matched_keys - non_null_keys) <= max_false_positives
    )
    assert condition.count(" OR ") < MAX_COVERING_SPANS


def test_variant_sync_writes_only_changes_and_skips_processed_pulls(
    spark, make_data, out_dir
):
    first_pull = [fetch(1, {"id": 1, "price": "1"}, {"id": 2, "price": "1"})]
    second_pull = [fetch(2, {"id": 1, "price": "1"}, {"id": 2}, {"id": 3}, pull_no=2)]
    upserts.variant_sync(spark, make_data(paged_products=first_pull), out_dir)
    counts_df = upserts.variant_sync(
        spark, make_data(paged_products=first_pull + second_pull), out_dir
    )
    assert sorted(counts_df.collect()) == [(1, 1, 2, 0, 0), (1, 2, 1, 1, 1)]
    written_df = upserts.MIRRORED_VARIANTS.scan(Store(spark, out_dir)).select(
        "release_no", "variant_id", "price"
    )
    assert sorted(written_df.collect()) == [
        (1, 1, "1"),
        (1, 2, "1"),
        (2, 2, None),
        (2, 3, None),
    ]
