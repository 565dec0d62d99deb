"""Tests for releases, stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedloom.sinks.store import Store
from feedloom.sinks.tables import (
    CounterTable,
    KeyedTable,
    ShopTable,
    Table,
    count_base_loads,
)
from feedloom.workspace import (
    run_concurrently,
    frees_stages,
    get_shared_folder,
    short_lived_stages,
    stage,
    unstage,
)
from tests.support import make_df

SCHEMA = "shop_id BIGINT, item BIGINT"


def load(store: Store, table: Table, rows: list[tuple]) -> list:
    """Load the rows, then read the table through a new Store, as a separate process would."""
    with store.publish("load") as release:
        table.load(release, make_df(store.spark, rows, table.schema))
    return sorted(table.read(Store(store.spark, store.folder)).collect())


def test_interrupted_release_is_not_visible(spark, out_dir):
    store = Store(spark, out_dir)
    table = Table(name="items", schema=SCHEMA)
    with pytest.raises(KeyboardInterrupt), store.publish("stopped") as release:
        table.load(release, make_df(spark, [(1, 1)], SCHEMA))
        raise KeyboardInterrupt
    assert table.read(store).collect() == []
    assert not store.has_release("stopped")
    assert load(store, table, [(2, 2)]) == [(2, 2)]


def test_second_concurrent_commit_is_rejected(spark, out_dir):
    with pytest.raises(FileExistsError), Store(spark, out_dir).publish("slow"), Store(
        spark, out_dir
    ).publish("quick"):
        pass
    assert [release.label for release in Store(spark, out_dir).releases()] == ["quick"]


def test_concurrent_readers_see_each_release_once(spark, out_dir):
    for label in "abc":
        with Store(spark, out_dir).publish(label):
            pass
    for releases in run_concurrently(spark, [Store(spark, out_dir).releases] * 8):
        assert [release.label for release in releases] == list("abc")


@pytest.mark.parametrize("max_loads", [1, 32])
def test_precedence_columns_override_load_order(spark, out_dir, max_loads):
    schema = "id INT, version INT, text STRING"
    table = KeyedTable(
        name="items",
        schema=schema,
        key=["id"],
        precedence=["version"],
        max_loads=max_loads,
    )
    store = Store(spark, out_dir)
    assert load(store, table, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]) == [
        (1, 2, "b"),
        (2, 1, "c"),
    ]
    assert load(store, table, [(1, 1, "stale"), (2, 2, None)]) == [
        (1, 2, "b"),
        (2, 2, None),
    ]
    assert load(store, table, [(1, 2, "again")]) == [(1, 2, "again"), (2, 2, None)]
    assert len(store.paths("items")) == min(3, max_loads)


@pytest.mark.parametrize("max_loads", [1, 32])
def test_counter_table_sums_values_by_key(spark, out_dir, max_loads):
    store = Store(spark, out_dir)
    table = CounterTable(
        name="counts", schema=SCHEMA, key=["shop_id"], max_loads=max_loads
    )
    load(store, table, [(1, 1), (2, 5)])
    load(store, table, [(1, 2)])
    assert load(store, table, [(1, 4)]) == [(1, 7), (2, 5)]


@pytest.mark.parametrize("max_loads", [1, 32])
def test_replace_overwrites_only_specified_shops(spark, out_dir, max_loads):
    store = Store(spark, out_dir)
    table = ShopTable(
        name="items", schema=SCHEMA, id_column="item", max_loads=max_loads
    )
    load(store, table, [(1, 1), (1, 2), (2, 1), (3, 1)])
    with store.publish("rerun") as release:
        table.replace(
            release,
            make_df(spark, [(1, 3)], SCHEMA),
            make_df(spark, [(1,), (2,)], "shop_id BIGINT"),
        )
    assert sorted(table.read(store).collect()) == [(1, 3), (3, 1)]


@pytest.mark.parametrize(
    ("table", "items_of_first_shop"),
    [
        (Table(name="items", schema=SCHEMA, max_loads=3), [1, 2, 3, 4, 9]),
        (KeyedTable(name="items", schema=SCHEMA, key=["shop_id"], max_loads=3), [4]),
        (
            KeyedTable(
                name="items",
                schema=SCHEMA,
                key=["shop_id"],
                precedence=["item"],
                max_loads=3,
            ),
            [9],
        ),
        (CounterTable(name="items", schema=SCHEMA, key=["shop_id"], max_loads=3), [19]),
        (ShopTable(name="items", schema=SCHEMA, id_column="item", max_loads=3), [4]),
    ],
)
def test_small_loads_are_compacted_without_rewriting_large_load(
    spark, out_dir, table, items_of_first_shop
):
    store = Store(spark, out_dir)
    for shop_count, item in ((100_000, 9), (1, 1), (1, 2), (1, 3), (1, 4)):
        with store.publish("load") as release:
            table.load(
                release,
                spark.range(0, shop_count, 1, 1).selectExpr(
                    "id AS shop_id", f"{item} AS item"
                ),
            )
    paths = Store(spark, out_dir).paths("items")
    assert len(paths) <= table.max_loads and paths[0] == store.releases()[0].path(
        "items"
    )
    stored_df = table.read(Store(spark, out_dir))
    assert (
        sorted(row.item for row in stored_df.where("shop_id = 0").collect())
        == items_of_first_shop
    )
    assert stored_df.where("shop_id > 0").count() == 99_999


def test_compaction_write_amplification_is_bounded():
    load_sizes, rows_rewritten = [], 0
    for _ in range(10_000):
        base_count = (
            count_base_loads(load_sizes)
            if len(load_sizes) == Table.max_loads
            else len(load_sizes)
        )
        rows_rewritten += sum(load_sizes[base_count:])
        load_sizes[base_count:] = [sum(load_sizes[base_count:]) + 1]
        assert len(load_sizes) <= Table.max_loads
    assert rows_rewritten < 10 * sum(load_sizes)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_stages_use_shared_folder_and_temporary_stages_are_deleted(spark):
    persistent_file = get_first_input_file(stage(spark.range(1), "lasting"))
    with short_lived_stages():
        temporary_file = get_first_input_file(stage(spark.range(1), "passing"))
    assert persistent_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert persistent_file.exists() and not temporary_file.exists()
    unstaged_file = get_first_input_file(staged_df := stage(spark.range(1), "freed"))
    unstage(staged_df)
    assert not unstaged_file.exists()


def test_job_retains_only_input_and_result_stages(spark):
    files = {}

    @frees_stages
    def job(input_df):
        intermediate_df = stage(input_df.selectExpr("id + 1 AS id"), "interim")
        final_df = stage(intermediate_df.selectExpr("id * 2 AS id"), "final")
        files.update(
            given=get_first_input_file(input_df),
            interim=get_first_input_file(intermediate_df),
            final=get_first_input_file(final_df),
        )
        return final_df.where("id > 2")

    with short_lived_stages():
        assert job(stage(spark.range(2), "given")).collect() == [(4,)]
        assert [name for name, file in files.items() if file.exists()] == [
            "given",
            "final",
        ]
    assert not any(file.exists() for file in files.values())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_use_their_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")

    def get_active_shuffle_partitions() -> int:
        return (
            session._jvm.org.apache.spark.sql.internal.SQLConf.get().defaultNumShufflePartitions()
        )

    assert run_concurrently(session, [get_active_shuffle_partitions] * 3) == [37] * 3
