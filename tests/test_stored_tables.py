"""Tests for jobs that maintain stored tables: reruns, incremental loads and side outputs."""

import json

import pytest

from feedloom.jobs import upserts
from feedloom.jobs.metafields import metafield_store
from feedloom.jobs.pulls import price_history
from feedloom.jobs.staging import stage_products, stage_variants
from feedloom.sinks.store import Store
from tests.support import (
    collect_multiset,
    category_node,
    run_expected_sql,
    make_export_rows,
    fetch,
    gid,
    product,
    record,
)

IDEMPOTENT_JOBS = [
    stage_variants,
    metafield_store,
    price_history,
    upserts.category_upsert,
    upserts.paged_variant_upsert,
    upserts.variant_first_seen,
    upserts.price_stock_upsert,
]


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS, ids=lambda job: job.__name__)
def test_rerun_is_idempotent(spark, messy_dir, out_dir, job):
    job(spark, messy_dir, out_dir)
    assert (
        collect_multiset(job(spark, messy_dir, out_dir))
        == run_expected_sql(job.__name__, messy_dir)[1]
    )


def test_restaging_overwrites_shop_rows(spark, make_data, out_dir):
    initial_rows = make_export_rows(product(1), product(2)) + make_export_rows(
        product(1), shop_id=2, file_id=2
    )
    stage_products(spark, make_data(product_lines=initial_rows), out_dir)
    staged_df = stage_products(
        spark, make_data(product_lines=make_export_rows(product(2), file_id=3)), out_dir
    )
    assert sorted(staged_df.select("shop_id", "product_id").collect()) == [
        (1, 2),
        (2, 1),
    ]


def test_incremental_run_upserts_only_price_and_stock(spark, make_data, out_dir):
    initial_fetch = fetch(
        1, {"id": 1, "sku": "first", "price": "1", "inventory_quantity": 4}
    )
    upserts.price_stock_upsert(
        spark, make_data(paged_products=[initial_fetch]), out_dir
    )
    later_fetch = fetch(
        2,
        {"id": 1, "sku": "renamed", "price": "2"},
        {"id": 2, "sku": "new", "price": "3"},
        pull_no=2,
    )
    result_df = upserts.price_stock_upsert(
        spark, make_data(paged_products=[later_fetch]), out_dir
    )
    stored_df = result_df.select("variant_id", "sku", "price", "inventory_quantity")
    assert sorted(stored_df.collect()) == [
        (1, "first", "2", None),
        (2, None, "3", None),
    ]


def test_strict_append_rejects_conflicting_and_already_loaded_pulls(
    spark, make_data, out_dir
):
    valid_fetches = [fetch(1, {"id": 7})] * 2
    conflicting_fetches = [fetch(2, pull_no=2), fetch(3, pull_no=2)]
    data_dir = make_data(paged_products=valid_fetches + conflicting_fetches)
    store = Store(spark, out_dir)
    for rejected_pulls in ([2], [1, 2]):
        outcomes_df = upserts.strict_pull_append(spark, data_dir, out_dir)
        assert sorted(outcomes_df.collect()) == [
            (1, 1, 1, 0, None, 1),
            (1, 2, 2, 1, 1, 0),
        ]
        errors_df = store.latest("refused_pulls").select("pull_no", "error_code")
        assert sorted(errors_df.collect()) == [
            (pull_no, "duplicate_key") for pull_no in rejected_pulls
        ]
    (stored_row,) = upserts.PULL_HISTORY.read(store).collect()
    assert stored_row.images is None and json.loads(stored_row.variants)[0]["id"] == 7


def test_each_pull_load_is_recorded(spark, make_data, out_dir):
    fetches = [
        *[fetch(1, {"id": 1}, {"id": 2})] * 2,
        fetch(2, product_id=2),
        fetch(3, {"id": 1}, pull_no=2),
    ]
    upserts.paged_variant_upsert(spark, make_data(paged_products=fetches), out_dir)
    store = Store(spark, out_dir)
    assert [release.label for release in store.releases()] == ["pull-1", "pull-2"]
    assert sorted(upserts.PULL_LOADS.read(store).collect()) == [
        (1, 1, 2, 2),
        (1, 2, 1, 1),
    ]


def test_invalid_nodes_are_counted_and_quarantined(spark, make_data, out_dir):
    gids = [gid("ProductVariant", 1), gid("ProductVariant", 2), None, "7"]
    nodes = [
        category_node(node_id, variant_gid) for node_id, variant_gid in enumerate(gids)
    ]
    upserts.category_upsert(spark, make_data(category_nodes=nodes * 2), out_dir)
    store = Store(spark, out_dir)
    assert len(store.releases()) == 2
    assert sorted(upserts.INVALID_NODES.read(store).collect()) == [
        (2, 1, None),
        (3, 1, "7"),
    ]
    assert store.latest("node_counts").collect() == [(1, 2, 2)]


def test_stored_metafield_keys_are_listed(spark, make_data, out_dir):
    metafield = record("Metafield", 1, key="Fit", namespace="app")
    lines = make_export_rows(product(1), metafield, product(2), metafield)
    metafield_store(spark, make_data(metafield_lines=lines), out_dir)
    assert Store(spark, out_dir).latest("metafield_keys").collect() == [
        (1, "parent_meta_app_fit")
    ]
