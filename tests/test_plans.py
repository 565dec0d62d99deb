"""Tests for the physical plan properties that determine how the jobs scale."""

import random
import re

import pytest

from feedloom.catalog.products import read_catalog, read_products
from feedloom.functions.sql import dataclass_to_struct
from feedloom.operators.joins import join_lookup
from feedloom.plans.modules import InventoryModule, MetafieldsModule, ProductsModule
from feedloom.plans.settings import FeedSettings, Scope
from feedloom.plans.stitch import stitch
from feedloom.sources.tables import open_tables
from tests.meter import metered
from tests.support import make_export_rows, gid, product, record, variant


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skew_join_optimization_applies_between_aggregations(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    skewed_df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(CAST(id AS STRING)) AS text"
    )
    joined_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg({"text": "max", "count": "sum"})
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_duplicate_ids_are_dropped_before_shuffle(spark, messy_dir, plan_of):
    catalog = read_catalog(spark, messy_dir, product=["media"], variant=["price"])
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(catalog.products()))
    assert "partial_min_by" in plan_of(catalog.variants())
    assert [
        plan_of(df).count("Exchange") for df in (catalog.products(), catalog.variants())
    ] == [1, 1]


def test_json_schema_is_pruned_and_filters_do_not_reparse(spark, messy_dir, plan_of):
    plan = plan_of(
        read_products(spark, messy_dir, ["vendor"]).where("product.vendor = 'a'"),
        "formatted",
    )
    assert "descriptionHtml" not in plan and "received_at" not in plan
    assert not re.search(r"Condition : .*from_json", plan)


def test_shop_filter_is_pushed_down_to_scan(spark, messy_dir, plan_of):
    assert "EqualTo(shop_id,2)" in plan_of(
        read_products(spark, messy_dir).where("shop_id = 2"), "formatted"
    )


def test_inventory_joins_to_variant_fields_and_metafields_reuse_partitioning(
    spark, make_data
):
    session, ids = spark.newSession(), range(1, 1001)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    metafield_lines = [
        line
        for n in ids
        for line in (variant(n), record("Metafield", n, key="fit", value=f"fit {n}"))
    ]
    data_dir = make_data(
        product_lines=make_export_rows(
            product(1), *(variant(n, sku=f"sku {n}") for n in ids)
        ),
        inventory_lines=make_export_rows(
            *(variant(n, product={"id": gid("Product", 1)}) for n in ids)
        ),
        metafield_lines=make_export_rows(product(1), *metafield_lines),
    )
    tables = open_tables(session, data_dir)
    scope = Scope.everyone(FeedSettings(("products", "inventory_item", "meta")))
    modules = [
        module(tables, scope)
        for module in (InventoryModule, MetafieldsModule, ProductsModule)
    ]
    with metered(session) as metrics:
        feed_df = stitch(session, modules, scope).rows
    # Each export is shuffled once for grouping, and the joined rows once more for the product join.
    assert metrics.totals["rows_shuffled"] < 4.1 * len(ids)
    assert feed_df.where(
        "sku = 'sku ' || id AND contains(variant_meta, 'fit ' || id)"
    ).count() == len(ids)


def test_variants_are_grouped_once_when_shops_have_different_lead_modules(
    spark, make_data
):
    session = spark.newSession()
    ids = range(1, 501)
    random_bytes = random.Random(0).randbytes
    sku_length = 4000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    skus = {str(n): random_bytes(sku_length // 2).hex() for n in ids}
    data_dir = make_data(
        product_lines=make_export_rows(
            product(1), *(variant(n, sku=skus[str(n)]) for n in ids), product(2)
        ),
        inventory_lines=make_export_rows(variant(900), shop_id=2),
    )
    settings = dataclass_to_struct(
        FeedSettings(), modules="array(IF(id = 1, 'products', 'inventory_item'))"
    )
    scope = Scope.per_shop(
        session.range(1, 3).selectExpr("id AS shop_id", f"{settings} AS settings")
    )
    modules = [
        module(open_tables(session, data_dir), scope)
        for module in (InventoryModule, ProductsModule)
    ]
    with metered(session) as metrics:
        feed_df = stitch(session, modules, scope).rows
    assert sorted(feed_df.select("id", "sku").collect()) == sorted(
        [*skus.items(), ("", ""), ("900", "")]
    )
    # Variants are shuffled three times: for grouping, for the join to the feed rows, and for the product join.
    assert metrics.totals["bytes_shuffled"] < 3.5 * sku_length * len(ids)
