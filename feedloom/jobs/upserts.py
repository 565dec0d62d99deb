"""Incrementally load tables from paginated pulls. Every load can be safely retried after an interruption."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from feedloom.catalog.categories import decode_nodes
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.catalog.pulls import listings, get_pull_numbers
from feedloom.functions.commerce import published_status
from feedloom.functions.sql import exprs
from feedloom.functions.text import compact_json
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_first, keep_last
from feedloom.sinks.layouts import PartitionedLayout
from feedloom.sinks.loads import (
    IS_WRITTEN,
    append_unique_batches,
    insert_ignore,
    upsert,
    compute_upsert_effects,
)
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable, Table
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, frees_stages, stage, unstage

BATCH_KEY = ["shop_id", "pull_no"]

VARIANT_CATEGORIES = KeyedTable(
    name="variant_categories",
    schema="shop_id BIGINT, variant_id BIGINT, node_id BIGINT, taxonomy_node STRING",
    key=VARIANT_KEY,
    precedence=["node_id"],
)
INVALID_NODES = KeyedTable(
    name="invalid_nodes",
    schema="node_id BIGINT, shop_id BIGINT, variant_gid STRING",
    key=["node_id"],
)
LISTED_VARIANTS = KeyedTable(
    name="listed_variants",
    schema="""shop_id BIGINT, product_id BIGINT, variant_id BIGINT, fetch_id BIGINT, parent_title STRING,
        brand STRING, published_status STRING, child_title STRING, gtin STRING, sku STRING, price STRING,
        compare_at_price STRING, inventory_quantity BIGINT""",
    key=[*PRODUCT_KEY, "variant_id"],
    precedence=["fetch_id"],
)
PULL_LOADS = KeyedTable(
    name="pull_loads",
    schema="shop_id BIGINT, pull_no INT, product_count BIGINT, variant_count BIGINT",
    key=BATCH_KEY,
)
VARIANT_REGISTRY = Table(
    name="variant_registry",
    schema="""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, pull_no INT, first_fetched_at TIMESTAMP,
        sku STRING, price STRING""",
    layout=PartitionedLayout(sort_key=VARIANT_KEY),
)
PRICED_VARIANTS = KeyedTable(
    name="priced_variants",
    schema="""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, title STRING, sku STRING, price STRING,
        compare_at_price STRING, inventory_quantity BIGINT, last_pull_no INT""",
    key=VARIANT_KEY,
    precedence=["last_pull_no"],
    layout=PartitionedLayout(bucket_key=VARIANT_KEY),
)
MIRRORED_VARIANTS = KeyedTable(
    name="mirrored_variants",
    schema="""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, title STRING, sku STRING, barcode STRING,
        price STRING, compare_at_price STRING, inventory_quantity BIGINT""",
    key=VARIANT_KEY,
    layout=PartitionedLayout(bucket_key=VARIANT_KEY),
)
SYNCED_PULLS = KeyedTable(
    name="synced_pulls",
    schema="shop_id BIGINT, pull_no INT, inserted BIGINT, updated BIGINT, unchanged BIGINT",
    key=BATCH_KEY,
)
FIRST_PULLS = KeyedTable(
    name="first_pulls",
    schema="shop_id BIGINT, first_pull_no INT",
    key=SHOP_KEY,
    precedence=["-first_pull_no"],
)
PULL_HISTORY = Table(
    name="pull_history",
    schema="""shop_id BIGINT, pull_no INT, product_id BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP,
        updated_at TIMESTAMP, title STRING, body_html STRING, vendor STRING, product_type STRING, handle STRING,
        status STRING, published_scope STRING, tags STRING, created_at TIMESTAMP, published_at TIMESTAMP,
        options STRING, images STRING, variants STRING""",
    layout=PartitionedLayout(columns=["pull_no"]),
)


def _split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` similarly sized batches over consecutive ranges of ``order_col``."""
    quantiles = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    bounds = sorted({int(quantile) for quantile in quantiles})
    lower_filters = ["true", *(f"{order_col} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{order_col} <= {bound}" for bound in bounds), "true"]
    return [
        df.where(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def category_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert fetched category nodes into ``variant_categories``, keeping the latest node for each variant.

    Nodes without a valid variant id are quarantined in ``invalid_nodes`` and counted per batch in ``node_counts``.
    """
    store = Store(spark, out_dir)
    for batch in _split_into_batches(
        read_table(spark, data_dir, "category_nodes"), "node_id", loads
    ):
        nodes = decode_nodes(batch).selectExpr(
            "*", f"coalesce({compact_json('category')}, 'null') AS taxonomy_node"
        )
        counts = (
            nodes.selectExpr("shop_id", "node_id", "variant_id IS NULL AS is_invalid")
            .distinct()
            .groupBy(*SHOP_KEY)
            .agg(
                *exprs("count(*) AS node_count", "count_if(is_invalid) AS error_count")
            )
        )
        with store.publish("category_nodes") as release:
            writes = [
                partial(
                    VARIANT_CATEGORIES.load,
                    release,
                    nodes.where("variant_id IS NOT NULL"),
                ),
                partial(INVALID_NODES.load, release, nodes.where("variant_id IS NULL")),
                partial(release.write, "node_counts", counts),
            ]
            run_concurrently(spark, writes)
    return VARIANT_CATEGORIES.read(store)


def paged_variant_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each pull into variant rows and upsert them into ``listed_variants``, keeping the latest fetch.

    A product without variants is stored with variant id 0. ``pull_loads`` records product and variant counts per load.
    """
    store = Store(spark, out_dir)
    fetches = read_table(spark, data_dir, "paged_products")
    records = listings(fetches, keep_childless=True).selectExpr(
        *PRODUCT_KEY,
        "pull_no",
        "fetch_id",
        "coalesce(variant_id, 0) AS variant_id",
        "title AS parent_title",
        "vendor AS brand",
        f"{published_status('published_at')} AS published_status",
        "variant.title AS child_title",
        "variant.barcode AS gtin",
        *(
            f"variant.{name}"
            for name in ("sku", "price", "compare_at_price", "inventory_quantity")
        ),
    )
    pull_counts = (
        fetches.selectExpr(
            *BATCH_KEY, "fetch_id", "coalesce(array_size(variants.id), 0) AS variants"
        )
        .distinct()
        .groupBy(*BATCH_KEY)
        .agg(*exprs("count(*) AS product_count", "sum(variants) AS variant_count"))
    )
    for pull_no in get_pull_numbers(fetches):
        with store.publish(f"pull-{pull_no}") as release:
            writes = [
                partial(
                    LISTED_VARIANTS.load, release, records.where(f"pull_no = {pull_no}")
                ),
                partial(
                    PULL_LOADS.load, release, pull_counts.where(f"pull_no = {pull_no}")
                ),
            ]
            run_concurrently(spark, writes)
    return LISTED_VARIANTS.read(store)


def variant_first_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Insert the earliest record of each new variant into the registry, ignoring variants that already exist."""
    store = Store(spark, out_dir)
    columns = [
        "fetch_id",
        "product_id",
        "pull_no",
        "fetched_at AS first_fetched_at",
        "variant.sku",
        "variant.price",
    ]
    for batch in _split_into_batches(
        read_table(spark, data_dir, "paged_products"), "fetch_id", loads
    ):
        first_seen = keep_first(
            listings(batch).selectExpr(*VARIANT_KEY, *columns),
            VARIANT_KEY,
            ["fetch_id"],
        )
        with store.publish("listings") as release:
            insert_ignore(VARIANT_REGISTRY, release, first_seen, VARIANT_KEY)
    return VARIANT_REGISTRY.read(store)


def _latest_variants_per_pull(fetches: DataFrame, *variant_fields: str) -> DataFrame:
    """Deduplicate variants within each pull, keeping the record from the latest fetch."""
    variant_columns = [f"variant.{name}" for name in variant_fields]
    variants = listings(fetches).select(
        *VARIANT_KEY, "pull_no", "fetch_id", "product_id", *variant_columns
    )
    return keep_last(variants, ["pull_no", *VARIANT_KEY], ["fetch_id"])


@frees_stages
def price_stock_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each shop's first pull in full, then update only price and stock from its later pulls.

    Each shop's first pull number is persisted, so a later run over newer pulls does not repeat the full load.
    """
    store = Store(spark, out_dir)
    fetches = read_table(spark, data_dir, "paged_products")
    with store.publish("first_pulls") as release:
        FIRST_PULLS.load(
            release, fetches.selectExpr("shop_id", "pull_no AS first_pull_no")
        )

    update_columns = ["price", "compare_at_price", "inventory_quantity"]
    variants = join_lookup(
        _latest_variants_per_pull(fetches, "title", "sku", *update_columns),
        FIRST_PULLS.read(store),
        SHOP_KEY,
    )
    variants = stage(variants.selectExpr("*", "pull_no AS last_pull_no"), "listings")

    with store.publish("full_load") as release:
        upsert(PRICED_VARIANTS, release, variants.where("pull_no = first_pull_no"))
    incremental_pulls = variants.where("pull_no > first_pull_no")
    for pull_no in get_pull_numbers(incremental_pulls):
        updates = incremental_pulls.where(f"pull_no = {pull_no}").select(
            *VARIANT_KEY, *update_columns, "last_pull_no"
        )
        with store.publish(f"pull-{pull_no}") as release:
            upsert(PRICED_VARIANTS, release, updates)
    return PRICED_VARIANTS.read(store)


@frees_stages
def variant_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync variants one pull at a time, writing only new or changed rows.

    Returns the inserted, updated and unchanged row counts per shop and pull. Pulls at or below a shop's high-water
    mark (its last applied pull) are skipped, so the job is idempotent and its input may contain just the new pulls.
    """
    store = Store(spark, out_dir)
    watermarks = (
        SYNCED_PULLS.read(store)
        .groupBy(*SHOP_KEY)
        .agg(*exprs("max(pull_no) AS applied"))
    )
    fetches = join_lookup(
        read_table(spark, data_dir, "paged_products"), watermarks, SHOP_KEY
    )
    sync_columns = (
        "title",
        "sku",
        "barcode",
        "price",
        "compare_at_price",
        "inventory_quantity",
    )
    pending = stage(
        _latest_variants_per_pull(
            fetches.where("applied IS NULL OR pull_no > applied"), *sync_columns
        ),
        "listings",
    )
    counts = exprs(
        *(
            f"count_if(effect = '{effect}') AS {effect}"
            for effect in ("inserted", "updated", "unchanged")
        )
    )
    for pull_no in get_pull_numbers(pending):
        effects = stage(
            compute_upsert_effects(
                MIRRORED_VARIANTS, store, pending.where(f"pull_no = {pull_no}")
            ),
            "effects",
        )
        summary = (
            effects.groupBy(*SHOP_KEY)
            .agg(*counts)
            .selectExpr("*", f"{pull_no} AS pull_no")
        )
        with store.publish(f"pull-{pull_no}") as release:
            writes = [
                partial(MIRRORED_VARIANTS.load, release, effects.where(IS_WRITTEN)),
                partial(SYNCED_PULLS.load, release, summary),
            ]
            run_concurrently(spark, writes)
        unstage(effects)
    return SYNCED_PULLS.read(store)


@frees_stages
def strict_pull_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each shop's pulls to a history table, rejecting an entire pull if it would create a duplicate key.

    Array columns are serialized as JSON. Rejected pulls, including those already loaded, are reported in
    ``refused_pulls``. Returns the incoming and stored row counts for each pull.
    """
    store = Store(spark, out_dir)
    fetches = read_table(spark, data_dir, "paged_products")
    serialized_columns = [
        (
            f"{compact_json(field.name)} AS {field.name}"
            if isinstance(field.dataType, ArrayType)
            else field.name
        )
        for field in fetches.schema
    ]
    error_columns = [
        "'duplicate_key' AS error_code",
        "concat('Duplicate entry for product ', refused_id, ' in pull ', pull_no) AS message",
    ]
    conflict_columns = ["clashing_keys", "first_clash"]
    incoming = fetches.selectExpr(*serialized_columns).distinct()
    with store.publish("pulls") as release:
        batch_results = append_unique_batches(
            PULL_HISTORY, release, incoming, BATCH_KEY, "product_id"
        )
        rejected = batch_results.where("refused_id IS NOT NULL")
        release.write(
            "refused_pulls",
            rejected.selectExpr(*BATCH_KEY, *conflict_columns, *error_columns),
        )

    stored_counts = (
        PULL_HISTORY.scan(store, batch_results.select(*BATCH_KEY))
        .groupBy(*BATCH_KEY)
        .count()
    )
    summary = batch_results.join(stored_counts, BATCH_KEY, "left")
    return summary.selectExpr(
        *BATCH_KEY,
        "offered_rows",
        *conflict_columns,
        "coalesce(count, 0) AS stored_rows",
    )
