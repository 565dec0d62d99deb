"""Streaming jobs for paginated product pulls."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.pulls import IS_SOLD_OUT, listings
from feedloom.functions.sql import exprs, or_no_items
from feedloom.operators.ordered import ordered_groups
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable
from feedloom.streaming.runner import Loads, StreamJob

CURRENT_PRODUCTS = KeyedTable(
    name="current_products",
    schema="""shop_id BIGINT, product_id BIGINT, fetch_id BIGINT, updated_at TIMESTAMP, title STRING, status STRING,
        variant_ids ARRAY<BIGINT>, total_quantity BIGINT""",
    key=PRODUCT_KEY,
    precedence=["updated_at", "fetch_id"],
)
# Unchanged observations are stored too, with a null ``change_type``, because a late one may fall between them.
STOCK_OBSERVATIONS = KeyedTable(
    name="stock_changes",
    schema="""shop_id BIGINT, variant_id BIGINT, fetch_id BIGINT, change_type STRING, changed_at TIMESTAMP,
        inventory_quantity BIGINT, is_out BOOLEAN""",
    key=["fetch_id", *VARIANT_KEY],
)


def upsert_products(batch: DataFrame, _: Store) -> Loads:
    """Upsert product states. The table's precedence prevents a stale fetch from overwriting a newer state."""
    quantities = f"array_compact({or_no_items('variants.inventory_quantity')})"
    states = batch.selectExpr(
        "*",
        f"sort_array({or_no_items('variants.id')}) AS variant_ids",
        f"aggregate({quantities}, 0L, (total, quantity) -> total + quantity) AS total_quantity",
    )
    return [(CURRENT_PRODUCTS, states)]


def track_stock(batch: DataFrame, store: Store) -> Loads:
    """Merge a batch into each variant's stock history and upsert the new or reclassified observations."""
    incoming = listings(batch).selectExpr(
        *VARIANT_KEY,
        "fetch_id",
        "updated_at AS changed_at",
        "variant.inventory_quantity",
        f"{IS_SOLD_OUT} AS is_out",
    )
    stored = STOCK_OBSERVATIONS.read(store, keys=incoming.select(*VARIANT_KEY))
    observations = (
        stored.selectExpr(*incoming.columns, "struct(change_type) AS stored")
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*incoming.columns)
        .agg(*exprs("max(stored) AS stored"))
    )
    histories = ordered_groups(observations, VARIANT_KEY, ["changed_at", "fetch_id"])
    change_type = (
        "IF(is_out != before.is_out, IF(is_out, 'sold_out', 'restocked'), NULL)"
    )
    classified = histories.with_previous(["is_out"], "before").rows.selectExpr(
        "*", f"{change_type} AS change_type"
    )
    return [
        (STOCK_OBSERVATIONS, classified.where("NOT stored <=> struct(change_type)"))
    ]


PRODUCT_STATES = StreamJob("paged_products", "fetched_at", upsert_products)
STOCK_CHANGES = StreamJob("paged_products", "fetched_at", track_stock)


def read_stock_changes(store: Store) -> DataFrame:
    """Return the stored observations that represent a change in stock status."""
    return (
        STOCK_OBSERVATIONS.read(store).where("change_type IS NOT NULL").drop("is_out")
    )


def stream_current_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain the latest state of each product, determined by its source update time."""
    return CURRENT_PRODUCTS.read(
        PRODUCT_STATES.replay(spark, data_dir, out_dir, batches)
    )


def stream_stock_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Report when a variant sells out or is restocked. A late observation may add or retract changes."""
    return read_stock_changes(STOCK_CHANGES.replay(spark, data_dir, out_dir, batches))
