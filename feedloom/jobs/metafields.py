"""Metafield attribute tables, and profiling reports for choosing which metafields to include as feed columns."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.metafields import OWNER_KEY, read_metafields, add_column_name
from feedloom.functions.sql import exprs, literal, struct
from feedloom.functions.text import compact_json, truncate_to_bytes, or_empty
from feedloom.operators.keyed import keep_last
from feedloom.sinks.store import Store
from feedloom.sinks.tables import ShopTable
from feedloom.sources.exports import FILE_ORDER, LINE_KEY
from feedloom.workspace import frees_stages

# Column size limits of the key-value table, in UTF-8 bytes.
MAX_KEY_BYTES = 254
MAX_VALUE_BYTES = 65_534

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; counts are near exact at low cardinality.
SKETCH_PRECISION = 14

STORED_METAFIELDS = ShopTable(
    name="metafields",
    schema="""shop_id BIGINT, owner_type STRING, owner_id BIGINT, store_key STRING, store_value STRING,
        truncated BOOLEAN""",
    id_column="owner_id",
)


def namespace_metafields(
    spark: SparkSession, data_dir: str, *, namespace: str = "feed-app"
) -> DataFrame:
    """Return one row per metafield in ``namespace``, with its owner and namespaced column name."""
    attributes = read_metafields(
        spark, data_dir, ["key", "value", "namespace"]
    ).attributes()
    metafields = add_column_name(
        attributes.where(f"namespace = {literal(namespace)}"), namespaced="true"
    )
    return metafields.selectExpr(
        *LINE_KEY,
        "product_id",
        "variant_id",
        "column_name",
        "key AS meta_key",
        "value AS meta_value",
    )


@frees_stages
def metafield_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the last metafield per owner and key as a length-limited key-value row, and publish each shop's keys."""
    metafields = read_metafields(spark, data_dir)
    json_expr = compact_json(
        struct(
            **{name: or_empty(name) for name in ("value", "namespace", "description")}
        )
    )
    entries = (
        add_column_name(metafields.attributes(), namespaced="true")
        .selectExpr("*", f"{json_expr} AS document")
        .selectExpr(
            *OWNER_KEY,
            *FILE_ORDER,
            f"{truncate_to_bytes('column_name', MAX_KEY_BYTES)} AS store_key",
            f"{truncate_to_bytes('document', MAX_VALUE_BYTES)} AS store_value",
            f"octet_length(document) > {MAX_VALUE_BYTES} AS truncated",
        )
    )
    store = Store(spark, out_dir)
    with store.publish("metafields") as release:
        latest_entries = keep_last(entries, [*OWNER_KEY, "store_key"], FILE_ORDER)
        STORED_METAFIELDS.replace(release, latest_entries, metafields.export.raw)
    stored = STORED_METAFIELDS.read(store)
    with store.publish("metafield_keys") as release:
        release.write(
            "metafield_keys",
            stored.select("shop_id", "store_key").distinct(),
            restates=True,
        )
    return stored


@frees_stages
def metafield_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the metafields and return each owner's key-value pairs as one JSON object."""
    map_expr = (
        "map_from_entries(sort_array(collect_list(struct(store_key, store_value))))"
    )
    by_owner = metafield_store(spark, data_dir, out_dir).groupBy(*OWNER_KEY)
    return by_owner.agg(
        *exprs("count(*) AS key_count", f"{compact_json(map_expr)} AS attributes")
    )


def metafield_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split column name collisions between metafields, and how many owners lose a value as a result."""
    column_key = ["shop_id", "column_name"]
    source_expr = struct(namespace=or_empty("namespace"), key=or_empty("key"))
    metafields = add_column_name(
        read_metafields(spark, data_dir, ["key", "namespace"]).attributes()
    )
    metafields = metafields.selectExpr(
        *column_key, "owner_id", f"{source_expr} AS source"
    ).distinct()
    collisions = (
        metafields.groupBy(*column_key)
        .agg(*exprs("count(DISTINCT source) AS source_count"))
        .where("source_count > 1")
    )
    owner_counts = (
        metafields.groupBy(*column_key, "owner_id")
        .count()
        .groupBy(*column_key)
        .agg(
            *exprs(
                "count(*) AS owner_count", "count_if(count > 1) AS losing_owner_count"
            )
        )
    )
    return collisions.join(owner_counts, column_key)


def approx_metafield_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metafield name: exact line counts and sizes, and approximate distinct owner and value counts."""
    attributes = read_metafields(
        spark, data_dir, ["key", "value", "namespace"]
    ).attributes()
    normalized = attributes.selectExpr(
        *OWNER_KEY,
        f"{or_empty('namespace')} AS namespace",
        f"{or_empty('key')} AS meta_key",
        "nullif(value, '') AS value",
    )
    return normalized.groupBy("shop_id", "owner_type", "namespace", "meta_key").agg(
        *exprs(
            "count(*) AS line_count",
            "count_if(value IS NULL) AS blank_count",
            "CAST(coalesce(max(octet_length(value)), 0) AS BIGINT) AS max_value_bytes",
            f"hll_sketch_estimate(hll_sketch_agg(owner_id, {SKETCH_PRECISION})) AS owner_estimate",
            f"hll_sketch_estimate(hll_sketch_agg(value, {SKETCH_PRECISION})) AS value_estimate",
        )
    )
