"""Schemas and readers for the input tables in a data folder."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.files import SharedPath
from feedloom.sources.jsonl import read_export_files

# Returns an input table by name.
type Tables = Callable[[str], DataFrame]

_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, shop_id BIGINT, received_at TIMESTAMP, line_text STRING"
_NAME_VALUE_PAIRS_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"

SCHEMAS = {
    "product_lines": _LINES_SCHEMA,
    "metafield_lines": _LINES_SCHEMA,
    "inventory_lines": _LINES_SCHEMA,
    "collection_lines": _LINES_SCHEMA,
    "translation_lines": _LINES_SCHEMA,
    "price_lines": f"{_LINES_SCHEMA}, country STRING",
    "category_nodes": """
        node_id BIGINT, shop_id BIGINT, fetched_at TIMESTAMP, variant_gid STRING,
        product STRUCT<productCategory: STRUCT<productTaxonomyNode: STRUCT<id: STRING, fullName: STRING>>>""",
    "paged_products": """
        fetch_id BIGINT, shop_id BIGINT, pull_no INT, fetched_at TIMESTAMP, product_id BIGINT,
        updated_at TIMESTAMP, title STRING, body_html STRING, vendor STRING, product_type STRING,
        handle STRING, status STRING, published_scope STRING, tags STRING,
        created_at TIMESTAMP, published_at TIMESTAMP,
        options ARRAY<STRUCT<name: STRING, position: INT>>,
        images ARRAY<STRUCT<id: BIGINT, src: STRING, variant_ids: ARRAY<BIGINT>>>,
        variants ARRAY<STRUCT<
            id: BIGINT, price: STRING, compare_at_price: STRING, inventory_quantity: BIGINT,
            old_inventory_quantity: BIGINT, title: STRING, sku: STRING, barcode: STRING, position: INT,
            option1: STRING, option2: STRING, option3: STRING, grams: BIGINT, weight: DOUBLE,
            weight_unit: STRING, inventory_policy: STRING, inventory_management: STRING,
            fulfillment_service: STRING, requires_shipping: BOOLEAN, taxable: BOOLEAN, image_id: BIGINT>>""",
    "export_requests": f"""
        request_id BIGINT, shop_id BIGINT, requested_at TIMESTAMP, request_type STRING,
        output_compressed STRING, connection_info {_NAME_VALUE_PAIRS_TYPE}, product_filters {_NAME_VALUE_PAIRS_TYPE}, meta_filters {_NAME_VALUE_PAIRS_TYPE}""",
    "export_polls": """
        file_id BIGINT, polled_at TIMESTAMP, shop_id BIGINT, data_type STRING, status STRING,
        error_code STRING, object_count BIGINT, root_object_count BIGINT""",
    "shops": "shop_id BIGINT, shop_name STRING, domain STRING, created_at TIMESTAMP, country_code STRING",
    "tax_countries": """
        country_id BIGINT, shop_id BIGINT, code STRING, name STRING, tax DOUBLE,
        provinces ARRAY<STRUCT<tax: DOUBLE, name: STRING, tax_name: STRING>>""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, shop_id: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally filtered to one shop.

    An export may instead be stored in ``<data_dir>/<name>`` as the downloaded JSON Lines files, plain or gzipped.
    Both formats produce the same columns, so every job accepts either.
    """
    path = _table_path(spark, data_dir, name)
    if not path.endswith(".parquet"):
        return read_export_files(
            spark, path, by_country=name == "price_lines", shop_id=shop_id
        )
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df if shop_id is None else df.where(df["shop_id"] == shop_id)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files = spark.read.load(
        _table_path(spark, data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = f"{data_dir}/{name}"
    return (
        folder
        if name.endswith("_lines") and SharedPath(spark, folder).exists()
        else f"{folder}.parquet"
    )


def open_tables(
    spark: SparkSession, data_dir: str, shop_id: int | None = None
) -> Tables:
    """Return a memoized table reader for one job, so each table is opened once and reused across its steps."""
    return cache(partial(read_table, spark, data_dir, shop_id=shop_id))
