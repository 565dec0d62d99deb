"""Helpers for building small test inputs and normalizing results for comparison."""

import csv
import gzip
import io
import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.crosscheck import build_expected_sql
from feedloom.sinks.feeds import FEED_INDEX
from feedloom.sinks.store import Store
from feedloom.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)

# Dummy token used only in tests.
SECRET = "made-up-token-123"
REQUIRED_OPTIONS = {
    "protocol": "api",
    "client": "platformmodular",
    "oauth_token": SECRET,
    "shop_name": "a-shop",
}


def gid(kind: str, number: int) -> str:
    return f"gid://platform/{kind}/{number}"


def record(kind: str, number: int, **fields) -> dict:
    return {"id": gid(kind, number), **fields}


def product(number: int, **fields) -> dict:
    return record("Product", number, **fields)


def variant(number: int, **fields) -> dict:
    return record("ProductVariant", number, **fields)


def presentment(variant_id: int, amount: str = "1.0", currency: str = "EUR") -> dict:
    return {
        "price": {"amount": amount, "currencyCode": currency},
        "__parentId": gid("ProductVariant", variant_id),
    }


def make_export_rows(
    *records, shop_id: int = 1, file_id: int = 1, first_line: int = 1
) -> list[dict]:
    """Build the rows of one export file. Dict records are serialized to JSON; strings are used verbatim."""
    texts = [text if isinstance(text, str) else json.dumps(text) for text in records]
    return [
        {
            "shop_id": shop_id,
            "file_id": file_id,
            "line_no": line_no,
            "received_at": NOON,
            "line_text": text,
        }
        for line_no, text in enumerate(texts, first_line)
    ]


def fetch(fetch_id: int, *variants: dict, **fields) -> dict:
    """Build one row of a paginated product pull."""
    defaults = {
        "shop_id": 1,
        "pull_no": 1,
        "product_id": 1,
        "fetched_at": NOON,
        "updated_at": NOON,
    }
    return defaults | {"fetch_id": fetch_id, "variants": list(variants), **fields}


def category_node(
    node_id: int, variant_gid: str | None, path: str | None = None
) -> dict:
    category = {"productCategory": {"productTaxonomyNode": {"fullName": path}}}
    return {
        "node_id": node_id,
        "shop_id": 1,
        "fetched_at": NOON,
        "variant_gid": variant_gid,
        "product": category,
    }


def pairs(**values) -> list[dict]:
    return [{"name": name, "value": value} for name, value in values.items()]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]), timestamp_utc=False)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_df(spark, rows: list[tuple], schema: str):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _normalize_value(value, to_utc):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item, to_utc) for item in value)
    return to_utc(value) if isinstance(value, datetime) else value


def collect_multiset(df) -> Counter:
    """Collect a DataFrame as a multiset of tuples, converting Spark's local-time timestamps to naive UTC."""
    return Counter(
        _normalize_value(
            df.collect(),
            lambda timestamp: timestamp.astimezone(UTC).replace(tzinfo=None),
        )
    )


def run_expected_sql(name: str, data_dir: str) -> tuple[list[str], Counter]:
    """Run the reference query ``name`` on ``data_dir`` in DuckDB and return its column names and rows."""
    with duckdb.connect(config={"max_temp_directory_size": "2GB"}) as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(build_expected_sql(name))
        return list(result.columns), Counter(
            _normalize_value(result.fetchall(), lambda timestamp: timestamp)
        )


def find_feed_files(spark, out_dir: str) -> dict[str, Path]:
    """Return each current feed's file, keyed by partition path. Assert that its directory contains nothing else."""
    files = [
        Path(urlparse(row.file).path)
        for row in FEED_INDEX.read(Store(spark, out_dir)).collect()
    ]
    assert all(list(file.parent.iterdir()) == [file] for file in files)
    return {str(file.parent).split("shop_id=")[1]: file for file in files}


def read_feed_texts(spark, out_dir: str) -> dict[str, str]:
    """Read each current feed as text, decompressing gzip files."""
    return {
        name: (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        ).decode()
        for name, file in find_feed_files(spark, out_dir).items()
    }


def parse_csv(text: str, **dialect) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=""), **dialect))
