"""Streaming job for market price lines."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.market_prices import decode_prices
from feedloom.functions.numbers import OUTPUT_MONEY, money, parse_unsigned_int
from feedloom.functions.text import or_empty
from feedloom.sinks.quarantine import QUARANTINED_LINES, to_quarantine_rows
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable
from feedloom.sources.exports import FILE_ORDER, LINE_KEY
from feedloom.sources.formats import PRICES
from feedloom.streaming.runner import Loads, StreamJob

LATEST_PRICES = KeyedTable(
    name="market_prices",
    schema=f"""shop_id BIGINT, market STRING, variant_id BIGINT, amount {OUTPUT_MONEY}, currency STRING,
        file_id BIGINT, line_no BIGINT""",
    key=["shop_id", "market", "variant_id"],
    precedence=FILE_ORDER,
)


def upsert_prices(batch: DataFrame, _: Store) -> Loads:
    """Upsert price lines with a valid variant ID and quarantine the rest."""
    variant_id = parse_unsigned_int("id")
    lines = decode_prices(batch).selectExpr(
        *LINE_KEY,
        "line_text",
        f"coalesce(reason, IF({variant_id} IS NULL, 'bad_id', NULL)) AS reason",
        f"{or_empty('country')} AS market",
        f"{variant_id} AS variant_id",
        f"{money('pricing.price.amount')} AS amount",
        "pricing.price.currencyCode AS currency",
    )
    return [
        (LATEST_PRICES, lines.where("reason IS NULL")),
        (QUARANTINED_LINES, to_quarantine_rows(lines, PRICES.table)),
    ]


MARKET_PRICES = StreamJob(PRICES.table, "received_at", upsert_prices)


def stream_market_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain the latest price per variant and market, determined by file order rather than arrival order."""
    return LATEST_PRICES.read(
        MARKET_PRICES.replay(spark, data_dir, out_dir, batches)
    ).drop("line_no")
