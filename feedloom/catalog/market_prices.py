"""Market-specific variant prices."""

from pyspark.sql import DataFrame

from feedloom.catalog.keys import VARIANT_KEY
from feedloom.functions.gid import last_segment
from feedloom.functions.numbers import parse_unsigned_int
from feedloom.operators.keyed import keep_last
from feedloom.sources.decode import parse_objects
from feedloom.sources.exports import FILE_ORDER, LINE_KEY
from feedloom.sources.formats import PRICE_LINE_FIELDS


def decode_prices(raw: DataFrame) -> DataFrame:
    """Parse price lines into a string ``id`` and ``pricing``, with a rejection ``reason`` for invalid lines."""
    return parse_objects(
        raw.select(*LINE_KEY, "country", "line_text"), PRICE_LINE_FIELDS
    ).selectExpr(
        *LINE_KEY,
        "country",
        "line_text",
        "CASE WHEN record IS NULL THEN 'bad_json' WHEN coalesce(record.id, '') = '' THEN 'no_id' END AS reason",
        f"{last_segment('record.id')} AS id",
        "record.contextualPricing AS pricing",
    )


def latest_market_prices(raw: DataFrame) -> DataFrame:
    """Return the latest ``amount`` and ``currency`` per variant and country.

    Lines whose id is not in canonical integer form are ignored.
    """
    valid_records = decode_prices(raw).where(
        f"CAST({parse_unsigned_int('id')} AS STRING) = id"
    )
    prices = valid_records.selectExpr(
        *LINE_KEY,
        "country",
        f"{parse_unsigned_int('id')} AS variant_id",
        "pricing.price.amount",
        "pricing.price.currencyCode AS currency",
    )
    return keep_last(prices, [*VARIANT_KEY, "country"], FILE_ORDER).drop(*FILE_ORDER)
