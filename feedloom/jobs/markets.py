"""Market-specific prices and feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.catalog.market_prices import decode_prices, latest_market_prices
from feedloom.catalog.products import read_catalog
from feedloom.catalog.translations import get_latest_values, read_translations
from feedloom.functions.numbers import money, to_output_money
from feedloom.functions.sql import literal
from feedloom.functions.text import compact_json, or_empty
from feedloom.operators.joins import join_lookup
from feedloom.sinks.delimited import STANDARD_CSV
from feedloom.sinks.feeds import uniform_feeds
from feedloom.sinks.quarantine import QUARANTINE, to_quarantine_rows
from feedloom.sinks.store import Store
from feedloom.sources.exports import FILE_ORDER
from feedloom.sources.formats import PRICES
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently, frees_stages


@frees_stages
def contextual_price_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a two-column CSV of variant id and price per shop and country, in source file order.

    Invalid lines are quarantined, and country codes that are not two uppercase letters are reported in
    ``odd_countries``. Prices without a country are assigned to the ``unspecified`` market.
    """
    raw = read_table(spark, data_dir, PRICES.table)
    lines = decode_prices(raw)
    prices = lines.where("reason IS NULL").selectExpr(
        "shop_id",
        "country",
        *FILE_ORDER,
        "id",
        f"coalesce({compact_json('pricing')}, 'null') AS contextual_price",
        "coalesce(nullif(country, ''), 'unspecified') AS market",
    )
    invalid_countries = raw.where(
        r"NOT coalesce(country, '') RLIKE r'\A[A-Z]{2}\z'"
    ).select("shop_id", "country")
    columns = ["id", "contextual_price"]
    market_key = ["shop_id", "market"]

    with Store(spark, out_dir).publish("market_prices") as release:
        feeds, *_ = run_concurrently(
            spark,
            [
                partial(
                    uniform_feeds,
                    prices.distinct(),
                    columns,
                    FILE_ORDER,
                    STANDARD_CSV,
                    key=market_key,
                ),
                partial(
                    release.write,
                    QUARANTINE,
                    to_quarantine_rows(lines, PRICES.table).distinct(),
                ),
                partial(release.write, "odd_countries", invalid_countries.distinct()),
            ],
        )
        feeds.write(release, raw)
    return feeds.rows.drop("market")


@frees_stages
def localized_market_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    locale: str = "fr",
    country: str = "CA",
) -> DataFrame:
    """Write a feed of published variants for one locale and market, falling back to the default title and price."""
    catalog, translations = run_concurrently(
        spark,
        [
            partial(
                read_catalog,
                spark,
                data_dir,
                product=["title", "publishedAt"],
                variant=["price"],
            ),
            partial(read_translations, spark, data_dir),
        ],
    )
    titles = get_latest_values(
        translations.entries().where(f"locale = {literal(locale)} AND key = 'title'"),
        per=[],
    )
    published = catalog.products().where("product.publishedAt IS NOT NULL")
    products = published.join(titles.where("value != ''"), PRODUCT_KEY, "left")
    market_lines = read_table(spark, data_dir, PRICES.table).where(
        f"country = {literal(country)}"
    )
    prices = latest_market_prices(market_lines).where("amount != ''")

    rows = join_lookup(
        catalog.variants().join(prices, VARIANT_KEY, "left"),
        products,
        PRODUCT_KEY,
        "inner",
    ).selectExpr(
        *VARIANT_KEY,
        "product_id",
        "coalesce(value, product.title, '') AS title",
        "value IS NOT NULL AS translated",
        "coalesce(amount, variant.price, '') AS price",
        f"{or_empty('currency')} AS currency",
        "amount IS NOT NULL AS market_priced",
    )
    feeds = uniform_feeds(
        rows, rows.drop("shop_id").columns, ["product_id", "variant_id"]
    )
    return feeds.publish(Store(spark, out_dir), catalog.export.raw)


def market_price_gaps(
    spark: SparkSession, data_dir: str, *, tolerance_percent: int = 1
) -> DataFrame:
    """Return variants whose market price differs from the same-currency feed price by over ``tolerance_percent``."""
    currency_prices = read_catalog(
        spark, data_dir, variant=["presentmentPrices"]
    ).first_prices_by_currency()
    market_prices = latest_market_prices(
        read_table(spark, data_dir, PRICES.table).where("country IS NOT NULL")
    )
    join_key = [*VARIANT_KEY, "currency"]
    amount = money("amount")
    feed_prices = currency_prices.selectExpr(*join_key, f"{amount} AS feed")
    return (
        join_lookup(
            market_prices.selectExpr(*join_key, "country", f"{amount} AS market"),
            feed_prices,
            join_key,
            "inner",
        )
        .where(f"abs(market - feed) * 100 > abs(feed) * {tolerance_percent}")
        .selectExpr(
            *VARIANT_KEY,
            "country",
            "currency",
            f"{to_output_money('market')} AS market_amount",
            f"{to_output_money('feed')} AS feed_amount",
            f"{to_output_money('market - feed')} AS gap",
        )
    )
