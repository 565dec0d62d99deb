"""Build feeds and history tables from paginated pulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog import pulls
from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.catalog.shops import join_shop_details
from feedloom.functions.sql import exprs, struct, string_array
from feedloom.functions.text import or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_last
from feedloom.operators.ordered import ordered_groups
from feedloom.plans.modules import DEFAULT_PRODUCT_COLUMNS, ProductsModule
from feedloom.plans.settings import FeedSettings, Scope
from feedloom.plans.stitch import stitch
from feedloom.sinks.delimited import BACKSLASH_CSV, CSV, Dialect
from feedloom.sinks.feeds import uniform_feeds
from feedloom.sinks.store import Store
from feedloom.sinks.tables import ShopTable
from feedloom.sources.tables import read_table, open_tables
from feedloom.workspace import frees_stages

# Variant fields whose changes must be reported to sales channels.
TRACKED_FIELDS = (
    "barcode",
    "compare_at_price",
    "inventory_quantity",
    "price",
    "sku",
    "title",
)

PRICE_HISTORY = ShopTable(
    name="price_history",
    schema="""shop_id BIGINT, variant_id BIGINT, period_no INT, price STRING, compare_at_price STRING,
        valid_from TIMESTAMP, valid_to TIMESTAMP""",
    id_column="variant_id",
)


@frees_stages
def legacy_v2_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the legacy 31-column feed, with mostly untransformed fields from each product's latest fetch."""
    listings = _read_latest_listings(spark, data_dir)
    return _publish_legacy_feed(
        Store(spark, out_dir), listings, pulls.V2_COLUMNS, pulls.V2_VARIANT_FIELDS, CSV
    )


@frees_stages
def legacy_v4_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the legacy 28-column, backslash-escaped feed, with computed prices, availability, links and options."""
    listings = join_shop_details(
        _read_latest_listings(spark, data_dir), read_table(spark, data_dir, "shops")
    )
    return _publish_legacy_feed(
        Store(spark, out_dir),
        listings,
        pulls.V4_COLUMNS,
        pulls.V4_VARIANT_FIELDS,
        BACKSLASH_CSV,
    )


def legacy_feed_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the legacy 28-column feed against the default feed to show what changes for a migrating consumer.

    Rows present in only one feed are marked ``only_old`` or ``only_new``. For rows in both, each differing value is
    marked ``emptied``, ``filled`` or ``changed``. The comparison ignores the two columns that the default feed never
    populates and the legacy image link separator. Nothing is published.
    """
    tables = open_tables(spark, data_dir)
    scope = Scope.everyone(FeedSettings(include_presentment_prices=False))
    join_key = ["shop_id", "item_group_id", "id"]
    ignored_columns = ("product_id", "fulfillment_service", "inventory_management")
    compared_columns = [
        name
        for name in pulls.V4_COLUMNS
        if name in DEFAULT_PRODUCT_COLUMNS and name not in ignored_columns
    ]

    column_exprs = {
        name: or_empty(pulls.legacy_field_expr(name, pulls.V4_VARIANT_FIELDS))
        for name in pulls.V4_COLUMNS
    }
    column_exprs["additional_image_link"] = (
        f"replace({column_exprs['additional_image_link']}, '@@@', ',')"
    )
    legacy_feed = join_shop_details(
        _read_latest_listings(spark, data_dir), tables("shops")
    ).selectExpr(
        "shop_id",
        column_exprs["item_group_id"],
        column_exprs["id"],
        f"array({', '.join(column_exprs[name] for name in compared_columns)})",
    )
    default_feed = stitch(
        spark, [ProductsModule(tables, scope)], scope
    ).rows.selectExpr(*join_key, f"array({', '.join(compared_columns)})")
    joined = legacy_feed.toDF(*join_key, "old").join(
        default_feed.toDF(*join_key, "new"), join_key, "full"
    )

    names_expr = (
        f"IF(old IS NULL OR new IS NULL, array(''), {string_array(compared_columns)})"
    )
    difference_expr = """CASE
        WHEN new IS NULL THEN 'only_old'
        WHEN old IS NULL THEN 'only_new'
        WHEN old[place] = new[place] THEN NULL
        WHEN new[place] = '' THEN 'emptied'
        WHEN old[place] = '' THEN 'filled'
        ELSE 'changed' END"""
    comparisons = joined.selectExpr(
        "*", f"posexplode({names_expr}) AS (place, column_name)"
    ).selectExpr(
        *join_key,
        "column_name",
        f"{difference_expr} AS difference",
        *(
            f"IF(column_name = '', NULL, {side}[place]) AS {side}_value"
            for side in ("old", "new")
        ),
    )
    return comparisons.where("difference IS NOT NULL")


def _read_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_fetches = keep_last(
        read_table(spark, data_dir, "paged_products"), PRODUCT_KEY, ["fetch_id"]
    )
    return pulls.listings(latest_fetches, keep_childless=True)


def _publish_legacy_feed(
    store: Store,
    listings: DataFrame,
    columns: Sequence[str],
    variant_fields: dict[str, str],
    dialect: Dialect,
) -> DataFrame:
    column_exprs = [
        f"{or_empty(pulls.legacy_field_expr(name, variant_fields))} AS {name}"
        for name in columns
    ]
    feed_rows = listings.selectExpr(
        "shop_id", "product_id AS product_place", "variant_id", *column_exprs
    )
    feeds = uniform_feeds(feed_rows, columns, ["product_place", "variant_id"], dialect)
    return feeds.publish(store).select("shop_id", *columns)


@frees_stages
def feed_delta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one delta file per shop with the variants added, removed or changed between its two latest pulls."""
    fetches = read_table(spark, data_dir, "paged_products")
    pull_numbers_desc = "sort_array(collect_set(pull_no), false)"
    latest_pulls = fetches.groupBy(*SHOP_KEY).agg(
        *exprs(
            f"get({pull_numbers_desc}, 0) AS new_pull",
            f"get({pull_numbers_desc}, 1) AS old_pull",
        )
    )
    tracked_fields_expr = f"transform(variants, v -> {struct(id='v.id', **{name: f'v.{name}' for name in TRACKED_FIELDS})})"
    recent_fetches = (
        join_lookup(fetches, latest_pulls, SHOP_KEY, "inner")
        .where("pull_no IN (new_pull, old_pull)")
        .selectExpr(
            *PRODUCT_KEY,
            "fetch_id",
            "pull_no = new_pull AS is_new",
            f"{tracked_fields_expr} AS variants",
        )
    )
    listings = pulls.listings(
        keep_last(recent_fetches, ["is_new", *PRODUCT_KEY], ["fetch_id"])
    )
    variant_versions = listings.groupBy(*VARIANT_KEY).agg(
        *exprs(
            "max_by(variant, fetch_id) FILTER (WHERE NOT is_new) AS old",
            "max_by(variant, fetch_id) FILTER (WHERE is_new) AS new",
        )
    )
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRACKED_FIELDS
    )
    changes = variant_versions.where("NOT old <=> new").selectExpr(
        *VARIANT_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"IF(old IS NULL OR new IS NULL, '', concat_ws(',', {changed_fields_sql})) AS changed_fields",
        "old.price AS old_price",
        "new.price AS new_price",
        "old.inventory_quantity AS old_quantity",
        "new.inventory_quantity AS new_quantity",
    )
    # Write an empty delta for unchanged shops; otherwise their previous delta would remain current.
    updates = uniform_feeds(
        changes, changes.drop("shop_id").columns, ["variant_id"], shops=fetches
    )
    return updates.publish(Store(spark, out_dir))


@frees_stages
def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each variant's prices as SCD Type 2 validity periods, based on the product's source update time."""
    fetches = read_table(spark, data_dir, "paged_products")
    price_columns = ["price", "compare_at_price"]
    variant_prices = pulls.listings(fetches).selectExpr(
        *VARIANT_KEY,
        "fetch_id",
        "updated_at AS valid_from",
        *(f"variant.{name}" for name in price_columns),
    )
    observations = keep_last(
        variant_prices, ["valid_from", *VARIANT_KEY], ["fetch_id"]
    ).drop("fetch_id")
    periods = (
        ordered_groups(observations, VARIANT_KEY, ["valid_from"])
        .with_previous(price_columns, "previous")
        .where(f"NOT previous <=> struct({', '.join(price_columns)})")
        .numbered("period_no")
        .with_next(["valid_from"], "next")
    )
    store = Store(spark, out_dir)
    with store.publish("price_history") as release:
        PRICE_HISTORY.replace(
            release,
            periods.rows.selectExpr("*", "next.valid_from AS valid_to"),
            fetches,
        )
    return PRICE_HISTORY.read(store)
