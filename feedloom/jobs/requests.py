"""Process, validate and log export requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY
from feedloom.functions.text import or_empty
from feedloom.jobs.feeds import PRODUCT_FEED_COLUMNS
from feedloom.jobs.planning import summarise_shops
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import union_all, find_new_rows
from feedloom.operators.ordered import ordered_groups
from feedloom.plans import dispatch, requests
from feedloom.plans.export import write_export
from feedloom.plans.filters import select_products
from feedloom.plans.settings import FeedSettings, Scope, lead_module
from feedloom.plans.strictness import STRICT_OUTCOMES
from feedloom.sinks.feeds import FEED_INDEX
from feedloom.sinks.statistics import MODULE_STATISTICS
from feedloom.sinks.store import Store
from feedloom.sources.tables import Tables, read_table, open_tables
from feedloom.streaming.polls import export_states
from feedloom.workspace import run_concurrently, frees_stages, stage, make_unique_path

_REQUEST_KEY = ["shop_id", "request_id"]
_IS_VALID_FEED_REQUEST = "size(errors) = 0 AND coalesce(request_type, 'get') = 'get'"
_MODULE_COLUMNS = (
    "array_join(settings.modules, ',') AS modules",
    f"{or_empty(lead_module('settings.modules'))} AS driver",
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_requests")


@frees_stages
def requested_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feed for each shop's latest valid request, and reject invalid requests.

    All shops share the same Spark jobs, regardless of their modules, flags and dialects. Requests whose feed
    already exists in ``out_dir`` are skipped, so a restart only writes the missing feeds. Shops whose
    advertising ids lack a country are still exported, and are reported in ``shops_without_country``. An aborted
    strict request has a null ``row_count``.
    """
    store = Store(spark, out_dir)
    request_feeds = _process_latest_requests(store, open_tables(spark, data_dir)).join(
        FEED_INDEX.read(store), _REQUEST_KEY, "left"
    )
    return request_feeds.selectExpr(*_REQUEST_KEY, *_MODULE_COLUMNS, "row_count")


@frees_stages
def strict_requested_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the :func:`requested_exports` with strict (all-or-nothing) mode enforced for every request.

    A corrupt file in any requested module aborts that shop's export and leaves its previous feed in place.
    Returns each request's outcome, with the first error in its first failing module. The stored
    ``strict_outcomes`` also include an error code and message, and ``damaged_files`` lists every rejected file.
    """
    store = Store(spark, out_dir)
    latest_requests = _process_latest_requests(
        store, open_tables(spark, data_dir), strict=True
    )
    outcomes = latest_requests.join(STRICT_OUTCOMES.read(store), _REQUEST_KEY)
    return outcomes.join(FEED_INDEX.read(store), _REQUEST_KEY, "left").selectExpr(
        *_REQUEST_KEY,
        "array_join(settings.modules, ',') AS modules",
        "outcome",
        "file_count",
        "refused_files",
        "IF(outcome = 'exported', row_count, NULL) AS row_count",
        *(f"fault_{field}" for field in ("module", "file_id", "line_no", "reason")),
    )


@frees_stages
def requested_feed_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the :func:`requested_exports` and return the header columns of each written feed."""
    store = Store(spark, out_dir)
    request_feeds = _process_latest_requests(store, open_tables(spark, data_dir)).join(
        FEED_INDEX.read(store), _REQUEST_KEY
    )
    columns = request_feeds.selectExpr(
        *_REQUEST_KEY, "posexplode(header) AS (slot, column_name)"
    )
    return columns.selectExpr(*_REQUEST_KEY, "slot + 1 AS column_no", "column_name")


@frees_stages
def export_module_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the :func:`requested_exports` and return the loaded, skipped and rejected counts for each module."""
    store = Store(spark, out_dir)
    latest_requests = _process_latest_requests(store, open_tables(spark, data_dir))
    return MODULE_STATISTICS.read(store).join(
        latest_requests, _REQUEST_KEY, "left_semi"
    )


@frees_stages
def request_dispatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dispatch each request: reject it, summarise the requested shop, or export that shop's feed.

    A shop's latest feed request is ``exported``, or ``aborted`` if it is strict and a file is corrupt. Its earlier
    feed requests are ``superseded``. Publishes the feeds, ``refused_requests`` and ``listed_shops``, and logs every
    request to ``<out_dir>/access_log``.
    """
    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    dispatch.log_requests(
        tables("export_requests"), f"{store.folder}/{dispatch.ACCESS_LOG}"
    )
    outcomes_with_secrets = dispatch.with_outcomes(
        tables("export_requests"), tables("shops")
    )
    outcomes = stage(
        outcomes_with_secrets.drop("connection_info").distinct(), "judged_requests"
    )

    feed_requests = stage(
        dispatch.due_requests(outcomes, tables("export_requests"), tables("shops")),
        "due_requests",
    )
    listed_shop_ids = outcomes.where("outcome = 'listed'").select(*SHOP_KEY)
    summaries = summarise_shops(lambda name: matching(tables(name), listed_shop_ids))
    _process_requests(
        store,
        tables,
        feed_requests,
        refused_requests=dispatch.get_rejections(outcomes),
        listed_shops=summaries,
    )

    export_results = feed_requests.join(
        FEED_INDEX.read(store), _REQUEST_KEY, "left"
    ).selectExpr(
        "request_id",
        "row_count",
        "IF(row_count IS NULL, 'aborted', 'exported') AS ending",
    )
    product_counts = store.latest("listed_shops").select("shop_id", "product_count")
    return join_lookup(
        outcomes.join(export_results, "request_id", "left"), product_counts, SHOP_KEY
    ).selectExpr(
        "request_id",
        "shop_id AS named_shop_id",
        "IF(outcome = 'exported', coalesce(ending, 'superseded'), outcome) AS outcome",
        "IF(outcome = 'listed', product_count, NULL) AS product_count",
        "row_count",
    )


def _process_latest_requests(
    store: Store, tables: Tables, *, strict: bool = False
) -> DataFrame:
    """Process each shop's latest valid feed request, and return those requests with their settings."""
    validated = requests.with_errors(tables("export_requests"))
    latest_requests = requests.with_settings(
        requests.get_latest_per_shop(validated.where(_IS_VALID_FEED_REQUEST))
    )
    settings = F.col("settings").withField(
        "strict", F.expr(f"settings.strict OR {strict}")
    )
    feed_requests = stage(
        latest_requests.select(*_REQUEST_KEY, settings.alias("settings")),
        "due_requests",
    )
    gmc_requests = feed_requests.where("settings.use_gmc_transition_id").select(
        *_REQUEST_KEY
    )
    missing_country = find_new_rows(
        gmc_requests, tables("shops").where("country_code != ''"), SHOP_KEY
    )
    _process_requests(
        store,
        tables,
        feed_requests,
        refused_requests=requests.get_validation_errors(validated).distinct(),
        shops_without_country=missing_country,
    )
    return feed_requests


def _process_requests(
    store: Store, tables: Tables, feed_requests: DataFrame, **reports: DataFrame
) -> None:
    """Publish feeds for the ``feed_requests`` that have not been exported yet, together with ``reports``."""
    exported = FEED_INDEX.read(store).selectExpr(*_REQUEST_KEY, "false AS strict")
    strict_exported = (
        STRICT_OUTCOMES.read(store)
        .where("outcome = 'exported'")
        .selectExpr(*_REQUEST_KEY, "true AS strict")
    )
    pending_requests = find_new_rows(
        feed_requests.select("*", "settings.strict"),
        exported.union(strict_exported),
        exported.columns,
    )
    scope = Scope.per_shop(pending_requests.drop("strict"))
    with store.publish("requested_feeds") as release:
        writes = [
            partial(release.write, name, report, restates=True)
            for name, report in reports.items()
        ]
        run_concurrently(
            store.spark, [partial(write_export, release, tables, scope), *writes]
        )


def request_export_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export that was ready at request time, and its age, for each feed request and module.

    Implements an as-of join: unions requests with ready exports, then forward-fills the export per shop and module.
    """
    valid_requests = requests.with_errors(_read_requests(spark, data_dir)).where(
        f"shop_id IS NOT NULL AND {_IS_VALID_FEED_REQUEST}"
    )
    request_events = requests.with_settings(valid_requests).selectExpr(
        *_REQUEST_KEY, "requested_at AS moment", "explode(settings.modules) AS module"
    )
    ready_exports = export_states(read_table(spark, data_dir, "export_polls")).where(
        "outcome = 'ready'"
    )
    export_events = ready_exports.selectExpr(
        "shop_id",
        "data_type AS module",
        "ended_at AS moment",
        "struct(file_id, ended_at AS ready_at) AS export",
    )
    # Export events have a null request id, so they sort before requests with the same timestamp.
    events = union_all([request_events.distinct(), export_events])
    sort_columns = ["moment", "request_id", "export"]
    timeline = (
        ordered_groups(events, ["shop_id", "module"], sort_columns)
        .with_latest("export", "newest")
        .rows
    )
    age_expr = "(unix_micros(moment) - unix_micros(newest.ready_at)) DIV 1000000 AS age_seconds"
    return timeline.where("request_id IS NOT NULL").selectExpr(
        "request_id", "module", "shop_id", "newest.*", age_expr
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return all of its errors."""
    validation_results = requests.with_errors(
        _read_requests(spark, data_dir)
    ).selectExpr(
        "request_id",
        "size(errors) = 0 AS valid",
        "array_join(errors, ',') AS errors",
        f"array_join({requests.INVALID_FILTERS}, ',') AS bad_filters",
    )
    return validation_results.distinct()


def request_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's raw options, including legacy flags, into typed run settings."""
    flags = ("with_levels", "with_collection_meta", *requests.FEED_FLAGS)
    settings = requests.with_settings(_read_requests(spark, data_dir)).selectExpr(
        "request_id",
        *_MODULE_COLUMNS,
        *(f"settings.{name}" for name in flags),
        f"{requests.EXTRA_PARENT_FIELDS} AS extra_parent_fields",
    )
    return settings.distinct()


@frees_stages
def access_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the requests, without their secrets, as JSON lines to ``<out_dir>/log_month=<month>``.

    Requests that are already logged are skipped, so the job is idempotent and safe to rerun after an interruption.
    """
    return dispatch.log_requests(
        _read_requests(spark, data_dir),
        out_dir or make_unique_path(spark, "access_log"),
    )


def filtered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that match every filter in their shop's latest request that has filters."""
    return _filtered_products(open_tables(spark, data_dir))


def _filtered_products(tables: Tables) -> DataFrame:
    latest_requests = requests.get_latest_per_shop(
        tables("export_requests").where("size(product_filters) > 0")
    )
    filters = stage(
        requests.with_filters(latest_requests).select(*_REQUEST_KEY, "filters"),
        "shop_filters",
    )
    return select_products(tables, filters).select(
        *PRODUCT_KEY, "request_id", "product.title"
    )


@frees_stages
def filtered_product_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the default feed of the :func:`filtered_products`, for exports that were not filtered at the source."""
    tables = open_tables(spark, data_dir)
    with Store(spark, out_dir).publish("feeds") as release:
        export_run = write_export(
            release, tables, Scope.everyone(FeedSettings()), _filtered_products(tables)
        )
    return export_run.select(*PRODUCT_FEED_COLUMNS)
