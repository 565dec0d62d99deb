"""Strict export, which rejects corrupt files entirely."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.collections import LIST_COLUMNS, META_COLUMNS
from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import dataclass_to_struct, exprs
from feedloom.jobs.audits import filter_accepted_lines, validate_files
from feedloom.jobs.feeds import PRODUCT_FEED_COLUMNS
from feedloom.operators.joins import join_lookup
from feedloom.plans.export import write_export
from feedloom.plans.settings import FeedSettings, Scope
from feedloom.sinks.store import Store
from feedloom.sources.formats import COLLECTIONS, METAFIELDS, PRODUCTS
from feedloom.sources.tables import open_tables
from feedloom.sources.verdicts import MODULE_OF_FILE
from feedloom.workspace import frees_stages, stage

_FORMATS = (PRODUCTS, COLLECTIONS, METAFIELDS)


@frees_stages
def strict_catalog_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a feed of products, collections and metafields from valid files only, with each shop's ``refused_files``.

    If all of a shop's files for any module are rejected, the shop gets no new feed and keeps any previous one.
    Publishes ``refused_files`` (with each file's first error), ``stopped_shops`` and ``module_counts``.
    """
    tables = open_tables(spark, data_dir)
    settings = FeedSettings(
        modules=tuple(export_format.data_type for export_format in _FORMATS),
        with_collection_meta=True,
    )
    validation_results = stage(
        validate_files(spark, tables, _FORMATS).selectExpr(
            "*", f"{MODULE_OF_FILE} AS module"
        ),
        "verdicts",
    )
    module_aggs = exprs(
        "count_if(accepted) AS accepted_files",
        "count_if(NOT accepted) AS refused_files",
        "sum(IF(accepted, line_count, 0)) AS lines_loaded",
    )
    shop_aggs = exprs(
        "sum(refused_files) AS refused_files", "min(accepted_files) = 0 AS stopped"
    )

    def read_validated_table(name: str) -> DataFrame:
        return (
            filter_accepted_lines(tables, validation_results, name)
            if name.endswith("_lines")
            else tables(name)
        )

    with Store(spark, out_dir).publish("strict_feeds") as release:
        release.write("refused_files", validation_results.where("NOT accepted"))
        module_counts = release.write(
            "module_counts",
            validation_results.groupBy("shop_id", "module").agg(*module_aggs),
        )
        shop_statuses = stage(
            module_counts.groupBy(*SHOP_KEY).agg(*shop_aggs), "shop_verdicts"
        )
        release.write("stopped_shops", shop_statuses.where("stopped").drop("stopped"))
        eligible_shops = shop_statuses.where("NOT stopped").selectExpr(
            "shop_id", f"{dataclass_to_struct(settings)} AS settings"
        )
        export_run = write_export(
            release,
            read_validated_table,
            Scope(settings, [PRODUCTS.data_type], eligible_shops),
        )
    feed_rows = export_run.select(
        *PRODUCT_FEED_COLUMNS,
        *LIST_COLUMNS,
        *META_COLUMNS,
        "product_meta",
        "variant_meta",
    )
    return join_lookup(feed_rows, shop_statuses.drop("stopped"), SHOP_KEY)
