"""Run a feed export from raw lines to published files."""

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.keyed import union_all
from feedloom.plans.modules import MODULES, Module
from feedloom.plans.settings import FeedSettings, Scope
from feedloom.plans.stitch import stitch
from feedloom.plans.strictness import undamaged_shops
from feedloom.sinks.feeds import Feeds
from feedloom.sinks.quarantine import write_quarantine
from feedloom.sinks.statistics import count_lines, write_statistics
from feedloom.sinks.store import Release, Store
from feedloom.sources.tables import Tables, open_tables
from feedloom.workspace import run_concurrently, stage


@dataclass(frozen=True)
class FeedRun:
    """The output of an export and the modules it was built from. ``records`` is only set for numbered exports."""

    release: Release
    modules: dict[str, Module]
    feeds: Feeds
    records: DataFrame | None

    def select(self, *columns: str) -> DataFrame:
        """Select ``shop_id`` and the given fixed columns from the written rows."""
        return self.feeds.rows.select("shop_id", *columns)


def write_export(
    release: Release,
    tables: Tables,
    scope: Scope,
    products: DataFrame | None = None,
    *,
    numbered: bool = False,
    also_read: DataFrame | None = None,
) -> FeedRun:
    """Write the feeds for ``scope`` to ``release``, along with per-module statistics and quarantined invalid lines.

    If ``products`` is given, the feeds are restricted to those products. If a shop has input lines or is in
    ``also_read`` but produces no feed, its previous feed is removed; an aborted strict export leaves it in place.
    If ``numbered`` is set, the result also includes the text and number of every record.
    """
    spark = release.store.spark
    required_modules = [
        module for module in MODULES if module.format.data_type in scope.needs.modules
    ]
    modules = run_concurrently(
        spark, [partial(module, tables, scope) for module in required_modules]
    )
    exports = [module.export for module in modules]
    get_line_counts = cache(lambda: stage(count_lines(spark, exports), "line_counts"))

    def get_target_shops() -> DataFrame:
        if scope.shops is not None:
            return scope.shops
        input_shops = get_line_counts().select("shop_id")
        return scope.attach(
            (
                input_shops
                if also_read is None
                else union_all([also_read, input_shops])
            ).distinct()
        )

    if scope.needs.strict:
        scope = Scope(
            scope.needs,
            scope.leads,
            undamaged_shops(release, get_target_shops(), exports),
        )

    def write_counts() -> None:
        write_statistics(release, get_target_shops(), get_line_counts())

    def write_files() -> FeedRun:
        feeds, _ = run_concurrently(
            spark, [partial(stitch, spark, modules, scope, products), write_counts]
        )
        records = feeds.numbered_texts() if numbered else None
        feeds.write(release, get_target_shops())
        return FeedRun(
            release, {module.name: module for module in modules}, feeds, records
        )

    run, _ = run_concurrently(
        spark, [write_files, partial(write_quarantine, release, exports)]
    )
    return run


def export_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: FeedSettings,
    out_dir: str | None = None,
    *,
    numbered: bool = False,
) -> FeedRun:
    """Publish one feed for each shop in the exports under ``data_dir``, overwriting its previous feed."""
    with Store(spark, out_dir).publish("feeds") as release:
        return write_export(
            release,
            open_tables(spark, data_dir),
            Scope.everyone(settings),
            numbered=numbered,
        )
