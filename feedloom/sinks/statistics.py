"""Per-module counts of the export lines that were read, loaded, skipped and rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.sql import exprs, literal, lookup
from feedloom.operators.keyed import empty_table, union_all
from feedloom.sinks.store import Release
from feedloom.sinks.tables import ShopTable
from feedloom.sources.decode import SKIPPED, UNKNOWN
from feedloom.sources.exports import Export
from feedloom.sources.formats import PRODUCT, VARIANT

# Line counts for each shop's current feed.
MODULE_STATISTICS = ShopTable(
    name="module_statistics",
    schema="""shop_id BIGINT, request_id BIGINT, module STRING, line_count BIGINT, product_count BIGINT,
        variant_count BIGINT, other_count BIGINT, skipped_count BIGINT, warning_count BIGINT, error_count BIGINT""",
    id_column="module",
)

_COUNT_COLUMNS = (
    "product_count",
    "variant_count",
    "other_count",
    "skipped_count",
    "warning_count",
    "error_count",
)
_COUNT_COLUMN_BY_KIND = {
    PRODUCT.name: "product_count",
    VARIANT.name: "variant_count",
    SKIPPED: "skipped_count",
    UNKNOWN: "warning_count",
}


def count_lines(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Count the lines of the audited ``exports`` by ``shop_id`` and ``module``. Each line falls into one category."""
    category_by_kind = lookup(
        "kind",
        {kind: literal(name) for kind, name in _COUNT_COLUMN_BY_KIND.items()},
        "'other_count'",
    )
    category = f"IF(reason IS NULL, {category_by_kind}, 'error_count') AS tally"
    line_dfs = [
        export.lines.selectExpr(
            "shop_id", f"'{export.format.data_type}' AS module", category
        )
        for export in exports
    ]
    empty_df = empty_table(spark, "shop_id BIGINT, module STRING, tally STRING")
    count_exprs = exprs(
        "count(*) AS line_count",
        *(f"count_if(tally = '{name}') AS {name}" for name in _COUNT_COLUMNS),
    )
    return (
        union_all([empty_df, *line_dfs]).groupBy("shop_id", "module").agg(*count_exprs)
    )


def write_statistics(
    release: Release, shops: DataFrame, line_counts: DataFrame
) -> None:
    """Replace the statistics of ``shops`` with one row per module in their ``settings``, including empty modules."""
    shop_modules = shops.selectExpr(
        "* EXCEPT (settings)", "explode(settings.modules) AS module"
    )
    stats = shop_modules.join(line_counts, ["shop_id", "module"], "left").fillna(
        0, ["line_count", *_COUNT_COLUMNS]
    )
    MODULE_STATISTICS.replace(release, stats, shops)
