"""Price, tag and export field profiles, used to choose feed labels, shared rules and extra columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import SHOP_KEY
from feedloom.catalog.products import read_catalog, read_products
from feedloom.functions.numbers import money, to_output_money
from feedloom.functions.sql import exprs, literals, or_no_items, struct
from feedloom.functions.text import ascii_lower
from feedloom.functions.trees import depth_bound, leaves, outline
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import union_all
from feedloom.sources.decode import decode
from feedloom.sources.exports import (
    FILE_KEY,
    LINE_KEY,
    is_of_kind,
    repartition_by_block,
    with_block,
)
from feedloom.sources.formats import CATALOG_FORMATS, ExportFormat
from feedloom.sources.line_sets import repeated_lines
from feedloom.sources.tables import read_table
from feedloom.tuning import count_scan_partitions
from feedloom.workspace import run_concurrently, stage

PERCENTILES = (25, 50, 75, 99)
# KLL quantile sketch size. Gives a rank error of about 0.1 percent within each shop.
SKETCH_SIZE = 4096

_TYPES_BY_COUNT_COLUMN = {
    "line_count": ["line"],
    "text_count": ["text", "empty"],
    "number_count": ["number"],
    "boolean_count": ["boolean"],
    "empty_count": ["empty"],
}


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's exact price range and estimate its price quantiles with a mergeable KLL sketch.

    Prices are scaled by 10,000 and sketched as integers, so every quantile is exactly one of the shop's prices.
    """
    variants = read_catalog(spark, data_dir, variant=["price"]).variants()
    prices = variants.selectExpr("shop_id", f"{money('variant.price')} AS price").where(
        "price IS NOT NULL"
    )
    sketch = f"kll_sketch_agg_bigint(CAST(price * 10000 AS BIGINT), {SKETCH_SIZE})"
    ranks = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    shop_stats = prices.groupBy(*SHOP_KEY).agg(
        *exprs(
            "count(*) AS price_count",
            f"{to_output_money('min(price)')} AS min_price",
            f"{to_output_money('max(price)')} AS max_price",
            f"kll_sketch_get_quantile_bigint({sketch}, array({ranks})) AS quantiles",
        )
    )
    quantiles = [
        f"{to_output_money(f'quantiles[{n}] * 0.0001')} AS p{percent}"
        for n, percent in enumerate(PERCENTILES)
    ]
    return shop_stats.selectExpr("* EXCEPT (quantiles)", *quantiles)


def frequent_tags(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Return tags found on at least ``min_percent`` of all products, ignoring ASCII case and surrounding spaces.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    normalized_tags = (
        f"transform({or_no_items('product.tags')}, tag -> {ascii_lower('trim(tag)')})"
    )
    # Add an empty sentinel tag to every product to get the total product count in the same pass.
    product_tags = read_products(spark, data_dir, ["tags"]).selectExpr(
        f"explode(array_union({normalized_tags}, array(''))) AS tag"
    )
    counts = stage(
        product_tags.groupBy("tag").agg(*exprs("count(*) AS product_estimate")),
        "tag_counts",
    )
    total = counts.where("tag = ''").select("product_estimate").scalar()
    return counts.withColumn("product_total", total).where(
        f"tag != '' AND product_estimate * 100 >= product_total * {min_percent}"
    )


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by type for each shop, record kind and field path, including nested fields at any depth.

    Covers every field that any shop has for a record kind, with zero counts for shops that lack it. Orphan records
    and duplicate ids are included; malformed lines and unexpected record kinds are excluded.
    """
    kind_key = ["source_table", "kind"]
    shop_kind_key = ["source_table", "shop_id", "kind"]

    def read_line_outlines(export_format: ExportFormat) -> DataFrame:
        """Return each line's JSON outline with weight 1, plus negative-weight rows that cancel out duplicates."""
        raw = read_table(spark, data_dir, export_format.table).select(
            *LINE_KEY, "line_text"
        )
        duplicate_corrections = repeated_lines(raw, FILE_KEY).selectExpr(
            *raw.columns, "1 - copies AS weight"
        )
        weighted = with_block(
            raw.selectExpr("*", "1L AS weight").union(duplicate_corrections)
        )
        valid_lines = decode(
            repartition_by_block(weighted, count_scan_partitions(raw)),
            export_format,
            {},
        ).where(is_of_kind(export_format.kinds))
        outline_expr = f"{outline('line_text')} AS outline"
        return valid_lines.selectExpr(
            f"'{export_format.table}' AS source_table",
            "shop_id",
            "kind",
            "weight",
            outline_expr,
        )

    # Most of a shop's lines populate the same fields, so aggregate by outline first and flatten once per group.
    lines = union_all(
        run_concurrently(
            spark,
            [
                partial(read_line_outlines, export_format)
                for export_format in CATALOG_FORMATS
            ],
        )
    )
    outline_counts = lines.groupBy(*shop_kind_key, "outline").agg(
        *exprs("sum(weight) AS count")
    )
    leaves_expr = (
        f"{leaves('try_parse_json(outline)', depth_bound('outline'))} AS leaves"
    )
    outline_leaves = outline_counts.selectExpr(*shop_kind_key, "count", leaves_expr)
    # Count each line once per distinct path, and once under the null path to get the total line count.
    line_entry = struct(path="path", type="'line'")
    entries = f"concat(leaves, transform(array_union(leaves.path, array(NULL)), path -> {line_entry}))"
    count_aggs = exprs(
        *(
            f"sum(IF(type IN ({literals(types)}), count, 0)) AS {name}"
            for name, types in _TYPES_BY_COUNT_COLUMN.items()
        )
    )
    exploded_fields = outline_leaves.selectExpr(
        *shop_kind_key, "count", f"inline({entries}) AS (field_path, type)"
    )
    field_counts = stage(
        exploded_fields.groupBy(*shop_kind_key, "field_path").agg(*count_aggs),
        "field_counts",
    )

    line_totals = field_counts.where("field_path IS NULL").selectExpr(
        *shop_kind_key, "line_count AS kind_lines"
    )
    paths = field_counts.select(*kind_key, "field_path").dropna().distinct()
    profile = join_lookup(line_totals, paths, kind_key, "inner").join(
        field_counts, [*shop_kind_key, "field_path"], "left"
    )
    return profile.select(
        *shop_kind_key, "field_path", "kind_lines", *_TYPES_BY_COUNT_COLUMN
    ).fillna(0, list(_TYPES_BY_COUNT_COLUMN))
