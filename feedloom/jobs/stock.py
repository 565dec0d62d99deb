"""Reports on stock by location."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.inventory import stock_levels, stock_totals
from feedloom.catalog.keys import VARIANT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.numbers import money, to_output_money
from feedloom.functions.sql import exprs
from feedloom.functions.text import or_empty
from feedloom.sources.formats import INVENTORY
from feedloom.sources.tables import read_table
from feedloom.workspace import run_concurrently


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each variant's stock in the product export with its total across locations in the inventory export."""
    variants, totals = run_concurrently(
        spark,
        [
            lambda: read_catalog(
                spark, data_dir, variant=["inventoryQuantity"]
            ).variants(),
            lambda: stock_totals(read_table(spark, data_dir, INVENTORY.table)),
        ],
    )
    joined = variants.join(totals, VARIANT_KEY, "full")
    return joined.selectExpr(
        *VARIANT_KEY,
        "variant.inventoryQuantity AS exported_quantity",
        "coalesce(level_count, 0) AS level_count",
        "level_total",
        """CASE
            WHEN level_count IS NULL THEN 'only_products'
            WHEN product_id IS NULL THEN 'only_inventory'
            WHEN level_count = 0 THEN 'no_levels'
            WHEN level_total = coalesce(variant.inventoryQuantity, 0) THEN 'equal'
            ELSE 'different' END AS verdict""",
    )


def location_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of tracked stock at unit cost, grouped by location and cost currency."""
    levels = stock_levels(read_table(spark, data_dir, INVENTORY.table)).where(
        "item.tracked"
    )
    value_expr = (
        f"sum(greatest(stock, 0) * coalesce({money('item.unitCost.amount')}, 0))"
    )
    currency_expr = f"{or_empty('item.unitCost.currencyCode')} AS currency"
    return levels.groupBy("shop_id", "location_id", *exprs(currency_expr)).agg(
        *exprs(
            "count(*) AS level_count",
            "count_if(stock < 0) AS oversold_count",
            "sum(greatest(stock, 0)) AS units",
            f"{to_output_money(value_expr)} AS stock_value",
        )
    )
