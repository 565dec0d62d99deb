"""Deduplication by key, and comparison of incoming keys against existing ones."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.functions.sql import exprs


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so it is pruned from unions and joins."""
    return spark.range(1).select().to(StructType.fromDDL(schema)).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _keep_one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    agg_expr = f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS winner"
    output_columns = [
        column if column in key else f"winner.{column}" for column in df.columns
    ]
    # This sort-based aggregate is fastest with the highest-cardinality column first; by convention it is last in the key.
    return df.groupBy(*reversed(key)).agg(*exprs(agg_expr)).selectExpr(*output_columns)


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``. Duplicates are combined before the shuffle."""
    return _keep_one_per_key(df, key, order_by, "min_by")


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order_by``. Duplicates are combined before the shuffle."""
    return _keep_one_per_key(df, key, order_by, "max_by")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``."""
    return incoming.join(existing, list(key), "left_anti").select(*incoming.columns)


def clashing_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that would violate uniqueness, with each key's incoming row count as ``offers``."""
    all_keys = incoming.selectExpr(*key, "true AS offered").union(
        existing.selectExpr(*key, "false")
    )
    counts = all_keys.groupBy(*key).agg(
        *exprs("count(*) AS uses", "count_if(offered) AS offers")
    )
    return counts.where("offers > 0 AND uses > 1").select(*key, "offers")
