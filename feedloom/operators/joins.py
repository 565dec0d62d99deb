"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` automatically if it is small. Otherwise adaptive query
    execution (AQE) splits a hot key across tasks, but only if the join has exclusive use of its two shuffles. AQE
    skips this when an aggregate or another join shares the partitioning, which is common here. Adding a hash of
    the key to the join columns gives this join its own partitioning.
    """
    hash_expr = f"xxhash64({', '.join(key)}) AS key_hash"
    joined = df.selectExpr("*", hash_expr).join(
        lookup_df.selectExpr("*", hash_expr), ["key_hash", *key], how
    )
    return joined.drop("key_hash")


def matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``."""
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )
