"""Offset and keyset pagination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.ordered import ordered_groups


def offset_page(
    df: DataFrame,
    equality_filters: Mapping[str, object],
    order_by: Sequence[Column],
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the rows matching ``equality_filters``, with the overall row number as ``place``.

    Each task keeps only its top ``offset + limit`` rows, and only the global top rows are numbered.
    """
    for column, value in equality_filters.items():
        df = df.where(F.col(column) == value)
    top_rows = df.orderBy(*order_by).limit(offset + limit)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top_rows.select(row_number.alias("place"), "*").where(f"place > {offset}")


def keyset_pages(
    df: DataFrame, group_by: Sequence[str], id_column: str, page_size: int
) -> DataFrame:
    """Add each row's ``page_no`` within its group, and ``previous_id``: the preceding row's id, or 0 if none."""
    ordered = (
        ordered_groups(df, group_by, [id_column])
        .numbered("place")
        .with_previous([id_column], "previous")
    )
    return ordered.rows.selectExpr(
        *df.columns,
        f"(place - 1) DIV {page_size} + 1 AS page_no",
        f"coalesce(previous.{id_column}, 0) AS previous_id",
    )
