"""Skew-tolerant window functions over ordered groups of any size.

A Spark window processes each group in a single task, so group sizes are checked first. If any is too large, the rows
are range-partitioned into slices. Windows then run per slice and are combined using one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.tuning import estimate_num_partitions, get_max_task_rows
from feedloom.workspace import stage, stage_with_metrics


@dataclass(frozen=True)
class OrderedGroups:
    """A builder for chained window operations. Create it with :func:`ordered_groups`; read the result from ``rows``."""

    table: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.table.drop("slice")

    def where(self, condition: str) -> Self:
        return replace(self, table=self.table.where(condition))

    def numbered(self, output_column: str) -> Self:
        """Add the 1-based row number within each group."""
        return self._extend(
            output_column,
            inside="CAST(row_number() OVER ({window}) AS BIGINT)",
            summary="count(*)",
            across="sum(summary) OVER ({window}) - summary",
            combined="{inside} + outside",
        )

    def counted(self, output_column: str) -> Self:
        """Add the number of rows in each row's group."""
        unbounded_window = (
            "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )
        return self._extend(
            output_column,
            inside=f"count(*) OVER {unbounded_window}",
            summary="count(*)",
            across=f"sum(summary) OVER {unbounded_window}",
            combined="outside",
        )

    def with_previous(self, columns: Sequence[str], output_column: str) -> Self:
        """Add a struct of the previous row's ``columns``; null on a group's first row."""
        return self._with_neighbour(columns, output_column, "lag", "max_by")

    def with_next(self, columns: Sequence[str], output_column: str) -> Self:
        """Add a struct of the next row's ``columns``; null on a group's last row."""
        return self._with_neighbour(columns, output_column, "lead", "min_by")

    def with_latest(self, column: str, output_column: str) -> Self:
        """Add a forward fill of ``column``: its last non-null value up to and including each row."""
        return self._extend(
            output_column,
            inside=f"last({column}, true) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
            summary=f"max_by({column}, struct({', '.join(self.order)})) FILTER (WHERE {column} IS NOT NULL)",
            across="last(summary, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
            combined="coalesce({inside}, outside)",
        )

    def _with_neighbour(
        self,
        columns: Sequence[str],
        output_column: str,
        offset_func: str,
        boundary_agg: str,
    ) -> Self:
        struct_expr = f"struct({', '.join(columns)})"
        return self._extend(
            output_column,
            inside=f"{offset_func}({struct_expr}) OVER ({{window}})",
            summary=f"{boundary_agg}({struct_expr}, struct({', '.join(self.order)}))",
            across=f"{offset_func}(summary) OVER ({{window}})",
            combined="coalesce({inside}, outside)",
        )

    def _extend(
        self,
        output_column: str,
        *,
        inside: str,
        summary: str,
        across: str,
        combined: str,
    ) -> Self:
        """Add a column that combines a window ``inside`` each slice with a window ``across`` the slice summaries."""
        partition_by = [*self.group, "slice"] if self.sliced else list(self.group)
        value_expr = inside.format(window=_window_spec(partition_by, self.order))
        df = self.table
        if self.sliced:
            summaries = df.groupBy(*partition_by).agg(*exprs(f"{summary} AS summary"))
            cross_slice_expr = across.format(window=_window_spec(self.group, ["slice"]))
            df = df.join(
                summaries.selectExpr(*partition_by, f"{cross_slice_expr} AS outside"),
                partition_by,
            )
            value_expr = combined.format(inside=value_expr)
        return replace(
            self,
            table=df.selectExpr(
                *self.table.columns, f"{value_expr} AS {output_column}"
            ),
        )


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def ordered_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for window operations. ``group_by`` columns must be non-null and ``order_by`` must have no ties."""
    spark = df.sparkSession
    max_rows = get_max_task_rows(spark)
    staged, (row_count,) = stage_with_metrics(df, "groups", "count(*)")
    if (
        row_count <= max_rows
        or staged.groupBy(*group_by).count().where(f"count > {max_rows}").isEmpty()
    ):
        return OrderedGroups(staged, group_by, order_by, sliced=False)
    # Range boundaries are sampled, so stage the slices to keep them consistent across downstream steps.
    slices = staged.repartitionByRange(
        estimate_num_partitions(spark, row_count), *group_by, *order_by
    )
    staged = stage(slices.selectExpr("*", "spark_partition_id() AS slice"), "slices")
    return OrderedGroups(staged, group_by, order_by, sliced=True)
