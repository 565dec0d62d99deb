"""Build each shop's header: the id columns, then each requested module's columns, deduplicated by first occurrence.

Fixed columns are determined by the settings. Dynamic columns (options, metafields, translations) are discovered in the
data. They vary by shop, so they never become DataFrame columns; each cell carries its header index, ``slot``, instead.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import (
    exprs,
    lookup,
    or_no_items,
    collect_sorted,
    string_array,
)
from feedloom.operators.keyed import union_all
from feedloom.plans.modules import ID_COLUMNS, Module
from feedloom.plans.settings import Scope
from feedloom.sinks.feeds import count_rows
from feedloom.sources.exports import LIST_ORDER
from feedloom.workspace import stage


def find_first_occurrences(names_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct ``column_name`` per shop and ``source``, with a sortable ``first_seen`` position."""
    names = union_all(
        df.selectExpr("*", f"'{source}' AS source")
        for source, df in names_by_source.items()
    )
    group_cols = ["column_name", "shop_id", "source"]
    order_cols = [column for column in LIST_ORDER if column in names.columns]
    # min() uses sort aggregation for structs but hash aggregation for numbers, so pre-aggregate line_no per file.
    by_file = names.groupBy(
        *group_cols, *(column for column in order_cols if column != "line_no")
    )
    first_lines = by_file.agg(*exprs("min(line_no) AS line_no"))
    return first_lines.groupBy(*group_cols).agg(
        *exprs(f"min(struct({', '.join(order_cols)})) AS first_seen")
    )


class Headers:
    """Feed headers for a run. The constructor scans all exports for dynamic columns, so the headers are final."""

    def __init__(self, modules: Sequence[Module], scope: Scope):
        self._scope = scope
        fixed_names = {module.name: module.columns() for module in modules}
        dynamic_names = {
            module.name: names
            for module in modules
            if (names := module.found_names()) is not None
        }
        self._fixed_names = _in_request_order(fixed_names)
        self._header = _in_request_order(
            fixed_names
            | {
                name: f"concat({fixed_names[name]}, {or_no_items(f'found_by_{name}')})"
                for name in dynamic_names
            }
        )
        self._found = None
        if dynamic_names:
            agg_exprs = [
                collect_sorted(
                    "column_name", ["first_seen"], where=f"source = '{name}'"
                )
                + f" AS found_by_{name}"
                for name in dynamic_names
            ]
            self._found = stage(
                find_first_occurrences(dynamic_names)
                .groupBy(*SHOP_KEY)
                .agg(*exprs(*agg_exprs)),
                "found_names",
            )

    @cached_property
    def slots(self) -> DataFrame:
        """The ``slot`` of each dynamic ``column_name`` per shop, excluding names that collide with a fixed column."""
        columns = self._scope.attach(self._found).selectExpr(
            "shop_id",
            f"{self._fixed_names} AS fixed_names",
            f"posexplode({self._header}) AS (slot, column_name)",
        )
        return columns.where("NOT array_contains(fixed_names, column_name)").drop(
            "fixed_names"
        )

    def layouts(self, rows: DataFrame, computed_cols: Sequence[str]) -> DataFrame:
        """Return each shop's feed layout. Shops with per-shop settings get one even if they have no ``rows``.

        ``slots`` and ``sources`` have one entry per fixed column and per run of consecutive dynamic columns. A source
        is a 1-based index into ``computed_cols``, a negated 1-based index into ``mapped_names``, or null for a dynamic
        run. These arrays are carried on every row, so they hold only integers.
        """
        row_counts = count_rows(rows)
        if self._scope.shops is None:
            shops = self._scope.attach(row_counts)
        else:
            shops = self._scope.shops.join(row_counts, SHOP_KEY, "left").fillna(
                0, ["row_count"]
            )
        with_dynamic_names = (
            shops if self._found is None else shops.join(self._found, SHOP_KEY, "left")
        )
        is_fixed = "array_contains(fixed_names, header[slot])"
        follows_fixed = "array_contains(fixed_names, get(header, slot - 1))"
        source_expr = f"""coalesce(
            nullif(array_position({string_array(computed_cols)}, header[slot]), 0),
            -array_position(mapped_names, header[slot]))"""
        with_header = with_dynamic_names.selectExpr(
            "*", f"{self._header} AS header", f"{self._fixed_names} AS fixed_names"
        )
        return with_header.selectExpr(
            "*",
            f"array_except(fixed_names, {string_array(computed_cols)}) AS mapped_names",
            f"filter(sequence(0, size(header) - 1), slot -> {is_fixed} OR {follows_fixed}) AS slots",
        ).selectExpr(
            *shops.drop("settings").columns,
            "header",
            "mapped_names",
            "slots",
            f"transform(slots, slot -> IF({is_fixed}, int({source_expr}), NULL)) AS sources",
            "settings.dialect",
            "settings.compressed",
        )


def _in_request_order(names_by_module: dict[str, str]) -> str:
    module_columns = (
        lookup("module", names_by_module) if names_by_module else string_array(())
    )
    return f"array_union({string_array(ID_COLUMNS)}, flatten(transform(settings.modules, module -> {module_columns})))"
