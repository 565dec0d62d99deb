"""Join modules into feeds: the lead module provides the rows, and the others are joined by id as lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY, SHOP_KEY, VARIANT_KEY
from feedloom.functions.sql import exprs, let, literal, or_no_items
from feedloom.functions.text import or_empty
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import empty_table, union_all
from feedloom.plans.headers import Headers
from feedloom.plans.modules import ID_COLUMNS, Module
from feedloom.plans.settings import Scope, lead_module
from feedloom.sinks.feeds import Feeds
from feedloom.workspace import session_setting, stage

_ROW_ID_TYPES = {
    "shop_id": "BIGINT",
    "product_id": "BIGINT",
    "variant_id": "BIGINT",
    "level_no": "INT",
}
_DYNAMIC_CELL_COLUMNS = ("found_for_product_id", "found_for_variant_id")
_LEAD_MODULE = lead_module("settings.modules")


def stitch(
    spark: SparkSession,
    modules: Sequence[Module],
    scope: Scope,
    products: DataFrame | None = None,
) -> Feeds:
    """Build the feeds for all shops in ``scope``, optionally restricted to ``products``.

    The resulting ``rows`` have a string column for each fixed module column, plus ``level_no``. The sort key is
    product id and variant id, or variant id and level when inventory is the lead module.
    """
    headers = Headers(modules, scope)
    joined = _join_modules(spark, modules, scope, headers)
    if products is not None:
        joined = matching(joined, products.select(*PRODUCT_KEY))

    cell_exprs = ID_COLUMNS | {
        name: sql
        for module in reversed(modules)
        for name, sql in module.cells().items()
    }
    map_exprs = {
        name: sql for module in modules for name, sql in module.cell_maps().items()
    }
    dynamic_cols = [
        column for column in _DYNAMIC_CELL_COLUMNS if column in joined.columns
    ]
    rows = scope.attach(joined).selectExpr(
        "shop_id",
        f"IF({_LEAD_MODULE} = 'inventory_item', NULL, product_id) AS product_place",
        "variant_id AS variant_place",
        "level_no",
        *(f"{or_empty(sql)} AS {name}" for name, sql in cell_exprs.items()),
        *(f"{sql} AS {name}" for name, sql in map_exprs.items()),
        *dynamic_cols,
    )
    # Child records are collected into arrays right after a window sorts them, so avoid two redundant sorts.
    with session_setting(spark, "spark.sql.execution.replaceHashWithSortAgg", "true"):
        rows = stage(rows, "feed_rows")
    record_expr = _fixed_cells_expr(list(cell_exprs), list(map_exprs))
    order_cols = ["product_place", "variant_place", "level_no"]

    def get_cell_expr(name: str) -> str:
        lookups = [
            *(f"try_element_at({map_col}, {literal(name)})" for map_col in map_exprs),
            "''",
        ]
        return name if name in cell_exprs else f"coalesce({', '.join(lookups)})"

    layouts = headers.layouts(rows, list(cell_exprs))
    if dynamic_cols:
        return Feeds(
            rows,
            layouts,
            record_expr,
            order_cols,
            sparse_cells=_best_cell_per_slot(dynamic_cols),
        )
    return Feeds(rows, layouts, record_expr, order_cols, cell_named=get_cell_expr)


def count_filled_slots(feeds: Feeds) -> DataFrame:
    """Count non-empty values per shop and ``slot`` for the computed and dynamic columns of :func:`stitch` output."""
    rows = feeds.rows
    dynamic_cols = [
        column for column in _DYNAMIC_CELL_COLUMNS if column in feeds.rows.columns
    ]
    count_exprs = ", ".join(
        f"count_if({name} != '')"
        for name, data_type in rows.dtypes
        if data_type == "string"
    )
    shop_counts = (
        rows.groupBy(*SHOP_KEY)
        .agg(*exprs(f"array({count_exprs}) AS counts"))
        .join(feeds.layouts, SHOP_KEY)
    )
    slots = shop_counts.selectExpr(
        "shop_id", "counts", "inline(arrays_zip(slots, sources)) AS (slot, source)"
    )
    computed_counts = slots.where("source > 0").selectExpr(
        "shop_id", "slot", "element_at(counts, source) AS count"
    )
    if not dynamic_cols:
        return computed_counts
    filled_slots = rows.selectExpr(
        "shop_id",
        f"explode(filter({_best_cell_per_slot(dynamic_cols)}, cell -> cell.text != '').slot) AS slot",
    )
    return computed_counts.union(filled_slots.groupBy("shop_id", "slot").count())


def _join_modules(
    spark: SparkSession, modules: Sequence[Module], scope: Scope, headers: Headers
) -> DataFrame:
    leads = [module for module in modules if module.name in scope.leads]
    empty_df = empty_table(
        spark,
        ", ".join(f"{name} {data_type}" for name, data_type in _ROW_ID_TYPES.items()),
    )
    # If all shops share one lead module, its rows include its data; otherwise that data is joined as a lookup.
    rows_by_lead = {
        lead.name: lead.rows() if len(leads) == 1 else lead.bare_rows()
        for lead in leads
    }
    rows = union_all(
        [
            empty_df,
            *(
                scope.where(df, f"{_LEAD_MODULE} = '{name}'")
                for name, df in rows_by_lead.items()
            ),
        ]
    )

    lookup_modules = [module for module in modules if [module] != leads]
    for key in (VARIANT_KEY, PRODUCT_KEY):
        lookups = [
            *(module.data_by(key) for module in lookup_modules),
            _collect_dynamic_cells(modules, headers, key),
        ]
        if tables := [table for table in lookups if table is not None]:
            rows = _join_lookup_tables(
                rows,
                tables,
                key,
                in_place=all(lead.grouped_by == key for lead in leads),
            )
    return reduce(lambda acc, module: module.complete(acc, leads), modules, rows)


def _join_lookup_tables(
    df: DataFrame, tables: Sequence[DataFrame], key: list[str], *, in_place: bool
) -> DataFrame:
    """Left-join ``tables``, each already aggregated to one row per ``key``, onto ``df``.

    Set ``in_place`` if ``df`` is also partitioned by ``key``, to join without another shuffle. Otherwise the key may
    be skewed, so the tables are combined first and ``df`` is shuffled once, in a join that Spark can split for skew.
    """
    df = df.drop(
        *(name for table in tables for name in table.columns if name not in key)
    )
    if in_place:
        return reduce(lambda acc, table: acc.join(table, key, "left"), tables, df)
    return join_lookup(
        df, reduce(lambda left, right: left.join(right, key, "full"), tables), key
    )


def _collect_dynamic_cells(
    modules: Sequence[Module], headers: Headers, key: list[str]
) -> DataFrame | None:
    """Collect each product's or variant's dynamic cells into one array of ``(slot, rank, text)`` structs."""
    ranked_cells = [
        cells.selectExpr(*key, "column_name", "cell AS text", f"{rank} AS rank")
        for rank, module in enumerate(modules, 1)
        if (cells := module.found_cells_by(key)) is not None
    ]
    if not ranked_cells:
        return None
    with_slots = join_lookup(
        union_all(ranked_cells), headers.slots, ["shop_id", "column_name"], "inner"
    )
    return with_slots.groupBy(*key).agg(
        *exprs(f"collect_list(struct(slot, rank, text)) AS found_for_{key[-1]}")
    )


def _fixed_cells_expr(computed_cols: Sequence[str], map_cols: Sequence[str]) -> str:
    """Return SQL for a row's fixed values in its shop's header order, with a null for each run of dynamic columns."""
    lookups = [
        *(
            f"try_element_at({map_col}, element_at(mapped_names, -source))"
            for map_col in map_cols
        ),
        "''",
    ]
    return f"""transform(sources, source -> CASE
        WHEN source > 0 THEN elt(source, {", ".join(computed_cols)})
        WHEN source < 0 THEN coalesce({", ".join(lookups)}) END)"""


def _best_cell_per_slot(dynamic_cols: Sequence[str]) -> str:
    """Return SQL that merges the ``dynamic_cols`` arrays and deduplicates by slot, keeping the smallest ``rank``."""
    sorted_cells = f"sort_array(concat({', '.join(map(or_no_items, dynamic_cols))}))"
    return let(
        "offers",
        sorted_cells,
        "filter(offers, (offer, n) -> NOT offer.slot <=> get(offers, n - 1).slot)",
    )
