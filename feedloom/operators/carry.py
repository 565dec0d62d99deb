"""Forward-fill values over ordered sequences of any length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs
from feedloom.workspace import stage, stage_with_metrics

_BLOCKS_PER_SECTION = 1 << 16
_SECTION_EXPR = f"block DIV {_BLOCKS_PER_SECTION}"


def forward_fill(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    fill_exprs: Mapping[str, str],
    stage_name: str,
) -> DataFrame:
    """Forward-fill each of ``fill_exprs`` with its last non-null value, and deduplicate on ``order_col``, per key.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_col`` and splits each key's rows into blocks
    small enough for one task. Blocks are filled independently and staged under ``stage_name``. Only a block's leading
    rows, where the first fill column is still null, need a join to the values carried over from earlier blocks. This
    avoids processing a whole key in one task, and all but a few rows per block are shuffled only once.

    A non-null value of the first fill expression acts as a reset: after it, earlier values of the other fill columns
    may be missing and must not be used.
    """
    block_window = f"PARTITION BY {', '.join(key_cols)}, block ORDER BY {order_col}"
    running_window = f"({block_window} ROWS UNBOUNDED PRECEDING)"
    filled, (min_block, max_block) = stage_with_metrics(
        df.selectExpr(
            "*",
            *(
                f"last({expr}, true) OVER {running_window} AS {name}"
                for name, expr in fill_exprs.items()
            ),
            f"lead({order_col}) OVER ({block_window}) AS next_position",
        )
        .where(f"NOT next_position <=> {order_col}")
        .selectExpr("* EXCEPT (next_position)", "next_position IS NULL AS ends_block"),
        stage_name,
        "min(block)",
        "max(block)",
    )
    if min_block != max_block:
        reset_col = next(iter(fill_exprs))
        leading_rows = filled.where(f"{reset_col} IS NULL")
        block_ends = filled.where("ends_block")
        leading_rows = _fill_across_sections(
            leading_rows,
            block_ends,
            key_cols,
            list(fill_exprs),
            furthest_block=max(-min_block, max_block),
        )
        filled = filled.where(f"{reset_col} IS NOT NULL").unionByName(
            stage(leading_rows, f"{stage_name}_heads")
        )
    return filled.drop("block", "ends_block")


def _fill_across_sections(
    leading_rows: DataFrame,
    block_ends: DataFrame,
    key_cols: Sequence[str],
    fill_cols: Sequence[str],
    furthest_block: int,
) -> DataFrame:
    """Fill ``leading_rows`` within sections of blocks, then repeat with sections as blocks until one section remains.

    Sparse positions can produce one block per row, so even a key's block ends may not fit in a single task.
    """
    latest_values = exprs(
        *(
            f"max_by({name}, IF({name} IS NULL, NULL, block)) AS {name}"
            for name in fill_cols
        )
    )
    while furthest_block:
        leading_rows = _fill_across_blocks(
            leading_rows, block_ends, key_cols, fill_cols
        ).withColumn("block", F.expr(_SECTION_EXPR))
        sections = block_ends.groupBy(
            *key_cols, F.expr(f"{_SECTION_EXPR} AS section")
        ).agg(*latest_values)
        block_ends = sections.withColumnRenamed("section", "block")
        furthest_block //= _BLOCKS_PER_SECTION
    return leading_rows


def _fill_across_blocks(
    leading_rows: DataFrame,
    block_ends: DataFrame,
    key_cols: Sequence[str],
    fill_cols: Sequence[str],
) -> DataFrame:
    """Fill null ``fill_cols`` in ``leading_rows`` from the last rows of earlier blocks in the same section."""
    join_keys = [*key_cols, "block"]
    section_key = ", ".join([*key_cols, _SECTION_EXPR])
    window = f"(PARTITION BY {section_key} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carryover = block_ends.selectExpr(
        *join_keys,
        *(f"last({name}, true) OVER {window} AS earlier_{name}" for name in fill_cols),
    )
    return leading_rows.join(carryover, join_keys, "left").selectExpr(
        *(
            f"coalesce({name}, earlier_{name}) AS {name}" if name in fill_cols else name
            for name in leading_rows.columns
        )
    )
