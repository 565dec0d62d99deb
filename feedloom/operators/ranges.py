"""Bisect integer ranges to limit the number of points in each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs, struct
from feedloom.operators.joins import join_lookup
from feedloom.workspace import stage


def _midpoint(low: str, high: str) -> str:
    return f"({low} + ({high} - {low}) DIV 2)"


def _enclosing_ranges(position: str) -> str:
    """Build SQL for the bisection path: the range ``[low, high)``, then each successive half containing ``position``."""
    low = "element_at(path, -1).low"
    high = "element_at(path, -1).high"
    mid = _midpoint(low, high)
    next_range = f"IF({position} < {mid}, {struct(low=low, high=mid)}, {struct(low=mid, high=high)})"
    steps = "sequence(1, length(bin(high - low)))"
    return f"aggregate({steps}, array(struct(low, high)), (path, step) -> array_append(path, {next_range}))"


def bisect_ranges(
    points: DataFrame, group_by: Sequence[str], position: str, max_points: int
) -> DataFrame:
    """Bisect each group's range of integer positions until no range contains more than ``max_points``.

    Returns the non-empty ranges: ``low``, ``high`` (exclusive), ``depth`` and ``points``. A range of length one
    is never split. A position's bisection path depends only on the root range, so no iteration is needed: each position
    is counted in all its enclosing ranges at once, and a range is a leaf if it needs no split but its parent does.
    """
    position_counts = stage(
        points.groupBy(*group_by, *exprs(f"{position} AS spot")).count(), "positions"
    )
    bounds = position_counts.groupBy(*group_by).agg(
        *exprs("min(spot) AS low", "max(spot) + 1 AS high", "sum(count) AS points")
    )
    needs_split = f"points > {max_points} AND high - low > 1"
    mid = _midpoint("low", "high")
    parents = (
        join_lookup(position_counts, bounds.where(needs_split), group_by, "inner")
        .selectExpr(
            *group_by,
            "spot",
            "count",
            f"posexplode({_enclosing_ranges('spot')}) AS (depth, range)",
        )
        .selectExpr(*group_by, "spot", "count", "depth", "range.*")
        .groupBy(*group_by, "depth", "low", "high")
        .agg(
            *exprs("sum(count) AS points", f"sum(IF(spot < {mid}, count, 0)) AS below")
        )
        .where(needs_split)
    )
    lower_half = struct(low="low", high=mid, depth="depth + 1", points="below")
    upper_half = struct(
        low=mid, high="high", depth="depth + 1", points="points - below"
    )
    children = parents.selectExpr(
        *group_by, f"inline(array({lower_half}, {upper_half}))"
    )
    roots = bounds.selectExpr(*group_by, "low", "high", "0 AS depth", "points")
    return children.union(roots).where(f"points > 0 AND NOT ({needs_split})")
