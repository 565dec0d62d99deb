"""Compact predicates that cover any number of keys, for data skipping when reading sorted Parquet files."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs

# Every scanned row is evaluated against each span, so keep the span count low.
MAX_COVERING_SPANS = 16
MAX_COVERING_GROUPS = 4096
_CELLS_PER_GROUP = 1024


class Span(NamedTuple):
    """An inclusive id range from ``low`` to ``high`` within one group."""

    group: int
    low: int
    high: int


def covering_condition(keys_df: DataFrame, group_column: str, id_column: str) -> str:
    """Build a SQL predicate matching all the keys, and few others if they are clustered. Both columns must be integers.

    With few groups, ids are bucketed and the largest gaps between buckets are excluded. With more, the predicate only
    checks the groups and their overall id range. There are no false negatives, except for keys containing a null.
    """
    keys_df = keys_df.select(group_column, id_column).dropna()
    bounds = exprs(f"min({id_column}) AS low", f"max({id_column}) AS high")
    groups = [
        Span(*row)
        for row in keys_df.groupBy(group_column)
        .agg(*bounds)
        .limit(MAX_COVERING_GROUPS + 1)
        .collect()
    ]

    def build_predicate(spans: Sequence[Span]) -> str:
        group_literals = ", ".join(
            f"{group}L" for group in sorted({span.group for span in spans})
        )
        low = min(span.low for span in spans)
        high = max(span.high for span in spans)
        return f"{group_column} IN ({group_literals}) AND {id_column} >= {low}L AND {id_column} <= {high}L"

    if not groups:
        return "false"
    if len(groups) > MAX_COVERING_SPANS:
        return build_predicate(groups) if len(groups) <= MAX_COVERING_GROUPS else "true"
    width_cases = " ".join(
        f"WHEN {group}L THEN {(high - low) // _CELLS_PER_GROUP + 1}L"
        for group, low, high in groups
    )
    bucket_expr = f"{id_column} DIV CASE {group_column} {width_cases} END AS cell"
    buckets = (
        keys_df.groupBy(group_column, *exprs(bucket_expr))
        .agg(*bounds)
        .drop("cell")
        .collect()
    )
    return " OR ".join(
        map(
            build_predicate,
            clusters(sorted(Span(*row) for row in buckets), MAX_COVERING_SPANS),
        )
    )


def clusters(spans: Sequence[Span], max_clusters: int) -> list[Sequence[Span]]:
    """Split sorted ``spans`` into at most ``max_clusters`` runs: at group boundaries first, then at the largest gaps."""
    gaps = {
        index: current.low - previous.high if current.group == previous.group else inf
        for index, (previous, current) in enumerate(pairwise(spans), 1)
    }
    split_points = [
        index
        for index in nlargest(max_clusters - 1, gaps, key=gaps.get)
        if gaps[index] > 1
    ]
    return [
        spans[start:end]
        for start, end in pairwise([0, *sorted(split_points), len(spans)])
    ]
