"""Iterative join-based graph algorithms. Each iteration is staged, so losing an executor recomputes at most one."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import keep_first, union_all, find_new_rows
from feedloom.workspace import stage, stage_with_metrics, unstage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by ``edges`` (integer columns ``a`` and ``b``).

    A component is identified by an arbitrary one of its nodes. Each iteration contracts every node into the lowest
    nearby node under a new hash order and drops the resulting self-loops. This shrinks the graph by at least a
    constant fraction, so even a path graph converges in O(log n) iterations. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (ICDE 2020).
    """
    mappings = []
    for seed in count():
        distinct_edges = (
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        staged_edges, (edge_count,) = stage_with_metrics(
            distinct_edges, "edges", "count(*)"
        )
        if edge_count == 0:
            break
        mapping = _find_contraction_targets(staged_edges, seed)
        mappings.append(mapping)
        half_mapped = join_lookup(
            staged_edges.toDF("node", "b"), mapping, ["node"]
        ).selectExpr("target AS a", "b AS node")
        edges = join_lookup(half_mapped, mapping, ["node"]).selectExpr(
            "a", "target AS b"
        )

    # Compose the mappings in reverse order, so that the first joins run on the smallest tables.
    components = staged_edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("target", "component"), ["target"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``target``: the lowest-ranked node reachable within any single batch of edges."""

    def find_batch_targets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = batch[["a", "b"]].to_numpy().ravel()
            # The hash is one-to-one, so it orders the nodes without collisions.
            ranks, first_index, inverse = np.unique(
                hash_array(endpoints ^ seed), return_index=True, return_inverse=True
            )
            parent = np.arange(len(ranks))
            while np.diff(edge_roots := np.sort(parent[inverse].reshape(-1, 2))).any():
                np.minimum.at(parent, edge_roots[:, 1], edge_roots[:, 0])
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            nodes = endpoints[first_index]
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "target": nodes[parent],
                    "rank": ranks[parent] / 2.0**64,
                }
            )

    candidates = edges.mapInPandas(
        find_batch_targets, "node BIGINT, target BIGINT, rank DOUBLE"
    )
    return stage(
        candidates.groupBy("node").agg(*exprs("min_by(target, rank) AS target")),
        "moves",
    )


def propagate_labels(seeds: DataFrame, memberships: DataFrame) -> DataFrame:
    """Propagate labels from ``seeds`` (``node``, ``label``) through distinct ``memberships`` (``node``, ``group_id``).

    In each iteration, a group votes for a label held by more than two thirds of its labelled members. An unlabelled
    node is permanently assigned the label with the most votes, with ties broken by lowest label. Returns every
    labelled node with ``wave``, the iteration that labelled it (0 for seeds).

    Once a group votes, all its members are labelled, so it has no further effect. Any other group's vote can only
    change when a member is labelled. Each iteration therefore evaluates only the groups of the frontier (the nodes
    labelled by the previous iteration), and writes only their label count deltas and the new frontier.
    """
    members = stage(memberships, "memberships")
    frontier = stage(seeds.selectExpr("node", "label", "0 AS wave"), "reached_nodes")
    labelled = _CompactingTable("labelled_nodes")
    label_counts = _CompactingTable("label_tallies")
    for iteration in count(1):
        deltas = stage(
            join_lookup(members, frontier, ["node"], "inner")
            .groupBy("group_id", "label")
            .count(),
            "tally_gains",
        )
        labelled.add(frontier)
        label_counts.add(deltas)
        group_votes = _compute_group_votes(
            matching(label_counts.rows, deltas.select("group_id"))
        )
        node_votes = (
            join_lookup(members, group_votes, ["group_id"], "inner")
            .groupBy("node", "label")
            .count()
        )
        newly_labelled = find_new_rows(
            keep_first(node_votes, ["node"], ["-count", "label"]),
            labelled.rows,
            ["node"],
        )
        frontier, (frontier_size,) = stage_with_metrics(
            newly_labelled.selectExpr("node", "label", f"{iteration} AS wave"),
            "reached_nodes",
            "count(*)",
        )
        if frontier_size == 0:
            break
    unstage(members, frontier, *label_counts.parts)
    return labelled.rows


class _CompactingTable:
    """An append-only table of staged parts. Tiered compaction keeps the part count logarithmic in the appends."""

    _MERGED_AT_ONCE = 4

    def __init__(self, name: str):
        self._name = name
        self._by_age: defaultdict[int, list[DataFrame]] = defaultdict(list)

    @property
    def parts(self) -> list[DataFrame]:
        return [part for parts in self._by_age.values() for part in parts]

    @property
    def rows(self) -> DataFrame:
        return union_all(self.parts)

    def add(self, part: DataFrame, tier: int = 0) -> None:
        if len(self._by_age[tier]) == self._MERGED_AT_ONCE:
            parts_to_compact = self._by_age.pop(tier)
            self.add(
                stage(union_all(parts_to_compact).hint("rebalance"), self._name),
                tier + 1,
            )
            unstage(*parts_to_compact)
        self._by_age[tier].append(part)


def _compute_group_votes(label_counts: DataFrame) -> DataFrame:
    """Sum the per-iteration label counts and return each group's ``label`` with over two thirds of the total, if any."""
    totals = label_counts.groupBy("group_id", "label").agg(
        *exprs("sum(count) AS count")
    )
    groups = totals.groupBy("group_id").agg(
        *exprs("sum(count) AS labelled", "max(struct(count, label)) AS leader")
    )
    return groups.where("leader.count * 3 > labelled * 2").select(
        "group_id", "leader.label"
    )
