"""Compare the generic operators with brute-force implementations, using a hot key in every input."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count

import pytest

from feedloom.jobs.categories import category_propagation
from feedloom.operators.graphs import connected_components, propagate_labels
from feedloom.operators.ordered import ordered_groups
from feedloom.operators.ranges import bisect_ranges
from feedloom.operators.similarity import top_cooccurring_members, find_similar_sets
from feedloom.workspace import stage
from tests.support import collect_multiset, run_expected_sql, make_df


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


def test_ordered_groups(session):
    rng = random.Random(1)
    sizes = enumerate([1, 200, 2, 9])
    groups = {
        key: [(key, n, rng.choice([None, "a", "b"])) for n in range(size)]
        for key, size in sizes
    }
    df = make_df(
        session,
        rng.sample(sum(groups.values(), []), 212),
        "key INT, n INT, text STRING",
    )
    numbered_groups = (
        ordered_groups(df, ["key"], ["n"])
        .where("n NOT BETWEEN 50 AND 150")
        .numbered("place")
        .counted("size")
    )
    result_df = (
        numbered_groups.with_previous(["text"], "before")
        .with_next(["n"], "after")
        .rows.orderBy("key", "n")
    )

    expected = []
    for group in groups.values():
        filtered_rows = [row for row in group if not 50 <= row[1] <= 150]
        lag_values, lead_values = [None, *((row[2],) for row in filtered_rows)], [
            *((row[1],) for row in filtered_rows[1:]),
            None,
        ]
        expected += [
            (*row, i + 1, len(filtered_rows), lag_values[i], lead_values[i])
            for i, row in enumerate(filtered_rows)
        ]
    assert result_df.collect() == expected


def test_large_group_is_split_across_slices(cramped):
    groups = ordered_groups(
        cramped.range(800).selectExpr("1 AS key", "id"), ["key"], ["id"]
    )
    assert (
        max(row["count"] for row in groups.table.groupBy("slice").count().collect())
        < 200
    )


def test_connected_components(session):
    chain = list(range(150))
    star = list(range(200, 260))
    cycle = [-5, 2**62, 300]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (400, 400),
    ]
    edges_df = make_df(
        session,
        random.Random(1).sample(edges * 2, len(edges) * 2),
        "a BIGINT, b BIGINT",
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(cycle), chain, star]


def generate_random_sets() -> dict[tuple[int, int], set[int]]:
    """Generate sets of varying sizes in two scopes, with duplicates, near-duplicates and one member in most sets."""
    rng = random.Random(2)
    sets = [
        {0, *rng.sample(range(1, 25), rng.choice([0, 1, 1, 2, 3, 5, 9, 20]))}
        for _ in range(40)
    ]
    sets += [
        set(rng.sample(sorted(base_set), max(1, len(base_set) - rng.randint(0, 4))))
        for base_set in sets[:25]
    ]
    sets += [set(range(100, 110))] * 5
    return {
        (i % 2, i // 2): members
        for i, members in enumerate(rng.sample(sets, len(sets)))
    }


def memberships(session, sets):
    rows = [(*key, member) for key, members in sets.items() for member in members]
    return make_df(session, rows, "scope BIGINT, set_id BIGINT, member BIGINT")


@pytest.mark.parametrize("min_percent", [20, 50, 100])
def test_find_similar_sets(session, min_percent):
    sets = generate_random_sets()
    expected = [
        (*a, b[1], len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if a[0] == b[0]
        and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]
    assert (
        sorted(find_similar_sets(memberships(session, sets), min_percent).collect())
        == expected
    )


def test_random_overlaps_produce_few_candidate_pairs(spark, monkeypatch):
    staged_dfs = {}

    def stage_and_capture(df, name):
        staged_dfs[name] = stage(df, name)
        return staged_dfs[name]

    monkeypatch.setattr("feedloom.operators.similarity.stage", stage_and_capture)
    sets = {
        (1, set_id): set(random.Random(set_id).sample(range(200), 10))
        for set_id in range(2000)
    }
    assert find_similar_sets(memberships(spark, sets), 50).collect() == []
    assert staged_dfs["candidate_pairs"].count() < 3 * len(sets)


def test_top_cooccurring_members(session):
    sets = generate_random_sets()
    cooccurrences = defaultdict(Counter)
    for (scope, _), members in sets.items():
        for member in members if len(members) <= 10 else ():
            cooccurrences[scope, member].update(members - {member})
    expected = [
        (*member, rank, *entry)
        for member, counts in sorted(cooccurrences.items())
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:3], 1
        )
    ]
    assert (
        sorted(top_cooccurring_members(memberships(session, sets), 3, 10).collect())
        == expected
    )


def bisect_range(points: list[int], low: int, high: int, depth: int = 0) -> list[tuple]:
    points_in_range = [point for point in points if low <= point < high]
    if len(points_in_range) <= 3 or high - low == 1:
        return [(low, high, depth, len(points_in_range))] if points_in_range else []
    middle = low + (high - low) // 2
    return bisect_range(points_in_range, low, middle, depth + 1) + bisect_range(
        points_in_range, middle, high, depth + 1
    )


def test_bisect_ranges(spark):
    rng = random.Random(3)
    sparse_points = [rng.randint(-(10**9), 10**11) for _ in range(40)]
    groups = [
        [5],
        [7] * 9,
        [1, 1, 2, 2],
        list(range(17)),
        sparse_points + [99] * 30 + list(range(90, 110)),
    ]
    df = make_df(
        spark,
        [(key, point) for key, points in enumerate(groups) for point in points],
        "key INT, point BIGINT",
    )
    expected = [
        (key, *subrange)
        for key, points in enumerate(groups)
        for subrange in bisect_range(points, min(points), max(points) + 1)
    ]
    assert sorted(bisect_ranges(df, ["key"], "point", 3).collect()) == expected


def reference_label_propagation(seeds: dict, groups: list[set]) -> dict:
    labels = {node: (label, 0) for node, label in seeds.items()}
    for iteration in count(1):
        votes = defaultdict(Counter)
        for members in groups:
            label_counts = Counter(
                labels[node][0] for node in members if node in labels
            )
            for node in members - labels.keys():
                votes[node].update(
                    label
                    for label, node_count in label_counts.items()
                    if 3 * node_count > 2 * label_counts.total()
                )
        new_labels = {
            node: (min(counts, key=lambda label: (-counts[label], label)), iteration)
            for node, counts in votes.items()
            if counts
        }
        if not new_labels:
            return labels
        labels |= new_labels


def test_propagate_labels(spark):
    rng = random.Random(4)
    seeds = {
        node: rng.choice(["a", "a", "B", "é", ""]) for node in rng.sample(range(80), 25)
    } | {100: "z"}
    groups = [set(rng.sample(range(80), rng.randint(1, 6))) for _ in range(50)]
    groups += [set(range(80)), *({node, node + 1} for node in range(100, 105))]
    rows = [
        (node, group_id) for group_id, members in enumerate(groups) for node in members
    ]
    seeds_df = make_df(spark, list(seeds.items()), "node INT, label STRING")
    labels_df = propagate_labels(
        seeds_df, make_df(spark, rows, "node INT, group_id INT")
    )
    assert sorted(labels_df.collect()) == sorted(
        (node, *assignment)
        for node, assignment in reference_label_propagation(seeds, groups).items()
    )


def test_category_propagation(cramped, messy_dir):
    product_keys = {row[:2] for row in run_expected_sql("stage_products", messy_dir)[1]}
    groups = defaultdict(set)
    for shop_id, collection_id, product_id, _ in run_expected_sql("members", messy_dir)[
        1
    ]:
        groups[shop_id, collection_id] |= {(shop_id, product_id)} & product_keys
    seeds = {
        row[:2]: row[2] for row in run_expected_sql("product_labels", messy_dir)[1]
    }
    labels = reference_label_propagation(seeds, list(groups.values()))
    assert any(iteration for _, iteration in labels.values())
    expected = Counter((*key, *labels.get(key, (None, None))) for key in product_keys)
    assert collect_multiset(category_propagation(cramped, messy_dir)) == expected
