import random
from collections import Counter
from itertools import pairwise

from feedloom.llm.components import find_connected_components
from tests.llm.support import lowest_reachable
from tests.support import collect_multiset, make_df


def test_finds_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((900, n) for n in range(500, 1000)),
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    component_ids = lowest_reachable({node for edge in edges for node in edge}, edges)
    result_df = find_connected_components(
        make_df(spark, [*edges, (None, 7)], "a BIGINT, b BIGINT")
    )
    assert collect_multiset(result_df) == Counter(
        (node, root) for node, root in component_ids.items() if node != root
    )
