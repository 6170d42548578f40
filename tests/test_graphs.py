import random
from itertools import pairwise

from quadrangle.operators.graphs import connected_components, find_terminal_nodes
from tests.support.compare import to_sorted_tuples


def test_connected_components_of_long_chains_and_star_graph(spark, large_scale):
    ids = random.Random(0).sample(range(2**62, 2**62 + 10**6), 1500)
    shuffled_chain = ids[:500]
    sorted_chain = sorted(ids[500:1000])
    star = ids[1000:]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *((star[0], leaf) for leaf in star),
        (7, 7),
    ]
    min_id_by_node = {
        node: min(component)
        for component in (shuffled_chain, sorted_chain, star)
        for node in component
    }
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert to_sorted_tuples(components_df) == sorted(
        pair for pair in min_id_by_node.items() if pair[0] != pair[1]
    )


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(spark):
    chain_edges = list(pairwise(range(100, 171)))
    cyclic_edges = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (6, 7), (7, 6)]
    terminals_df = find_terminal_nodes(
        spark.createDataFrame(cyclic_edges + chain_edges, "a bigint, b bigint")
    )
    expected = [(node, None, None) for node, _ in cyclic_edges] + [
        (n, 170, 170 - n) for n, _ in chain_edges
    ]
    assert to_sorted_tuples(terminals_df) == expected
