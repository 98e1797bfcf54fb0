import random
from itertools import pairwise

import pytest

from roadledger.operators.components import connected_components
from tests.support import brute_force_components, table


def make_mixed_graph():
    """Build an edge list with a long shuffled path, a large star, random edges, duplicate edges and a self-loop."""
    rng = random.Random(2)
    path_edges = pairwise(rng.sample(range(300), 300))
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [tuple(rng.choices(range(2000, 2200), k=2)) for _ in range(110)]
    return [*path_edges, *star_edges, *star_edges[:5], *random_edges, (-1, -1)]


@pytest.mark.parametrize(("data_type", "as_node"), [("bigint", int), ("string", str)])
def test_connected_components_match_brute_force(any_spark, data_type, as_node):
    edges = [(as_node(a), as_node(b)) for a, b in make_mixed_graph()]
    labels = connected_components(
        table(any_spark, f"a {data_type}, b {data_type}", edges)
    ).collect()
    components = {}
    for node, component in labels:
        components.setdefault(component, set()).add(node)
    assert len(labels) == len({node for edge in edges for node in edge})
    assert set(map(frozenset, components.values())) == brute_force_components(edges)
    assert all(component in nodes for component, nodes in components.items())
