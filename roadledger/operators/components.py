"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash. In expectation this removes a constant
fraction of the nodes regardless of topology, so both long chains and high-degree hubs converge in a logarithmic
number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph, given as two non-null columns of the same atomic type.

    Returns ``node`` and ``component``, a representative node of the component. The first iteration merges nodes in the
    first column into nodes in the second, so putting known hubs in the second column saves iterations.
    """
    edges = stage(edges.toDF("a", "b"))
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(stage(_choose_leaders(edges, seed=len(leader_mappings))))
        edges = stage(
            _contract_edges(edges, leader_mappings[-1], seed=len(leader_mappings))
        )

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders,
            labels.toDF("leader", "component"),
            ["leader"],
            "left",
            spread_by=["node"],
        )
        labels = stage(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the ``b`` endpoint with the lowest hash among its incident edges."""
    candidates = edges.select(explode(array("a", "b")).alias("node"), "b")
    return candidates.groupBy("node").agg(
        min_by("b", xxhash64(lit(seed), "b")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, seed: int) -> DataFrame:
    """Replace endpoints with their leaders, putting the lower hash second, and drop self-loops and duplicate edges."""
    joined = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_leaders = leaders.toDF(endpoint, f"leader_{endpoint}")
        joined = salted_join(
            joined,
            endpoint_leaders,
            [endpoint],
            spread_by=[other_endpoint],
            hot=find_hot_keys(edges, [endpoint]),
        )
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("leader_a", "leader_b")
    ]
    endpoints = greatest(*ranked)["node"].alias("a"), least(*ranked)["node"].alias("b")
    return joined.filter("leader_a <> leader_b").select(*endpoints).distinct()
