import random
from collections import defaultdict

from wickline.plans import components
from wickline.plans.components import (
    update_components,
    component_members,
    connected_components,
)


def make_edges_df(spark, edges, node_type="long"):
    return spark.createDataFrame(
        edges, f"node {node_type}, other {node_type}"
    ).coalesce(2)


def brute_force_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            component = frozenset(
                {*component_by_node.get(src, [src]), *component_by_node.get(dst, [dst])}
            )
            component_by_node |= dict.fromkeys(component, component)
    return set(component_by_node.values())


def to_component_sets(members_df):
    rows = members_df.collect()
    nodes_by_root = defaultdict(set)
    for node, root in rows:
        nodes_by_root[root].add(node)
    assert len(rows) == len({row.node for row in rows})
    assert all(root in nodes for root, nodes in nodes_by_root.items())
    return set(map(frozenset, nodes_by_root.values()))


def test_update_merges_existing_components_and_adds_new_nodes(spark):
    rng = random.Random(1)
    initial_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(60)]
    new_edges = [
        (rng.randrange(200), rng.randrange(200)) for _ in range(30)
    ] + initial_edges[:5]
    members_df = component_members(make_edges_df(spark, initial_edges))
    assert to_component_sets(members_df) == to_component_sets(
        update_components(members_df, make_edges_df(spark, initial_edges[:5]))
    )
    assert to_component_sets(members_df) == brute_force_components(initial_edges)
    updated_df = update_components(members_df, make_edges_df(spark, new_edges))
    assert to_component_sets(updated_df) == brute_force_components(
        initial_edges + new_edges
    )


def test_star_and_sorted_chain_graphs_converge_in_few_iterations(spark, monkeypatch):
    calls = []
    original_first_neighbours = components._first_neighbours

    def first_neighbours_spy(edges, seed):
        calls.append(seed)
        return original_first_neighbours(edges, seed)

    monkeypatch.setattr(components, "_first_neighbours", first_neighbours_spy)
    star_df = component_members(
        make_edges_df(spark, [(node, 2500) for node in range(5000)])
    )
    assert to_component_sets(star_df) == {frozenset(range(5000))}
    assert len(calls) <= 2
    calls.clear()
    chain_df = component_members(
        make_edges_df(spark, [(node, node + 1) for node in range(499)])
    )
    assert to_component_sets(chain_df) == {frozenset(range(500))}
    assert len(calls) <= 14


def test_ignores_self_loops_and_null_endpoints(spark):
    edges = [("b", "b"), ("c", None), (None, None), ("e", "d"), ("d", "e"), ("f", "e")]
    roots_df = connected_components(make_edges_df(spark, edges, "string"))
    assert sorted(roots_df.collect()) == [("e", "d"), ("f", "d")]
    assert connected_components(make_edges_df(spark, edges[:3], "string")).isEmpty()
