"""Tests for hierarchies and connected components against a reference graph traversal in Python."""

import random

import pytest

from recallyard.operators import components, hierarchy
from tests.support import make_df, values


def chain(prefix, length, last_parent):
    node_ids = [f"{prefix}{number:03d}" for number in range(length)]
    return dict(zip(node_ids, [*node_ids[1:], last_parent]))


def make_random_graph():
    choice = random.Random(2).choice
    node_ids = [f"n{number}" for number in range(120)]
    return {node: choice([*node_ids, None, None, "", "gone"]) for node in node_ids}


FORESTS = {
    "empty": {},
    "no cycles": chain("a", 33, None) | chain("b", 2, "gone") | {"alone": None},
    # Nodes leading into the cycle have lower IDs than its members but must not become the cycle ID.
    "rings and tails": chain("r", 37, "r000")
    | chain("a", 70, "r020")
    | {"s": "s", "x": "s"},
    "tangle": make_random_graph(),
}


def walk_ancestors(parents, node):
    """Return the path from `node` up through its known ancestors, and the parent it stopped at."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


@pytest.fixture(params=FORESTS)
def parents(request):
    return FORESTS[request.param]


@pytest.fixture
def nodes(spark, parents):
    return make_df(spark, "node string, parent string", list(parents.items()))


def test_build_ancestor_closure(nodes, parents):
    expected = []
    for node in parents:
        path, stop_node = walk_ancestors(parents, node)
        ancestors = path[1:] + (
            [] if stop_node is None or stop_node in path else [stop_node]
        )
        expected += [
            (node, ancestor, hops + 1) for hops, ancestor in enumerate(ancestors)
        ]
    assert values(hierarchy.build_ancestor_closure(nodes)) == sorted(expected)


def test_find_roots(nodes, parents):
    expected = []
    for node in sorted(parents):
        path, stop_node = walk_ancestors(parents, node)
        root_fields = (path[-1], len(path) - 1, stop_node is not None)
        expected.append(
            (node, None, None, None) if stop_node in path else (node, *root_fields)
        )
    assert values(hierarchy.find_roots(nodes)) == expected


def test_find_cycles(nodes, parents):
    expected = []
    for node in sorted(parents):
        path, stop_node = walk_ancestors(parents, node)
        if stop_node in path:
            cycle = path[path.index(stop_node) :]
            expected.append(
                (node, parents[node], min(cycle), len(cycle), path.index(stop_node))
            )
    assert values(hierarchy.find_cycles(nodes)) == expected


def test_connected_components_of_long_shuffled_path_and_clique(spark):
    path = [f"p{number:03d}" for number in range(150)]
    random.Random(4).shuffle(path)
    clique = [f"c{number:03d}" for number in range(100)]
    node_tokens = [
        (node, f"link{i + offset}") for i, node in enumerate(path) for offset in (0, 1)
    ]
    node_tokens += [(node, "shared") for node in clique * 2] + [
        ("x", None),
        ("y", None),
        ("z", "own"),
    ]

    result_df = components.find_connected_components(
        make_df(spark, "node string, token string", node_tokens)
    )
    expected = [(node, node[0] + "000") for node in path + clique] + [
        (node, node) for node in "xyz"
    ]
    assert values(result_df) == sorted(expected)
