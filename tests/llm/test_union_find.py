"""Tests that union-find computes connected components, both within a single task and across tasks."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.union_find import find_components, union_edges
from tests.llm.corpus import find_connected_components
from tests.support import frame, collect_sorted

NODES = st.sampled_from([-(2**63), 2**63 - 1, *range(-10, 30)])


def assert_components(labels: list[tuple], edges: list[tuple]) -> None:
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labels) == len(expected)
    assert all(root in expected[node] for node, root in labels)
    assert len({root for _, root in labels}) == len(set(expected.values()))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NODES, NODES)))
def test_finds_components_within_single_task(edges):
    nodes, roots = union_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert_components(list(zip(nodes.tolist(), roots.tolist())), edges)


def test_finds_chain_star_and_random_components_across_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, -leaf) for leaf in range(1, 400)
    ] * 2
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    assert_components(
        collect_sorted(
            find_components(frame(spark, "a long, b long", edges), links_per_task=250)
        ),
        edges,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_components(frame(spark, "a long, b long", [])).isEmpty()
