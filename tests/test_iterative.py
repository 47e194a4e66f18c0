"""Test connected components and sigma clipping against single-machine reference results."""

import random
import statistics
from fractions import Fraction
from unittest.mock import Mock

import pytest

from orderflow.operators import graph
from orderflow.operators.clipping import sigma_clip
from tests.support import frame, collect_sorted


def group_by_label(labelled_df) -> set[frozenset]:
    groups = {}
    for node, component in collect_sorted(labelled_df):
        groups.setdefault(component, set()).add(node)
    return set(map(frozenset, groups.values()))


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    materialize_spy = Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    degenerate_edges = [
        (2000, 2001),
        (2001, 2000),
        (2000, 2001),
        (3000, 3000),
        (4000, None),
    ]

    components = group_by_label(
        graph.connected_components(
            frame(spark, "a int, b int", chain_edges + star_edges + degenerate_edges)
        )
    )

    assert components == {
        frozenset(range(501)),
        frozenset(range(1000, 1200)),
        frozenset({2000, 2001}),
    }
    assert materialize_spy.call_count < 40


def reference_sigma_clip(values: list[int]) -> tuple:
    remaining, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                float(variance) ** 0.5,
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clip_matches_reference(spark, either_way):
    rng = random.Random(1)
    groups = {
        "beyond the limit": [7] * 10 + [1234],
        "constant": [33] * 20,
        "exactly at the limit": [7] * 9 + [1234],
        "far from zero": [10**14 - 3] * 9 + [10**14],
        "one after the other": [rng.randrange(100) for _ in range(200)]
        + [10**4, -(10**6), 10**8, 10**10],
        "single": [5],
        "too many digits": [9 * 10**17 + 10**15 * rng.randrange(10) for _ in range(300)]
        + [0],
    }
    df = frame(
        spark,
        "name string, value bigint",
        [(name, value) for name in groups for value in groups[name]],
    )
    for (name, *actual), values in zip(
        collect_sorted(sigma_clip(df, ["name"], "value")), groups.values(), strict=True
    ):
        assert actual == pytest.approx(reference_sigma_clip(values), rel=1e-9), name
