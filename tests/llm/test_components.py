"""Tests for incrementally adding edges to existing connected components."""

import random

import pytest

from logloom.llm.components import connected_components, merge_components
from tests.llm.corpora import collect_by_id


def expected_component_roots(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize("known", [0, 70, 120])
def test_incremental_merge_matches_full_graph_components(spark, known):
    rng = random.Random(0)
    edges = [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)]
    initial, added = (
        spark.createDataFrame(part, "a BIGINT, b BIGINT")
        for part in (edges[:known], edges[known:])
    )
    assert collect_by_id(
        merge_components(connected_components(initial), added), "component_id"
    ) == expected_component_roots(edges)
