"""Component labels of edge lists against a plain union of sets."""

import random

import pytest

from claimlens.llm import components
from claimlens.llm.components import least_labels


def _expected(edges):
    group = {}
    for a, b in edges:
        if a != b:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items()}


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, -1])
def test_labels_are_the_least_reachable_node(spark, task_links, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)  # below zero, all links are contracted by joins
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000, 2000 + i) for i in range(1, 50)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges = chain + star + loose + loose[:20] + [(b, a) for a, b in loose[:20]] + [(5000, 5000)]
    rng.shuffle(edges)
    got = least_labels(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.label for r in got} == _expected(edges)


def test_no_edges(spark):
    assert least_labels(spark.createDataFrame([], "src long, dst long")).collect() == []
