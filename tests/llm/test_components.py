import random

import pytest

from strata.llm import components
from strata.llm.components import connected_components


@pytest.mark.parametrize("busy", [components.BUSY_NODE, 20])
def test_paths_stars_and_noise(spark, monkeypatch, busy):
    monkeypatch.setattr(components, "BUSY_NODE", busy)
    path = list(range(0, 300))
    random.Random(1).shuffle(path)
    edges = list(zip(path, path[1:])) + [(1000 + i, 1000) for i in range(50)] + [(7000, 7001), (7001, 7000), (5, 5), (None, 3), (8000, 8000)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert got == {i: 0 for i in path} | {1000 + i: 1000 for i in range(50)} | {7000: 7000, 7001: 7000}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
