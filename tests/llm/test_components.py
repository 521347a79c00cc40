"""Connected components against a plain search, with links spread over many partitions."""

from __future__ import annotations

import random

import pytest

from spillway.llm.components import connected_components


def smallest_reachable_of(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [] if start in found else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


chance = random.Random(5)
GRAPHS = {
    "scattered": [(chance.randrange(300), chance.randrange(300)) for _ in range(200)],
    "long path": [(k, k + 1) for k in range(400)],
    "two hubs": [(1000, k) for k in range(300)] + [(k, 0) for k in range(250, 600)],
    "odd rows": [(None, 3), (7, 7), (4, 5), (5, 4), (4, 5), (None, None)],
    "empty": [],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components_match_a_plain_search(spark, tmp_path, links):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        table = spark.createDataFrame(links, "a long, b long").repartition(5)
        rows = [tuple(r) for r in connected_components(table, f"{tmp_path}/rounds").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sorted(rows) == sorted(smallest_reachable_of(links).items())
