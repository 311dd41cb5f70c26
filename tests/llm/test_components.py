import random

import numpy as np
import pytest

from tests.compare import collect_rows
from yearling.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from yearling.sources.frames import create_small_df

SHUFFLED_NODES = random.Random(0).sample(range(200), 200)
GRAPHS = {
    "none": [],
    "path": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub": [(199, n) for n in range(200)] * 2,
    "sparse": [(n * 37 % 200, n * n % 193) for n in range(110)],
}


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


@pytest.mark.parametrize("portion_links", [7, 10_000])
@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_labels_nodes_with_min_id_in_component(spark, configure, links, portion_links):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(portion_links))
    expected = reference_components(range(200), links)
    actual = connected_components(
        create_small_df(spark, links, EDGE_SCHEMA), portion_links
    )
    assert sorted(collect_rows(actual)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
    left, right = np.array(links, int).reshape(-1, 2).T
    assert local_connected_components(200, left, right).tolist() == list(
        expected.values()
    )
