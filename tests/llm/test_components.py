import random

import pytest

from tablecast.llm.components import connected_components
from tests.llm.support import find_connected_components


@pytest.mark.parametrize("contracted_links", [1, 1_000_000])
def test_matches_union_find_on_chain_star_and_random_graphs(
    frame, as_on_a_cluster, contracted_links
):
    rng = random.Random(contracted_links)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)]
    actual = connected_components(
        frame("node long, parent long", edges), contracted_links
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


def test_empty_graph_has_no_components(frame):
    assert connected_components(frame("node long, parent long", [])).collect() == []
