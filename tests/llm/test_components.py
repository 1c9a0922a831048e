"""Test connected components when the edges are split across tasks."""

import random
from itertools import pairwise

from siltgate.llm.components import find_component_roots
from tests import models
from tests.support import bag, make_df


def test_finds_chain_star_and_pair_components_across_tasks(spark):
    chain = random.Random(0).sample(range(60), 60)
    star = [(999, leaf) for leaf in range(100, 200)]
    pairs = [(node, node + 1) for node in range(300, 340, 2)]
    edges = [*pairwise(chain), *star, *pairs, *pairs, (500, 500)]

    roots = find_component_roots(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=50
    )

    assert bag(roots) == bag(
        (node, root) for node, root, _ in models.groups(edges) if node != root
    )
