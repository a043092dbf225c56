"""Tests for vectorized traversal of unbalanced trees."""

import numpy as np

from tests import brute_force
from tests.support import to_arrow_table
from tests.test_explanations import random_nodes
from wardcast.models.ensemble import LEAF, Ensemble
from wardcast.schema import FEATURES, TREE_NODES


def test_leaves_self_loop_and_traversal_matches_brute_force():
    nodes = random_nodes(n_trees=6, depth=10)
    ensemble = Ensemble.from_arrow(to_arrow_table(nodes, TREE_NODES))
    rng = np.random.default_rng(0)
    leaves = np.flatnonzero(ensemble.feature == LEAF)
    assert (ensemble._next.reshape(-1, 2)[leaves] == leaves[:, None]).all()
    rows = rng.choice(
        [*ensemble.threshold[ensemble.feature != LEAF][:30], np.nan, np.inf, -1],
        (400, len(FEATURES)),
    )
    row_indices = np.tile(np.arange(len(rows)), len(ensemble.roots))
    reached_leaves = ensemble.descend(
        np.asfortranarray(rows), row_indices, ensemble.roots.repeat(len(rows))
    )
    assert ensemble.node_no[reached_leaves].tolist() == [
        brute_force.find_leaf(tree, dict(zip(FEATURES, row)))["node_no"]
        for _, tree in sorted(brute_force.group_nodes_by_tree(nodes).items())
        for row in rows
    ]
