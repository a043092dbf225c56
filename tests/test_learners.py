"""Tests for the boosting and random forest learners, checked node by node against their training data."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.support import create_df, random_visits, stored, visit
from wardcast.models.ensemble import softmax
from wardcast.models.scoring import PROBABILITY_COLUMNS
from wardcast.operators.folds import with_holdout
from wardcast.queries import training
from wardcast.schema import VISITS
from wardcast.sources.tables import load


@pytest.fixture(scope="module")
def split(spark):
    return with_holdout(create_df(spark, random_visits(1200), VISITS))


def replay_boosting_rounds(trees: dict, rows: list[dict], leaf_score_fn):
    """Replay boosting row by row, calling ``leaf_score_fn(leaf, gradient, hessian, n_rows)`` for each non-empty leaf."""
    margins = np.zeros((len(rows), 3))
    one_hot_labels = np.eye(3)[[row["los_class"] for row in rows]]
    for tree_no, tree in trees.items():
        class_index = tree_no % 3
        if class_index == 0:
            probs = softmax(margins)
        leaves = np.array([brute_force.find_leaf(tree, row)["node_no"] for row in rows])
        for node_no in set(leaves):
            leaf_mask = leaves == node_no
            gradient = (probs - one_hot_labels)[leaf_mask, class_index].sum()
            hessian = (2 * probs * (1 - probs))[leaf_mask, class_index].sum()
            margins[leaf_mask, class_index] += leaf_score_fn(
                tree[node_no], gradient, hessian, leaf_mask.sum()
            )


def check_covers_and_get_depth(tree: dict, node_no: int = 0) -> int:
    """Return the subtree's depth, asserting that each internal node's cover is the sum of its children's covers."""
    node = tree[node_no]
    assert node["cover"] > 0
    if node["left_no"] == -1:
        return 0
    assert node["cover"] == pytest.approx(
        tree[node["left_no"]]["cover"] + tree[node["right_no"]]["cover"]
    )
    return 1 + max(
        check_covers_and_get_depth(tree, node["left_no"]),
        check_covers_and_get_depth(tree, node["right_no"]),
    )


def test_refreshed_leaf_scores_match_row_by_row_refit(spark, small_tables):
    nodes = [
        node
        for node in stored(small_tables, "model_nodes")
        if node["model_name"] == "boosting"
    ]
    vocabulary = stored(small_tables, "model_vocabulary")
    rows = [
        brute_force.encode(row, vocabulary)
        for row in stored(small_tables, "visit_history")
    ]
    expected = {
        (node["tree_no"], node["node_no"]): (0, 0.0)
        for node in nodes
        if node["left_no"] == -1
    }

    def refit_leaf(leaf: dict, gradient: float, hessian: float, n_visits: int) -> float:
        expected[leaf["tree_no"], leaf["node_no"]] = (
            n_visits,
            -0.1 * gradient / (hessian + 1),
        )
        return -0.1 * gradient / (hessian + 1)

    replay_boosting_rounds(brute_force.group_nodes_by_tree(nodes), rows, refit_leaf)
    leaves = training.refresh_leaf_scores(spark, small_tables).collect()
    assert len(leaves) == len(expected)
    for leaf in leaves:
        assert (leaf.n_visits, leaf.score) == pytest.approx(
            expected[leaf.tree_no, leaf.node_no], abs=1e-11
        )
