"""Brute-force reference implementations for verifying the library's optimized algorithms."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from wardcast.schema import CATEGORIES, FEATURES


def group_nodes_by_tree(nodes: list[dict]) -> dict[int, dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node
    return dict(sorted(trees.items()))


def find_leaf(tree: dict[int, dict], row: dict) -> dict:
    node = tree[0]
    while node["left_no"] != -1:
        node = tree[
            (
                node["left_no"]
                if row[node["feature"]] <= node["threshold"]
                else node["right_no"]
            )
        ]
    return node


def sum_leaf_scores(trees: dict, row: dict) -> np.ndarray:
    return np.sum([find_leaf(tree, row)["scores"] for tree in trees.values()], axis=0)


def exact_shapley_values(
    trees: dict, row: dict, features: tuple[str, ...] = FEATURES
) -> dict[str, np.ndarray]:
    """Compute each feature's Shapley value for the summed leaf scores by enumerating all feature subsets."""
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    feature_masks = {
        feature: np.array([[feature in subset] for subset in subsets])
        for feature in features
    }

    def expected_scores(tree: dict, node: dict) -> np.ndarray:
        if node["left_no"] == -1:
            return np.tile(node["scores"], (len(subsets), 1))
        left = tree[node["left_no"]]
        right = tree[node["right_no"]]
        left_scores = expected_scores(tree, left)
        right_scores = expected_scores(tree, right)
        branch_scores = (
            left_scores if row[node["feature"]] <= node["threshold"] else right_scores
        )
        weighted_scores = (
            left["cover"] * left_scores + right["cover"] * right_scores
        ) / node["cover"]
        return np.where(feature_masks[node["feature"]], branch_scores, weighted_scores)

    values = dict(
        zip(subsets, sum(expected_scores(tree, tree[0]) for tree in trees.values()))
    )
    return {
        feature: sum(
            (values[subset | {feature}] - values[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }


def pairwise_distances(visits: list[dict]) -> dict[str, dict[str, float]]:
    """Return the distance between every pair of distinct visits, keyed by visit ID."""
    variance = np.var([visit["age"] for visit in visits])
    return {
        a["visit_id"]: {
            b["visit_id"]: math.sqrt(
                (a["age"] - b["age"]) ** 2
                + variance * sum(a[c] != b[c] for c in CATEGORIES)
            )
            for b in visits
            if b is not a
        }
        for a in visits
    }


def macro_f1(label_pairs: list[tuple[int, int]]) -> float:
    actual = Counter(a for a, _ in label_pairs)
    predicted = Counter(p for _, p in label_pairs)
    true_positives = Counter(a for a, p in label_pairs if a == p)
    return float(
        np.mean(
            [
                2 * true_positives[k] / (actual[k] + predicted[k])
                for k in actual | predicted
            ]
        )
    )


def macro_f1_gain_over_majority(rows: list[dict]) -> float:
    """Return the predictions' macro-F1 minus that of a majority-class baseline."""
    majority_class = Counter(row["los_class"] for row in rows).most_common(1)[0][0]
    baseline = macro_f1([(row["los_class"], majority_class) for row in rows])
    return (
        macro_f1([(row["los_class"], row["predicted_class"]) for row in rows])
        - baseline
    )


def encode(row: dict, vocabulary: list[dict]) -> dict:
    codes = {
        (entry["feature"], entry["category"]): entry["category_code"]
        for entry in vocabulary
    }
    return row | {name: codes.get((name, row[name]), -1) for name in CATEGORIES}
