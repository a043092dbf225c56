"""Tests for tree model scoring and explanations, checked against naive traversal and brute-force Shapley values."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_dicts,
    create_df,
    stored,
)
from wardcast.models import tree_model
from wardcast.models.diagnostics import describe_trees
from wardcast.models.ensemble import Ensemble
from wardcast.models.explanations import compute_class_contributions
from wardcast.models.scoring import with_predictions
from wardcast.models.shapley import compute_shapley_values
from wardcast.models.tree_model import FAMILIES, TreeModel
from wardcast.queries import holdout, scoring
from wardcast.schema import CATEGORIES, FEATURES, HOLDOUT_ROWS, TREE_NODES


def random_nodes(n_trees: int, depth: int, seed: int = 0) -> list[dict]:
    """Generate shuffled nodes of unbalanced trees with non-contiguous node numbers and unreachable branches.

    No tree splits on sex.
    """
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_no: int, node_no: int, remaining_depth: int) -> float:
        node = {
            "tree_no": tree_no,
            "node_no": node_no,
            "scores": [rng.uniform(-1, 1) for _ in range(3)],
        }
        nodes.append(node)
        if not remaining_depth or rng.random() < 0.15:
            node |= {
                "feature": "",
                "threshold": 0.0,
                "left_no": -1,
                "right_no": -1,
                "cover": rng.uniform(1, 9),
            }
        else:
            left, right = 3 * node_no + 2, 3 * node_no + 1
            cover = build_subtree(tree_no, left, remaining_depth - 1) + build_subtree(
                tree_no, right, remaining_depth - 1
            )
            feature = rng.choice([name for name in FEATURES if name != "sex"])
            node |= {
                "feature": feature,
                "threshold": rng.randrange(-2, 8) / 2,
                "left_no": left,
                "right_no": right,
            }
            node["cover"] = cover
        return node["cover"]

    for tree_no in range(n_trees):
        build_subtree(tree_no, 0, depth)
    rng.shuffle(nodes)
    return nodes


def random_rows(n: int) -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "row_id": row_id,
            "age": rng.randrange(-4, 20) / 4,
            **{name: rng.randrange(-1, 5) for name in CATEGORIES},
        }
        for row_id in range(n)
    ]


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 6, 10])
def test_outputs_and_shapley_values_match_brute_force(depth):
    nodes = random_nodes(7, depth)
    rows = random_rows(600)
    ensemble = Ensemble.from_arrow(to_arrow_table(nodes, TREE_NODES))
    trees = brute_force.group_nodes_by_tree(nodes)
    matrix = np.array([[row[name] for name in FEATURES] for row in rows])
    np.testing.assert_allclose(
        ensemble.outputs(matrix),
        [brute_force.sum_leaf_scores(trees, row) for row in rows],
    )
    values = compute_shapley_values(ensemble, matrix)
    for row_index in (0, 1, 300, 599):
        expected = np.array(
            list(brute_force.exact_shapley_values(trees, rows[row_index]).values())
        ).T
        np.testing.assert_allclose(values[row_index], expected, atol=1e-12)
    assert not values[:, :, FEATURES.index("sex")].any()


@pytest.mark.parametrize(
    "damage",
    [lambda nodes: nodes[1:], lambda nodes: nodes + nodes[:1], lambda nodes: []],
)
def test_rejects_malformed_trees(damage):
    with pytest.raises(ValueError, match="not whole"):
        Ensemble.from_arrow(to_arrow_table(damage(random_nodes(2, 3)), TREE_NODES))


@pytest.mark.parametrize("family", FAMILIES)
def test_sharded_model_matches_broadcast_model(spark, monkeypatch, family):
    monkeypatch.setattr(tree_model, "_CELLS_PER_SHARD", 2)
    nodes_df = create_df(spark, random_nodes(9, 4), TREE_NODES)
    rows_df = create_df(spark, random_rows(80), HOLDOUT_ROWS)
    broadcast_model = TreeModel(family, nodes_df)
    sharded_model = TreeModel(family, nodes_df, max_broadcast_nodes=40)
    assert broadcast_model.ensemble is not None and sharded_model.ensemble is None
    assert_same_rows(
        collect_dicts(with_predictions(rows_df, sharded_model)),
        collect_dicts(with_predictions(rows_df, broadcast_model)),
    )
    assert_same_rows(
        collect_dicts(compute_class_contributions(rows_df, sharded_model)),
        collect_dicts(compute_class_contributions(rows_df, broadcast_model)),
    )
    assert_same_rows(
        collect_dicts(describe_trees(sharded_model, rows_df)),
        collect_dicts(describe_trees(broadcast_model, rows_df)),
    )


@pytest.fixture(scope="module")
def stored_trees(awkward_tables) -> dict:
    nodes = stored(awkward_tables, "model_nodes")
    return {
        name: brute_force.group_nodes_by_tree(
            [node for node in nodes if node["model_name"] == name]
        )
        for name in FAMILIES
    }


@pytest.fixture(scope="module")
def true_values(awkward_tables, stored_trees) -> dict:
    """Return exact Shapley values for the holdout set as (rows, classes) arrays keyed by model and feature."""
    values = defaultdict(list)
    for name, trees in stored_trees.items():
        for row in stored(awkward_tables, "holdout_rows"):
            for feature, phi in brute_force.exact_shapley_values(trees, row).items():
                values[name, feature].append(
                    phi / (len(trees) if name == "forest" else 1)
                )
    return {key: np.array(rows) for key, rows in values.items()}


def test_stored_model_shapley_values_match_brute_force(
    spark, awkward_tables, true_values
):
    rows = holdout.shapley_values(spark, awkward_tables).collect()
    assert len(rows) == sum(map(len, true_values.values()))
    for row in rows:
        expected = true_values[row.model_name, row.feature][row.row_id]
        assert [row.phi_short, row.phi_medium, row.phi_long] == pytest.approx(
            expected, abs=1e-12
        )
        assert (
            row.unit == {"boosting": "margin", "forest": "probability"}[row.model_name]
        )


@pytest.mark.parametrize(
    "query", [holdout.global_importance, holdout.sampled_importance]
)
def test_importances_are_mean_absolute_shapley_values(
    spark, awkward_tables, true_values, query
):
    rows = query(spark, awkward_tables).collect()
    rows.sort(key=lambda row: (row.model_name, -row.importance, row.feature))
    assert [row.importance_rank for row in rows] == [1, 2, 3, 4, 5, 6, 7] * 2
    for row in rows:
        assert row.importance == round(
            np.abs(true_values[row.model_name, row.feature]).mean(), 5
        )


def test_sampled_importances_approximate_global_importances(spark, medium_tables):
    global_rows = holdout.global_importance(spark, medium_tables).collect()
    expected = {(row.model_name, row.feature): row.importance for row in global_rows}
    for row in holdout.sampled_importance(spark, medium_tables).collect():
        assert row.n_sampled == 500
        assert row.importance == pytest.approx(
            expected[row.model_name, row.feature], rel=0.2
        )


def test_long_stay_drivers_average_contributions_by_category_code(
    spark, awkward_tables, true_values
):
    rows = stored(awkward_tables, "holdout_rows")
    drivers = holdout.long_stay_drivers(spark, awkward_tables).collect()
    assert len(drivers) == len(
        {(name, row[name]) for row in rows for name in CATEGORIES}
    )
    for driver in drivers:
        contributions = true_values["boosting", driver.feature][
            [row[driver.feature] == driver.category_code for row in rows], 2
        ]
        assert (driver.n_rows, driver.mean_contribution) == pytest.approx(
            (len(contributions), contributions.mean())
        )
        assert driver.mean_abs_contribution == pytest.approx(
            np.abs(contributions).mean()
        )
    assert {driver.category for driver in drivers if driver.feature == "sex"} == {
        "Laki-laki",
        "Perempuan",
        "-1",
        "2",
        "999",
    }


def expected_ranked_reasons(
    trees: dict, row: dict
) -> tuple[int, list[tuple[str, float]]]:
    predicted = int(brute_force.sum_leaf_scores(trees, row).argmax())
    contributions = [
        (feature, phi[predicted])
        for feature, phi in brute_force.exact_shapley_values(trees, row).items()
    ]
    return predicted, sorted(
        contributions, key=lambda reason: (-abs(reason[1]), reason[0])
    )


def test_upload_explanations_are_ranked_with_readable_captions(
    spark, awkward_tables, stored_trees
):
    explanations = sorted(
        scoring.explain_uploads(spark, awkward_tables).collect(),
        key=lambda row: row.contribution_rank,
    )
    for row in collect_dicts(scoring.encode_uploads(spark, awkward_tables)):
        predicted, reasons = expected_ranked_reasons(stored_trees["boosting"], row)
        actual = [
            explanation[1:5]
            for explanation in explanations
            if explanation.row_id == row["row_id"]
        ]
        assert actual == [
            (feature, predicted, pytest.approx(value), value > 0)
            for feature, value in reasons
        ]
    captions = {row.caption for row in explanations if row.row_id == 52}
    assert {"age = 0.00001", "ward = -1", "care_type = Non Bedah"} <= captions


def test_intake_form_predictions_include_top_feature(
    spark, awkward_tables, stored_trees
):
    predictions = collect_dicts(scoring.predict_intake_forms(spark, awkward_tables))
    forms_by_id = {
        row["form_id"]: row for row in stored(awkward_tables, "intake_forms")
    }
    assert sorted(prediction["form_id"] for prediction in predictions) == sorted(
        forms_by_id
    )
    assert {
        prediction["form_id"]
        for prediction in predictions
        if not prediction["is_valid"]
    } == {3, 7}
    for prediction in predictions:
        if not prediction["is_valid"]:
            assert list(prediction.values())[2:] == [None] * 8
            continue
        row = (
            brute_force.encode(
                forms_by_id[prediction["form_id"]],
                stored(awkward_tables, "model_vocabulary"),
            )
            | prediction
        )
        expected_class, [(feature, value), *_] = expected_ranked_reasons(
            stored_trees["boosting"], row
        )
        exp_margins = np.exp(brute_force.sum_leaf_scores(stored_trees["boosting"], row))
        assert (prediction["predicted_class"], prediction["top_feature"]) == (
            expected_class,
            feature,
        )
        assert prediction["top_contribution"] == pytest.approx(value)
        assert prediction["pct_long"] == round(
            100 * exp_margins[2] / exp_margins.sum(), 1
        )
        assert prediction["is_neonate"] == (prediction["form_id"] == 4)
