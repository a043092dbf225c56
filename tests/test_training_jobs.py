"""End-to-end tests of training jobs, checking holdout performance and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from math import log
from operator import itemgetter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    random_visits,
    save,
)
from wardcast.models.bundle import load_bundle
from wardcast.models.estimators import (
    BoostedStayClassifier,
    ForestStayClassifier,
    MacroF1Evaluator,
)
from wardcast.models.scoring import PROBABILITY_COLUMNS
from wardcast.operators.folds import with_folds
from wardcast.plans import stages
from wardcast.plans.training import train_models
from wardcast.queries import training
from wardcast.schema import FEATURES, VISITS
from wardcast.sources.tables import read_csv

VISIT_HISTORY = random_visits(700)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("history")
    save(folder / "visit_history.parquet", VISIT_HISTORY, VISITS)
    return str(folder)


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_valid_predictions(predictions: list[dict], visits: list[dict]) -> None:
    """Assert one row per visit, probabilities consistent with the predicted class, and holdout F1 above baseline."""
    get_id_and_label = itemgetter("visit_id", "los_class")
    assert sorted(map(get_id_and_label, predictions)) == sorted(
        map(get_id_and_label, visits)
    )
    for row in predictions:
        if "p_short" in row:
            probabilities = [row[name] for name in PROBABILITY_COLUMNS]
            assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(
                1, abs=1e-12
            )
            assert row["predicted_class"] == probabilities.index(max(probabilities))
    assert (
        brute_force.macro_f1_gain_over_majority(
            [row for row in predictions if row.get("split_name") != "train"]
        )
        > 0.55
    )


@pytest.mark.parametrize(
    "query", [training.fit_random_forest, training.fit_boosted_trees]
)
def test_single_model_fit_returns_valid_predictions(spark, tables, query):
    assert_valid_predictions(collect_dicts(query(spark, tables)), VISIT_HISTORY)


def test_out_of_fold_predictions(spark, tables):
    rows = collect_dicts(training.out_of_fold_predictions(spark, tables))
    assert_valid_predictions(rows, VISIT_HISTORY)
    assert len(group_rows(rows, "patient_id", "fold")) == len(
        group_rows(rows, "patient_id")
    )


def test_backtest_predicts_latest_twelve_months(spark, tables):
    assert (
        max(row["admitted_at"] for row in VISIT_HISTORY).strftime("%Y-%m") == "2023-09"
    )
    recent_visits = [
        row for row in VISIT_HISTORY if row["admitted_at"] >= datetime(2022, 10, 1)
    ]
    assert_valid_predictions(
        collect_dicts(training.backtest_recent_months(spark, tables)), recent_visits
    )


def test_oversampling_increases_long_stay_probability(spark, tables):
    variants = group_rows(
        collect_dicts(training.oversampling_effect(spark, tables)), "variant"
    )
    for rows in variants.values():
        assert_valid_predictions(rows, VISIT_HISTORY)
    expected_long = {
        name: sum(row["p_long"] for row in rows if row["split_name"] == "test")
        for (name,), rows in variants.items()
    }
    assert expected_long["oversampled"] > expected_long["plain"]


def test_training_loss_decreases_every_round(spark, tables):
    loss_curve = sorted(training.boosting_training_loss(spark, tables).collect())
    assert [(point.round_no, point.n_visits) for point in loss_curve] == [
        (round_no, len(VISIT_HISTORY)) for round_no in range(101)
    ]
    assert (
        loss_curve[0].log_loss == pytest.approx(log(3))
        and loss_curve[-1].log_loss < 0.3
    )
    assert all(
        current.log_loss < previous.log_loss
        for previous, current in pairwise(loss_curve)
    )


@pytest.mark.parametrize(
    "query", [training.grid_search_boosting, training.grid_search_forest]
)
def test_grid_search_covers_every_param_combination_and_fold(spark, tables, query):
    scores_df = query(spark, tables)
    candidates = group_rows(collect_dicts(scores_df), *scores_df.columns[:3]).values()
    assert len(candidates) == 8
    for folds in candidates:
        assert sorted(row["fold"] for row in folds) == [0, 1, 2, 3, 4]
        assert sum(row["n_validated"] for row in folds) == len(VISIT_HISTORY)
        assert folds[0]["mean_f1"] == pytest.approx(
            sum(row["f1_macro"] for row in folds) / 5
        )
    (best,) = [folds[0] for folds in candidates if folds[0]["is_best"]]
    assert best["mean_f1"] == max(folds[0]["mean_f1"] for folds in candidates) > 0.85


def test_fit_and_explain_ranks_predictive_features_first(spark, tables):
    for rows in group_rows(
        collect_dicts(training.fit_and_explain(spark, tables)), "model_name"
    ).values():
        for visit_rows in group_rows(rows, "visit_id").values():
            assert sorted(row["feature"] for row in visit_rows) == sorted(FEATURES)
        top_contributions = [row for row in rows if row["contribution_rank"] == 1]
        assert len(top_contributions) == pytest.approx(len(VISIT_HISTORY) / 5, abs=10)
        long_stay_caption_counts = Counter(
            row["caption"] for row in top_contributions if row["predicted_class"] == 2
        )
        assert (
            long_stay_caption_counts["ward = ICU"]
            > 0.9 * long_stay_caption_counts.total()
        )


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, small_tables, tmp_path, monkeypatch
):
    paths = (
        f"{small_tables}/admission_lines.parquet",
        f"{small_tables}/upload_rows.parquet",
        str(tmp_path),
    )
    original_evaluate = stages.evaluate_models

    def evaluate_then_interrupt(*args):
        original_evaluate(*args)
        (tmp_path / "evaluate/reports/run-holdout/metrics.json").write_text(
            '{"cut off by the test'
        )
        raise KeyboardInterrupt

    with pytest.raises(ValueError, match="needs 'clean'"):
        stages.run_stages(spark, *paths, stage="train")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "evaluate_models", evaluate_then_interrupt)
        stages.run_stages(spark, *paths)
    trained_bundle = load_bundle(spark, f"{tmp_path}/train")

    rows = collect_dicts(stages.run_stages(spark, *paths))
    assert load_bundle(spark, f"{tmp_path}/train").identity == trained_bundle.identity
    assert (
        "f1_macro"
        in (tmp_path / "evaluate/reports/run-holdout/metrics.json").read_text()
    )
    assert (
        read_csv(spark, f"{tmp_path}/score/scores.csv").count()
        == spark.read.parquet(paths[1]).count()
    )
    assert {row["model_name"] for row in rows} == {trained_bundle.active}
    assert len(group_rows(rows, "patient_id", "split_name")) == len(
        group_rows(rows, "patient_id")
    )
    assert (
        brute_force.macro_f1_gain_over_majority(
            [row for row in rows if row["split_name"] == "test"]
        )
        > 0.15
    )


def test_estimators_work_in_pipelines_and_cross_validation(spark, tmp_path):
    visits_df = with_folds(create_df(spark, VISIT_HISTORY, VISITS), n_folds=2)
    forest = ForestStayClassifier(n_trees=10, oversample=False)
    param_grid = ParamGridBuilder().addGrid(forest.max_depth, [1, 8]).build()
    cross_validator = CrossValidator(
        estimator=forest,
        estimatorParamMaps=param_grid,
        evaluator=MacroF1Evaluator(),
        numFolds=2,
        foldCol="fold",
    )
    shallow_f1, deep_f1 = cross_validator.fit(visits_df).avgMetrics
    assert shallow_f1 < deep_f1 and deep_f1 > 0.8

    pipeline_model = Pipeline(stages=[BoostedStayClassifier(n_rounds=3)]).fit(visits_df)
    pipeline_model.save(f"{tmp_path}/model")
    predictions = collect_dicts(pipeline_model.transform(visits_df))
    assert_valid_predictions(predictions, VISIT_HISTORY)
    assert_same_rows(
        collect_dicts(PipelineModel.load(f"{tmp_path}/model").transform(visits_df)),
        predictions,
    )
