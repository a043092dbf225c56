"""Queries that evaluate and explain the saved models on their holdout set."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.models import explanations
from wardcast.models.bundle import load_bundle, load_models, load_vocabulary
from wardcast.models.diagnostics import compute_loss_by_round
from wardcast.models.scoring import (
    PROBABILITY_COLUMNS,
    union_model_results,
    with_predictions,
)
from wardcast.models.tree_model import BOOSTING, FAMILIES
from wardcast.operators import folds, statistics
from wardcast.plans import evaluation
from wardcast.plans.maintenance import copy_bundle
from wardcast.queries import sql_fragments as sql
from wardcast.queries.runs import overall_metrics_sql
from wardcast.schema import CATEGORIES, FEATURES
from wardcast.session import make_work_path
from wardcast.sources.tables import load, table_path


def decode_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the holdout set's category codes and add chapter titles for case review."""
    decoded_df = load_vocabulary(spark, sf_dir).decode(
        load(spark, sf_dir, "holdout_rows")
    )
    enriched_df = statistics.with_chapter_titles(
        decoded_df, load(spark, sf_dir, "icd_chapters")
    )
    return enriched_df.selectExpr("row_id", *FEATURES, "chapter_title", "los_class")


_DECODED_CATEGORIES_SQL = ", ".join(
    f"""coalesce((SELECT category FROM model_vocabulary WHERE feature = '{name}' AND category_code = h.{name}),
        h.{name}::TEXT) AS {name}"""
    for name in CATEGORIES
)
DECODED_HOLDOUT_SQL = f"""
    SELECT row_id, {sql.FEATURE_LIST}, coalesce(chapter_title, chapter) AS chapter_title, los_class
    FROM (SELECT row_id, age, {_DECODED_CATEGORIES_SQL}, los_class FROM holdout_rows h) LEFT JOIN icd_chapters USING (chapter)"""


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reproducible random sample of 500 holdout rows used to estimate feature importance."""
    return folds.sample_rows(load(spark, sf_dir, "holdout_rows"))


def score_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict class probabilities for every holdout row with both saved models."""
    holdout_df = load(spark, sf_dir, "holdout_rows")
    predictions = union_model_results(
        load_models(spark, sf_dir).values(),
        lambda model: with_predictions(holdout_df, model),
    )
    return predictions.selectExpr(
        "row_id", "model_name", "los_class", *PROBABILITY_COLUMNS, "predicted_class"
    )


SCORED_HOLDOUT_SQL = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS model_name, los_class, p.* EXCLUDE (row_id)
    FROM holdout_rows JOIN {sql.predictions("FROM holdout_rows", name)} p USING (row_id)"""
    for name in FAMILIES
)


def evaluate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both saved models' holdout metrics, as published in the evaluation reports."""
    return evaluation.evaluate_models(
        spark, _get_holdout_path(sf_dir), sf_dir, make_work_path(spark, "evaluation")
    )


_HOLDOUT_LOG_SQL = f"(SELECT *, '' AS run_name, '' AS split_name, los_class AS actual_class FROM ({SCORED_HOLDOUT_SQL}))"
HOLDOUT_METRICS_SQL = f"""
    SELECT model_name, n_rows, accuracy, precision_weighted, recall_weighted, f1_weighted,
        {sql.score("f1_macro")} AS f1_macro, reported_recall AS long_recall, long_support,
        reported_recall < 0.6 AS recall_warning
    FROM {overall_metrics_sql(_HOLDOUT_LOG_SQL)}"""


def tune_long_stay_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate long-stay probability thresholds for each saved model and mark the highest with recall >= 0.6."""
    return evaluation.tune_cutoff(spark, _get_holdout_path(sf_dir), sf_dir)


LONG_STAY_CUTOFFS_SQL = f"""
    WITH flagged AS (
        SELECT model_name, cutoff_permille, count(*) FILTER (p_long >= cutoff_permille / 1000 - 1e-9) AS n_flagged,
            count(*) FILTER (p_long >= cutoff_permille / 1000 - 1e-9 AND los_class = 2) AS long_found,
            count(*) FILTER (los_class = 2) AS long_support
        FROM (SELECT *, unnest(range(1001))::INT AS cutoff_permille FROM ({SCORED_HOLDOUT_SQL})) GROUP BY 1, 2
    )
    SELECT *, coalesce(long_found / nullif(n_flagged, 0), 0) AS long_precision,
        coalesce(long_found / nullif(long_support, 0), 0) AS long_recall,
        cutoff_permille IS NOT DISTINCT FROM max(cutoff_permille)
            FILTER ({sql.quotient("long_found", "long_support", 4)} >= 0.6) OVER (PARTITION BY model_name) AS is_chosen
    FROM flagged"""


def holdout_loss_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved boosting model's holdout loss and accuracy per round, to help choose the number of rounds."""
    loss_curve = compute_loss_by_round(
        load(spark, sf_dir, "holdout_rows"), load_models(spark, sf_dir)[BOOSTING]
    )
    return loss_curve.filter("round_no > 0").drop("n_rows")


HOLDOUT_LOSS_SQL = f"""
    SELECT round_no, avg(-ln([a, b, c][los_class + 1] / (a + b + c))) AS log_loss,
        avg((CASE WHEN a >= b AND a >= c THEN 0 WHEN b >= c THEN 1 ELSE 2 END = los_class)::INT) AS accuracy
    FROM holdout_rows JOIN (
        SELECT row_id, tree_no // 3 + 1 AS round_no, exp(sum(sum(scores[1])) OVER so_far) AS a,
            exp(sum(sum(scores[2])) OVER so_far) AS b, exp(sum(sum(scores[3])) OVER so_far) AS c
        FROM {sql.reached_leaves("FROM holdout_rows", "boosting")} GROUP BY row_id, round_no
        WINDOW so_far AS (PARTITION BY row_id ORDER BY round_no)
    ) USING (row_id) GROUP BY round_no"""


def model_bundle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the models as a new bundle, reload it and return summary statistics for every tree."""
    return copy_bundle(
        spark, sf_dir, _get_holdout_path(sf_dir), make_work_path(spark, "bundle")
    )


_REACHED_LEAVES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, tree_no, count(DISTINCT node_no) AS n_leaves_reached
    FROM {sql.reached_leaves("FROM holdout_rows", name)} GROUP BY tree_no"""
    for name in FAMILIES
)
TREE_SHAPES_SQL = f"""
    WITH RECURSIVE levels AS (
        SELECT model_name, tree_no, node_no, 0 AS depth FROM model_nodes WHERE node_no = 0
        UNION ALL
        SELECT model_name, tree_no, unnest([left_no, right_no]), depth + 1
        FROM levels JOIN model_nodes USING (model_name, tree_no, node_no) WHERE left_no != -1)
    SELECT model_name, tree_no, model_name = 'boosting' AS is_active, count(*) AS n_nodes,
        count(*) FILTER (left_no = -1) AS n_leaves, max(depth) AS depth, max(cover) FILTER (node_no = 0) AS root_cover,
        coalesce(any_value(n_leaves_reached), 0) AS n_leaves_reached
    FROM levels JOIN model_nodes USING (model_name, tree_no, node_no)
        LEFT JOIN ({_REACHED_LEAVES_SQL}) USING (model_name, tree_no)
    GROUP BY model_name, tree_no"""


def shapley_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both saved models' Shapley values per holdout row, feature and class."""
    holdout_df = load(spark, sf_dir, "holdout_rows")
    models = load_models(spark, sf_dir).values()
    contributions = union_model_results(
        models,
        lambda model: explanations.compute_class_contributions(holdout_df, model),
    )
    return contributions.selectExpr("row_id", "* EXCEPT (row_id)")


def global_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each saved model's features by mean absolute Shapley value over the full holdout set."""
    holdout_df = load(spark, sf_dir, "holdout_rows")
    models = load_models(spark, sf_dir).values()
    return union_model_results(
        models, lambda model: explanations.compute_feature_importance(holdout_df, model)
    ).drop("n_rows")


def sampled_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate feature importance from 500 sampled holdout rows to reduce cost, as in the evaluation report."""
    return evaluation.estimate_importance(
        spark, _get_holdout_path(sf_dir), sf_dir, make_work_path(spark, "importance")
    )


def long_stay_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the wards, chapters and other category values that drive the active model's long-stay predictions."""
    bundle = load_bundle(spark, sf_dir)
    return explanations.compute_long_stay_drivers(
        load(spark, sf_dir, "holdout_rows"), bundle.model, bundle.vocabulary
    )


def _get_holdout_path(sf_dir: str) -> str:
    return table_path(sf_dir, "holdout_rows")
