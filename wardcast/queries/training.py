"""Queries that split, encode and oversample the stored visits, and fit models on them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardcast.models.bundle import load_vocabulary
from wardcast.models.tree_model import BOOSTING, FOREST
from wardcast.operators import encoding, oversampling
from wardcast.operators.features import HISTORY_FEATURES, select_features
from wardcast.operators.folds import with_folds, with_holdout
from wardcast.operators.neighbors import find_nearest_neighbors
from wardcast.plans import experiments, maintenance, training
from wardcast.plans.stages import run_stages
from wardcast.queries import sql_fragments as sql
from wardcast.schema import CATEGORIES, FEATURES, LONG, Features
from wardcast.session import run_concurrently, make_work_path
from wardcast.sources.tables import load, table_path

FEATURE_LISTS = {
    "extended": Features.of(
        (*FEATURES, "diagnosis_code", "admit_hour"), (*CATEGORIES, "diagnosis_code")
    ),
    "minimal": Features.of(("diagnosis_code", "admit_hour"), ["diagnosis_code"]),
}


def stratified_group_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign visits to five folds, stratified by class and grouped by patient."""
    return with_folds(load(spark, sf_dir, "visit_history")).select(
        "visit_id", "patient_id", "los_class", "fold"
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split visits into train and test sets by patient, and encode both with the training set's vocabulary."""
    return training.split_holdout(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "split")
    )


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each category value to an integer code. The vocabulary also defines the allowed form inputs."""
    return training.save_vocabulary(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "vocabulary")
    )


VOCABULARY_SQL = f"""
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category)::INT - 1 AS category_code,
        count(*) AS n_visits
    FROM {sql.unpivot_categories("visit_history")} WHERE category IS NOT NULL GROUP BY feature, category"""


def vocabulary_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the category codes that retraining would add, remove or reassign. Old models cannot use the new codes."""
    return encoding.diff_vocabulary(
        load(spark, sf_dir, "visit_history"), load_vocabulary(spark, sf_dir)
    )


VOCABULARY_CHANGES_SQL = f"""
    SELECT feature, category, o.category_code AS old_code, n.category_code AS new_code,
        CASE WHEN old_code = new_code THEN 'same' WHEN old_code != new_code THEN 'moved'
            WHEN old_code IS NULL THEN 'added' ELSE 'removed' END AS change_kind,
        coalesce(n_visits, 0) AS n_visits
    FROM model_vocabulary o FULL JOIN ({VOCABULARY_SQL}) n USING (feature, category)"""


def oversample_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the number of synthetic long stays and the balanced class weights before and after oversampling."""
    return oversampling.plan_oversampling(load(spark, sf_dir, "visit_history"))


OVERSAMPLING_PLAN_SQL = """
    SELECT *, n_target - n_visits AS n_synthetic, avg(n_visits) OVER () / n_visits AS weight_before,
        avg(n_target) OVER () / n_target AS weight_after
    FROM (
        SELECT los_class, count(*) AS n_visits, if(los_class = 2, 5 * count(*) // 2, count(*)) AS n_target
        FROM visit_history GROUP BY 1)"""


def minority_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each long stay's five nearest neighbors within the long-stay class."""
    return (
        find_nearest_neighbors(_load_long_stays(spark, sf_dir)).pairs().drop("set_no")
    )


def approx_minority_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors among long stays, guaranteed exact for at least 92% of the stays."""
    return (
        find_nearest_neighbors(_load_long_stays(spark, sf_dir), unproven_share=0.08)
        .pairs()
        .drop("set_no")
    )


def oversample_long_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Oversample the long-stay class to 2.5 times its size and return all original and synthetic visits."""
    return oversampling.oversample(load(spark, sf_dir, "visit_history"))


def oversample_to_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Oversample every class to the majority class size, using two numeric and four categorical features."""
    numeric_cols = ("age", "admit_hour")
    categorical_cols = ("chapter", "ward", "care_type", "arrival_mode")
    return training.oversample_visits(
        spark, _get_visits_path(sf_dir), numeric_cols, categorical_cols
    )


def patient_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point-in-time features for each visit from the patient's prior stays known at admission."""
    visits = training.add_patient_history(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "history-features")
    )
    return visits.select("visit_id", "patient_id", *HISTORY_FEATURES)


PATIENT_HISTORY_SQL = """
    WITH known AS (SELECT *, admitted_at + to_days(los + 1) AS known_at FROM visit_history)
    SELECT v.visit_id, v.patient_id, count(k.known_at) AS n_prior, count(*) FILTER (k.los_class = 2) AS n_prior_long,
        coalesce(sum(k.los), 0)::BIGINT AS prior_days,
        first(k.los ORDER BY k.known_at DESC, k.visit_id DESC) AS last_los,
        ((epoch_us(v.admitted_at) - epoch_us(max(k.known_at))) // 86400000000)::INT AS days_since_last
    FROM visit_history v LEFT JOIN known k ON k.patient_id = v.patient_id AND k.known_at <= v.admitted_at
    GROUP BY v.visit_id, v.patient_id, v.admitted_at"""


def resampled_fold_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write five cross-validation splits with oversampled training sets and return their sizes."""
    return training.write_fold_sets(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "folds")
    )


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-weighted random forest on the training set and score all visits."""
    return training.fit_model(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle"), FOREST
    )


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit three-class boosted trees on the training set and score all visits."""
    return training.fit_model(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle"), BOOSTING
    )


def grid_search_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate eight boosting hyperparameter combinations by macro-F1 on five patient-grouped folds."""
    return training.search_settings(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle"), BOOSTING
    )


def grid_search_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate eight random forest hyperparameter combinations by macro-F1 on five patient-grouped folds."""
    return training.search_settings(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle"), FOREST
    )


def train_stay_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune both model families, score all visits with the best model of each, and flag the champion."""
    return training.train_models(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle")
    )


def train_on_chosen_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both model families on one split with the extended and minimal feature lists, and score all visits."""
    split_visits = with_holdout(
        select_features(load(spark, sf_dir, "visit_history"), FEATURE_LISTS["extended"])
    )

    def train(list_name: str) -> DataFrame:
        predictions = training.train_on_split(
            split_visits, make_work_path(spark, "bundle"), FEATURE_LISTS[list_name]
        )
        return predictions.selectExpr(
            "visit_id", f"'{list_name}' AS list_name", "* EXCEPT (visit_id)"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(train, name) for name in FEATURE_LISTS)),
    )


def train_with_patient_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both model families with oversampling and added patient history features, and score all visits."""
    return training.train_with_history(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "bundle")
    )


def oversampling_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all visits using boosted trees fitted with and without oversampling."""
    return experiments.compare_oversampling(
        spark, _get_visits_path(sf_dir), make_work_path(spark, "oversampling")
    )


def out_of_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each visit with a random forest trained on folds that exclude its patient."""
    return experiments.predict_out_of_fold(spark, _get_visits_path(sf_dir))


def backtest_recent_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the latest twelve months with boosted trees fitted on all earlier admissions."""
    return experiments.backtest(spark, _get_visits_path(sf_dir))


def boosting_training_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training loss after each boosting round."""
    return experiments.compute_training_loss(spark, _get_visits_path(sf_dir))


def fit_and_explain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit two models and return ranked Shapley values for each test prediction."""
    return experiments.fit_and_explain(spark, _get_visits_path(sf_dir))


def refresh_leaf_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the stored boosted model's leaf scores on the visit table."""
    return maintenance.refresh_leaves(
        spark, _get_visits_path(sf_dir), sf_dir, make_work_path(spark, "bundle")
    )


def run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run cleaning, training, evaluation and scoring, and return the champion's prediction for each clean visit."""
    lines_path = table_path(sf_dir, "admission_lines")
    uploads_path = table_path(sf_dir, "upload_rows")
    return run_stages(spark, lines_path, uploads_path, make_work_path(spark, "stages"))


def _get_visits_path(sf_dir: str) -> str:
    return table_path(sf_dir, "visit_history")


def _load_long_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "visit_history").filter(f"los_class = {LONG}")
