"""Experiment jobs that fit models for analysis without saving them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.stays import month_period
from wardcast.models.boosting import fit_boosting
from wardcast.models.diagnostics import compute_loss_by_round
from wardcast.models.explanations import explode_reasons, with_reasons
from wardcast.models.forest import held_out_votes
from wardcast.models.forest_nodes import ForestSetting
from wardcast.models.scoring import (
    PROBABILITY_COLUMNS,
    union_model_results,
    with_predicted_class,
)
from wardcast.models.training_data import OVERSAMPLED, PLAIN, prepare, validation_sets
from wardcast.operators import metrics
from wardcast.operators.folds import N_FOLDS, TEST_FOLD, with_folds, with_holdout
from wardcast.plans.training import (
    TRAINING_COLUMNS,
    fit_both_families,
    predict_visits,
    compute_split_confusion_matrices,
)
from wardcast.schema import DEFAULT_SEED
from wardcast.sources.tables import read_visits, write_summaries


def compare_oversampling(
    spark: SparkSession, visits: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit boosting models with and without oversampling to measure its effect on long-stay detection.

    Writes each variant's test metrics to the `variants` summary. Returns both predictions for every visit.
    """
    split_visits = with_holdout(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    training_data = prepare(split_visits, [PLAIN, OVERSAMPLED], seed)
    encoded = training_data.vocabulary.encode(split_visits)
    matrices = []
    predictions = []
    for variant, model in zip(("plain", "oversampled"), fit_boosting(training_data)):
        matrices.append(
            compute_split_confusion_matrices(training_data, model).withColumn(
                "variant", F.lit(variant)
            )
        )
        predictions.append(
            predict_visits(training_data, model, encoded).withColumn(
                "variant", F.lit(variant)
            )
        )
    test_matrices = reduce(DataFrame.union, matrices).filter("split_name = 'test'")
    write_summaries(
        output, variants=metrics.summarize_evaluation(test_matrices, ["variant"])
    )
    columns = (
        "visit_id",
        "variant",
        "los_class",
        "split_name",
        "p_long",
        "predicted_class",
    )
    return reduce(DataFrame.union, predictions).selectExpr(*columns)


def predict_out_of_fold(
    spark: SparkSession, visits: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold forest predictions for error analysis, with folds grouped by patient to avoid leakage."""
    visits_with_folds = with_folds(
        read_visits(spark, visits, TRAINING_COLUMNS), seed=seed
    )
    training_data = prepare(visits_with_folds, validation_sets(), seed)
    votes = with_predicted_class(
        held_out_votes(training_data, range(N_FOLDS), [ForestSetting()])
    )
    predictions = votes.selectExpr(
        "set_no AS fold", "cell", "los_class", *PROBABILITY_COLUMNS, "predicted_class"
    )
    return training_data.hand_out(
        training_data.vocabulary.encode(visits_with_folds),
        predictions,
        "fold",
        "los_class",
    ).selectExpr(
        "visit_id",
        "patient_id",
        "los_class",
        "fold",
        *PROBABILITY_COLUMNS,
        "predicted_class",
    )


def backtest(
    spark: SparkSession, visits: str, months: int = 12, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a boosting model on older admissions and score the latest months to simulate its use in planning."""
    visits_df = read_visits(spark, visits, (*TRAINING_COLUMNS, "admitted_at"))
    test_start = visits_df.selectExpr(
        f"string(add_months(trunc(date(max(admitted_at)), 'month'), {1 - months}))"
    ).first()[0]
    is_recent = F.col("admitted_at") >= F.lit(test_start).cast("timestamp_ntz")
    training_data = prepare(
        visits_df.withColumn("fold", F.when(is_recent, TEST_FOLD).otherwise(0)),
        [OVERSAMPLED],
        seed,
    )
    predictions = predict_visits(
        training_data,
        fit_boosting(training_data)[0],
        training_data.vocabulary.encode(visits_df.filter(is_recent)),
    )
    return predictions.withColumn("period", month_period("admitted_at")).selectExpr(
        "visit_id", "period", "los_class", *PROBABILITY_COLUMNS, "predicted_class"
    )


def compute_training_loss(spark: SparkSession, visits: str) -> DataFrame:
    """Fit a boosting model on all visits and return the training loss per round to check convergence."""
    training_data = prepare(
        read_visits(spark, visits, TRAINING_COLUMNS).withColumn("fold", F.lit(0)),
        [PLAIN],
    )
    loss_curve = compute_loss_by_round(
        training_data.visit_counts, fit_boosting(training_data)[0], weight="n"
    )
    return loss_curve.selectExpr("round_no", "n_rows AS n_visits", "log_loss")


def fit_and_explain(
    spark: SparkSession, visits: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit both model families on the oversampled training split and explain their predictions for every test visit.

    Returns one row per model, test visit and feature, with its Shapley value for the predicted class.
    """
    split_visits = with_holdout(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    training_data = prepare(split_visits, [OVERSAMPLED], seed)
    test_visits = training_data.vocabulary.with_codes(
        split_visits.filter("split_name = 'test'")
    )
    return union_model_results(
        fit_both_families(training_data),
        lambda model: explode_reasons(
            with_reasons(test_visits, model, "visit_id"), "visit_id", "los_class"
        ).withColumn("unit", F.lit(model.unit)),
    )
