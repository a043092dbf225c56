"""Jobs that evaluate models, write their JSON reports and compare the reports of past runs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.expressions import class_counts
from wardcast.functions.labels import class_name
from wardcast.models.bundle import IncompleteBundleError, load_models
from wardcast.models.explanations import compute_feature_importance
from wardcast.models.scoring import (
    union_model_results,
    compute_holdout_matrices,
    with_predictions,
)
from wardcast.models.tree_model import TreeModel
from wardcast.operators import metrics, reports
from wardcast.operators.folds import SAMPLE_SIZE, sample_rows
from wardcast.schema import CLASS_SUFFIXES, PREDICTION_LOG, REPORT_FILES
from wardcast.session import materialize, run_concurrently
from wardcast.sources.folder import publish_new_version
from wardcast.sources.reports import (
    add_reports,
    has_reports,
    read_reports,
    replace_reports,
)
from wardcast.sources.tables import (
    conform_to_schema,
    read_holdout,
    read_table,
    write_parquet,
    write_summaries,
)


def evaluate_models(
    spark: SparkSession,
    holdout: str,
    bundle: str,
    output: str,
    run_name: str = "holdout",
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Evaluate every model in a bundle on an encoded holdout set.

    Writes the metrics, confusion and importance reports to `reports/`, plus the `confusion_shares` summary.
    Returns each model's headline metrics with the long-stay warning.
    """
    holdout_df, models = _load_holdout_and_models(spark, holdout, bundle)
    matrices, importances = run_concurrently(
        spark,
        lambda: materialize(
            compute_holdout_matrices(holdout_df, models).withColumn(
                "run_name", F.lit(run_name)
            )
        ),
        lambda: _compute_sampled_importances(holdout_df, models, run_name, sample_size),
    )
    json_reports = (
        reports.build_metrics_reports(matrices),
        reports.build_confusion_reports(matrices),
        reports.build_importance_reports(importances),
    )
    run_concurrently(
        spark,
        lambda: add_reports(reduce(DataFrame.union, json_reports), f"{output}/reports"),
        lambda: write_summaries(
            output,
            confusion_shares=metrics.explode_confusion_cells(matrices, ["model_name"]),
        ),
    )
    return metrics.summarize_evaluation(matrices, ["model_name"])


def estimate_importance(
    spark: SparkSession,
    holdout: str,
    bundle: str,
    output: str,
    run_name: str = "holdout",
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Estimate each model's feature importances from a shared sample of the holdout set.

    Writes the importance report to `reports/`. Returns one row per model and feature.
    """
    holdout_df, models = _load_holdout_and_models(spark, holdout, bundle)
    importances = _compute_sampled_importances(
        holdout_df, models, run_name, sample_size
    )
    add_reports(reports.build_importance_reports(importances), f"{output}/reports")
    return importances.selectExpr(
        "model_name", "feature", "n_rows AS n_sampled", "importance", "importance_rank"
    )


def tune_cutoff(
    spark: SparkSession,
    holdout: str,
    bundle: str,
    min_recall: float = metrics.MIN_LONG_RECALL,
) -> DataFrame:
    """Find the long-stay probability threshold at which each model reaches `min_recall`, and report the trade-off.

    Returns one row per model and threshold, with thresholds in tenths of a percent.
    """
    holdout_df, models = _load_holdout_and_models(spark, holdout, bundle)
    return union_model_results(
        models,
        lambda model: metrics.evaluate_long_stay_cutoffs(
            with_predictions(model.cells(holdout_df, *class_counts()), model),
            min_recall,
        ),
    )


def report_logged_runs(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write a metrics report and a confusion report for every run in a prediction log.

    Overwrites the existing reports in `reports/`. Returns one row per run, model and class, read back from the files.
    """
    matrices = materialize(metrics.compute_logged_test_matrices(_read_log(spark, log)))
    json_reports = reports.build_metrics_reports(matrices).union(
        reports.build_confusion_reports(matrices)
    )
    replace_reports(json_reports, f"{output}/reports")
    files = reports.parse_reports(read_reports(spark, f"{output}/reports"))
    confusion_counts = (
        reports.extract_confusion_matrices(files)
        .selectExpr(
            "run_id", "model_name", "posexplode(matrix) AS (actual_class, cells)"
        )
        .withColumn("class_name", class_name("actual_class"))
    )
    return confusion_counts.join(
        reports.extract_class_metrics(files), ["run_id", "model_name", "class_name"]
    ).selectExpr(
        "run_id AS run_name",
        "model_name",
        "class_name",
        *(f"cells[{k}] AS as_{suffix}" for k, suffix in enumerate(CLASS_SUFFIXES)),
        "support",
        *(f"class_{name}" for name in reports.CLASS_MEASURES),
        "accuracy",
    )


def record_champions(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Select each logged run's champion model by test macro-F1, then save the selection for scoring and return it."""
    champions = metrics.select_champions(
        metrics.compute_logged_test_matrices(_read_log(spark, log))
    )
    with publish_new_version(spark, output) as version:
        return write_parquet(champions, f"{version.path}/champions")


def scan_metric_reports(
    spark: SparkSession, report_files: str, output: str
) -> DataFrame:
    """Flatten stored metrics reports into one row per file, model and class.

    Writes the `unreadable_files` summary.
    """
    files = reports.parse_reports(
        _read_report_files(spark, report_files).filter("report_kind = 'metrics'")
    )
    files = materialize(files.drop("is_current"))
    write_summaries(output, unreadable_files=reports.find_unreadable_reports(files))
    return reports.extract_class_metrics(files).drop("accuracy")


def compare_runs(spark: SparkSession, report_files: str, output: str) -> DataFrame:
    """Combine each evaluation run's three reports into one row per run and model.

    Writes the `unreadable_files` and `runs_without_metrics` summaries.
    """
    files = reports.parse_reports(_read_report_files(spark, report_files))
    write_summaries(
        output,
        unreadable_files=reports.find_unreadable_reports(files),
        runs_without_metrics=reports.find_runs_without_metrics(files),
    )
    return reports.compare_reports(files)


def _compute_sampled_importances(
    df: DataFrame, models: Iterable[TreeModel], run_name: str, sample_size: int
) -> DataFrame:
    sample = materialize(sample_rows(df, size=sample_size))
    importances = union_model_results(
        models, lambda model: compute_feature_importance(sample, model)
    )
    return materialize(importances.withColumn("run_name", F.lit(run_name)))


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(
        read_table(spark, path, "The prediction log"),
        PREDICTION_LOG,
        "The prediction log",
    )


def _read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read reports from a directory written by these jobs, or from a table of raw JSON strings."""
    if has_reports(spark, path):
        return read_reports(spark, path)
    return conform_to_schema(
        read_table(spark, path, "The table of reports"),
        REPORT_FILES,
        "The table of reports",
    )


def _load_holdout_and_models(
    spark: SparkSession, holdout: str, bundle: str
) -> tuple[DataFrame, list[TreeModel]]:
    if not (models := list(load_models(spark, bundle).values())):
        raise IncompleteBundleError(f"There is no model at {bundle}")
    return read_holdout(spark, holdout, models[0].features), models
