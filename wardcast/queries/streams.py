"""Queries that replay stored tables through the streaming jobs and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.models.bundle import load_bundle
from wardcast.queries import sql_fragments as sql
from wardcast.queries.cleaning import CLEAN_VISITS_SQL, VISITS_WITH_SOURCE_SQL
from wardcast.queries.runs import TEST_METRICS_SQL
from wardcast.queries.scoring import FORM_PREDICTIONS_SQL, UPLOAD_PREDICTIONS_SQL
from wardcast.queries.visits import WARD_LOAD_SQL
from wardcast.session import make_work_path
from wardcast.sources.inbox import restore_inbox
from wardcast.sources.monthly import MonthlyTable
from wardcast.sources.tables import load
from wardcast.streaming import admissions, predictions
from wardcast.streaming.runner import REPLAY_BATCHES, replay_table


def stream_clean_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one clean row per visit from a stream of admission lines."""
    output_path = make_work_path(spark, "visits")
    admissions.maintain_visits(
        replay_table(spark, sf_dir, "admission_lines"), output_path
    ).awaitTermination()
    return admissions.read_stored_visits(spark, output_path)


STREAMED_VISITS_SQL = VISITS_WITH_SOURCE_SQL


def stream_long_stay_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update monthly statistics and raise or clear long-stay alerts from a stream of admission lines."""
    output_path = make_work_path(spark, "alerts")
    admissions.maintain_alerts(
        replay_table(spark, sf_dir, "admission_lines"), output_path
    ).awaitTermination()
    return MonthlyTable(spark, f"{output_path}/alerts").read()


LONG_STAY_ALERTS_SQL = f"""
    SELECT {sql.month("admitted_at")} AS period, count(*) AS n_visits,
        {sql.quotient("sum(los)", "count(*)", 1)} AS mean_los, count(*) FILTER (los_class = 2) AS n_long,
        10 * n_long > n_visits AS alert
    FROM ({CLEAN_VISITS_SQL}) GROUP BY 1"""


def stream_ward_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the monthly ward load from a stream of clean visits."""
    output_path = make_work_path(spark, "ward-load")
    admissions.maintain_ward_load(
        replay_table(spark, sf_dir, "visit_history"), output_path
    ).awaitTermination()
    return MonthlyTable(spark, f"{output_path}/ward_load").read()


STREAMED_WARD_LOAD_SQL = WARD_LOAD_SQL


def stream_workbook_inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest admission workbooks from a watched directory and count files and lines per month of receipt."""
    inbox_path = make_work_path(spark, "inbox")
    output_path = make_work_path(spark, "workbooks")
    n_files = restore_inbox(load(spark, sf_dir, "export_files"), inbox_path)
    files_per_batch = max(n_files // REPLAY_BATCHES, 1)
    admissions.load_workbooks(
        spark, inbox_path, output_path, files_per_batch=files_per_batch
    ).awaitTermination()
    return admissions.build_inbox_report(
        admissions.read_loaded_workbooks(spark, output_path)
    )


def stream_score_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of uploaded rows with the active model and append the results."""
    output_path = make_work_path(spark, "scores")
    uploads = replay_table(spark, sf_dir, "upload_rows")
    predictions.append_scores(
        uploads, load_bundle(spark, sf_dir), output_path
    ).awaitTermination()
    return spark.read.parquet(f"{output_path}/scores").drop("batch_no")


UPLOAD_SCORES_SQL = f"""
    SELECT row_id, upload_id, p_short, p_medium, p_long, predicted_class, has_unknown, is_neonate
    FROM ({UPLOAD_PREDICTIONS_SQL})"""


def stream_daily_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predicted short, medium and long stays per ward and day from a stream of intake forms."""
    forms = replay_table(spark, sf_dir, "intake_forms")
    output_path = make_work_path(spark, "demand")
    predictions.maintain_daily_demand(
        forms, load_bundle(spark, sf_dir), output_path
    ).awaitTermination()
    return MonthlyTable(spark, f"{output_path}/daily_demand").read().drop("period")


DAILY_DEMAND_SQL = f"""
    SELECT submitted_at::DATE AS form_date, ward, count(*) FILTER (age IS NULL) AS n_invalid,
        {sql.class_counts("predicted_class")}, count(*) FILTER (age < 0.1) AS n_neonates
    FROM ({FORM_PREDICTIONS_SQL}) GROUP BY ALL"""


def stream_forecast_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join admission-time predictions to actual stays from streams of intake forms and admission lines."""
    forms = replay_table(spark, sf_dir, "intake_forms")
    lines = replay_table(spark, sf_dir, "admission_lines")
    output_path = make_work_path(spark, "outcomes")
    predictions.match_forecast_outcomes(
        forms, lines, load_bundle(spark, sf_dir), output_path
    ).awaitTermination()
    return predictions.read_stored_outcomes(spark, output_path)


FORECAST_OUTCOMES_SQL = f"""
    SELECT form_id, visit_id, predicted_class, los, los_class, predicted_class = los_class AS is_correct
    FROM ({FORM_PREDICTIONS_SQL}) f JOIN ({CLEAN_VISITS_SQL}) v USING (visit_id) WHERE f.age IS NOT NULL"""


def stream_model_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update accuracy, macro-F1 and the long-stay recall warning from a stream of logged predictions."""
    output_path = make_work_path(spark, "monitor")
    predictions.monitor_models(
        replay_table(spark, sf_dir, "prediction_log"), output_path
    ).awaitTermination()
    return predictions.read_stored_metrics(spark, output_path)


MONITORED_METRICS_SQL = f"""
    SELECT run_name, model_name, n_rows, accuracy, f1_macro, long_recall, reported_recall < 0.6 AS warning
    FROM ({TEST_METRICS_SQL})"""
