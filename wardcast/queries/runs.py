"""Queries that evaluate past training runs using the prediction log and stored JSON reports."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import metrics, reports
from wardcast.operators.metrics import HEADLINE_METRICS, RUN_KEYS
from wardcast.plans import evaluation
from wardcast.queries import sql_fragments as sql
from wardcast.session import make_work_path
from wardcast.sources.tables import load, table_path

_VALID_LOG_SQL = "(FROM prediction_log WHERE actual_class BETWEEN 0 AND 2 AND predicted_class BETWEEN 0 AND 2)"
_TEST_LOG_SQL = f"(FROM {_VALID_LOG_SQL} WHERE split_name = 'test')"


def class_metrics_sql(log: str) -> str:
    """Build DuckDB SQL for per-class metrics by run, model and split."""
    return f"""(
        SELECT run_name, model_name, split_name, k, {sql.CLASS_NAME}[k + 1] AS class_name,
            count(*) FILTER (actual_class = k AND predicted_class = 0) AS as_short,
            count(*) FILTER (actual_class = k AND predicted_class = 1) AS as_medium,
            count(*) FILTER (actual_class = k AND predicted_class = 2) AS as_long,
            count(*) FILTER (actual_class = k AND predicted_class = k) AS hits,
            count(*) FILTER (actual_class = k) AS support, count(*) FILTER (predicted_class = k) AS predicted,
            if(hits = 0, 0, hits / predicted) AS p, if(hits = 0, 0, hits / support) AS r,
            if(hits = 0, 0, 2 * p * r / (p + r)) AS f
        FROM (SELECT *, unnest([0, 1, 2]) AS k FROM {log}) GROUP BY run_name, model_name, split_name, k)"""


def overall_metrics_sql(log: str) -> str:
    """Build DuckDB SQL for aggregate metrics by run, model and split."""
    return f"""(
        SELECT run_name, model_name, split_name, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
            sum(p * support) / n_rows AS precision_weighted, sum(r * support) / n_rows AS recall_weighted,
            sum(f * support) / n_rows AS f1_weighted, avg(p) AS precision_macro, avg(r) AS recall_macro,
            avg(f) AS f1_macro, max(if(k = 2, support, 0)) AS long_support, max(if(k = 2, hits, 0)) AS long_found,
            max(if(k = 2, r, 0)) AS long_recall,
            coalesce({sql.quotient("long_found", "long_support", 4)}, 0) AS reported_recall
        FROM {class_metrics_sql(log)} WHERE support + predicted > 0 GROUP BY run_name, model_name, split_name)"""


TEST_METRICS_SQL = f"FROM {overall_metrics_sql(_TEST_LOG_SQL)}"


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return confusion matrix cells per run and model, as counts and as shares of the actual class."""
    return metrics.explode_confusion_cells(
        _load_test_confusion_matrices(spark, sf_dir), RUN_KEYS
    )


CONFUSION_CELLS_SQL = f"""
    SELECT * EXCLUDE (support), if(support = 0, 0, n / support) AS share
    FROM (
        SELECT run_name, model_name, k AS actual_class, unnest([0, 1, 2]) AS predicted_class,
            unnest([as_short, as_medium, as_long]) AS n, support
        FROM {class_metrics_sql(_TEST_LOG_SQL)})"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class, plus accuracy and the macro and weighted averages."""
    return metrics.build_classification_report(
        _load_test_confusion_matrices(spark, sf_dir)
    )


CLASSIFICATION_REPORT_SQL = f"""
    SELECT run_name, model_name, class_name AS line_name, {sql.score("p")} AS precision_score,
        {sql.score("r")} AS recall_score, {sql.score("f")} AS f1_score, support
    FROM (
        SELECT run_name, model_name, class_name, p, r, f, support FROM {class_metrics_sql(_TEST_LOG_SQL)}
        UNION ALL
        SELECT run_name, model_name, unnest(['accuracy', 'macro avg', 'weighted avg']),
            unnest([NULL, precision_macro, precision_weighted]), unnest([NULL, recall_macro, recall_weighted]),
            unnest([accuracy, f1_macro, f1_weighted]), n_rows
        FROM ({TEST_METRICS_SQL}))"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two model families on five test metrics for each run."""
    return metrics.compare_models(_load_test_confusion_matrices(spark, sf_dir))


MODEL_COMPARISON_SQL = f"""
    SELECT run_name, metric, {sql.score("max(x) FILTER (model_name = 'boosting')")} AS boosting,
        {sql.score("max(x) FILTER (model_name = 'forest')")} AS forest
    FROM (
        SELECT *, unnest({list(HEADLINE_METRICS)}) AS metric, unnest([{", ".join(HEADLINE_METRICS.values())}]) AS x
        FROM ({TEST_METRICS_SQL}))
    GROUP BY run_name, metric"""


def recall_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag models whose long-stay recall is too low for capacity planning."""
    return metrics.check_long_recall(_load_test_confusion_matrices(spark, sf_dir))


RECALL_GATE_SQL = f"""
    SELECT run_name, model_name, long_support, long_found, reported_recall AS long_recall,
        {sql.quotient("round(reported_recall * 10000)", "100", 1)} AS long_recall_pct, reported_recall < 0.6 AS warning
    FROM ({TEST_METRICS_SQL})"""


def overfit_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's train-test gap in accuracy and macro-F1."""
    log = load(spark, sf_dir, "prediction_log")
    return metrics.compute_overfit_gap(
        metrics.compute_confusion_matrices(log, [*RUN_KEYS, "split_name"])
    )


OVERFIT_GAP_SQL = f"""
    WITH measured AS (FROM {overall_metrics_sql(_VALID_LOG_SQL)})
    SELECT run_name, model_name, a.accuracy AS train_accuracy, b.accuracy AS test_accuracy,
        a.accuracy - b.accuracy AS accuracy_gap, a.f1_macro AS train_f1, b.f1_macro AS test_f1,
        a.f1_macro - b.f1_macro AS f1_gap
    FROM (FROM measured WHERE split_name = 'train') a
        FULL JOIN (FROM measured WHERE split_name = 'test') b USING (run_name, model_name)"""


def select_champion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the model to deploy for each run by test macro-F1."""
    return evaluation.record_champions(
        spark, table_path(sf_dir, "prediction_log"), make_work_path(spark, "champions")
    )


CHAMPIONS_SQL = f"""
    SELECT run_name, model_name, f1_macro, count(*) OVER (PARTITION BY run_name) AS n_models FROM ({TEST_METRICS_SQL})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_name ORDER BY round(f1_macro, 13) DESC, model_name != 'boosting', model_name)"""


def metrics_by_patient_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test accuracy and long-stay recall by ward, chapter, month and age group (neonate or other)."""
    return metrics.compute_metrics_by_group(
        load(spark, sf_dir, "prediction_log"), load(spark, sf_dir, "visit_history")
    )


GROUP_METRICS_SQL = f"""
    SELECT run_name, model_name, group_kind, group_value, count(*) AS n_rows,
        avg((actual_class = predicted_class)::INT) AS accuracy, count(*) FILTER (actual_class = 2) AS long_support,
        coalesce(avg((predicted_class = 2)::INT) FILTER (actual_class = 2), 0) AS long_recall
    FROM (
        SELECT *, unnest(['ward', 'chapter', 'period', 'age']) AS group_kind,
            unnest([ward, chapter, {sql.month("admitted_at")}, if(age < 0.1, 'neonate', 'other')]) AS group_value
        FROM {_TEST_LOG_SQL} JOIN visit_history USING (visit_id))
    WHERE group_value IS NOT NULL GROUP BY ALL"""


def write_metric_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write JSON reports for each logged run and read back their per-class metrics."""
    return evaluation.report_logged_runs(
        spark, table_path(sf_dir, "prediction_log"), make_work_path(spark, "reports")
    )


CLASS_METRICS_REPORT_SQL = f"""
    SELECT run_name, model_name, class_name, as_short, as_medium, as_long, support,
        {sql.score("p")} AS class_precision, {sql.score("r")} AS class_recall, {sql.score("f")} AS class_f1, accuracy
    FROM {class_metrics_sql(_TEST_LOG_SQL)} JOIN ({TEST_METRICS_SQL}) USING (run_name, model_name)"""


def _report_models_sql(kind: str, only_current: bool = True) -> str:
    latest_filter = "QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, file_id DESC) = 1"
    return f"""(
        SELECT file_id, run_id, m.key AS model_name, m.value AS report
        FROM (
            SELECT *, if(json_valid(json_text), json_text, NULL) AS document FROM report_files
            WHERE report_kind = '{kind}' AND json_type(document) = 'OBJECT' {latest_filter if only_current else ""}
        ), json_each(document) m)"""


def _json_number_sql(value: str, path: str, kind: str = "DOUBLE") -> str:
    is_number = f"json_type({value}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast(json_extract_string({value}, '{path}') AS {kind}), NULL)"


def _json_rounded_sql(path: str) -> str:
    return sql.quotient(
        f"{_json_number_sql('report', path, 'DECIMAL(20,18)')} * {10**18}",
        str(10**18),
        4,
    )


def report_metrics_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the stored metrics reports into per-class precision, recall, F1 and support."""
    return evaluation.scan_metric_reports(
        spark, table_path(sf_dir, "report_files"), make_work_path(spark, "scan")
    )


STORED_CLASS_METRICS_SQL = f"""
    SELECT file_id, run_id, model_name, c.key AS class_name,
        {_json_number_sql("c.value", "$.precision")} AS class_precision,
        {_json_number_sql("c.value", "$.recall")} AS class_recall, {_json_number_sql("c.value", "$.f1")} AS class_f1,
        {_json_number_sql("c.value", "$.support", "BIGINT")} AS support
    FROM {_report_models_sql("metrics", only_current=False)}, json_each(report, '$.per_kelas') c
    WHERE json_type(report, '$.per_kelas') = 'OBJECT'"""


def report_confusion_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each run's latest confusion report into cells with their share of the actual class."""
    matrices = reports.extract_confusion_matrices(
        _load_parsed_reports(spark, sf_dir, "confusion")
    )
    return metrics.explode_confusion_cells(matrices, ["run_id", "model_name"])


STORED_CONFUSION_SQL = rf"""
    SELECT run_id, model_name, a.key::INT AS actual_class, p.key::INT AS predicted_class, p.value::BIGINT AS n,
        coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, model_name, actual_class), 0), 0) AS share
    FROM (
        FROM {_report_models_sql("confusion")}
        WHERE regexp_full_match(report::TEXT, '\[(,?\[-?\d+,-?\d+,-?\d+\]){{3}}\]')
    ), json_each(report) a, json_each(a.value) p"""


def report_importance_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature importances from each run's latest report, ranked within each model."""
    return reports.extract_importances(
        _load_parsed_reports(spark, sf_dir, "importance")
    )


STORED_IMPORTANCES_SQL = f"""
    SELECT run_id, model_name, f.key AS feature, {_json_number_sql("f.value", "$")} AS importance,
        row_number() OVER (PARTITION BY run_id, model_name ORDER BY importance DESC, feature)::INT AS importance_rank
    FROM {_report_models_sql("importance")}, json_each(report) f
    WHERE json_type(report) = 'OBJECT' AND importance IS NOT NULL"""


def model_comparison_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each evaluation run's three JSON reports into one model comparison table."""
    return evaluation.compare_runs(
        spark, table_path(sf_dir, "report_files"), make_work_path(spark, "comparison")
    )


_LONG_RECALL_SQL = _json_number_sql(
    "report", "$.per_kelas.Panjang.recall", "DECIMAL(20,18)"
)
REPORT_COMPARISON_SQL = f"""
    SELECT run_id, model_name,
        {", ".join(f"{_json_rounded_sql(f'$.{name}')} AS {column}" for name, column in HEADLINE_METRICS.items())},
        {sql.quotient(f"{_LONG_RECALL_SQL} * {10**18}", str(10**16), 1)} AS long_recall_pct, n_rows, n_correct, top_feature
    FROM {_report_models_sql("metrics")}
        LEFT JOIN (
            SELECT run_id, model_name, sum(n)::BIGINT AS n_rows,
                sum(n) FILTER (actual_class = predicted_class)::BIGINT AS n_correct
            FROM ({STORED_CONFUSION_SQL}) GROUP BY ALL) USING (run_id, model_name)
        LEFT JOIN (
            SELECT run_id, model_name, feature AS top_feature FROM ({STORED_IMPORTANCES_SQL}) WHERE importance_rank = 1
        ) USING (run_id, model_name)"""


def _load_test_confusion_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.compute_logged_test_matrices(load(spark, sf_dir, "prediction_log"))


def _load_parsed_reports(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    return reports.parse_reports(
        load(spark, sf_dir, "report_files").filter(f"report_kind = '{kind}'")
    )
