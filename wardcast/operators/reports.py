"""Build and flatten the three JSON reports of an evaluation run. Each is an object keyed by model name.

- metrics: accuracy, weighted precision, recall and f1, f1_macro, and per-class metrics under per_kelas.
- confusion: a 3x3 matrix of counts, with actual classes as rows and predicted classes as columns.
- importance: a mapping from feature name to importance.

Any part of a stored report may be malformed. The schemas therefore use VARIANT leaf types, so that
an invalid value becomes null without invalidating the rest of the file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs, with_columns_no_pushdown
from wardcast.functions.labels import CLASS_NAMES
from wardcast.functions.numbers import round_score
from wardcast.operators.metrics import HEADLINE_METRICS, with_metrics
from wardcast.schema import CLASSES, LONG
from wardcast.session import use_default_conf, materialize

PER_CLASS_KEY = "per_kelas"
CLASS_MEASURES = ("precision", "recall", "f1")

_JSON_OBJECT_TYPE = "map<string, variant>"
_MODEL_METRICS_TYPE = f"struct<{', '.join(f'{name}: variant' for name in HEADLINE_METRICS)}, {PER_CLASS_KEY}: {_JSON_OBJECT_TYPE}>"
_CLASS_METRICS_TYPE = (
    "struct<precision: variant, recall: variant, f1: variant, support: variant>"
)
_MATRIX_TYPE = "array<array<variant>>"
_DECIMAL_TYPE = "decimal(38,24)"


def build_metrics_reports(matrices: DataFrame) -> DataFrame:
    """Build one metrics report per run from confusion matrices keyed by run_name and model_name."""
    class_entries = F.transform(
        "classes",
        lambda c: F.struct(
            c["name"],
            F.struct(
                *(round_score(c[name]).alias(name) for name in CLASS_MEASURES),
                c["support"].alias("support"),
            ),
        ),
    )
    model_metrics = with_metrics(matrices).withColumn(
        "f1_macro", round_score("f1_macro")
    )
    value = F.struct(
        *named_exprs(**HEADLINE_METRICS),
        F.map_from_entries(class_entries).alias(PER_CLASS_KEY),
    )
    return _build_json_reports(model_metrics.withColumn("value", value), "metrics")


def build_confusion_reports(matrices: DataFrame) -> DataFrame:
    """Build one confusion report per run from confusion matrices keyed by run_name and model_name."""
    return _build_json_reports(
        matrices.withColumnRenamed("matrix", "value"), "confusion"
    )


def build_importance_reports(importances: DataFrame) -> DataFrame:
    """Build one importance report per run from importances keyed by run_name, model_name and feature."""
    value_sql = (
        "map_from_entries(sort_array(collect_list(struct(feature, importance))))"
    )
    return _build_json_reports(
        importances.groupBy("run_name", "model_name").agg(
            *named_exprs(value=value_sql)
        ),
        "importance",
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Replace json_text with `models`, a map keyed by model name, or null unless the text is a single JSON object.

    `is_current` flags the latest readable file per run and report kind. The functions below take this DataFrame.
    For duplicate JSON keys, the last value is kept. This requires a temporary Spark config, so parsing is eager.
    """
    # The parser stops after the first value. Wrapping the text as [<text>, 0] makes it reject trailing content.
    parse_sql = "try_variant_get(try_parse_json(concat('[', json_text, ',0]')), '$', 'array<variant>')"
    is_single_object = r"size(parsed) = 2 AND json_text RLIKE r'\}\s*+\z'"
    models = F.expr(
        f"if({is_single_object}, {_cast_variant_sql('parsed[0]', _JSON_OBJECT_TYPE)}, NULL)"
    )
    recency_window = Window.partitionBy("run_id", "report_kind").orderBy(
        F.isnull("models"), F.desc("written_at"), F.desc("file_id")
    )
    with use_default_conf(
        files.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            with_columns_no_pushdown(
                files.withColumn("parsed", F.expr(parse_sql)), {"models": models}
            )
            .drop("parsed", "json_text")
            .withColumn(
                "is_current",
                (F.row_number().over(recency_window) == 1) & F.isnotnull("models"),
            )
        )


def find_unreadable_reports(files: DataFrame) -> DataFrame:
    """Return files whose content is null, empty, truncated or otherwise not a single JSON object."""
    return files.filter("models IS NULL").select(
        "file_id", "run_id", "report_kind", "written_at"
    )


def find_runs_without_metrics(files: DataFrame) -> DataFrame:
    """Return runs that have files but no readable metrics report."""
    files_by_run = files.groupBy("run_id")
    run_stats = files_by_run.agg(
        *named_exprs(
            n_files="count(*)",
            usable="bool_or(report_kind = 'metrics' AND models IS NOT NULL)",
        )
    )
    return run_stats.filter("NOT usable").drop("usable")


def get_latest_reports(files: DataFrame, report_kind: str) -> DataFrame:
    """Return each run's latest readable report of the given kind, with one `value` row per run_id and model_name."""
    return (
        _filter_readable_reports(files, report_kind)
        .filter("is_current")
        .selectExpr("run_id", "explode(models) AS (model_name, value)")
    )


def extract_class_metrics(files: DataFrame) -> DataFrame:
    """Extract per-class metrics and model accuracy from all readable metrics reports, including superseded ones."""
    return (
        _filter_readable_reports(files, "metrics")
        .selectExpr("file_id", "run_id", "explode(models) AS (model_name, value)")
        .selectExpr(
            "*", f"{_cast_variant_sql('value', _MODEL_METRICS_TYPE)} AS overall"
        )
        .selectExpr("*", f"explode(overall.{PER_CLASS_KEY}) AS (class_name, entry)")
        .selectExpr(
            "*", f"{_cast_variant_sql('entry', _CLASS_METRICS_TYPE)} AS figures"
        )
        .selectExpr(
            "file_id",
            "run_id",
            "model_name",
            "class_name",
            *(
                f"{_json_number_sql(f'figures.{name}')} AS class_{name}"
                for name in CLASS_MEASURES
            ),
            f"{_json_integer_sql('figures.support')} AS support",
            f"{_json_number_sql('overall.accuracy')} AS accuracy",
        )
    )


def extract_confusion_matrices(files: DataFrame) -> DataFrame:
    """Extract the latest confusion matrix per run and model, dropping any that is not a 3x3 integer matrix."""
    n_classes = len(CLASSES)
    matrix_sql = f"transform({_cast_variant_sql('value', _MATRIX_TYPE)}, cells -> transform(cells, cell -> {_json_integer_sql('cell')}))"
    return (
        get_latest_reports(files, "confusion")
        .selectExpr("run_id", "model_name", f"{matrix_sql} AS matrix")
        .filter(
            f"size(matrix) = {n_classes} AND forall(matrix, cells -> size(cells) = {n_classes})"
        )
        .filter("forall(flatten(matrix), cell -> cell IS NOT NULL)")
    )


def extract_importances(files: DataFrame) -> DataFrame:
    """Extract and rank the latest feature importances per run and model."""
    importance_window = Window.partitionBy("run_id", "model_name").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        get_latest_reports(files, "importance")
        .selectExpr(
            "run_id",
            "model_name",
            f"explode({_cast_variant_sql('value', _JSON_OBJECT_TYPE)}) AS (feature, entry)",
        )
        .selectExpr(
            "run_id",
            "model_name",
            "feature",
            f"{_json_number_sql('entry')} AS importance",
        )
        .filter("importance IS NOT NULL")
        .withColumn("importance_rank", F.row_number().over(importance_window))
    )


def compare_reports(files: DataFrame) -> DataFrame:
    """Return the latest metrics per run and model, joined with confusion matrix totals and the top feature."""
    long_class_sql = _cast_variant_sql(
        f"figures.{PER_CLASS_KEY}['{CLASS_NAMES[LONG]}']", _CLASS_METRICS_TYPE
    )
    headline_metrics = (
        get_latest_reports(files, "metrics")
        .selectExpr(
            "run_id",
            "model_name",
            f"{_cast_variant_sql('value', _MODEL_METRICS_TYPE)} AS figures",
        )
        .selectExpr(
            "run_id",
            "model_name",
            *(
                f"{_round_json_number_sql(f'figures.{name}')} AS {column}"
                for name, column in HEADLINE_METRICS.items()
            ),
            f"{_round_json_number_sql(f'{long_class_sql}.recall', digits=3, factor=100)} AS long_recall_pct",
        )
    )
    totals = extract_confusion_matrices(files).selectExpr(
        "run_id",
        "model_name",
        "aggregate(flatten(matrix), 0L, (n, cell) -> try_add(n, cell)) AS n_rows",
        "aggregate(transform(matrix, (cells, k) -> cells[k]), 0L, (n, cell) -> try_add(n, cell)) AS n_correct",
    )
    top_features = extract_importances(files).filter("importance_rank = 1")
    join_keys = ["run_id", "model_name"]
    return headline_metrics.join(totals, join_keys, "left").join(
        top_features.selectExpr(*join_keys, "feature AS top_feature"), join_keys, "left"
    )


def _build_json_reports(model_values: DataFrame, report_kind: str) -> DataFrame:
    name_comparator = "(a, b) -> CASE WHEN a.model_name < b.model_name THEN -1 ELSE int(a.model_name > b.model_name) END"
    json_sql = f"to_json(map_from_entries(array_sort(collect_list(struct(model_name, value)), {name_comparator})))"
    return model_values.groupBy(*named_exprs(run_id="run_name")).agg(
        *named_exprs(report_kind=f"'{report_kind}'", json_text=json_sql)
    )


def _filter_readable_reports(files: DataFrame, report_kind: str) -> DataFrame:
    return files.filter(F.col("report_kind") == report_kind).filter(
        "models IS NOT NULL"
    )


def _cast_variant_sql(variant: str, data_type: str) -> str:
    return f"try_variant_get({variant}, '$', '{data_type}')"


def _json_number_sql(variant: str, data_type: str = "double") -> str:
    """Build SQL that extracts a JSON number. Other values yield null, including castable strings and booleans."""
    return f"if(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', {_cast_variant_sql(variant, data_type)}, NULL)"


def _json_integer_sql(variant: str) -> str:
    return f"if({_json_number_sql(variant)} % 1 = 0, {_cast_variant_sql(variant, 'bigint')}, NULL)"


def _round_json_number_sql(variant: str, digits: int = 4, factor: int = 1) -> str:
    """Build SQL that rounds a JSON number as an exact decimal, then scales it. Rounding is skipped on overflow."""
    rounded_sql = f"double(bround({_json_number_sql(variant, _DECIMAL_TYPE)}, {digits}) * {factor})"
    return f"coalesce({rounded_sql}, {_json_number_sql(variant)} * {factor})"
