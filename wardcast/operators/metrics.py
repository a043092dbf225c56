"""Classification metrics.

Predictions are aggregated in a single scan into one 3x3 confusion matrix per group. Metrics are derived
from those matrices, whose rows are actual classes and whose columns are predicted classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.ages import is_neonate
from wardcast.functions.expressions import named_exprs
from wardcast.functions.labels import CLASS_NAMES
from wardcast.functions.numbers import round_quotient, round_score
from wardcast.functions.stays import month_period
from wardcast.schema import CLASSES, LONG

RUN_KEYS = ("run_name", "model_name")
MIN_LONG_RECALL = 0.6
TIEBREAK_MODEL = "boosting"

# Maps the report name of each headline metric to its column name.
HEADLINE_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision_weighted",
    "recall": "recall_weighted",
    "f1": "f1_weighted",
    "f1_macro": "f1_macro",
}


def filter_valid_classes(
    predictions: DataFrame, actual: str = "actual_class"
) -> DataFrame:
    return predictions.filter(f"{actual} IN {CLASSES} AND predicted_class IN {CLASSES}")


def compute_confusion_matrices(
    predictions: DataFrame,
    keys: Sequence[str],
    actual: str = "actual_class",
    weight: str = "1",
) -> DataFrame:
    """Compute one confusion matrix per group, excluding rows where either class is invalid. Supports streaming input."""

    def matrix_row_sql(label: int) -> str:
        cells = (
            f"sum(if({actual} = {label} AND predicted_class = {predicted}, {weight}, 0))"
            for predicted in CLASSES
        )
        return f"array({', '.join(cells)})"

    matrix_sql = f"array({', '.join(map(matrix_row_sql, CLASSES))})"
    return (
        filter_valid_classes(predictions, actual)
        .groupBy(*keys)
        .agg(*named_exprs(matrix=matrix_sql))
    )


def compute_logged_test_matrices(prediction_log: DataFrame) -> DataFrame:
    """Compute the test-split confusion matrix for each run and model in a prediction log."""
    return compute_confusion_matrices(
        prediction_log.filter("split_name = 'test'"), RUN_KEYS
    )


def with_metrics(matrices: DataFrame) -> DataFrame:
    """Add unrounded metrics to each confusion matrix; a zero denominator yields 0.

    `classes` holds each class's name, hits (true positives), support, predicted, precision, recall and f1. Macro
    averages cover the classes that occur as actual or predicted; weighted averages are weighted by support.
    """

    def class_sum_sql(term: str) -> str:
        return f"aggregate(classes, 0D, (total, c) -> total + {term})"

    class_metrics = matrices.selectExpr(
        "*",
        f"""transform(
            transform(matrix, (cells, k) -> struct(
                array{CLASS_NAMES}[k] AS name,
                cells[k] AS hits,
                aggregate(cells, 0L, (n, cell) -> n + cell) AS support,
                aggregate(matrix, 0L, (n, other) -> n + other[k]) AS predicted)),
            c -> struct(
                c.name AS name, c.hits AS hits, c.support AS support, c.predicted AS predicted,
                c.hits / greatest(c.predicted, 1) AS precision,
                c.hits / greatest(c.support, 1) AS recall,
                2 * c.hits / greatest(c.support + c.predicted, 1) AS f1)
        ) AS classes""",
        "aggregate(flatten(matrix), 0L, (n, cell) -> n + cell) AS n_rows",
    )
    n_classes_sql = class_sum_sql("sign(c.support + c.predicted)")
    metric_names = ("precision", "recall", "f1")
    return class_metrics.selectExpr(
        "*",
        f"{class_sum_sql('c.hits')} / greatest(n_rows, 1) AS accuracy",
        *(
            f"{class_sum_sql(f'c.{name} * c.support')} / greatest(n_rows, 1) AS {name}_weighted"
            for name in ("precision", "f1")
        ),
        f"{class_sum_sql('c.hits')} / greatest(n_rows, 1) AS recall_weighted",
        *(
            f"{class_sum_sql(f'c.{name}')} / greatest({n_classes_sql}, 1) AS {name}_macro"
            for name in metric_names
        ),
        f"classes[{LONG}].support AS long_support",
        f"classes[{LONG}].hits AS long_found",
        f"classes[{LONG}].recall AS long_recall",
    )


def explode_confusion_cells(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each matrix into nine rows, each with the cell count n and its share of the actual class."""
    return (
        matrices.selectExpr(*keys, "posexplode(matrix) AS (actual_class, cells)")
        .selectExpr("*", "posexplode(cells) AS (predicted_class, n)")
        .selectExpr(
            *keys,
            "actual_class",
            "predicted_class",
            "n",
            "coalesce(try_divide(n, aggregate(cells, 0D, (total, cell) -> total + cell)), 0D) AS share",
        )
    )


def build_classification_report(
    matrices: DataFrame, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return six report rows per matrix: the three classes, accuracy, and the macro and weighted averages."""
    fields = ("name", "precision", "recall", "f1", "support")
    class_rows_sql = ", ".join(
        f"classes[{label}].{field}" for label in CLASSES for field in fields
    )
    report = with_metrics(matrices).selectExpr(
        *keys,
        f"""stack(6,
            {class_rows_sql},
            'accuracy', NULL, NULL, accuracy, n_rows,
            'macro avg', precision_macro, recall_macro, f1_macro, n_rows,
            'weighted avg', precision_weighted, recall_weighted, f1_weighted, n_rows
        ) AS (line_name, precision_score, recall_score, f1_score, support)""",
    )
    return report.withColumns(
        {
            name: round_score(name)
            for name in ("precision_score", "recall_score", "f1_score")
        }
    )


def rounded_long_recall() -> Column:
    return F.coalesce(round_quotient("long_found", "long_support", 4), F.lit(0.0))


def is_long_recall_below(min_recall: float = MIN_LONG_RECALL) -> Column:
    """Check whether the rounded long-stay recall is below the minimum required for capacity planning."""
    return rounded_long_recall() < min_recall


def check_long_recall(
    matrices: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    min_recall: float = MIN_LONG_RECALL,
) -> DataFrame:
    """Return each matrix's long-stay recall as a fraction and a percentage, with a low-recall warning flag."""
    recall = rounded_long_recall()
    return with_metrics(matrices).select(
        *keys,
        "long_support",
        "long_found",
        recall.alias("long_recall"),
        F.bround(recall.cast("decimal(5,4)") * 100, 1)
        .cast("double")
        .alias("long_recall_pct"),
        (recall < min_recall).alias("warning"),
    )


def summarize_evaluation(
    matrices: DataFrame, keys: Sequence[str], min_recall: float = MIN_LONG_RECALL
) -> DataFrame:
    """Return each matrix's headline metrics and long-stay recall warning, rounded as in the metrics report."""
    return with_metrics(matrices).select(
        *keys,
        "n_rows",
        "accuracy",
        "precision_weighted",
        "recall_weighted",
        "f1_weighted",
        round_score("f1_macro").alias("f1_macro"),
        rounded_long_recall().alias("long_recall"),
        "long_support",
        is_long_recall_below(min_recall).alias("recall_warning"),
    )


def compare_models(
    matrices: DataFrame, models: Sequence[str] = ("boosting", "forest")
) -> DataFrame:
    """Pivot the headline metrics into one row per run and metric, with one column per model."""
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in HEADLINE_METRICS.items()
    )
    return (
        with_metrics(matrices)
        .selectExpr(
            *RUN_KEYS,
            f"stack({len(HEADLINE_METRICS)}, {stack_args}) AS (metric, score)",
        )
        .withColumn("score", round_score("score"))
        .groupBy("run_name", "metric")
        .agg(
            *(
                F.max(F.when(F.col("model_name") == model, F.col("score"))).alias(model)
                for model in models
            )
        )
    )


def compute_overfit_gap(
    matrices: DataFrame, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute train minus test accuracy and macro-F1 from matrices grouped by the keys and split_name."""
    agg_exprs = {
        f"{split}_{name}": f"max(if(split_name = '{split}', {column}, NULL))"
        for split in ("train", "test")
        for name, column in (("accuracy", "accuracy"), ("f1", "f1_macro"))
    }
    return (
        with_metrics(matrices.filter("split_name IN ('train', 'test')"))
        .groupBy(*keys)
        .agg(*named_exprs(**agg_exprs))
        .selectExpr(
            *keys,
            "train_accuracy",
            "test_accuracy",
            "train_accuracy - test_accuracy AS accuracy_gap",
            "train_f1",
            "test_f1",
            "train_f1 - test_f1 AS f1_gap",
        )
    )


def evaluate_long_stay_cutoffs(
    class_counts: DataFrame, min_recall: float = MIN_LONG_RECALL
) -> DataFrame:
    """Compute long-stay precision and recall at each p_long cutoff from 0 to 1000 permille, given class counts by p_long.

    `is_chosen` marks the highest cutoff whose rounded long-stay recall meets the minimum. Rows are binned by the
    highest cutoff they reach, so the cumulative sums run over 1,001 rows regardless of input size.
    """
    floor_permille_sql = "int(floor(p_long * 1000))"
    binned = class_counts.selectExpr(
        f"least({floor_permille_sql} + int(p_long >= ({floor_permille_sql} + 1) / 1000 - 1e-9), 1000) AS cutoff_permille",
        "n_short + n_medium + n_long AS n",
        "n_long",
    )
    all_cutoffs = class_counts.sparkSession.range(1001, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L"
    )
    histogram = (
        binned.union(all_cutoffs)
        .groupBy("cutoff_permille")
        .agg(*named_exprs(n="sum(n)", n_long="sum(n_long)"))
    )
    cumulative = histogram.selectExpr(
        "cutoff_permille",
        "sum(n) OVER (ORDER BY cutoff_permille DESC) AS n_flagged",
        "sum(n_long) OVER (ORDER BY cutoff_permille DESC) AS long_found",
        "sum(n_long) OVER () AS long_support",
    )
    return cumulative.withColumn(
        "reported_recall", round_quotient("long_found", "long_support", 4)
    ).selectExpr(
        *cumulative.columns,
        "zeroifnull(try_divide(long_found, n_flagged)) AS long_precision",
        "zeroifnull(try_divide(long_found, long_support)) AS long_recall",
        f"cutoff_permille <=> max(if(reported_recall >= {min_recall}D, cutoff_permille, NULL)) OVER () AS is_chosen",
    )


def select_champions(matrices: DataFrame) -> DataFrame:
    """Select the model with the highest macro-F1 per run. Ties prefer boosting, then the first name alphabetically."""
    run_window = Window.partitionBy("run_name")
    # Round before ranking: floating-point summation order can make equal scores differ in the last bit.
    rank_window = run_window.orderBy(
        round_score("f1_macro", 14).desc(),
        F.col("model_name") != TIEBREAK_MODEL,
        "model_name",
    )
    return (
        with_metrics(matrices)
        .withColumns(
            {
                "n_models": F.count("*").over(run_window),
                "place": F.row_number().over(rank_window),
            }
        )
        .filter("place = 1")
        .select(*RUN_KEYS, "f1_macro", "n_models")
    )


def compute_metrics_by_group(prediction_log: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute test accuracy and long-stay recall per ward, chapter, admission month and age group.

    The log is pre-aggregated per visit so that a visit with many log entries cannot skew the join.
    """
    count_exprs = {
        "n_rows": "count(*)",
        "n_correct": "count_if(predicted_class = actual_class)",
        "long_support": f"count_if(actual_class = {LONG})",
        "long_found": f"count_if(actual_class = {LONG} AND predicted_class = {LONG})",
    }
    test_predictions = filter_valid_classes(
        prediction_log.filter("split_name = 'test'")
    )
    visit_counts = test_predictions.groupBy("visit_id", *RUN_KEYS).agg(
        *named_exprs(**count_exprs)
    )
    visit_groups = visits.select(
        "visit_id",
        "ward",
        "chapter",
        month_period("admitted_at").alias("period"),
        F.when(is_neonate("age"), "neonate").otherwise("other").alias("age"),
    )
    keys = (*RUN_KEYS, "group_kind", "group_value")
    return (
        visit_counts.join(visit_groups, "visit_id")
        .unpivot(
            [*RUN_KEYS, *count_exprs],
            ["ward", "chapter", "period", "age"],
            "group_kind",
            "group_value",
        )
        .filter("group_value IS NOT NULL")
        .groupBy(*keys)
        .agg(*named_exprs(**{name: f"sum({name})" for name in count_exprs}))
        .selectExpr(
            *keys,
            "n_rows",
            "n_correct / n_rows AS accuracy",
            "long_support",
            "long_found / greatest(long_support, 1) AS long_recall",
        )
    )
