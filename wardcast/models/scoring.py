"""Predictions for encoded rows, uploads and intake forms."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.expressions import (
    class_counts,
    named_exprs,
    expand_class_columns,
)
from wardcast.functions.labels import CLASS_NAMES, class_label
from wardcast.functions.numbers import to_percent
from wardcast.models.bundle import Bundle
from wardcast.models.ensemble import N_CLASSES, Ensemble
from wardcast.models.tree_model import BOOSTING, TreeModel
from wardcast.operators.encoding import with_form_age, with_scoring_age
from wardcast.operators.joins import look_up
from wardcast.operators.metrics import compute_confusion_matrices
from wardcast.schema import CLASS_SUFFIXES, CLASSES, require_columns

PROBABILITY_COLUMNS = tuple(f"p_{suffix}" for suffix in CLASS_SUFFIXES)
PERCENTAGE_COLUMNS = tuple(f"pct_{suffix}" for suffix in CLASS_SUFFIXES)


def union_model_results(
    models: Iterable[TreeModel], result_fn: Callable[[TreeModel], DataFrame]
) -> DataFrame:
    """Apply `result_fn` to each model and union the results, with model_name as the first column."""
    result_dfs = (
        result_fn(model).selectExpr(f"'{model.name}' AS model_name", "*")
        for model in models
    )
    return reduce(DataFrame.unionByName, result_dfs)


def with_predictions(
    df: DataFrame, model: TreeModel, features: Sequence[str] | None = None
) -> DataFrame:
    """Add p_short, p_medium, p_long and predicted_class to encoded rows.

    `features` lists the input columns and defaults to the model's feature names.
    """
    features = features or model.features.names
    require_columns(df, features, "The table to predict")
    return with_predictions_from_outputs(
        model.sum_over_trees(df, features, Ensemble.outputs, N_CLASSES), model
    ).drop("totals")


def score_rows(
    df: DataFrame, bundle: Bundle, model: TreeModel | None = None
) -> DataFrame:
    """Add has_unknown and the predictions of one of a bundle's models, by default the active one.

    The input must contain the bundle's features, with categories as strings. All input columns are preserved.
    """
    require_columns(df, bundle.features.names, "The table to predict")
    encoded_df = bundle.vocabulary.with_codes(df)
    return with_predictions(
        encoded_df, model or bundle.model, bundle.features.coded
    ).drop(*bundle.features.codes)


def with_predictions_from_outputs(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add predictions to rows whose `totals` array starts with the model's summed leaf scores."""
    score_exprs = [f"totals[{k}]" for k in CLASSES]
    if model.name == BOOSTING:
        exp_terms = [
            f"exp({score} - greatest({', '.join(score_exprs)}))"
            for score in score_exprs
        ]
        probability_exprs = [
            f"{term} / ({' + '.join(exp_terms)})" for term in exp_terms
        ]
    else:
        probability_exprs = [f"{score} / {model.divisor}" for score in score_exprs]
    return with_predicted_class(
        df.selectExpr("*", f"array({', '.join(probability_exprs)}) AS probabilities")
    )


def with_predicted_class(df: DataFrame) -> DataFrame:
    """Replace the `probabilities` array with one column per class and predicted_class. Ties go to the lowest class."""
    argmax_sql = "int(array_position(probabilities, array_max(probabilities))) - 1"
    return df.select(
        "*",
        *expand_class_columns("probabilities", "p"),
        *named_exprs(predicted_class=argmax_sql),
    ).drop("probabilities")


def with_readable_prediction(scored_df: DataFrame) -> DataFrame:
    """Add `prediction`, the class label shown to staff, and the three probabilities as percentages."""
    percentages = dict(zip(PERCENTAGE_COLUMNS, map(to_percent, PROBABILITY_COLUMNS)))
    return scored_df.withColumns(
        {"prediction": class_label("predicted_class"), **percentages}
    )


def encode_uploads(uploads_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the age, category codes and flags for imputed or unknown values. Input columns are unchanged."""
    return bundle.vocabulary.with_codes(with_scoring_age(uploads_df))


def score_uploads(uploads_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add features, flags and predictions to uploaded rows."""
    return with_predictions(
        encode_uploads(uploads_df, bundle), bundle.model, bundle.features.coded
    )


def score_by_champion(
    uploads_df: DataFrame, champions_df: DataFrame, bundle: Bundle
) -> DataFrame:
    """Score each uploaded row with the champion (run_name, model_name) of the last run that sorts before its `period`."""
    available_df = champions_df.filter(F.col("model_name").isin(list(bundle.models)))
    # As-of join over one timeline of runs and months, both small. A month sorts before a run of the same name.
    timeline_df = available_df.selectExpr(
        "run_name AS period", "struct(run_name, model_name) AS champion"
    ).unionByName(uploads_df.select("period").distinct(), allowMissingColumns=True)
    serving_df = timeline_df.selectExpr(
        "*", "max(champion) OVER (ORDER BY period, champion IS NOT NULL) AS serving"
    )
    schedule_df = serving_df.filter("champion IS NULL").selectExpr(
        "period",
        "serving.run_name",
        f"coalesce(serving.model_name, '{bundle.active}') AS chosen",
    )
    encoded_df = encode_uploads(
        look_up(uploads_df, schedule_df, ["period"], "row_id"), bundle
    )
    return union_model_results(
        bundle.models.values(),
        lambda model: with_predictions(
            encoded_df.filter(F.col("chosen") == model.name),
            model,
            bundle.features.coded,
        ),
    ).drop("chosen")


def score_forms(forms_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the age, flags and predictions to intake forms. Predictions are null for invalid forms."""
    scored_df = with_predictions(
        bundle.vocabulary.with_codes(with_form_age(forms_df)),
        bundle.model,
        bundle.features.coded,
    )
    return nullify_if_invalid(scored_df, *PROBABILITY_COLUMNS, "predicted_class")


def nullify_if_invalid(forms_df: DataFrame, *columns: str) -> DataFrame:
    return forms_df.withColumns(
        {name: F.expr(f"if(is_valid, {name}, NULL)") for name in columns}
    )


def score_latest_forms(
    forms_df: DataFrame, bundle: Bundle, keep_null_visit_ids: bool = False
) -> DataFrame:
    """Score the latest valid form per visit. With `keep_null_visit_ids`, each form without a visit_id is its own visit."""
    visit_window = Window.partitionBy(
        "visit_id", F.expr("if(visit_id IS NULL, form_id, NULL)")
    )
    latest_first = visit_window.orderBy(F.desc("submitted_at"), F.desc("form_id"))
    valid_df = with_form_age(forms_df).filter(
        f"is_valid AND (visit_id IS NOT NULL OR {keep_null_visit_ids})"
    )
    return score_forms(
        valid_df.withColumn("place", F.row_number().over(latest_first)).filter(
            "place = 1"
        ),
        bundle,
    ).drop("place")


def count_predictions(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and class, along with the less reliable predictions (unknown categories, neonates)."""
    count_structs = (f"""struct(
            {k} AS predicted_class, '{name}' AS class_name, count_if(predicted_class = {k}) AS n_rows,
            count_if(predicted_class = {k} AND has_unknown) AS n_unknown,
            count_if(predicted_class = {k} AND is_neonate) AS n_neonates
        )""" for k, name in enumerate(CLASS_NAMES))
    return (
        scored_df.groupBy(*keys)
        .agg(*named_exprs(counts=f"array({', '.join(count_structs)})"))
        .selectExpr(*keys, "inline(counts)")
    )


def compute_holdout_matrices(
    holdout_df: DataFrame, models: Iterable[TreeModel]
) -> DataFrame:
    """Compute each model's confusion matrix on encoded, labelled rows, scoring each grid cell only once."""

    def score_cells(model: TreeModel) -> DataFrame:
        scored_df = with_predictions(model.cells(holdout_df, *class_counts()), model)
        return scored_df.selectExpr(
            "predicted_class",
            "posexplode(array(n_short, n_medium, n_long)) AS (los_class, n)",
        )

    return compute_confusion_matrices(
        union_model_results(models, score_cells),
        ["model_name"],
        actual="los_class",
        weight="n",
    )
