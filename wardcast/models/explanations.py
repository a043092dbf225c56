"""Shapley values for DataFrames, computed once per model grid cell and shared by all rows in that cell."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs, expand_class_columns
from wardcast.functions.numbers import format_decimal
from wardcast.models.bundle import Bundle
from wardcast.models.ensemble import N_CLASSES, Ensemble
from wardcast.models.scoring import (
    PROBABILITY_COLUMNS,
    with_predictions_from_outputs,
    nullify_if_invalid,
)
from wardcast.models.shapley import compute_shapley_values
from wardcast.models.tree_model import TreeModel
from wardcast.operators.encoding import UNSEEN_CODE, Vocabulary, with_form_age
from wardcast.schema import CLASSES, LONG, STANDARD_FEATURES, Features


def compute_class_contributions(
    rows: DataFrame, model: TreeModel, row_key: str = "row_id"
) -> DataFrame:
    """Return one row per encoded row and feature, with the per-class Shapley values and their unit."""
    shapley_df = model.per_cell(
        rows,
        model.features.names,
        row_key,
        lambda df: _with_shapley_values(df, model).drop("totals"),
    )
    return shapley_df.selectExpr(
        row_key, _unpivot_features_sql(model.features, "phi[{position}]", "phi")
    ).select(
        row_key,
        "feature",
        F.lit(model.unit).alias("unit"),
        *expand_class_columns("phi", "phi"),
    )


def compute_feature_importance(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Rank features by mean absolute Shapley value over all rows and classes, rounded to 5 decimals."""
    cells_df = _with_shapley_values(
        model.cells(rows, *named_exprs(n="count(*)")), model
    )
    abs_sum_template = " + ".join(f"abs(phi[{{position}}][{k}])" for k in CLASSES)
    return (
        cells_df.selectExpr(
            "n", _unpivot_features_sql(model.features, abs_sum_template, "weight")
        )
        .groupBy("feature")
        .agg(
            *named_exprs(
                n_rows="sum(n)",
                importance=f"bround(sum(n * weight) / sum(n) / {N_CLASSES}, 5)",
            )
        )
        .selectExpr(
            "feature",
            f"'{model.unit}' AS unit",
            "n_rows",
            "importance",
            "row_number() OVER (ORDER BY importance DESC, feature) AS importance_rank",
        )
    )


def compute_long_stay_drivers(
    rows: DataFrame, model: TreeModel, vocabulary: Vocabulary
) -> DataFrame:
    """Return the mean signed and absolute contribution to the long-stay class of each category code in encoded rows."""
    cells_df = _with_shapley_values(
        model.cells(rows, *named_exprs(n="count(*)")), model
    )
    feature_names = model.features.names
    categorical_cols = model.features.categories
    stack_args = ", ".join(
        f"'{name}', {name}, phi[{feature_names.index(name)}][{LONG}]"
        for name in categorical_cols
    )
    mean_exprs = {
        "mean_contribution": "sum(n * push) / sum(n)",
        "mean_abs_contribution": "sum(n * abs(push)) / sum(n)",
    }
    keys = ["feature", "category_code"]
    return (
        cells_df.selectExpr(
            "n",
            f"stack({len(categorical_cols)}, {stack_args}) AS (feature, category_code, push)",
        )
        .groupBy(*keys)
        .agg(*named_exprs(n_rows="sum(n)", **mean_exprs))
        .join(vocabulary.entries, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(category, string(category_code)) AS category",
            "n_rows",
            *mean_exprs,
        )
    )


def with_reasons(encoded_df: DataFrame, model: TreeModel, row_key: str) -> DataFrame:
    """Add predictions and a `reasons` array to rows encoded by Vocabulary.with_codes.

    The array holds each feature's contribution to the predicted class, sorted by descending absolute value
    with ties broken by feature name.
    """

    def explain_cells(cells_df: DataFrame) -> DataFrame:
        phi_exprs = {
            name: f"phi[{position}][predicted_class]"
            for position, name in enumerate(model.features.names)
        }
        structs_sql = ", ".join(
            f"struct(-abs({expr}) AS rank_key, '{name}' AS feature, {expr} AS contribution)"
            for name, expr in phi_exprs.items()
        )
        reason_sql = (
            "struct(entry.feature AS feature, entry.contribution AS contribution)"
        )
        sorted_reasons_sql = (
            f"transform(sort_array(array({structs_sql})), entry -> {reason_sql})"
        )
        scored_df = with_predictions_from_outputs(
            _with_shapley_values(cells_df, model, model.features.coded), model
        )
        return scored_df.selectExpr(
            "* EXCEPT (totals, phi)", f"{sorted_reasons_sql} AS reasons"
        )

    return model.per_cell(encoded_df, model.features.coded, row_key, explain_cells)


def answer_forms(forms_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Deduplicate forms by form_id and add predictions and reasons, which are null for invalid forms."""
    encoded_df = bundle.vocabulary.with_codes(
        with_form_age(forms_df.dropDuplicates(["form_id"]))
    )
    return nullify_if_invalid(
        with_reasons(encoded_df, bundle.model, "form_id"),
        *PROBABILITY_COLUMNS,
        "predicted_class",
        "reasons",
    )


def explode_reasons(
    explained_df: DataFrame,
    *passthrough_cols: str,
    features: Features = STANDARD_FEATURES,
) -> DataFrame:
    """Explode `reasons` into one row each, captioned with the model's input value, e.g. 'ward = ICU'."""
    return (
        explained_df.select(
            "*",
            *(format_decimal(name).alias(f"{name}_seen") for name in features.numbers),
        )
        .selectExpr("*", "posexplode(reasons) AS (place, reason)")
        .select(
            *passthrough_cols,
            *named_exprs(feature="reason.feature"),
            "predicted_class",
            *named_exprs(
                contribution="reason.contribution",
                raises="reason.contribution > 0",
                contribution_rank="place + 1",
            ),
            _format_reason_label(features).alias("caption"),
        )
    )


def _format_reason_label(features: Features) -> Column:
    value_exprs = {
        name: f"if({name}_code = {UNSEEN_CODE}, '{UNSEEN_CODE}', {name})"
        for name in features.categories
    }
    value_exprs |= {name: f"{name}_seen" for name in features.numbers}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in value_exprs.items()
    )
    return F.expr(
        f"concat(reason.feature, ' = ', CASE reason.feature {when_clauses} END)"
    )


def _with_shapley_values(
    cells_df: DataFrame, model: TreeModel, features: Sequence[str] | None = None
) -> DataFrame:
    """Add the Shapley values as phi[feature][class], and a `totals` array that starts with the summed leaf scores."""
    features = features or model.features.names

    def build_phi_sql(position: int) -> str:
        class_exprs = (
            f"totals[{N_CLASSES + k * len(features) + position}] / {model.divisor}"
            for k in CLASSES
        )
        return f"array({', '.join(class_exprs)})"

    totals_df = model.sum_over_trees(
        cells_df,
        features,
        _compute_outputs_and_shapley_values,
        N_CLASSES * (1 + len(features)),
    )
    return totals_df.selectExpr(
        "*", f"array({', '.join(map(build_phi_sql, range(len(features))))}) AS phi"
    )


def _compute_outputs_and_shapley_values(
    trees: Ensemble, rows: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            trees.outputs(rows),
            compute_shapley_values(trees, rows).reshape(
                len(rows), N_CLASSES * rows.shape[1]
            ),
        ]
    )


def _unpivot_features_sql(
    features: Features, value_template: str, value_col: str
) -> str:
    """Build SQL that unpivots to one row per `feature`, substituting its index for {position} in the template."""
    stack_args = (
        f"'{feature}', {value_template.format(position=position)}"
        for position, feature in enumerate(features.names)
    )
    return f"stack({len(features.names)}, {', '.join(stack_args)}) AS (feature, {value_col})"
