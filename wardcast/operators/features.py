"""Feature selection and feature engineering, including point-in-time features from a patient's prior stays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.functions.stays import stay_days
from wardcast.operators.joins import look_up
from wardcast.schema import (
    CLASSES,
    LONG,
    STANDARD_FEATURES,
    Features,
    quote_identifier,
    require_columns,
)

# Features that can be derived when the visit table lacks them: name -> (source column, SQL expression).
DERIVED_FEATURES = {
    "admit_hour": ("admitted_at", "hour(try_cast(admitted_at AS timestamp_ntz))"),
    "admit_month": ("admitted_at", "month(try_cast(admitted_at AS timestamp_ntz))"),
}
HISTORY_FEATURES = (
    "n_prior",
    "n_prior_long",
    "prior_days",
    "last_los",
    "days_since_last",
)
# A patient with more visits (e.g. a placeholder ID) is a hot key, partitioned by hour instead of run in one task.
MAX_PATIENT_VISITS = 100_000

_HISTORY_AGGREGATES = {
    "n_prior": "sum",
    "n_prior_long": "sum",
    "prior_days": "sum",
    "last_stay": "max",
}


def with_feature_columns(
    df: DataFrame, features: Features, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Derive missing features, then cast numeric features to double (null if invalid) and categorical ones to string.

    Fails fast with an error listing all missing features and `extra_required` columns.
    """
    existing_columns = {name.lower() for name in df.columns}
    for name, (source, sql) in DERIVED_FEATURES.items():
        if (
            name in features.names
            and name not in existing_columns
            and source in existing_columns
        ):
            df = df.withColumn(name, F.expr(sql))
    require_columns(df, (*features.names, *extra_required), "The visit table")
    return df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in features.schema.items()}
    )


def select_features(
    visits: DataFrame,
    features: Features = STANDARD_FEATURES,
    target: str = "los_class",
    keep: Sequence[str] = ("visit_id", "patient_id"),
) -> DataFrame:
    """Select the `keep` columns, the features in order and the target as los_class. Invalid labels raise when read."""
    if target.lower() in map(str.lower, features.names):
        raise ValueError(f"The label {target} cannot be a feature as well")
    df = with_feature_columns(visits, features, (target, *keep))
    label = F.col(quote_identifier(target)).try_cast("double")
    validated = F.when(label.isin(*CLASSES), label).otherwise(
        F.raise_error(f"The label {target} must be 0, 1 or 2")
    )
    return df.select(*keep, *features.names, validated.cast("int").alias("los_class"))


def with_patient_history(
    visits: DataFrame, max_patient_visits: int = MAX_PATIENT_VISITS
) -> DataFrame:
    """Add or replace point-in-time features describing the patient's prior stays as of each admission.

    Since los is rounded down, a stay counts as completed los + 1 days after its admission. This prevents leakage from
    the visit's own stay or from stays still in progress. n_prior, n_prior_long and prior_days count the completed
    stays, the long ones and the total days. last_los and days_since_last describe the most recently completed stay,
    with ties broken by the greatest visit_id, and are null if there is none. Visits with a null patient_id have no
    history.

    Admissions and completions form an event timeline per patient, over which running totals are computed in a single
    shuffle. To limit skew, hot keys are partitioned by hour, with each partition seeded by the totals of earlier hours.
    """
    require_columns(
        visits,
        ("visit_id", "patient_id", "admitted_at", "los", "los_class"),
        "The visit table",
    )
    visit_counts = visits.filter("patient_id IS NOT NULL").groupBy("patient_id").count()
    hot_keys = visit_counts.filter(F.col("count") > max_patient_visits).selectExpr(
        "patient_id", "true AS is_busy"
    )
    nested_visits = visits.drop(*HISTORY_FEATURES).selectExpr(
        "patient_id", "struct(*) AS visit"
    )
    events = _build_history_events(
        look_up(nested_visits, hot_keys, ["patient_id"], "visit.visit_id", how="left")
    )

    by_hour = events.filter("is_busy").groupBy("patient_id", "span")
    prior_window = "PARTITION BY patient_id ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = by_hour.agg(*map(F.expr, _history_window_exprs())).selectExpr(
        "patient_id", "span", *_history_window_exprs(prior_window)
    )
    running_window = "PARTITION BY patient_id, span ORDER BY moment NULLS FIRST, visit IS NOT NULL ROWS UNBOUNDED PRECEDING"
    return (
        events.unionByName(offsets, allowMissingColumns=True)
        .selectExpr("visit", *_history_window_exprs(running_window))
        .filter("visit IS NOT NULL")
        .select(
            "visit.*",
            *HISTORY_FEATURES[:3],
            *named_exprs(last_los="last_stay.los"),
            stay_days("last_stay.moment", "visit.admitted_at").alias("days_since_last"),
        )
    )


def _build_history_events(df: DataFrame) -> DataFrame:
    """Explode each visit into an admission event holding the visit and a completion event incrementing the totals."""
    hour_sql = "bigint(moment - TIMESTAMP_NTZ '0001-01-01') DIV 3600"
    return (
        df.selectExpr("*", "explode(array(false, true)) AS is_known")
        .selectExpr(
            "*",
            "visit.admitted_at + make_dt_interval(if(is_known, visit.los + 1, 0)) AS moment",
        )
        .filter("NOT is_known OR (patient_id IS NOT NULL AND moment IS NOT NULL)")
        .select(
            "patient_id",
            "is_busy",
            "moment",
            *named_exprs(
                span=f"CASE WHEN is_busy THEN {hour_sql} WHEN patient_id IS NULL THEN xxhash64(visit.visit_id) END",
                visit="if(is_known, NULL, visit)",
                n_prior="bigint(is_known)",
                n_prior_long=f"if(is_known AND visit.los_class = {LONG}, 1L, 0L)",
                prior_days="if(is_known, visit.los, 0L)",
                last_stay="if(is_known, struct(moment, visit.visit_id, visit.los), NULL)",
            ),
        )
    )


def _history_window_exprs(window: str | None = None) -> list[str]:
    over_clause = f" OVER ({window})" if window else ""
    return [
        f"{agg_func}({name}){over_clause} AS {name}"
        for name, agg_func in _HISTORY_AGGREGATES.items()
    ]
