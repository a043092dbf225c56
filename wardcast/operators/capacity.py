"""Ward load, monthly metrics and the long-stay alert.

Visits are pre-aggregated by ward and month (or day), so windows and joins run only on the aggregates.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import class_counts, named_exprs
from wardcast.functions.labels import month_label
from wardcast.functions.numbers import round_quotient
from wardcast.functions.stays import month_period
from wardcast.schema import CLASS_SUFFIXES, CLASSES, LONG
from wardcast.session import materialize

ALERT_SHARE_THRESHOLD = 0.1
# Number of dates on which a bed is occupied by the longest stay that passes cleaning.
FORECAST_DAYS = 19

_TOTAL_VISITS_SQL = "n_short + n_medium + n_long"


def long_stay_alert(
    n_long: str = "n_long",
    n_visits: str = "n_visits",
    share: float = ALERT_SHARE_THRESHOLD,
) -> Column:
    """Return whether the share of long stays strictly exceeds `share`, using integer arithmetic."""
    threshold = Fraction(str(share))
    return F.expr(
        f"({n_long}) * {threshold.denominator} > ({n_visits}) * {threshold.numerator}"
    )


def with_period(df: DataFrame, timestamp_col: str = "admitted_at") -> DataFrame:
    return df.withColumn("period", month_period(timestamp_col))


def compute_ward_load(visits: DataFrame) -> DataFrame:
    """Count short, medium and long stays and total stay days per admission month and ward. Supports streaming."""
    return (
        with_period(visits)
        .groupBy("period", "ward")
        .agg(*class_counts(), *named_exprs(stay_days="sum(los)"))
    )


def compute_monthly_summary(
    ward_load: DataFrame, alert_share: float = ALERT_SHARE_THRESHOLD
) -> DataFrame:
    """Roll up ward load by month: visit count, mean length of stay, long-stay count and alert flag."""
    monthly_totals = ward_load.groupBy("period").agg(
        *named_exprs(
            n_visits=f"sum({_TOTAL_VISITS_SQL})",
            stay_days="sum(stay_days)",
            n_long="sum(n_long)",
        )
    )
    return monthly_totals.select(
        "period",
        "n_visits",
        round_quotient("stay_days", "n_visits", 1).alias("mean_los"),
        "n_long",
        long_stay_alert(share=alert_share).alias("alert"),
    )


def label_periods(monthly_df: DataFrame) -> DataFrame:
    """Add period_label and is_latest to a DataFrame with one row per month."""
    return monthly_df.withColumns(
        {
            "period_label": month_label("period"),
            "is_latest": F.expr("period = max(period) OVER ()"),
        }
    )


def build_capacity_report(
    visits: DataFrame, alert_share: float = ALERT_SHARE_THRESHOLD
) -> DataFrame:
    """Join each ward's monthly load to that month's summary across all wards."""
    ward_load = materialize(compute_ward_load(visits))
    summary = label_periods(
        compute_monthly_summary(ward_load, alert_share)
    ).withColumnRenamed("n_long", "month_long")
    return ward_load.join(summary, "period").selectExpr(
        "period",
        "period_label",
        "ward",
        "n_short",
        "n_medium",
        "n_long",
        "n_visits AS month_visits",
        "mean_los AS month_mean_los",
        "month_long",
        "alert",
        "is_latest",
    )


def filter_period(visits: DataFrame, period: str | None = None) -> DataFrame:
    """Filter visits to one admission month (the latest by default). The range predicate is pushed down to the scan."""
    period = period or visits.agg(month_period("max(admitted_at)")).first()[0]
    if period is None:
        return visits
    start = f"TIMESTAMP_NTZ '{date.fromisoformat(f'{period}-01')}'"
    return visits.filter(
        f"admitted_at >= {start} AND admitted_at < {start} + INTERVAL 1 MONTH"
    )


def compute_ward_trend(
    visits: DataFrame, alert_share: float = ALERT_SHARE_THRESHOLD
) -> DataFrame:
    """Compute monthly metrics and the month-over-month change in visits per ward, zero-filling empty months."""
    ward_load = materialize(compute_ward_load(visits))
    month_range = ward_load.selectExpr(
        "sequence(date(min(period)), date(max(period)), INTERVAL 1 MONTH)"
    ).scalar()
    calendar = (
        ward_load.select("ward")
        .distinct()
        .select("ward", F.explode(month_range).alias("month"))
    )
    filled = (
        with_period(calendar, "month")
        .join(ward_load, ["ward", "period"], "left")
        .selectExpr(
            "ward", "period", f"{_TOTAL_VISITS_SQL} AS n_visits", "stay_days", "n_long"
        )
        .fillna(0)
    )
    return filled.select(
        "*",
        *named_exprs(long_share="try_divide(n_long, n_visits)"),
        long_stay_alert(share=alert_share).alias("alert"),
        *named_exprs(
            visit_change="n_visits - lag(n_visits) OVER (PARTITION BY ward ORDER BY period)"
        ),
    )


def compute_daily_census(visits: DataFrame) -> DataFrame:
    """Count occupied beds per ward and date. Identical stays are aggregated before being exploded into dates."""
    stay_counts = visits.groupBy(
        "ward", F.to_date("admitted_at").alias("admitted_on"), "los"
    ).agg(*named_exprs(n="count(*)", n_long=f"count_if(los_class = {LONG})"))
    return (
        stay_counts.selectExpr(
            "*", "explode(sequence(0, greatest(los, 1) - 1)) AS night"
        )
        .groupBy("ward", *named_exprs(census_date="date_add(admitted_on, night)"))
        .agg(
            *named_exprs(
                n_beds="sum(n)",
                n_admitted="sum(if(night = 0, n, 0))",
                n_long_beds="sum(n_long)",
            )
        )
    )


def compute_survival_curves(
    visits: DataFrame, n_days: int = FORECAST_DAYS
) -> list[list[float]]:
    """Return the share of visits still occupying a bed, per class and day since admission. Day 0 is always 1.0."""
    grouped = visits.filter(f"los_class IN {CLASSES}").groupBy(
        "los_class", F.expr(f"least(greatest(los, 0), {n_days})")
    )
    histograms = [[0] * (n_days + 1) for _ in CLASSES]
    for los_class, days, count in grouped.count().collect():
        histograms[los_class][days] = count
    return [
        [1.0, *(sum(hist[day + 1 :]) / max(sum(hist), 1) for day in range(1, n_days))]
        for hist in histograms
    ]


def compute_expected_census(
    forecasts: DataFrame, survival_curves: list[list[float]]
) -> DataFrame:
    """Compute expected bed occupancy per ward and date, in total and for long stays.

    Each scored form counts as an admission on its submitted_at date. Its probability of occupying a bed on a later day
    is each class's survival rate, weighted by the form's class probabilities. Forms are aggregated before being
    exploded into dates.
    """
    count_exprs = {f"n_{suffix}": f"sum(p_{suffix})" for suffix in CLASS_SUFFIXES}
    admissions = forecasts.groupBy(
        "ward", F.to_date("submitted_at").alias("admitted_on")
    ).agg(*named_exprs(n="count(*)", **count_exprs))
    beds_by_class = [
        F.col(name) * F.lit(curve)[F.col("day")]
        for name, curve in zip(count_exprs, survival_curves)
    ]
    return (
        admissions.selectExpr(
            "*", f"explode(sequence(0, {len(survival_curves[0]) - 1})) AS day"
        )
        .groupBy("ward", *named_exprs(census_date="date_add(admitted_on, day)"))
        .agg(
            *named_exprs(n_admitted="sum(if(day = 0, n, 0))"),
            F.sum(sum(beds_by_class)).alias("expected_beds"),
            F.sum(beds_by_class[LONG]).alias("expected_long_beds"),
        )
    )


def compute_predicted_ward_load(
    scored_uploads: DataFrame, alert_share: float = ALERT_SHARE_THRESHOLD
) -> DataFrame:
    """Count predicted stays per upload month and ward, and sum the probabilities into expected long stays."""
    return (
        with_period(scored_uploads, "uploaded_at")
        .groupBy("period", "ward")
        .agg(
            *class_counts("predicted_class"),
            *named_exprs(
                expected_long="sum(p_long)", n_unknown="count_if(has_unknown)"
            ),
        )
        .withColumn(
            "alert", long_stay_alert(n_visits=_TOTAL_VISITS_SQL, share=alert_share)
        )
    )


def compute_daily_demand(scored_forms: DataFrame) -> DataFrame:
    """Count predicted stays, invalid forms and neonates per submission date and ward. Supports streaming."""
    return scored_forms.groupBy(
        F.to_date("submitted_at").alias("form_date"), "ward"
    ).agg(
        *named_exprs(n_invalid="count_if(NOT is_valid)"),
        *class_counts("predicted_class"),
        *named_exprs(n_neonates="count_if(is_neonate)"),
    )


def compare_forecasts_to_actuals(visits: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare predicted and actual classes per admission month and ward. Expects at most one forecast per visit_id."""
    return (
        with_period(visits)
        .join(forecasts.select("visit_id", "predicted_class"), "visit_id", "left")
        .groupBy("period", "ward")
        .agg(
            *named_exprs(
                n_visits="count(*)",
                n_forecast="count(predicted_class)",
                n_correct="count_if(predicted_class = los_class)",
                n_predicted_long=f"count_if(predicted_class = {LONG})",
                n_actual_long=f"count_if(predicted_class IS NOT NULL AND los_class = {LONG})",
                n_long_found=f"count_if(predicted_class = {LONG} AND los_class = {LONG})",
            )
        )
    )
