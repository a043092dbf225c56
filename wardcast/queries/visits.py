"""Descriptive queries over the visit history: summary statistics and ward capacity."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.labels import MONTHS
from wardcast.operators import capacity, statistics
from wardcast.plans.history import publish_capacity_report
from wardcast.queries import sql_fragments as sql
from wardcast.session import make_work_path
from wardcast.sources.tables import load, table_path

_VISITS_WITH_PERIOD_SQL = (
    f"(SELECT *, {sql.month('admitted_at')} AS period FROM visit_history)"
)


def stay_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize length of stay across all visits, with counts of perinatal cases, long stays and neonates."""
    return statistics.summarize_stays(load(spark, sf_dir, "visit_history"))


STAY_SUMMARY_SQL = f"""
    SELECT count(*) AS n_visits, {sql.quotient("sum(los)", "count(*)", 2)} AS mean_los, median(los) AS median_los,
        min(los) AS min_los, max(los) AS max_los,
        count(*) FILTER (los = (SELECT max(los) FROM visit_history)) AS n_at_max,
        count(*) FILTER (chapter = 'P') AS n_perinatal, count(*) FILTER (los_class = 2) AS n_long,
        count(*) FILTER (age < 0.1) AS n_neonates
    FROM visit_history"""


def class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of visits in each stay class (short, medium and long)."""
    return statistics.compute_class_shares(load(spark, sf_dir, "visit_history"))


CLASS_SHARES_SQL = f"""
    SELECT los_class, {sql.CLASS_NAME}[los_class + 1] AS class_name, count(*) AS n_visits,
        {sql.quotient("100 * count(*)", "SELECT count(*) FROM visit_history", 2)} AS pct
    FROM visit_history GROUP BY los_class"""


def chapter_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count visits per ICD chapter, with each chapter's title and rank."""
    counts_df = statistics.count_by_chapter(load(spark, sf_dir, "visit_history"))
    enriched_df = statistics.with_chapter_titles(
        counts_df, load(spark, sf_dir, "icd_chapters")
    )
    return enriched_df.select("chapter", "chapter_title", "n_visits", "chapter_rank")


CHAPTER_COUNTS_SQL = """
    SELECT chapter, coalesce(any_value(chapter_title), chapter) AS chapter_title, count(*) AS n_visits,
        rank() OVER (ORDER BY n_visits DESC)::INT AS chapter_rank
    FROM visit_history LEFT JOIN icd_chapters USING (chapter) WHERE chapter IS NOT NULL GROUP BY chapter"""


def top_diagnoses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent primary diagnosis codes."""
    return statistics.get_top_diagnoses(load(spark, sf_dir, "visit_history"))


TOP_DIAGNOSES_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, diagnosis_code)::INT AS code_rank, diagnosis_code,
        count(*) AS n_visits
    FROM visit_history WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code QUALIFY code_rank <= 10"""


def stay_profile_by_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile length of stay by each categorical model feature, such as weekday and ward."""
    return statistics.profile_stays(load(spark, sf_dir, "visit_history"))


STAY_PROFILE_SQL = f"""
    SELECT feature, category, {sql.class_counts()}, avg(los) AS mean_los, median(los) AS median_los
    FROM {sql.unpivot_categories("visit_history")} WHERE category IS NOT NULL GROUP BY ALL"""


def approx_age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate age quantiles per ward and stay class."""
    return statistics.compute_age_quantiles(load(spark, sf_dir, "visit_history"))


def approx_patients_per_ward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return visit counts and approximate distinct patient counts per ward and month, with totals."""
    return statistics.estimate_patients_per_ward(load(spark, sf_dir, "visit_history"))


def monthly_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label, visit count, mean length of stay, long-stay count and alert flag per reporting month."""
    return capacity.label_periods(
        capacity.compute_monthly_summary(
            capacity.compute_ward_load(load(spark, sf_dir, "visit_history"))
        )
    )


MONTHLY_KPIS_SQL = f"""
    SELECT period, count(*) AS n_visits, {sql.quotient("sum(los)", "count(*)", 1)} AS mean_los,
        count(*) FILTER (los_class = 2) AS n_long, 10 * n_long > n_visits AS alert,
        {list(MONTHS)}[period[6:]::INT] || ' ' || period[:4] AS period_label, period = max(period) OVER () AS is_latest
    FROM {_VISITS_WITH_PERIOD_SQL} GROUP BY period"""


def capacity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the capacity report: ward load by stay class, monthly KPIs and the long-stay alert."""
    return publish_capacity_report(
        spark, table_path(sf_dir, "visit_history"), make_work_path(spark, "capacity")
    )


WARD_LOAD_SQL = f"SELECT period, ward, {sql.class_counts()}, sum(los)::BIGINT AS stay_days FROM {_VISITS_WITH_PERIOD_SQL} GROUP BY ALL"
CAPACITY_REPORT_SQL = f"""
    SELECT period, period_label, ward, n_short, n_medium, w.n_long, n_visits AS month_visits,
        mean_los AS month_mean_los, m.n_long AS month_long, alert, is_latest
    FROM ({WARD_LOAD_SQL}) w JOIN ({MONTHLY_KPIS_SQL}) m USING (period)"""


def latest_month_ward_load(
    spark: SparkSession, sf_dir: str, period: str | None = None
) -> DataFrame:
    """Compute each ward's load for one admission month ('yyyy-MM'), defaulting to the latest."""
    return capacity.compute_ward_load(
        capacity.filter_period(load(spark, sf_dir, "visit_history"), period)
    ).drop("stay_days")


LATEST_WARD_LOAD_SQL = f"SELECT * EXCLUDE (stay_days) FROM ({WARD_LOAD_SQL}) QUALIFY period = max(period) OVER ()"


def ward_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ward's monthly trend in admissions, bed days and long-stay share."""
    return capacity.compute_ward_trend(load(spark, sf_dir, "visit_history"))


WARD_TREND_SQL = f"""
    WITH months AS (
        SELECT generate_series(date_trunc('month', min(admitted_at)), max(admitted_at), INTERVAL 1 MONTH)
        FROM visit_history),
    calendar AS (
        SELECT ward, {sql.month("unnest((FROM months))")} AS period FROM (SELECT DISTINCT ward FROM visit_history))
    SELECT ward, period, count(los) AS n_visits, coalesce(sum(los), 0)::BIGINT AS stay_days,
        count(*) FILTER (los_class = 2) AS n_long, n_long / nullif(n_visits, 0) AS long_share,
        10 * n_long > n_visits AS alert,
        n_visits - lag(n_visits) OVER (PARTITION BY ward ORDER BY period) AS visit_change
    FROM calendar LEFT JOIN {_VISITS_WITH_PERIOD_SQL} USING (ward, period) GROUP BY ward, period"""


def daily_ward_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occupied beds per ward and day."""
    return capacity.compute_daily_census(load(spark, sf_dir, "visit_history"))


DAILY_CENSUS_SQL = """
    SELECT ward, admitted_at::DATE + night::INT AS census_date, count(*) AS n_beds,
        count(*) FILTER (night = 0) AS n_admitted, count(*) FILTER (los_class = 2) AS n_long_beds
    FROM (SELECT *, unnest(range(greatest(los, 1))) AS night FROM visit_history) GROUP BY ALL"""
