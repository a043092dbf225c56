"""Queries that clean the admission export and maintain the visit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.labels import MONTHS
from wardcast.operators import capacity, cleaning, quality
from wardcast.plans import history
from wardcast.plans.cleaning import clean_export, quarantine_lines
from wardcast.queries import sql_fragments as sql
from wardcast.schema import EXPORT_HEADERS, LINE_COLUMNS, RAW_COLUMNS, VISITS
from wardcast.session import make_work_path
from wardcast.sources.tables import load, table_path

_VISIT_COLUMNS = ", ".join(VISITS)


def standardize_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all export lines with trimmed values and standard column names, retaining secondary diagnoses."""
    lines = cleaning.standardize(load(spark, sf_dir, "admission_lines"))
    return lines.selectExpr("source_row", *LINE_COLUMNS, "chapter")


STANDARD_LINES_SQL = f"""
    SELECT source_row, {", ".join(f"{sql.trim(header)} AS {name}" for header, name in EXPORT_HEADERS.items())},
        nullif(upper(left(diagnosis_code, 1)), '') AS chapter
    FROM admission_lines"""


def stay_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's timestamps and length of stay before filtering, for inspecting date errors and outliers."""
    lines = cleaning.with_features(
        cleaning.with_stays(load(spark, sf_dir, "admission_lines"))
    )
    columns = (
        "source_row",
        "admitted_at",
        "discharged_at",
        "los",
        "los_class",
        "period",
        "admit_day",
    )
    return capacity.with_period(lines).selectExpr(*columns)


_PARSED_TIMESTAMPS_SQL = ", ".join(
    f"""CASE WHEN strftime(try_cast({name} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {name}
        THEN try_cast({name} AS TIMESTAMP) END AS {name}"""
    for name in ("admitted_at", "discharged_at")
)
_LINES_WITH_LOS_SQL = f"""(
    SELECT *, floor(date_diff('second', admitted_at, discharged_at) / 86400)::INT AS los,
        CASE WHEN los BETWEEN 0 AND 2 THEN 0 WHEN los BETWEEN 3 AND 5 THEN 1 WHEN los BETWEEN 6 AND 19 THEN 2 END
            AS los_class,
        {sql.month("admitted_at")} AS period,
        ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(admitted_at)] AS admit_day,
        {sql.age("age_text")} AS age
    FROM (SELECT * REPLACE ({_PARSED_TIMESTAMPS_SQL}) FROM ({STANDARD_LINES_SQL})))"""
STAY_LENGTHS_SQL = f"""
    SELECT source_row, admitted_at, discharged_at, los, los_class, period, admit_day FROM {_LINES_WITH_LOS_SQL}"""


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export lines rejected during cleaning, each with the first validation rule it failed."""
    rejected_df = quarantine_lines(
        spark,
        table_path(sf_dir, "admission_lines"),
        make_work_path(spark, "quarantine"),
    )
    return rejected_df.select("source_row", "visit_id", "reason")


_LINES_WITH_REJECT_REASON_SQL = f"""(
    SELECT *, CASE
            WHEN line_fault IS NOT NULL THEN line_fault
            WHEN source_row > min(source_row) OVER (PARTITION BY visit_id, line_fault) THEN 'later_line'
            WHEN ward IS NULL OR care_type IS NULL OR arrival_mode IS NULL THEN 'missing_value'
            WHEN age IS NULL THEN 'bad_age' END AS reason
    FROM (
        SELECT *, CASE
            WHEN coalesce(discharge_status, '') NOT ILIKE '%atas persetujuan medis%' THEN 'status'
            WHEN los IS NULL THEN 'bad_time' WHEN los < 0 THEN 'negative_stay' WHEN los > 19 THEN 'long_stay'
            END AS line_fault
        FROM {_LINES_WITH_LOS_SQL}))"""
REJECTED_LINES_SQL = f"SELECT source_row, visit_id, reason FROM {_LINES_WITH_REJECT_REASON_SQL} WHERE reason IS NOT NULL"


def clean_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw export into one labelled row per visit for training and reporting."""
    return clean_export(
        spark, table_path(sf_dir, "admission_lines"), make_work_path(spark, "clean")
    )


VISITS_WITH_SOURCE_SQL = f"SELECT {_VISIT_COLUMNS}, source_row FROM {_LINES_WITH_REJECT_REASON_SQL} WHERE reason IS NULL"
CLEAN_VISITS_SQL = f"SELECT {_VISIT_COLUMNS} FROM ({VISITS_WITH_SOURCE_SQL})"


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return cleaning.compute_cleaning_funnel(load(spark, sf_dir, "admission_lines"))


CLEANING_FUNNEL_SQL = f"""
    SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped
    FROM (
        SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
            unnest(['loaded', 'status', 'stay', 'first_line', 'complete', 'age']) AS stage,
            unnest([
                count(*), count(*) FILTER (reason IS DISTINCT FROM 'status'), count(*) FILTER (line_fault IS NULL),
                count(*) FILTER (reason IS NULL OR reason IN ('missing_value', 'bad_age')),
                count(*) FILTER (reason IS NULL OR reason = 'bad_age'), count(*) FILTER (reason IS NULL)
            ]) AS n_rows
        FROM {_LINES_WITH_REJECT_REASON_SQL})"""


def first_per_visit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each visit's primary diagnosis line, with the visit's line count and distinct diagnosis count."""
    return cleaning.get_primary_diagnoses(load(spark, sf_dir, "admission_lines"))


PRIMARY_DIAGNOSES_SQL = f"""
    SELECT visit_id, min(source_row) AS source_row, first(diagnosis_code ORDER BY source_row) AS diagnosis_code,
        count(*) AS n_lines, count(DISTINCT nullif(diagnosis_code, '')) AS n_codes, n_codes > 1 AS has_several_codes
    FROM {_LINES_WITH_REJECT_REASON_SQL} WHERE line_fault IS NULL GROUP BY visit_id"""


def parse_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each distinct age string in the export with both the strict training and lenient scoring rules."""
    return quality.profile_age_formats(load(spark, sf_dir, "admission_lines"))


AGE_SPELLINGS_SQL = f"""
    SELECT age_text, n_lines,
        CASE WHEN age IS NULL THEN 'unreadable' WHEN regexp_matches(age_text, '(?i)th|bl|hr') THEN 'units'
            ELSE 'number' END AS age_form,
        age, coalesce(age, 0) AS scoring_age, coalesce(age, 0) < 0.1 AS is_neonate
    FROM (
        SELECT *, {sql.age("age_text")} AS age
        FROM (SELECT coalesce({sql.trim("usia")}, '') AS age_text, count(*) AS n_lines FROM admission_lines GROUP BY 1)
    )"""


def export_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, blank and padded values per export column and month to detect declining source data quality."""
    return quality.profile_columns(load(spark, sf_dir, "admission_lines"))


COLUMN_PROFILE_SQL = f"""
    SELECT export_month, column_name, count(*) AS n_lines, count(*) FILTER (raw IS NULL) AS n_null,
        count(*) FILTER ({sql.trim("raw")} = '') AS n_blank,
        count(*) FILTER ({sql.trim("raw")} NOT IN ('', raw)) AS n_padded
    FROM (
        SELECT {sql.month("exported_at")} AS export_month, unnest({list(RAW_COLUMNS)}) AS column_name,
            unnest([{", ".join(RAW_COLUMNS)}]) AS raw
        FROM admission_lines)
    GROUP BY ALL"""


def approx_frequent_diagnoses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find diagnosis codes that appear on at least 1% of export lines, including secondary diagnoses."""
    return quality.find_frequent_codes(load(spark, sf_dir, "admission_lines"))


FREQUENT_CODES_SQL = f"""
    SELECT diagnosis_code, count(*) AS n_lines FROM ({STANDARD_LINES_SQL}) WHERE diagnosis_code != ''
    GROUP BY 1 QUALIFY 100 * n_lines >= sum(n_lines) OVER ()"""


def raw_ward_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count short, medium and long stays per ward and month directly from the raw export."""
    return capacity.compute_ward_load(
        cleaning.clean_visits(load(spark, sf_dir, "admission_lines"))
    ).drop("stay_days")


RAW_WARD_LOAD_SQL = f"""
    SELECT {sql.month("admitted_at")} AS period, ward, {sql.class_counts()} FROM ({CLEAN_VISITS_SQL}) GROUP BY ALL"""


def capacity_month_view(
    spark: SparkSession, sf_dir: str, period: str = "2025-01"
) -> DataFrame:
    """Return capacity views for the requested and latest months, each built from that month's cleaned visits."""
    output = make_work_path(spark, "clean")
    clean_export(spark, table_path(sf_dir, "admission_lines"), output)
    requested_view, latest_view = (
        history.view_month(spark, f"{output}/visits.parquet", view_period).select(
            F.lit(view_period or "default").alias("request"), "*"
        )
        for view_period in (period, None)
    )
    return requested_view.union(latest_view)


MONTH_VIEWS_SQL = f"""
    WITH visits AS MATERIALIZED (SELECT *, {sql.month("admitted_at")} AS period FROM ({CLEAN_VISITS_SQL})),
    requests(request, period) AS (VALUES ('2025-01', '2025-01'), ('default', (SELECT max(period) FROM visits))),
    wards AS (SELECT period, ward, {sql.class_counts()} FROM visits GROUP BY ALL),
    months AS (
        SELECT period, count(*) AS month_visits, {sql.quotient("sum(los)", "count(*)", 1)} AS month_mean_los,
            count(*) FILTER (los_class = 2) AS month_long, 10 * month_long > month_visits AS alert
        FROM visits GROUP BY period
    )
    SELECT request, period, {list(MONTHS)}[period[6:]::INT] || ' ' || period[:4] AS period_label,
        wards.* EXCLUDE (period), months.* EXCLUDE (period)
    FROM requests JOIN wards USING (period) JOIN months USING (period)"""


def incremental_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cleaned visit table incrementally from the nightly exports."""
    return history.backfill_increments(
        spark, table_path(sf_dir, "admission_lines"), make_work_path(spark, "visits")
    )


VISITS_WITH_EXPORT_SQL = f"""
    SELECT v.*, exported_at FROM ({VISITS_WITH_SOURCE_SQL}) v JOIN admission_lines USING (source_row)"""


def upsert_visit_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the export's cleaned visits into the stored visit table and return it with each row's origin."""
    history_path = make_work_path(spark, "history")
    history.store_history(spark, table_path(sf_dir, "visit_history"), history_path)
    return history.merge_export(
        spark, table_path(sf_dir, "admission_lines"), history_path
    )


MERGED_HISTORY_SQL = f"""
    WITH fresh AS (SELECT * FROM ({CLEAN_VISITS_SQL}) WHERE visit_id IS NOT NULL)
    SELECT *, if(visit_id IN (SELECT visit_id FROM visit_history), 'updated', 'inserted') AS origin FROM fresh
    UNION ALL
    SELECT {_VISIT_COLUMNS}, 'kept' FROM visit_history ANTI JOIN fresh USING (visit_id)"""


def refresh_ward_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored monthly ward load after upserting the export, rewriting only the affected months."""
    history_path = make_work_path(spark, "history")
    report_path = make_work_path(spark, "ward-load")
    history.store_history(spark, table_path(sf_dir, "visit_history"), history_path)
    history.refresh_ward_load(spark, history_path, report_path)
    history.merge_export(spark, table_path(sf_dir, "admission_lines"), history_path)
    return history.refresh_ward_load(spark, history_path, report_path)


REFRESHED_WARD_LOAD_SQL = f"""
    WITH merged AS (SELECT *, {sql.month("admitted_at")} AS period FROM ({MERGED_HISTORY_SQL})),
    touched AS (
        SELECT period FROM merged WHERE origin != 'kept'
        UNION
        SELECT {sql.month("h.admitted_at")} FROM visit_history h JOIN merged USING (visit_id) WHERE origin = 'updated')
    SELECT period, ward, {sql.class_counts()}, period IN (FROM touched) AS refreshed
    FROM merged GROUP BY period, ward"""


def export_visits_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the visit table to CSV, read it back and return monthly summary statistics."""
    return history.export_visits(
        spark, table_path(sf_dir, "visit_history"), make_work_path(spark, "export")
    )


EXPORT_FIGURES_SQL = f"""
    SELECT {sql.month("admitted_at")} AS period, count(*) AS n_visits,
        count(DISTINCT patient_id) FILTER (patient_id != '') AS n_patients,
        min(patient_id) FILTER (patient_id != '') AS first_patient_id, max(admitted_at) AS last_admitted_at,
        sum(los)::BIGINT AS total_los,
        count(*) FILTER (diagnosis_text IS NULL OR diagnosis_text = '') AS n_missing_texts,
        coalesce(sum(length(diagnosis_text)), 0)::BIGINT AS text_length
    FROM visit_history GROUP BY 1"""
