"""Queries that apply the stored models to uploads and intake forms."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.labels import CLASS_LABELS
from wardcast.models import explanations, scoring
from wardcast.models.bundle import load_bundle, load_vocabulary
from wardcast.models.tree_model import FOREST
from wardcast.operators import capacity, cleaning, encoding, quality
from wardcast.plans.evaluation import record_champions
from wardcast.plans.scoring import (
    answer_forms,
    encode_table,
    forecast_beds,
    score_table,
    score_with_champions,
    swap_model,
    update_scores,
)
from wardcast.plans.training import save_vocabulary
from wardcast.queries import sql_fragments as sql
from wardcast.queries.cleaning import CLEAN_VISITS_SQL
from wardcast.queries.runs import CHAMPIONS_SQL
from wardcast.queries.training import VOCABULARY_SQL
from wardcast.session import make_work_path
from wardcast.sources.tables import load, table_path


def upload_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of each upload with its total row count."""
    return quality.preview_uploads(load(spark, sf_dir, "upload_rows"))


UPLOAD_PREVIEW_SQL = f"""
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY row_id)::INT AS row_no,
        count(*) OVER (PARTITION BY upload_id) AS upload_size, row_id, age_text, {sql.CATEGORY_LIST}
    FROM upload_rows QUALIFY row_no <= 5"""


def encode_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode uploaded rows as the seven numeric model features, flagging defaulted ages and unknown categories."""
    return encode_table(spark, table_path(sf_dir, "upload_rows"), sf_dir)


ENCODED_UPLOADS_SQL = f"""
    SELECT row_id, coalesce(parsed, 0) AS age, {sql.CATEGORY_LIST}, parsed IS NULL AS age_defaulted,
        coalesce(parsed, 0) < 0.1 AS is_neonate, least({sql.CATEGORY_LIST}) = -1 AS has_unknown
    FROM (SELECT row_id, {sql.age("age_text")} AS parsed, {sql.codes("u")} FROM upload_rows u)"""


def encode_with_saved_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a vocabulary on all visits, then reload it to encode the uploaded rows."""
    vocabulary_path = make_work_path(spark, "vocabulary")
    save_vocabulary(spark, table_path(sf_dir, "visit_history"), vocabulary_path)
    return encode_table(spark, table_path(sf_dir, "upload_rows"), vocabulary_path).drop(
        "age_defaulted", "is_neonate"
    )


FRESHLY_ENCODED_UPLOADS_SQL = f"""
    WITH model_vocabulary AS MATERIALIZED ({VOCABULARY_SQL})
    SELECT * EXCLUDE (age_defaulted, is_neonate) FROM ({ENCODED_UPLOADS_SQL})"""


def unknown_category_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of uploaded category values that are missing from the stored vocabulary."""
    return encoding.find_unknown_categories(
        load(spark, sf_dir, "upload_rows"), load_vocabulary(spark, sf_dir)
    )


UNKNOWN_CATEGORIES_SQL = f"""
    SELECT feature, category, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
        min(uploaded_at) AS first_seen_at, max(uploaded_at) AS last_seen_at
    FROM {sql.unpivot_categories("upload_rows")} u ANTI JOIN model_vocabulary USING (feature, category) GROUP BY ALL"""


def score_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score uploaded rows with the active model and return them in the export format."""
    return score_table(
        spark,
        table_path(sf_dir, "upload_rows"),
        sf_dir,
        make_work_path(spark, "scores"),
    )


UPLOAD_PREDICTIONS_SQL = f"""
    SELECT u.*, p.* EXCLUDE (row_id), has_unknown, is_neonate
    FROM upload_rows u JOIN ({ENCODED_UPLOADS_SQL}) e USING (row_id)
        JOIN {sql.predictions(ENCODED_UPLOADS_SQL)} p USING (row_id)"""
SCORED_UPLOADS_SQL = f"""
    SELECT * EXCLUDE (p_short, p_medium, p_long, predicted_class, has_unknown, is_neonate),
        {list(CLASS_LABELS)}[predicted_class + 1] AS prediction, round(100 * p_short, 1) AS pct_short,
        round(100 * p_medium, 1) AS pct_medium, round(100 * p_long, 1) AS pct_long, has_unknown
    FROM ({UPLOAD_PREDICTIONS_SQL})"""


def score_with_champion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each uploaded row with the champion of the latest training run before its upload month."""
    champions_path = make_work_path(spark, "champions")
    record_champions(spark, table_path(sf_dir, "prediction_log"), champions_path)
    return score_with_champions(
        spark,
        champions_path,
        sf_dir,
        table_path(sf_dir, "upload_rows"),
        make_work_path(spark, "scores"),
    )


CHAMPION_SCORES_SQL = f"""
    WITH champions AS (FROM ({CHAMPIONS_SQL}) WHERE model_name IN (SELECT model_name FROM model_nodes)),
    served AS (
        SELECT row_id, upload_id, run_name, coalesce(model_name, 'boosting') AS model_name
        FROM upload_rows ASOF LEFT JOIN champions ON {sql.month("uploaded_at")} > run_name
    ),
    predicted AS (
        SELECT 'boosting' AS model_name, * FROM {sql.predictions(ENCODED_UPLOADS_SQL)}
        UNION ALL SELECT 'forest', * FROM {sql.predictions(ENCODED_UPLOADS_SQL, "forest")}
    )
    SELECT served.*, p_short, p_medium, p_long, predicted_class, has_unknown
    FROM served JOIN predicted USING (row_id, model_name) JOIN ({ENCODED_UPLOADS_SQL}) USING (row_id)"""


def prediction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions per upload and class, with counts of less reliable rows (unknown categories, neonates)."""
    return scoring.count_predictions(
        _load_and_score_uploads(spark, sf_dir), ["upload_id"]
    )


PREDICTION_COUNTS_SQL = f"""
    SELECT upload_id, k AS predicted_class, {sql.CLASS_NAME}[k + 1] AS class_name,
        count(*) FILTER (predicted_class = k) AS n_rows,
        count(*) FILTER (predicted_class = k AND has_unknown) AS n_unknown,
        count(*) FILTER (predicted_class = k AND is_neonate) AS n_neonates
    FROM (SELECT *, unnest([0, 1, 2]) AS k FROM ({UPLOAD_PREDICTIONS_SQL})) GROUP BY upload_id, k"""


def predicted_ward_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each ward's monthly load by stay class from the uploads."""
    return capacity.compute_predicted_ward_load(_load_and_score_uploads(spark, sf_dir))


PREDICTED_WARD_LOAD_SQL = f"""
    SELECT {sql.month("uploaded_at")} AS period, ward, {sql.class_counts("predicted_class")},
        sum(p_long) AS expected_long, count(*) FILTER (has_unknown) AS n_unknown, 10 * n_long > count(*) AS alert
    FROM ({UPLOAD_PREDICTIONS_SQL}) GROUP BY 1, 2"""


def explain_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each uploaded row's prediction with ranked, human-readable feature contributions."""
    bundle = load_bundle(spark, sf_dir)
    encoded = scoring.encode_uploads(load(spark, sf_dir, "upload_rows"), bundle)
    return explanations.explode_reasons(
        explanations.with_reasons(encoded, bundle.model, "row_id"), "row_id"
    )


def rescore_after_model_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore uploads after switching the active model from boosting to forest, flagging changed predictions."""
    uploads_path = table_path(sf_dir, "upload_rows")
    bundle_path = make_work_path(spark, "bundle")
    scores_path = make_work_path(spark, "scores")
    load_bundle(spark, sf_dir).save(bundle_path)
    update_scores(spark, uploads_path, bundle_path, scores_path)
    scores = swap_model(spark, uploads_path, bundle_path, scores_path, FOREST)
    return scores.select(
        "row_id", "model_name", "previous_class", "predicted_class", "p_long", "changed"
    )


SWAPPED_SCORES_SQL = f"""
    SELECT row_id, 'forest' AS model_name, b.predicted_class AS previous_class, f.predicted_class, f.p_long,
        b.predicted_class != f.predicted_class AS changed
    FROM {sql.predictions(ENCODED_UPLOADS_SQL)} b
        JOIN {sql.predictions(ENCODED_UPLOADS_SQL, "forest")} f USING (row_id)"""


def predict_intake_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted class, probabilities, neonate warning and top reason for each intake form."""
    return answer_forms(
        spark,
        table_path(sf_dir, "intake_forms"),
        sf_dir,
        make_work_path(spark, "forms"),
    )


_VALID_FORMS_SQL = f"""
    SELECT form_id AS row_id,
        round(coalesce(age_years, 0) + coalesce(age_months, 0) / 12 + coalesce(age_days, 0) / 365, 4) AS age,
        {sql.codes("f")}
    FROM (SELECT DISTINCT * FROM intake_forms) f
    WHERE coalesce(age_years, 0) BETWEEN 0 AND 120 AND coalesce(age_months, 0) BETWEEN 0 AND 11
        AND coalesce(age_days, 0) BETWEEN 0 AND 30"""
FORM_PREDICTIONS_SQL = f"""
    SELECT f.*, age, predicted_class
    FROM (SELECT DISTINCT * FROM intake_forms) f
        LEFT JOIN (SELECT row_id, age FROM ({_VALID_FORMS_SQL})) v ON form_id = v.row_id
        LEFT JOIN {sql.predictions(_VALID_FORMS_SQL)} p ON form_id = p.row_id"""


def forecast_versus_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the classes predicted at admission with actual stay classes, per month and ward."""
    forecasts = scoring.score_latest_forms(
        load(spark, sf_dir, "intake_forms"), load_bundle(spark, sf_dir)
    )
    return capacity.compare_forecasts_to_actuals(
        cleaning.clean_visits(load(spark, sf_dir, "admission_lines")), forecasts
    )


FORECAST_VERSUS_ACTUAL_SQL = f"""
    WITH latest AS (
        SELECT visit_id, first(predicted_class ORDER BY submitted_at DESC, form_id DESC) AS guess
        FROM ({FORM_PREDICTIONS_SQL}) WHERE age IS NOT NULL GROUP BY visit_id)
    SELECT {sql.month("admitted_at")} AS period, ward, count(*) AS n_visits, count(guess) AS n_forecast,
        count(*) FILTER (guess = los_class) AS n_correct, count(*) FILTER (guess = 2) AS n_predicted_long,
        count(guess) FILTER (los_class = 2) AS n_actual_long,
        count(*) FILTER (guess = 2 AND los_class = 2) AS n_long_found
    FROM ({CLEAN_VISITS_SQL}) LEFT JOIN latest USING (visit_id) GROUP BY ALL"""


def forecast_bed_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast bed occupancy per ward and date from admission-time predictions."""
    forms_path = table_path(sf_dir, "intake_forms")
    visits_path = table_path(sf_dir, "visit_history")
    return forecast_beds(
        spark, forms_path, visits_path, sf_dir, make_work_path(spark, "beds")
    )


BED_FORECAST_SQL = f"""
    WITH kept AS (
        SELECT ward, submitted_at::DATE AS admitted_on, [p_short, p_medium, p_long] AS p
        FROM (SELECT DISTINCT * FROM intake_forms) JOIN {sql.predictions(_VALID_FORMS_SQL)} ON form_id = row_id
        QUALIFY visit_id IS NULL
            OR row_number() OVER (PARTITION BY visit_id ORDER BY submitted_at DESC, form_id DESC) = 1
    ), shares AS (
        SELECT k, d::INT AS day, if(d = 0, 1, coalesce(avg((los > d)::INT), 0)) AS share
        FROM range(3) classes(k) CROSS JOIN range(19) days(d) LEFT JOIN visit_history ON los_class = k GROUP BY k, d
    )
    SELECT ward, admitted_on + day AS census_date, count(*) FILTER (day = 0 AND k = 0) AS n_admitted,
        sum(p[k + 1] * share) AS expected_beds, sum(p[k + 1] * share) FILTER (k = 2) AS expected_long_beds
    FROM kept, shares GROUP BY ALL"""


def _load_and_score_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.score_uploads(
        load(spark, sf_dir, "upload_rows"), load_bundle(spark, sf_dir)
    )
