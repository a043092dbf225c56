"""Data quality profiles that show how raw data is parsed and whether a source is degrading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.ages import (
    has_age_units,
    is_neonate,
    parse_age,
    parse_age_lenient,
)
from wardcast.functions.expressions import named_exprs
from wardcast.functions.stays import month_period
from wardcast.functions.text import trim_whitespace
from wardcast.operators.cleaning import normalize_headers
from wardcast.schema import RAW_COLUMNS, SCORING_INPUTS
from wardcast.session import materialize


def profile_age_formats(export: DataFrame) -> DataFrame:
    """Return each distinct age string with its row count and parsed value for training (age) and scoring (scoring_age)."""
    age_text = F.coalesce(trim_whitespace("age_text"), F.lit("")).alias("age_text")
    counts = (
        normalize_headers(export)
        .groupBy(age_text)
        .agg(*named_exprs(n_lines="count(*)"))
    )
    age_format = (
        F.when(F.isnull("age"), "unreadable")
        .when(has_age_units("age_text"), "units")
        .otherwise("number")
    )
    return counts.withColumns(
        {"age": parse_age("age_text"), "scoring_age": parse_age_lenient("age_text")}
    ).select(
        "age_text",
        "n_lines",
        age_format.alias("age_form"),
        "age",
        "scoring_age",
        is_neonate("scoring_age").alias("is_neonate"),
    )


def profile_columns(export: DataFrame) -> DataFrame:
    """Count null, blank and whitespace-padded values per export month and raw column.

    All columns are counted in a single wide aggregation, so only the small result is unpivoted.
    """
    with_lengths = export.withColumns(
        {
            f"{name}_length": F.octet_length(trim_whitespace(name))
            for name in RAW_COLUMNS
        }
    )
    profiles_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(*) AS n_lines,
            count_if({name} IS NULL) AS n_null,
            count_if({name}_length = 0) AS n_blank,
            count_if({name}_length > 0 AND {name}_length < octet_length({name})) AS n_padded
        )""" for name in RAW_COLUMNS)
    return (
        with_lengths.groupBy(month_period("exported_at").alias("export_month"))
        .agg(*named_exprs(profiles=f"array({profiles_sql})"))
        .selectExpr("export_month", "inline(profiles)")
    )


def find_frequent_codes(export: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the diagnosis codes that appear in at least `min_percent` percent of the rows that have a code.

    Codes have bounded cardinality, so partial aggregation shuffles no more data than an approximate sketch
    would, and the counts are exact.
    """
    counts = materialize(
        normalize_headers(export)
        .groupBy(trim_whitespace("diagnosis_code").alias("diagnosis_code"))
        .agg(*named_exprs(n_lines="count(*)"))
    ).filter("diagnosis_code != ''")
    total = counts.agg(F.sum("n_lines")).scalar()
    return counts.filter(F.col("n_lines") * 100 >= total * min_percent)


def preview_uploads(uploads: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first rows of each upload with its total row count. Both join sides are reduced before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("upload_id").orderBy("row_id"))
    first_rows = uploads.withColumn("row_no", row_number).filter(f"row_no <= {n_rows}")
    upload_sizes = uploads.groupBy("upload_id").agg(
        *named_exprs(upload_size="count(*)")
    )
    return first_rows.join(upload_sizes, "upload_id").selectExpr(
        "upload_id", "row_no", "upload_size", "row_id", *SCORING_INPUTS
    )
