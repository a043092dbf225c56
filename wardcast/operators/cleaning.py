"""Clean and deduplicate the lines of an admission export into one labelled row per visit.

The rules must be applied in this order:

1. A line is *eligible* if its discharge was medically approved and its length of stay is plausible.
2. A visit's first eligible line, which holds the primary diagnosis, is its *primary line*.
3. The visit is *usable* if its primary line has a ward, a care type, an arrival mode and a parseable age.
   Missing or invalid values are never backfilled from later lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.ages import parse_age
from wardcast.functions.expressions import named_exprs, with_columns_no_pushdown
from wardcast.functions.labels import weekday_name
from wardcast.functions.stays import (
    CLASS_BOUNDS,
    parse_timestamp,
    stay_class,
    stay_days,
)
from wardcast.functions.text import (
    WHITE_SPACE,
    contains_phrase,
    icd_chapter,
    trim_whitespace,
)
from wardcast.schema import EXPORT_HEADERS, LINE_COLUMNS, VISITS, MissingColumnsError

INPUT_ORDER = ("source_row",)
FUNNEL_STAGES = ("loaded", "status", "stay", "first_line", "complete", "age")

_DESCRIPTIVE_COLUMNS = (
    "patient_id",
    "sex",
    "diagnosis_code",
    "diagnosis_text",
    "ward",
    "care_type",
    "arrival_mode",
)


@dataclass(frozen=True)
class CleaningRules:
    """Criteria for eligible lines and usable visits. If set, null_token fills null strings so they pass null checks."""

    approval_phrase: str = "Atas Persetujuan Medis"
    max_stay_days: int = 19
    class_bounds: tuple[int, int] = CLASS_BOUNDS
    required: tuple[str, ...] = ("ward", "care_type", "arrival_mode")
    other_time_formats: tuple[str, ...] = ()
    null_token: str | None = None

    def approved(self) -> Column:
        return contains_phrase("discharge_status", self.approval_phrase)

    def plausible_stay(self) -> Column:
        return F.expr(f"los >= 0 AND los <= {self.max_stay_days}")

    def complete(self) -> Column:
        return F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required) or "true"
        )


DEFAULT_RULES = CleaningRules()


def normalize_headers(export: DataFrame) -> DataFrame:
    """Rename the twelve export columns to their standard names, ignoring case and surrounding whitespace."""
    header_map = {header.lower(): name for header, name in EXPORT_HEADERS.items()}
    names = [
        header_map.get(column.strip(WHITE_SPACE).lower(), column)
        for column in export.columns
    ]
    missing = [header for header, name in header_map.items() if name not in names]
    if missing:
        raise MissingColumnsError("The admission export", missing)
    return export.toDF(*names)


def trim_string_columns(
    df: DataFrame, columns: Sequence[str], null_token: str | None = None
) -> DataFrame:
    """Trim the given columns, and fill their nulls with `null_token` if it is set."""
    trimmed = df.withColumns({name: trim_whitespace(name) for name in columns})
    return trimmed if null_token is None else trimmed.fillna(null_token, list(columns))


def standardize(export: DataFrame, null_token: str | None = None) -> DataFrame:
    """Normalize headers, trim values and add the diagnosis chapter. Other columns pass through."""
    lines = trim_string_columns(normalize_headers(export), LINE_COLUMNS, null_token)
    return lines.withColumn("chapter", icd_chapter("diagnosis_code"))


def with_stays(export: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Prepare a raw export for eligibility checks: trim visit_id and status, parse both timestamps and add los."""
    time_cols = ("admitted_at", "discharged_at")
    df = trim_string_columns(
        normalize_headers(export),
        ("visit_id", "discharge_status", *time_cols),
        rules.null_token,
    )
    parsed = with_columns_no_pushdown(
        df,
        {name: parse_timestamp(name, rules.other_time_formats) for name in time_cols},
    )
    return parsed.withColumn("los", stay_days(*time_cols))


def with_features(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trim the descriptive columns of with_stays output, and add age, chapter, admit_day and los_class."""
    trimmed = trim_string_columns(lines, _DESCRIPTIVE_COLUMNS, rules.null_token)
    return with_columns_no_pushdown(
        trimmed, {"age": parse_age("age_text")}
    ).withColumns(
        {
            "chapter": icd_chapter("diagnosis_code"),
            "admit_day": weekday_name("admitted_at"),
            "los_class": F.when(
                rules.plausible_stay(), stay_class("los", rules.class_bounds)
            ),
        }
    )


def filter_eligible_lines(
    export: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply with_stays and keep the lines with an approved discharge and a plausible length of stay."""
    return with_stays(export, rules).filter(rules.approved() & rules.plausible_stay())


def deduplicate_by_visit(
    lines: DataFrame, order_by: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Keep the first line per visit_id. All null IDs are treated as one visit.

    Spark optimizes this filter into a window group limit that also runs before the shuffle, so a
    skewed visit_id shuffles only one line per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy("visit_id").orderBy(*order_by))
    return (
        lines.withColumn("position", row_number).filter("position = 1").drop("position")
    )


def select_primary_lines(
    export: DataFrame,
    order_by: Sequence[str] = INPUT_ORDER,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the primary line of each visit in a raw export, with the visit columns and is_usable."""
    return with_visit_columns(
        deduplicate_by_visit(filter_eligible_lines(export, rules), order_by), rules
    )


def with_visit_columns(
    eligible_lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the visit columns and `is_usable`, which flags lines that would yield a usable visit as its primary line."""
    return with_features(eligible_lines, rules).withColumn(
        "is_usable", rules.complete() & F.isnotnull("age")
    )


def clean_visits(
    export: DataFrame,
    order_by: Sequence[str] = INPUT_ORDER,
    extra_columns: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per usable visit in a raw export: the 14 visit columns and the primary line's `extra_columns`."""
    return (
        select_primary_lines(export, order_by, rules)
        .filter("is_usable")
        .selectExpr(*VISITS, *extra_columns)
    )


def compute_cleaning_funnel(
    export: DataFrame,
    order_by: Sequence[str] = INPUT_ORDER,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows retained and dropped at each cleaning stage in a single scan."""
    is_eligible = F.coalesce(rules.approved() & rules.plausible_stay(), F.lit(False))
    lines = with_features(with_stays(export, rules), rules).withColumns(
        {
            "approved": rules.approved(),
            "eligible": is_eligible,
            "complete": rules.complete(),
        }
    )
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    per_visit = lines.groupBy("eligible", F.expr("if(eligible, visit_id, NULL)")).agg(
        *named_exprs(
            n_lines="count(*)",
            n_approved="count_if(approved)",
            complete=f"min_by(eligible AND complete, {sort_key})",
            usable=f"min_by(eligible AND complete AND age IS NOT NULL, {sort_key})",
        )
    )
    stage_counts = per_visit.selectExpr("""array(
            zeroifnull(sum(n_lines)), zeroifnull(sum(n_approved)), zeroifnull(sum(if(eligible, n_lines, 0))),
            count_if(eligible), count_if(complete), count_if(usable)
        ) AS rows_left""")
    return unpivot_funnel_counts(stage_counts)


def count_line_stages(
    export: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row with the line counts after each of the first three funnel stages."""
    counts = (
        F.count("*"),
        F.count_if(rules.approved()),
        F.count_if(rules.approved() & rules.plausible_stay()),
    )
    return with_stays(export, rules).agg(*counts)


def visit_stage_count_exprs(rules: CleaningRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates over select_primary_lines that count the visits after each of the last three funnel stages."""
    counts = F.count("*"), F.count_if(rules.complete()), F.count_if("is_usable")
    return [count.alias(stage) for count, stage in zip(counts, FUNNEL_STAGES[-3:])]


def unpivot_funnel_counts(stage_counts: DataFrame) -> DataFrame:
    """Unpivot a single row's `rows_left` array of counts into one row per stage."""
    return stage_counts.selectExpr(
        "rows_left", f"posexplode(array{FUNNEL_STAGES}) AS (step, stage)"
    ).selectExpr(
        "step + 1 AS stage_no",
        "stage",
        "rows_left[step] AS n_rows",
        "rows_left[greatest(step - 1, 0)] - rows_left[step] AS n_dropped",
    )


def find_rejected_lines(
    export: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each line dropped by cleaning, with its raw values, trimmed visit_id and the first rule it failed.

    The join to the primary lines uses the unique source_row as its key, which avoids skew on visit_id.
    """
    primary_lines = select_primary_lines(export, rules=rules).select(
        "source_row", "is_usable"
    )
    reason = (
        F.when(~F.coalesce(rules.approved(), F.lit(False)), "status")
        .when(F.isnull("los"), "bad_time")
        .when(F.expr("los < 0"), "negative_stay")
        .when(~rules.plausible_stay(), "long_stay")
        .when(F.isnull("is_usable"), "later_line")
        .when(~rules.complete(), "missing_value")
        .otherwise("bad_age")
    )
    return (
        with_stays(export.selectExpr("*", "struct(*) AS raw"), rules)
        .join(primary_lines, "source_row", "left")
        .filter("is_usable IS NOT TRUE")
        .select("raw.*", "visit_id", reason.alias("reason"))
    )


def get_primary_diagnoses(
    export: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each visit's primary diagnosis code, with its counts of eligible lines and distinct codes."""
    per_code = (
        with_features(filter_eligible_lines(export, rules), rules)
        .groupBy("visit_id", "diagnosis_code")
        .agg(*named_exprs(first_row="min(source_row)", n="count(*)"))
    )
    return (
        per_code.groupBy("visit_id")
        .agg(
            *named_exprs(
                source_row="min(first_row)",
                diagnosis_code="min_by(diagnosis_code, first_row)",
                n_lines="sum(n)",
                n_codes="count_if(diagnosis_code != '')",
            )
        )
        .selectExpr("*", "n_codes > 1 AS has_several_codes")
    )
