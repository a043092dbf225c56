"""Descriptive statistics for cleaned visits.

Length of stay is a low-cardinality integer, so exact medians are computed from value counts without
collecting all of a group's visits in one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.ages import is_neonate
from wardcast.functions.expressions import class_counts, named_exprs
from wardcast.functions.labels import class_name
from wardcast.functions.numbers import round_quotient
from wardcast.functions.stays import month_period
from wardcast.schema import CATEGORIES, LONG

PERINATAL_CHAPTER = "P"
AGE_PERCENTILES = (5, 25, 50, 75, 95)


def unpivot_categories(
    df: DataFrame, *id_columns: str | Column, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Unpivot categorical columns into one (feature, category) row per input row and feature."""
    if not categories:
        return df.select(*id_columns, *named_exprs(feature="''", category="''")).limit(
            0
        )
    return df.unpivot(list(id_columns), list(categories), "feature", "category")


def preaggregate_visits(visits: DataFrame) -> DataFrame:
    """Pre-aggregate visits to the grain the weighted summaries below need. Pass the count `n` as their weight."""
    groups = visits.groupBy(
        "los",
        "los_class",
        "chapter",
        "diagnosis_code",
        is_neonate("age").alias("is_neonate"),
    )
    return groups.agg(*named_exprs(age="min(age)", n="count(*)"))


def summarize_stays(visits: DataFrame, weight: str = "1") -> DataFrame:
    """Return one row of length-of-stay statistics with perinatal, long-stay and neonate counts."""
    counts_by_los = visits.groupBy("los").agg(
        *named_exprs(
            n=f"sum({weight})",
            perinatal=f"sum(if(chapter = '{PERINATAL_CHAPTER}', {weight}, 0))",
        ),
        *named_exprs(long=f"sum(if(los_class = {LONG}, {weight}, 0))"),
        F.sum(F.when(is_neonate("age"), F.expr(weight))).alias("neonates"),
    )
    return counts_by_los.agg(
        *named_exprs(n_visits="zeroifnull(sum(n))"),
        round_quotient("sum(los * n)", "sum(n)", 2).alias("mean_los"),
        *named_exprs(
            median_los="percentile(los, 0.5, n)",
            min_los="min(los)",
            max_los="max(los)",
            n_at_max="zeroifnull(max_by(n, los))",
            n_perinatal="zeroifnull(sum(perinatal))",
            n_long="zeroifnull(sum(long))",
            n_neonates="zeroifnull(sum(neonates))",
        ),
    )


def count_by_class(visits: DataFrame, weight: str = "1") -> DataFrame:
    """Count visits per length-of-stay class."""
    return visits.groupBy("los_class").agg(*named_exprs(n_visits=f"sum({weight})"))


def compute_class_shares(visits: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the count and percentage of visits in each length-of-stay class."""
    share = round_quotient("100 * n_visits", "sum(n_visits) OVER ()", 2)
    return count_by_class(visits, weight).select(
        "los_class",
        class_name("los_class").alias("class_name"),
        "n_visits",
        share.alias("pct"),
    )


def with_chapter_titles(df: DataFrame, chapters: DataFrame) -> DataFrame:
    """Add chapter_title from the lookup table, falling back to the chapter code."""
    return df.join(chapters, "chapter", "left").withColumn(
        "chapter_title", F.coalesce("chapter_title", "chapter")
    )


def count_by_chapter(visits: DataFrame, weight: str = "1") -> DataFrame:
    """Rank diagnosis chapters by visit count. Chapter codes are one character, so the unpartitioned window is small."""
    return (
        visits.filter("chapter IS NOT NULL")
        .groupBy("chapter")
        .agg(*named_exprs(n_visits=f"sum({weight})"))
        .selectExpr("*", "rank() OVER (ORDER BY n_visits DESC) AS chapter_rank")
    )


def get_top_diagnoses(visits: DataFrame, k: int = 10, weight: str = "1") -> DataFrame:
    """Return the k most frequent primary diagnosis codes, breaking ties by code."""
    sort_keys = (F.desc("n_visits"), "diagnosis_code")
    counts = (
        visits.filter("diagnosis_code IS NOT NULL")
        .groupBy("diagnosis_code")
        .agg(*named_exprs(n_visits=f"sum({weight})"))
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        counts.orderBy(*sort_keys)
        .limit(k)
        .select(rank.alias("code_rank"), "diagnosis_code", "n_visits")
    )


def profile_stays(visits: DataFrame) -> DataFrame:
    """Compute class counts and mean and median length of stay for each value of each categorical feature."""
    counts_by_los = (
        unpivot_categories(visits, "los", "los_class")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category", "los", "los_class")
        .agg(*named_exprs(n="count(*)"))
    )
    return counts_by_los.groupBy("feature", "category").agg(
        *class_counts(weight="n"),
        *named_exprs(
            mean_los="sum(los * n) / sum(n)", median_los="percentile(los, 0.5, n)"
        ),
    )


def compute_age_quantiles(
    visits: DataFrame,
    percentiles: Sequence[int] = AGE_PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate age percentiles per ward and class, with a relative rank error of at most 1/accuracy."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        visits.groupBy("ward", "los_class")
        .agg(
            *named_exprs(
                n_visits="count(*)",
                ages=f"percentile_approx(age, array({fractions}), {accuracy})",
            )
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, percentile)",
        )
        .selectExpr("ward", "los_class", "percentile", "n_visits", "ages[place] AS age")
    )


def estimate_patients_per_ward(
    visits: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count visits and estimate distinct patients per ward and month, per ward, per month and overall.

    HyperLogLog sketches are built once per ward and month, then merged for the totals. The default
    precision gives a standard error under 1%.
    """
    # Hash IDs first because the sketch would skip the empty string, which is a valid ID.
    patient_hash_sql = "if(patient_id IS NULL, NULL, xxhash64(patient_id))"
    sketches = visits.groupBy("ward", month_period("admitted_at").alias("period")).agg(
        *named_exprs(
            n="count(*)",
            patients=f"hll_sketch_agg({patient_hash_sql}, {precision_bits})",
        )
    )
    totals = sketches.cube("ward", "period").agg(
        *named_exprs(
            level="int(grouping_id())",
            n_visits="sum(n)",
            n_patients="hll_sketch_estimate(hll_union_agg(patients))",
        )
    )
    return totals.selectExpr(
        "array('ward_month', 'ward', 'month', 'all')[level] AS grain",
        "if(level >= 2, 'ALL', ward) AS ward",
        "if(level % 2 = 1, 'ALL', period) AS period",
        "n_visits",
        "n_patients",
    )
