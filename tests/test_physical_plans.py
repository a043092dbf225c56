"""Physical plan checks for properties that query results on small tables cannot reveal."""

import re

import pytest

from wardcast.queries import cleaning, holdout, runs, scoring, training, visits


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.raw_ward_load,
        cleaning.cleaning_funnel,
        cleaning.first_per_visit,
        cleaning.export_column_profile,
        visits.stay_summary,
        visits.stay_profile_by_feature,
        visits.daily_ward_census,
        visits.approx_patients_per_ward,
        runs.classification_report,
        runs.overfit_gap,
    ],
)
def test_reports_scan_once_without_python_udfs_or_joins(spark, small_tables, query):
    plan = get_executed_plan(query(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_cleaning_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, small_tables
):
    plan = get_executed_plan(cleaning.raw_ward_load(spark, small_tables))
    assert re.search(
        r"Exchange hashpartitioning\(visit_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "diagnosa#" not in plan and count_shuffles(plan) == 2


def test_each_timestamp_is_parsed_once(spark, small_tables):
    assert (
        get_executed_plan(cleaning.raw_ward_load(spark, small_tables)).count(
            "as timestamp_ntz)"
        )
        == 2
    )


def test_filters_are_pushed_down_to_scan(spark, small_tables, capsys):
    visits.latest_month_ward_load(spark, small_tables).explain("formatted")
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(admitted_at", capsys.readouterr().out
    )
    runs.confusion_matrix(spark, small_tables).explain("formatted")
    assert re.search(
        r"PushedFilters:.*EqualTo\(split_name,test\)", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [
        training.stratified_group_folds,
        scoring.encode_uploads,
        holdout.score_holdout,
        holdout.shapley_values,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, medium_tables, query):
    plan = get_executed_plan(query(spark, medium_tables))
    assert count_shuffles(plan) == 0 and not re.search("Cartesian|NestedLoop", plan)


def test_scoring_evaluates_python_udf_once(spark, small_tables):
    assert (
        get_executed_plan(scoring.predicted_ward_load(spark, small_tables)).count(
            "tree_totals("
        )
        == 1
    )
