"""Tests for approximate statistics, checked against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import stored
from wardcast.operators.statistics import estimate_patients_per_ward
from wardcast.queries import visits

parametrize_tables = pytest.mark.parametrize(
    "tables", ["medium_tables", "awkward_tables"]
)


@parametrize_tables
def test_age_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ages_by_group = defaultdict(list)
    for row in stored(data_dir, "visit_history"):
        ages_by_group[row["ward"], row["los_class"]].append(row["age"])
    estimates = visits.approx_age_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(ages_by_group)
    for estimate in estimates:
        ages = sorted(ages_by_group[estimate.ward, estimate.los_class])
        ranks = range(
            bisect_left(ages, estimate.age) + 1, bisect_right(ages, estimate.age) + 1
        )
        assert estimate.n_visits == len(ages)
        assert (
            min(abs(rank - len(ages) * estimate.percentile / 100) for rank in ranks)
            <= len(ages) / 100 + 1
        )


@parametrize_tables
def test_counts_distinct_patients_at_every_grain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    patients_by_group = defaultdict(list)
    for row in stored(data_dir, "visit_history"):
        ward = row["ward"]
        period = row["admitted_at"].strftime("%Y-%m")
        grains = {
            "ward_month": (ward, period),
            "ward": (ward, "ALL"),
            "month": ("ALL", period),
            "all": ("ALL", "ALL"),
        }
        for key in ((grain, *group) for grain, group in grains.items()):
            patients_by_group[key].append(row["patient_id"])
    estimates = visits.approx_patients_per_ward(spark, data_dir).collect()
    assert sorted(estimate[:3] for estimate in estimates) == sorted(patients_by_group)
    for estimate in estimates:
        assert estimate.n_visits == len(patients_by_group[estimate[:3]])
        assert estimate.n_patients == pytest.approx(
            len(set(patients_by_group[estimate[:3]]) - {None}), rel=0.05, abs=2
        )


def test_patient_estimate_handles_high_cardinality_and_all_null_ids(spark):
    visits_df = spark.range(600_000).selectExpr(
        "if(id < 500000, 'full', 'nameless') AS ward",
        "if(id < 500000, string(id % 400000), NULL) AS patient_id",
        "TIMESTAMP_NTZ '2024-01-01' AS admitted_at",
    )
    actual = dict(
        estimate_patients_per_ward(visits_df)
        .filter("grain = 'ward'")
        .select("ward", "n_patients")
        .collect()
    )
    assert actual == {"full": pytest.approx(400_000, rel=0.03), "nameless": 0}
