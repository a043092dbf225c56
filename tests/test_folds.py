from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    collect_dicts,
    create_df,
    random_visits,
    save,
    stored,
    read_summary,
    visit,
)
from wardcast.operators import folds as dealing
from wardcast.operators.folds import (
    TEST_FOLD,
    assign_training_folds,
    sample_rows,
    with_folds,
    with_holdout,
)
from wardcast.operators.joins import look_up
from wardcast.plans.training import split_holdout
from wardcast.queries import holdout, training
from wardcast.schema import CATEGORIES, HOLDOUT_ROWS, VISITS
from wardcast.sources.tables import read_holdout


def assert_stratified_and_grouped(rows: list[dict]) -> None:
    folds_by_patient = defaultdict(set)
    for row in rows:
        folds_by_patient[row["patient_id"]].add(row["fold"])
    assert all(len(folds) == 1 for folds in folds_by_patient.values())
    counts = Counter((row["fold"], row["los_class"]) for row in rows)
    for stay_class, total in Counter(row["los_class"] for row in rows).items():
        assert all(
            abs(counts[fold, stay_class] - total / 5) <= 0.03 * total + 5
            for fold in range(5)
        )


def test_folds_are_stratified_and_grouped_on_generated_visits(spark, medium_tables):
    rows = collect_dicts(training.stratified_group_folds(spark, medium_tables))
    assert len(rows) == len(stored(medium_tables, "visit_history"))
    assert_stratified_and_grouped(rows)


def test_folds_depend_on_seed_but_not_row_order(spark):
    visits = random_visits(600)

    def collect_folds(df, **options) -> dict:
        return dict(with_folds(df, **options).select("visit_id", "fold").collect())

    baseline = collect_folds(create_df(spark, visits, VISITS))
    assert baseline == collect_folds(
        create_df(spark, visits[::-1], VISITS).repartition(5)
    )
    assert baseline != collect_folds(create_df(spark, visits, VISITS), seed=7)


def test_rebalancing_swaps_smallest_of_many_buckets():
    shares = np.array([[2, 2, 0]] * 600 + [[1, 0, 0]] * 50 + [[0, 1, 0]] * 50) / 1250
    folds = np.array([0, 1] * 300 + [0] * 50 + [1] * 50)
    excess = np.array([[25, -25, 0], [-25, 25, 0]]) / 1250
    assert dealing._swap_buckets(shares, folds, excess)
    assert shares[folds == 0].sum(axis=0) == pytest.approx(
        [0.5, 0.5, 0]
    ) and excess == pytest.approx(0 * excess)


def test_logs_unavoidable_fold_imbalance(spark, caplog):
    with_folds(
        spark.range(1000).selectExpr(
            "id AS visit_id",
            "string(greatest(id, 500)) AS patient_id",
            "0 AS los_class",
        )
    )
    assert "30.0 points off" in caplog.text


def test_folds_stay_balanced_with_large_single_class_patient_group(spark):
    visits_df = spark.range(3_000_000).selectExpr(
        "string(id) AS visit_id",
        "if(id % 3 = 2 AND id < 540000, NULL, string(id)) AS patient_id",
        "id % 3 AS los_class",
    )
    counts = with_folds(visits_df).groupBy("fold", "los_class").count().collect()
    assert len(counts) == 15 and all(
        abs(row["count"] - 200_000) < 5_000 for row in counts
    )


def test_folds_stay_balanced_with_few_large_patient_groups(spark):
    sizes = [90, 90, 80, 80, 70, 70, 60, 60, 50, 50, 50]
    visits = [
        visit(f"{p}-{n}", patient_id=str(p))
        for p, size in enumerate(sizes)
        for n in range(size)
    ]
    assert_stratified_and_grouped(
        collect_dicts(with_folds(create_df(spark, visits, VISITS)))
    )


def test_holdout_excludes_patient_with_one_third_of_visits(spark):
    visits = [
        row | {"patient_id": "huge"} if n % 3 == 0 else row
        for n, row in enumerate(random_visits(900))
    ]
    split_rows = collect_dicts(with_holdout(create_df(spark, visits, VISITS)))
    assert len(split_rows) == 900
    assert {row["split_name"] for row in split_rows if row["patient_id"] == "huge"} == {
        "train"
    }


def test_assigning_training_folds_preserves_test_split(spark):
    rows = collect_dicts(
        assign_training_folds(
            with_holdout(create_df(spark, random_visits(800), VISITS))
        )
    )
    assert len(rows) == 800
    assert all(
        (row["fold"] == TEST_FOLD) == (row["split_name"] == "test") for row in rows
    )
    assert_stratified_and_grouped([row for row in rows if row["fold"] != TEST_FOLD])


def test_category_encoding_is_fitted_on_train_split_only(spark, tmp_path):
    visits = [
        row | {"ward": f"rare {n}"} if n < 40 else row
        for n, row in enumerate(random_visits(400))
    ]
    split_df = split_holdout(
        spark, save(tmp_path / "visits.parquet", visits, VISITS), str(tmp_path)
    )
    encoded = {row["visit_id"]: row for row in collect_dicts(split_df)}
    train_rows = [
        row for row in visits if encoded[row["visit_id"]]["split_name"] == "train"
    ]
    for name in CATEGORIES:
        vocabulary = sorted({row[name] for row in train_rows} - {None})
        for row in visits:
            assert encoded[row["visit_id"]][name] == (
                vocabulary.index(row[name]) if row[name] in vocabulary else -1
            )
    assert any(row["ward"] == -1 for row in encoded.values())
    assert read_holdout(spark, f"{tmp_path}/holdout.csv").count() == len(visits) - len(
        train_rows
    )
    assert {
        row["split_name"]: row["n_visits"] for row in read_summary(tmp_path, "split")
    }["train"] == len(train_rows)


def test_sample_is_deterministic_and_unbiased_with_exact_size(spark, medium_tables):
    rows = stored(medium_tables, "holdout_rows")
    sample = collect_dicts(holdout.sample_rows(spark, medium_tables))
    assert len({row["row_id"] for row in sample}) == 500 and all(
        row in rows for row in sample
    )
    assert sample == collect_dicts(
        sample_rows(create_df(spark, rows[::-1], HOLDOUT_ROWS).repartition(3))
    )
    median_id = sorted(row["row_id"] for row in rows)[len(rows) // 2]
    assert sum(row["row_id"] < median_id for row in sample) == pytest.approx(
        250, abs=50
    )
    assert sample_rows(create_df(spark, rows[:7], HOLDOUT_ROWS)).count() == 7


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_lookup_results_match_with_and_without_broadcast(spark, max_broadcast_rows):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id % 10) AS key")
    lookup_df = spark.createDataFrame(
        [(None, "none"), *((key, str(key)) for key in range(9))],
        "key bigint, name string",
    )
    actual = dict(
        look_up(df, lookup_df, ["key"], "id", max_broadcast_rows)
        .select("id", "name")
        .collect()
    )
    assert actual == {
        n: "none" if n % 3 == 0 else str(n % 10)
        for n in range(3000)
        if n % 3 == 0 or n % 10 < 9
    }
