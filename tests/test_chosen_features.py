"""Tests for training, oversampling and scoring with custom feature lists, checked against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    random_visits,
    save,
    stored,
    visit,
)
from wardcast.cli import build_parser
from wardcast.models.estimators import BoostedStayClassifier, ForestStayClassifier
from wardcast.models.explanations import compute_class_contributions
from wardcast.models.scoring import PROBABILITY_COLUMNS
from wardcast.operators.features import (
    HISTORY_FEATURES,
    select_features,
    with_patient_history,
)
from wardcast.operators.oversampling import oversample_classes
from wardcast.plans.evaluation import evaluate_models
from wardcast.plans.training import add_patient_history, train_on_features
from wardcast.queries import training
from wardcast.schema import VISITS, Features, MissingColumnsError

EXTENDED_VISITS_SCHEMA = VISITS | {"weight": "double", "height": "double"}
MIXED_FEATURES = Features.of(("age", "ward", "weight", "sex"), ("sex", "ward"))


def make_visits_with_measurements(n: int) -> list[dict]:
    rng = random.Random(n)
    return [
        row | {"weight": float(rng.randrange(40, 99)), "height": rng.gauss(160, 9)}
        for row in random_visits(n)
    ]


def exact_neighbors(
    visits: list[dict], features: Features
) -> dict[str, list[tuple[float, str]]]:
    """Return each visit's five nearest neighbors as (distance, visit_id) pairs, breaking ties by lowest ID."""
    median_std = np.median(
        [np.std([row[name] for row in visits]) for name in features.numbers] or [1]
    )

    def distance(a: dict, b: dict) -> float:
        squared_distance = sum((a[name] - b[name]) ** 2 for name in features.numbers)
        return (
            squared_distance
            + median_std**2 * sum(a[name] != b[name] for name in features.categories)
        ) ** 0.5

    return {
        a["visit_id"]: sorted(
            (distance(a, b), b["visit_id"]) for b in visits if b is not a
        )[:5]
        for a in visits
    }


def make_visits_with_nulls(n: int) -> list[dict]:
    """Generate visits with a null height in every row and a null weight in every third row."""
    return [
        row | {"height": None} | ({} if i % 3 else {"weight": None})
        for i, row in enumerate(make_visits_with_measurements(n))
    ]


def test_synthetic_visit_inherits_nulls_from_base_visit(spark):
    visits = make_visits_with_nulls(150)
    weight_by_id = {row["visit_id"]: row["weight"] for row in visits}
    oversampled = collect_dicts(
        oversample_classes(
            create_df(spark, visits, EXTENDED_VISITS_SCHEMA),
            MIXED_FEATURES,
            {0: 600},
            allow_missing=True,
        )
    )
    null_patterns = set()
    for row in (row for row in oversampled if row["is_synthetic"]):
        base, neighbor = map(weight_by_id.get, parents(row))
        null_patterns.add((base is None, neighbor is None))
        assert (
            row["weight"] == base
            if None in (base, neighbor)
            else min(base, neighbor) <= row["weight"] <= max(base, neighbor)
        )
    assert (
        len(null_patterns) == 4
        and sum(row["los_class"] == 0 for row in oversampled) == 600
    )


def test_oversamples_two_classes_to_targets_by_interpolating_exact_neighbors(spark):
    visits = make_visits_with_measurements(400)
    targets = {0: 500, 2: 300}
    rows = collect_dicts(
        oversample_classes(
            create_df(spark, visits, EXTENDED_VISITS_SCHEMA), MIXED_FEATURES, targets
        )
    )
    class_counts = Counter(row["los_class"] for row in visits)
    assert Counter(row["los_class"] for row in rows) == {**class_counts, **targets}
    visits_by_id = {row["visit_id"]: row for row in visits}
    for los_class, target in targets.items():
        nearest = exact_neighbors(
            [row for row in visits if row["los_class"] == los_class], MIXED_FEATURES
        )
        synthetic = [
            row for row in rows if row["is_synthetic"] and row["los_class"] == los_class
        ]
        assert sorted(int(row["row_key"]) for row in synthetic) == list(
            range(1, target - class_counts[los_class] + 1)
        )
        for row in synthetic:
            neighbors = [
                visits_by_id[visit_id] for _, visit_id in nearest[row["base_id"]]
            ]
            assert visits_by_id[row["neighbor_id"]] in neighbors
            synthetic_vector, base_vector, neighbor_vector = (
                [record[name] for name in MIXED_FEATURES.numbers]
                for record in (row, *map(visits_by_id.get, parents(row)))
            )
            direction = np.subtract(neighbor_vector, base_vector)
            offset = np.subtract(synthetic_vector, base_vector)
            fraction = offset @ direction / max(direction @ direction, 1e-99)
            assert 0 <= fraction <= 1 and offset == pytest.approx(
                fraction * direction, abs=1e-9
            )
            for name in MIXED_FEATURES.categories:
                votes = Counter(neighbor[name] for neighbor in neighbors)
                assert votes[row[name]] == max(votes.values())
    shuffled_df = create_df(spark, visits[::-1], EXTENDED_VISITS_SCHEMA).repartition(5)
    assert_same_rows(
        collect_dicts(oversample_classes(shuffled_df, MIXED_FEATURES, targets)), rows, 0
    )


def parents(row: dict) -> tuple[str, str]:
    return row["base_id"], row["neighbor_id"]


def test_query_oversamples_every_class_to_majority_class_size(spark, small_tables):
    majority_count = max(
        Counter(
            row["los_class"] for row in stored(small_tables, "visit_history")
        ).values()
    )
    rows = collect_dicts(training.oversample_to_targets(spark, small_tables))
    assert Counter(row["los_class"] for row in rows) == dict.fromkeys(
        range(3), majority_count
    )
    assert all(0 <= row["admit_hour"] <= 23 for row in rows)


def test_validates_feature_lists_and_labels(spark):
    visits_df = create_df(spark, [visit("a", 7)], VISITS)
    with pytest.raises(MissingColumnsError, match="admit_hour, bmi, outcome"):
        select_features(
            visits_df.drop("admitted_at"),
            Features.of(("age", "admit_hour", "bmi"), ()),
            "outcome",
        )
    with pytest.raises(SparkRuntimeException, match="The label los must be 0, 1 or 2"):
        select_features(visits_df, target="los").collect()
    for names, categories in [
        ((), ()),
        (("age", "AGE"), ()),
        (("age",), ("ward",)),
        (("fold",), ()),
        (("a b",), ()),
    ]:
        with pytest.raises(ValueError):
            Features.of(names, categories)
    args = build_parser().parse_args(
        "oversample visits --numbers age,los --targets 0=9,2=70".split()
    )
    assert (args.numbers, args.targets) == (["age", "los"], {0: 9, 2: 70})


def test_estimators_support_more_features_than_fit_in_one_integer_key(spark):
    rng = np.random.default_rng(0)
    names = [f"x{i}" for i in range(9)]
    rows = [
        dict(zip(names, values), kind=int(3 * values[-1]))
        for values in rng.random((256, 9)).tolist()
    ]
    visits_df = create_df(spark, rows, dict.fromkeys(names, "double") | {"kind": "int"})
    params = {
        "features": names,
        "categories": [],
        "target": "kind",
        "oversample": False,
    }
    for estimator in (
        BoostedStayClassifier(n_rounds=2, **params),
        ForestStayClassifier(n_trees=30, **params),
    ):
        assert (
            estimator.fit(visits_df)
            .transform(visits_df)
            .filter("predicted_class != kind")
            .isEmpty()
        )


@pytest.mark.parametrize(
    "max_patient_visits", [100_000, 20], ids=["whole", "hour by hour"]
)
def test_patient_history_includes_only_stays_completed_before_admission(
    spark, max_patient_visits
):
    rng = random.Random(0)
    start = datetime(2024, 3, 1)
    visits = [
        visit(
            f"v{n}",
            rng.randrange(8),
            patient_id=rng.choice(
                ["catch-all", "catch-all", "007", "7", None, f"p{n % 40}"]
            ),
            admitted_at=start
            + timedelta(
                hours=6 * rng.randrange(80), microseconds=rng.choice([0, 0, 1])
            ),
        )
        for n in range(300)
    ]

    def with_expected_history(current: dict) -> dict:
        patient_visits = (
            row
            for row in visits
            if current["patient_id"] is not None
            and row["patient_id"] == current["patient_id"]
        )
        stays = (
            (
                row["admitted_at"] + timedelta(row["los"] + 1),
                row["visit_id"],
                row["los"],
            )
            for row in patient_visits
        )
        prior_stays = sorted(
            stay for stay in stays if stay[0] <= current["admitted_at"]
        )
        prior_los = [los for *_, los in prior_stays]
        last_stay_features = (
            (prior_los[-1], (current["admitted_at"] - prior_stays[-1][0]).days)
            if prior_stays
            else (None, None)
        )
        return current | dict(
            zip(
                HISTORY_FEATURES,
                (
                    len(prior_los),
                    sum(los > 5 for los in prior_los),
                    sum(prior_los),
                    *last_stay_features,
                ),
            )
        )

    result_df = with_patient_history(
        create_df(spark, visits, VISITS).selectExpr("*", "'old' AS n_prior"),
        max_patient_visits,
    )
    assert_same_rows(collect_dicts(result_df), list(map(with_expected_history, visits)))
