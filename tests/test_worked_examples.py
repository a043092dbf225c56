"""Query tests on small synthetic tables with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    KNOWN_CATEGORIES,
    make_intake_form,
    make_admission_line,
    save,
    make_upload_row,
    visit,
)
from wardcast.queries import cleaning, holdout, runs, scoring, training, visits
from wardcast.schema import CATEGORIES, MODEL_NODES, PREDICTION_LOG, TABLES


def make_stump(
    model_name: str, tree_no: int, young_scores: list[float], old_scores: list[float]
) -> list[dict]:
    nodes = [
        (0, "age", 60.0, 1, 2, 2.0, [0.0] * 3),
        (1, "", 0.0, -1, -1, 1.0, young_scores),
        (2, "", 0.0, -1, -1, 1.0, old_scores),
    ]
    return [dict(zip(MODEL_NODES, (model_name, tree_no, *node))) for node in nodes]


# Each boosting round doubles the odds of a short stay for age <= 60, and of a long stay for age > 60. After two
# rounds the class probabilities are 4/6, 1/6, 1/6 and 1/6, 1/6, 4/6 respectively.
DOUBLING_LEAF_SCORES = [
    ([math.log(2), 0, 0], [0, 0, 0]),
    ([0, 0, 0], [0, 0, 0]),
    ([0, 0, 0], [0, 0, math.log(2)]),
] * 2
TABLE_ROWS = {
    "model_nodes": [
        *(
            node
            for tree_no, leaf_scores in enumerate(DOUBLING_LEAF_SCORES)
            for node in make_stump("boosting", tree_no, *leaf_scores)
        ),
        *make_stump("forest", 0, [0.7, 0.2, 0.1], [0.1, 0.33, 0.57]),
    ],
    "model_vocabulary": [
        *(
            {"feature": name, "category": value, "category_code": 0}
            for name, value in KNOWN_CATEGORIES.items()
        ),
        {"feature": "ward", "category": "Old", "category_code": 1},
    ],
    "visit_history": [
        visit("a", 6, admitted_at=datetime(2023, 1, 30, 23)),
        visit("b", 0, admitted_at=datetime(2023, 1, 31), age=0.05, chapter=None),
        visit("c", 2, admitted_at=datetime(2023, 3, 1), ward="East"),
    ],
    "admission_lines": [
        make_admission_line(0, "old and long", days=9, rm=None),
        make_admission_line(1, "old and short", rm=" \t"),
        make_admission_line(2, "young and long", days=7, rm="7\u00a0"),
        make_admission_line(3, "no form", days=7, rm="nan"),
    ],
    "intake_forms": [
        make_intake_form(1, "old and long", age_years=20),
        make_intake_form(2, "old and long", age_years=80),
        make_intake_form(3, "old and short", age_years=61),
        make_intake_form(4, "young and long", age_years=60),
        make_intake_form(5, "no form", age_months=12),
        make_intake_form(6, "no visit"),
    ],
    "upload_rows": [
        make_upload_row(1),
        make_upload_row(2, age_text="61"),
        make_upload_row(3, ward=None, uploaded_at=datetime(2025, 2, 28)),
    ],
    "holdout_rows": [
        {"row_id": n, "age": age, "los_class": los_class} | dict.fromkeys(CATEGORIES, 0)
        for n, (age, los_class) in enumerate(
            [(30.0, 0), (30.0, 2), (70.0, 2), (70.0, 2)]
        )
    ],
    "prediction_log": [
        dict(zip(PREDICTION_LOG, ("run", "forest", *row)))
        for row in [
            ("test", "a", 2, 2),
            ("test", "a", 2, 0),
            ("test", "b", 0, 0),
            ("test", "x", 0, 0),
            ("train", "c", 0, 0),
        ]
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in TABLE_ROWS.items():
        save(folder / f"{name}.parquet", rows, TABLES[name])
    return str(folder)


def test_daily_ward_census(spark, tables):
    assert sorted(visits.daily_ward_census(spark, tables).collect()) == [
        ("East", date(2023, 3, 1), 1, 1, 0),
        ("East", date(2023, 3, 2), 1, 0, 0),
        ("ICU", date(2023, 1, 30), 1, 1, 1),
        ("ICU", date(2023, 1, 31), 2, 1, 1),
        *(("ICU", date(2023, 2, day), 1, 0, 1) for day in (1, 2, 3, 4)),
    ]


def test_ward_monthly_trend(spark, tables):
    assert sorted(visits.ward_monthly_trend(spark, tables).collect()) == [
        ("East", "2023-01", 0, 0, 0, None, False, None),
        ("East", "2023-02", 0, 0, 0, None, False, 0),
        ("East", "2023-03", 1, 2, 0, 0.0, False, 1),
        ("ICU", "2023-01", 2, 6, 1, 0.5, True, None),
        ("ICU", "2023-02", 0, 0, 0, None, False, -2),
        ("ICU", "2023-03", 0, 0, 0, None, False, 0),
    ]


def test_forecast_versus_actual(spark, tables):
    assert scoring.forecast_versus_actual(spark, tables).collect() == [
        ("2024-03", "ICU", 4, 3, 1, 2, 2, 1)
    ]


def test_metrics_by_patient_group(spark, tables):
    assert sorted(
        row[2:] for row in runs.metrics_by_patient_group(spark, tables).collect()
    ) == [
        ("age", "neonate", 1, 1.0, 0, 0.0),
        ("age", "other", 2, 0.5, 2, 0.5),
        ("chapter", "J", 2, 0.5, 2, 0.5),
        ("period", "2023-01", 3, 2 / 3, 2, 0.5),
        ("ward", "ICU", 3, 2 / 3, 2, 0.5),
    ]


def test_vocabulary_changes(spark, tables):
    assert sorted(
        training.vocabulary_changes(spark, tables)
        .filter("feature IN ('ward', 'chapter')")
        .collect()
    ) == [
        ("chapter", "J", 0, 0, "same", 2),
        ("ward", "East", None, 0, "added", 1),
        ("ward", "ICU", 0, 1, "moved", 2),
        ("ward", "Old", 1, None, "removed", 0),
    ]


def test_predicted_ward_load(spark, tables):
    assert sorted(scoring.predicted_ward_load(spark, tables).collect()) == [
        ("2025-01", "ICU", 1, 0, 1, pytest.approx(5 / 6), 0, True),
        ("2025-02", None, 1, 0, 0, pytest.approx(1 / 6), 1, False),
    ]


def test_holdout_loss_by_round(spark, tables):
    assert sorted(holdout.holdout_loss_by_round(spark, tables).collect()) == [
        (1, pytest.approx((3 * math.log(2) + math.log(4)) / 4), 0.75),
        (2, pytest.approx((3 * math.log(6 / 4) + math.log(6)) / 4), 0.75),
    ]


def test_export_column_profile(spark, tables):
    profile_df = cleaning.export_column_profile(spark, tables).filter(
        "column_name IN ('rm', 'usia')"
    )
    assert sorted(profile_df.collect()) == [
        ("2024-06", "rm", 4, 1, 1, 1),
        ("2024-06", "usia", 4, 0, 0, 0),
    ]


def test_tune_long_stay_cutoff(spark, tables):
    metrics_by_cutoff = {
        row[:2]: row[2:]
        for row in holdout.tune_long_stay_cutoff(spark, tables).collect()
    }
    assert len(metrics_by_cutoff) == 2002 and sorted(
        key for key, row in metrics_by_cutoff.items() if row[-1]
    ) == [
        ("boosting", 666),
        ("forest", 570),
    ]
    assert [metrics_by_cutoff["forest", cutoff] for cutoff in (100, 101, 571)] == [
        (4, 3, 3, 0.75, 1.0, False),
        (2, 2, 3, 1.0, 2 / 3, False),
        (0, 0, 3, 0.0, 0.0, False),
    ]
