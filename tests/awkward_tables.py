"""Small test tables covering edge cases. All rows, including the malformed ones, are synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

from tests.support import (
    make_intake_form,
    make_admission_line,
    save,
    make_upload_row,
    visit,
)
from wardcast.schema import CATEGORIES, RAW_COLUMNS, TABLES

SPECIAL_CHARS_TEXT = ' a "quoted", back\\slashed\r\ntext\rwith é and \U0001f3e5\n'
AGE_TEXTS = (
    *(
        "1 Hr",
        "6 bl",
        "2TH",
        "1.5 Th",
        "3 Hr, 2 Bl, 1 Th",
        "9\N{NO-BREAK SPACE}Th",
        "42.123456",
        "-1",
        "+.5e1",
        "7.",
    ),
    *(
        "31 Tahun",
        "4,5",
        "nan",
        "inf",
        "3d",
        "1e999",
        "\N{ARABIC-INDIC DIGIT THREE} Th",
        "",
        " ",
        None,
    ),
)

ADMISSION_LINE_ROWS = [
    make_admission_line(1, "plain"),
    make_admission_line(2, "plain", kode_icd="K35"),
    make_admission_line(3, "\tplain\N{NO-BREAK SPACE}", kode_icd=""),
    make_admission_line(4, "second-line-counts", status_keluar="0. Masih Dirawat"),
    make_admission_line(
        5, "second-line-counts", days=3, status_keluar="ATAS PERSETUJUAN MEDIS"
    ),
    make_admission_line(7, "lost-to-bad-age"),
    make_admission_line(6, "lost-to-bad-age", usia="dewasa"),
    make_admission_line(8, None, days=6),
    make_admission_line(9, None),
    make_admission_line(10, "", ruang=" "),
    make_admission_line(11, "no-ward", ruang=None),
    make_admission_line(12, "overnight", days=2 / 24, admitted="2024-03-04 23:00:00"),
    make_admission_line(13, "backwards", days=-1 / 24),
    make_admission_line(14, "longest", days=19.5),
    make_admission_line(15, "too-long", days=20),
    make_admission_line(16, "in-clock-gap", days=3, admitted="2024-03-10 02:30:00"),
    make_admission_line(
        17, "across-clock-change", days=3, admitted="2024-03-08 12:00:00"
    ),
    make_admission_line(18, "no-such-day", tglmasuk="2024-02-30 08:00:00"),
    make_admission_line(19, "hour-24", tglkeluar="2024-03-04 24:00:00"),
    make_admission_line(20, "date-only", tglkeluar="2024-03-05"),
    make_admission_line(
        21,
        "corrected",
        days=7,
        admitted="2023-07-01 00:00:00",
        kode_icd=" é1 ",
        diagnosa=SPECIAL_CHARS_TEXT,
        rm=None,
    ),
    make_admission_line(22, "correction-rejected", usia=None),
    make_admission_line(23, "no-code", kode_icd=None),
    make_admission_line(24, "all-null", **dict.fromkeys(RAW_COLUMNS)),
    *(
        make_admission_line(100 + i, f"age-{i}", usia=text)
        for i, text in enumerate(AGE_TEXTS)
    ),
]
VISIT_HISTORY = [
    visit("corrected", admitted_at=datetime(2022, 12, 31, 23, 59, 59, 999999)),
    visit(
        "correction-rejected",
        19,
        patient_id="007",
        diagnosis_text=SPECIAL_CHARS_TEXT,
        chapter="P",
        age=0.0999,
    ),
    visit(
        "nulls",
        0,
        patient_id=None,
        sex=None,
        diagnosis_code=None,
        diagnosis_text=None,
        chapter=None,
        age=-1.0,
    ),
    visit("blanks", 3, patient_id="", diagnosis_text="", chapter="0", ward="", age=0.1),
    # Exactly 10% of this month's stays are long, and the mean length of stay is exactly 1.65 days.
    *(
        visit(f"even-{n}", los, admitted_at=datetime(2023, 3, 12, 2, 30))
        for n, los in enumerate([7, 8] + [1] * 18)
    ),
    *(
        visit(f"ward-{name}", ward=name, diagnosis_code="j18.9")
        for name in ("Candra 2", "Candra 10", "ALL", "é", "Z")
    ),
]
UPLOADS = [
    *(make_upload_row(i, age_text=text) for i, text in enumerate(AGE_TEXTS)),
    make_upload_row(50, upload_id=2, **dict.fromkeys(CATEGORIES)),
    make_upload_row(
        51,
        upload_id=2,
        ward=" ICU",
        sex="",
        remark=SPECIAL_CHARS_TEXT,
        uploaded_at=datetime(2025, 3, 9, 2, 30),
    ),
    make_upload_row(
        52, upload_id=3, ward="icu", care_type="Non Bedah", age_text="0.00001"
    ),
]
FORMS = [
    make_intake_form(1, "plain"),
    make_intake_form(1, "plain"),
    make_intake_form(2, "plain", ward="Embun", care_type="Non Bedah"),
    make_intake_form(3, "plain", age_months=12, submitted_at=datetime(2024, 4, 1)),
    make_intake_form(4, None, age_years=None, age_months=None, age_days=None),
    make_intake_form(5, "lost-to-bad-age", age_years=120, age_months=11, age_days=30),
    make_intake_form(6, "longest", **dict.fromkeys(CATEGORIES)),
    make_intake_form(7, "never-admitted", age_years=-1),
    make_intake_form(8, ""),
]


def _make_prediction_log_rows(
    run: str, model: str, split: str, *label_pairs: tuple
) -> list[dict]:
    visit_ids = ["nulls", "blanks", "correction-rejected", None, "unknown"]
    return [
        dict(
            zip(
                TABLES["prediction_log"],
                (run, model, split, visit_ids[i % 5], actual, predicted),
            )
        )
        for i, (actual, predicted) in enumerate(label_pairs)
    ]


PREDICTION_LOG_ROWS = [
    *_make_prediction_log_rows(
        "tied", "forest", "test", (0, 0), (1, 1), (1, 2), (2, 2)
    ),
    *_make_prediction_log_rows(
        "tied", "boosting", "test", (2, 2), (0, 0), (0, 1), (1, 1)
    ),
    *_make_prediction_log_rows(
        "tied", "boosting", "train", (0, 0), (None, 1), (-1, 0), (1, 3)
    ),
    *_make_prediction_log_rows(
        "a/b=c %", "forest", "test", *[(2, 2)] * 3, *[(2, 0)] * 2
    ),
    *_make_prediction_log_rows("", "other", "test", (0, 0), (0, 1)),
    *_make_prediction_log_rows("007", "boosting", "test", (2, 2), *[(2, 1)] * 31),
    *_make_prediction_log_rows("train-only", "forest", "train", (1, 1)),
    *_make_prediction_log_rows("invalid-only", "forest", "test", (0, None)),
]

_CONFUSION_MATRIX = [[3, 1, 0], [0, 0, 0], [1, 1, 2]]
_METRICS = {
    "accuracy": 0.70605,
    "precision": "high",
    "f1": 0.12355,
    "per_kelas": {"Panjang": {"recall": 0.2165}},
}
_REPORT_PAYLOADS = [
    (
        1,
        "metrics",
        {
            "boosting": _METRICS,
            "forest": None,
            "odd": {"per_kelas": {"X": {"support": 4, "f1": True}}},
        },
    ),
    (
        1,
        "confusion",
        {
            "boosting": _CONFUSION_MATRIX,
            "forest": _CONFUSION_MATRIX[:2],
            "odd": [[1, 2, "3"]] * 3,
            "half": [[0.5] * 3] * 3,
        },
    ),
    (
        1,
        "importance",
        {
            "boosting": {"ward": 0.5, "age": 0.5, "sex": 0, "chapter": "1"},
            "forest": [1],
        },
    ),
    (2, "metrics", {"boosting": {"accuracy": 0.1}}),
    (2, "metrics", {"forest": {"accuracy": 1}}),
    (2, "metrics", '{"boosting": {"accuracy": 0.'),
    (3, "metrics", '{"boosting": {"accuracy": 0.5}} trailing'),
    (3, "metrics", '{"boosting": {}}{"forest": {}}'),
    (3, "confusion", "[]"),
    (3, "confusion", ""),
    (3, "importance", None),
    (4, "importance", {"boosting": {"age": 1}}),
    (4, "importance", {}),
]
REPORTS = [
    {
        "file_id": file_id,
        "run_id": run_id,
        "report_kind": kind,
        "written_at": datetime(2025, 1, 1),
        "json_text": (
            json.dumps(payload, indent=1) if isinstance(payload, dict) else payload
        ),
    }
    for file_id, (run_id, kind, payload) in enumerate(_REPORT_PAYLOADS)
]
HOLDOUT = [
    {
        "row_id": row_id,
        "age": age,
        **dict.fromkeys(CATEGORIES, code),
        "los_class": row_id % 2,
    }
    for row_id, (age, code) in enumerate(
        [(55.5, 0), (55.5, 0), (55.50001, 1), (-3.0, -1), (1e9, 999), (0.0, 2)]
    )
]


def write_edge_case_tables(output_dir: Path, model_dir: str) -> None:
    tables = {
        "admission_lines": ADMISSION_LINE_ROWS,
        "visit_history": VISIT_HISTORY,
        "upload_rows": UPLOADS,
        "intake_forms": FORMS,
        "prediction_log": PREDICTION_LOG_ROWS,
        "report_files": REPORTS,
        "holdout_rows": HOLDOUT,
    }
    for name, rows in tables.items():
        save(output_dir / f"{name}.parquet", rows, TABLES[name])
    for name in ("model_nodes", "model_vocabulary", "icd_chapters"):
        shutil.copyfile(f"{model_dir}/{name}.parquet", output_dir / f"{name}.parquet")
