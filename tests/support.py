"""Helpers for building small test inputs and comparing results. All patients and texts are synthetic."""

import io
import json
import math
import os
import random
import subprocess
import sys
import zipfile
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from wardcast.functions.labels import WEEKDAYS
from wardcast.schema import to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
KNOWN_CATEGORIES = {
    "sex": "Perempuan",
    "chapter": "J",
    "ward": "ICU",
    "care_type": "Bedah",
    "arrival_mode": "Poliklinik",
    "admit_day": "Senin",
}


def to_arrow_table(rows: list[dict], schema: dict) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, rows: list[dict], schema: dict):
    return spark.createDataFrame(to_arrow_table(rows, schema), to_ddl(schema))


def save(path: Path, rows: list[dict], schema: dict) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_summary(output_dir, name: str) -> list[dict]:
    files = sorted(Path(output_dir, "summaries", name).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def run_in_new_session(statements: str, working_dir: Path) -> None:
    """Run code in a subprocess with its own `spark` session.

    Its workers cannot import the package unless it is shipped to them.
    """
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from wardcast.session import build_session
spark = build_session(settings={{"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1"}})
{statements}
"""
    paths = [
        path
        for path in os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if not Path(path, "wardcast").exists()
    ]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(paths)}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=working_dir,
        env=environment,
        check=True,
        timeout=300,
    )


def capture_executed_plans(spark, job: Callable[[], object]) -> list[str]:
    """Run `job` and return the formatted physical plan of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    previous_executions = status_store.executionsList()
    last_execution_id = (
        previous_executions.last().executionId()
        if previous_executions.nonEmpty()
        else -1
    )
    job()
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    plans = []
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_execution_id
    ):
        plans.insert(0, execution.physicalPlanDescription())
    return plans


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-12
) -> None:
    def sort_key(row: dict) -> list:
        return [
            repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=tolerance
                ), (name, actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def make_admission_line(
    source_row: int,
    visit: str | None,
    days: float = 1,
    admitted: str = "2024-03-04 08:00:00",
    **overrides,
) -> dict:
    """Build a raw admission export row whose default values pass cleaning."""
    return {
        "source_row": source_row,
        "exported_at": datetime(2024, 6, 1) + timedelta(days=source_row % 7),
        "rm": "0007",
        "no_registrasi": visit,
        "tglmasuk": admitted,
        "tglkeluar": str(datetime.fromisoformat(admitted) + timedelta(days=days)),
        "usia": "31 Th 4 Bl 13 Hr",
        "jenis_kelamin": "Perempuan",
        "kode_icd": "J18.9",
        "diagnosa": "Made-up diagnosis",
        "ruang": "ICU",
        "jenis_perawatan": "Bedah",
        "cara_datang": "Poliklinik",
        "status_keluar": "1. Atas Persetujuan Medis",
    } | overrides


def visit(visit_id: str, los: int = 1, **overrides) -> dict:
    return {
        "patient_id": f"patient-{visit_id}",
        "visit_id": visit_id,
        "admitted_at": datetime(2023, 5, 1, 8),
        "age": 40.0,
        "diagnosis_code": "J18.9",
        "diagnosis_text": "Made-up diagnosis",
        **KNOWN_CATEGORIES,
        "los": los,
        "los_class": (los > 2) + (los > 5),
    } | overrides


def make_upload_row(row_id: int, **overrides) -> dict:
    base_fields = {
        "row_id": row_id,
        "upload_id": 1,
        "uploaded_at": datetime(2025, 1, 1),
        "age_text": "47 Th",
    }
    return (
        base_fields
        | KNOWN_CATEGORIES
        | {"patient_id": "0007", "remark": None}
        | overrides
    )


def make_intake_form(form_id: int, visit_id: str | None, **overrides) -> dict:
    base_fields = {
        "form_id": form_id,
        "submitted_at": datetime(2024, 3, 4, 9),
        "visit_id": visit_id,
    }
    return (
        base_fields
        | {"age_years": 47, "age_months": 0, "age_days": 0}
        | KNOWN_CATEGORIES
        | overrides
    )


def random_visits(n: int, seed: int = 0) -> list[dict]:
    """Generate visits whose length of stay depends on ward, care type and age.

    The data includes noise, nulls, duplicate feature values and one heavily skewed patient ID.
    """
    rng, rows = random.Random(seed), []
    for i in range(n):
        features = {
            "age": rng.choice(
                [0.0, 30.0, round(rng.uniform(-1, 95), 2), round(rng.uniform(0, 95), 2)]
            ),
            "sex": rng.choice(["F", "M", None]),
            "chapter": rng.choice(["A", "J", "J", "P", "", None]),
            "ward": rng.choice(["ICU", "East", "East", "West", "west"]),
            "care_type": rng.choice(["Bedah", "Non Bedah"]),
            "arrival_mode": rng.choice(["Clinic", "Emergency"]),
            "admit_day": rng.choice(WEEKDAYS),
        }
        typical_los = (
            9
            if features["ward"] == "ICU"
            else 4 if features["care_type"] == "Bedah" or features["age"] > 70 else 1
        )
        los = typical_los if rng.random() < 0.9 else rng.randrange(8)
        patient_id = (
            "catch-all"
            if i % 10 == 0
            else None if i % 53 == 0 else f"p{rng.randrange(n)}"
        )
        admitted_at = datetime(2021, 1, 1) + timedelta(days=rng.randrange(1000))
        rows.append(
            visit(
                f"v{i:05}",
                los,
                patient_id=patient_id,
                admitted_at=admitted_at,
                **features,
            )
        )
    return rows


def build_xlsx(
    rows: list[list], shared: bool = False, date_1904: bool = False
) -> bytes:
    """Build an .xlsx file with the rows in its first tab, which is stored as sheet2.xml.

    Tuple values are written as rich text, with one styled run per element.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings = []

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, datetime):
            days = (
                value - (datetime(1904, 1, 1) if date_1904 else datetime(1899, 12, 30))
            ) / timedelta(days=1)
            return f'<c r="{address}" s="{1 + value.second % 2}"><v>{days}</v></c>'
        if isinstance(value, int | float):
            return f'<c r="{address}" s="3"><v>{value}</v></c>'
        if isinstance(value, tuple):
            text = (
                "".join(f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>" for run in value)
                + "<rPh><t>hint</t></rPh>"
            )
        else:
            text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="{rel_id}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'

    def build_row_xml(row_number: int, values: list) -> str:
        non_null_values = {
            letter: value
            for letter, value in zip(ascii_uppercase, values)
            if value is not None
        }
        cells = [
            build_cell_xml(f"{letter}{row_number}", value)
            for letter, value in non_null_values.items()
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_data = "".join(
        build_row_xml(row_number, values)
        for row_number, values in enumerate(rows, 1)
        if values
    )
    parts = {
        "_rels/.rels": build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{relationships_ns}"><workbookPr date1904="{int(date_1904)}"/><sheets>
            <sheet name="Data" sheetId="2" r:id="second"/><sheet name="Notes" sheetId="1" r:id="first"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            first=("worksheet", "worksheets/sheet1.xml"),
            second=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
            looks=("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/styles.xml": f"""<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
