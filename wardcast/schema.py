"""Column names, length-of-stay classes and table schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

CATEGORIES = ("sex", "chapter", "ward", "care_type", "arrival_mode", "admit_day")
FEATURES = ("age", *CATEGORIES)

SHORT, MEDIUM, LONG = CLASSES = (0, 1, 2)
# Suffixes of per-class columns, such as n_long or p_short.
CLASS_SUFFIXES = ("short", "medium", "long")

DEFAULT_SEED = 42

# Training and scoring use these columns alongside the features, so they cannot be used as feature names.
_RESERVED_COLUMNS = (
    *(
        "visit_id",
        "patient_id",
        "los_class",
        "split_name",
        "fold",
        "lot",
        "salt",
        "set_no",
        "held_out",
        "oversampled",
    ),
    *(
        "n",
        "n_train",
        "n_check",
        "cell",
        "copy_no",
        "stands_for",
        "is_synthetic",
        "row_key",
        "base_id",
        "neighbor_id",
    ),
    *("has_unknown", "totals", "probabilities", "predicted_class", "model_name"),
    *(f"{prefix}_{suffix}" for prefix in ("n", "p") for suffix in CLASS_SUFFIXES),
)

# Maps the hospital's admission export headers to canonical column names.
EXPORT_HEADERS = {
    "rm": "patient_id",
    "no_registrasi": "visit_id",
    "tglmasuk": "admitted_at",
    "tglkeluar": "discharged_at",
    "usia": "age_text",
    "jenis_kelamin": "sex",
    "kode_ICD": "diagnosis_code",
    "Diagnosa": "diagnosis_text",
    "ruang": "ward",
    "jenis_perawatan": "care_type",
    "cara_datang": "arrival_mode",
    "status_keluar": "discharge_status",
}

# Maps scoring upload headers to canonical column names, in feature order.
UPLOAD_HEADERS = {
    "usia": "age_text",
    "jenis_kelamin": "sex",
    "bab_diagnosis": "chapter",
    "ruang_perawatan": "ward",
    "jenis_perawatan": "care_type",
    "cara_datang": "arrival_mode",
    "hari_masuk": "admit_day",
}

LINE_COLUMNS = tuple(EXPORT_HEADERS.values())
RAW_COLUMNS = tuple(header.lower() for header in EXPORT_HEADERS)
SCORING_INPUTS = tuple(UPLOAD_HEADERS.values())

ADMISSION_LINES = {
    "source_row": "bigint",
    "exported_at": "timestamp_ntz",
    **dict.fromkeys(RAW_COLUMNS, "string"),
}
VISITS = {
    "patient_id": "string",
    "visit_id": "string",
    "admitted_at": "timestamp_ntz",
    "age": "double",
    "sex": "string",
    "diagnosis_code": "string",
    "diagnosis_text": "string",
    "chapter": "string",
    "ward": "string",
    "care_type": "string",
    "arrival_mode": "string",
    "admit_day": "string",
    "los": "int",
    "los_class": "int",
}
ARCHIVED_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "file_bytes": "binary",
}
UPLOAD_ROWS = {
    "row_id": "bigint",
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    **dict.fromkeys((*SCORING_INPUTS, "patient_id", "remark"), "string"),
}
INTAKE_FORMS = {
    "form_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "visit_id": "string",
    **dict.fromkeys(("age_years", "age_months", "age_days"), "int"),
    **dict.fromkeys(CATEGORIES, "string"),
}
LABELLED_FEATURES = {
    "age": "double",
    **dict.fromkeys(CATEGORIES, "int"),
    "los_class": "int",
}
HOLDOUT_ROWS = {"row_id": "bigint", **LABELLED_FEATURES}
PREDICTION_LOG = {
    **dict.fromkeys(("run_name", "model_name", "split_name", "visit_id"), "string"),
    "actual_class": "int",
    "predicted_class": "int",
}
REPORT_FILES = {
    "file_id": "bigint",
    "run_id": "bigint",
    "report_kind": "string",
    "written_at": "timestamp_ntz",
    "json_text": "string",
}
TREE_NODES = {
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "threshold": "double",
    "left_no": "int",
    "right_no": "int",
    "cover": "double",
    "scores": "array<double>",
}
MODEL_NODES = {"model_name": "string", **TREE_NODES}
VOCABULARY = {"feature": "string", "category": "string", "category_code": "int"}
ICD_CHAPTERS = {"chapter": "string", "chapter_title": "string"}

TABLES = {
    "admission_lines": ADMISSION_LINES,
    "export_files": ARCHIVED_FILES,
    "visit_history": VISITS,
    "upload_rows": UPLOAD_ROWS,
    "upload_files": ARCHIVED_FILES,
    "intake_forms": INTAKE_FORMS,
    "holdout_rows": HOLDOUT_ROWS,
    "prediction_log": PREDICTION_LOG,
    "report_files": REPORT_FILES,
    "model_nodes": MODEL_NODES,
    "model_vocabulary": VOCABULARY,
    "icd_chapters": ICD_CHAPTERS,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(f"{input_name} lacks the columns: {', '.join(self.missing)}")


@dataclass(frozen=True)
class Features:
    """A model's ordered input features. Those in `categories` are label-encoded; the rest are numeric."""

    names: tuple[str, ...]
    categories: tuple[str, ...]

    @classmethod
    def of(cls, names: Iterable[str], categories: Iterable[str]) -> "Features":
        """Build a validated feature list. The order of `categories` does not matter."""
        names, categories = tuple(names), set(categories)
        features = cls(names, tuple(name for name in names if name in categories))
        if not names or len({name.lower() for name in names}) < len(names):
            raise ValueError(
                f"A model needs one or more different features, not {list(names)}"
            )
        if unknown_categories := sorted(categories.difference(names)):
            raise ValueError(
                f"These categories are not among the features: {', '.join(unknown_categories)}"
            )
        reserved = {*_RESERVED_COLUMNS, *features.bands, *features.codes}
        if invalid := [
            name
            for name in names
            if not (name.isascii() and name.isidentifier()) or name.lower() in reserved
        ]:
            raise ValueError(
                f"These columns need other names to serve as features: {', '.join(invalid)}"
            )
        return features

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categories)

    @property
    def bands(self) -> tuple[str, ...]:
        """The intermediate columns that hold each numeric feature's bin."""
        return tuple(f"{name}_band" for name in self.numbers)

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(f"{name}_code" for name in self.categories)

    @property
    def coded(self) -> tuple[str, ...]:
        """The model input columns after encoding, with `<name>_code` in place of each categorical feature."""
        return tuple(
            f"{name}_code" if name in self.categories else name for name in self.names
        )

    @property
    def schema(self) -> Schema:
        return {
            name: "string" if name in self.categories else "double"
            for name in self.names
        }


STANDARD_FEATURES = Features(FEATURES, CATEGORIES)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Fail fast with an error listing every missing column. Matching is case-insensitive, as in Spark."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in actual_columns]
    if missing:
        raise MissingColumnsError(input_name, missing)


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )
