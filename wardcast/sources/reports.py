"""Read and write JSON evaluation reports keyed by model name: run-<name>/<metrics|confusion|importance>.json."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.files import write_files
from wardcast.sources.folder import (
    Folder,
    get_current_version_path,
    publish_new_version,
)

_REPORT_PATH_PATTERN = "/run-([^/]*)/([^/]*)[.]json$"


def add_reports(reports_df: DataFrame, reports_dir: str) -> None:
    """Write one file per (run_id, report_kind, json_text) row, overwriting any report of the same run and kind."""
    _write_reports(
        reports_df, get_current_version_path(reports_df.sparkSession, reports_dir)
    )


def replace_reports(reports_df: DataFrame, reports_dir: str) -> None:
    """Atomically replace all reports in a directory by publishing a new version."""
    with publish_new_version(reports_df.sparkSession, reports_dir) as version:
        _write_reports(reports_df, version.path)


def has_reports(spark: SparkSession, reports_dir: str) -> bool:
    version_path = get_current_version_path(spark, reports_dir)
    return version_path != reports_dir or Folder(spark, reports_dir).count("run-*") > 0


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the current reports as file_id, run_id (a string here), report_kind, written_at and json_text."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    version_path = get_current_version_path(spark, reports_dir)
    # Globbing on run-* excludes version directories that were started but never published.
    has_runs = Folder(spark, version_path).count("run-*") > 0
    files_df = (
        reader.load(f"{version_path}/run-*")
        if has_runs
        else reader.load(version_path).limit(0)
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        f"url_decode(regexp_extract(path, '{_REPORT_PATH_PATTERN}', 1)) AS run_id",
        f"regexp_extract(path, '{_REPORT_PATH_PATTERN}', 2) AS report_kind",
        "cast(modificationTime AS timestamp_ntz) AS written_at",
        "string(content) AS json_text",
    )


def _write_reports(reports_df: DataFrame, output_dir: str) -> None:
    name_expr = (
        "concat('run-', url_encode(string(run_id)), '/', report_kind, '.json') AS name"
    )
    write_files(
        reports_df.selectExpr(name_expr, "binary(json_text) AS content"), output_dir
    )
