"""Read and write Parquet and CSV tables with declared schemas."""

import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wardcast.schema import (
    STANDARD_FEATURES,
    TABLES,
    VISITS,
    Features,
    Schema,
    quote_identifier,
    require_columns,
)
from wardcast.session import run_concurrently
from wardcast.sources.folder import Folder, get_current_version_path
from wardcast.sources.monthly import MonthlyTable

MAX_UNSPLIT_CSV_BYTES = 128 << 20
_CSV_FIELD_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
# Matches a complete single-line record. Excludes whitespace-only lines, which Spark's two CSV readers parse differently.
_CSV_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a standard table from <folder>/<name>.parquet and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(folder, name)), TABLES[name], f"The table {name}"
    )


def read_table(
    spark: SparkSession, path: str, table_label: str = "The table"
) -> DataFrame:
    """Read a path as CSV (all string columns) if it ends in .csv, otherwise as a monthly table or plain Parquet.

    In a versioned folder, such as a bundle, the table name resolves against the current version.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    has_parent_folder = parent and not parent.rstrip("/").endswith(":")
    if has_parent_folder and Folder(
        spark, version_path := get_current_version_path(spark, parent)
    ).exists(name):
        path = f"{version_path}/{name}"
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{table_label} is missing: there is nothing at {path}")
    if name.endswith(".csv"):
        return read_csv(spark, path)
    if not name.endswith(".parquet") and (table := MonthlyTable(spark, path)).exists():
        return table.read()
    return spark.read.parquet(path)


def conform_to_schema(
    df: DataFrame, schema: Schema, table_label: str = "The table"
) -> DataFrame:
    """Select exactly the schema's columns by name and cast them to their declared types."""
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, table_label)
    return cast_to_schema(df.selectExpr(*map(quote_identifier, schema)), schema)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns listed in the schema to their declared types. Values that cannot be cast become null."""
    to_cast = [name for name, dtype in df.dtypes if schema.get(name, dtype) != dtype]
    return (
        df.withColumns({name: df[name].try_cast(schema[name]) for name in to_cast})
        if to_cast
        else df
    )


def read_visits(
    spark: SparkSession, path: str, columns: Iterable[str] = VISITS
) -> DataFrame:
    """Read the given columns of a visit table. Raise a descriptive error if the table or a column is missing."""
    table_label = "The visit table"
    return conform_to_schema(
        read_table(spark, path, table_label),
        {name: VISITS[name] for name in columns},
        table_label,
    )


def list_stored_periods(spark: SparkSession, path: str) -> list[str]:
    """List a table's monthly partitions in order without reading them. Return [] if it is not partitioned by month."""
    partition_dirs = Folder(spark, path).names("period=*")
    return [name.removeprefix("period=") for name in partition_dirs] or sorted(
        MonthlyTable(spark, path).folders
    )


def read_period(spark: SparkSession, path: str, period: str) -> DataFrame:
    """Read one partition returned by list_stored_periods without listing or opening the others."""
    table = MonthlyTable(spark, path)
    return (
        table.read([period])
        if table.exists()
        else spark.read.parquet(f"{path}/period={period}")
    )


def read_holdout(
    spark: SparkSession, path: str, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Read the holdout set's encoded features and true class labels."""
    schema = {
        "row_id": "bigint",
        **features.schema,
        **dict.fromkeys(features.categories, "int"),
        "los_class": "int",
    }
    return conform_to_schema(
        read_table(spark, path, "The holdout"), schema, "The holdout"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    max_unsplit_bytes: int = MAX_UNSPLIT_CSV_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV with a header, doubled quotes and quoted newlines. "" is an empty string; an empty field is null.

    Multiline CSV is not splittable, so each file is read by a single task. If a file exceeds `max_unsplit_bytes`,
    a parallel scan first checks whether every line is a complete record. If so, the read is split across tasks.
    """
    # The default nullValue is the empty string, which would also turn a quoted "" into null.
    null_sentinel = uuid.uuid4().hex
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "nullValue": null_sentinel,
    }
    df = spark.read.options(
        **options, multiLine=not _should_split(spark, path, max_unsplit_bytes)
    ).csv(path)
    return (
        df
        if schema is None
        else conform_to_schema(df, schema, f"The CSV table at {path}")
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV table in the dialect of read_csv, preserving surrounding whitespace and microsecond precision."""
    _build_overwrite_writer(df, partition_by).options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    _build_overwrite_writer(df, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quote_identifier, df.columns))
    )


def write_summaries(output: str, **summaries: DataFrame) -> None:
    """Overwrite a job's human-readable summaries at <output>/summaries/<name> as JSON Lines."""

    def write_summary(name: str, df: DataFrame) -> None:
        _build_overwrite_writer(df, ()).option("ignoreNullFields", False).json(
            f"{output}/summaries/{name}"
        )

    spark = next(iter(summaries.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_summary, name, df) for name, df in summaries.items())
    )


def _should_split(spark: SparkSession, path: str, max_unsplit_bytes: int) -> bool:
    """Return whether any file exceeds the size limit and all lines are complete records with the same line ending."""
    lines = spark.read.text(path, lineSep="\n")
    line = F.col("value")
    if lines.filter(F.col("_metadata.file_size") > max_unsplit_bytes).isEmpty():
        return False
    line_endings = (
        lines.select(F.when(line.rlike(_CSV_RECORD_PATTERN), line.endswith("\r")))
        .distinct()
        .collect()
    )
    return len(line_endings) == 1 and line_endings[0][0] is not None


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
