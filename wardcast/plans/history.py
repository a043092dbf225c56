"""Jobs that maintain the visit history table and its derived outputs."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.operators import capacity, cleaning
from wardcast.operators.capacity import ALERT_SHARE_THRESHOLD, with_period
from wardcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from wardcast.operators.joins import look_up
from wardcast.plans.cleaning import read_export
from wardcast.schema import VISITS, to_ddl
from wardcast.session import materialize, run_concurrently
from wardcast.sources.merges import apply_changes, merge
from wardcast.sources.monthly import MonthlyTable, repartition_by_month
from wardcast.sources.tables import (
    conform_to_schema,
    read_csv,
    read_period,
    read_visits,
    list_stored_periods,
    write_csv,
    write_parquet,
)

PRIMARY_LINE_COLUMNS = (*VISITS, "source_row", "exported_at")

_WARD_LOAD_COLUMNS = {
    name: VISITS[name] for name in ("admitted_at", "ward", "los", "los_class")
}


class ExportMismatchError(RuntimeError):
    """Raised when visits read back from a CSV export differ from the source."""


def publish_capacity_report(
    spark: SparkSession,
    visits: str,
    output: str,
    alert_share: float = ALERT_SHARE_THRESHOLD,
) -> DataFrame:
    """Publish the ward load, summary metrics and long-stay alert for every month.

    Writes and returns `capacity_report`, partitioned by month.
    """
    visits_df = read_visits(spark, visits, _WARD_LOAD_COLUMNS)
    report = repartition_by_month(
        capacity.build_capacity_report(visits_df, alert_share)
    )
    return write_parquet(report, f"{output}/capacity_report", ["period"])


def list_months(spark: SparkSession, visits: str) -> DataFrame:
    """List the admission months available in a visit table with their labels, and flag the latest."""
    if periods := list_stored_periods(spark, visits):
        return capacity.label_periods(
            spark.range(1).select(F.explode(F.lit(periods)).alias("period"))
        )
    return capacity.label_periods(
        with_period(read_visits(spark, visits, ["admitted_at"]))
        .select("period")
        .distinct()
    )


def view_month(
    spark: SparkSession,
    visits: str,
    period: str | None = None,
    alert_share: float = ALERT_SHARE_THRESHOLD,
) -> DataFrame:
    """Return the ward load, metrics and long-stay alert for one admission month ('yyyy-MM'), by default the latest.

    If the table is partitioned by month, as written by the cleaning jobs, only that partition is read.
    """
    periods = list_stored_periods(spark, visits)
    period = period or max(periods, default=None)
    if period in periods:
        visits_df = conform_to_schema(
            read_period(spark, visits, period), _WARD_LOAD_COLUMNS, "The visit table"
        )
    elif periods:
        visits_df = spark.createDataFrame([], to_ddl(_WARD_LOAD_COLUMNS))
    else:
        visits_df = read_visits(spark, visits, _WARD_LOAD_COLUMNS)
    return capacity.build_capacity_report(
        capacity.filter_period(visits_df, period), alert_share
    ).drop("is_latest")


def store_history(spark: SparkSession, visits: str, table: str) -> DataFrame:
    """Initialize a month-partitioned history table from a plain visit table, unless it already exists."""
    history = MonthlyTable(spark, table)
    if not history.exists():
        initial_visits = with_period(read_visits(spark, visits)).selectExpr(
            "*", "'kept' AS origin", "1 AS version"
        )
        apply_changes(history, initial_visits, initial_visits.limit(0), ["visit_id"])
    return history.read()


def rebucket(spark: SparkSession, table: str, n_buckets: int = 64) -> None:
    """Rebucket a table whose buckets have grown too large, so that merges rewrite less of each monthly partition."""
    monthly_table = MonthlyTable(spark, table)
    if monthly_table.key is None:
        raise ValueError(f"No table with a key is stored at {table}")
    monthly_table.bucket_by(monthly_table.key, n_buckets)


def merge_export(
    spark: SparkSession, lines: str, table: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert an export's cleaned visits into the history table, so that corrections replace existing rows.

    Returns all stored visits, with `origin` set to their outcome in this merge: 'inserted', 'updated' or 'kept'.
    """
    history = MonthlyTable(spark, table)
    visits = with_period(
        cleaning.clean_visits(read_export(spark, lines), rules=rules)
    ).filter("visit_id IS NOT NULL")
    updates = visits.selectExpr(
        "*", "'inserted' AS origin", f"{history.version + 1} AS version"
    )
    merge(history, updates, "visit_id", on_replace={"origin": "'updated'"})
    return history.read().selectExpr(
        *VISITS, f"if(version = {history.version}, origin, 'kept') AS origin"
    )


def refresh_ward_load(spark: SparkSession, table: str, report: str) -> DataFrame:
    """Incrementally refresh the ward load table from the history table, recomputing only the months that changed.

    Returns the ward load table; `refreshed` flags the months recomputed since the initial build.
    """
    ward_load = MonthlyTable(spark, report)
    refreshed = F.lit(ward_load.exists())
    ward_load.refresh_from(
        MonthlyTable(spark, table),
        lambda visits: capacity.compute_ward_load(visits)
        .drop("stay_days")
        .withColumn("refreshed", refreshed),
    )
    return ward_load.read()


def load_increment(
    spark: SparkSession,
    lines: str,
    table: str,
    until: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean pending exports up to `until` and upsert them into the history table. Exports may arrive out of order.

    A ledger records the line count of each loaded exported_at, so an export that has gained lines is reloaded.
    The ledger is committed together with the data, so an interrupted run is safe to retry. Returns the
    usable stored visits.

    For each visit, the line with the lowest source_row is kept, whether new or stored. Lines that make a visit
    unusable are also stored, with is_usable set to false, because they must still take precedence over later lines.
    """
    export = read_export(spark, lines)
    visits = MonthlyTable(spark, table)
    if until:
        export = export.filter(
            f"exported_at <= TIMESTAMP_NTZ '{datetime.fromisoformat(until)}'"
        )
    available_exports = export.groupBy("exported_at").agg(
        *named_exprs(n_lines="count(*)")
    )
    loaded_exports = (
        spark.read.parquet(f"{table}/{visits.notes['ledger']}")
        if visits.exists()
        else available_exports.limit(0)
    )
    pending_exports = materialize(available_exports.subtract(loaded_exports))
    n_pending, min_exported_at = pending_exports.selectExpr(
        "count(*)", "string(min(exported_at))"
    ).first()
    if n_pending or not visits.exists():
        ledger_path = f"ledgers/{uuid4().hex}"
        loaded_exports.union(pending_exports).hint("rebalance").write.parquet(
            f"{table}/{ledger_path}"
        )
        recent_lines = export.filter(
            F.isnull("exported_at")
            | (F.col("exported_at") >= F.lit(min_exported_at).cast("timestamp_ntz"))
        )
        increment = look_up(
            recent_lines,
            pending_exports.select("exported_at"),
            ["exported_at"],
            "source_row",
        )
        primary_lines = cleaning.select_primary_lines(
            increment, rules=rules
        ).selectExpr(*PRIMARY_LINE_COLUMNS, "is_usable")
        merge(
            visits,
            with_period(primary_lines),
            "visit_id",
            replace_if="new.source_row < stored.source_row",
            ledger=ledger_path,
        )
    return visits.read().filter("is_usable").selectExpr(*PRIMARY_LINE_COLUMNS)


def backfill_increments(
    spark: SparkSession, lines: str, table: str, increments: int = 3
) -> DataFrame:
    """Backfill exports in increments of equal duration, oldest first, and return the loaded visits."""
    start_time, end_time = (
        read_export(spark, lines)
        .agg(F.min("exported_at"), F.max("exported_at"))
        .first()
    )
    for step in range(1, increments if start_time else 0):
        load_increment(
            spark,
            lines,
            table,
            until=str(start_time + (end_time - start_time) * step / increments),
        )
    return load_increment(spark, lines, table)


def export_visits(spark: SparkSession, visits: str, output: str) -> DataFrame:
    """Export a visit table as CSV partitioned by month, and fail unless every visit round-trips unchanged.

    Writes `visits.csv`. Returns monthly statistics for the data read back.
    """
    source_df = read_visits(spark, visits)
    write_csv(
        repartition_by_month(with_period(source_df)), f"{output}/visits.csv", ["period"]
    )
    reloaded_df = (
        source_df
        if source_df.isEmpty()
        else read_csv(spark, f"{output}/visits.csv", VISITS)
    )
    source_checksums, reloaded_checksums = run_concurrently(
        spark,
        lambda: _compute_monthly_checksums(source_df),
        lambda: _compute_monthly_checksums(reloaded_df),
    )
    if mismatched_periods := sorted(
        {str(period) for period, *_ in source_checksums ^ reloaded_checksums}
    ):
        raise ExportMismatchError(
            f"Visits differ after reading back, in the months {', '.join(mismatched_periods)}"
        )
    return (
        with_period(reloaded_df)
        .groupBy("period")
        .agg(
            *named_exprs(
                n_visits="count(*)",
                n_patients="count(DISTINCT nullif(patient_id, ''))",
                first_patient_id="min(nullif(patient_id, ''))",
                last_admitted_at="max(admitted_at)",
                total_los="sum(los)",
                n_missing_texts="count_if(coalesce(diagnosis_text, '') = '')",
                text_length="zeroifnull(sum(length(diagnosis_text)))",
            )
        )
    )


def _compute_monthly_checksums(visits: DataFrame) -> set[tuple]:
    """Return the row count and sum of row hashes per month, to compare tables without shuffling their rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in VISITS)
    visits_by_month = with_period(visits).groupBy("period")
    return set(
        visits_by_month.agg(
            *named_exprs(
                n="count(*)",
                total=f"sum(cast(xxhash64({hash_inputs}) AS decimal(28,0)))",
            )
        ).collect()
    )
