"""Streaming jobs for export lines, admission workbooks and clean visits.

A standard streaming aggregation keeps each visit's current primary line in Spark's state store. Partial aggregation
reduces lines to one per visit before the shuffle, so a visit_id with many lines does not cause skew.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardcast.functions.expressions import named_exprs
from wardcast.functions.stays import month_period
from wardcast.operators import capacity
from wardcast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_visit_columns,
    filter_eligible_lines,
)
from wardcast.schema import VISITS
from wardcast.session import materialize
from wardcast.sources.deliveries import EXPORTS, Deliveries, decode
from wardcast.sources.inbox import watch_inbox, with_original_names
from wardcast.sources.merges import apply_changes
from wardcast.sources.monthly import MonthlyTable
from wardcast.sources.tables import write_parquet
from wardcast.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    for_each_batch,
    use_stream_defaults,
)

STAY_COLUMNS = ("visit_id", "admitted_at", "ward", "los", "los_class")


def stream_primary_line_updates(
    lines: DataFrame, columns: Iterable[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return an update-mode stream of visits with at least one eligible line. Null ids are grouped as one visit.

    `line` holds the given columns and `period` of the primary line, the one with the lowest source_row so far. It is
    null if that line makes the visit unusable. `periods` lists the months of all the visit's usable lines, which covers
    every partition from which an earlier version of the visit must be deleted.
    """
    candidates = capacity.with_period(
        with_visit_columns(filter_eligible_lines(lines, rules), rules)
    )
    return candidates.groupBy("visit_id").agg(
        *named_exprs(
            line=f"min_by(if(is_usable, struct({', '.join(columns)}, period), NULL), source_row)",
            periods="collect_set(if(is_usable, period, NULL))",
        )
    )


def maintain_visits(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert one clean row per visit from export lines that may arrive late or out of order. See read_stored_visits."""
    return _start_visit_upserts(
        stream_primary_line_updates(lines, (*VISITS, "source_row"), rules),
        output,
        "visits",
        every,
    )


def read_stored_visits(spark: SparkSession, output: str) -> DataFrame:
    """Read the visits written by maintain_visits, including the source_row of each visit's primary line."""
    return MonthlyTable(spark, f"{output}/visits").read().drop("period")


def maintain_alerts(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update the monthly table `alerts` from a stream of export lines.

    A late line can update, move or delete a visit, so every month affected by a batch is recomputed.
    """

    def refresh_alerts(spark: SparkSession, stays: MonthlyTable) -> None:
        alerts = MonthlyTable(spark, f"{output}/alerts")
        alerts.refresh_from(
            stays,
            lambda df: capacity.compute_monthly_summary(capacity.compute_ward_load(df)),
        )

    return _start_visit_upserts(
        stream_primary_line_updates(lines, STAY_COLUMNS, rules),
        output,
        "stays",
        every,
        refresh_alerts,
    )


def maintain_ward_load(
    visits: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly table `ward_load` from a stream of clean visits."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes = materialize(batch_df)
        apply_changes(
            MonthlyTable(batch_df.sparkSession, f"{output}/ward_load"),
            changes,
            changes,
            ["ward", "period"],
        )

    with use_stream_defaults(visits.sparkSession):
        return for_each_batch(
            capacity.compute_ward_load(visits),
            output,
            every,
            upsert_batch,
            mode="update",
        )


def load_workbooks(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch a folder and ingest each admission workbook once as it arrives. See read_loaded_workbooks.

    Each batch overwrites its own partition of the `decoded` and `rejected_files` tables, so retries are idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = decode(batch_df, EXPORTS).stored(
            f"{output}/decoded/batch_no={batch_id}"
        )
        write_parquet(
            with_original_names(deliveries.rejected(), inbox),
            f"{output}/rejected_files/batch_no={batch_id}",
        )

    files = watch_inbox(spark, inbox, f"{output}/arrivals", files_per_batch)
    query = for_each_batch(files, output, every or "0 seconds", ingest_batch)
    if every is None:
        # Spark's availableNow trigger would process only one batch from a Python data source.
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def read_loaded_workbooks(spark: SparkSession, output: str) -> Deliveries:
    """Read the lines and per-file validation results written by load_workbooks."""
    return Deliveries(spark.read.parquet(f"{output}/decoded"), EXPORTS)


def build_inbox_report(
    workbooks: Deliveries, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count files, rejected files, lines and lines with an approved discharge by month received."""
    approved_counts = (
        workbooks.rows()
        .groupBy("file_name")
        .agg(F.count_if(rules.approved()).alias("n_approved"))
    )
    return (
        workbooks.verdicts()
        .join(approved_counts, "file_name", "left")
        .groupBy(month_period("received_at").alias("received_month"))
        .agg(
            *named_exprs(
                n_files="count(*)",
                n_rejected="count_if(status != 'ok')",
                n_lines="sum(n_rows)",
                n_approved="zeroifnull(sum(n_approved))",
            )
        )
    )


def _start_visit_upserts(
    updates: DataFrame,
    output: str,
    name: str,
    every: str | None,
    after_upsert: Callable[[SparkSession, MonthlyTable], None] | None = None,
) -> StreamingQuery:
    """Upsert stream_primary_line_updates output into a monthly table. Delete-then-insert makes retries idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes = materialize(batch_df)
        table = MonthlyTable(batch_df.sparkSession, f"{output}/{name}")
        delete_keys = changes.selectExpr("visit_id", "explode(periods) AS period")
        apply_changes(
            table,
            changes.filter("line IS NOT NULL").select("line.*"),
            delete_keys,
            ["visit_id"],
        )
        if after_upsert:
            after_upsert(batch_df.sparkSession, table)

    with use_stream_defaults(updates.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return for_each_batch(updates, output, every, upsert_batch, mode="update")
