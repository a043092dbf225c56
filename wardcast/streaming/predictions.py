"""Streaming jobs for uploads, intake forms and logged predictions. A query's model bundle is fixed at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardcast.functions.expressions import named_exprs
from wardcast.models import scoring
from wardcast.models.bundle import Bundle
from wardcast.operators import capacity, metrics
from wardcast.operators.capacity import with_period
from wardcast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_visit_columns,
    filter_eligible_lines,
)
from wardcast.operators.joins import look_up
from wardcast.session import materialize
from wardcast.sources.folder import Manifests
from wardcast.sources.merges import apply_changes
from wardcast.sources.monthly import MonthlyTable
from wardcast.sources.tables import write_parquet
from wardcast.streaming.runner import (
    DISABLE_STATE_ROW_TRACKING_CONF,
    ROCKSDB_STATE_STORE_CONF,
    for_each_batch,
    inherit_aqe_setting,
    use_stream_defaults,
)

_FORECAST_COLUMNS = ("form_id", "visit_id", "predicted_class", "period")


def append_scores(
    uploads: DataFrame, bundle: Bundle, output: str, every: str | None = None
) -> StreamingQuery:
    """Score uploaded rows into the Parquet table `scores` in a stateless stream with exactly-once output.

    Each batch is scored as a static DataFrame, which supports models and vocabularies of any size. Each batch
    overwrites its own partition, so retries are idempotent.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = scoring.score_uploads(batch_df, bundle).selectExpr(
            "row_id",
            "upload_id",
            *scoring.PROBABILITY_COLUMNS,
            "predicted_class",
            "has_unknown",
            "is_neonate",
        )
        write_parquet(scores, f"{output}/scores/batch_no={batch_id}")

    return for_each_batch(uploads, output, every, score_batch)


def maintain_daily_demand(
    forms: DataFrame, bundle: Bundle, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly table `daily_demand` from a stream of intake forms, deduplicated by form_id.

    The stream only deduplicates. Each batch is scored as a static DataFrame, which supports models of any size, and its
    counts are added to the affected months. The table records the last batch id so that retries do not double count.
    """

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        # The batch must be consumed once to commit the streaming state, even on a retry.
        new_forms = materialize(batch_df)
        table = MonthlyTable(batch_df.sparkSession, f"{output}/daily_demand")
        if table.notes.get("batch_no") == batch_id:
            return
        counts = materialize(
            with_period(
                capacity.compute_daily_demand(scoring.score_forms(new_forms, bundle)),
                "form_date",
            )
        )
        periods = counts.agg(F.collect_set("period")).first()[0]
        if table.exists():
            counts = counts.unionByName(table.read(periods))
        sum_exprs = named_exprs(
            **{name: f"sum({name})" for name in counts.columns if name.startswith("n_")}
        )
        table.write(
            counts.groupBy("form_date", "ward", "period").agg(*sum_exprs),
            periods,
            batch_no=batch_id,
        )

    with use_stream_defaults(forms.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return for_each_batch(
            forms.dropDuplicates(["form_id"]), output, every, merge_counts
        )


def match_forecast_outcomes(
    forms: DataFrame,
    lines: DataFrame,
    bundle: Bundle,
    output: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Match each form's prediction to its visit's actual stay, regardless of arrival order. See read_stored_outcomes.

    A stream-stream join cannot retract a match when a late line corrects the visit. Instead, the state store keeps one
    entry per visit, with the stay from its primary line and the months of its forms. The scored forms are persisted in
    the `forecasts` table. Whenever a visit's state is updated, its forecasts are retracted and matched again.
    """
    keyed_forms = with_period(forms.filter("visit_id IS NOT NULL"), "submitted_at")
    stays = with_visit_columns(filter_eligible_lines(lines, rules), rules).filter(
        "visit_id IS NOT NULL"
    )
    events = keyed_forms.select("visit_id", "period").unionByName(
        stays.selectExpr(
            "visit_id",
            "source_row",
            "if(is_usable, struct(los, los_class), NULL) AS stay",
        ),
        True,
    )
    visit_state = events.groupBy("visit_id").agg(
        *named_exprs(stay="min_by(stay, source_row)", periods="collect_set(period)")
    )
    # Visits without a form have nothing to match yet, so they are kept in state but not emitted.
    updates = visit_state.filter("size(periods) > 0").unionByName(
        keyed_forms.selectExpr("struct(*) AS form"), True
    )

    def upsert_forecasts(batch_df: DataFrame, _: int) -> None:
        changes = materialize(batch_df)
        table = MonthlyTable(batch_df.sparkSession, f"{output}/forecasts")
        visits = changes.filter("form IS NULL")
        new_forms = changes.filter("form IS NOT NULL").select("form.*")
        delete_keys = visits.selectExpr("visit_id", "explode(periods) AS period")
        forecasts = (
            scoring.score_forms(new_forms, bundle)
            .filter("is_valid")
            .select(*_FORECAST_COLUMNS)
        )
        if table.exists():
            forecasts = forecasts.union(
                table.read_partitions(table.partitions_of(delete_keys)).select(
                    *_FORECAST_COLUMNS
                )
            )
        outcomes = visits.select("visit_id", "stay.*")
        upserts = materialize(
            look_up(forecasts.distinct(), outcomes, ["visit_id"], "form_id")
        )
        with inherit_aqe_setting(batch_df.sparkSession, forms.sparkSession):
            apply_changes(table, upserts, delete_keys, ["visit_id"])

    with use_stream_defaults(
        forms.sparkSession, ROCKSDB_STATE_STORE_CONF | DISABLE_STATE_ROW_TRACKING_CONF
    ):
        return for_each_batch(updates, output, every, upsert_forecasts, mode="update")


def read_stored_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the forecasts that match_forecast_outcomes has matched to a clean visit."""
    matched = (
        MonthlyTable(spark, f"{output}/forecasts").read().filter("los IS NOT NULL")
    )
    return matched.selectExpr(
        "form_id",
        "visit_id",
        "predicted_class",
        "los",
        "los_class",
        "predicted_class = los_class AS is_correct",
    )


def monitor_models(
    log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update each run's test metrics and recall warning from a stream of predictions. See read_stored_metrics.

    The state holds one confusion matrix per run and model. Each batch publishes a new snapshot of the metrics.
    """

    def publish_snapshot(confusion_matrices: DataFrame, batch_id: int) -> None:
        run_metrics = metrics.with_metrics(confusion_matrices).withColumn(
            "warning", metrics.is_long_recall_below()
        )
        manifests = Manifests(confusion_matrices.sparkSession, output)
        folder = f"metrics/version={manifests.version + 1}"
        columns = (
            *metrics.RUN_KEYS,
            "n_rows",
            "accuracy",
            "f1_macro",
            "long_recall",
            "warning",
        )
        write_parquet(run_metrics.select(*columns), f"{output}/{folder}")
        manifests.publish({"folder": folder, "batch_no": batch_id})

    with use_stream_defaults(log.sparkSession):
        return for_each_batch(
            metrics.compute_logged_test_matrices(log),
            output,
            every,
            publish_snapshot,
            mode="complete",
        )


def read_stored_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics snapshot published by monitor_models."""
    return spark.read.parquet(f"{output}/{Manifests(spark, output).current['folder']}")
