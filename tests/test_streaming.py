"""Streaming tests for restarts, crashes between writing and committing a batch, and late-arriving corrections."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_intake_form,
    make_admission_line,
    run_in_new_session,
    save,
    make_upload_row,
    visit,
    build_xlsx,
)
from wardcast.models.bundle import load_bundle
from wardcast.models.tree_model import TreeModel
from wardcast.operators.encoding import Vocabulary
from wardcast.schema import EXPORT_HEADERS, PREDICTION_LOG, RAW_COLUMNS, TABLES
from wardcast.sources.folder import Manifests
from wardcast.sources.monthly import MonthlyTable
from wardcast.streaming import admissions, predictions
from wardcast.streaming.runner import replay_table, watch_folder


class FileStreamSource:
    """A directory-backed streaming source with the schema of one standard table."""

    def __init__(self, spark, tmp_path, table_name: str):
        self._folder = tmp_path / table_name
        self._schema = TABLES[table_name]
        self._folder.mkdir()
        self.stream = watch_folder(spark, str(self._folder), self._schema)

    def deliver(self, *rows: dict) -> None:
        save(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            list(rows),
            self._schema,
        )


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture(scope="module")
def bundle(spark, small_tables):
    return load_bundle(spark, small_tables)


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a helper that fails a streaming query just after its first manifest is published, then restarts it."""
    original_publish = Manifests.publish

    def publish_then_fail(manifests, manifest):
        original_publish(manifests, manifest)
        raise RuntimeError("killed by the test")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed by the test"
        ):
            patch.setattr(Manifests, "publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_late_arriving_first_line_replaces_or_removes_visit(
    spark, tmp_path, output, crash_and_resume
):
    lines = FileStreamSource(spark, tmp_path, "admission_lines")
    lines.deliver(
        make_admission_line(10, "replaced"),
        make_admission_line(11, "removed"),
        make_admission_line(12, None),
        make_admission_line(3, "barred", ruang=None),
    )
    admissions.maintain_visits(lines.stream, output).awaitTermination()
    lines.deliver(
        make_admission_line(1, "replaced", days=9),
        make_admission_line(2, "removed", usia="?"),
        make_admission_line(13, None),
        make_admission_line(14, "barred"),
    )
    crash_and_resume(lambda: admissions.maintain_visits(lines.stream, output))
    visits = (
        admissions.read_stored_visits(spark, output)
        .select("source_row", "visit_id", "los")
        .collect()
    )
    assert sorted(map(tuple, visits)) == [(1, "replaced", 9), (12, None, 1)]


def test_state_store_deduplicates_and_tracks_partitions_to_retract_from(
    spark, tmp_path, output
):
    def make_line_in_month(
        month: int, source_row: int, visit_id: str, **overrides
    ) -> dict:
        return make_admission_line(
            source_row, visit_id, admitted=f"2024-0{month}-05 08:00:00", **overrides
        )

    lines = FileStreamSource(spark, tmp_path, "admission_lines")
    lines.deliver(
        make_line_in_month(1, 10, "moves"),
        make_line_in_month(2, 11, "untouched"),
        make_line_in_month(2, 5, "barred", usia="?"),
    )
    admissions.maintain_visits(lines.stream, output).awaitTermination()
    # Corrupt the February partition so that any attempt to scan it for a visit fails.
    (february_file,) = tmp_path.glob(
        "output/visits/months/*/period=2024-02/*/*.parquet"
    )
    february_file.write_bytes(b"spoilt by the test")
    lines.deliver(make_line_in_month(3, 1, "moves"), make_line_in_month(3, 6, "barred"))
    admissions.maintain_visits(lines.stream, output).awaitTermination()

    visits_table = MonthlyTable(spark, f"{output}/visits")
    assert sorted(visits_table.folders) == ["2024-02", "2024-03"]
    assert visits_table.read(["2024-03"]).select(
        "visit_id", "source_row"
    ).collect() == [("moves", 1)]
    state_df = (
        spark.read.format("statestore")
        .load(f"{output}/checkpoint")
        .select("key.visit_id")
    )
    assert sorted(visit_id for (visit_id,) in state_df.collect()) == [
        "barred",
        "moves",
        "untouched",
    ]


def test_corrections_retract_alert_and_drop_empty_partition(
    spark, tmp_path, output, crash_and_resume
):
    def read_alerts() -> dict:
        return dict(
            MonthlyTable(spark, f"{output}/alerts")
            .read()
            .select("period", "alert")
            .collect()
        )

    lines = FileStreamSource(spark, tmp_path, "admission_lines")
    lines.deliver(
        make_admission_line(10, "a", days=9),
        make_admission_line(11, "b", admitted="2024-01-05 00:00:00"),
    )
    admissions.maintain_alerts(lines.stream, output).awaitTermination()
    assert read_alerts() == {"2024-01": False, "2024-03": True}
    lines.deliver(make_admission_line(1, "a"), make_admission_line(2, "b"))
    crash_and_resume(lambda: admissions.maintain_alerts(lines.stream, output))
    assert read_alerts() == {"2024-03": False}


def test_ward_load_is_idempotent_on_batch_replay(
    spark, tmp_path, output, crash_and_resume
):
    visits = FileStreamSource(spark, tmp_path, "visit_history")
    visits.deliver(visit("a", 1))
    admissions.maintain_ward_load(visits.stream, output).awaitTermination()
    visits.deliver(visit("b", 9))
    crash_and_resume(lambda: admissions.maintain_ward_load(visits.stream, output))
    assert MonthlyTable(spark, f"{output}/ward_load").read().collect() == [
        ("2023-05", "ICU", 1, 0, 1, 10)
    ]


def test_redelivered_forms_are_deduplicated_across_restarts(
    spark, tmp_path, output, bundle, crash_and_resume
):
    forms = FileStreamSource(spark, tmp_path, "intake_forms")
    forms.deliver(
        make_intake_form(1, "a", ward=None),
        make_intake_form(2, "a", ward=None, age_days=31),
    )
    predictions.maintain_daily_demand(forms.stream, bundle, output).awaitTermination()
    forms.deliver(
        make_intake_form(1, "a", ward=None),
        make_intake_form(3, "a", ward=None, age_years=0),
    )
    crash_and_resume(
        lambda: predictions.maintain_daily_demand(forms.stream, bundle, output)
    )
    (demand,) = MonthlyTable(spark, f"{output}/daily_demand").read().collect()
    assert (
        demand.n_invalid,
        demand.n_short + demand.n_medium + demand.n_long,
        demand.n_neonates,
    ) == (1, 2, 1)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_outcome_join_handles_either_arrival_order_and_late_corrections(
    spark, tmp_path, output, bundle, crash_and_resume
):
    forms = FileStreamSource(spark, tmp_path, "intake_forms")
    lines = FileStreamSource(spark, tmp_path, "admission_lines")

    def start_query():
        return predictions.match_forecast_outcomes(
            forms.stream, lines.stream, bundle, output
        )

    def read_los_by_form() -> dict:
        return dict(
            predictions.read_stored_outcomes(spark, output)
            .select("form_id", "los")
            .collect()
        )

    forms.deliver(make_intake_form(1, "form first"), make_intake_form(9, None))
    lines.deliver(
        make_admission_line(10, "line first", days=2), make_admission_line(11, None)
    )
    start_query().awaitTermination()
    assert read_los_by_form() == {}
    forms.deliver(make_intake_form(2, "line first"), make_intake_form(1, "form first"))
    lines.deliver(make_admission_line(12, " form first ", days=3))
    start_query().awaitTermination()
    assert read_los_by_form() == {1: 3, 2: 2}
    lines.deliver(
        make_admission_line(1, "form first", days=8),
        make_admission_line(2, "line first", usia=None),
    )
    crash_and_resume(start_query)
    assert read_los_by_form() == {1: 8}


def test_outcome_join_keeps_one_state_entry_per_visit_and_one_file_per_month(
    spark, tmp_path, output, bundle
):
    forms = FileStreamSource(spark, tmp_path, "intake_forms")
    lines = FileStreamSource(spark, tmp_path, "admission_lines")
    for ids in (range(20), range(20, 40)):
        forms.deliver(*(make_intake_form(n, str(n // 2)) for n in ids))
        lines.deliver(*(make_admission_line(n, str(n)) for n in ids))
        predictions.match_forecast_outcomes(
            forms.stream, lines.stream, bundle, output
        ).awaitTermination()
    assert predictions.read_stored_outcomes(spark, output).count() == 40
    assert spark.read.format("statestore").load(f"{output}/checkpoint").count() == 40
    assert len(MonthlyTable(spark, f"{output}/forecasts").read().inputFiles()) == 1


def test_edge_case_and_duplicate_forms_are_matched_at_most_once(
    spark, tmp_path, output, bundle
):
    forms = FileStreamSource(spark, tmp_path, "intake_forms")
    lines = FileStreamSource(spark, tmp_path, "admission_lines")

    def run_and_collect_outcomes() -> list[tuple]:
        predictions.match_forecast_outcomes(
            forms.stream, lines.stream, bundle, output
        ).awaitTermination()
        return sorted(
            map(
                tuple,
                predictions.read_stored_outcomes(spark, output)
                .select("form_id", "los")
                .collect(),
            )
        )

    lines.deliver(
        make_admission_line(10, "a"),
        make_admission_line(10, "a"),
        make_admission_line(11, "", days=3),
        make_admission_line(12, None),
        make_admission_line(13, "undated"),
    )
    assert run_and_collect_outcomes() == []
    forms.deliver(
        *[make_intake_form(1, "a", ward=None)] * 2,
        make_intake_form(2, "a", submitted_at=datetime(2019, 1, 1)),
        make_intake_form(3, "a", age_days=31),
        make_intake_form(4, ""),
        make_intake_form(5, None),
        make_intake_form(6, "undated", submitted_at=None),
    )
    assert run_and_collect_outcomes() == [(1, 1), (2, 1), (4, 3)]
    forms.deliver(make_intake_form(4, ""))
    lines.deliver(make_admission_line(1, "a", days=7))
    assert run_and_collect_outcomes() == [(1, 7), (2, 7), (4, 3)]


def test_scores_are_appended_exactly_once_across_restarts(
    spark, tmp_path, output, bundle
):
    uploads = FileStreamSource(spark, tmp_path, "upload_rows")
    for row_id in (1, 2):
        uploads.deliver(make_upload_row(row_id))
        predictions.append_scores(uploads.stream, bundle, output).awaitTermination()
    assert sorted(
        row.row_id for row in spark.read.parquet(f"{output}/scores").collect()
    ) == [1, 2]


def test_scores_match_above_and_below_broadcast_thresholds_across_restarts(
    spark, tmp_path, bundle
):
    forest = TreeModel(
        "forest", bundle.models["forest"].nodes, max_broadcast_nodes=5000
    )
    non_broadcast_bundle = replace(
        bundle,
        models={"forest": forest},
        active="forest",
        vocabulary=Vocabulary(bundle.vocabulary.entries, 3),
    )
    bundles_by_output = {
        f"{tmp_path}/small": replace(bundle, active="forest"),
        f"{tmp_path}/large": non_broadcast_bundle,
    }
    uploads = FileStreamSource(spark, tmp_path, "upload_rows")
    forms = FileStreamSource(spark, tmp_path, "intake_forms")
    for offset in (0, 20):
        uploads.deliver(
            *(
                make_upload_row(n, age_text=str(2 * n))
                for n in range(offset, offset + 20)
            )
        )
        forms.deliver(
            *(
                make_intake_form(n, "a", age_years=4 * n, chapter="AJP"[n % 3])
                for n in range(offset + 20)
            )
        )
        for output, scoring_bundle in bundles_by_output.items():
            predictions.append_scores(
                uploads.stream, scoring_bundle, output
            ).awaitTermination()
            predictions.maintain_daily_demand(
                forms.stream, scoring_bundle, f"{output}/forms"
            ).awaitTermination()
    scores = [
        collect_dicts(spark.read.parquet(f"{output}/scores"))
        for output in bundles_by_output
    ]
    demands = [
        collect_dicts(MonthlyTable(spark, f"{output}/forms/daily_demand").read())
        for output in bundles_by_output
    ]
    assert_same_rows(*scores)
    assert_same_rows(*demands)
    assert forest.ensemble is None and len(scores[0]) == 40
    assert (
        sum(
            demands[0][0][name]
            for name in ("n_invalid", "n_short", "n_medium", "n_long")
        )
        == 40
    )


def test_recall_warning_updates_with_prediction_log(
    spark, tmp_path, output, crash_and_resume
):
    false_negative, true_positive = (
        dict(zip(PREDICTION_LOG, ("run", "forest", "test", "a", 2, predicted_class)))
        for predicted_class in (0, 2)
    )
    log = FileStreamSource(spark, tmp_path, "prediction_log")
    log.deliver(false_negative, false_negative, true_positive)
    predictions.monitor_models(log.stream, output).awaitTermination()
    assert predictions.read_stored_metrics(spark, output).first().warning
    log.deliver(true_positive, true_positive)
    crash_and_resume(lambda: predictions.monitor_models(log.stream, output))
    (metrics,) = predictions.read_stored_metrics(spark, output).collect()
    assert (metrics.n_rows, metrics.long_recall, metrics.warning) == (5, 0.6, False)


def test_workbooks_are_loaded_once_even_when_a_batch_has_only_empty_files(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    content = build_xlsx(
        [
            list(EXPORT_HEADERS),
            [make_admission_line(1, "a")[name] for name in RAW_COLUMNS],
        ]
    )
    for name, data in {
        "1.xlsx": content,
        "2.xlsx": b"",
        "3.xlsx": content,
        "4.xlsx": b"",
    }.items():
        (inbox / name).write_bytes(data)
        admissions.load_workbooks(spark, str(inbox), output).awaitTermination()
    loaded = admissions.read_loaded_workbooks(spark, output)
    assert sorted(row.file_name for row in loaded.rows().collect()) == [
        "1.xlsx",
        "3.xlsx",
    ]
    rejected = spark.read.parquet(f"{output}/rejected_files").collect()
    assert sorted(row.file_name for row in rejected) == ["2.xlsx", "4.xlsx"]


def test_files_with_special_character_names_are_processed_once_after_batch_failure(
    spark, tmp_path, output, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("killed by the test")

    (tmp_path / "in box").mkdir()
    names = ["a b+c.xlsx", "50%.xlsx", "é.xlsx"]
    for name in names:
        (tmp_path / "in box" / name).touch()
    (tmp_path / "in box" / "not empty+%20é.xlsx").write_bytes(b"x")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed by the test"
    ):
        patch.setattr(admissions, "write_parquet", fail_write)
        admissions.load_workbooks(
            spark, f"{tmp_path}/in box", output, files_per_batch=1
        )
    admissions.load_workbooks(
        spark, f"{tmp_path}/in box", output, files_per_batch=1
    ).awaitTermination()
    rejected = spark.read.parquet(f"{output}/rejected_files").collect()
    assert sorted(row.file_name for row in rejected) == sorted(
        [*names, "not empty+%20é.xlsx"]
    )
    assert all(row.received_at for row in rejected) and sorted(
        row.batch_no for row in rejected
    ) == [0, 1, 2, 3]


def test_workbook_stream_runs_as_first_job_in_new_session(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "empty.xlsx").touch()
    script = "from wardcast.streaming.admissions import load_workbooks; load_workbooks(spark, 'inbox', 'output')"
    run_in_new_session(script, tmp_path)
    assert (
        spark.read.parquet(f"{tmp_path}/output/rejected_files").first().file_name
        == "empty.xlsx"
    )


def test_replay_table_produces_multiple_micro_batches(spark, small_tables, tmp_path):
    log_df = spark.read.parquet(f"{small_tables}/prediction_log.parquet")
    log_df.repartition(7).write.parquet(f"{tmp_path}/prediction_log.parquet")
    for index, folder in enumerate([small_tables, str(tmp_path)]):
        writer = (
            replay_table(spark, folder, "prediction_log")
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint-{index}")
        query.awaitTermination()
        batch_sizes = [progress.numInputRows for progress in query.recentProgress]
        assert len(batch_sizes) >= 3 and sum(batch_sizes) == log_df.count()
