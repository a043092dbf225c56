"""Command-line interface: ``python -m wardcast <command> <locations> [options]``.

Each command's arguments are generated from its job function's signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardcast.models.bundle import Bundle, load_bundle
from wardcast.operators.cleaning import CleaningRules
from wardcast.plans import (
    cleaning,
    evaluation,
    experiments,
    history,
    maintenance,
    scoring,
    stages,
    training,
)
from wardcast.queries.catalog import run_query
from wardcast.schema import (
    ADMISSION_LINES,
    INTAKE_FORMS,
    PREDICTION_LOG,
    UPLOAD_ROWS,
    VISITS,
)
from wardcast.session import build_session
from wardcast.sources.tables import write_parquet
from wardcast.streaming import admissions, predictions
from wardcast.streaming.runner import watch_folder

COMMANDS: dict[str, Callable] = {
    "run": stages.run_stages,
    "clean": cleaning.clean_export,
    "clean-workbooks": cleaning.clean_workbooks,
    "validate-workbooks": cleaning.validate_workbooks,
    "quarantine": cleaning.quarantine_lines,
    "store-history": history.store_history,
    "merge-export": history.merge_export,
    "rebucket": history.rebucket,
    "load-increment": history.load_increment,
    "refresh-ward-load": history.refresh_ward_load,
    "capacity": history.publish_capacity_report,
    "months": history.list_months,
    "month": history.view_month,
    "export-visits": history.export_visits,
    "vocabulary": training.save_vocabulary,
    "patient-history": training.add_patient_history,
    "oversample": training.oversample_visits,
    "split": training.split_holdout,
    "fold-sets": training.write_fold_sets,
    "fit": training.fit_model,
    "search": training.search_settings,
    "train": training.train_models,
    "train-features": training.train_on_features,
    "train-history": training.train_with_history,
    "compare-oversampling": experiments.compare_oversampling,
    "out-of-fold": experiments.predict_out_of_fold,
    "backtest": experiments.backtest,
    "copy-bundle": maintenance.copy_bundle,
    "refresh-leaves": maintenance.refresh_leaves,
    "evaluate": evaluation.evaluate_models,
    "importance": evaluation.estimate_importance,
    "tune-cutoff": evaluation.tune_cutoff,
    "report-runs": evaluation.report_logged_runs,
    "champions": evaluation.record_champions,
    "compare-runs": evaluation.compare_runs,
    "score": scoring.score_table,
    "score-visits": scoring.score_visits,
    "score-with-champions": scoring.score_with_champions,
    "encode": scoring.encode_table,
    "score-files": scoring.score_files,
    "validate-files": scoring.validate_files,
    "answer-forms": scoring.answer_forms,
    "forecast-beds": scoring.forecast_beds,
    "update-scores": scoring.update_scores,
    "swap-model": scoring.swap_model,
    "stream-visits": admissions.maintain_visits,
    "stream-alerts": admissions.maintain_alerts,
    "stream-ward-load": admissions.maintain_ward_load,
    "stream-workbooks": admissions.load_workbooks,
    "stream-scores": predictions.append_scores,
    "stream-demand": predictions.maintain_daily_demand,
    "stream-outcomes": predictions.match_forecast_outcomes,
    "stream-monitor": predictions.monitor_models,
    "query": run_query,
}

# Streaming inputs are directories of Parquet files. Their schemas are looked up by the job's parameter name.
_STREAM_SCHEMAS = {
    "lines": ADMISSION_LINES,
    "visits": VISITS,
    "uploads": UPLOAD_ROWS,
    "forms": INTAKE_FORMS,
    "log": PREDICTION_LOG,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardcast", description="Hospital length-of-stay analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
        if inspect.signature(job).return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="also write the whole result to FOLDER/result",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    spark = build_session(f"wardcast {args.command}")
    job = COMMANDS[args.command]
    try:
        result = job(
            *(
                _resolve_argument(spark, parameter, args)
                for parameter in inspect.signature(job).parameters.values()
            )
        )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"wardcast {args.command}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        (write_parquet(result, f"{args.save}/result") if args.save else result).show(
            truncate=30
        )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{parameter.name.replace('_', '-')}"
    if annotation is CleaningRules:
        parser.add_argument(
            "--approval-phrase",
            default=default.approval_phrase,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--max-stay-days",
            type=int,
            default=default.max_stay_days,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="a further accepted Spark pattern",
        )
    elif default is inspect.Parameter.empty:
        if annotation is not SparkSession:
            parser.add_argument(parameter.name)
    elif annotation is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    elif annotation in (int, float, str, int | None, str | None):
        value_type = getattr(annotation, "__args__", [annotation])[0]
        parser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )
    elif annotation in (Sequence[str], Sequence[str] | None):
        parser.add_argument(
            flag,
            type=_parse_names,
            default=default,
            metavar="NAME,...",
            help="default: %(default)s",
        )
    elif annotation == Mapping[int, int] | None:
        parser.add_argument(flag, type=_parse_sizes, metavar="CLASS=SIZE,...")


def _parse_names(text: str) -> list[str]:
    return text.replace(",", " ").split()


def _parse_sizes(text: str) -> dict[int, int]:
    return dict(map(int, pair.split("=")) for pair in _parse_names(text))


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    annotation = parameter.annotation
    value = getattr(args, parameter.name, parameter.default)
    if annotation is SparkSession:
        return spark
    if annotation is CleaningRules:
        time_formats = tuple(args.time_format)
        return CleaningRules(
            args.approval_phrase, args.max_stay_days, other_time_formats=time_formats
        )
    if annotation is Bundle:
        return load_bundle(spark, value)
    if annotation is DataFrame:
        return watch_folder(spark, value, _STREAM_SCHEMAS[parameter.name])
    return value
