"""Resumable pipeline for cleaning, training, evaluation and scoring.

Each stage reads the outputs of upstream stages. A manifest tracks finished stages: a stage and all downstream
stages are removed from it before the stage starts writing, and the stage is added back only after it succeeds.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardcast.models.bundle import load_bundle
from wardcast.models.scoring import with_predictions
from wardcast.plans.cleaning import clean_export
from wardcast.plans.evaluation import evaluate_models
from wardcast.plans.scoring import score_table
from wardcast.plans.training import train_models
from wardcast.sources.folder import Manifests
from wardcast.sources.tables import read_table

STAGES = ("clean", "train", "evaluate", "score")

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    lines: str,
    uploads: str,
    output: str,
    stage: str | None = None,
    search: bool = False,
) -> DataFrame | None:
    """Run all unfinished stages (clean, train, evaluate, score), or run only `stage`, even if already finished.

    Each stage writes to its own directory under `output`. Returns the champion model's prediction for
    every cleaned visit, or None if training has not finished.
    """
    clean_path = f"{output}/clean"
    bundle_path = f"{output}/train"
    jobs = {
        "clean": lambda: clean_export(spark, lines, clean_path),
        "train": lambda: train_models(
            spark, f"{clean_path}/visits.parquet", bundle_path, search=search
        ),
        "evaluate": lambda: evaluate_models(
            spark, f"{bundle_path}/holdout.csv", bundle_path, f"{output}/evaluate"
        ),
        "score": lambda: score_table(spark, uploads, bundle_path, f"{output}/score"),
    }
    if stage is not None and stage not in STAGES:
        raise ValueError(f"A stage is one of {', '.join(STAGES)}, not {stage!r}")
    manifests = Manifests(spark, output)
    n_finished = len(manifests.current.get("finished", ()))
    if stage is not None and STAGES.index(stage) > n_finished:
        raise ValueError(
            f"The stage {stage!r} needs {STAGES[n_finished]!r} to finish first"
        )

    for stage_name in [stage] if stage else STAGES[n_finished:]:
        _log.info("Starting the stage %s", stage_name)
        manifests.publish({"finished": STAGES[: STAGES.index(stage_name)]})
        jobs[stage_name]()
        manifests.publish({"finished": STAGES[: STAGES.index(stage_name) + 1]})

    if "train" not in manifests.current["finished"]:
        return None
    champion = load_bundle(spark, bundle_path).model
    return with_predictions(
        read_table(spark, f"{bundle_path}/encoded_visits.parquet"), champion
    ).selectExpr(
        "visit_id",
        "patient_id",
        "los_class",
        "split_name",
        f"'{champion.name}' AS model_name",
        "predicted_class",
    )
