"""Jobs that prepare training data, fit models and save them as bundles."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.expressions import class_counts, named_exprs
from wardcast.models.boosting import BoostingSetting, fit_boosting
from wardcast.models.bundle import Bundle, load_bundle, create_vocabulary_edition
from wardcast.models.forest import fit_forest
from wardcast.models.forest_nodes import ForestSetting
from wardcast.models.grid import AGE_BINS
from wardcast.models.scoring import (
    PROBABILITY_COLUMNS,
    union_model_results,
    score_rows,
    with_predictions,
)
from wardcast.models.search import (
    BOOSTING_GRID,
    FOREST_GRID,
    search_boosting,
    search_forest,
    search_sets,
)
from wardcast.models.training_data import OVERSAMPLED, PLAIN, TrainingData, prepare
from wardcast.models.tree_model import BOOSTING, FAMILIES, FOREST, TreeModel
from wardcast.operators import metrics
from wardcast.operators.encoding import Vocabulary, fit_vocabulary
from wardcast.operators.features import (
    HISTORY_FEATURES,
    select_features,
    with_patient_history,
)
from wardcast.operators.folds import (
    N_FOLDS,
    TEST_FOLD,
    assign_training_folds,
    with_folds,
    with_holdout,
)
from wardcast.operators.oversampling import (
    build_cross_validation_sets,
    oversample_classes,
)
from wardcast.plans.maintenance import check_same_scores
from wardcast.schema import (
    CATEGORIES,
    CLASSES,
    DEFAULT_SEED,
    FEATURES,
    STANDARD_FEATURES,
    VISITS,
    Features,
)
from wardcast.session import materialize, run_concurrently
from wardcast.sources.folder import publish_new_version
from wardcast.sources.tables import (
    read_table,
    read_visits,
    cast_to_schema,
    write_csv,
    write_parquet,
    write_summaries,
)

TRAINING_COLUMNS = ("visit_id", "patient_id", *FEATURES, "los_class")
DEFAULT_SETTINGS = {BOOSTING: BoostingSetting(), FOREST: ForestSetting()}

_SPLIT_NAME_EXPR = f"if(fold = {TEST_FOLD}, 'test', 'train') AS split_name"


class PatientLeakageError(RuntimeError):
    """Raised when a patient appears in both the training and validation sets of a fold."""


def save_vocabulary(spark: SparkSession, visits: str, output: str) -> DataFrame:
    """Fit the category vocabulary on a visit table, save it for scoring and return its entries."""
    with create_vocabulary_edition(
        fit_vocabulary(read_visits(spark, visits, CATEGORIES)), output
    ) as (_, entries):
        return entries


def add_patient_history(spark: SparkSession, visits: str, output: str) -> DataFrame:
    """Add point-in-time features describing the patient's prior stays as of each admission.

    Writes and returns visits.parquet, with n_prior, n_prior_long, prior_days, last_los and days_since_last.
    """
    visits_df = cast_to_schema(read_table(spark, visits, "The visit table"), VISITS)
    with publish_new_version(spark, output) as version:
        return write_parquet(
            with_patient_history(visits_df), f"{version.path}/visits.parquet"
        )


def oversample_visits(
    spark: SparkSession,
    visits: str,
    numbers: Sequence[str] = STANDARD_FEATURES.numbers,
    categories: Sequence[str] = CATEGORIES,
    targets: Mapping[int, int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample length-of-stay classes to target sizes using the given numeric and categorical features.

    By default, every class is oversampled to the majority class size. Returns both real and synthetic rows.
    """
    features = Features.of((*numbers, *categories), categories)
    features_df = select_features(
        read_table(spark, visits, "The visit table"), features, keep=["visit_id"]
    )
    return oversample_classes(features_df, features, targets, seed)


def split_holdout(
    spark: SparkSession, visits: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out 20% of visits by patient, and encode both splits with a vocabulary fitted on the training split.

    Publishes the vocabulary and holdout.csv together, and writes the `split` summary. Returns all encoded visits
    with their split_name.
    """
    split_df = with_holdout(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    counts = materialize(
        split_df.groupBy("split_name", *CATEGORIES, "los_class").agg(
            *named_exprs(n="count(*)")
        )
    )
    with create_vocabulary_edition(
        fit_vocabulary(counts.filter("split_name = 'train'"), "n"), output
    ) as (version, entries):
        encoded_df = Vocabulary(entries).encode(split_df)
        _write_holdout(encoded_df, version.path)
    write_summaries(output, split=_compute_split_sizes(counts))
    return encoded_df.selectExpr(
        "visit_id", "patient_id", "split_name", *FEATURES, "los_class"
    )


def write_fold_sets(
    spark: SparkSession, visits: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the five cross-validation sets for reuse across searches, oversampling only the training rows.

    Writes fold_sets, partitioned by fold and side. Returns the row counts per fold, side and class.
    """
    folds_df = with_folds(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    fold_sets = write_parquet(
        build_cross_validation_sets(folds_df, seed=seed),
        f"{output}/fold_sets",
        ["fold", "side"],
    )
    patient_groups = fold_sets.filter("NOT is_synthetic").groupBy("fold", "patient_id")
    if (
        not patient_groups.agg(
            *named_exprs(leaks="bool_or(side = 'train') AND bool_or(side != 'train')")
        )
        .filter("leaks")
        .isEmpty()
    ):
        raise PatientLeakageError(
            f"A patient is on both sides of a fold in {output}/fold_sets"
        )
    keys = ["fold", "side", "los_class"]
    count_exprs = named_exprs(
        n_real="count_if(NOT is_synthetic)", n_synthetic="count_if(is_synthetic)"
    )
    counts = fold_sets.groupBy(*keys).agg(*count_exprs)
    key_combinations = (
        spark.range(N_FOLDS, numPartitions=1)
        .selectExpr("int(id) AS fold", "explode(array('train', 'validation')) AS side")
        .selectExpr("*", f"explode(array{CLASSES}) AS los_class")
    )
    return key_combinations.join(counts, keys, "left").fillna(0)


def fit_model(
    spark: SparkSession,
    visits: str,
    bundle: str,
    family: str,
    seed: int = DEFAULT_SEED,
    age_bins: int = AGE_BINS,
) -> DataFrame:
    """Fit a 'boosting' or 'forest' model on the training split with default hyperparameters and no oversampling.

    Saves the bundle. Returns every visit with its split_name and predictions.
    """
    split_df = with_holdout(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    data = prepare(split_df, [PLAIN], seed, age_bins=age_bins)
    model = fit_default_model(data, family)
    Bundle(
        {family: model},
        data.vocabulary,
        family,
        {family: _get_default_metadata(family)},
    ).save(bundle)
    predictions = predict_visits(data, model, data.vocabulary.encode(split_df))
    return predictions.selectExpr(
        "visit_id", "los_class", "split_name", *PROBABILITY_COLUMNS, "predicted_class"
    )


def search_settings(
    spark: SparkSession,
    visits: str,
    bundle: str,
    family: str,
    seed: int = DEFAULT_SEED,
    age_bins: int = AGE_BINS,
) -> DataFrame:
    """Tune one model family's hyperparameters with patient-grouped cross-validation over all visits.

    Saves the refitted model with its hyperparameters and score. Returns the score of every candidate and fold.
    """
    search_fn = {BOOSTING: search_boosting, FOREST: search_forest}[family]
    folds_df = with_folds(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    data = prepare(folds_df, search_sets(), seed, age_bins=age_bins)
    result = search_fn(data)
    Bundle(
        {family: result.model}, data.vocabulary, family, {family: result.notes()}
    ).save(bundle)
    return result.scores


def train_models(
    spark: SparkSession,
    visits: str,
    bundle: str,
    search: bool = True,
    choose_by_search: bool = False,
    seed: int = DEFAULT_SEED,
    boosting_grid: Sequence[BoostingSetting] = BOOSTING_GRID,
    forest_grid: Sequence[ForestSetting] = FOREST_GRID,
    age_bins: int = AGE_BINS,
) -> DataFrame:
    """Train both model families on the oversampled training split and make the champion the bundle's active model.

    If `search` is false, both use default hyperparameters. The champion is selected by test macro-F1, which gives
    that score a slight optimistic bias; `choose_by_search` selects by cross-validation score instead.

    The bundle's holdout.csv and encoded_visits.parquet are published atomically with its models, so their encodings
    always match. Also writes summaries of the split, the searches and overfitting. Returns the predictions of the
    reloaded models for every visit.
    """
    if choose_by_search and not search:
        raise ValueError(
            "Without a search there is no cross-validation score to choose by"
        )
    split_df = with_holdout(read_visits(spark, visits, TRAINING_COLUMNS), seed=seed)
    if search:
        data = prepare(
            assign_training_folds(split_df, seed=seed),
            search_sets(),
            seed,
            age_bins=age_bins,
        )
        results = run_concurrently(
            spark,
            lambda: search_boosting(data, boosting_grid),
            lambda: search_forest(data, forest_grid),
        )
        models = [result.model for result in results]
        metadata = {result.model.name: result.notes() for result in results}
        search_scores = {
            f"{result.model.name}_search": result.scores for result in results
        }
    else:
        data = prepare(split_df, [OVERSAMPLED], seed, age_bins=age_bins)
        models, metadata, search_scores = (
            fit_both_families(data),
            {family: _get_default_metadata(family) for family in FAMILIES},
            {},
        )

    confusion_matrices = materialize(
        union_model_results(
            models, lambda model: compute_split_confusion_matrices(data, model)
        )
    )
    champion = (
        max(FAMILIES, key=lambda name: metadata[name]["mean_f1"])
        if choose_by_search
        else _select_best_model_on_test(confusion_matrices)
    )

    trained_bundle = Bundle(
        {model.name: model for model in models}, data.vocabulary, champion, metadata
    )
    with publish_new_version(spark, bundle) as version:
        encoded_df = write_parquet(
            data.vocabulary.encode(split_df).drop("fold"),
            f"{version.path}/encoded_visits.parquet",
        )
        run_concurrently(
            spark,
            lambda: _write_holdout(encoded_df, version.path),
            lambda: trained_bundle.write_into(version),
        )
    split_sizes = _compute_split_sizes(
        data.visit_counts.selectExpr("*", _SPLIT_NAME_EXPR)
    )
    write_summaries(
        bundle,
        split=split_sizes,
        overfitting=metrics.compute_overfit_gap(confusion_matrices, ["model_name"]),
        **search_scores,
    )
    reloaded_bundle = load_bundle(spark, bundle)
    check_same_scores(trained_bundle, reloaded_bundle, data.visit_counts)
    return union_model_results(
        reloaded_bundle.models.values(),
        lambda model: predict_visits(data, model, encoded_df),
    ).selectExpr(
        "visit_id",
        "model_name",
        "los_class",
        "split_name",
        "predicted_class",
        f"model_name = '{champion}' AS is_champion",
    )


def train_on_features(
    spark: SparkSession,
    visits: str,
    bundle: str,
    features: Sequence[str] = FEATURES,
    categories: Sequence[str] | None = None,
    label: str = "los_class",
    oversample: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train both model families on the given features and save the feature list with the models.

    Features are columns of the visit table, or admit_hour and admit_month. Those in `categories` (by default, the
    string columns of the standard visit schema) are encoded; the rest are numeric. Trees treat a null numeric value
    as larger than any other, and oversampling treats it as a separate category. See train_on_split for the outputs.
    """
    if categories is None:
        categories = [name for name in features if VISITS.get(name) == "string"]
    selected_features = Features.of(features, categories)
    features_df = select_features(
        read_table(spark, visits, "The visit table"), selected_features, label
    )
    return train_on_split(
        with_holdout(features_df, seed=seed),
        bundle,
        selected_features,
        label,
        oversample,
        seed,
    )


def train_with_history(
    spark: SparkSession, visits: str, bundle: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train both model families on the standard features plus point-in-time patient history features.

    The split is by patient, so no test stay leaks into a training visit's history. The bundle can score tables
    written by add_patient_history. See train_on_split for the outputs and return value.
    """
    selected_features = Features.of((*FEATURES, *HISTORY_FEATURES), CATEGORIES)
    visits_with_history = with_patient_history(
        read_visits(spark, visits, (*TRAINING_COLUMNS, "admitted_at", "los"))
    )
    split_df = with_holdout(
        materialize(select_features(visits_with_history, selected_features)), seed=seed
    )
    return train_on_split(split_df, bundle, selected_features, seed=seed)


def train_on_split(
    split_df: DataFrame,
    bundle: str,
    features: Features,
    label: str = "los_class",
    oversample: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit both model families on the training split, using the given features and default hyperparameters.

    Publishes the models, vocabulary, feature names and types, and holdout.csv as one bundle. The model with the best
    test score is set as active. Writes the `fits` summary with each model's test macro-F1 and long-stay recall.
    Returns predictions for every visit from the reloaded models, which rely only on the saved feature list.
    """
    spark = split_df.sparkSession
    data = prepare(
        split_df, [OVERSAMPLED if oversample else PLAIN], seed, features=features
    )
    models = fit_both_families(data)
    confusion_matrices = materialize(
        union_model_results(
            models, lambda model: compute_split_confusion_matrices(data, model)
        )
    )
    metadata = {family: _get_default_metadata(family) for family in FAMILIES} | {
        "label": label
    }
    trained_bundle = Bundle(
        {model.name: model for model in models},
        data.vocabulary,
        _select_best_model_on_test(confusion_matrices),
        metadata,
    )
    with publish_new_version(spark, bundle) as version:
        _write_holdout(data.vocabulary.encode(split_df), version.path, features)
        trained_bundle.write_into(version)
    test_metrics = metrics.with_metrics(
        confusion_matrices.filter("split_name = 'test'")
    )
    write_summaries(
        bundle,
        fits=test_metrics.select("model_name", "n_rows", "f1_macro", "long_recall"),
    )
    reloaded_bundle = load_bundle(spark, bundle)
    predictions = union_model_results(
        reloaded_bundle.models.values(),
        lambda model: score_rows(split_df, reloaded_bundle, model),
    )
    return predictions.select(
        "visit_id",
        "model_name",
        "los_class",
        "split_name",
        *PROBABILITY_COLUMNS,
        "predicted_class",
    )


def fit_default_model(data: TrainingData, family: str) -> TreeModel:
    """Fit a model of the given family on the first training set with default hyperparameters."""
    hyperparameters = DEFAULT_SETTINGS[family]
    return (
        fit_boosting(data, hyperparameters)[0]
        if family == BOOSTING
        else fit_forest(data, hyperparameters)
    )


def fit_both_families(data: TrainingData) -> list[TreeModel]:
    return run_concurrently(
        data.cells.sparkSession,
        lambda: fit_default_model(data, BOOSTING),
        lambda: fit_default_model(data, FOREST),
    )


def predict_visits(
    data: TrainingData, model: TreeModel, encoded_df: DataFrame
) -> DataFrame:
    """Return predictions for the visits aggregated in `data`. The model is applied per cell, not per visit."""
    cell_predictions = with_predictions(data.visit_cells(), model).select(
        "cell", *PROBABILITY_COLUMNS, "predicted_class"
    )
    return data.hand_out(encoded_df, cell_predictions)


def compute_split_confusion_matrices(data: TrainingData, model: TreeModel) -> DataFrame:
    """Compute a model's confusion matrix for each split_name, excluding synthetic visits."""
    predictions = with_predictions(
        data.visit_counts.selectExpr("*", _SPLIT_NAME_EXPR), model
    )
    return metrics.compute_confusion_matrices(
        predictions, ["split_name"], actual="los_class", weight="n"
    )


def _select_best_model_on_test(confusion_matrices: DataFrame) -> str:
    test_matrices = confusion_matrices.filter("split_name = 'test'").withColumnRenamed(
        "split_name", "run_name"
    )
    champion = metrics.select_champions(test_matrices).first()
    return champion.model_name if champion else metrics.TIEBREAK_MODEL


def _get_default_metadata(family: str) -> dict:
    return {"setting": asdict(DEFAULT_SETTINGS[family])}


def _compute_split_sizes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("split_name").agg(
        *named_exprs(n_visits="sum(n)"), *class_counts(weight="n")
    )


def _write_holdout(
    encoded_df: DataFrame, output: str, features: Features = STANDARD_FEATURES
) -> None:
    holdout_df = encoded_df.filter("split_name = 'test'").selectExpr(
        "xxhash64(visit_id) AS row_id", *features.names, "los_class"
    )
    write_csv(holdout_df, f"{output}/holdout.csv")
