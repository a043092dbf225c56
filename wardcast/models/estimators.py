"""pyspark.ml estimators for gradient boosting and random forests, for use in a Pipeline or CrossValidator.

They take visits with raw string categories. Encoding and oversampling happen inside `fit`, so synthetic rows
never leak into validation data. For the standard parameter grids, wardcast.models.search is much faster than
a CrossValidator, because it shares passes over the data across all hyperparameter combinations and folds.
"""

from abc import abstractmethod
from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.models.boosting import BoostingSetting, fit_boosting
from wardcast.models.bundle import Bundle, load_bundle
from wardcast.models.forest import fit_forest
from wardcast.models.forest_nodes import ForestSetting
from wardcast.models.grid import AGE_BINS
from wardcast.models.scoring import score_rows
from wardcast.models.training_data import TrainingData, TrainingSet, prepare
from wardcast.models.tree_model import TreeModel
from wardcast.operators.features import select_features
from wardcast.operators.metrics import compute_confusion_matrices, with_metrics
from wardcast.schema import CATEGORIES, DEFAULT_SEED, FEATURES, Features


class StayModel(Model, MLWritable, MLReadable):
    """Adds has_unknown, p_short, p_medium, p_long and predicted_class. Persisted as a standard model bundle."""

    def __init__(self, bundle: Bundle):
        super().__init__()
        self.bundle = bundle

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_rows(dataset, self.bundle)

    def write(self) -> MLWriter:
        return _StayModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StayModelReader(cls)


class _StayModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.bundle.save(path)


class _StayModelReader(DefaultParamsReader):
    def load(self, path: str) -> StayModel:
        return StayModel(load_bundle(self.sparkSession, path))


class _StayClassifier(Estimator):
    oversample = Param(
        Params._dummy(),
        "oversample",
        "whether to add synthetic long stays",
        TypeConverters.toBoolean,
    )
    seed = Param(
        Params._dummy(), "seed", "seed of all random draws", TypeConverters.toInt
    )
    max_depth = Param(
        Params._dummy(), "max_depth", "greatest depth of a tree", TypeConverters.toInt
    )
    age_bins = Param(
        Params._dummy(),
        "age_bins",
        "most ranges of a number that trees tell apart",
        TypeConverters.toInt,
    )
    features = Param(
        Params._dummy(),
        "features",
        "the columns to learn from, in order",
        TypeConverters.toListString,
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "the features that are no numbers",
        TypeConverters.toListString,
    )
    target = Param(
        Params._dummy(),
        "target",
        "the column of classes 0, 1 and 2 to learn",
        TypeConverters.toString,
    )

    _setting_type: type

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            oversample=True,
            seed=DEFAULT_SEED,
            age_bins=AGE_BINS,
            **asdict(self._setting_type())
        )
        self._setDefault(features=FEATURES, categories=CATEGORIES, target="los_class")
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> StayModel:
        features = Features.of(
            self.getOrDefault(self.features), self.getOrDefault(self.categories)
        )
        visits_df = select_features(
            dataset, features, self.getOrDefault(self.target), keep=()
        )
        hyperparams = self._setting_type(
            *(self.getOrDefault(field.name) for field in fields(self._setting_type))
        )
        training_sets = [TrainingSet(oversampled=self.getOrDefault(self.oversample))]
        seed = self.getOrDefault(self.seed)
        age_bins = self.getOrDefault(self.age_bins)
        data = prepare(
            visits_df.withColumn("fold", F.lit(0)),
            training_sets,
            seed,
            age_bins=age_bins,
            features=features,
        )
        model = self._grow(data, hyperparams)
        return StayModel(Bundle({model.name: model}, data.vocabulary, model.name))

    @abstractmethod
    def _grow(self, data: TrainingData, hyperparams) -> TreeModel:
        """Train this estimator's model on the single training set in `data`."""


class BoostedStayClassifier(_StayClassifier):
    """Three-class gradient-boosted trees."""

    n_rounds = Param(
        Params._dummy(),
        "n_rounds",
        "rounds of one tree per class",
        TypeConverters.toInt,
    )
    learning_rate = Param(
        Params._dummy(),
        "learning_rate",
        "share of each step taken",
        TypeConverters.toFloat,
    )

    _setting_type = BoostingSetting

    def _grow(self, data: TrainingData, hyperparams: BoostingSetting) -> TreeModel:
        return fit_boosting(data, hyperparams)[0]


class ForestStayClassifier(_StayClassifier):
    """A class-weighted random forest; max_depth 0 means unlimited."""

    n_trees = Param(Params._dummy(), "n_trees", "number of trees", TypeConverters.toInt)
    min_split = Param(
        Params._dummy(),
        "min_split",
        "fewest rows that a node needs to split",
        TypeConverters.toInt,
    )

    _setting_type = ForestSetting

    def _grow(self, data: TrainingData, hyperparams: ForestSetting) -> TreeModel:
        return fit_forest(data, hyperparams)


class MacroF1Evaluator(Evaluator):
    """Macro F1 of predicted_class against los_class, over the classes present. Spark offers only a weighted F1."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return (
            with_metrics(compute_confusion_matrices(dataset, [], actual="los_class"))
            .select("f1_macro")
            .first()[0]
            or 0.0
        )
