"""Model bundles, which hold everything needed for scoring: the models, vocabulary, features and active model name.

Saves are atomic. New Parquet folders are written before the manifest is published, so a reader sees either the
old bundle or the new one, never a mix of the two.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardcast.models.tree_model import BOOSTING, FAMILIES, TreeModel
from wardcast.operators.encoding import Vocabulary
from wardcast.schema import (
    CATEGORIES,
    STANDARD_FEATURES,
    TREE_NODES,
    VOCABULARY,
    Features,
    Schema,
    to_ddl,
)
from wardcast.session import run_concurrently
from wardcast.sources.folder import (
    OutputVersion,
    Folder,
    Manifests,
    publish_new_version,
)
from wardcast.sources.tables import load, write_parquet


class IncompleteBundleError(ValueError):
    """Raised when a bundle is missing or incomplete."""


@dataclass(frozen=True)
class Bundle:
    """Models keyed by name, with free-form `notes` such as settings and metrics. Each save gets a unique `identity`."""

    models: Mapping[str, TreeModel]
    vocabulary: Vocabulary
    active: str = BOOSTING
    notes: dict = field(default_factory=dict)
    identity: str = ""

    def __post_init__(self):
        if self.active not in self.models:
            raise IncompleteBundleError(
                f"The active model {self.active!r} is not among {list(self.models)}"
            )
        if any(model.features != self.features for model in self.models.values()):
            raise ValueError(
                "The models of a bundle must be fitted on the features of its vocabulary"
            )

    @property
    def features(self) -> Features:
        return self.vocabulary.features

    @property
    def model(self) -> TreeModel:
        """The active model."""
        return self.models[self.active]

    def save(self, path: str) -> None:
        with publish_new_version(self.vocabulary.entries.sparkSession, path) as version:
            self.write_into(version)

    def write_into(self, version: OutputVersion) -> None:
        """Write this bundle into an output version, so it is published atomically with the version's other contents."""
        _write_parts(version, self.vocabulary.entries, self.models, self.features)
        version.manifest.update(active=self.active, notes=self.notes)


@contextmanager
def create_vocabulary_edition(
    entries: DataFrame, path: str
) -> Iterator[tuple[OutputVersion, DataFrame]]:
    """Yield a new vocabulary-only output version and its stored entries. Read it back with `load_vocabulary`."""
    if Manifests(entries.sparkSession, path).current.get("models"):
        raise ValueError(
            f"The models at {path} need the vocabulary that they were fitted with"
        )
    with publish_new_version(entries.sparkSession, path) as version:
        yield version, _write_parts(version, entries, {}, STANDARD_FEATURES)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle, falling back to the folder's model_nodes and model_vocabulary tables with boosting active."""
    manifest = _read_manifest(spark, path)
    if manifest and not manifest["models"]:
        raise IncompleteBundleError(f"There is a vocabulary at {path}, but no model")
    metadata = (
        [manifest[key] for key in ("active", "notes", "folder")] if manifest else []
    )
    return Bundle(
        _read_models(spark, path, manifest),
        _read_vocabulary(spark, path, manifest),
        *metadata,
    )


def load_models(spark: SparkSession, path: str) -> dict[str, TreeModel]:
    """Load only the models of a bundle, for use on rows that are already encoded."""
    return _read_models(spark, path, _read_manifest(spark, path))


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary that was saved on its own or as part of a bundle."""
    return _read_vocabulary(spark, path, _read_manifest(spark, path))


def activate_model(spark: SparkSession, path: str, model_name: str) -> None:
    """Set the active model of a saved bundle."""
    manifests = Manifests(spark, path)
    if model_name not in manifests.current.get("models", ()):
        raise IncompleteBundleError(
            f"No saved bundle at {path} has a model {model_name!r}"
        )
    manifests.publish(manifests.current | {"active": model_name})


def _write_parts(
    version: OutputVersion,
    entries: DataFrame,
    models: Mapping[str, TreeModel],
    features: Features,
) -> DataFrame:
    """Write the vocabulary and models, record row counts and features in the manifest, and return the stored entries."""
    parts = {"vocabulary": entries} | {
        name: model.nodes for name, model in models.items()
    }

    def write_part(name: str) -> tuple[DataFrame, int]:
        stored_df = write_parquet(parts[name], f"{version.path}/{name}")
        return stored_df, stored_df.count()

    stored_dfs, row_counts = zip(
        *run_concurrently(
            entries.sparkSession, *(partial(write_part, name) for name in parts)
        )
    )
    version.manifest.update(rows=dict(zip(parts, row_counts)), models=list(models))
    version.manifest.update(
        features=list(features.names), categories=list(features.categories)
    )
    return stored_dfs[0]


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest = Manifests(spark, path).current
    if not manifest and not Folder(spark, path).count("model_*.parquet"):
        raise IncompleteBundleError(f"No finished bundle is at {path}")
    if manifest and not manifest.get("features"):
        raise IncompleteBundleError(f"The bundle at {path} does not name its features")
    return manifest


def _parse_features(manifest: dict) -> Features:
    """Parse the manifest's features. Bundles that list no categories were saved with the standard ones."""
    return Features.of(manifest["features"], manifest.get("categories", CATEGORIES))


def _read_models(
    spark: SparkSession, path: str, manifest: dict
) -> dict[str, TreeModel]:
    if not manifest:
        nodes = load(spark, path, "model_nodes")
        return {
            name: TreeModel(name, nodes.filter(f"model_name = '{name}'"))
            for name in FAMILIES
        }
    nodes = {
        name: _read_validated_part(spark, path, manifest, name, TREE_NODES)
        for name in manifest["models"]
    }
    return {
        name: TreeModel(
            name,
            nodes[name],
            manifest["rows"][name],
            features=_parse_features(manifest),
        )
        for name in nodes
    }


def _read_vocabulary(spark: SparkSession, path: str, manifest: dict) -> Vocabulary:
    if not manifest:
        return Vocabulary(load(spark, path, "model_vocabulary"))
    return Vocabulary(
        _read_validated_part(spark, path, manifest, "vocabulary", VOCABULARY),
        features=_parse_features(manifest),
    )


def _read_validated_part(
    spark: SparkSession, path: str, manifest: dict, name: str, schema: Schema
) -> DataFrame:
    try:
        df = spark.read.schema(to_ddl(schema)).parquet(
            f"{path}/{manifest['folder']}/{name}"
        )
    except AnalysisException as error:
        raise IncompleteBundleError(
            f"The bundle at {path} lacks its part {name!r}"
        ) from error
    if (row_count := df.count()) != manifest["rows"][name]:
        raise IncompleteBundleError(
            f"The part {name!r} at {path} has {row_count} of its {manifest['rows'][name]} rows"
        )
    return df
