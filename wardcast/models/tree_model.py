"""A fitted tree model stored as a DataFrame of nodes, applied by broadcast or by sharded cogroup."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.models.ensemble import (
    N_CLASSES,
    Ensemble,
    to_feature_matrix,
    matrix_to_lists,
)
from wardcast.models.grid import with_bin_index
from wardcast.operators.joins import look_up_salting_hot_keys
from wardcast.schema import STANDARD_FEATURES, TREE_NODES, Features
from wardcast.session import materialize, ship_package

BOOSTING, FOREST = FAMILIES = ("boosting", "forest")
MAX_BROADCAST_NODES = 1_000_000

_CELLS_PER_SHARD = 250_000
_MAX_CUTS = 512

Kernel = Callable[[Ensemble, np.ndarray], np.ndarray]


class TreeModel:
    """A boosted model (tree scores are summed into margins) or a forest (scores are averaged into probabilities)."""

    def __init__(
        self,
        name: str,
        nodes: DataFrame,
        n_nodes: int | None = None,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
        features: Features = STANDARD_FEATURES,
    ):
        """Pass `n_nodes`, if known, to avoid trying to collect a model that is too large to broadcast."""
        if name not in FAMILIES:
            raise ValueError(f"A model is one of {FAMILIES}, not {name!r}")
        self.name = name
        self.nodes = nodes.selectExpr(*TREE_NODES)
        self.features = features
        self._n_nodes = n_nodes
        self._max_broadcast_nodes = max_broadcast_nodes
        ship_package(nodes.sparkSession)

    @property
    def unit(self) -> str:
        """The unit of the model's outputs and feature contributions."""
        return "margin" if self.name == BOOSTING else "probability"

    @cached_property
    def n_trees(self) -> int:
        return (
            len(self.ensemble.roots)
            if self.ensemble
            else self.nodes.filter("node_no = 0").count()
        )

    @property
    def divisor(self) -> int:
        """The divisor that converts a sum over all trees into the model's output."""
        return 1 if self.name == BOOSTING else self.n_trees

    @cached_property
    def ensemble(self) -> Ensemble | None:
        """The trees collected to the driver, or None if the node count exceeds the broadcast limit."""
        if self._n_nodes is not None and self._n_nodes > self._max_broadcast_nodes:
            return None
        nodes = (
            self.nodes.limit(self._max_broadcast_nodes + 1)
            if self._n_nodes is None
            else self.nodes
        ).toArrow()
        return (
            Ensemble.from_arrow(nodes, self.features.names)
            if len(nodes) <= self._max_broadcast_nodes
            else None
        )

    @cached_property
    def broadcast(self) -> Broadcast:
        if self.ensemble is None:
            raise ValueError(
                f"This step needs the whole model, which has over {self._max_broadcast_nodes} nodes"
            )
        return self.nodes.sparkSession.sparkContext.broadcast(self.ensemble)

    def in_parts(self) -> Iterator[tuple[int, "TreeModel"]]:
        """Split a boosted model into broadcastable chunks of whole rounds, yielding (first round, chunk) in order."""
        if self.ensemble is not None:
            yield 0, self
            return
        round_sizes = self.nodes.groupBy(F.expr(f"tree_no DIV {N_CLASSES}")).count()
        n_rounds, max_round_size = round_sizes.selectExpr(
            "count(*)", "max(count)"
        ).first()
        step = max(self._max_broadcast_nodes // max_round_size, 1)
        for start in range(0, n_rounds, step):
            nodes = self.nodes.withColumn(
                "tree_no", F.col("tree_no") - start * N_CLASSES
            )
            chunk = nodes.filter(f"tree_no >= 0 AND tree_no < {step * N_CLASSES}")
            yield start, TreeModel(
                self.name,
                chunk,
                max_broadcast_nodes=step * max_round_size,
                features=self.features,
            )

    def cells(
        self, rows: DataFrame, *totals: Column, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Group rows into cells with the same feature bins and categories, and compute the `totals` aggregates.

        All rows in a cell get the same prediction. Pass `features` if the columns differ from the model's feature
        names. The model's splits bound the number of cells, so per-cell work stops growing with the input size.
        The result is repartitioned across all cores because cells are small but expensive to process.
        """
        binned = self._with_bands(rows)
        keys = self._cell_keys(features or self.features.names)
        totals = (*(F.min(name).alias(name) for name in self.features.numbers), *totals)
        cells = (
            binned.groupBy(*keys).agg(*totals)
            if totals
            else binned.select(*keys).distinct()
        )
        return cells.repartition(rows.sparkSession.sparkContext.defaultParallelism)

    def per_cell(
        self,
        rows: DataFrame,
        features: Sequence[str],
        row_key: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform` to the cells and join the columns it adds back to the input rows."""
        cell_results = transform(self.cells(rows, features=features)).drop(
            *self.features.numbers
        )
        joined = look_up_salting_hot_keys(
            self._with_bands(rows), cell_results, self._cell_keys(features), row_key
        )
        return joined.drop(*self.features.bands)

    def sum_over_trees(
        self, rows: DataFrame, features: Sequence[str], kernel: Kernel, width: int
    ) -> DataFrame:
        """Add `totals`, an array of `width` values per row holding the kernel's output summed over all trees.

        A model within the size limit is broadcast, which avoids shuffling the rows. A larger one stays distributed.
        """
        if self.ensemble is None:
            sum_in_shards = partial(
                self._sum_in_shards, features=features, kernel=kernel, width=width
            )
            is_binned = any(
                bin_column in rows.columns for bin_column in self.features.bands
            )
            return (
                sum_in_shards(rows)
                if is_binned
                else self.per_cell(rows, features, "*", sum_in_shards)
            )
        broadcast_ensemble = self.broadcast

        @F.arrow_udf("array<double>")
        def tree_totals(*columns: pa.Array) -> pa.Array:
            return matrix_to_lists(
                kernel(broadcast_ensemble.value, to_feature_matrix(columns))
            )

        return rows.withColumn("totals", tree_totals(*features))

    def meet(
        self,
        cells: DataFrame,
        func: Callable[[Ensemble, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to batches of trees and cells, covering each (tree, cell) pair once, and union the results."""
        if self.ensemble is not None:
            broadcast_ensemble = self.broadcast

            def apply_to_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from func(
                        broadcast_ensemble.value, pa.table(batch)
                    ).to_batches()

            return cells.mapInArrow(apply_to_batches, schema)

        n_tree_shards = min(
            math.ceil(self.nodes.count() / self._max_broadcast_nodes), self.n_trees
        )
        n_cell_shards = max(math.ceil(cells.count() / _CELLS_PER_SHARD), 1)
        sharded_trees = self.nodes.selectExpr(
            "*",
            f"pmod(tree_no, {n_tree_shards}) AS tree_shard",
            f"explode(sequence(0, {n_cell_shards - 1})) AS cell_shard",
        )
        sharded_cells = cells.selectExpr(
            "*",
            f"explode(sequence(0, {n_tree_shards - 1})) AS tree_shard",
            f"pmod(hash(*), {n_cell_shards}) AS cell_shard",
        )
        keys = ("tree_shard", "cell_shard")
        cogrouped = sharded_trees.groupBy(*keys).cogroup(sharded_cells.groupBy(*keys))
        names = self.features.names
        return cogrouped.applyInArrow(
            lambda nodes, shard: func(Ensemble.from_arrow(nodes, names), shard), schema
        )

    def _sum_in_shards(
        self, cells: DataFrame, features: Sequence[str], kernel: Kernel, width: int
    ) -> DataFrame:
        def compute_partial_sums(trees: Ensemble, shard: pa.Table) -> pa.Table:
            partial_sums = kernel(
                trees, to_feature_matrix(shard[name] for name in features)
            )
            return pa.table(
                {"cell_id": shard["cell_id"], "part": matrix_to_lists(partial_sums)}
            )

        cells = materialize(
            cells.withColumn("cell_id", F.monotonically_increasing_id())
        )
        totals_sql = (
            f"array({', '.join(f'sum(part[{position}])' for position in range(width))})"
        )
        grouped = self.meet(
            cells, compute_partial_sums, "cell_id bigint, part array<double>"
        ).groupBy("cell_id")
        return cells.join(grouped.agg(*named_exprs(totals=totals_sql)), "cell_id").drop(
            "cell_id"
        )

    def _cell_keys(self, features: Sequence[str]) -> list[str]:
        return [
            *self.features.bands,
            *(name for name in features if name not in self.features.numbers),
        ]

    def _with_bands(self, rows: DataFrame) -> DataFrame:
        for (name, cuts), bin_col in zip(self._cuts.items(), self.features.bands):
            rows = (
                with_bin_index(rows, name, cuts)
                if len(cuts) <= _MAX_CUTS
                else rows.withColumn(bin_col, F.col(name))
            )
        return rows

    @cached_property
    def _cuts(self) -> dict[str, np.ndarray]:
        """The distinct split thresholds per numeric feature, capped at _MAX_CUTS + 1 for a distributed model."""

        def get_thresholds(name: str) -> np.ndarray:
            if trees := self.ensemble:
                return np.unique(
                    trees.threshold[trees.feature == trees.names.index(name)]
                )
            cuts = (
                self.nodes.filter(F.col("feature") == name)
                .select("threshold")
                .distinct()
                .limit(_MAX_CUTS + 1)
            )
            return np.sort(cuts.toArrow()["threshold"].to_numpy())

        return {name: get_thresholds(name) for name in self.features.numbers}
