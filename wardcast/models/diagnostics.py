"""Diagnostics for fitted models: the boosting learning curve, and per-tree structure and leaf usage."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import class_counts, named_exprs
from wardcast.models.ensemble import LEAF, N_CLASSES, Ensemble, to_feature_matrix
from wardcast.models.tree_model import TreeModel
from wardcast.schema import CLASS_SUFFIXES
from wardcast.session import materialize

_COUNT_COLUMNS = tuple(f"n_{suffix}" for suffix in CLASS_SUFFIXES)
_MARGIN_COLUMNS = tuple(f"margin_{suffix}" for suffix in CLASS_SUFFIXES)
_TREES_PER_GROUP = 10
_CELLS_PER_CHUNK = 2048


def compute_loss_by_round(
    encoded_df: DataFrame, model: TreeModel, weight: str = "1"
) -> DataFrame:
    """Compute a boosted model's log loss and accuracy on encoded rows after each round. Round 0 is before any tree."""
    cells = model.cells(encoded_df, *class_counts(weight=weight)).withColumns(
        dict.fromkeys(_MARGIN_COLUMNS, F.lit(0.0))
    )
    partial_totals, previous_submodel = [], None
    for first_round, submodel in model.in_parts():
        if previous_submodel:
            updated_margins = {
                name: F.expr(f"{name} + totals[{k}]")
                for k, name in enumerate(_MARGIN_COLUMNS)
            }
            cells = previous_submodel.sum_over_trees(
                cells, model.features.names, Ensemble.outputs, N_CLASSES
            )
            cells = materialize(cells.withColumns(updated_margins).drop("totals"))
        totals = _evaluate_rounds(cells, submodel).filter(
            f"round_no > 0 OR {first_round} = 0"
        )
        partial_totals.append(
            totals.withColumn("round_no", F.col("round_no") + first_round)
        )
        previous_submodel = submodel
    per_round = reduce(DataFrame.union, partial_totals).groupBy("round_no")
    return per_round.agg(
        *named_exprs(
            n_rows="bigint(sum(n))",
            log_loss="sum(loss) / sum(n)",
            accuracy="sum(hits) / sum(n)",
        )
    )


def describe_trees(model: TreeModel, encoded_df: DataFrame) -> DataFrame:
    """Return each tree's node count, leaf count, depth, root cover and number of leaves reached by the encoded rows."""
    feature_names = model.features.names

    def compute_tree_stats(nodes: pa.Table) -> pa.Table:
        trees = Ensemble.from_arrow(nodes, feature_names)
        depth = np.zeros(len(nodes), np.int32)
        frontier = trees.roots
        while len(frontier := frontier[trees.feature[frontier] != LEAF]):
            depth[trees.left[frontier]] = depth[trees.right[frontier]] = (
                depth[frontier] + 1
            )
            frontier = np.concatenate([trees.left[frontier], trees.right[frontier]])
        return pa.table(
            {
                "tree_no": trees.tree_no[trees.roots],
                "n_nodes": np.diff(trees.roots, append=len(nodes)),
                "n_leaves": np.add.reduceat(trees.feature == LEAF, trees.roots),
                "depth": np.maximum.reduceat(depth, trees.roots),
                "root_cover": trees.cover[trees.roots],
            }
        )

    def find_reached_leaves(trees: Ensemble, cells: pa.Table) -> pa.Table:
        is_reached = np.zeros(len(trees.feature), bool)
        for batch in cells.to_batches(_CELLS_PER_CHUNK):
            is_reached[
                trees.leaves(to_feature_matrix(batch[name] for name in feature_names))
            ] = True
        return pa.table(
            {"tree_no": trees.tree_no[is_reached], "node_no": trees.node_no[is_reached]}
        )

    grouped_nodes = model.nodes.selectExpr(
        "*", f"tree_no DIV {_TREES_PER_GROUP} AS tree_group"
    ).groupBy("tree_group")
    reached_leaves = model.meet(
        model.cells(encoded_df), find_reached_leaves, "tree_no int, node_no int"
    ).groupBy("tree_no")
    return (
        grouped_nodes.applyInArrow(
            compute_tree_stats,
            "tree_no int, n_nodes bigint, n_leaves bigint, depth int, root_cover double",
        )
        .join(
            reached_leaves.agg(
                *named_exprs(n_leaves_reached="count(DISTINCT node_no)")
            ),
            "tree_no",
            "left",
        )
        .fillna({"n_leaves_reached": 0})
    )


def _evaluate_rounds(cells: DataFrame, model: TreeModel) -> DataFrame:
    broadcast_trees = model.broadcast

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = broadcast_trees.value
        for batch in batches:
            matrix = to_feature_matrix(
                batch[name]
                for name in (*trees.names, *_COUNT_COLUMNS, *_MARGIN_COLUMNS)
            )
            n_rows, loss, n_correct = trees.in_chunks(
                lambda chunk: _compute_round_totals(trees, chunk)[None], matrix
            ).sum(axis=0)
            yield pa.record_batch(
                {
                    "round_no": np.arange(len(n_rows), dtype=np.int32),
                    "n": n_rows,
                    "loss": loss,
                    "hits": n_correct,
                }
            )

    return cells.mapInArrow(
        evaluate_partition, "round_no int, n double, loss double, hits double"
    )


def _compute_round_totals(trees: Ensemble, cells: np.ndarray) -> np.ndarray:
    """Return the row count, total log loss and number of correct predictions for each round.

    Each row of `cells` holds the feature values, then the class counts, then the initial margins.
    """
    features, counts, initial_margins = np.split(
        cells, [len(trees.names), -N_CLASSES], axis=1
    )
    scores = trees.scores.take(trees.leaves(features), axis=0)
    margin_deltas = scores.reshape(-1, N_CLASSES, len(cells), N_CLASSES).sum(axis=1)
    margins = (
        np.concatenate([initial_margins[None], margin_deltas])
        .cumsum(axis=0)
        .transpose(2, 0, 1)
        .copy()
    )
    margins -= margins.max(axis=0)
    neg_log_probs = np.log(np.exp(margins).sum(axis=0)) - margins
    n_correct = np.select(margins == 0, counts.T).sum(axis=1)
    return np.array(
        [
            np.full(len(n_correct), counts.sum()),
            np.einsum("krc,ck->r", neg_log_probs, counts),
            n_correct,
        ]
    )
