"""Decision trees as flat arrays: the form in which a task applies a model to a batch of rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.schema import CLASSES, FEATURES

LEAF = -1
N_CLASSES = len(CLASSES)

# Six levels end in at most 64 nodes, one for each bit of a word.
_LOOKUP_LEVELS = 6
# Rows are taken in chunks of about this many (row, tree) pairs, which fit the processor's cache.
_PAIRS_PER_CHUNK = 100_000


class NodeBounds(NamedTuple):
    """Nodes by tree. Per feature, each has the values (low, high] that reach it and the share of cover let by."""

    node: np.ndarray
    tree: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


@dataclass
class Ensemble:
    """One entry per node of some trees. Roots and children are positions; a leaf's children mean nothing.

    A node's feature is a position in `names`.
    """

    roots: np.ndarray
    tree_no: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    scores: np.ndarray
    names: tuple[str, ...]

    @classmethod
    def from_arrow(
        cls, nodes: pa.Table, names: tuple[str, ...] = FEATURES
    ) -> "Ensemble":
        """From the rows of a node table, in any order. Fails unless every tree is whole."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no, node_no, left_no, right_no, threshold, cover = (
            nodes[name].to_numpy()
            for name in (
                "tree_no",
                "node_no",
                "left_no",
                "right_no",
                "threshold",
                "cover",
            )
        )
        is_leaf = left_no == LEAF
        tree_keys = tree_no.astype(np.int64) << 32

        def position(child_no: np.ndarray) -> np.ndarray:
            return np.where(
                is_leaf,
                LEAF,
                np.searchsorted(tree_keys + node_no, tree_keys + child_no),
            )

        roots = np.flatnonzero(node_no == 0)
        linked = np.concatenate(
            [
                tree_keys[roots],
                (tree_keys + left_no)[~is_leaf],
                (tree_keys + right_no)[~is_leaf],
            ]
        )
        feature = (
            pc.index_in(nodes["feature"], pa.array(names)).fill_null(LEAF).to_numpy()
        )
        if (
            not len(roots)
            or not np.array_equal(np.sort(linked), tree_keys + node_no)
            or LEAF in feature[~is_leaf]
        ):
            raise ValueError(
                "The model's trees are missing, not whole, or split on unknown features"
            )
        scores = pc.list_flatten(nodes["scores"]).to_numpy().reshape(-1, N_CLASSES)
        feature = np.where(is_leaf, LEAF, feature)
        left = position(left_no)
        right = position(right_no)
        return cls(
            roots,
            tree_no,
            node_no,
            feature,
            threshold,
            left,
            right,
            cover,
            scores,
            names,
        )

    def to_arrow(self) -> pa.Table:
        is_leaf = self.feature == LEAF
        left_no, right_no = np.where(
            is_leaf, LEAF, self.node_no.take([self.left, self.right], mode="clip")
        )
        return pa.table(
            {
                "tree_no": pa.array(self.tree_no, pa.int32()),
                "node_no": pa.array(self.node_no, pa.int32()),
                "feature": pa.array(("", *self.names)).take(self.feature + 1),
                "threshold": np.where(is_leaf, 0.0, self.threshold),
                "left_no": pa.array(left_no, pa.int32()),
                "right_no": pa.array(right_no, pa.int32()),
                "cover": self.cover,
                "scores": matrix_to_lists(self.scores),
            }
        )

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree, as a (trees, rows) array of positions."""
        reached = self._top.nodes.take(self._top.reached(rows))
        if not self._top.goes_deeper:
            return reached
        row_of = np.tile(np.arange(len(rows)), len(self.roots))
        return self.descend(rows, row_of, reached.ravel()).reshape(reached.shape)

    def descend(
        self, rows: np.ndarray, row_of: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Walk each given row from its given node down to a leaf."""
        nodes, values = nodes.copy(), rows.ravel()
        walking = np.flatnonzero(self.feature.take(nodes) != LEAF)
        at, starts = nodes.take(walking), row_of.take(walking) * rows.shape[1]
        feature = self.feature.take(at)
        while len(walking):
            at = self._next.take(
                2 * at + (values.take(starts + feature) <= self.threshold.take(at))
            )
            feature = self.feature.take(at)
            # Rows wait at their leaves until enough have arrived to make it worth sorting them out.
            if 4 * np.count_nonzero(feature == LEAF) > len(at):
                nodes[walking], goes_on = at, np.flatnonzero(feature != LEAF)
                walking, at, starts, feature = (
                    part.take(goes_on) for part in (walking, at, starts, feature)
                )
        return nodes

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """The sum of the reached leaves' scores, as a (rows, classes) array."""

        def total(chunk: np.ndarray) -> np.ndarray:
            ends = (
                self.leaves(chunk)
                if self._top.goes_deeper
                else self._top.reached(chunk)
            )
            # A lone row is doubled, because numpy would add up its scores in another order than those of many.
            ends = ends.repeat(2, axis=1) if len(chunk) == 1 else ends
            sums = [
                scores.take(ends[trees]).sum(axis=0)
                for trees, scores in self._class_scores
            ]
            return np.column_stack(sums)[: len(chunk)]

        return self.in_chunks(total, rows)

    def in_chunks(
        self, function: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
    ) -> np.ndarray:
        size = max(_PAIRS_PER_CHUNK // len(self.roots), 1)
        return np.concatenate(
            [
                function(rows[start : start + size])
                for start in range(0, max(len(rows), 1), size)
            ]
        )

    def boxes(self, depth: float = np.inf) -> NodeBounds:
        """The leaves down to the given depth, and the inner nodes at that depth."""
        shape = (len(self.roots), len(self.names))
        level = NodeBounds(
            self.roots,
            np.arange(shape[0]),
            np.full(shape, -np.inf),
            np.full(shape, np.inf),
            np.ones(shape),
        )
        ends = []
        while len(level.node):
            goes_on = (self.feature[level.node] != LEAF) & (len(ends) < depth)
            ends.append([part[~goes_on] for part in level])
            parent, tree, low, high, share = (
                part[goes_on].repeat(2, axis=0) for part in level
            )
            is_left = np.arange(len(parent)) % 2 == 0
            child = np.where(is_left, self.left[parent], self.right[parent])
            split = np.arange(len(parent)), self.feature[parent]
            low[split] = np.where(
                is_left, low[split], np.maximum(low[split], self.threshold[parent])
            )
            high[split] = np.where(
                is_left, np.minimum(high[split], self.threshold[parent]), high[split]
            )
            share[split] *= self.cover[child] / self.cover[parent]
            level = NodeBounds(child, tree, low, high, share)
        found = NodeBounds(*map(np.concatenate, zip(*ends)))
        order = np.argsort(found.tree, kind="stable")
        return NodeBounds(*(part[order] for part in found))

    @cached_property
    def _next(self) -> np.ndarray:
        """For each node in turn, its right child and its left one. A leaf leads to itself."""
        return np.where(
            self.feature == LEAF, np.arange(len(self.feature)), [self.right, self.left]
        ).T.ravel()

    @cached_property
    def _top(self) -> "_TopLevels":
        return _TopLevels(self)

    @cached_property
    def _class_scores(self) -> list[tuple[slice, np.ndarray]]:
        """Per class, the trees that can score it and the ends' scores. Boosted trees take the classes in turn."""
        turn = (
            self.roots.searchsorted(np.arange(len(self.feature)), "right") - 1
        ) % N_CLASSES
        in_turn = not any(self.scores[turn != k, k].any() for k in CLASSES)
        scores = self.scores if self._top.goes_deeper else self.scores[self._top.nodes]
        return [
            (slice(k, None, N_CLASSES) if in_turn else slice(None), scores[:, k].copy())
            for k in CLASSES
        ]


class _TopLevels:
    """Finds where rows leave the top levels of all trees, without walking them (QuickScorer; Lucchese et al. 2015).

    Per feature, a table gives the bits of the nodes down there that a value allows. In each tree, exactly
    one bit survives all features.
    """

    def __init__(self, trees: Ensemble):
        boxes = trees.boxes(_LOOKUP_LEVELS)
        self.nodes = boxes.node
        self.goes_deeper = bool((trees.feature[boxes.node] != LEAF).any())
        self._first = boxes.tree.searchsorted(np.arange(len(trees.roots)))
        place = np.arange(len(boxes.node)) - self._first[boxes.tree]
        word = np.min_scalar_type(1 << int(place.max()))
        bit = word.type(1) << place.astype(word)
        self._tables = []
        for low, high in zip(boxes.low.T, boxes.high.T):
            cuts = np.unique(np.concatenate([low, high]))[1:-1]
            start = cuts.searchsorted(low, "right")
            stop = np.maximum(cuts.searchsorted(high) + 1, start)
            flips = np.zeros((len(cuts) + 2, len(trees.roots)), word)
            np.add.at(flips, (start, boxes.tree), bit)
            np.subtract.at(flips, (stop, boxes.tree), bit)
            self._tables.append((cuts, flips.cumsum(axis=0, dtype=word)))

    def reached(self, rows: np.ndarray) -> np.ndarray:
        """A (trees, rows) array of positions in `nodes`."""
        allowed = None
        for values, (cuts, bits) in zip(rows.T, self._tables):
            found = bits.take(cuts.searchsorted(values), 0)
            allowed = (
                found
                if allowed is None
                else np.bitwise_and(allowed, found, out=allowed)
            )
        positions = np.bitwise_count(allowed - 1).T.astype(np.int64, order="C")
        positions += self._first[:, None]
        return positions


def softmax(margins: np.ndarray, axis: int = -1) -> np.ndarray:
    odds = np.subtract(margins, margins.max(axis=axis, keepdims=True), dtype=np.float64)
    np.exp(odds, out=odds)
    return np.divide(odds, odds.sum(axis=axis, keepdims=True), out=odds)


def to_feature_matrix(columns) -> np.ndarray:
    """Arrow columns side by side, as doubles."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(np.float64)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more Arrow lists of the same length, as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """One Arrow list per row of a matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
