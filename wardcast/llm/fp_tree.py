"""An FP-tree of documents (Han et al., 2000) with exact top-k search by branch and bound.

Each document is a list of terms in descending frequency order, so documents with a common prefix share a path. Every
node stores the maximum frequency of each term and the minimum length norm in its subtree. The score increases with term
frequency and decreases with length norm, so these values give an upper bound for every document in the subtree.

The tree is stored in binary form. A node splits its documents on the first term that only some of them contain: one
child follows that term's edge, and the other represents all its later siblings. Non-branching paths are compressed.
"""

from dataclasses import dataclass

import numpy as np

from wardcast.llm.arrays import sizes_to_bounds, concat_ranges

_NO_DOCUMENT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class BM25Params:
    """Integer BM25 parameters, so scores and ties are reproducible everywhere. k1 is in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 cannot be negative and b is 0 to 100 percent, not {self}"
            )

    def saturated(self, tf: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency: the fraction of a term's weight that a document scores, in millionths."""
        return (
            1_000_000_000
            * tf
            // np.maximum(1000 * tf + self.k1_tenths * length_norm, 1)
        )


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries in CSR layout. Query i has the terms columns[bounds[i]:bounds[i + 1]], each with a weight."""

    columns: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class TopKResults:
    """The running top k documents per query, best first. Empty slots have score 0 and win any tie with a document."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k), np.int64)
        self.doc_ids = np.full((n_queries, k), _NO_DOCUMENT)

    def would_take(
        self, query_idx: np.ndarray, score: np.ndarray, doc_id: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1]
        return (score > kth_score) | (score == kth_score) & (
            doc_id < self.doc_ids[query_idx, -1]
        )

    def take(
        self, query_idx: np.ndarray, score: np.ndarray, doc_id: np.ndarray
    ) -> None:
        """Replace each given query's lowest-ranked result and re-sort. The query indices must be distinct."""
        self.scores[query_idx, -1], self.doc_ids[query_idx, -1] = score, doc_id
        order = np.lexsort((self.doc_ids[query_idx], -self.scores[query_idx]))
        for field in (self.scores, self.doc_ids):
            field[query_idx] = np.take_along_axis(field[query_idx], order, axis=1)


class DocumentTree:
    """An array-backed binary FP-tree. Document leaves come first, sorted by path, then branch nodes, root first."""

    def __init__(self, tf: np.ndarray, norms: np.ndarray, doc_ids: np.ndarray):
        """Build the tree. `tf` has one row per document and one column per term, in descending frequency order."""
        paths = np.packbits(tf == 0, axis=1)
        order = np.lexsort((doc_ids, norms))
        order = order[
            np.argsort(paths[order].view(f"V{paths.shape[1]}").ravel(), kind="stable")
        ]
        differences = np.unpackbits(paths[order[1:]] ^ paths[order[:-1]], axis=1).view(
            bool
        )
        split_terms = np.where(
            differences.any(axis=1), differences.argmax(axis=1), tf.shape[1]
        )

        self.n_documents = len(tf)
        self.root = len(tf) if len(tf) > 1 else 0
        self.children, self.height = _build_branch_nodes(split_terms, tf.shape[1])
        self.max_tf, self.min_m, self.min_id = (
            np.empty((len(self.children), *array.shape[1:]), array.dtype)
            for array in (tf, norms, doc_ids)
        )
        self.max_tf[: len(tf)], self.min_m[: len(tf)], self.min_id[: len(tf)] = (
            tf[order],
            norms[order],
            doc_ids[order],
        )
        for node in range(len(self.children) - 1, len(tf) - 1, -1):
            left, right = self.children[node].tolist()
            np.maximum(self.max_tf[left], self.max_tf[right], out=self.max_tf[node])
            self.min_m[node] = min(self.min_m[left], self.min_m[right])
            self.min_id[node] = min(self.min_id[left], self.min_id[right])

    def search(
        self, queries: QueryBatch, top_k: TopKResults, params: BM25Params
    ) -> int:
        """Update `top_k` in place with every document that qualifies, and return the number of nodes expanded.

        Each query runs a depth-first search on its own stack, visits the child with the higher upper bound first, and
        prunes nodes whose bound cannot enter the top k. A leaf's bound is its exact score. Queries advance in lockstep.
        """
        sizes = np.diff(queries.bounds)
        node_stack, bound_stack = np.empty((2, len(sizes), self.height + 1), np.int64)
        node_stack[:, 0], bound_stack[:, 0] = self.root, np.iinfo(np.int64).max
        stack_size, n_expanded = np.sign(sizes), 0
        while len(active := np.flatnonzero(stack_size)):
            stack_size[active] -= 1
            node = node_stack[active, stack_size[active]]
            bound = bound_stack[active, stack_size[active]]
            is_candidate = top_k.would_take(active, bound, self.min_id[node])
            is_leaf = node < self.n_documents
            # The root of a single-document tree is not scored yet. Leaves are their own children, so expand it.
            is_leaf &= bound < np.iinfo(np.int64).max
            if (is_hit := is_candidate & is_leaf).any():
                top_k.take(active[is_hit], bound[is_hit], self.min_id[node[is_hit]])
            active = active[is_candidate & ~is_leaf]
            children = self.children[node[is_candidate & ~is_leaf]].T
            if not len(active):
                continue
            n_expanded += len(active)
            child_bounds = self._bounds(
                queries, active, sizes[active], children, params
            )
            child_bounds[1, children[0] == children[1]] = 0
            best_side = child_bounds.argmax(axis=0)
            positions = np.arange(len(active))
            for side in (1 - best_side, best_side):
                node = children[side, positions]
                bound = child_bounds[side, positions]
                (
                    node_stack[active, stack_size[active]],
                    bound_stack[active, stack_size[active]],
                ) = (node, bound)
                stack_size[active] += top_k.would_take(active, bound, self.min_id[node])
        return n_expanded

    def _bounds(
        self,
        queries: QueryBatch,
        query_idx: np.ndarray,
        sizes: np.ndarray,
        nodes: np.ndarray,
        params: BM25Params,
    ) -> np.ndarray:
        """Return the score upper bound of each node's subtree. `nodes` has two rows and one column per query."""
        terms = concat_ranges(queries.bounds[query_idx], sizes)
        tf = self.max_tf.take(
            (nodes * self.max_tf.shape[1]).repeat(sizes, axis=1)
            + queries.columns.take(terms)
        )
        saturated_tf = params.saturated(
            tf.astype(np.int64), self.min_m[nodes].repeat(sizes, axis=1)
        )
        return np.add.reduceat(
            saturated_tf * queries.weights.take(terms),
            sizes_to_bounds(sizes)[:-1],
            axis=1,
        )


def _build_branch_nodes(
    split_terms: np.ndarray, n_terms: int
) -> tuple[np.ndarray, int]:
    """Return each node's two children and the tree height, given the first term at which adjacent documents differ.

    Documents with identical paths share one trie node. They are split in half so they can also be pruned in groups.
    """
    n_documents = len(split_terms) + 1
    children = np.arange(2 * n_documents - 1).repeat(2).reshape(-1, 2)
    spans = [(0, n_documents, 1)] if n_documents > 1 else []
    for node, (start, stop, depth) in enumerate(spans, n_documents):
        split = start + 1 + int(split_terms[start : stop - 1].argmin())
        if split_terms[split - 1] == n_terms:
            split = (start + stop) // 2
        for side, (child_start, child_stop) in enumerate(
            ((start, split), (split, stop))
        ):
            children[node, side] = (
                child_start
                if child_stop - child_start == 1
                else n_documents + len(spans)
            )
            if child_stop - child_start > 1:
                spans.append((child_start, child_stop, depth + 1))
    return children, spans[-1][2] if spans else 1
