"""Approximate nearest neighbor search by Euclidean distance, using multi-probe LSH with exact re-ranking.

Hash buckets are partitioned into shards. Each vector is sent to its bucket's shard in every hash table, and each query
only to the shards of the buckets it probes. Skewed shards are split into bounded-size blocks on both sides. Each block
ranks the candidates in its buckets by exact distance, and the per-block top k results are merged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import find_key_ranges, to_list_array, concat_ranges
from wardcast.llm.stable_hashing import StableHashes, select_most_selective_hashes
from wardcast.operators.joins import look_up
from wardcast.session import materialize, ship_package

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Settings for LSH tuning and search.

    The hash functions are tuned to reach `recall` on the exact neighbors of `n_tuning_queries` queries, sampled by
    hash. Of those that reach it, the ones whose probes hit the fewest of `n_tuning_vectors` sampled vectors are used.
    """

    recall: float = 0.97
    n_tuning_queries: int = 128
    n_tuning_vectors: int = 512
    n_tables: int = 3
    max_probes: int = 1024
    block_rows: int = 16_384
    seed: int = 42


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rules: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate k nearest neighbors: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact distance. Both inputs need `vec_id` and `embedding`; other columns are ignored. A query
    never matches its own id, and ties are broken by ascending id. A query with fewer than k candidates in its buckets
    falls back to brute-force search, so it gets fewer than k results only if no more exist.

    Rows are dropped if their id is null, or if their vector is null, zero or has a null or non-finite component.
    Distance is undefined between vectors of different dimensions, so each dimension is searched separately. Rows with
    the same id are deduplicated, keeping the minimum distance. The result is empty if either input is empty.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), materialize(
        _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    size = F.size("embedding").alias("size")
    dimension_counts = vectors.groupBy(size).count().join(
        queries.select(size).distinct(), "size"
    ).collect() or [(0, 0)]
    results = [
        _search_for_dimension(vectors, queries, dimension, n_vectors, k, rules)
        for dimension, n_vectors in dimension_counts
    ]
    return (
        results[0]
        if len(results) == 1
        else _merge_and_rank(reduce(DataFrame.unionByName, results), k)
    )


def _search_for_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    dimension: int,
    n_vectors: int,
    k: int,
    rules: SearchConfig,
) -> DataFrame:
    vectors, queries = (
        df.filter(F.size("embedding") == dimension) for df in (vectors, queries)
    )
    single_bucket_hashes = StableHashes.draw(dimension, 1, 0, 1.0, rules.seed)
    hashes = _tune_hashes(vectors, queries, k, rules) or single_bucket_hashes
    # Size shards to half a block on average, so that few of them need splitting.
    n_shards = 2 * n_vectors * rules.n_tables // rules.block_rows + 1
    neighbors = materialize(
        _search(vectors, queries, hashes, n_shards, k, rules.block_rows)
    )
    complete_query_ids = neighbors.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_query_ids, "query_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return neighbors
    return neighbors.join(complete_query_ids, "query_id", "left_semi").union(
        _search(
            vectors, incomplete_queries, single_bucket_hashes, 1, k, rules.block_rows
        )
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        # NaN sorts above infinity, and array_contains returns null if the array has a null element and no match.
        "vec_id IS NOT NULL AND NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < float('inf')"
        " AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )


def _tune_hashes(
    vectors: DataFrame, queries: DataFrame, k: int, rules: SearchConfig
) -> StableHashes | None:
    """Tune the hash functions on a bounded sample of queries, whose exact neighbors are found in one full scan."""
    query_sample = (
        queries.orderBy(F.xxhash64("query_id"), "query_id")
        .limit(rules.n_tuning_queries)
        .toArrow()
    )
    if not len(query_sample):
        return None
    query_ids = query_sample["query_id"].to_numpy()
    points = _to_embedding_matrix(query_sample)

    def find_exact_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch["vec_id"].to_numpy(), _to_embedding_matrix(batch)
            nearest = [
                _find_k_nearest(query_id, point, ids, matrix, k)
                for query_id, point in zip(query_ids, points)
            ]
            indices, scores = map(np.concatenate, zip(*nearest))
            query_idx = np.repeat(
                np.arange(len(nearest)),
                [len(neighbor_idx) for neighbor_idx, _ in nearest],
            )
            yield batch.take(indices).append_column(
                "query_id", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    ground_truth = _top_k_per_query(
        vectors.mapInArrow(
            find_exact_neighbors,
            f"{vectors.schema.toDDL()}, query_id bigint, score double",
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return None
    neighbor_pairs = points[ground_truth["query_id"].to_numpy()], _to_embedding_matrix(
        ground_truth
    )
    vector_sample = _to_embedding_matrix(
        vectors.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(rules.n_tuning_vectors)
        .toArrow()
    )
    return select_most_selective_hashes(
        *neighbor_pairs,
        vector_sample,
        rules.recall,
        rules.n_tables,
        rules.max_probes,
        rules.seed,
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    hashes: StableHashes,
    n_shards: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    entries = _replicate_to_shards(
        vectors, hashes.buckets, n_shards, partial(_limit_duplicate_vectors, k=k)
    )
    probes = _replicate_to_shards(queries, hashes.probes, n_shards)
    vector_blocks, query_blocks = (
        df.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias(name))
        for df, name in ((entries, "n_vector_blocks"), (probes, "n_query_blocks"))
    )
    block_counts = materialize(vector_blocks.join(query_blocks, "shard"))

    def group_by_block(
        df: DataFrame, id_col: str, block_col: str, other_block_col: str
    ):
        """Hash each row to one block on its own side and replicate it across all blocks of the other side."""
        return (
            look_up(df, block_counts, ["shard"], id_col)
            .withColumn(
                block_col, F.pmod(F.xxhash64(id_col, "embedding"), f"n_{block_col}s")
            )
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{other_block_col}s") - 1)),
            )
            .select(
                "shard", "vector_block", "query_block", id_col, "embedding", "buckets"
            )
            .groupBy("shard", "vector_block", "query_block")
        )

    def rank_block(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rank_candidates(entries, probes, k)

    blocks = group_by_block(entries, "vec_id", "vector_block", "query_block")
    blocks = blocks.cogroup(
        group_by_block(probes, "query_id", "query_block", "vector_block")
    )
    return _merge_and_rank(blocks.applyInArrow(rank_block, _PAIRS_SCHEMA), k)


def _merge_and_rank(pairs: DataFrame, k: int) -> DataFrame:
    merged = pairs.groupBy("query_id", "vec_id").agg(*named_exprs(score="min(score)"))
    return _top_k_per_query(merged, k).select("query_id", "rank", "vec_id", "score")


def _replicate_to_shards(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    n_shards: int,
    prefilter: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Replicate each row to every `shard` it has buckets in, along with its `buckets` in that shard."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(prefilter, batches):
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                buckets = bucket_fn(_to_embedding_matrix(chunk))
                row_shard_keys, key_idx = np.unique(
                    np.arange(len(chunk))[:, None] * n_shards + buckets % n_shards,
                    return_inverse=True,
                )
                order = np.argsort(key_idx, axis=None)
                shards = pa.StructArray.from_arrays(
                    [
                        row_shard_keys % n_shards,
                        to_list_array(
                            key_idx.ravel()[order],
                            buckets.ravel()[order],
                            len(row_shard_keys),
                        ),
                    ],
                    ["shard", "buckets"],
                )
                yield chunk.append_column(
                    "shards",
                    to_list_array(row_shard_keys // n_shards, shards, len(chunk)),
                )

    sharded_df = df.mapInArrow(
        assign_shards,
        f"{df.schema.toDDL()}, shards array<struct<shard: bigint, buckets: array<bigint>>>",
    )
    return materialize(sharded_df).select(*df.columns, F.inline("shards"))


def _limit_duplicate_vectors(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the k + 1 smallest ids per distinct vector. Duplicates tie for every query, so results are unchanged."""
    _, vector_codes = np.unique(
        _to_embedding_matrix(batch), axis=0, return_inverse=True
    )
    pairs, row_idx = np.unique(
        np.column_stack([vector_codes, batch["vec_id"]]), axis=0, return_index=True
    )
    rank_in_group = np.arange(len(row_idx)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    return batch.take(row_idx[rank_in_group <= k])


def _rank_candidates(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """For each query in a block, return the k nearest vectors from the buckets it probes."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(probes):
        ids = entries["vec_id"].to_numpy()
        matrix = _to_embedding_matrix(entries)
        entry_buckets = entries["buckets"].combine_chunks()
        order = np.argsort(entry_buckets.flatten())
        buckets = entry_buckets.flatten().to_numpy()[order]
        entry_idx = entry_buckets.value_parent_indices().to_numpy()[order]
        for query_id, point, probe_buckets in zip(
            probes["query_id"].to_numpy(),
            _to_embedding_matrix(probes),
            probes["buckets"],
        ):
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                entry_idx[
                    concat_ranges(
                        *find_key_ranges(buckets, probe_buckets.values.to_numpy())
                    )
                ]
            ] = True
            candidates = np.flatnonzero(is_candidate)
            indices, scores = _find_k_nearest(
                query_id, point, ids[candidates], matrix[candidates], k
            )
            results.append(
                (np.full(len(indices), query_id), ids[candidates[indices]], scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _find_k_nearest(
    query_id: int, point: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k nearest rows with distinct ids, excluding the query's own id."""
    diffs = matrix - point
    distances = np.sqrt(np.einsum("vd,vd->v", diffs, diffs))
    candidates = np.flatnonzero(ids != query_id)
    nearest = (
        candidates[distances[candidates] <= np.partition(distances[candidates], k)[k]]
        if len(candidates) > k
        else candidates
    )
    order = nearest[np.lexsort((ids[nearest], distances[nearest]))]
    if len(set(ids[order[:k]].tolist())) < k:
        order = candidates[np.lexsort((ids[candidates], distances[candidates]))]
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return order[:k], distances[order[:k]]


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["embedding"]), float).reshape(
        len(table), -1
    )
