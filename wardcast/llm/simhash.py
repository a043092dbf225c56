"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated and assigned to shards of bounded size, such that any two within the Hamming radius
share a shard. Each shard is indexed by a BK-tree. The largest trees are the most expensive to search, so they are
broadcast, up to a fixed node budget, to spread their searches across all tasks. The rest are searched in the task
that builds them. Shards with a single fingerprint are skipped.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    to_struct_array,
)
from wardcast.llm.bk_trees import Forest
from wardcast.llm.components import connected_components
from wardcast.llm.frames import (
    nest_columns,
    find_frequency_threshold,
    unnest_columns,
    with_text_fields,
)
from wardcast.llm.texts import hash_spans, split_on_whitespace
from wardcast.operators.joins import look_up
from wardcast.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_TREE_NODES = 1 << 15
MAX_BROADCAST_NODES = 1 << 16

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace `fingerprint`, the 64-bit SimHash of the text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, including duplicates. A text with fewer than `shingle_words` words is
    treated as a single shingle. Null or blank texts get fingerprint 0.
    """
    return with_text_fields(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        {"fingerprint": "bigint"},
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, dropping `text` and adding `fingerprint`, `component_id`, `group_key` and `group_size`.

    Two fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected component is
    a group. `component_id` is the group's minimum doc_id and `group_key` its minimum fingerprint. Texts are never
    truncated. Null and empty texts share fingerprint 0, which is linked like any other. Duplicate rows are preserved
    and each is counted. Rows with a null doc_id are included, and a group of only such rows has a null
    `component_id`. Existing columns with the output names are replaced. Empty input yields empty output.
    """
    df = with_fingerprints(
        docs.select(nest_columns(docs, "text"), "text"), shingle_words
    )
    df = materialize(df.drop("text"))
    counts_df = materialize(
        df.groupBy("fingerprint").agg(
            *named_exprs(first_id="min(row.doc_id)", n="count(*)")
        )
    )
    components_df = connected_components(
        find_fingerprint_pairs(counts_df, max_distance)
    ).toDF("fingerprint", "root")
    duplicates_df = materialize(
        counts_df.join(components_df, "fingerprint", "left")
        .filter("n > 1 OR root IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "n", "coalesce(root, fingerprint) AS group_key"
        )
    )
    groups_df = duplicates_df.groupBy("group_key").agg(
        *named_exprs(component_id="min(first_id)", group_size="sum(n)")
    )
    members_df = look_up(
        duplicates_df.select("fingerprint", "group_key"),
        groups_df,
        ["group_key"],
        "fingerprint",
    )
    singleton_defaults = {
        "component_id": F.col("row.doc_id"),
        "group_key": F.col("fingerprint"),
        "group_size": F.lit(1),
    }
    df = look_up(df, members_df, ["fingerprint"], "row.doc_id", how="left")
    return unnest_columns(
        df.withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in singleton_defaults.items()
            }
        ),
        ["fingerprint", *singleton_defaults],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the lowest doc_id (nulls last) in each group. Identical rows are deduplicated too."""
    key_cols = ["doc_id", "text_hash"]
    nested_df = docs.select(
        nest_columns(docs), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    groups_df = group_near_duplicates(
        nested_df.select(*key_cols, "row.text"), shingle_words, max_distance
    )
    members_df = materialize(
        groups_df.filter("group_size > 1").groupBy("group_key", *key_cols).count()
    )
    canonical_df = members_df.groupBy("group_key").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first")
    )
    keep_flags_df = materialize(
        look_up(members_df, canonical_df, ["group_key"], "doc_id, text_hash")
        .withColumn(
            "stays", F.expr("doc_id <=> first.doc_id AND text_hash = first.text_hash")
        )
        .filter("NOT stays OR count > 1")
        .select(*key_cols, "stays")
    )
    flagged_df = look_up(nested_df, keep_flags_df, key_cols, "doc_id", how="left")
    deduplicated_df = flagged_df.filter("stays IS NULL")
    if not keep_flags_df.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("stays").dropDuplicates(key_cols)
        )
    return unnest_columns(deduplicated_df)


def find_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_tree_nodes: int = MAX_TREE_NODES,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return all fingerprint pairs with `node` > `other` within `max_distance`, once for each shard they share."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    spark = fingerprints.sparkSession
    ship_package(spark)
    sharded_df = _assign_shards(fingerprints, max_distance, max_tree_nodes)
    should_broadcast = F.col("size") >= find_frequency_threshold(
        sharded_df, "size", max_broadcast_nodes
    )
    broadcast_df, local_df = (
        sharded_df.filter(condition).select("shard", "fingerprint")
        for condition in (should_broadcast, ~should_broadcast)
    )
    broadcast_forest = spark.sparkContext.broadcast(
        Forest.build(*_to_numpy_columns(broadcast_df.toArrow()))
    )

    def search_broadcast_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_pairs(broadcast_forest.value, batch, max_distance)

    def search_local_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_shard(batches):
            yield from _search_pairs(
                Forest.build(*_to_numpy_columns(batch)), batch, max_distance
            )

    schema = "node bigint, other bigint"
    local_df = local_df.repartition("shard").sortWithinPartitions("shard")
    return broadcast_df.mapInArrow(search_broadcast_trees, schema).union(
        local_df.mapInArrow(search_local_trees, schema)
    )


def _assign_shards(
    fingerprints: DataFrame, radius: int, max_shard_size: int
) -> DataFrame:
    """Return a row with `shard`, `size` and `fingerprint` for each member of every shard with at least two members.

    By the pigeonhole principle, if the bits are split into radius + 1 blocks, two fingerprints within the radius
    match on at least one block. A shard holds the fingerprints that match on the bits of a `mask`. Oversized shards
    are split again on their remaining bits.
    """
    spark = fingerprints.sparkSession
    pending_df, masks, completed_dfs = (
        fingerprints.selectExpr("0L AS mask", "fingerprint"),
        [0],
        [],
    )
    while masks:
        refined_masks_df = spark.createDataFrame(
            pa.table(
                {
                    "mask": masks,
                    "finer": [_refine_masks(mask, radius + 1) for mask in masks],
                }
            )
        )
        members_df = pending_df.join(F.broadcast(refined_masks_df), "mask").select(
            F.explode("finer").alias("mask"), "fingerprint"
        )
        members_df = members_df.distinct() if completed_dfs else members_df
        members_df = members_df.selectExpr(
            "*", "xxhash64(mask, fingerprint & mask) AS shard"
        )
        sizes_df = (
            members_df.groupBy("shard")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members_df = materialize(
            look_up(members_df, sizes_df, ["shard"], "fingerprint")
        )
        should_split = F.expr(
            f"size > {max_shard_size} AND bit_count(~mask) > {radius}"
        )
        completed_dfs.append(members_df.filter(~should_split))
        pending_df = members_df.filter(should_split)
        masks = [mask for (mask,) in pending_df.select("mask").distinct().collect()]
    return reduce(DataFrame.union, completed_dfs)


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    unmasked_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(unmasked_bits, n_blocks)
    ]


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by shard so that no shard spans two batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        shards = batch["shard"].to_numpy()
        last_shard_start = int(np.searchsorted(shards, shards[-1]))
        carryover = [batch[last_shard_start:]]
        yield batch[:last_shard_start]
    yield from carryover


def _to_numpy_columns(
    members: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    return members["shard"].to_numpy(), members["fingerprint"].to_numpy()


def _search_pairs(
    forest: Forest, members: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    for queries, matches in forest.search(*_to_numpy_columns(members), radius):
        if (is_ordered := queries > matches).any():
            yield pa.record_batch(
                {"node": queries[is_ordered], "other": matches[is_ordered]}
            )


def _compute_fingerprints(strings: pa.Array, shingle_words: int) -> pa.StructArray:
    words = split_on_whitespace(split_on_whitespace(pc.ascii_lower(strings)).joined())
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = bounds_to_row_indices(sizes_to_bounds(n_shingles))
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    last_words = (
        np.minimum(first_words + shingle_words, words.bounds[1:][text_indices]) - 1
    )
    hashes = hash_spans(
        words.texts.data, words.starts[first_words], words.ends[last_words], HASH_SEED
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(strings)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return to_struct_array(
        fingerprint=np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    )
