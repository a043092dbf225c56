"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import collect_dicts, create_df, stored
from wardcast.llm.bk_trees import Forest
from wardcast.llm.components import connected_components
from wardcast.llm.queries import simhash_components
from wardcast.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_pairs,
    group_near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def components(fingerprints: dict) -> dict:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )


def make_clustered_fingerprints(size: int) -> list[int]:
    """Generate signed fingerprints within a small Hamming distance of one of two cluster centres."""
    rng = random.Random(1)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(5)))
        for _ in range(size)
    )
    return sorted(
        {
            (rng.choice([2**63, 0x1234_5678_9ABC_DEF0]) ^ mask) - 2**63
            for mask in flip_masks
        }
    )


def test_groups_match_brute_force_on_edge_cases_and_edit_chains(spark):
    words = generate_text(600).split()
    edited_texts = []
    for step in range(40):
        words[step * 15] = f"edit{step}"
        edited_texts.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "a b c d",
        generate_text(150_000, 1),
        *edited_texts,
    ]
    actual = collect_by_id(
        group_near_duplicates(
            create_documents_df(
                spark, texts, **make_conflicting_columns("fingerprint", "n", "root")
            )
        )
    )
    fingerprints = dict(enumerate(map(reference_simhash, texts)))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == components(fingerprints)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[row["component_id"]]) > 2
        for doc_id, row in actual.items()
    )
    assert (
        actual[0]["group_size"] == 3
        and actual[0]["root"] == actual[0]["my.note"] == "mine"
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_fingerprints_within_radius(radius):
    fingerprints = np.array(make_clustered_fingerprints(300))
    shards = fingerprints % 3
    actual = [
        pair
        for batch in Forest.build(shards, fingerprints).search(
            shards, fingerprints, radius
        )
        for pair in zip(*batch)
    ]
    pairs = ((a, b) for a in fingerprints.tolist() for b in fingerprints.tolist())
    assert sorted(actual) == [
        (a, b) for a, b in pairs if a % 3 == b % 3 and hamming_distance(a, b) <= radius
    ]


@pytest.mark.parametrize(
    ("tree_nodes", "broadcast_nodes"), [(10_000, 10_000), (10_000, 0), (25, 500)]
)
def test_finds_all_pairs_when_shards_are_split_or_not_broadcast(
    spark, tree_nodes, broadcast_nodes
):
    fingerprints = make_clustered_fingerprints(500)
    fingerprints_df = create_df(
        spark,
        [{"fingerprint": fingerprint} for fingerprint in fingerprints],
        {"fingerprint": "bigint"},
    )
    pairs_df = find_fingerprint_pairs(fingerprints_df, 2, tree_nodes, broadcast_nodes)
    assert set(map(tuple, pairs_df.collect())) == {
        (b, a) for a, b in combinations(fingerprints, 2) if hamming_distance(a, b) <= 2
    }


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    path = rng.sample(range(-30, 30), 60)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 140))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    edges_df = create_df(
        spark,
        [{"node": a, "other": b} for a, b in edges],
        {"node": "bigint", "other": "bigint"},
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(
        map(tuple, connected_components(edges_df, links_per_task).collect())
    ) == sorted(expected.items())


@pytest.mark.usefixtures("either_join")
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    duplicate_text, same_id_text, null_id_text, unique_text = (
        generate_text(50, seed) for seed in range(4)
    )
    rows = [
        (5, duplicate_text),
        (3, duplicate_text.upper()),
        (None, duplicate_text),
        (7, same_id_text),
        (7, same_id_text),
        (5, unique_text),
        (9, None),
        (8, ""),
    ]
    docs_df = create_documents_df(
        spark,
        [make_document(*row) for row in rows + [(None, null_id_text)] * 2],
        **make_conflicting_columns("stays", "text_hash"),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, duplicate_text.upper()),
        (7, same_id_text),
        (5, unique_text),
        (8, ""),
        (None, null_id_text),
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)),
        key=str,
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_tables):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in stored(small_tables, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints).items()
    ]
    assert sorted(
        map(tuple, simhash_components(spark, small_tables).collect())
    ) == sorted(expected)
