from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    random_visits,
    save,
    stored,
    visit,
)
from wardcast.operators import neighbors
from wardcast.operators.encoding import MAX_INLINE_ENTRIES
from wardcast.operators.neighbors import (
    find_nearest_neighbors,
    build_representative_visits,
)
from wardcast.operators.oversampling import (
    TooFewLongStaysError,
    oversample,
    generate_synthetic_rows,
    compute_target_size,
)
from wardcast.plans.training import write_fold_sets
from wardcast.queries import training
from wardcast.schema import CATEGORIES, VISITS


def check_and_compute_recall(pairs: list[dict], visits: list[dict]) -> float:
    """Validate the neighbor pairs and return recall: the fraction as close as the exact neighbor of the same rank."""
    exact_distances = brute_force.pairwise_distances(visits)
    pairs_by_visit = defaultdict(list)
    n_correct = 0
    for pair in sorted(pairs, key=lambda pair: pair["neighbor_rank"]):
        assert pair["distance"] == pytest.approx(
            exact_distances[pair["visit_id"]][pair["neighbor_id"]], rel=1e-11
        )
        pairs_by_visit[pair["visit_id"]].append(pair)
    for visit_id, distances in exact_distances.items():
        nearest, visit_pairs = sorted(distances.values())[:5], pairs_by_visit[visit_id]
        assert [pair["neighbor_rank"] for pair in visit_pairs] == list(
            range(1, len(nearest) + 1)
        )
        assert len({pair["neighbor_id"] for pair in visit_pairs}) == len(nearest)
        n_correct += sum(
            pair["distance"] <= distance + 1e-9
            for pair, distance in zip(visit_pairs, nearest)
        )
    return n_correct / len(pairs) if pairs else 1.0


VISIT_DATASETS = {
    "mixed": random_visits(300),
    "copies": random_visits(60) + [visit(f"copy-{n}") for n in range(60)],
    "one age": [row | {"age": 5.0} for row in random_visits(40)],
    "null id": [*random_visits(7), visit(None)],
    "three": random_visits(3),
    "one": random_visits(1),
}


@pytest.mark.parametrize("crowd", VISIT_DATASETS)
def test_neighbors_are_exact(spark, crowd):
    pairs = collect_dicts(
        find_nearest_neighbors(create_df(spark, VISIT_DATASETS[crowd], VISITS)).pairs()
    )
    assert check_and_compute_recall(pairs, VISIT_DATASETS[crowd]) == 1


@pytest.mark.parametrize("n_bands", [2, 40])
def test_neighbors_are_exact_across_bands_and_passes(spark, monkeypatch, n_bands):
    monkeypatch.setattr(neighbors, "_PASS_PROBES", 0)
    visits = random_visits(200) + [
        visit(f"common-{n}", age=n / 4, sex="F", ward="East") for n in range(300)
    ]
    pairs = collect_dicts(
        find_nearest_neighbors(
            create_df(spark, visits, VISITS), n_bands=n_bands
        ).pairs()
    )
    assert check_and_compute_recall(pairs, visits) == 1


def test_empty_input_returns_no_neighbors(spark):
    assert find_nearest_neighbors(create_df(spark, [], VISITS)).pairs().count() == 0


def test_neighbor_query_recall_on_generated_visits(spark, medium_tables):
    long_stays = [
        row for row in stored(medium_tables, "visit_history") if row["los_class"] == 2
    ]
    assert (
        check_and_compute_recall(
            collect_dicts(training.minority_neighbors(spark, medium_tables)), long_stays
        )
        == 1
    )
    assert (
        check_and_compute_recall(
            collect_dicts(training.approx_minority_neighbors(spark, medium_tables)),
            long_stays,
        )
        >= 0.92
    )


def test_early_stopping_keeps_recall_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_PASS_PROBES", 0)
    visits = random_visits(30) + [visit(f"common-{n}", age=n / 4) for n in range(370)]
    pairs = collect_dicts(
        find_nearest_neighbors(
            create_df(spark, visits, VISITS), unproven_share=0.08
        ).pairs()
    )
    assert 0.92 <= check_and_compute_recall(pairs, visits) < 1


def test_target_size_includes_original_rows():
    assert [compute_target_size(n) for n in (0, 7, 8)] == [0, 17, 20]


def test_synthetic_rows_interpolate_between_real_neighbors(spark):
    visits = random_visits(900)
    long_stays = {row["visit_id"]: row for row in visits if row["los_class"] == 2}
    neighbors_by_id = defaultdict(list)
    for pair in (
        find_nearest_neighbors(create_df(spark, list(long_stays.values()), VISITS))
        .pairs()
        .collect()
    ):
        neighbors_by_id[pair.visit_id].append(pair.neighbor_id)

    rows = collect_dicts(oversample(create_df(spark, visits, VISITS)))
    synthetic = [row for row in rows if row["is_synthetic"]]
    assert sorted(row["row_key"] for row in rows if not row["is_synthetic"]) == [
        row["visit_id"] for row in visits
    ]
    assert sorted(int(row["row_key"]) for row in synthetic) == list(
        range(1, int(1.5 * len(long_stays)) + 1)
    )
    for row in synthetic:
        assert (
            row["neighbor_id"] in neighbors_by_id[row["base_id"]]
            and row["los_class"] == 2
        )
        min_age, max_age = sorted(
            long_stays[row[parent]]["age"] for parent in ("base_id", "neighbor_id")
        )
        assert min_age <= row["age"] <= max_age
        for name in CATEGORIES:
            votes = Counter(
                long_stays[neighbor][name]
                for neighbor in neighbors_by_id[row["base_id"]]
            )
            assert votes[row[name]] == max(votes.values())
    # Sampling 1.5 * n base rows with replacement leaves a fraction of about exp(-1.5) of the n rows unsampled.
    assert len({row["base_id"] for row in synthetic}) / len(
        long_stays
    ) == pytest.approx(0.777, abs=0.08)
    assert_same_rows(
        collect_dicts(
            oversample(create_df(spark, visits[::-1], VISITS).repartition(7))
        ),
        rows,
    )


@pytest.mark.parametrize("n_wards", [3, MAX_INLINE_ENTRIES + 1])
def test_categories_round_trip_through_integer_encoding(spark, n_wards):
    categories = {
        "sex": None,
        "chapter": "-1",
        "care_type": "",
        "arrival_mode": "it's \\ é",
    }
    visits = [
        visit(str(n), los=9, age=n / 8, ward=f"ward {n % n_wards}") | categories
        for n in range(520)
    ]
    knn_result = find_nearest_neighbors(create_df(spark, visits, VISITS))
    assert {
        data_type
        for _, data_type in knn_result.rows.select("visit.*").select(*CATEGORIES).dtypes
    } == {"int"}
    synthetic = collect_dicts(generate_synthetic_rows(knn_result, {0: 1000}))
    assert len(synthetic) == 480 and all(row | categories == row for row in synthetic)
    assert {row["ward"] for row in synthetic} <= {row["ward"] for row in visits}


def test_weighted_visits_match_expanded_duplicates_in_search_and_sampling(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "_MAX_WEIGHT", 20)
    distinct_visits = [
        row | {"age": float(n)} for n, row in enumerate(random_visits(40))
    ]
    weighted_visits = [
        row | {"set_no": 0, "n": 200 if n == 7 else 1 + n % 8}
        for n, row in enumerate(distinct_visits)
    ]
    expanded_visits = [
        row | {"visit_id": f"{row['age']}/{copy_no}"}
        for row in weighted_visits
        for copy_no in range(row["n"])
    ]
    knn_result = find_nearest_neighbors(
        build_representative_visits(
            create_df(spark, weighted_visits, VISITS | {"set_no": "int", "n": "bigint"})
        ),
        n_bands=3,
    )
    assert (
        knn_result.sizes == {0: len(expanded_visits)}
        and knn_result.n_rows < len(expanded_visits) / 2
    )

    exact_distances = brute_force.pairwise_distances(expanded_visits)
    for row in knn_result.rows.collect():
        nearest = sorted(exact_distances[f"{row.visit.age}/0"].values())[:5]
        assert [
            entry.squared_distance**0.5 for entry in row.nearest
        ] == pytest.approx(nearest)
    age_by_id = {row.visit.visit_id: row.visit.age for row in knn_result.rows.collect()}
    sample_counts = Counter(
        age_by_id[row["base_id"]]
        for row in collect_dicts(
            generate_synthetic_rows(knn_result, {0: 201 * len(expanded_visits)})
        )
    )
    assert sample_counts.total() == 200 * len(expanded_visits)
    for row in weighted_visits:
        assert sample_counts[row["age"]] == pytest.approx(
            200 * row["n"], abs=4 * (200 * row["n"]) ** 0.5
        )


def test_oversampling_query_matches_planned_class_sizes(spark, small_tables):
    class_counts_df = (
        training.oversample_long_stays(spark, small_tables).groupBy("los_class").count()
    )
    targets_df = training.oversample_plan(spark, small_tables).select(
        "los_class", "n_target"
    )
    assert dict(class_counts_df.collect()) == dict(targets_df.collect())


@pytest.mark.parametrize("n_long", [0, 5])
def test_too_few_long_stays_raises_descriptive_error(spark, n_long):
    visits = [visit("short")] + [visit(str(n), los=9) for n in range(n_long)]
    with pytest.raises(
        TooFewLongStaysError, match=f"at least 6 long stays, but has {n_long}"
    ):
        oversample(create_df(spark, visits, VISITS))


def test_cross_validation_sets_oversample_from_training_visits_only(spark, tmp_path):
    visits = random_visits(400)
    counts = collect_dicts(
        write_fold_sets(
            spark, save(tmp_path / "visits.parquet", visits, VISITS), str(tmp_path)
        )
    )
    target = compute_target_size(sum(row["los_class"] == 2 for row in visits))
    assert len(counts) == 30
    for row in counts:
        is_oversampled = row["side"] == "train" and row["los_class"] == 2
        assert row["n_synthetic"] == (target - row["n_real"] if is_oversampled else 0)

    rows = collect_dicts(spark.read.parquet(f"{tmp_path}/fold_sets"))
    validation_rows = [row for row in rows if row["side"] == "validation"]
    assert sorted(row["row_key"] for row in validation_rows) == [
        row["visit_id"] for row in visits
    ]
    fold_by_id = {row["row_key"]: row["fold"] for row in validation_rows}
    for row in (row for row in rows if row["is_synthetic"]):
        assert row["fold"] not in (
            fold_by_id[row["base_id"]],
            fold_by_id[row["neighbor_id"]],
        )
