"""Test the nearest-neighbour majority vote that assigns categorical features to synthetic visits."""

from itertools import product

from wardcast.operators import oversampling
from wardcast.operators.neighbors import Neighborhoods
from wardcast.schema import Features


def test_majority_vote_breaks_ties_by_nearest_neighbor_and_supports_codegen(spark):
    ward_combinations = list(product(("a", "b", "c", None), repeat=5))
    visit_type = "struct<visit_id bigint, age double, ward string>"
    neighbors_df = spark.createDataFrame(
        [
            (0, 0, (n, 1.0, "own"), 1, [(1, (-1, 1.0, ward)) for ward in wards])
            for n, wards in enumerate(ward_combinations)
        ],
        f"set_no int, band int, visit {visit_type}, weight bigint, nearest array<struct<differences int, visit {visit_type}>>",
    )
    features = Features.of(("age", "ward"), ["ward"])
    base_df = oversampling._build_base_rows(
        Neighborhoods(
            neighbors_df,
            len(ward_combinations),
            {0: len(ward_combinations)},
            5,
            None,
            features,
        )
    )
    voted_df = base_df.select("base_id", "voted.ward")
    assert dict(voted_df.collect()) == {
        n: max(wards, key=wards.count) for n, wards in enumerate(ward_combinations)
    }
    assert (
        "lambdafunction"
        not in voted_df._jdf.queryExecution().optimizedPlan().toString()
    )
