"""K-nearest-neighbour search over age and the six categorical features, without an all-pairs comparison.

The squared distance between two visits is their squared age difference plus V, the variance of all ages, for each
category in which they differ (SMOTE-NC; Chawla et al. 2002).

A visit's peers are the visits that match it on a given subset of categories. With peers sorted by age, any true
neighbour that matches on exactly that subset is among the k preceding or k following rows, because those are at least
as close. One window per subset therefore finds all neighbours, with 2k candidates per visit and subset.

Subsets are searched by increasing number of mismatches m, and a visit is resolved once its k-th squared distance
is at most m * V. The larger the dataset, the more visits are resolved at m = 0.

To avoid skew from common category combinations, visits are range-partitioned by age into bands of bounded size. Windows
run within each band, and a second window over only the boundary rows finds candidates across bands. Each visit is
copied to 2k peers per subset, so category strings are encoded as integers first.

The algorithm requires age to be the only numeric feature. For other feature sets, see box_search.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.operators.encoding import UNSEEN_CODE, Vocabulary, fit_vocabulary
from wardcast.schema import CATEGORIES, FEATURES, STANDARD_FEATURES, Features
from wardcast.session import materialize

N_NEIGHBORS = 5
VISITS_PER_BAND = 100_000

_MAX_CATEGORY_MISMATCHES = len(CATEGORIES)
# Several values of m are batched into one pass as long as it stays within these limits.
_PASS_PROBES = 2_000_000
_QUERIES_PER_PASS = 100_000
_MAX_BROADCAST_QUERIES = 2_000_000
_MAX_WEIGHT = 100_000
_STATE_COLUMNS = ("set_no", "band", "visit", "weight", "variance")


@dataclass(frozen=True)
class Neighborhoods:
    """Search results: one row per visit and set (set_no, band, visit, weight, nearest), and each set's total weight.

    `visit` is a struct of visit_id and the features. `nearest` is an array of (squared_distance, differences, visit)
    structs in ascending order of distance. Bands have bounded size, and ordering by band, numeric features and visit_id
    is independent of the input's physical layout. If `vocabulary` is set, categories are stored as its integer codes.
    """

    rows: DataFrame
    n_rows: int
    sizes: dict[int, int]
    k: int
    vocabulary: Vocabulary | None
    features: Features = STANDARD_FEATURES

    def as_given(self, rows: DataFrame) -> DataFrame:
        """Decode the category columns of rows derived from these visits back to their input representation."""
        if self.vocabulary is None:
            return rows
        return self.vocabulary.decode(rows.replace(UNSEEN_CODE, None, list(CATEGORIES)))

    def pairs(self) -> DataFrame:
        """Return one row per set, visit and neighbour."""
        return self.rows.selectExpr(
            "set_no", "visit.visit_id", "posexplode(nearest) AS (place, found)"
        ).selectExpr(
            "set_no",
            "visit_id",
            "place + 1 AS neighbor_rank",
            "found.visit.visit_id AS neighbor_id",
            "sqrt(found.squared_distance) AS distance",
        )


def build_representative_visits(
    counts: DataFrame, k: int = N_NEIGHBORS, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Build weighted representatives of the n visits per set_no and feature combination, for when ids do not matter.

    Duplicates are interchangeable, so k + 1 copies are enough to give each copy all its neighbours. Only very
    large groups get more representatives, which caps the weight of each and avoids task skew.
    """
    n_copies = f"greatest(least(n, {k + 1}), ceil(n / {_MAX_WEIGHT}))"
    # xxhash64 ignores nulls, so hash a null indicator for each feature as well.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in features.names)
    return counts.selectExpr(
        "*", f"explode(sequence(0, {n_copies} - 1)) AS copy_no"
    ).selectExpr(
        "set_no",
        f"xxhash64({hash_inputs}, copy_no) AS visit_id",
        *features.names,
        f"(n + copy_no) DIV {n_copies} AS stands_for",
    )


def find_nearest_neighbors(
    visits: DataFrame,
    k: int = N_NEIGHBORS,
    unproven_share: float = 0.0,
    n_bands: int | None = None,
) -> Neighborhoods:
    """Find each visit's k nearest neighbours, excluding the visit itself.

    If a set_no column is present, each set is searched independently. If a stands_for column is present, it is
    used as the row's frequency weight in the variance.

    The search is exact by default. With `unproven_share`, it stops early once at most that fraction of the visits
    is unresolved; those keep the nearest neighbours found so far, supplemented by candidates selected by age alone.
    """
    set_no_sql = "set_no" if "set_no" in visits.columns else "0 AS set_no"
    weight, variance = "1L AS weight", "var_pop(age)"
    if "stands_for" in visits.columns:
        mean, mean_square = (
            f"sum(weight * pow(age, {power})) / sum(weight)" for power in (1, 2)
        )
        weight = "stands_for AS weight"
        variance = f"greatest({mean_square} - pow({mean}, 2), 0)"
    visits = materialize(visits.selectExpr(set_no_sql, "visit_id", *FEATURES, weight))
    encoded, vocabulary = _encode_categories(visits)
    points = encoded.selectExpr(
        "set_no",
        "0 AS band",
        f"struct(visit_id, {', '.join(FEATURES)}) AS visit",
        "weight",
    )
    summaries = (
        visits.groupBy("set_no")
        .agg(*named_exprs(n="count(*)", size="sum(weight)", variance=variance))
        .collect()
    )
    sizes = {summary.set_no: summary.size for summary in summaries}
    n_visits = n_unresolved = sum(summary.n for summary in summaries)
    # Beyond the square-root cap, the window over boundary rows would be larger than the windows within bands.
    n_bands = n_bands or math.ceil(
        min(n_visits / VISITS_PER_BAND, math.sqrt(n_visits / (2 * k)))
    )
    if n_bands > 1:
        partitioned = points.repartitionByRange(n_bands, "visit.age", "visit.visit_id")
        points = materialize(partitioned.withColumn("band", F.spark_partition_id()))
    # Round the variances: their last digits depend on summation order and must not decide near ties.
    variance_entries = "".join(
        f"{summary.set_no}, double('{summary.variance:.12e}'), "
        for summary in summaries
    )
    unresolved = points.selectExpr(
        "*",
        f"map({variance_entries}-1, 0D)[set_no] AS variance",
        "false AS ends_band",
        "slice(array(struct(0D AS squared_distance, 0 AS differences, visit)), 1, 0) AS nearest",
    )

    resolved_dfs, level = [], 0
    while n_unresolved:
        stop_early = n_unresolved <= unproven_share * n_visits
        masks = _select_pass_masks(
            _MAX_CATEGORY_MISMATCHES if stop_early else level, n_visits, n_unresolved
        )
        probes = _build_probes(
            unresolved,
            masks,
            asks=f"mask = {masks[0]} OR {_search_radius_sql(k)} > bit_count(mask) * variance",
        )
        if resolved_dfs:
            resolved_probes = _build_probes(
                reduce(DataFrame.unionByName, resolved_dfs), masks, asks="false"
            )
            if n_unresolved * len(masks) <= _MAX_BROADCAST_QUERIES:
                resolved_probes = _filter_reachable_probes(
                    resolved_probes, probes.filter("asks")
                )
            probes = probes.unionByName(resolved_probes)
        pass_results = materialize(
            _keep_nearest(_with_adjacent_candidates(probes, k, n_bands), k, masks)
        )
        level = masks[-1].bit_count() + 1
        is_resolved = f"{level} > {_MAX_CATEGORY_MISMATCHES} OR {_search_radius_sql(k)} <= {level} * variance"
        resolved_dfs.append(pass_results.filter(is_resolved))
        unresolved = pass_results.filter(f"NOT ({is_resolved})")
        n_unresolved = unresolved.count()
    rows = reduce(DataFrame.unionByName, resolved_dfs or [unresolved])
    return Neighborhoods(
        rows.select("set_no", "band", "visit", "weight", "nearest"),
        n_visits,
        sizes,
        k,
        vocabulary,
    )


def _encode_categories(visits: DataFrame) -> tuple[DataFrame, Vocabulary | None]:
    """Encode category strings as integers. Return the visits and the vocabulary, which is None if already encoded."""
    if any(dtype != "string" for name, dtype in visits.dtypes if name in CATEGORIES):
        return visits, None
    vocabulary = Vocabulary(materialize(fit_vocabulary(visits)))
    return vocabulary.encode(visits), vocabulary


def _search_radius_sql(k: int) -> str:
    """Return SQL for the squared distance to the current k-th neighbour, or infinity if there are fewer than k."""
    return f"coalesce(get(nearest, {k - 1}).squared_distance, double('inf'))"


def _select_pass_masks(level: int, n_visits: int, n_unresolved: int) -> list[int]:
    """Select the category subsets for the next pass, as bitmasks of the categories that may differ."""
    mask_budget = min(_PASS_PROBES // n_visits, _QUERIES_PER_PASS // n_unresolved)
    masks = []
    for n_mismatches in range(level, _MAX_CATEGORY_MISMATCHES + 1):
        if (
            masks
            and len(masks) + math.comb(_MAX_CATEGORY_MISMATCHES, n_mismatches)
            > mask_budget
        ):
            break
        masks += [
            mask
            for mask in range(2**_MAX_CATEGORY_MISMATCHES)
            if mask.bit_count() == n_mismatches
        ]
    return masks


def _build_probes(visits: DataFrame, masks: list[int], asks: str) -> DataFrame:
    """Build one probe per visit and mask. `peers` is a 64-bit hash of the categories to match; `asks` flags queries."""
    hashes = f"array({', '.join(f'xxhash64(visit.{name})' for name in CATEGORIES)}) AS hashes"
    masked_hashes = ", ".join(
        f"if(getbit(mask, {bit}) = 0, hashes[{bit}], 0)"
        for bit in range(len(CATEGORIES))
    )
    return (
        visits.selectExpr("*", hashes)
        .selectExpr("*", f"explode(array({', '.join(map(str, masks))})) AS mask")
        .selectExpr(
            "* EXCEPT (nearest, hashes)",
            f"xxhash64(set_no, mask, {masked_hashes}) AS peers",
            f"{asks} AS asks",
            f"if({asks}, nearest, NULL) AS nearest",
        )
    )


def _filter_reachable_probes(
    resolved_probes: DataFrame, queries: DataFrame
) -> DataFrame:
    """Keep the resolved probes that a query can reach: its peers in the same band or on another band's boundary."""
    query_scopes = queries.selectExpr(
        "explode(array(xxhash64(peers, band), peers)) AS scope"
    )
    scoped_probes = resolved_probes.withColumn(
        "scope", F.expr("if(ends_band, peers, xxhash64(peers, band))")
    )
    return scoped_probes.join(F.broadcast(query_scopes), "scope", "left_semi").drop(
        "scope"
    )


def _with_adjacent_candidates(probes: DataFrame, k: int, n_bands: int) -> DataFrame:
    """Return the query probes with their k preceding (`younger`) and following (`older`) peers, padded with nulls."""

    def adjacent_sql(window_fn: str, partition_by: str) -> str:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY age, visit_id)"
        return f"array({', '.join(f'{window_fn}(visit, {offset}) {window}' for offset in range(1, k + 1))})"

    near_start = f"younger[{k - 1}] IS NULL"
    near_end = f"older[{k - 1}] IS NULL"
    within_band = (
        probes.selectExpr("*", "visit.age", "visit.visit_id")
        .selectExpr(
            "*",
            f"{adjacent_sql('lag', 'peers, band')} AS younger",
            f"{adjacent_sql('lead', 'peers, band')} AS older",
        )
        .selectExpr("*", f"{near_start} OR {near_end} AS at_end")
    )
    if n_bands == 1:
        return within_band.filter("asks")
    across_bands = within_band.filter("at_end").withColumns(
        {
            "younger": F.expr(
                f"if({near_start}, {adjacent_sql('lag', 'peers')}, younger)"
            ),
            "older": F.expr(f"if({near_end}, {adjacent_sql('lead', 'peers')}, older)"),
        }
    )
    return within_band.filter("NOT at_end").unionByName(across_bands).filter("asks")


def _keep_nearest(candidates: DataFrame, k: int, masks: list[int]) -> DataFrame:
    """Merge the new candidates with the neighbours found so far, returning one row per visit with the k nearest."""
    mismatch_flags = (
        f"int(other.{name} IS DISTINCT FROM visit.{name})" for name in CATEGORIES
    )
    n_mismatches = " + ".join(mismatch_flags) if any(masks) else "0"
    # A peer can be new only if it differs in every masked category; otherwise an earlier subset already covered it.
    min_penalty = (
        "0"
        if masks == [2**_MAX_CATEGORY_MISMATCHES - 1]
        else "bit_count(mask) * variance"
    )
    distances_sql = f"""transform(
        transform(
            filter(concat(younger, older), other -> abs(other.age - age) <= widest_gap),
            other -> struct({n_mismatches} AS differences, other)),
        pair -> struct(
            pow(pair.other.age - age, 2) + pair.differences * variance AS squared_distance,
            pair.differences AS differences,
            pair.other AS visit))"""
    neighbors = candidates.selectExpr(
        "*", f"sqrt({_search_radius_sql(k)} - {min_penalty}) AS widest_gap"
    ).selectExpr(
        *_STATE_COLUMNS,
        "ends_band OR (mask = 0 AND at_end) AS ends_band",
        f"concat(if(mask = {masks[0]}, nearest, array()), slice(sort_array({distances_sql}), 1, {k})) AS nearest",
    )
    if len(masks) > 1:
        # A visit has at most one row per mask, so the collected list stays small.
        agg_exprs = named_exprs(
            ends_band="bool_or(ends_band)", nearest="flatten(collect_list(nearest))"
        )
        neighbors = neighbors.groupBy(*_STATE_COLUMNS).agg(*agg_exprs)
    if not any(masks):
        return neighbors
    is_first_occurrence = (
        "i = 0 OR entry.visit.visit_id IS DISTINCT FROM nearest[i - 1].visit.visit_id"
    )
    sorted_neighbors = neighbors.withColumn("nearest", F.sort_array("nearest"))
    return sorted_neighbors.withColumn(
        "nearest",
        F.expr(f"slice(filter(nearest, (entry, i) -> {is_first_occurrence}), 1, {k})"),
    )
