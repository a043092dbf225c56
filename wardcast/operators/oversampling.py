"""Oversampling by interpolating synthetic visits between neighbouring real ones (SMOTE-NC; Chawla et al. 2002)."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.operators.box_search import nearest_in_boxes
from wardcast.operators.folds import N_FOLDS
from wardcast.operators.neighbors import (
    N_NEIGHBORS,
    Neighborhoods,
    find_nearest_neighbors,
)
from wardcast.operators.statistics import count_by_class
from wardcast.schema import DEFAULT_SEED, LONG, STANDARD_FEATURES, Features

GROWTH_FACTOR = 2.5


class TooFewVisitsError(ValueError):
    """Raised when a class is too small to give each visit the k neighbours that oversampling requires."""


class TooFewLongStaysError(TooFewVisitsError):
    """Raised when there are too few long stays to oversample."""


def compute_target_size(n_long: int, factor: float = GROWTH_FACTOR) -> int:
    """Return the size of the long-stay class after oversampling, including real visits."""
    return math.floor(n_long * Fraction(str(factor)))


def plan_oversampling(visits: DataFrame, factor: float = GROWTH_FACTOR) -> DataFrame:
    """Compute each class's size and balanced class weight, before and after oversampling."""

    def class_weight_sql(size_col: str) -> str:
        return f"sum({size_col}) OVER () / (count(*) OVER () * {size_col})"

    return (
        count_by_class(visits)
        .selectExpr(
            "*",
            f"if(los_class = {LONG}, bigint(floor(n_visits * {factor})), n_visits) AS n_target",
        )
        .selectExpr(
            "*",
            "n_target - n_visits AS n_synthetic",
            f"{class_weight_sql('n_visits')} AS weight_before",
            f"{class_weight_sql('n_target')} AS weight_after",
        )
    )


def find_neighbors(
    visits: DataFrame,
    features: Features = STANDARD_FEATURES,
    allow_missing: bool = False,
) -> Neighborhoods:
    """Find each visit's exact nearest neighbours, using age-ordered windows for standard features and box search otherwise.

    Only box search supports null numeric values, so `allow_missing` always uses it. See nearest_in_boxes for the metric.
    """
    if features == STANDARD_FEATURES and not allow_missing:
        return find_nearest_neighbors(visits)
    return nearest_in_boxes(visits, features, allow_missing=allow_missing)


def generate_synthetic_rows(
    neighborhoods: Neighborhoods, targets: Mapping[int, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the synthetic rows needed to bring each given set up to its target size.

    Each row samples a base visit and one of its neighbours. All numeric features are interpolated between the two by the
    same random fraction, and each category is the mode among the base's neighbours, with ties going to the nearest.
    If a numeric value is null in either visit, the base's value is used, which preserves the null rate of real visits.
    """
    sizes = {set_no: neighborhoods.sizes.get(set_no, 0) for set_no in targets}
    features = neighborhoods.features
    if (min_size := min(sizes.values())) <= neighborhoods.k:
        raise TooFewLongStaysError(
            f"Oversampling needs at least {neighborhoods.k + 1} long stays, but has {min_size}"
        )

    def seeded_hash_sql(purpose: str) -> str:
        return f"xxhash64({seed}, '{purpose}', set_no, id)"

    # Weighted sampling: each sample is a position, and each base covers a range of positions as long as its weight.
    # Binning both into slots of the average weight turns the range join into an equi-join.
    slot_size = math.ceil(sum(neighborhoods.sizes.values()) / neighborhoods.n_rows)
    bases = _build_base_rows(neighborhoods).selectExpr(
        "*",
        f"explode(sequence((stop - weight) DIV {slot_size}, (stop - 1) DIV {slot_size})) AS slot",
    )
    synthetic_counts = {
        set_no: target - sizes[set_no] for set_no, target in targets.items()
    }
    sets_sql = ", ".join(
        f"({set_no}, {size}L, {synthetic_counts[set_no]}L)"
        for set_no, size in sizes.items()
    )
    samples = (
        neighborhoods.rows.sparkSession.range(1, max(synthetic_counts.values()) + 1)
        .selectExpr("id", f"inline(array({sets_sql})) AS (set_no, set_size, lacking)")
        .filter("id <= lacking")
        .selectExpr(
            "id", "set_no", f"pmod({seeded_hash_sql('base')}, set_size) AS position"
        )
        .selectExpr("*", f"position DIV {slot_size} AS slot")
    )
    fraction = f"shiftrightunsigned({seeded_hash_sql('age')}, 11) / {2.0**53}D"
    feature_exprs = {name: f"voted.{name}" for name in features.categories}
    for index, name in enumerate(features.numbers):
        delta = f"zeroifnull(neighbors.{name}[chosen] - numbers[{index}])"
        feature_exprs[name] = f"numbers[{index}] + {fraction} * {delta}"
    return neighborhoods.as_given(
        samples.join(bases, ["set_no", "slot"])
        .filter("position >= stop - weight AND position < stop")
        .selectExpr(
            "*",
            f"int(pmod({seeded_hash_sql('neighbor')}, {neighborhoods.k})) AS chosen",
        )
        .selectExpr(
            "set_no",
            "true AS is_synthetic",
            "string(id) AS row_key",
            "base_id",
            "neighbors.visit_id[chosen] AS neighbor_id",
            *(f"{feature_exprs[name]} AS {name}" for name in features.names),
        )
    )


def oversample(
    visits: DataFrame, factor: float = GROWTH_FACTOR, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all real visits plus synthetic rows that grow the long-stay class by `factor`."""
    neighborhoods = find_nearest_neighbors(visits.filter(f"los_class = {LONG}"))
    synthetic = generate_synthetic_rows(
        neighborhoods,
        {0: compute_target_size(sum(neighborhoods.sizes.values()), factor)},
        seed,
    )
    return _as_real_rows(visits).unionByName(
        synthetic.drop("set_no").withColumn("los_class", F.lit(LONG))
    )


def oversample_classes(
    visits: DataFrame,
    features: Features = STANDARD_FEATURES,
    targets: Mapping[int, int] | None = None,
    seed: int = DEFAULT_SEED,
    allow_missing: bool = False,
) -> DataFrame:
    """Return all real visits plus synthetic rows that grow each los_class to its target size, for any feature set.

    Classes without a target are unchanged. By default, every class present is oversampled to the majority class size.
    Raises if a target is below its class's size, or if a class to oversample has too few visits for k neighbours.
    Unless `allow_missing` is set, a null numeric value in a class to oversample is also an error.
    """
    sizes = dict(
        visits.filter("los_class IS NOT NULL").groupBy("los_class").count().collect()
    )
    targets = (
        dict.fromkeys(sizes, max(sizes.values(), default=0))
        if targets is None
        else targets
    )
    unmet_targets = {
        label: target
        for label, target in targets.items()
        if target != sizes.get(label, 0)
    }
    for label, target in unmet_targets.items():
        if target < (size := sizes.get(label, 0)):
            raise ValueError(
                f"Class {label} has {size} visits, so it cannot be grown to {target}"
            )
        if size <= N_NEIGHBORS:
            raise TooFewVisitsError(
                f"Oversampling class {label} needs at least {N_NEIGHBORS + 1} visits, but has {size}"
            )
    real = _as_real_rows(visits, features=features)
    if not unmet_targets:
        return real
    class_sets = visits.filter(F.col("los_class").isin(list(unmet_targets))).withColumn(
        "set_no", F.col("los_class").cast("int")
    )
    synthetic = generate_synthetic_rows(
        find_neighbors(class_sets, features, allow_missing), unmet_targets, seed
    )
    return real.unionByName(synthetic.withColumnRenamed("set_no", "los_class"))


def build_cross_validation_sets(
    visits_with_folds: DataFrame,
    n_folds: int = N_FOLDS,
    factor: float = GROWTH_FACTOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build each fold's splits: its own visits as side 'validation' and all others, oversampled, as side 'train'.

    The target size is computed from all visits, but each training split is oversampled from its own visits only.
    """
    splits = visits_with_folds.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS set_no"
    )
    splits = splits.withColumn(
        "side", F.expr("if(fold = set_no, 'validation', 'train')")
    )
    neighborhoods = find_nearest_neighbors(
        splits.filter(f"los_class = {LONG} AND side = 'train'")
    )
    n_long = sum(neighborhoods.sizes.values()) // (n_folds - 1)
    synthetic = generate_synthetic_rows(
        neighborhoods,
        dict.fromkeys(range(n_folds), compute_target_size(n_long, factor)),
        seed,
    )
    return (
        _as_real_rows(splits, "set_no", "side", "patient_id")
        .unionByName(
            synthetic.selectExpr("*", "'train' AS side", f"{LONG} AS los_class"),
            allowMissingColumns=True,
        )
        .withColumnRenamed("set_no", "fold")
    )


def _as_real_rows(
    visits: DataFrame, *extra_cols: str, features: Features = STANDARD_FEATURES
) -> DataFrame:
    return visits.selectExpr(
        *extra_cols,
        "false AS is_synthetic",
        "visit_id AS row_key",
        "string(NULL) AS base_id",
        "string(NULL) AS neighbor_id",
        *features.names,
        "los_class",
    )


def _build_base_rows(neighborhoods: Neighborhoods) -> DataFrame:
    """Return each set's visits with their cumulative weight (`stop`) and the values needed to build synthetic rows."""
    numeric_cols = neighborhoods.features.numbers
    categorical_cols = neighborhoods.features.categories

    def mode_sql(name: str) -> str:
        # A value scores k for each later neighbour that shares it, minus its index, so the top score encodes the index.
        values = [
            f"get(nearest, {index}).visit.{name}" for index in range(neighborhoods.k)
        ]
        scores = (
            " + ".join(
                [
                    str(-index),
                    *(
                        f"if({value} <=> {other}, {neighborhoods.k}, 0)"
                        for other in values[index + 1 :]
                    ),
                ]
            )
            for index, value in enumerate(values)
        )
        mode = f"get(nearest, pmod(-greatest(0, {', '.join(scores)}), {neighborhoods.k})).visit.{name}"
        return f"if(array_max(nearest.differences) = 0, visit.{name}, {mode}) AS {name}"

    # Small enough to broadcast: one row per set and band, with fewer bands than the square root of the visit count.
    band_offsets = (
        neighborhoods.rows.groupBy("set_no", "band")
        .agg(*named_exprs(n="sum(weight)"))
        .selectExpr(
            "set_no",
            "band",
            "sum(n) OVER (PARTITION BY set_no ORDER BY band) - n AS start",
        )
    )
    cumulative_window = "PARTITION BY set_no, band ORDER BY get(numbers, 0), base_id ROWS UNBOUNDED PRECEDING"
    return (
        neighborhoods.rows.selectExpr(
            "set_no",
            "band",
            "weight",
            "visit.visit_id AS base_id",
            f"cast(array({', '.join(f'visit.{name}' for name in numeric_cols)}) AS array<double>) AS numbers",
            f"struct({', '.join(f'nearest.visit.{name}' for name in ('visit_id', *numeric_cols))}) AS neighbors",
            f"struct({', '.join(map(mode_sql, categorical_cols))}) AS voted",
        )
        .join(F.broadcast(band_offsets), ["set_no", "band"])
        .selectExpr("*", f"start + sum(weight) OVER ({cumulative_window}) AS stop")
    )
