"""Stratified folds grouped by patient, and fixed-size samples. Seeded hashes make both independent of row order."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import class_counts, named_exprs
from wardcast.operators.joins import look_up
from wardcast.schema import CLASS_SUFFIXES, DEFAULT_SEED

N_FOLDS = 5
# Fold number for holdout visits, which must be excluded from all training.
TEST_FOLD = -1
SAMPLE_SIZE = 500

_N_BUCKETS = 4096
_BALANCE_TOLERANCE = 0.01
_MIN_GAIN = 1e-8
_COUNT_COLUMNS = tuple(f"n_{suffix}" for suffix in CLASS_SUFFIXES)

_log = logging.getLogger(__name__)


def with_folds(
    visits: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    weight: str = "1",
) -> DataFrame:
    """Add `fold`, stratified by class and grouped by patient. All null patient IDs are treated as one patient.

    Patients are hashed into a fixed number of buckets (the `lot` column), which are assigned to folds by their class
    counts, weighted by `weight`. The visits are never shuffled, regardless of how many one patient has.

    Large buckets all have the same class distribution, so they cannot offset a high-volume patient with an atypical
    one. Only in that case are patients also bucketed by the classes they have, at the cost of a join. Logs a warning
    if a fold's share of a class remains more than one percentage point from an even split.
    """
    bucketed = visits.withColumn(
        "lot", F.expr(f"pmod(xxhash64({seed}, patient_id), {_N_BUCKETS})")
    )
    folds, imbalance = _assign_buckets_to_folds(
        bucketed.groupBy("lot").agg(*class_counts(weight=weight)), n_folds
    )
    if imbalance > _BALANCE_TOLERANCE:
        class_mask = " + ".join(
            f"{2**k} * int({name} > 0)" for k, name in enumerate(_COUNT_COLUMNS)
        )
        patients = visits.groupBy("patient_id").agg(*class_counts(weight=weight))
        patients = patients.selectExpr(
            "*",
            f"({class_mask}) * {_N_BUCKETS} + pmod(xxhash64(patient_id, {seed}), {_N_BUCKETS}) AS lot",
        )
        buckets = patients.groupBy("lot").agg(
            *named_exprs(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
        )
        refined_folds, refined_imbalance = _assign_buckets_to_folds(buckets, n_folds)
        if refined_imbalance < 0.9 * imbalance:
            bucketed = look_up(
                visits,
                patients.select("patient_id", "lot"),
                ["patient_id"],
                row_key="visit_id",
            )
            folds = refined_folds
            imbalance = refined_imbalance
    if imbalance > _BALANCE_TOLERANCE:
        _log.warning(
            "Keeping patients whole leaves a fold %.1f points off its share of a class",
            100 * imbalance,
        )
    return bucketed.join(F.broadcast(folds), "lot").drop("lot")


def with_holdout(
    visits: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out the first fold with split_name 'test' and `fold` TEST_FOLD. All other rows get 'train' and fold 0."""
    return with_folds(visits, n_folds, seed).withColumns(
        {
            "split_name": F.expr("if(fold = 0, 'test', 'train')"),
            "fold": F.expr(f"if(fold = 0, {TEST_FOLD}, 0)"),
        }
    )


def assign_training_folds(
    split_df: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the training rows of a train/test split to cross-validation folds."""
    folded_df = with_folds(
        split_df.drop("fold"), n_folds, seed, weight="int(split_name = 'train')"
    )
    return folded_df.withColumn(
        "fold", F.expr(f"if(split_name = 'train', fold, {TEST_FOLD})")
    )


def sample_rows(
    df: DataFrame,
    key: str = "row_id",
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all if there are fewer. Each task keeps only its top k."""
    return df.orderBy(F.expr(f"xxhash64({seed}, {key})"), key).limit(size)


def _assign_buckets_to_folds(
    buckets: DataFrame, n_folds: int
) -> tuple[DataFrame, float]:
    """Return the bucket-to-fold assignments and the largest deviation of a fold's class share from an even split."""
    table = buckets.toArrow().sort_by("lot")
    counts = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    class_totals = np.maximum(counts.sum(axis=0), 1)
    order = np.argsort(-(counts / class_totals).sum(axis=1), kind="stable")
    shares = counts[order] / class_totals

    fold_shares = np.zeros((n_folds, len(_COUNT_COLUMNS)))
    folds = np.empty(len(shares), np.int32)
    for bucket, share in enumerate(shares):
        # Break ties toward the last fold to keep the patient with the most visits out of the holdout.
        folds[bucket] = n_folds - 1 - (fold_shares @ share)[::-1].argmin()
        fold_shares[folds[bucket]] += share

    deviations = fold_shares - fold_shares.mean(axis=0)
    is_improving = True
    while (
        is_improving
        and (np.abs(deviations) - 1 / class_totals).max() > _BALANCE_TOLERANCE
    ):
        is_improving = _swap_buckets(shares, folds, deviations)
    assignments = buckets.sparkSession.createDataFrame(
        pa.table({"lot": table["lot"].take(order), "fold": folds})
    )
    return assignments, (np.abs(deviations) - 1 / class_totals).max()


def _swap_buckets(
    shares: np.ndarray, folds: np.ndarray, deviations: np.ndarray
) -> bool:
    """Greedily swap each bucket, in place, with the one that most reduces imbalance. Return whether any were swapped.

    Buckets with identical class shares are interchangeable, so they are grouped and candidates are evaluated once
    per (fold, group).
    """
    group_shares, group_ids = np.unique(shares, axis=0, return_inverse=True)
    bucket_counts = np.zeros((len(deviations), len(group_shares)), np.int64)
    swapped = False
    np.add.at(bucket_counts, (folds, group_ids), 1)
    for bucket, src_group in enumerate(group_ids):
        src_fold = folds[bucket]
        deltas = group_shares - group_shares[src_group]
        # Half the change in the sum of squared deviations, indexed by the candidate's fold and group.
        cost = np.where(
            bucket_counts > 0,
            (deviations[src_fold] - deviations) @ deltas.T + (deltas**2).sum(axis=1),
            0,
        )
        fold, group = np.unravel_index(cost.argmin(), cost.shape)
        if cost[fold, group] < -_MIN_GAIN:
            folds[[bucket, np.argmax((folds == fold) & (group_ids == group))]] = (
                fold,
                src_fold,
            )
            deviations[[src_fold, fold]] += [deltas[group], -deltas[group]]
            bucket_counts[
                [src_fold, fold, src_fold, fold], [src_group, group, group, src_group]
            ] += [-1, -1, 1, 1]
            swapped = True
    return swapped
