"""Upserts and deletes for monthly tables. Only the affected partitions are rewritten."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.joins import MAX_BROADCAST_ROWS, join_on
from wardcast.session import materialize
from wardcast.sources.monthly import MonthlyTable, Partition

# Target maximum rows per bucket. A new table's bucket count is derived from its largest month.
ROWS_PER_BUCKET = 2_000_000
# Target number of rows that each task sorts and writes in a large merge.
ROWS_PER_TASK = 100_000
_MAX_KEY_RANGES = 100


def merge(
    table: MonthlyTable,
    updates_df: DataFrame,
    key: str,
    replace_if: str = "true",
    on_replace: Mapping[str, str] | None = None,
    **notes,
) -> None:
    """Upsert rows by key, matching across months. Key comparison is null-safe.

    Keys must also be unique within `updates_df`, so they cannot skew a join. `replace_if` is a SQL predicate over the
    `new` and `stored` structs, and `on_replace` overrides columns on rows that replace an existing row.

    The key lookup scans only the updates' buckets, and within them only the row groups whose key ranges overlap the
    updates'. For keys that increase over time, such as registration numbers, this skips nearly all historical data.

    Matches are broadcast for small batches. For large batches, the write shuffle co-locates them with their rows.
    """
    updates_df = materialize(updates_df)
    if not table.exists():
        return apply_changes(table, updates_df, updates_df.limit(0), [key], **notes)
    update_counts = table.partitions_of(updates_df)
    buckets = (
        {bucket for _, bucket in update_counts}
        if table.key == key
        else range(table.n_buckets)
    )
    stored_df = table.read_partitions(
        [partition for partition in table.partitions() if partition[1] in buckets]
    )
    stored_df = stored_df.filter(_build_key_range_filter(updates_df, key)).selectExpr(
        key, "struct(*) AS stored"
    )
    n_updates = sum(update_counts.values())
    joined_df = join_on(
        stored_df,
        _broadcast_if_small(updates_df.selectExpr(key, "struct(*) AS new"), n_updates),
        [key],
        "inner",
    )
    is_large = n_updates > MAX_BROADCAST_ROWS
    period_exprs = (
        ("stored.period", "new.period AS new_period")
        if is_large
        else ("stored.period",)
    )
    matches_df = materialize(
        joined_df.selectExpr(key, *period_exprs, f"({replace_if}) IS TRUE AS replaces")
    )
    overrides = {
        name: F.expr(f"if(replaces, {value}, {name})")
        for name, value in (on_replace or {}).items()
    }
    # Merging in the write shuffle requires at most one match per key, and no overrides of the period or key.
    if (
        is_large
        and overrides.keys().isdisjoint({"period", key})
        and _is_key_unique(matches_df, key)
    ):
        changed_partitions = _find_changed_partitions(
            table, update_counts, matches_df, key
        )
        stored_df = table.read_partitions(changed_partitions)
        merged_df = _build_merged_rows(
            table,
            stored_df,
            updates_df,
            matches_df,
            key,
            n_rows=stored_df.count() + n_updates,
        )
        return table.write_spread(
            merged_df.withColumns(overrides).drop("replaces"),
            changed_partitions,
            **notes,
        )
    flagged_df = join_on(
        updates_df,
        _broadcast_if_small(matches_df.select(key, "replaces"), n_updates),
        [key],
        "left",
    )
    upserts_df = (
        flagged_df.filter("replaces IS NOT FALSE")
        .withColumns(overrides)
        .drop("replaces")
    )
    apply_changes(table, upserts_df, matches_df.filter("replaces"), [key], **notes)


def apply_changes(
    table: MonthlyTable,
    inserts_df: DataFrame,
    deletes_df: DataFrame,
    keys: Sequence[str],
    **notes,
) -> None:
    """Apply deletes and inserts to a table in one atomic commit. A new table is bucketed by the first key.

    Each row of `deletes_df` gives the keys to delete and the `period` to look in, so other partitions can be pruned.
    Deleting a key that does not exist is harmless.
    """
    deletes_df = deletes_df.select(*{"period", *keys})
    if not table.exists():
        if table.key is None:
            table.bucket_by(
                keys[0],
                math.ceil(
                    max(table.partitions_of(inserts_df).values(), default=1)
                    / ROWS_PER_BUCKET
                ),
            )
        return table.write(inserts_df, **notes)
    changed_partitions = table.partitions_of(
        deletes_df.unionByName(inserts_df.select(deletes_df.columns))
    )
    deletes_df = _broadcast_if_small(
        deletes_df.select(*keys), sum(changed_partitions.values())
    )
    retained_df = join_on(
        table.read_partitions(changed_partitions), deletes_df, keys, "left_anti"
    )
    table.write_partitions(
        retained_df.unionByName(inserts_df), changed_partitions, **notes
    )


def _find_changed_partitions(
    table: MonthlyTable,
    update_counts: Mapping[Partition, int],
    matches_df: DataFrame,
    key: str,
) -> set[Partition]:
    """Return the partitions that contain a replaced row or receive at least one accepted update."""
    replaced_counts = table.partitions_of(matches_df.filter("replaces"))
    rejected_counts = table.partitions_of(
        matches_df.filter("NOT replaces").selectExpr(key, "new_period AS period")
    )
    return {
        *replaced_counts,
        *(
            partition
            for partition, n in update_counts.items()
            if n > rejected_counts.get(partition, 0)
        ),
    }


def _build_merged_rows(
    table: MonthlyTable,
    stored_df: DataFrame,
    updates_df: DataFrame,
    matches_df: DataFrame,
    key: str,
    n_rows: int,
) -> DataFrame:
    """Return retained rows and accepted updates, repartitioned for writing, with `replaces` true on replacements.

    Joining on the key would shuffle full rows, and the write would shuffle them again by month. Instead, each match
    flag is unioned into the months of its stored and new rows, then propagated to them with a window function.
    """
    combined_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        updates_df.withColumn("is_new", F.lit(True))
    )
    flags_df = matches_df.selectExpr(
        key, "replaces", "explode(array_distinct(array(period, new_period))) AS period"
    )
    n_tasks = math.ceil((n_rows + flags_df.count()) / ROWS_PER_TASK)
    shuffled_df = table.spread_by_range(
        combined_df.unionByName(flags_df, allowMissingColumns=True), key, n_tasks
    )
    flagged_df = shuffled_df.withColumn(
        "replaces", F.max("replaces").over(Window.partitionBy("period", "bucket", key))
    )
    keep_condition = "CASE is_new WHEN true THEN replaces IS NOT FALSE WHEN false THEN replaces IS NOT TRUE END"
    return flagged_df.filter(keep_condition).drop("is_new")


def _is_key_unique(df: DataFrame, key: str) -> bool:
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .isEmpty()
    )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet row group skipping that covers the key range of each month in `df`."""
    ranges_df = df.groupBy(F.pmod(F.hash("period"), _MAX_KEY_RANGES)).agg(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    )
    conditions = (
        F.col(key).between(low, high) | (F.isnull(key) & has_null)
        for _, low, high, has_null in ranges_df.collect()
    )
    return reduce(or_, conditions, F.lit(False))


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df
