"""Lookup joins that broadcast small tables and fall back to salting when the row count is too high."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.schema import quote_identifier
from wardcast.session import materialize

MAX_BROADCAST_ROWS = 200_000
N_SALTS = 1024
# Target number of rows per salt for a hot key, and the sampling fraction used to estimate key frequencies.
SALT_ROWS, _COUNTED_SHARE = 20_000, 0.005


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Add the columns of a narrow lookup table with one row per key, using a null-safe join.

    The table is counted and broadcast if it is small. Otherwise the join is salted with a hash of `row_key`
    to spread each key across tasks, and each lookup row is replicated only for the salts that occur.
    """
    table = materialize(table)
    if table.count() <= max_broadcast_rows:
        return join_on(rows, F.broadcast(table), keys, how)
    salted_rows = rows.withColumn(
        "salt", F.expr(f"pmod(xxhash64({row_key}), {N_SALTS})")
    )
    salted_table = join_on(
        salted_rows.select(*keys, "salt").distinct(), table, keys, "inner"
    )
    return join_on(salted_rows, salted_table, [*keys, "salt"], how).drop("salt")


def look_up_salting_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join like look_up, but salt only the hot keys. Use this when most keys have few rows.

    Salting rare keys would replicate a lookup row for nearly every input row, so their lookup rows are shuffled once.
    """
    table = materialize(table)
    if table.count() <= max_broadcast_rows:
        return join_on(rows, F.broadcast(table), keys, "inner")
    hot_keys = F.broadcast(_find_hot_keys(rows, keys))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            join_on(df, hot_keys, keys, "left")
            .withColumn("salt", F.expr(salt_sql))
            .drop("n_salts")
        )

    salted_rows = add_salt(
        rows, f"int(pmod(xxhash64({row_key}), coalesce(n_salts, 1)))"
    )
    salted_table = add_salt(table, "explode(sequence(0, coalesce(n_salts, 1) - 1))")
    return join_on(salted_rows, salted_table, [*keys, "salt"], "inner").drop("salt")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate which keys have too many rows for one task, and n_salts for each. Affects only join performance."""
    grouped_sample = rows.select(*keys).sample(_COUNTED_SHARE, seed=0).groupBy(*keys)
    n_salts = F.least(
        F.ceil(F.count("*") / (_COUNTED_SHARE * SALT_ROWS)), F.lit(N_SALTS)
    ).cast("int")
    hot_keys = grouped_sample.agg(n_salts.alias("n_salts")).filter("n_salts > 1")
    return materialize(hot_keys.orderBy(F.desc("n_salts")).limit(N_SALTS))


def join_on(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    condition = F.expr(
        " AND ".join(
            f"asking.{quote_identifier(key)} <=> entry.{quote_identifier(key)}"
            for key in keys
        )
    )
    value_cols = (
        ()
        if how == "left_anti"
        else (
            f"entry.{quote_identifier(name)}"
            for name in table.columns
            if name not in keys
        )
    )
    return (
        rows.alias("asking")
        .join(table.alias("entry"), condition, how)
        .selectExpr("asking.*", *value_cols)
    )
