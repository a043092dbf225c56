"""Helpers for building SQL expressions and projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.schema import CLASS_SUFFIXES, quote_identifier


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument from its SQL expression: ``agg(*named_exprs(n="count(*)"))``."""
    return [F.expr(f"{text} AS `{name}`") for name, text in expressions.items()]


def class_counts(class_col: str = "los_class", weight: str = "1") -> list[Column]:
    """Build the n_short, n_medium and n_long aggregates. A class absent from a group counts as 0."""
    return named_exprs(
        **{
            f"n_{suffix}": f"sum(if({class_col} = {k}, {weight}, 0))"
            for k, suffix in enumerate(CLASS_SUFFIXES)
        }
    )


def expand_class_columns(array_col: str, prefix: str) -> list[Column]:
    """Expand a per-class array into the columns <prefix>_short, <prefix>_medium and <prefix>_long."""
    return named_exprs(
        **{
            f"{prefix}_{suffix}": f"{array_col}[{k}]"
            for k, suffix in enumerate(CLASS_SUFFIXES)
        }
    )


def sql_literal(text: str) -> str:
    """Encode a string as a SQL literal, using hex so that it is independent of the session's escaping settings."""
    return f"string(X'{text.encode().hex()}')"


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like withColumns, but block predicate pushdown. Use for expensive columns that are filtered on.

    Spark pushes a filter through a projection by inlining the projected expressions, which would parse each
    string several times. It does not push filters through a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    expanded_df = df.select(
        "*", F.inline(F.array(struct_col)).alias(*(f"new_{name}" for name in columns))
    )
    passthrough_cols = (
        quote_identifier(name) for name in df.columns if name not in columns
    )
    return expanded_df.selectExpr(
        *passthrough_cols, *(f"new_{name} AS {name}" for name in columns)
    )
