"""Registry of predefined queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.queries import (
    cleaning,
    files,
    holdout,
    runs,
    scoring,
    streams,
    training,
    visits,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            cleaning,
            files,
            visits,
            training,
            scoring,
            holdout,
            runs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }


def run_query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query on a directory of the standard tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. There are: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, tables)
