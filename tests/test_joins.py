"""Tests for lookup joins against tables that are too large to broadcast."""

from tests.support import create_df
from tests.test_explanations import random_nodes
from wardcast.models.tree_model import TreeModel
from wardcast.operators import joins
from wardcast.schema import CATEGORIES, FEATURES, TREE_NODES


def test_salted_lookup_replicates_only_hot_keys(spark, monkeypatch):
    join_calls, original_join_on = [], joins.join_on
    monkeypatch.setattr(
        joins,
        "join_on",
        lambda *args: join_calls.append(args) or original_join_on(*args),
    )
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 100000, array(id % 1001), NULL) AS key"
    )
    lookup_df = spark.range(-1, 1000).selectExpr(
        "if(id < 0, NULL, array(id)) AS key", "id AS value"
    )
    result_df = joins.look_up_salting_hot_keys(
        df, lookup_df, ["key"], "id", max_broadcast_rows=0
    )
    assert result_df.columns == ["id", "key", "value"]
    expected = [
        (n, n % 1001 if n < 100_000 else -1)
        for n in range(200_000)
        if n >= 100_000 or n % 1001 < 1000
    ]
    assert (
        sorted(zip(*result_df.select("id", "value").toArrow().to_pydict().values()))
        == expected
    )
    salted_df, replicated_df, *_ = join_calls[-1]
    assert replicated_df.count() < 1010
    assert (
        salted_df.groupBy("key", "salt").count().selectExpr("max(count)").first()[0]
        < 1.5 * joins.SALT_ROWS
    )


def test_per_cell_join_does_not_replicate_cells_per_row(spark, monkeypatch):
    join_calls, original_join_on = [], joins.join_on
    monkeypatch.setattr(
        joins,
        "join_on",
        lambda *args: join_calls.append(args) or original_join_on(*args),
    )
    n_cells = joins.MAX_BROADCAST_ROWS + 1
    category_exprs = (
        f"int(id % {n_cells if name == 'ward' else 1}) AS {name}" for name in CATEGORIES
    )
    df = spark.range(3 * n_cells).selectExpr("id", "30D AS age", *category_exprs)
    model = TreeModel(
        "forest", create_df(spark, random_nodes(n_trees=2, depth=2), TREE_NODES)
    )
    result_df = model.per_cell(
        df,
        FEATURES,
        "id",
        lambda cells_df: cells_df.selectExpr("*", "2 * ward AS twice"),
    )
    assert result_df.selectExpr("count(*)", "count_if(twice = 2 * ward)").first() == (
        3 * n_cells,
        3 * n_cells,
    )
    _, lookup_df, *_ = join_calls[-1]
    assert lookup_df.count() == n_cells
