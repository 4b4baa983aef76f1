"""Tests for the operators that partition large or skewed data, and for their physical plans."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketrec import limits, workspace
from basketrec.kernels.columns import PACKED_PREFIX
from basketrec.models import Neighbours
from basketrec.models.neighbour_search import nearest_customers
from basketrec.operators import cleaning
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import with_running_total
from basketrec.operators.tiles import TileGrid
from basketrec.queries import evaluation
from basketrec.session import session_settings
from basketrec.sources.tables import Tables
from tests.support import assert_same_rows, frame, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and some have a null key."""
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 37 END AS key"
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(how, spark, skewed, tiny_limits):
    lookup_df = spark.range(20).selectExpr("int(id) AS key", "id * 10 AS value")
    assert collect_sorted_rows(
        Lookup.measured(lookup_df).join(skewed, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_preserves_columns_of_any_name_and_type(spark, skewed, tiny_limits):
    fact_df = skewed.selectExpr(
        "*",
        "1 AS _key",
        "2 AS _SALT",
        "3 AS _slices",
        "4 AS `a.b`",
        "map('k', id) AS tags",
    )
    lookup_df = spark.range(20).toDF("key")
    assert collect_sorted_rows(
        Lookup.measured(lookup_df).join(fact_df, "key")
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key"))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, tiny_limits):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(
                Lookup.measured(spark.range(37).toDF("key")).join(skewed, "key")
            )
            < 200
        )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, tiny_limits):
    duplicates_df = spark.range(600, numPartitions=60).selectExpr("id div 1000 AS key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(
                Lookup.measured(spark.range(37).toDF("key")).join(duplicates_df, "key")
            )
            < 300
        )


def test_only_tables_within_size_limit_are_broadcast(spark):
    notes_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS note")
    with session_settings(spark, {limits.BROADCAST_BYTES.key: 5000}):
        assert Lookup.measured(notes_df.drop("note")).is_small
        assert not Lookup.measured(notes_df).is_small


@pytest.mark.parametrize(
    "shape",
    ["{}", "binary({})", "struct(id, {})", "array(struct({}), NULL)", "map(id, {})"],
)
def test_size_estimate_includes_strings_at_any_nesting_level(spark, shape):
    notes_df = spark.range(10).selectExpr(
        "id", shape.format("repeat('x', 1000)") + " AS `a.note`"
    )
    assert (
        10_000
        < Lookup.counted(notes_df, 10).size_bytes
        == Lookup.measured(notes_df).size_bytes
        < 11_000
    )


def test_running_total_splits_large_groups_across_partitions(
    spark, skewed, tiny_limits
):
    df = skewed.fillna(-1)
    order_by = [F.desc(F.col("id") % 7), "id"]
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy(*order_by))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_running_total(df, ["key"], order_by, F.col("id"), "total")
        assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
        assert max_partition_rows(result_df.filter("total >= 0")) < 200


def test_tile_grid_routes_rows_by_position_and_replicates_along_other_axes(spark):
    def sum_ids(position, own, common):
        yield dict(own=[own.customer_id.sum()], common=[common.product_id.sum()])

    grid = TileGrid(0, block=3, chunk=2)
    block_df = frame(spark, [(0, 1), (0, 2), (2, 4)], "block int, customer_id bigint")
    chunk_df = frame(
        spark,
        [(0, 0, 10), (1, 0, 20), (1, 0, 30)],
        "chunk int, customer_id bigint, product_id bigint",
    )
    result_df = grid.run(
        sum_ids,
        "block int, chunk int, own bigint, common bigint",
        own=block_df,
        common=grid.packed(chunk_df, 3),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, 3, 10),
        (0, 1, 3, 50),
        (1, 0, 0, 10),
        (1, 1, 0, 50),
        (2, 0, 4, 10),
        (2, 1, 4, 50),
    ]


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = physical_plan(
        cleaning.filter_product_sales(Tables(spark, small_dir).invoice_lines).select(
            "invoice_id"
        )
    )
    assert "GreaterThan(quantity,0.0)" in plan and "IsNotNull(customer_id)" in plan
    assert "customer_name" not in plan


@pytest.fixture
def tile_runs(monkeypatch):
    """Record the grid, inputs and result of every ``TileGrid.run`` call."""
    runs, original_run = [], TileGrid.run

    def spy_run(grid, kernel, schema, **inputs):
        runs.append(
            SimpleNamespace(
                grid=grid,
                inputs=inputs,
                result=original_run(grid, kernel, schema, **inputs),
            )
        )
        return runs[-1].result

    monkeypatch.setattr(TileGrid, "run", spy_run)
    return runs


def test_duplicate_and_low_support_histories_are_pruned_before_tiling(spark, tile_runs):
    duplicates_df = spark.range(3000).selectExpr(
        "id div 3 AS customer_id", "id % 3 AS product_id", "1D + id % 6 AS rating"
    )
    low_support_df = spark.range(1000, 3000).selectExpr(
        "id AS customer_id", "id % 3 AS product_id", "id / 7 AS rating"
    )
    neighbours_df = nearest_customers(
        duplicates_df.union(low_support_df), "cosine", min_support=3, k=2
    )
    assert neighbours_df.count() == 2000 and collect_sorted_rows(
        neighbours_df.filter("customer_id = 999"), "neighbour_id"
    ) == [(1,), (3,)]
    [run] = tile_runs
    assert (
        run.inputs["shard"].agg(F.sum(F.size(PACKED_PREFIX + "rating"))).first()[0]
        == 2 * 3 * 3
    )


def test_pruning_duplicate_raters_preserves_estimates(spark, tile_runs):
    ratings_df = spark.range(3000).selectExpr(
        "id div 3 AS customer_id", "id % 4 AS product_id", "1D + id % 6 AS rating"
    )

    def fit_and_predict() -> list:
        model = Neighbours("means", k=3).fit(ratings_df)
        return [model.recommend().toArrow(), model.transform(ratings_df).toArrow()]

    unpruned_results = fit_and_predict()
    with session_settings(spark, {limits.SHARD_RATINGS.key: 100}):
        for pruned, expected in zip(fit_and_predict(), unpruned_results):
            assert_same_rows(pruned, expected)
    assert len(tile_runs) == 4
    assert (
        tile_runs[-1]
        .inputs["shard"]
        .agg(F.sum(F.size(PACKED_PREFIX + "rating")))
        .first()[0]
        == 4 * 3 * 3
    )


def session_without_checkpoint_folder(master: str, configured_dir: str | None = None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = session_without_checkpoint_folder(
        "yarn", "hdfs:///shared/"
    )
    assert workspace.get_shared_folder(
        session
    ) == "hdfs:///shared" and checkpoint_dirs == ["hdfs:///shared/"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_checkpoint_folder("yarn")[0])


def test_local_session_creates_checkpoint_dir():
    session, checkpoint_dirs = session_without_checkpoint_folder("local[2]")
    assert (
        checkpoint_dirs == []
        and [workspace.get_shared_folder(session)] == checkpoint_dirs
    )


def test_only_auto_created_checkpoint_dir_is_removed_at_exit(monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(workspace.atexit, "register", exit_handlers.append)
    configured_dir = workspace.get_shared_folder(
        session_without_checkpoint_folder("local", str(tmp_path))[0]
    )
    auto_created_dir = workspace.get_shared_folder(
        session_without_checkpoint_folder("local")[0]
    )
    [cleanup] = exit_handlers
    assert os.path.isdir(auto_created_dir)
    cleanup()
    assert os.path.isdir(configured_dir) and not os.path.exists(auto_created_dir)
