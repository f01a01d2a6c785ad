"""Tests comparing the generic operators with plain Spark or NumPy equivalents on skewed data."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayput.operators.ids import with_serial_ids
from stayput.operators.lookup import lookup_join
from stayput.operators.nearest import knn_join, filter_nonzero_embeddings
from stayput.operators.ranking import top_per_key
from stayput.operators.running import running_totals
from stayput.operators.similarity import best_matches
from stayput.session import (
    new_scratch_path,
    session_conf,
    get_shared_dir,
    create_small_df,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key"
    return spark.range(0, 30_000, numPartitions=5).selectExpr(
        "id", key_expr, "pmod(hash(id), 7) AS value"
    )


@pytest.mark.parametrize(
    ("keys", "blocks"),
    [
        (["key"], []),
        (["key"], ["id DIV 1000"]),
        (["key"], ["id DIV 5000", "id DIV 70"]),
        ([], ["id DIV 1000"]),
        ([], ["id DIV 5000", "id DIV 70"]),
    ],
)
def test_running_totals_match_plain_window(skewed, keys, blocks):
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window.orderBy("id")).alias("sum"),
        F.sum("value").over(window).alias("sum_total"),
    )
    assert_tables_equal(
        running_totals(skewed, keys, ["id"], {"sum": "value"}, blocks), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    dimension_df = spark.range(0, 997, 2).selectExpr("id AS key", "-id AS attribute")
    with session_conf(spark, NO_BROADCAST):
        assert_tables_equal(
            lookup_join(skewed, dimension_df, ["key"], how),
            skewed.join(dimension_df, "key", how),
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    conf = {
        **NO_BROADCAST,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_conf(spark, conf):
        joined_df = lookup_join(
            skewed,
            skewed.groupBy("key").agg(F.max("id").alias("last")),
            ["key"],
            "inner",
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_lookup_join_broadcasts_small_dimension(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, spark.range(5).toDF("key"), ["key"])
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_key_matches_plain_window(skewed, k):
    order_by = [F.desc("value"), F.col("id")]
    ranked_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_tables_equal(
        top_per_key(skewed, ["key"], order_by, k), ranked_df.filter(f"rank <= {k}")
    )


def test_top_per_key_applies_limit_before_shuffle(skewed):
    assert "3, Partial" in get_physical_plan(top_per_key(skewed, ["key"], ["id"], 3))


def test_serial_ids_are_contiguous_and_stable_on_recomputation(skewed):
    input_df = skewed.filter("id < 100 OR id >= 20000").selectExpr(
        "id AS number", "uuid() AS noise"
    )
    numbered_df = with_serial_ids(input_df.sortWithinPartitions("noise"), after=41)
    assert collect_sorted_tuples(numbered_df, "id") == [
        (serial_id,) for serial_id in range(42, 10_142)
    ]
    assert collect_sorted_tuples(numbered_df.filter("number % 2 = 0")) == [
        row for row in collect_sorted_tuples(numbered_df) if row[1] % 2 == 0
    ]


@pytest.mark.parametrize("tile_rows", [7, 10_000])
def test_knn_join_matches_brute_force(spark, tile_rows):
    rng = random.Random(1)

    def generate_vectors(count):
        return [
            (n, rng.choice("aaab"), [float(rng.randint(-1, 2)) for _ in range(3)])
            for n in range(count)
        ]

    queries = [
        *generate_vectors(40),
        (40, "only queries", [1.0, 0.0, 0.0]),
        (41, "a", None),
        (42, "few", [1.0, 1.0, 0.0]),
    ]
    items = [
        *generate_vectors(60),
        (60, "only items", [1.0, 0.0, 0.0]),
        (61, "a", [0.0] * 3),
        (62, "few", [-2.0, 0.0, 0.0]),
    ]
    expected = []
    for query_id, query_group, query_vector in queries:
        cosines = [
            (
                np.dot(query_vector, item_vector)
                / np.linalg.norm(query_vector)
                / np.linalg.norm(item_vector),
                item_id,
            )
            for item_id, item_group, item_vector in items
            if item_group == query_group
            and any(query_vector or [])
            and any(item_vector)
        ]
        top_matches = sorted(
            cosines, key=lambda match: (-round(match[0], 9), match[1])
        )[:3]
        expected += [
            (query_id, rank, item_id, float(cosine))
            for rank, (cosine, item_id) in enumerate(top_matches, 1)
        ]

    input_dfs = [
        filter_nonzero_embeddings(
            create_small_df(
                spark, rows, f"{id_col} int, group string, embedding array<float>"
            )
        )
        for id_col, rows in (("query", queries), ("item", items))
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            knn_join(*input_dfs, 3, ["query"], ["item"], ["group"], tile_rows)
        ),
        expected,
    )


def test_float32_prefilter_preserves_near_tied_matches():
    rng = np.random.default_rng(0)
    near_duplicates = rng.normal(size=64) + 3e-4 * rng.normal(size=(2000, 64))
    items = np.vstack([near_duplicates, near_duplicates, rng.normal(size=(1000, 64))])
    queries = np.vstack(
        [
            near_duplicates[:200] + 3e-4 * rng.normal(size=(200, 64)),
            rng.normal(size=(200, 64)),
        ]
    )
    queries, items = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (queries, items)
    )
    expected = np.argsort(-(queries @ items.T).round(9), axis=1, kind="stable")[:, :3]
    assert best_matches(queries, items, 3)[0].tolist() == expected.tolist()


def mock_cluster_session(conf):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=spark_context)


def test_scratch_and_checkpoint_paths_use_configured_shared_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
