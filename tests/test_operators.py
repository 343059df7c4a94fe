"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lag, lead, spark_partition_id

from stallbook.operators import joins, sizes
from stallbook.operators.components import connected_components
from stallbook.operators.ordered import (
    OrderedGroups,
    ceil_rank_at,
    compute_order_statistics,
)
from stallbook.operators.pairs import find_frequent_pairs
from stallbook.operators.rows import sum_integer_columns, top_n
from stallbook.session import run_concurrently
from stallbook.sources.scratch import materialize, scratch_scope
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from tests.support.settings import changed_settings, treated_as_large

# The two sides of a join. The first has three hot keys, including null.
SKEWED_ROWS = [
    (key, row or None) for key in ("hot", "stray", None) for row in range(150)
] * 2 + [("cold", 1), ("lost", 1)]
SPARSE_ROWS = [("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)]


@pytest.fixture
def nothing_is_small(spark):
    with treated_as_large(spark, hot_key_rows=100):
        yield


@pytest.fixture
def many_tasks(spark):
    """Prevent small inputs from being coalesced into a single partition or Arrow batch."""
    with changed_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        },
    ):
        yield


@pytest.mark.parametrize("large_groups", [True, False])
def test_ordered_groups_match_window_functions(spark, many_tasks, large_groups):
    rng = Random(0)
    groups = ["large"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice(groups), position, rng.randint(-5, 5)) for position in range(300)
    ] + [("alone", 0, 1)]
    rows = create_df(spark, "name string, place int, value bigint", rows)
    ordered = OrderedGroups.of(rows, ["name"], ["place"], large_groups)
    window = Window.partitionBy("name").orderBy("place")
    assert_same_rows(
        ordered.with_totals(sum=col("value"))
        .with_previous("before", "value")
        .with_next("after", "value")
        .rows,
        rows.select(
            "*",
            F.sum("value").over(window),
            F.sum("value").over(Window.partitionBy("name")),
            lag("value").over(window),
            lead("value").over(window),
        ),
    )


def test_with_next_skips_empty_slices(spark, many_tasks):
    endpoints = OrderedGroups.of(spark.range(400), [], ["id"]).where(
        col("id").isin(0, 399)
    )
    assert_same_rows(endpoints.with_next("after", "id").rows, [(0, 399), (399, None)])


def test_order_statistics_are_exact(spark, many_tasks):
    rng = Random(1)
    groups = {
        size: sorted(rng.randrange(60) for _ in range(size))
        for size in (1, 2, 10, 11, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    ranks = {"median": ceil_rank_at(1, 2), "p90": ceil_rank_at(9, 10)}
    assert_same_rows(
        compute_order_statistics(
            create_df(spark, "size int, value int", rows), ["size"], "value", ranks
        ),
        [
            (size, size, values[(size - 1) // 2], values[(9 * size - 1) // 10])
            for size, values in groups.items()
        ],
    )


@pytest.mark.parametrize("block_items", [3, 256])
def test_frequent_pairs_match_brute_force(spark, block_items):
    rng = Random(2)
    baskets = [
        rng.sample(range(60), size)
        for size in (50, 40, 40, 12, *rng.choices(range(1, 5), k=60))
    ]
    basket_items = [
        (f"b{i}", f"i{item}") for i, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in combinations(sorted(f"i{item}" for item in basket), 2)
    )
    assert_same_rows(
        find_frequent_pairs(
            create_df(spark, "basket string, item string", basket_items), block_items
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_frequent_pairs_avoid_self_join_of_large_basket(spark):
    large_basket = spark.range(200_000).selectExpr(
        "'giant' AS basket", "string(id) AS item"
    )
    singletons = spark.range(200_000).selectExpr(
        "string(id) AS basket", "string(id) AS item"
    )
    basket_items = large_basket.union(singletons).union(
        create_df(spark, "basket string, item string", [("1", "2")])
    )
    assert find_frequent_pairs(materialize(basket_items)).collect() == [
        ("1", "2", 2, 2, 3)
    ]


@pytest.mark.parametrize("batches_per_chunk", [1, 1_000])
def test_connected_components_handle_long_chains_and_stars(
    spark, many_tasks, batches_per_chunk
):
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(200)]
    star = [(f"star{i}", "star") for i in range(100)]
    other_edges = [
        ("", "\0"),
        ("\0", ""),
        ("é", "É"),
        ("loop", "loop"),
        ("loose", None),
    ]
    edges = create_df(
        spark, "node string, neighbour string", chain + star + other_edges
    )
    components = (
        connected_components(edges, batches_per_chunk)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    expected = [
        {node for edge in group for node in edge}
        for group in (chain, star, other_edges[:2], other_edges[2:3])
    ]
    assert sorted(sorted(nodes) for _, nodes in components.collect()) == sorted(
        map(sorted, expected)
    )


def test_hot_keys_are_detected_only_in_large_tables(spark):
    key_expr = "elt(int(id % 3) + 1, 'hot', NULL, string(id)) AS key"
    assert not joins.has_hot_keys(spark.range(600_000).selectExpr(key_expr), "key")

    large_df = spark.range(2_000_000).selectExpr("id", key_expr)
    hot_keys = joins.HotKeys(large_df, "id", "key")
    assert {
        row.key
        for row in large_df.where(hot_keys.shares("key") > 1)
        .select("key")
        .distinct()
        .collect()
    } == {"hot", None}
    assert not hot_keys.exist("id")


def test_file_sampling_reads_only_sampled_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "SAMPLE_FILES", 30)
    for number in range(300):
        pq.write_table(pa.table({"number": [number]}), tmp_path / f"{number}.parquet")
    df = (
        spark.read.parquet(str(tmp_path))
        .where("number >= 0")
        .select(col("number").alias("key"))
    )
    sampled_keys = {row.key for row in sizes.some_files(df).collect()}
    assert 0 < len(sampled_keys) < 100
    assert sizes.some_files(df.groupBy("key").count()).count() == 300

    for number in set(range(300)) - sampled_keys:
        (tmp_path / f"{number}.parquet").write_text("made unreadable for the test")
    assert {row.key for row in sizes.some_files(df).collect()} == sampled_keys


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, nothing_is_small, how):
    skewed_df = create_df(spark, "key string, row int", SKEWED_ROWS)
    lookup_df = create_df(spark, "key string, detail int", SPARSE_ROWS)
    joined = joins.join_lookup(skewed_df, lookup_df, "key", how, salt_by="row")
    assert not joined.sameSemantics(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_evenly_across_partitions(spark):
    skewed_df = spark.range(60_000).withColumn("key", col("id") % 1)
    lookup_df = spark.range(3).toDF("key")
    settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, settings), treated_as_large(spark, hot_key_rows=1_000):
        joined = joins.join_lookup(skewed_df, lookup_df, "key", "inner", salt_by="id")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 60_000
    assert (
        max(partition_sizes.values()) < 2.5 * 60_000 / 200
        and len(partition_sizes) > 195
    )


def test_salted_child_join_matches_left_join(spark, nothing_is_small):
    parents = create_df(spark, "key string, parent int", SPARSE_ROWS)
    children = create_df(spark, "key string, child int", SKEWED_ROWS)
    joined = joins.join_children(
        parents,
        children,
        "key",
        salt_by="child",
        keys_from=joins.HotKeys(children, "key"),
    )
    assert_same_rows(joined, parents.join(children, "key", "left"))


@pytest.mark.parametrize("keys_are_small", [True, False])
def test_filter_by_keys_keeps_only_matching_rows(
    spark, monkeypatch, capsys, keys_are_small
):
    source_df = spark.range(20_000).selectExpr(
        "CASE id WHEN 1 THEN NULL WHEN 2 THEN '' ELSE string(id) END AS key"
    )
    keys_df = create_df(spark, "key string", [("7",), ("7",), ("unknown",), ("",)])
    monkeypatch.setattr(
        joins, "is_small", lambda df: keys_are_small and df is not source_df
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.filter_by_keys(source_df, keys_df, "key")
        filtered_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == keys_are_small
        assert_same_rows(filtered_df, [("7",), ("",), (None,)])


def test_scratch_scope_deletes_files_written_by_its_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists() and unscoped_df.count() == 1


def test_large_table_gets_no_broadcast_hint(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(10)
    assert sizes.broadcast_if_small(large_df) is large_df
    assert sizes.broadcast_if_small(small_df) is not small_df


def test_top_n_numbers_rows_in_sort_order(spark, many_tasks):
    top_df = top_n(spark.range(1_000, numPartitions=7).orderBy(desc("id")), 3, "place")
    assert top_df.collect() == [(1, 999), (2, 998), (3, 997)]


def test_sum_integer_columns_returns_zero_for_empty_dataframe(spark):
    assert_same_rows(
        sum_integer_columns({"some": spark.range(4), "none": spark.range(0)}, "name"),
        [("some", 6), ("none", 0)],
    )
