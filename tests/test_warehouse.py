from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from stallbook import upkeep
from stallbook.session import apply_default_settings
from stallbook.sources.scratch import materialize, get_shared_dir, staged
from stallbook.sources.warehouse import (
    ConcurrentModificationError,
    PartitionSpec,
    Warehouse,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from tests.support.settings import changed_settings

SCHEMA = "month string, value int"
ROWS = [("2025-01", 1), ("2025-02", 2), ("", 3), (None, 4), ("../up", 5)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.change() as txn:
        txn.replace(
            "gold.sales", create_df(spark, SCHEMA, ROWS), PartitionSpec("month")
        )
    return warehouse


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.replace("gold.other", spark.range(1))
        txn.replace(
            "gold.sales", spark.range(9).select(assert_true(col("id") < 8).cast("int"))
        )
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.tables().names() == ["gold.sales"]
    assert_same_rows(reopened.read("gold.sales"), ROWS)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.read("gold.sales")
    with warehouse.change() as txn:
        txn.replace("gold.sales", snapshot_df.where("value = 1"))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(warehouse.read("gold.sales"), ROWS[:1])


def test_partition_overwrite_preserves_other_partitions_and_drops_empty_ones(
    spark, warehouse
):
    untouched_dirs = warehouse.tables().folders("gold.sales", ["none"])
    with warehouse.change() as txn:
        txn.add(
            "gold.sales",
            create_df(spark, SCHEMA, [("2025-01", 9)]),
            replacing=["2025-01", "2025-02"],
        )
    assert warehouse.tables().parts("gold.sales") == ["2025-01", "none"]
    assert warehouse.tables().folders("gold.sales", ["none"]) == untouched_dirs
    assert_same_rows(warehouse.read("gold.sales"), [("2025-01", 9), *ROWS[2:]])


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    with warehouse.change() as outer_txn, Warehouse(
        spark, warehouse.root
    ).change() as inner_txn:
        outer_txn.create("gold.slow", SCHEMA)
        inner_txn.create("gold.quick", SCHEMA)
    assert warehouse.tables().names() == ["gold.quick", "gold.sales", "gold.slow"]


def test_write_conflict_on_same_table_rejects_later_commit(spark, warehouse):
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.change() as outer_txn, warehouse.change() as inner_txn:
        outer_txn.create("gold.sales", "slow int")
        inner_txn.create("gold.sales", "quick int")
    assert warehouse.read("gold.sales").columns == ["quick"]


def test_open_defaults_to_configured_warehouse(spark, warehouse):
    assert Warehouse.open(spark).tables().names() == []
    with changed_settings(spark, {"spark.stallbook.warehouse": warehouse.root}):
        assert Warehouse.open(spark).tables().names() == ["gold.sales"]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="gold.missing"):
        warehouse.read("gold.missing")


def test_compaction_preserves_rows_and_old_directories(spark, warehouse):
    for value in (6, 7):
        with warehouse.change() as txn:
            txn.add("gold.sales", create_df(spark, SCHEMA, [("2025-01", value)]))
    original_dirs = warehouse.tables().folders("gold.sales", ["2025-01"])

    assert upkeep.compact(spark, warehouse.root, max_folders=2).collect() == [
        ("gold.sales", "2025-01")
    ]
    assert len(warehouse.tables().folders("gold.sales", ["2025-01"])) == 1
    assert_same_rows(
        warehouse.read("gold.sales"), [*ROWS, ("2025-01", 6), ("2025-01", 7)]
    )
    assert {
        row.folder for row in upkeep.unused_folders(spark, warehouse.root).collect()
    } == set(original_dirs)
    assert all(Path(directory).exists() for directory in original_dirs)


def test_scratch_tables_use_shared_dir_and_staged_tables_are_cleaned_up(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
    with staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(shared_dir)
    assert not file.exists()


def test_cluster_requires_configured_shared_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_default_settings_do_not_override_caller_settings(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "7")
    apply_default_settings(session)
    assert session.conf.get(skew_factor_key) == "7"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
