import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stallbook.llm import jobs, sharding
from stallbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    read_sample_table,
)
from tests.support.settings import changed_settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 12 + ["books"] * 5 + ["code"] * 2 + [None]
DOCS = [(n, f"text {n}", SOURCES[n // 50]) for n in range(1000)] + [
    (*row, "odd") for row in make_edge_case_documents()
]


@pytest.fixture(scope="module")
def assigned(spark):
    return sorted(
        assign_shards(create_df(spark, DOCS, SCHEMA), 7).collect(),
        key=lambda row: (row.shard, row.slot),
    )


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sizes.keys() <= set(range(num_shards))
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert_rows_equal(
        [(row.shard, row.slot) for row in rows],
        [(shard, n) for shard in sizes for n in range(sizes[shard])],
    )


def test_assigns_each_row_once_to_balanced_shards(assigned):
    assert_shards_balanced_and_contiguous(assigned, 7)
    assert_rows_equal(
        [row.row for row in assigned], [(*row, *COLLIDING_COLUMNS) for row in DOCS]
    )


def test_interleaves_sources_by_fractional_rank(assigned):
    sizes = Counter(source or "" for _, _, source in DOCS)
    expected = sorted(
        ((rank + 0.5) / size, source)
        for source, size in sizes.items()
        for rank in range(size)
    )
    assert [row.row.source or "" for row in assigned] == [
        source for _, source in expected
    ]


def test_each_shard_preserves_source_distribution(assigned):
    counts = Counter((row.shard, row.row.source) for row in assigned)
    for source, size in Counter(source for _, _, source in DOCS).items():
        assert all(abs(counts[shard, source] - size / 7) < 2 for shard in range(7))


def test_shuffle_order_depends_only_on_seed(spark, assigned):
    assert_rows_equal(
        assign_shards(create_df(spark, reversed(DOCS), SCHEMA).repartition(5), 7),
        assigned,
    )
    original_shards = {row.row.doc_id: row.shard for row in assigned}
    reseeded = assign_shards(create_df(spark, DOCS, SCHEMA), 7, seed=1).collect()
    assert (
        sum(original_shards[row.row.doc_id] == row.shard for row in reseeded)
        < len(DOCS) / 4
    )


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, rows):
    result = assign_shards(create_df(spark, DOCS[:rows], SCHEMA), 7).collect()
    assert len(result) == rows
    assert_shards_balanced_and_contiguous(result, 7)


def test_each_shard_is_written_as_one_file_in_order(spark, assigned, tmp_path):
    write_shards(create_df(spark, DOCS, SCHEMA), str(tmp_path / "shards"), 7)
    for shard in range(7):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        written_ids = [row["doc_id"] for row in pq.read_table(file)["row"].to_pylist()]
        assert written_ids == [row.row.doc_id for row in assigned if row.shard == shard]


def test_large_shard_is_written_by_multiple_tasks_in_order(
    spark, assigned, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "PART_ROWS", 10)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(create_df(spark, DOCS, SCHEMA), str(tmp_path / "shards"), 1)
    rows_per_file = [
        pq.read_table(file)["row"].to_pylist()
        for file in sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    ]
    assert max(map(len, rows_per_file)) < len(DOCS) / 4
    assert [row["doc_id"] for rows in rows_per_file for row in rows] == [
        row.row.doc_id for row in assigned
    ]


def test_job_shards_sample_data_evenly(spark, sample_shop):
    rows = jobs.stratified_shards(spark, sample_shop).collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_table(
            sample_shop, "documents", "doc_id", "text"
        )
    ]
    assert_rows_equal(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts],
    )
