from pyspark.sql.functions import col, lit

from stallbook.llm.documents import merge_spans
from tests.llm.corpora import assert_rows_equal


def test_merges_adjacent_nested_and_duplicate_spans(spark):
    spans = [
        (1, 0, 4),
        (1, 0, 9),
        (1, 2, 4),
        (1, 9, 11),
        *[(1, 12, 15)] * 3,
        (1, 13, 15),
        (2, 5, 6),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "key int, start int, stop int")
    )
    assert_rows_equal(merged_df, [(1, [(0, 11), (12, 15)]), (2, [(5, 6)])])


def test_deduplicates_many_spans_for_single_key(spark):
    start = col("id") % 30_000 * 3
    spans_df = spark.range(600_000).select(
        lit(1).alias("key"), start.alias("start"), (start + 2).alias("stop")
    )
    assert_rows_equal(
        merge_spans(spans_df), [(1, [(3 * n, 3 * n + 2) for n in range(30_000)])]
    )
