import math
import random

import pytest
from pyspark.sql.functions import col

from stallbook.llm import top_k
from tests.llm.corpora import assert_rows_equal, create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, k):
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_index, (query_id, query) in enumerate(quantized):
        if query_id % 5 == 0:
            candidates = quantized[:query_index] + quantized[query_index + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            ]


def search(spark, vectors, k):
    return top_k.top_k(create_df(spark, vectors, SCHEMA), col("vec_id") % 5 == 0, k)


def test_tiled_search_handles_ties_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 25)
    monkeypatch.setattr(top_k, "BINS", 32)
    rng = random.Random(0)
    vectors = [
        (n, [rng.uniform(-1, 1) for _ in range(3)] if n % 3 else [0.5, 0.5, -0.5])
        for n in range(-20, 280)
    ]
    vectors += [
        (300, None),
        (305, [1.0, None, 1.0]),
        (310, [math.nan] * 3),
        (315, [-math.inf, 0.0, 0.0]),
    ]
    vectors += [
        (None, [1.0] * 3),
        (320, []),
        (325, [0.9]),
        (330, [0.0] * 3),
        *[(335, [1.0, 1.0, 0.9, 0.2])] * 2,
    ]
    assert_rows_equal(search(spark, vectors, 7), brute_force(vectors, 7))


def test_scores_are_exact_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BINS", 2**16)
    vectors = [(n, [1e7, n / 64]) for n in range(12)]
    assert_rows_equal(search(spark, vectors, 3), brute_force(vectors, 3))
    with pytest.raises(ValueError):
        search(spark, [(0, [1e30]), (1, [1.0])], 3)


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_fewer_rows_than_k(spark, rows):
    vectors = [(n, [n - 0.5]) for n in range(rows)]
    assert_rows_equal(search(spark, vectors, 20), brute_force(vectors, 20))
