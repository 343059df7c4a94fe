"""Exact top-k inner product search using histogram-based selection instead of sorting.

Queries and candidates are packed into blocks, and each tile (one query block by one candidate block) is scored with a
matrix multiplication. Scores are never persisted. Each pass builds per-query score histograms, sums them across tiles,
and narrows each query's score range to the bin containing its kth highest score. Once the range converges to a single
value, a final pass keeps only the scores at or above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from stallbook.llm.batches import unpack_list_array
from stallbook.operators.rows import top_n_per_group
from stallbook.sources.scratch import materialize

# Components are multiplied by this and rounded down, which makes every score an exact integer.
QUANTIZATION_SCALE = 64
BINS = 256
# Average number of vectors per block, and number of scores a task holds in memory at a time.
BLOCK_ROWS, SCORES_AT_ONCE = 4096, 2**20
# Doubles represent integers exactly up to EXACT_IN_DOUBLES. For scores up to MAX_SCORE, differences fit in a long.
EXACT_IN_DOUBLES, MAX_SCORE = 2**53, 2**61


def top_k(
    vectors: DataFrame, is_query: Column, k: int, scale: float = QUANTIZATION_SCALE
) -> DataFrame:
    """Return the `k` highest-scoring other rows for each row of `vectors` (`vec_id`, `embedding`) matching `is_query`.

    The output has `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product of `floor(scale * x)`. Ties are
    broken by ascending `vec_id`. If there are fewer than `k` other rows, all are returned.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors are treated as
    zero-padded, so an empty one scores 0. Rows with duplicate ids are separate queries and can match each other. Extra
    columns are ignored, and empty input returns an empty result. Raises ValueError if scores could overflow a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    rows = materialize(_quantize_vectors(vectors, is_query, scale))
    n_vectors, n_queries, max_norm = rows.agg(
        count("*"), count_if("is_query"), F.max("norm")
    ).first()
    if n_vectors < 2 or not n_queries:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if max_norm > sqrt(MAX_SCORE):
        raise ValueError(
            "The scores of these vectors don't fit into 64 bits; use a smaller scale."
        )

    n_blocks = ceil(n_vectors / BLOCK_ROWS)
    grid = _BlockGrid(
        materialize(_pack_blocks(rows.drop("is_query", "norm"), n_blocks)),
        n_blocks,
        ceil(n_queries / BLOCK_ROWS),
    )
    # By Cauchy-Schwarz, scores are bounded by the product of the norms. The margin allows for rounding error.
    bound = F.ceil(col("norm") * max_norm * (1 + 1e-9))
    search_state = rows.where("is_query").select(
        "row_no",
        "vec_id",
        "vector",
        (-bound).alias("low"),
        bound.alias("high"),
        lit(min(k, n_vectors - 1)).cast("long").alias("needed"),
    )
    while not search_state.where("low < high").isEmpty():
        bin_counts = grid.tiles(search_state).mapInArrow(
            partial(_compute_histograms, BINS), "row_no long, bin long, scores long"
        )
        search_state = materialize(_narrow_score_ranges(search_state, bin_counts))

    candidates = grid.tiles(search_state).mapInArrow(
        _select_top_candidates, "row_no long, query_id long, vec_id long, score long"
    )
    top_matches = top_n_per_group(
        candidates, ["row_no"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _BlockGrid:
    """Cross joins query blocks with candidate blocks, distributing the resulting tiles evenly across tasks."""

    candidates: DataFrame
    candidate_blocks: int
    query_blocks: int

    def tiles(self, search_state: DataFrame) -> DataFrame:
        def explode_range(n_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(n_blocks - 1)))

        queries = _pack_blocks(search_state, self.query_blocks).toDF(
            "query_block", "queries"
        )
        candidates = self.candidates.toDF("candidate_block", "candidates")
        # Tiles are compute-heavy for their size, so fix the partition count to prevent size-based coalescing.
        n_partitions = int(
            search_state.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = ["query_block", "candidate_block"]
        left = queries.withColumn(
            "candidate_block", explode_range(self.candidate_blocks)
        ).repartition(n_partitions, *join_keys)
        right = candidates.withColumn(
            "query_block", explode_range(self.query_blocks)
        ).repartition(n_partitions, *join_keys)
        return left.join(right.hint("merge"), join_keys).select("queries", "candidates")


def _quantize_vectors(vectors: DataFrame, is_query: Column, scale: float) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    # A component outside the range of a long saturates, and is then rejected by the norm check.
    vector = transform(components, lambda x: floor(x * scale))
    norm = F.sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        vectors.where(isnotnull("vec_id") & is_finite)
        .select(
            col("vec_id").cast("long"),
            vector.alias("vector"),
            is_query.alias("is_query"),
        )
        .withColumns({"norm": norm, "row_no": monotonically_increasing_id()})
    )


def _pack_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    block_id = pmod(xxhash64("row_no"), lit(n_blocks)).cast("int")
    return rows.groupBy(block_id.alias("block")).agg(
        collect_list(struct("*")).alias("rows")
    )


def _narrow_score_ranges(search_state: DataFrame, bin_counts: DataFrame) -> DataFrame:
    """Narrow each range to the bin with the kth highest score, and subtract the count in higher bins from `needed`."""
    window = Window.partitionBy("row_no").orderBy(desc("bin"))
    histograms = bin_counts.groupBy("row_no", "bin").agg(
        F.sum("scores").alias("scores")
    )
    histograms = histograms.withColumn(
        "above", F.sum("scores").over(window) - col("scores")
    )
    bin_width = expr(f"(high - low) div {BINS} + 1")
    low = col("low") + col("bin") * bin_width
    return (
        search_state.join(histograms, "row_no")
        .where("above < needed AND needed <= above + scores")
        .withColumns(
            {
                "low": low,
                "high": least("high", low + bin_width - 1),
                "needed": expr("needed - above"),
            }
        )
        .select(*search_state.columns)
    )


def _score_tiles(
    tiles: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield the query fields, the candidate ids in ascending order, and the score matrix for each chunk of queries.

    Self-matches are masked with a score below any search range.
    """
    for batch in tiles:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            queries, candidates = _block_to_numpy(queries.values), _block_to_numpy(
                candidates.values.sort(by="vec_id")
            )
            n_dims = min(queries["vector"].shape[1], candidates["vector"].shape[1])
            left = queries["vector"][:, :n_dims]
            right = candidates["vector"][:, :n_dims].T
            if (
                n_dims * int(abs(left).max(initial=0)) * int(abs(right).max(initial=0))
                <= EXACT_IN_DOUBLES
            ):
                left = left.astype(np.float64)
                right = right.astype(np.float64)
            chunk_size = max(SCORES_AT_ONCE // right.shape[1], 1)
            for start in range(0, len(left), chunk_size):
                query_chunk = {
                    name: values[start : start + chunk_size]
                    for name, values in queries.items()
                }
                scores = (left[start : start + chunk_size] @ right).astype(np.int64)
                scores[query_chunk["row_no"][:, None] == candidates["row_no"]] = (
                    -2 * MAX_SCORE
                )
                yield query_chunk, candidates["vec_id"], scores


def _block_to_numpy(block: pa.StructArray) -> dict[str, np.ndarray]:
    components, lengths = unpack_list_array(block.field("vector"))
    matrix = np.zeros((len(block), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components
    return {
        name: matrix if name == "vector" else block.field(name).to_numpy()
        for name in block.type.names
    }


def _compute_histograms(
    bins: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, _, scores in _score_tiles(tiles):
        low = queries["low"][:, None]
        high = queries["high"][:, None]
        flat_bins = (scores - low) // ((high - low) // bins + 1) + np.arange(
            len(scores)
        )[:, None] * bins
        counts = np.bincount(
            flat_bins[(scores >= low) & (scores <= high)], minlength=len(scores) * bins
        ).reshape(-1, bins)
        # Prune bins that cannot contain the kth score because this tile alone has enough scores above them.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bin_ids = np.nonzero(
            (counts > 0) & (counts_above < queries["needed"][:, None])
        )
        yield pa.record_batch(
            {
                "row_no": queries["row_no"][rows],
                "bin": bin_ids,
                "scores": counts[rows, bin_ids],
            }
        )


def _select_top_candidates(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tile's candidates above the kth score, plus up to `needed` ties in ascending id order."""
    for queries, vec_ids, scores in _score_tiles(tiles):
        kth_score = queries["low"][:, None]
        is_tie = scores == kth_score
        rows, cols = np.nonzero(
            (scores > kth_score)
            | is_tie & (is_tie.cumsum(axis=1) <= queries["needed"][:, None])
        )
        matches = {
            "row_no": queries["row_no"][rows],
            "query_id": queries["vec_id"][rows],
            "vec_id": vec_ids[cols],
        }
        yield pa.record_batch(matches | {"score": scores[rows, cols]})
