"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stallbook.operators.joins import join_lookup
from stallbook.sources.scratch import materialize

EDGE_COLUMNS = ("node", "neighbour")

# Number of Arrow batches a task processes at a time: one million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return (`node`, `component`) labels for a (`node`, `neighbour`) edge list with string node IDs.

    Two nodes share a label if and only if a path connects them. Nodes whose only edges are self-loops are
    excluded.

    Each iteration merges every node into the lowest-hash node reachable within any single chunk of edges, which
    always covers its direct neighbours. This shrinks every component by a constant fraction, so a path of any length
    takes a logarithmic number of iterations, and fully contracted components drop out. No task ever has to hold an
    entire component or a node's full adjacency list.
    """
    merge_maps = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed, batches_per_chunk))
        )
        edges = materialize(
            _normalize_edges(_relabel_nodes(edges, EDGE_COLUMNS, merge_maps[-1]))
        )
        if edges.isEmpty():
            break

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        labels = _relabel_nodes(merge_map, ["component"], labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("node") != col("neighbour"))
    return non_loop_edges.select(
        least(*EDGE_COLUMNS).alias("node"), greatest(*EDGE_COLUMNS).alias("neighbour")
    ).distinct()


def _choose_merge_targets(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    # Nested functions are serialized with the task, so executors don't need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in EDGE_COLUMNS for batch in chunk]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch[f"{column}_hash"] for column in EDGE_COLUMNS for batch in chunk]
            )
            hash_order = hashes.argsort()
            node_ids = endpoints.dictionary.take(hash_order)
            local_edges = hash_order.argsort()[endpoints.indices].reshape(2, -1)

            parents = np.arange(len(node_ids))
            while (local_edges[0] != local_edges[1]).any():
                np.minimum.at(parents, local_edges.max(axis=0), local_edges.min(axis=0))
                while (parents[parents] != parents).any():
                    parents = parents[parents]
                local_edges = parents[local_edges]
            yield pa.record_batch(
                [node_ids, node_ids.take(parents)], ["node", "target"]
            )

    hashed_edges = edges.withColumns(
        {f"{column}_hash": xxhash64(lit(seed), column) for column in EDGE_COLUMNS}
    )
    candidates = hashed_edges.mapInArrow(find_local_roots, "node string, target string")
    best_candidate = F.min(struct(xxhash64(lit(seed), "target"), "target"))
    return candidates.groupBy("node").agg(best_candidate["target"].alias("component"))


def _relabel_nodes(
    pairs: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace node IDs in `columns` with their labels, if any. `pairs` is a materialized table of two node columns."""
    relabelled = pairs
    for column in columns:
        (other_column,) = set(pairs.columns) - {column}
        joined = join_lookup(
            relabelled,
            labels.toDF(column, "label"),
            column,
            salt_by=other_column,
            keys_from=pairs,
        )
        relabelled = joined.withColumn(column, coalesce("label", column)).select(
            *pairs.columns
        )
    return relabelled
