"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first. When split into `max_distance + key_blocks` blocks, two matching fingerprints agree
in at least `key_blocks` of them, so bucketing on every combination of that many blocks misses no match. Each bucket is
sorted by Gray rank and split into pages of bounded size, which are the subtrees of its index. Spark prunes page pairs
by comparing the bits common to each page's members, and the remaining candidates are searched through their trees.
A larger corpus uses more key blocks, so that an average bucket spans only a few pages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from xxhash import xxh64_intdigest

from stallbook.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    chunk_by_size,
    find_bounded_runs,
)
from stallbook.llm.batches import pack_list_array, split_batches, unpack_list_array
from stallbook.llm.documents import pack_keyed_rows, select_keyed_texts
from stallbook.llm.gray_index import GrayForest, with_gray_rank
from stallbook.operators.components import connected_components
from stallbook.operators.joins import join_lookup
from stallbook.operators.rows import top_n_per_group
from stallbook.sources.scratch import materialize, staged

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
PAGE_SIZE = 1024
# Per-task batch sizes: bytes of text, shingles, and leaves that a search visits if nothing is pruned.
BLOCK_BYTES = 2**22
BLOCK_SHINGLES = 2**15
BLOCK_LEAVES = 2**20

PAGE_SCHEMA = (
    "choice int, bucket long, page long, mask long, pattern long, members array<long>"
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `key` and 64-bit `fingerprint`. A bit is set if over half of the XXH64 shingle hashes set it.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is one shingle.
    """
    texts_df = select_keyed_texts(docs)
    schema = StructType([texts_df.schema["key"]]).add("fingerprint", LongType())
    return texts_df.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_blocks: int | None = None,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest id in its cluster.
    `key_blocks` affects only performance and defaults to the result of `choose_key_blocks`.

    Texts without words, including null, have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows and rows with duplicate ids are preserved, each fingerprinted by its own text. Rows with null ids can
    link documents but never label a cluster, so a cluster of only null ids has a null `component_id`. Extra columns are
    ignored, and empty input produces empty output.
    """
    clustered_df = _cluster_documents(docs, shingle_words, max_distance, key_blocks)
    component_ids_df = materialize(
        clustered_df.groupBy("component").agg(F.min("key.doc_id").alias("component_id"))
    )
    return join_lookup(
        clustered_df, component_ids_df, "component", salt_by="key"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_blocks: int | None = None,
) -> DataFrame:
    """Keep exactly one row, with all columns, per `find_near_duplicates` cluster, preferring the smallest non-null id."""
    clustered_df = _cluster_documents(docs, shingle_words, max_distance, key_blocks)
    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    canonical_keys_df = (
        clustered_df.groupBy("component").agg(canonical_key.alias("key")).select("key")
    )
    # Match the key types exactly so that the window and the join share one shuffle of the texts.
    keyed_df = pack_keyed_rows(docs).withColumn(
        "key", col("key").cast(canonical_keys_df.schema["key"].dataType)
    )
    deduplicated_df = top_n_per_group(
        keyed_df, ["key"], [xxhash64(to_json("row"))], 1, "copy"
    )
    return deduplicated_df.join(canonical_keys_df, "key", "semi").select("row.*")


def build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_blocks: int | None = None,
) -> DataFrame:
    """Return fingerprint edges (`node`, `neighbour`) with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    if key_blocks is None:
        key_blocks = choose_key_blocks(fingerprints_df.count(), max_distance)
    if not 1 <= key_blocks <= 64 - max_distance:
        raise ValueError("key_blocks must lie between 1 and 64 - max_distance.")
    buckets = array(
        *[
            col("fingerprint").bitwiseAND(mask)
            for mask in _build_key_masks(max_distance, key_blocks)
        ]
    )
    sort_cols = ["choice", "bucket", "gray_rank"]
    entries_df = with_gray_rank(
        fingerprints_df.select("fingerprint").distinct(), "fingerprint"
    )
    entries_df = entries_df.select("*", posexplode(buckets).alias("choice", "bucket"))
    entries_df = entries_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with staged(
        entries_df.mapInArrow(partial(_split_into_pages, PAGE_SIZE), PAGE_SCHEMA)
    ) as pages_df:
        page_pairs_df = _build_page_pairs(pages_df, max_distance)
        return materialize(
            page_pairs_df.mapInArrow(
                partial(_search_pages, max_distance), "node long, neighbour long"
            )
        )


def choose_key_blocks(rows: int, max_distance: int = MAX_DISTANCE) -> int:
    """Return the key block count that minimizes pages searched per lookup, given `rows` uniformly distributed fingerprints.

    More blocks put a fingerprint into more buckets, but make each bucket far smaller.
    """

    def estimate_pages_searched(key_blocks: int) -> float:
        num_blocks = max_distance + key_blocks
        rows_per_bucket = rows / 2 ** (64 * key_blocks / num_blocks)
        return comb(num_blocks, key_blocks) * (1 + rows_per_bucket / PAGE_SIZE)

    return min(range(1, 65 - max_distance), key=estimate_pages_searched)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, key_blocks: int | None
) -> DataFrame:
    """Return a materialized DataFrame with the `key`, `fingerprint` and `component` label of each row."""
    with staged(
        compute_fingerprints(docs, shingle_words).withColumn(
            "node", F.hex("fingerprint")
        )
    ) as fingerprints_df:
        edges_df = build_similarity_edges(fingerprints_df, max_distance, key_blocks)
        components_df = connected_components(
            edges_df.select(*[F.hex(name).alias(name) for name in edges_df.columns])
        )
        labelled_df = join_lookup(fingerprints_df, components_df, "node", salt_by="key")
        return materialize(
            labelled_df.select(
                "key", "fingerprint", coalesce("component", "node").alias("component")
            )
        )


def _build_key_masks(max_distance: int, key_blocks: int) -> list[Column]:
    num_blocks = max_distance + key_blocks
    block_masks = [
        sum(1 << bit for bit in range(64) if bit * num_blocks // 64 == block)
        for block in range(num_blocks)
    ]
    key_masks = np.array(
        [sum(combination) for combination in combinations(block_masks, key_blocks)],
        np.uint64,
    )
    return [lit(mask).cast("long") for mask in key_masks.view(np.int64).tolist()]


def _build_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair each page's `members` with `queries` from itself and from later pages in its bucket that may hold a match."""
    bucket_keys = ["choice", "bucket"]
    headers_df = pages_df.drop("members")
    other_headers_df = headers_df.withColumnsRenamed(
        {name: f"other_{name}" for name in ("page", "mask", "pattern")}
    )
    distance_lower_bound = expr(
        "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    )
    candidates_df = join_lookup(
        headers_df, other_headers_df, bucket_keys[::-1], "inner", salt_by="page"
    ).where("page < other_page")
    cross_page_df = (
        candidates_df.where(distance_lower_bound <= max_distance)
        .join(pages_df.select(*bucket_keys, "page", "members"), [*bucket_keys, "page"])
        .join(
            pages_df.selectExpr(
                *bucket_keys, "page AS other_page", "members AS queries"
            ),
            [*bucket_keys, "other_page"],
        )
    )
    return pages_df.selectExpr("members", "members AS queries").unionByName(
        cross_page_df.select("members", "queries")
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": np.concatenate(fingerprints).view("<i8"),
            }
        )


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprint of a text as eight little-endian bytes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_block := np.fromiter(islice(hashes, BLOCK_SHINGLES), "<u8")):
        set_bit_counts = (
            np.unpackbits(hash_block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * set_bit_counts.astype(np.int64) - len(hash_block)
    return np.packbits(bit_votes > 0)


def _split_into_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages, each identified by its first member. `mask` marks the bits all members agree on."""
    for batch in batches:
        mask_indices, buckets, members = (
            batch[name].to_numpy() for name in ("choice", "bucket", "fingerprint")
        )
        page_starts, page_sizes = find_bounded_runs(
            flag_run_starts(mask_indices) | flag_run_starts(buckets), page_size
        )
        and_bits = np.bitwise_and.reduceat(members, page_starts)
        or_bits = np.bitwise_or.reduceat(members, page_starts)
        key_columns = {
            "choice": mask_indices[page_starts],
            "bucket": buckets[page_starts],
            "page": members[page_starts],
        }
        value_columns = {
            "mask": and_bits | ~or_bits,
            "pattern": and_bits,
            "members": pack_list_array(members, page_sizes),
        }
        yield pa.record_batch(key_columns | value_columns)


def _search_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        depths = np.ceil(np.log2(batch["members"].value_lengths())).astype(int)
        for depth in np.unique(depths):
            pairs = batch.filter(depths == depth)
            for chunk in chunk_by_size(
                pairs["queries"].value_lengths().to_numpy() << depth, BLOCK_LEAVES
            ):
                (members, page_sizes), (queries, query_counts) = (
                    unpack_list_array(pairs[name][chunk])
                    for name in ("members", "queries")
                )
                # Pad each page to a perfect binary tree by repeating its last member.
                leaf_indices = lengths_to_offsets(page_sizes)[:-1, None] + np.minimum(
                    np.arange(2**depth), page_sizes[:, None] - 1
                )
                forest = GrayForest(members.view(np.uint64)[leaf_indices])
                matches = forest.search(
                    queries.view(np.uint64),
                    np.arange(len(query_counts)).repeat(query_counts),
                    max_distance,
                )
                yield _build_spanning_edges(*matches)


def _build_spanning_edges(nodes: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
    """Keep one edge from each node to its component's minimum, since dense clusters otherwise produce very many edges."""
    not_self_loop = nodes != neighbours
    node_ids, endpoints = np.unique(
        np.concatenate([nodes[not_self_loop], neighbours[not_self_loop]]).view(
            np.int64
        ),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = node_ids != node_ids[parents]
    return pa.record_batch(
        {"node": node_ids[is_non_root], "neighbour": node_ids[parents[is_non_root]]}
    )
