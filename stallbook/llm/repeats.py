"""Exact substring deduplication of a corpus using suffix arrays.

A window is a substring of `min_bytes` bytes. A suffix array of the whole corpus would not fit on one machine, so the
windows are partitioned by content, which colocates identical ones:

1. A window's anchor (minimizer) is the smallest hash among its shorter substrings. Consecutive windows with the same
   anchor form a segment. If an anchor occurs only once in the corpus, its windows cannot be duplicates.
2. The remaining segments are deduplicated, so that any number of copies becomes one excerpt with a copy count.
3. A suffix array is built over the excerpts of each anchor, in which identical windows are adjacent.
4. A skewed anchor with many distinct excerpts, as in boilerplate, is split recursively using longer substrings.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stallbook.llm.arrays import (
    SliceHasher,
    flag_run_starts,
    lengths_to_offsets,
    chunk_by_size,
    find_runs,
    find_bounded_runs,
    sliding_minimum,
)
from stallbook.llm.batches import unpack_binary_array, split_batches
from stallbook.llm.documents import pack_keyed_rows, select_keyed_texts, merge_spans
from stallbook.llm.suffix_sort import build_suffix_arrays
from stallbook.operators.joins import join_lookup
from stallbook.operators.sizes import broadcast_if_small
from stallbook.sources.scratch import materialize, staged

MIN_BYTES = 400
# Anchors with over MAX_EXCERPTS distinct excerpts are split. Each split divides the substrings per window by NARROWING.
MAX_EXCERPTS, NARROWING = 32, 20
# Per-task batch sizes: bytes of text to hash or sort, and window pairs to compare.
BLOCK_BYTES, COMPARED_WINDOWS = 2**19, 2**12
DIGEST_BYTES = 16

SEGMENT_SCHEMA = (
    "start int, size int, anchor long, digest binary, copies long, sightings long"
)


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as byte offsets from
    `start` inclusive to `stop` exclusive) and `kept` (the remaining bytes, which may contain partial characters).

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Null text is treated as empty, and texts under `min_bytes` are unchanged. Long texts are not
    truncated. Duplicate rows count as copies of each other, rows with null or duplicate ids are processed normally,
    extra columns are ignored, and empty input produces empty output.
    """
    text = coalesce("row.text", lit("")).cast("binary")
    return _with_duplicate_spans(docs, min_bytes).select(
        "row.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_text_outside_spans(b"".join), text).alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate spans from `text` as in `remove_duplicate_spans`, preserving all columns of `docs`.

    Partially removed characters are dropped entirely, as are documents whose whole text is removed. Documents without
    duplicate spans, including those with empty or null text, are unchanged.
    """
    deduplicated_df = _with_duplicate_spans(docs, min_bytes).withColumn(
        "left", _text_outside_spans(_join_whole_characters).cast("string")
    )
    retained_df = deduplicated_df.where(~col("left").eqNullSafe(""))
    return retained_df.select(
        col("row").withField("text", coalesce("left", "row.text")).alias("row")
    ).select("row.*")


def _with_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts_df = select_keyed_texts(docs).select(
        "key", col("text").cast("binary"), lit(1).cast("long").alias("copies")
    )
    with ExitStack() as scratch:
        ranges_df = _covered(
            texts_df.where(F.length("text") >= min_bytes),
            min_bytes,
            min_bytes - min_bytes // 6,
            scratch,
        )
        spans_df = materialize(merge_spans(ranges_df))
    return pack_keyed_rows(docs).join(broadcast_if_small(spans_df), "key", "left")


def _covered(
    texts: DataFrame, length: int, choices: int, scratch: ExitStack
) -> DataFrame:
    """Return the ranges (`key`, `start`, `stop`) covered by duplicate windows, weighting each text by its `copies`.

    A window's anchor is the minimum hash of its `choices` substrings of `length - choices + 1` bytes.
    """

    def stage(df: DataFrame) -> DataFrame:
        return scratch.enter_context(staged(df))

    schema = StructType([texts.schema["key"], *StructType.fromDDL(SEGMENT_SCHEMA)])
    with staged(
        texts.mapInArrow(partial(_split_into_segments, length, choices), schema)
    ) as segments_df:
        anchor_counts_df = segments_df.groupBy("anchor").agg(
            F.sum("sightings").alias("total")
        )
        # Spark splits a skewed join only if no aggregation shares its stage.
        duplicate_anchors_df = stage(
            anchor_counts_df.where("total > 1").select("anchor")
        )
        candidates_df = stage(
            join_lookup(
                segments_df.drop("sightings"),
                duplicate_anchors_df,
                "anchor",
                "semi",
                salt_by="key",
            )
        )

    first_location = F.min(struct("key", "start", "size")).alias("place")
    distinct_segments_df = stage(
        candidates_df.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), first_location
        )
    )
    # When choices == 1 the anchor is the hash of the whole window, so it cannot be split further.
    skewed_anchors_df = (
        distinct_segments_df.groupBy("anchor")
        .count()
        .where((col("count") > MAX_EXCERPTS) & lit(choices > 1))
    )
    excerpt_spec = struct(
        "place.start",
        "place.size",
        "anchor",
        "digest",
        "copies",
        isnotnull("count").alias("crowded"),
    )
    excerpt_specs_df = (
        join_lookup(
            distinct_segments_df, stage(skewed_anchors_df), "anchor", salt_by="digest"
        )
        .groupBy("place.key")
        .agg(sort_array(collect_list(excerpt_spec)).alias("wanted"))
    )
    excerpts_df = stage(
        texts.join(excerpt_specs_df, "key")
        .select("text", "wanted")
        .mapInArrow(
            _extract_excerpts,
            "anchor long, digest binary, copies long, crowded boolean, text binary",
        )
    )

    ranges_df = (
        excerpts_df.where("NOT crowded")
        .groupBy("anchor")
        .agg(collect_set(struct("digest", "copies", "text")).alias("excerpts"))
        .sortWithinPartitions(F.size("excerpts"))
        .mapInArrow(partial(_search_anchors, length), "key binary, start int, stop int")
    )
    skewed_excerpts_df = excerpts_df.where("crowded").select(
        col("digest").alias("key"), "text", "copies"
    )
    if not skewed_excerpts_df.isEmpty():
        # Merge before the join so that an excerpt's many small ranges are not replicated for each of its copies.
        skewed_spans_df = merge_spans(
            _covered(skewed_excerpts_df, length, max(choices // NARROWING, 1), scratch)
        )
        ranges_df = ranges_df.unionByName(
            skewed_spans_df.select("key", inline("spans"))
        )

    occurrences_df = join_lookup(
        candidates_df,
        ranges_df.toDF("digest", "first", "last"),
        "digest",
        "inner",
        salt_by="key",
    )
    return occurrences_df.selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    )


def _split_into_segments(
    length: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping segments so that each window belongs to exactly one."""
    hasher = SliceHasher()
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        data, offsets = unpack_binary_array(batch["text"])
        boundaries, view = np.concatenate([offsets, offsets - length + 1]), memoryview(
            data
        )
        for block_start in range(0, len(data) - length + 1, BLOCK_BYTES):
            hashes = hasher.of_windows(
                data[block_start : block_start + BLOCK_BYTES + length - 1],
                length - choices + 1,
            )
            min_hashes = sliding_minimum(hashes, choices)
            is_segment_start = flag_run_starts(min_hashes)
            is_segment_start[
                boundaries[
                    (boundaries >= block_start)
                    & (boundaries < block_start + len(min_hashes))
                ]
                - block_start
            ] = True
            starts, window_counts = find_bounded_runs(is_segment_start, choices)

            row_indices = offsets.searchsorted(block_start + starts, "right") - 1
            in_bounds = block_start + starts + length <= offsets[row_indices + 1]
            row_indices = row_indices[in_bounds]
            anchors = min_hashes[starts[in_bounds]]
            starts = block_start + starts[in_bounds]
            sizes = window_counts[in_bounds] + length - 1
            byte_ranges = zip(starts.tolist(), (starts + sizes).tolist())
            copies = batch["copies"].to_numpy()[row_indices]
            columns = {
                "key": batch["key"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": pa.array(
                    [
                        sha256(view[start:stop]).digest()[:DIGEST_BYTES]
                        for start, stop in byte_ranges
                    ],
                    pa.binary(),
                ),
                "copies": copies,
                # In periodic text, identical windows may occur within a single segment.
                "sightings": copies * _count_occurrences(anchors, hashes),
            }
            yield pa.record_batch(columns)


def _count_occurrences(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each `wanted` hash in `hashes`. Optimized for small `wanted` values."""
    candidates = np.sort(hashes[hashes <= wanted.max(initial=0)])
    return candidates.searchsorted(wanted, "right") - candidates.searchsorted(wanted)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the requested segments. Spark's `substring` would copy the whole document for each."""
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        data, offsets = unpack_binary_array(batch["text"])
        specs = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            offsets[:-1].repeat(batch["wanted"].value_lengths())
            + specs["start"].to_numpy()
        )
        texts = [
            data[start : start + size].tobytes()
            for start, size in zip(starts, specs["size"].to_pylist())
        ]
        yield specs.drop_columns(["start", "size"]).append_column(
            "text", pa.array(texts, pa.binary())
        )


def _search_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        excerpts_by_anchor = batch["excerpts"]
        _, offsets = unpack_binary_array(excerpts_by_anchor.flatten().field("text"))
        anchor_sizes = np.diff(
            offsets[lengths_to_offsets(excerpts_by_anchor.value_lengths().to_numpy())]
        )
        for chunk in chunk_by_size(anchor_sizes, BLOCK_BYTES):
            yield _find_duplicate_windows(
                excerpts_by_anchor[chunk].flatten(), anchor_sizes[chunk], length
            )


def _find_duplicate_windows(
    excerpts: pa.StructArray, anchor_sizes: np.ndarray, length: int
) -> pa.RecordBatch:
    """Build a suffix array over each anchor's excerpts and return the ranges covered by runs of duplicate windows."""
    data, offsets = unpack_binary_array(excerpts.field("text"))
    byte_to_excerpt = np.arange(len(excerpts)).repeat(np.diff(offsets))
    suffixes = build_suffix_arrays(data, anchor_sizes)
    window_starts = suffixes[
        suffixes + length <= offsets[1:][byte_to_excerpt[suffixes]]
    ]

    run_starts, run_lengths = find_runs(
        _differs_from_previous(data, window_starts, length)
    )
    occurrence_counts = np.add.reduceat(
        excerpts.field("copies").to_numpy()[byte_to_excerpt[window_starts]], run_starts
    )
    duplicate_starts = np.sort(
        window_starts[(occurrence_counts > 1).repeat(run_lengths)]
    )

    run_starts, run_lengths = find_runs(
        flag_run_starts(duplicate_starts - np.arange(len(duplicate_starts)))
        | flag_run_starts(byte_to_excerpt[duplicate_starts])
    )
    excerpt_indices = byte_to_excerpt[duplicate_starts[run_starts]]
    starts = (duplicate_starts[run_starts] - offsets[excerpt_indices]).astype(np.int32)
    stops = (starts + run_lengths + length - 1).astype(np.int32)
    return pa.record_batch(
        {
            "key": excerpts.field("digest").take(excerpt_indices),
            "start": starts,
            "stop": stops,
        }
    )


def _differs_from_previous(
    data: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    window_view = np.lib.stride_tricks.sliding_window_view(data, length)
    differs = np.ones(len(window_starts), bool)
    for block_start in range(1, len(window_starts), COMPARED_WINDOWS):
        block = window_view[
            window_starts[block_start - 1 : block_start + COMPARED_WINDOWS]
        ]
        differs[block_start : block_start + COMPARED_WINDOWS] = (
            block[1:] != block[:-1]
        ).any(axis=1)
    return differs


def _text_outside_spans(join: Callable[[list[bytes]], bytes]) -> Column:
    """Concatenate the parts of a row's text outside its `spans` using `join`. Returns null for rows without spans."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        return join(
            [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            [
                remove_spans(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in pairs
            ],
            pa.binary(),
        )

    # If the UDF were deterministic, a filter on its result would duplicate it and start a second Python worker per task.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return nondeterministic_udf(
        when(isnotnull("spans"), col("row.text").cast("binary")), "spans"
    )


def _join_whole_characters(pieces: list[bytes]) -> bytes:
    return "".join(piece.decode(errors="ignore") for piece in pieces).encode()
