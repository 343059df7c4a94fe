"""Detect benchmark contamination in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003).

In each window, the word k-gram with the smallest hash is selected as a fingerprint. The selection depends only on the
window, so a document and a benchmark item that share a window also share a fingerprint within it. Both sides are joined
on their fingerprints, and each candidate match is extended in both directions by comparing the actual words. As a
result, there are no false negatives, and hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sort_array,
    struct,
    transform,
    translate,
    zip_with,
)
from pyspark.sql.types import StructType

from stallbook.llm.arrays import (
    SliceHasher,
    flag_run_starts,
    chunk_by_size,
    ranges,
    mix_hashes,
    sliding_minimum,
)
from stallbook.llm.batches import pack_list_array, unpack_binary_array, split_batches
from stallbook.llm.documents import pack_keyed_rows, select_keyed_texts, merge_spans
from stallbook.operators.joins import join_lookup
from stallbook.operators.sizes import broadcast_if_small, is_small
from stallbook.sources.scratch import materialize, staged

WINDOW_WORDS, GRAM_WORDS = 10, 6
BLOCK_BYTES = 2**19

# A word is a run of ASCII letters, digits and non-ASCII characters. The translation table maps all other bytes to 0.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else 0
    for byte in range(256)
).lower()

FINGERPRINTS_SCHEMA = "marks array<struct<position: int, hash: long, window: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words from an item in `benchmark` (`item_id`, `text`).

    Returns one row per row of `docs`: `doc_id`, `n_words`, `spans` (maximal runs of matched words, as zero-based
    [`start`, `stop`) ranges) and `item_ids` (sorted and deduplicated). Matching ignores ASCII case. An item shorter
    than `window` is treated as a single window. `gram` only affects performance: longer k-grams produce fewer spurious
    candidates but more fingerprints.

    Null and empty texts have no words and never match. Long texts are not truncated. An item with a null id still
    matches but is omitted from `item_ids`, and items that share an id are listed once. Duplicate documents and rows
    with null or duplicate `doc_id`s are preserved. Extra columns are ignored. An empty benchmark produces no matches,
    and empty `docs` produce an empty result.
    """
    matches = broadcast_if_small(_find_matches(docs, benchmark, window, gram))
    texts = select_keyed_texts(docs)
    return (
        texts.mapInArrow(
            _count_words, StructType([texts.schema["key"]]).add("n_words", "long")
        )
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_matches(docs, benchmark, window, gram).select("key")
    )
    return pack_keyed_rows(docs).join(contaminated_keys, "key", "anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return a materialized DataFrame with the `key`, `spans` and `item_ids` of each contaminated document."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window.")
    texts = select_keyed_texts(docs)
    items = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_window = least(_word_count(), lit(window))
    # Match each short item as a single k-gram of its own length. There are fewer than `window` such lengths.
    short_lengths = [
        n_words
        for (n_words,) in items.select(item_window).distinct().collect()
        if 0 < n_words < window
    ]
    grams = {window: gram} | {n_words: n_words for n_words in short_lengths}

    item_fingerprints = _compute_fingerprints(items, grams).join(
        items.select("key", item_window.alias("window")), ["key", "window"]
    )
    with (
        staged(
            _with_context(items, _collect_fingerprints_by_key(item_fingerprints))
        ) as passages,
        staged(
            _collect_fingerprints_by_key(
                _join_on_hash(
                    _compute_fingerprints(texts, grams), passages.select("hash"), "semi"
                )
            )
        ) as candidates,
    ):
        return materialize(
            _extend(_with_context(texts, broadcast_if_small(candidates)), passages)
        )


def _word_count() -> Column:
    return regexp_count("text", lit(WORD_PATTERN)).cast("long")


def _compute_fingerprints(texts: DataFrame, grams: dict[int, int]) -> DataFrame:
    """Return `key`, `position`, `hash` and `window` per fingerprint. `grams` maps window lengths to k-gram lengths."""
    schema = StructType([texts.schema["key"], *StructType.fromDDL(FINGERPRINTS_SCHEMA)])
    return texts.mapInArrow(partial(_winnow, grams), schema).select(
        "key", inline("marks")
    )


def _collect_fingerprints_by_key(marks: DataFrame) -> DataFrame:
    return marks.groupBy("key").agg(
        collect_set(struct("position", "hash", "window")).alias("marks")
    )


def _join_on_hash(marks: DataFrame, passages: DataFrame, how: str) -> DataFrame:
    """Broadcast the benchmark if it is small. Otherwise use a shuffle join, salting the corpus's frequent phrases."""
    if is_small(passages):
        return marks.join(broadcast(passages), "hash", how)
    return join_lookup(marks, passages, "hash", how, salt_by="key")


def _with_context(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Return one row per fingerprint, with one window of context words on each side.

    `behind` holds the preceding words, nearest first, and `ahead` starts at the fingerprint's position.
    """

    def add_context(fingerprint: Column) -> Column:
        position = fingerprint["position"]
        lookback = least(fingerprint["position"], fingerprint["window"])
        preceding_words = reverse(F.slice("words", position - lookback + 1, lookback))
        return fingerprint.withField("behind", preceding_words).withField(
            "ahead", F.slice("words", position + 1, fingerprint["window"])
        )

    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    return (
        texts.join(marks, "key")
        .withColumn("words", words)
        .select("key", inline(transform("marks", add_context)))
    )


def _extend(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Extend each shared fingerprint in both directions while the words match, keeping spans of at least one window."""

    def common_prefix_length(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(is_equal, False), False).cast("int") - 1

    item_contexts = passages.selectExpr(
        "hash",
        "key.doc_id item_id",
        "window needed",
        "behind item_behind",
        "ahead item_ahead",
    )
    bounds = {
        "start": col("position") - common_prefix_length("behind"),
        "stop": col("position") + common_prefix_length("ahead"),
    }
    matches = (
        _join_on_hash(candidates, item_contexts, "inner")
        .withColumns(bounds)
        .where("stop - start >= needed")
    )
    return merge_spans(matches, sort_array(collect_set("item_id")).alias("item_ids"))


def _winnow(
    grams: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = SliceHasher()
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        word_hashes, counts = _hash_words(batch["text"], hasher)
        row_indices = np.arange(len(counts)).repeat(counts)
        positions = ranges(np.zeros_like(counts), counts)
        for window, gram in grams.items():
            if len(word_hashes) < window:
                continue
            gram_hashes = hasher.of_windows(word_hashes, gram)
            selected = _find_window_minima(
                gram_hashes,
                window - gram + 1,
                is_window=positions + window <= counts[row_indices],
            )
            fingerprints = pa.StructArray.from_arrays(
                [
                    positions[selected].astype("i4"),
                    gram_hashes[selected].view("i8"),
                    np.full(len(selected), window, "i4"),
                ],
                ["position", "hash", "window"],
            )
            fingerprint_counts = np.bincount(
                row_indices[selected], minlength=len(counts)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "marks": pack_list_array(fingerprints, fingerprint_counts),
                }
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words without the regex in `_word_count`, which would cost more over a corpus than the search itself."""
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        *_, counts = _split_words(batch["text"])
        yield pa.record_batch({"key": batch["key"], "n_words": counts})


def _split_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes of all texts, each word's start and stop offsets, and the word count per text."""
    data, offsets = unpack_binary_array(texts)
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(WORD_BYTE_TABLE), np.uint8), offsets, 0
    )
    starts, stops = (
        np.flatnonzero(flag_run_starts(normalized != 0))[1:].reshape(-1, 2).T
    )
    return (
        normalized,
        starts,
        stops,
        np.diff(starts.searchsorted(offsets + np.arange(len(offsets)))),
    )


def _hash_words(texts: pa.Array, hasher: SliceHasher) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count per text."""
    normalized, starts, stops, counts = _split_words(texts)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in chunk_by_size(np.diff(stops, prepend=0), BLOCK_BYTES):
        base, end = starts[chunk][0], stops[chunk][-1]
        hashes[chunk] = hasher.of_slices(
            normalized[base:end], starts[chunk] - base, stops[chunk] - base
        )
    return mix_hashes(hashes), counts


def _find_window_minima(
    hashes: np.ndarray, width: int, is_window: np.ndarray
) -> np.ndarray:
    """Return the indices of the minima in each sliding window of `width` hashes, including ties.

    `is_window` flags the valid window start positions.
    """
    minima = sliding_minimum(hashes, width)
    is_minimum = np.zeros(len(hashes), bool)
    for shift in range(width):
        shifted = slice(shift, shift + len(minima))
        is_minimum[shifted] |= (hashes[shifted] == minima) & is_window[: len(minima)]
    return np.flatnonzero(is_minimum)
