"""SentencePiece encoding and decoding, with large documents parallelized across tasks by a max-plus scan.

A large document is split into chunks at fixed offsets, even mid-word. The state at a boundary is the piece that covers
it. Each chunk yields a transfer matrix with the best score from each entry state to each exit state. The max-plus
product is associative, so a tree reduction finds the states on the document's best path, and each chunk is then
backtracked independently. A single-chunk document has only one state on either side and needs only that last step.
"""

from base64 import b64encode
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    forall,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from stallbook.functions import column_named
from stallbook.llm.arrays import chunk_by_size
from stallbook.llm.batches import pack_list_array, unpack_binary_array, split_batches
from stallbook.llm.documents import text_or_empty
from stallbook.llm.fragments import Fragments, FragmentCache
from stallbook.llm.lattice import SPACE, WORD_START, Lattice
from stallbook.operators.rows import collection_literal
from stallbook.sources.scratch import materialize

CHUNK_CHARS = 2**15
# Per-task batch sizes: bytes of text for word deduplication, bytes per lattice search, and token ids per output batch.
BATCH_BYTES = 2**22
SEARCHED_BYTES = 2**18
BATCH_TOKENS = 2**19

# A piece on a chunk boundary may extend into the `before` or `after` context. The matrix depends only on the `core`.
CHUNK_SCHEMA = "chunk_no int, before string, text string, core string, after string"
# The matrix has a row per entry state and a column per exit state, whose piece extends `overhangs` past the chunk.
TRANSFER_SCHEMA = "matrix array<array<double>>, overhangs array<int>"

# Valid UTF-8 byte sequences, and a sentinel byte for control ids that never occurs in valid UTF-8.
UTF8_CHAR_PATTERN = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|(?:\xE0[\xA0-\xBF]|\xED[\x80-\x9F]|[\xE1-\xEC\xEE\xEF][\x80-\xBF])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|\xF4[\x80-\x8F]|[\xF1-\xF3][\x80-\xBF])[\x80-\xBF]{2}"
)
CONTROL_MARKER = "\xfe"
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    model_file: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each row's text and return the `keep` columns plus the token `ids`, without BOS or EOS.

    For a BPE model the ids match the sentencepiece library's, with ties merged from the left. For a unigram model they
    are a highest-scoring path. The model must have byte fallback and no user-defined symbols.

    Null or empty text produces no ids, and `chunk_chars` does not affect the result. Duplicate rows and rows with null
    or duplicate document ids are preserved. Other columns are ignored, as is an existing `ids` column (matched
    case-insensitively). Empty input produces empty output.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    lattice = Lattice(processor)
    if chunk_chars < 2 * lattice.longest_piece:
        raise ValueError(
            f"chunk_chars must be at least {2 * lattice.longest_piece}, twice the longest piece."
        )
    passthrough = struct(
        *[column_named(name) for name in keep if name.lower() != "ids"]
    )
    texts_df = docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
    is_large = length("text") > chunk_chars

    small_encoded_df = texts_df.where(~is_large).mapInArrow(
        partial(_trace_best_paths, lattice, processor), _replace_text_field(texts_df)
    )
    return small_encoded_df.unionByName(
        _encode_large_documents(
            texts_df.where(is_large), processor, lattice, chunk_chars
        )
    ).select("row.*", "ids")


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` column into `text`, replacing any existing `text` column.

    Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. The result is null if the array is null or
    contains a null or out-of-vocabulary id.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    vocabulary = collection_literal(
        [
            b64encode(token_bytes).decode()
            for token_bytes in _iter_token_bytes(processor)
        ],
        "array<binary>",
    )

    def lookup_token(token_id: Column) -> Column:
        return get(vocabulary.cast("array<string>"), token_id.cast("int"))

    raw_text = array_join(transform("ids", lookup_token), "")
    df = df.withColumn(
        "text",
        when(
            forall("ids", lambda token_id: token_id.between(0, len(processor) - 1)),
            raw_text,
        ),
    )
    text = coalesce(try_validate_utf8("text"), _repair_utf8(col("text")))
    if processor.normalize("a").startswith(SPACE):
        # The model adds a dummy prefix space to every text. Strip it only if the first piece is a normal piece.
        non_control_ids = F.filter(
            "ids",
            lambda token_id: lookup_token(token_id).cast("binary")
            != lit(CONTROL_MARKER.encode("latin-1")),
        )
        starts_with_normal_piece = ~get(non_control_ids, 0).isin(
            processor.unk_id(), processor.piece_to_id("<0x20>")
        )
        text = when(
            starts_with_normal_piece, regexp_replace(text, r"\A ", "")
        ).otherwise(text)
    return df.withColumn("text", text)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return each matrix's exit state on the best max-plus path from row 0 of the first to column 0 of the last."""
    if len(matrices) == 1:
        return [0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    exit_states = find_best_states(products + matrices[2 * len(pairs) :])
    middle_states = [
        int((left[i] + right[:, j]).argmax())
        for (left, right), i, j in zip(pairs, [0, *exit_states], exit_states)
    ]
    return [
        state
        for state in chain.from_iterable(zip_longest(middle_states, exit_states))
        if state is not None
    ]


def _encode_large_documents(
    docs: DataFrame,
    processor: SentencePieceProcessor,
    lattice: Lattice,
    chunk_chars: int,
) -> DataFrame:
    """Encode documents chunk by chunk and return their `row` and `ids`."""
    # The chunks are materialized so that every consumer sees the same generated document numbers.
    numbered_df = docs.select(
        monotonically_increasing_id().alias("doc_no"), "row", "text"
    )
    split_fn = partial(
        _split_into_chunks,
        processor,
        chunk_chars,
        lattice.longest_piece,
        lattice.splits_by_words,
    )
    chunks_df = materialize(
        numbered_df.mapInArrow(split_fn, _replace_text_field(numbered_df, CHUNK_SCHEMA))
    )

    chunk_keys = ["doc_no", "chunk_no"]
    cores_df = chunks_df.select(*chunk_keys, "before", "core", "after").repartition(
        *chunk_keys
    )
    boundaries_df = (
        cores_df.mapInArrow(
            partial(_compute_transfer_matrices, lattice),
            f"doc_no long, chunk_no int, {TRANSFER_SCHEMA}",
        )
        .groupBy("doc_no")
        .agg(collect_list(struct("chunk_no", "matrix", "overhangs")).alias("transfers"))
        .mapInArrow(
            _resolve_chunk_boundaries,
            "doc_no long, chunk_no int, skipped int, added int",
        )
    )
    aligned_text = concat(substr("text", col("skipped") + 1), F.left("after", "added"))
    aligned_df = chunks_df.join(boundaries_df, chunk_keys).select(
        *chunk_keys, "row", aligned_text.alias("text")
    )
    encoded_df = aligned_df.mapInArrow(
        partial(_trace_best_paths, lattice, None), _replace_text_field(aligned_df)
    )
    ids = flatten(sort_array(collect_list(struct("chunk_no", "ids")))["ids"])
    return (
        encoded_df.groupBy("doc_no")
        .agg(first("row").alias("row"), ids.alias("ids"))
        .drop("doc_no")
    )


def _replace_text_field(
    df: DataFrame, fields_ddl: str = "ids array<int>"
) -> StructType:
    return StructType([*df.drop("text").schema, *StructType.fromDDL(fields_ddl)])


def _split_into_chunks(
    processor: SentencePieceProcessor,
    size: int,
    reach: int,
    by_words: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            text = processor.normalize(batch["text"][row_index].as_py())
            starts = range(0, max(len(text), 1), size)
            chunks = [text[start : start + size] for start in starts]
            columns = {
                "chunk_no": np.arange(len(starts), dtype=np.int32),
                "before": [text[max(start - reach, 0) : start] for start in starts],
                "text": chunks,
                "core": (
                    [_drop_inner_words(chunk, reach) for chunk in chunks]
                    if by_words
                    else chunks
                ),
                "after": [
                    text[start + size : start + size + reach] for start in starts
                ],
            }
            yield pa.record_batch(
                {
                    name: batch[name].take([row_index] * len(starts))
                    for name in ("doc_no", "row")
                }
                | columns
            )


def _drop_inner_words(chunk: str, reach: int) -> str:
    """Drop whole words at least `reach` characters from both boundaries. They add the same score to every path."""
    first_word_match = WORD_START.search(chunk, reach, len(chunk) - reach)
    if not first_word_match:
        return chunk
    last_word_start = len(
        chunk[: chunk.rindex(SPACE, 0, len(chunk) - reach)].rstrip(SPACE)
    )
    return chunk[: first_word_match.start()] + chunk[last_word_start:]


def _compute_transfer_matrices(
    lattice: Lattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the forward pass once from each entry state of a chunk and record the score at each exit state."""
    max_piece_length = lattice.longest_piece
    terminal_states = (np.array([lattice.unknown]), np.array([0]))
    for batch in split_batches(batches, "core", SEARCHED_BYTES // max_piece_length):
        left_contexts, cores, right_contexts = (
            batch[name].to_pylist() for name in ("before", "core", "after")
        )
        entry_states = [
            (
                lattice.border_states(left_context, core[:max_piece_length])
                if left_context
                else terminal_states
            )
            for left_context, core in zip(left_contexts, cores)
        ]
        texts = [
            core[overhang:]
            for core, (_, overhangs) in zip(cores, entry_states)
            for overhang in overhangs
        ]
        paths = lattice.best_paths(
            texts, np.concatenate([pieces for pieces, _ in entry_states])
        )

        matrices, exit_overhangs = [], []
        ends_by_chunk = np.split(
            paths.ends, np.cumsum([len(pieces) for pieces, _ in entry_states])
        )
        for core, right_context, ends in zip(cores, right_contexts, ends_by_chunk):
            pieces, overhangs = (
                lattice.border_states(core[-max_piece_length:], right_context)
                if right_context
                else terminal_states
            )
            piece_starts = (ends[:, None] + overhangs - lattice.lengths[pieces]).ravel()
            scores = (
                lattice.extended(paths, piece_starts, np.tile(pieces, len(ends)))
                if right_context
                else paths.scores[ends]
            )
            matrices.append(scores.reshape(len(ends), -1).tolist())
            exit_overhangs.append(overhangs.astype(np.int32))
        key_columns = {name: batch[name] for name in ("doc_no", "chunk_no")}
        yield pa.record_batch(
            key_columns | {"matrix": matrices, "overhangs": exit_overhangs}
        )


def _resolve_chunk_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute how many characters move to the previous chunk (`skipped`) and from the next chunk (`added`)."""
    for batch in batches:
        for doc_no, transfers in zip(batch["doc_no"].to_pylist(), batch["transfers"]):
            chunks = transfers.values.sort(by="chunk_no").to_pylist()
            states = find_best_states([np.array(chunk["matrix"]) for chunk in chunks])
            overhangs = np.array(
                [chunk["overhangs"][state] for chunk, state in zip(chunks, states)],
                np.int32,
            )
            key_columns = {
                "doc_no": [doc_no] * len(chunks),
                "chunk_no": np.arange(len(chunks), dtype=np.int32),
            }
            yield pa.record_batch(
                key_columns | {"skipped": np.roll(overhangs, 1), "added": overhangs}
            )


def _trace_best_paths(
    lattice: Lattice,
    normalizer: SentencePieceProcessor | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace texts aligned to piece boundaries with their best-path token ids. Results are cached per word."""
    cache = FragmentCache(
        lambda words: pack_list_array(*lattice.encode(words)),
        pa.list_(pa.int32()),
        SEARCHED_BYTES,
    )
    for batch in split_batches(batches, "text", BATCH_BYTES):
        texts = batch["text"]
        if normalizer is not None:
            texts = pa.array(
                [normalizer.normalize(text.as_py()).encode() for text in texts],
                pa.binary(),
            )
        fragments = Fragments.cut(
            texts, _flag_word_starts(texts) & lattice.splits_by_words
        )
        encoded_fragments = cache(fragments.distinct)
        token_counts = fragments.sums(encoded_fragments.value_lengths().to_numpy())
        for row_slice in chunk_by_size(token_counts, BATCH_TOKENS):
            ids = pack_list_array(
                fragments.joined(encoded_fragments, row_slice), token_counts[row_slice]
            )
            yield batch[row_slice].drop_columns("text").append_column("ids", ids)


def _flag_word_starts(texts: pa.Array) -> np.ndarray:
    """Flag each byte that starts a `SPACE` not preceded by another `SPACE`."""
    (data, _), (first_byte, second_byte, third_byte) = (
        unpack_binary_array(texts),
        SPACE.encode(),
    )
    is_start = data == first_byte
    is_start[:-2] &= (data[1:-1] == second_byte) & (data[2:] == third_byte)
    is_start[3:] &= ~is_start[:-3]
    return is_start


def _iter_token_bytes(processor: SentencePieceProcessor) -> Iterator[bytes]:
    """Yield the decoded bytes of each token, in id order."""
    for token_id in range(len(processor)):
        piece = processor.id_to_piece(token_id)
        if processor.is_control(token_id):
            yield CONTROL_MARKER.encode("latin-1")
        elif processor.is_byte(token_id):
            yield bytes.fromhex(piece[3:5]).replace(
                CONTROL_MARKER.encode("latin-1"), REPLACEMENT_BYTES
            )
        else:
            yield (
                processor.decode([token_id])
                if processor.is_unknown(token_id)
                else piece.replace(SPACE, " ")
            ).encode()


def _repair_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes and remove control markers. Decodes as Latin-1 so that each byte is one character."""
    invalid_byte_pattern = rf"\G((?:{UTF8_CHAR_PATTERN}|{CONTROL_MARKER})*+)[\x80-\xFF]"
    repaired = regexp_replace(
        F.decode(text.cast("binary"), "ISO-8859-1"),
        invalid_byte_pattern,
        "$1" + REPLACEMENT_BYTES.decode("latin-1"),
    )
    return F.encode(replace(repaired, lit(CONTROL_MARKER)), "ISO-8859-1").cast("string")
