"""Read and write a tokenized corpus as Arrow stream files that can be memory-mapped for training.

Documents are sorted by id, each terminated by an end-of-document token, and packed into fixed-length sequences. Each
row of a file is one sequence:

- `input_ids` and `attention_mask` are fixed-size lists, so sequence i is at a fixed offset in its batch. The mask is
  false only for the padding of a file's last sequence.
- `documents` lists the `doc_id` and `offset` of each document that begins in the sequence.

The Parquet table `manifest` lists each file with the global indices of its first sequence and first token. Only listed
files are valid: a failed task attempt may leave orphan files, but can never overwrite a listed one.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from stallbook.llm.arrays import lengths_to_offsets, chunk_by_size
from stallbook.llm.batches import pack_list_array, split_batches
from stallbook.llm.documents import text_or_empty
from stallbook.llm.fragments import Fragments, FragmentCache, splits_by_words
from stallbook.operators.sizes import get_input_size_bytes
from stallbook.sources.files import Storage

SEQUENCE_LENGTH = 2048
# Target bytes of stored input per output file. Files are smaller if this would leave cores idle.
SOURCE_BYTES_PER_FILE = 2**27
# Bytes of text per fragment deduplication batch, bytes per tokenizer call, and token ids per write.
BATCH_BYTES = 2**23
ENCODED_BYTES = 2**12
BATCH_TOKENS = 2**20

# Document ids, per-document token counts, and the concatenated token ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    files: int | None = None,
) -> None:
    """Tokenize `docs` using a `tokenizers` JSON file, and write at most `files` files to a new `folder`.

    Executors must be able to access the folder through PyArrow: a shared mount, HDFS, S3, GCS or Azure. Token ids are
    stored as uint16 if the vocabulary fits, and as uint32 otherwise.

    A null or empty text is encoded as just `end_id`. A long text spans as many sequences as needed. Null document ids
    sort last, duplicate ids are ordered by text hash, and duplicate rows are preserved. Extra columns are ignored.
    Empty input produces an empty manifest.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be at least 1, and end_id at least 0.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    out_dir = Storage(docs.sparkSession, folder).new_folder(folder, "sequences").path
    encode = partial(
        _encode, tokenizer_json, splits_by_words(json.loads(tokenizer_json)), end_id
    )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    cores = docs.sparkSession.sparkContext.defaultParallelism
    manifest = (
        texts.repartitionByRange(
            files or max(cores, _estimate_size_bytes(docs) // SOURCE_BYTES_PER_FILE),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_file, out_dir, encode, sequence_length),
            "file string, sequences long, tokens long",
        )
    )
    # There is only one row per file, so an unpartitioned window is safe.
    window = Window.orderBy("file")
    offsets = {
        f"first_{unit}": F.sum(f"{unit}s").over(window) - col(f"{unit}s")
        for unit in ("sequence", "token")
    }
    manifest.withColumns(offsets).write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` (global token offset) and token `ids`."""
    return _manifest(spark, folder).mapInArrow(
        partial(_read_ids, folder), "doc_id long, start long, ids array<int>"
    )


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_documents`, with `n_tokens` and `ids_crc32` (over little-endian 32-bit ids) in place of the ids."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return _manifest(spark, folder).mapInArrow(partial(_read_checksums, folder), schema)


class SequenceReader:
    """Random access to the sequences in a folder, without Spark. Token ids in local files are memory-mapped."""

    def __init__(self, folder: str):
        fs, path = _storage(f"{folder}/manifest")
        self._folder = folder
        self._manifest = (
            pq.read_table(path, filesystem=fs).sort_by("first_sequence").to_pandas()
        )
        self._opened: dict[str, pa.Table] = {}

    def __len__(self) -> int:
        return int(self._manifest["sequences"].sum())

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and attention mask of the sequence at index `number`."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        entry = self._manifest.iloc[
            self._manifest["first_sequence"].searchsorted(number, "right") - 1
        ]
        if entry["file"] not in self._opened:
            self._opened[entry["file"]] = _open_arrow_stream(
                self._folder, entry["file"]
            ).read_all()
        table = self._opened[entry["file"]]
        row = number - entry["first_sequence"]
        return table["input_ids"][row].values.to_numpy(), np.asarray(
            table["attention_mask"][row].values
        )


def _estimate_size_bytes(docs: DataFrame) -> int:
    """Estimate the input size, or return 0 if it is not file-backed, since Spark treats such input as unbounded."""
    return get_input_size_bytes(docs) if docs.inputFiles() else 0


def _storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        path if ":/" in path else Path(path).absolute()
    )


def _open_arrow_stream(folder: str, file: str) -> pa.RecordBatchStreamReader:
    fs, path = _storage(f"{folder}/sequences/{file}")
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return pa.ipc.open_stream(
        pa.memory_map(path) if is_local else fs.open_input_stream(path)
    )


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and repartition it to distribute the files across reader tasks."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1))


def _encode(
    source: str, by_words: bool, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    # Disable tokenizer threads: a task has one core, and each thread would keep a word cache that is never freed.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids_type = pa.list_(
        pa.uint16()
        if max(tokenizer.get_vocab_size(), end_id + 1) <= 2**16
        else pa.uint32()
    )

    def encode(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ],
            ids_type,
        )

    cache = FragmentCache(encode, ids_type, ENCODED_BYTES)
    for batch in split_batches(batches, "text", BATCH_BYTES):
        fragments = Fragments.of(batch["text"], by_words)
        fragment_tokens = cache(fragments.distinct)
        lengths = fragments.sums(fragment_tokens.value_lengths().to_numpy())
        for rows in chunk_by_size(lengths, BATCH_TOKENS):
            ids = np.insert(
                fragments.joined(fragment_tokens, rows), lengths[rows].cumsum(), end_id
            )
            yield batch["doc_id"][rows], lengths[rows] + 1, ids


def _write_file(
    folder: str, encode: partial, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a token file and yield its manifest row. Empty partitions are skipped."""
    if (batch := next(batches, None)) is None:
        return
    packed = _pack_sequences(encode(chain([batch], batches)), length)
    first_batch = next(packed)
    n_sequences = 0
    n_tokens = 0
    filename = f"part-{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.arrows"
    fs, path = _storage(f"{folder}/{filename}")
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], packed):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    yield pa.record_batch(
        {"file": [filename], "sequences": [n_sequences], "tokens": [n_tokens]}
    )


def _pack_sequences(
    encoded_batches: Iterator[EncodedBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences, carrying leftover tokens forward and padding the last sequence."""
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    ids = np.empty(0, np.uint16)
    for batch_doc_ids, lengths, batch_tokens in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        starts = np.append(starts, len(ids) + lengths_to_offsets(lengths)[:-1])
        ids = np.append(ids, batch_tokens)
        if token_split := len(ids) - len(ids) % length:
            doc_split = starts.searchsorted(token_split)
            yield _build_sequence_batch(
                doc_ids[:doc_split], starts[:doc_split], ids[:token_split], length
            )
            doc_ids = doc_ids[doc_split:]
            starts = starts[doc_split:] - token_split
            ids = ids[token_split:]
    if len(ids):
        yield _build_sequence_batch(doc_ids, starts, ids, length)


def _build_sequence_batch(
    doc_ids: pa.Array, starts: np.ndarray, ids: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    documents = pa.StructArray.from_arrays(
        [doc_ids, (starts % length).astype(np.int32)], ["doc_id", "offset"]
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(ids), length
        ),
        "documents": pack_list_array(
            documents, np.bincount(starts // length, minlength=len(padded) // length)
        ),
    }
    return pa.record_batch(columns)


def _unpack_sequences(sequences: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
    """Invert `_pack_sequences`. Each batch's last document is buffered because it may continue in the next batch."""
    pending_doc_id = pa.array([], pa.int64())
    pending_chunks = []
    for batch in sequences:
        ids = (
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
        )
        documents = batch["documents"].flatten()
        rows = batch["documents"].value_parent_indices().to_numpy()
        starts = (
            rows * batch["input_ids"].type.list_size
            + documents.field("offset").to_numpy()
        )
        if len(starts):
            if pending_chunks:
                doc_tokens = np.concatenate([*pending_chunks, ids[: starts[0]]])
                yield pending_doc_id, np.array([len(doc_tokens)]), doc_tokens
            yield documents.field("doc_id")[:-1], np.diff(starts), ids[
                starts[0] : starts[-1]
            ]
            pending_doc_id = documents.field("doc_id")[-1:]
            pending_chunks = []
            ids = ids[starts[-1] :]
        pending_chunks.append(ids)
    doc_tokens = np.concatenate(pending_chunks)
    yield pending_doc_id, np.array([len(doc_tokens)]), doc_tokens


def _read_ids(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        token_offset = entry["first_token"]
        with _open_arrow_stream(folder, entry["file"]) as sequences:
            for doc_ids, lengths, ids in _unpack_sequences(sequences):
                starts = token_offset + lengths_to_offsets(lengths)[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "ids": pack_list_array(ids.astype("i4"), lengths),
                    }
                )
                token_offset += len(ids)


def _read_checksums(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _read_ids(folder, manifest):
        checksums = pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]],
            pa.int64(),
        )
        with_counts = batch.append_column(
            "n_tokens", batch["ids"].value_lengths().cast(pa.int64())
        )
        yield with_counts.append_column("ids_crc32", checksums).drop_columns("ids")
