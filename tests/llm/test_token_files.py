import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stallbook.llm import jobs, token_files
from stallbook.llm.fragments import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    read_sample_table,
)

END, LENGTH = 50256, 64


def encode_with_eos(text, end_id=END):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


@cache
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


def write(docs, output_dir, end_id=END):
    token_files.write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
        end_id,
        LENGTH,
        4,
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    shuffled_ids = rng.sample(range(2000), 2000)
    return make_edge_case_documents() + [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 90))) for n in shuffled_ids
    ]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Write several token files with many record batches each, and return the output directory."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_files, "BATCH_TOKENS", 100)
        return write(create_df(spark, docs), tmp_path_factory.mktemp("tokens"))


def test_documents_round_trip_in_order_with_contiguous_offsets(spark, docs, folder):
    rows = token_files.read_documents(spark, folder).orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, encode_with_eos(text)) for doc_id, text in docs],
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in docs), key=lambda n: (n is None, n)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_sequence_reader_supports_zero_copy_random_access(spark, folder):
    reader = token_files.SequenceReader(folder)
    baseline_bytes = pa.total_allocated_bytes()
    sequences = [reader[index] for index in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() - baseline_bytes <= sum(
        mask.nbytes for _, mask in sequences
    )
    assert all(
        ids.shape == mask.shape == (LENGTH,) and ids.dtype == np.uint16
        for ids, mask in sequences
    )

    documents = token_files.read_documents(spark, folder).orderBy("start").collect()
    written_ids = np.concatenate([row.ids for row in documents])
    assert np.array_equal(
        np.concatenate([ids[mask] for ids, mask in sequences]), written_ids
    )
    assert (
        1
        < sum(not mask.all() for _, mask in sequences)
        <= spark.read.parquet(f"{folder}/manifest").count()
    )


def test_ignores_failed_task_output_and_supports_large_token_ids(spark, tmp_path):
    write(create_df(spark, [(1, "hello")]), tmp_path, end_id=70_000)
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "sequences" / "part-000000000-lost.arrows").write_bytes(b"half a file")
    assert_rows_equal(
        token_files.read_documents(spark, str(tmp_path)),
        [(1, 0, encode_with_eos("hello", 70_000))],
    )


def test_handles_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    output_dir = write(create_df(spark, []), tmp_path)
    assert (
        token_files.read_checksums(spark, output_dir).collect() == []
        and len(token_files.SequenceReader(output_dir)) == 0
    )
    with pytest.raises(OSError):
        write(create_df(spark, []), tmp_path)


def test_job_reports_offsets_and_checksums_for_sample_data(spark, sample_shop):
    docs = sorted(read_sample_table(sample_shop, "documents", "doc_id", "text"))
    token_arrays = [np.array(encode_with_eos(text, 0), "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(docs, offsets, token_arrays)
    ]
    assert_rows_equal(jobs.arrow_token_files(spark, sample_shop), expected)
