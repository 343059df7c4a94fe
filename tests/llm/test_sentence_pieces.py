import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stallbook.llm import jobs, sentence_pieces
from stallbook.llm.fragments import resolve_tokenizer_path
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)

TEXT_FRAGMENTS = [
    *"ae  \n.-=1é▁中🙂",
    "the",
    "ing",
    "tion",
    "international",
    " " * 9,
    "-" * 9,
]


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_find_best_states_returns_highest_scoring_path(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]
    paths = product(*map(range, state_counts))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(path))
        ),
    )
    assert sentence_pieces.find_best_states(matrices) == list(best_path[1:])


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_encode_matches_sentencepiece_across_chunk_boundaries(
    spark, model, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    docs = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in range(150)]
    docs += [
        (None, " " * 300),
        (None, "a" * 301),
        *[(200, generate_text(1, 300).replace(" ", ""))] * 2,
        *make_edge_case_documents()[:-1],
    ]
    encoded_df = sentence_pieces.encode(
        create_df(spark, docs), model, chunk_chars=chunk_chars
    )
    assert_rows_equal(
        encoded_df, [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    )


def test_edge_case_documents_round_trip_with_passthrough_columns(spark, model, library):
    encoded_df = sentence_pieces.encode(
        create_df(spark, make_edge_case_documents()),
        model,
        keep=("doc_id", *COLLIDING_COLUMNS),
    )
    expected = [
        (doc_id, *COLLIDING_COLUMNS, library.encode(text or ""), text or "")
        for doc_id, text in make_edge_case_documents()
    ]
    assert_rows_equal(sentence_pieces.decode(encoded_df, model), expected)


def test_unigram_model_produces_highest_scoring_segmentation(
    spark, model, library, tmp_path
):
    # Appending this protobuf field overrides the model type without changing the pieces or their scores.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(model).read_bytes() + b"\x12\x02\x18\x01")
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, len(library))
    }
    text = generate_text(1, 60) + generate_text(2, 60).replace(" ", "")
    normalized = library.normalize(text)
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(normalized[start:end], -np.inf)
                for start in range(end)
            )
        )

    (row,) = sentence_pieces.encode(
        create_df(spark, [(1, text)]), str(path), chunk_chars=50
    ).collect()
    assert (
        library.decode(row.ids) == text
        and sum(library.get_score(row.ids)) == best_scores[-1]
    )
    assert row.ids != library.encode(text)


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model, library
):
    rng = random.Random(0)
    common_ids = [0, 1, 2, 35, 198, 172, 229, 133, 259, 28705, 272]
    valid = [
        rng.choices([*common_ids, rng.randrange(len(library))], k=n % 7)
        for n in range(500)
    ]
    invalid = [None, [5, None], [-1], [len(library)]]
    decoded_df = sentence_pieces.decode(
        create_df(spark, zip(valid + invalid), "ids array<long>"), model
    ).select("ids", "text")
    expected = [(ids, library.decode(ids) if ids else "") for ids in valid]
    assert_rows_equal(decoded_df, expected + [(ids, None) for ids in invalid])


def test_handles_empty_corpus(spark, model):
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(create_df(spark, []), model), model
        ).collect()
        == []
    )


def test_job_round_trips_sample_data(spark, sample_shop, library):
    docs = read_sample_table(sample_shop, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids := library.encode(text)), True, ids) for doc_id, text in docs
    ]
    assert_rows_equal(jobs.sentencepiece_round_trip(spark, sample_shop), expected)
