import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stallbook.llm import jobs
from stallbook.llm.fragments import resolve_tokenizer_path
from stallbook.sources.scratch import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    make_edge_case_documents,
    generate_text,
    generate_toxic_text,
    write_table,
)

PASSAGE = generate_text(500, 51)
QUESTION = generate_text(501, 14)
PLANTED_DOCS = {
    200: generate_toxic_text(200, 150),
    201: generate_text(1, 150),
    202: generate_text(202, 3000),
    203: generate_text(202, 3000) + " more",
    204: f"{generate_text(204, 60)}<{PASSAGE}>",
    205: f"[{PASSAGE}]{generate_text(205, 60)}",
    206: f"{generate_text(206, 60)} {QUESTION}",
}


def write_corpus(folder, docs, labels, items):
    string_type, long_type = pa.string(), pa.int64()
    write_table(folder, "labels", labels, doc_id=long_type, toxic=pa.int32())
    write_table(folder, "benchmark", items, item_id=long_type, text=string_type)
    rows = [
        (doc_id, content, len(content or ""), *COLLIDING_COLUMNS)
        for doc_id, content in docs
    ]
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, string_type)
    return write_table(
        folder,
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        n_chars=long_type,
        **extra_columns,
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by the output rows of each stage."""
    docs = [
        (n, generate_toxic_text(n, 150) if n % 4 == 0 else generate_text(n, 150))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [(None, 1), (1, None)]
    folder = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(
        folder,
        [*docs, *PLANTED_DOCS.items(), *make_edge_case_documents()],
        labels,
        [(1, QUESTION), (None, None)],
    )
    results = [jobs.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.collect() for result in results]


def exclude_docs(rows, doc_ids):
    return [row for row in rows if row.doc_id not in doc_ids]


def test_toxicity_stage_removes_only_toxic_documents(stages):
    assert_rows_equal(stages[1], exclude_docs(stages[0], {*range(0, 120, 4), 200}))


def test_dedup_stage_removes_exact_near_and_blank_duplicates(stages):
    distinct_rows = {
        row for row in stages[1] if row.doc_id == 9000 or (row.text or "").strip()
    }
    assert_rows_equal(stages[2], exclude_docs(distinct_rows, {201, 203}))


def test_substring_dedup_stage_removes_shared_passage_from_both_documents(stages):
    trimmed_texts = {
        204: f"{generate_text(204, 60)}<>",
        205: f"[]{generate_text(205, 60)}",
    }
    assert_rows_equal(
        stages[3],
        exclude_docs(stages[2], trimmed_texts)
        + [
            (n, text, len(text), *COLLIDING_COLUMNS)
            for n, text in trimmed_texts.items()
        ],
    )


def test_decontamination_stage_removes_document_with_benchmark_question(stages):
    assert_rows_equal(stages[4], exclude_docs(stages[3], {206}))


def test_encode_stage_tokenizes_all_remaining_documents(stages):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = [
        (row.doc_id, ids := processor.encode(row.text or ""), len(ids), "key")
        for row in stages[4]
    ]
    assert_rows_equal(
        [(row.doc_id, row.ids, row.n_tokens, row.key) for row in stages[5]], expected
    )


def test_encode_preserves_dotted_column_and_replaces_ids_case_insensitively(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "kept", "old")],
        "doc_id long, text string, `meta.url` string, IDS string",
    )
    encoded_df = corpus_pipeline.encode(spark, docs_df, "")
    assert encoded_df.columns == ["doc_id", "meta.url", "ids", "n_tokens"]
    assert_rows_equal(encoded_df.drop("ids"), [(1, "kept", 1)])


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
