import zlib

import numpy as np
import pytest

from stallbook.llm import jobs, toxicity
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    INSULTS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
    generate_toxic_text,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_toxic_text(n, 150) if n % 4 == 0 else generate_text(n, 150))
        for n in range(160)
    ] + make_edge_case_documents()
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 0),
        (9000, 0),
        (9001, 0),
        (77_777, 1),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] + edge_case_labels
    return toxicity.fit(
        create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA), sample_rows=30
    )


def test_insults_appear_only_in_toxic_dictionary(model):
    assert all(
        insult.encode() in model.toxic and insult.encode() not in model.ordinary
        for insult in INSULTS
    )


def test_detects_toxic_passages_at_any_position_and_keeps_edge_case_rows(spark, model):
    clean_rows = [(1, generate_text(301, 200)), *make_edge_case_documents()]
    toxic_rows = [
        (2, generate_toxic_text(302, 200)),
        (3, generate_toxic_text(303, 200).upper()),
        (None, f"{generate_text(304, 50_000)} {generate_toxic_text(305, 600)}"),
    ]
    docs_df = create_df(spark, clean_rows + toxic_rows)
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model),
        [(*row, *COLLIDING_COLUMNS) for row in clean_rows],
    )

    scores = toxicity.score(docs_df, model).collect()
    assert len(scores) == len(clean_rows + toxic_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (9000, 9001)}) == 1


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs_df = create_df(spark, [(1, generate_toxic_text(1, 50)), (2, None)])
    assert_rows_equal(
        toxicity.score(
            docs_df, toxicity.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        ),
        [(1, 0.0), (2, 0.0)],
    )


def test_scores_equal_class_prior_when_training_texts_are_empty(spark):
    docs_df = create_df(spark, [(1, ""), (2, None)])
    scores = toxicity.score(
        docs_df,
        toxicity.fit(docs_df, create_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)),
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.5, 0.5])


def test_score_handles_empty_input(spark, model):
    assert toxicity.score(create_df(spark, []), model).collect() == []


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, large_shop):
    labels = dict(read_sample_table(large_shop, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, large_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)

    y_true, y_pred = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.88 and y_pred[y_true == 1].mean() > 0.88
