import random
import re

import pytest

from stallbook.llm import decontamination
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.settings import treated_as_large

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(docs, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in docs:
        doc_words, matched_ids = words(text), set()
        mask = ["-"] * len(doc_words)
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + width])
                ):
                    mask[start : start + width], matched_ids = (
                        "x" * width,
                        matched_ids | item_ids,
                    )
        yield doc_id, len(doc_words), [
            match.span() for match in re.finditer("x+", "".join(mask))
        ], sorted(matched_ids - {None})


def test_handles_boundary_matches_and_edge_case_rows(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[15:])),
        (10, "Short, SHORT item"),
        (None, "lonely"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (5, make_edge_case_documents()[-1][1][-200:]),
        *[(6, generate_text(905, 12))] * 2,
        (7, "Éclair"),
    ]
    docs = [
        *make_edge_case_documents(),
        (1, " ".join(item_words[:10])),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, "so: " + "_\n".join(item_words[12:]) + " short short ITEM."),
        (5, " ".join([*item_words[:9], "gap", *item_words[9:18]])),
        (None, "a lonely word"),
        (6, "éclair short item"),
    ]
    expected = list(brute_force(docs, items))
    assert [row[2:] for row in expected[-7:-3]] == [
        ([(0, 10)], [2]),
        ([], []),
        ([], []),
        ([(1, 22)], [2, 10]),
    ]
    assert_rows_equal(
        decontamination.find_contamination(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
        ),
        expected,
    )

    clean_rows = [
        (*doc, *COLLIDING_COLUMNS)
        for doc, (_, _, spans, _) in zip(docs, expected)
        if not spans
    ]
    assert_rows_equal(
        decontamination.decontaminate(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
        ),
        clean_rows,
    )


@pytest.mark.parametrize("gram, broadcast", [(6, True), (2, False), (10, True)])
def test_finds_all_matching_windows_with_two_word_vocabulary(
    spark, monkeypatch, gram, broadcast
):
    monkeypatch.setattr(decontamination, "is_small", lambda _: broadcast)
    rng = random.Random(gram)
    docs = [(n, " ".join(rng.choices("ab", k=n % 60))) for n in range(300)] + [
        (300, "a " * 40)
    ]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(7, 16)] + [
        (0, "a " * 12)
    ]
    with treated_as_large(spark, hot_key_rows=100):
        result_df = decontamination.find_contamination(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), gram=gram
        )
        assert_rows_equal(result_df, brute_force(docs, items))


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "word")]), ([(1, "word"), (2, None)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    result_df = decontamination.find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, brute_force(docs, items))
