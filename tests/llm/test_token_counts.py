import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm import jobs
from stallbook.llm.fragments import splits_by_words, resolve_tokenizer_path
from stallbook.llm.merging import MergeRules
from stallbook.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    read_sample_table,
)

SYMBOL = st.integers(0, 3)


def reference_token_counts(docs, path):
    tokenizer = Tokenizer.from_file(path)
    texts = [text or "" for _, text in docs]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(docs, texts, encodings)
    ]


def write_modified_tokenizer(folder, modify_config):
    config = json.loads(
        Path(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    modify_config(config)
    (folder / "tokenizer.json").write_text(json.dumps(config))
    return config, str(folder / "tokenizer.json")


@given(
    st.dictionaries(
        st.tuples(SYMBOL, SYMBOL), st.tuples(st.integers(0, 5), st.integers(0, 20))
    ),
    st.lists(st.lists(SYMBOL, min_size=1, max_size=12), min_size=1, max_size=6),
)
def test_vectorized_bpe_matches_sequential_merges(rules, sequences):
    def merge_sequentially(symbols):
        while candidates := [
            (rules[pair][1], pos, pair)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in rules
        ]:
            _, pos, pair = min(candidates)
            symbols = [*symbols[:pos], rules[pair][0], *symbols[pos + 2 :]]
        return symbols

    merge_rules = MergeRules(
        [(*pair, *symbol_and_rank) for pair, symbol_and_rank in rules.items()]
    )
    symbols, counts = merge_rules.apply(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )
    assert [part.tolist() for part in np.split(symbols, counts.cumsum()[:-1])] == list(
        map(merge_sequentially, sequences)
    )


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_counts_match_reference_tokenizer_on_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    assert splits_by_words(json.loads(Path(path).read_text(encoding="utf-8")))
    docs = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 30))) for n in range(3000)
    ]
    docs += [*make_edge_case_documents(), (-1, "ab" * 9000)]
    assert_rows_equal(
        count_tokens(create_df(spark, docs), path), reference_token_counts(docs, path)
    )


def test_does_not_split_text_when_tokens_can_span_words(spark, tmp_path):
    config, path = write_modified_tokenizer(
        tmp_path, lambda cfg: cfg["pre_tokenizer"].update(add_prefix_space=True)
    )
    assert not splits_by_words(config)
    assert_rows_equal(
        count_tokens(create_df(spark, make_edge_case_documents()), path),
        reference_token_counts(make_edge_case_documents(), path),
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    _, path = write_modified_tokenizer(
        tmp_path, lambda cfg: cfg["model"].update(ignore_merges=True)
    )
    with pytest.raises(ValueError):
        count_tokens(create_df(spark, []), path)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, " ")]])
def test_handles_empty_corpus_and_blank_texts(spark, docs):
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    assert_rows_equal(
        count_tokens(create_df(spark, docs), path), reference_token_counts(docs, path)
    )


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_shop):
    docs = read_sample_table(sample_shop, "documents", "doc_id", "text")
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(
            docs, resolve_tokenizer_path(jobs.WORD_TOKENIZER)
        )
    ]
    assert_rows_equal(jobs.token_counts(spark, sample_shop), expected)
