import hashlib
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallbook.llm import jobs, repeats
from stallbook.llm.arrays import lengths_to_offsets
from stallbook.llm.suffix_sort import build_suffix_arrays
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)


def brute_force(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(b"-" * len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        deduplicated = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"-+", mask)
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", mask)
        ], deduplicated


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    expected = [
        pos
        for start, stop in pairwise(lengths_to_offsets(lengths))
        for pos in sorted(range(start, stop), key=lambda i: data[i:stop])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), lengths).tolist() == expected
    )


def test_handles_edge_case_documents_and_duplicates_near_min_length(spark):
    at_threshold, below_threshold, self_repeated, split_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(4)
    )
    docs = [
        *make_edge_case_documents(),
        (1, f"<{at_threshold[:400]}>"),
        (2, f"[{at_threshold[:400]}]"),
        (3, f"<{below_threshold[:399]}>"),
        (4, f"[{below_threshold[:399]}]"),
        (5, f"{self_repeated[:450]}#{self_repeated[:450]}"),
        (6, split_text),
        (7, split_text[:300]),
        (8, split_text[300:600]),
        (9, generate_text(4, 80) + "z" * 400 + "." + generate_text(5, 80)),
        (10, generate_text(6, 80) + "qy" * 201 + generate_text(7, 80)),
        (11, "w" * 5000),
        (12, make_edge_case_documents()[-1][1][450_000:520_000]),
    ]
    expected = list(brute_force(docs, 400))
    removed_spans = {doc_id: spans for doc_id, _, spans, _ in expected}
    assert [removed_spans[doc_id] for doc_id in (1, 3, 5, 6, 9)] == [
        [(1, 401)],
        [],
        [(0, 450), (451, 901)],
        [],
        [],
    ]
    assert_rows_equal(repeats.remove_duplicate_spans(create_df(spark, docs)), expected)


def test_boilerplate_in_varying_contexts_is_split_into_single_windows(
    spark, monkeypatch
):
    levels, original_covered = [], repeats._covered
    monkeypatch.setattr(
        repeats,
        "_covered",
        lambda *args: levels.append(args[2]) or original_covered(*args),
    )
    docs = [
        (
            n,
            generate_text(n % 150, 9)
            + generate_text(1000, 9 + n % 2 * 20)
            + generate_text(n + 500, 9),
        )
        for n in range(300)
    ]
    assert_rows_equal(
        repeats.remove_duplicate_spans(create_df(spark, docs), 100),
        brute_force(docs, 100),
    )
    assert levels == [84, 4, 1]


def test_substring_dedup_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 30)
    duplicate_text = generate_text(2, 30)
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    docs = [
        (1, f"one {passage}é!"),
        (2, f"two-{passage}è?"),
        (3, duplicate_text),
        (4, duplicate_text),
        (5, None),
        (None, ""),
    ]
    expected = [(1, "one !"), (2, "two-?"), (5, None), (None, "")]
    assert_rows_equal(
        repeats.deduplicate_substrings(create_df(spark, docs), 50),
        [(*row, *COLLIDING_COLUMNS) for row in expected],
    )


def test_substring_dedup_evaluates_python_udf_once(spark, capsys):
    repeats.deduplicate_substrings(
        create_df(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 40))]), 50
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_empty_corpus_and_rejects_zero_min_length(spark):
    assert repeats.remove_duplicate_spans(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        repeats.remove_duplicate_spans(create_df(spark, []), 0)


def test_job_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_sample_table(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert_rows_equal(jobs.suffix_array_dedup(spark, data_dir), expected)
