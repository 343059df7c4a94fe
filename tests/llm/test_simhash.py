import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stallbook.llm import jobs, simhash
from stallbook.llm.gray_index import GrayForest, with_gray_rank
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(docs):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in rows}
    component_by_node = find_components(fingerprints, find_near_pairs(fingerprints, 4))
    for doc_id, value in rows:
        member_ids = [
            other_id
            for other_id, other_value in rows
            if other_value in component_by_node[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def make_chained_fingerprints():
    """Generate fingerprint chains that flip up to six bits per step, plus a dense cluster around one value."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    for n in range(900):
        base = (
            rng.getrandbits(64)
            if n % 20 == 0
            else fingerprints[-1] if n < 600 else fingerprints[5]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


def test_gray_rank_follows_reflected_gray_code_order(spark):
    ranks = [0, 1, 2, 3, 1000, 2**63 - 1, 2**63, 2**64 - 1]
    codes_df = spark.createDataFrame(
        [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert [row.gray_rank for row in with_gray_rank(codes_df, "code").collect()] == [
        rank - 2**63 for rank in ranks
    ]


def test_gray_forest_search_matches_brute_force():
    page = np.array(sorted(set(make_chained_fingerprints()))[:512], np.uint64)
    queries, matches = GrayForest(page[None]).search(page, np.zeros(len(page), int), 4)
    assert_rows_equal(
        zip(queries.tolist(), matches.tolist()), find_near_pairs(page.tolist(), 4)
    )


@pytest.mark.parametrize(
    "distance, key_blocks, page_size", [(4, 1, 1024), (4, 1, 16), (3, 2, 5), (4, 3, 64)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, key_blocks, page_size
):
    monkeypatch.setattr(simhash, "PAGE_SIZE", page_size)
    fingerprints = [to_signed_int64(value) for value in make_chained_fingerprints()]
    edges = simhash.build_similarity_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        key_blocks,
    ).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(
    "rows, key_blocks",
    [(0, 1), (10**7, 1), (10**8, 2), (10**9, 2), (10**11, 3), (10**12, 4)],
)
def test_bucket_size_stays_bounded_as_corpus_grows(rows, key_blocks):
    assert simhash.choose_key_blocks(rows) == key_blocks
    assert rows >> 64 * key_blocks // (4 + key_blocks) < 4 * simhash.PAGE_SIZE


def test_groups_near_duplicates_and_handles_edge_case_documents(spark):
    text = generate_text(1, 2000)
    docs = [
        *make_edge_case_documents(),
        (7, text),
        (3, text.upper().replace("É", "é").replace("Ñ", "ñ").replace("Ü", "ü")),
    ]
    docs += [
        (None, text + " and more"),
        (8, text.replace(" ", "\n\t")),
        (9, "two words"),
    ]
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in brute_force(docs)
    ]
    assert [group for _, _, group in expected[-5:]] == [3, 3, 3, 3, 9]
    assert_rows_equal(simhash.find_near_duplicates(create_df(spark, docs)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in range(3))
    expected = [
        (2, text_a + " again"),
        (4, text_b),
        (None, text_c),
        (4, "another text"),
        (6, None),
    ]
    docs = [
        *expected,
        (3, text_a),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (7, " "),
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(create_df(spark, docs)),
        [(*row, *COLLIDING_COLUMNS) for row in expected],
    )


def test_handles_empty_corpus(spark):
    assert simhash.find_near_duplicates(create_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_shop):
    expected = brute_force(
        read_sample_table(sample_shop, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        jobs.simhash_groups(spark, sample_shop),
        [(n, f"{value:016x}", group) for n, value, group in expected],
    )
