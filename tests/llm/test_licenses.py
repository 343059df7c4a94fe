import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from stallbook.llm import jobs, licenses
from tests.llm.corpora import (
    assert_rows_equal,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)
from tests.support.settings import treated_as_large


def brute_force_max_dice(text, template):
    """Return the maximum bigram Dice coefficient between the template and any passage, without pruning."""
    bigrams = list(pairwise(text.split()))
    template_counts = Counter(pairwise(template.split()))
    passages = (
        bigrams[start:stop] for stop in range(len(bigrams) + 1) for start in range(stop)
    )
    scores = (
        2
        * (Counter(passage) & template_counts).total()
        / (len(passage) + template_counts.total())
        for passage in passages
    )
    return max(scores, default=0)


@pytest.mark.parametrize("broadcast", [True, False])
def test_pruned_scan_matches_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(licenses, "is_small", lambda _: broadcast)
    rng = random.Random(0)
    template = "a b a b c a a d"
    docs = [
        (n, " ".join(rng.choices("aabbcdx", k=rng.randint(0, 40)))) for n in range(300)
    ]
    expected = [
        (n, dice if (dice := brute_force_max_dice(text, template)) >= 0.6 else None)
        for n, text in docs
    ]
    assert 30 < sum(dice is not None for _, dice in expected) < 270
    with treated_as_large(spark, hot_key_rows=100):
        result_df = licenses.scan_licenses(
            create_df(spark, docs), [("L", template)], 0.6
        )
        assert_rows_equal(result_df.select("doc_id", "dice"), expected)


def test_embedded_template_matches_only_its_own_license(spark):
    templates = licenses.load_common_templates()
    docs = [
        (n, f"{generate_text(n, 20)} {text} {generate_text(-n, 20)}")
        for n, (_, text) in enumerate(templates)
    ]
    result_df = licenses.scan_licenses(create_df(spark, docs)).select(
        "doc_id", "matches.license", "dice"
    )
    assert_rows_equal(
        result_df, [(n, [name], 1.0) for n, (name, _) in enumerate(templates)]
    )


def test_handles_reworded_multi_license_and_edge_case_documents(spark):
    full_text = next(
        text for name, text in licenses.load_common_templates() if name == "MIT"
    )
    cases = [
        (
            full_text.replace("\n", "\n# ").replace("THE AUTHORS", "ACME").upper(),
            ["MIT"],
        ),
        (full_text[: len(full_text) // 2], []),
        (
            "All rights reserved. Released under the MIT licence!",
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            "Released under the MIT License or released under the ISC License",
            ["MIT", "ISC"],
        ),
        ("Released under the Acme License", []),
        (generate_text(1, 90_000) + " SPDX-License-Identifier: GPL-3.0", ["GPL-3.0"]),
    ]
    docs = [
        (n, text) for n, (text, _) in enumerate(cases)
    ] * 2 + make_edge_case_documents()
    expected = [(n, names) for n, (_, names) in enumerate(cases)] * 2 + [
        (n, []) for n, _ in make_edge_case_documents()
    ]
    assert_rows_equal(
        licenses.scan_licenses(create_df(spark, docs)).select(
            "doc_id", "matches.license"
        ),
        expected,
    )


def test_handles_empty_corpus_or_template_list(spark):
    assert licenses.scan_licenses(create_df(spark, [])).collect() == []
    assert_rows_equal(
        licenses.scan_licenses(create_df(spark, [(1, "All rights reserved")]), []),
        [(1, None, None, [])],
    )


def test_job_detects_license_notices_in_sample_data(spark, sample_shop):
    notices = {
        "MIT": "Released under the MIT License",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    texts = dict(read_sample_table(sample_shop, "documents", "doc_id", "text"))
    licenses_by_doc = dict(
        jobs.license_scan(spark, sample_shop)
        .select("doc_id", "matches.license")
        .collect()
    )
    assert licenses_by_doc.keys() == texts.keys() and any(licenses_by_doc.values())
    for doc_id, text in texts.items():
        assert all(
            name in licenses_by_doc[doc_id]
            for name, notice in notices.items()
            if notice in text
        )
        assert not licenses_by_doc[doc_id] or re.search("(?i)license|rights", text)
