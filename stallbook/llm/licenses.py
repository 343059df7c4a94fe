"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

A passage of p bigrams that shares s bigrams with a template of t bigrams has a coefficient of 2s / (p + t). To reach a
threshold d, both s and p must be at least t * d / (2 - d), and p at most t * (2 - d) / d. The lower bound prunes nearly
all templates for a document after a join on bigrams, and the upper bound limits the candidate passages for the rest.
"""

from collections.abc import Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stallbook.llm.documents import select_keyed_texts
from stallbook.operators.joins import join_lookup
from stallbook.operators.rows import create_literal_df
from stallbook.operators.sizes import is_small
from stallbook.sources.scratch import materialize

MIN_DICE = 0.9

# Equivalent spellings that are normalized before matching.
SPELLING_REPLACEMENTS = {"licence": "license", "https": "http", "&": " and "}
# A short notice is one of these prefixes followed by a license name. `LICENSE_NAMES` is keyed by SPDX identifier.
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "shared": pa.int32(),
        "dice": pa.float64(),
    }
)


def load_common_templates() -> list[tuple[str, str]]:
    """Return (license, text) templates for common licenses: full texts or standard headers, notices and SPDX tags."""
    license_files = sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    return [
        *[
            (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
            for file in license_files
        ],
        *[
            (spdx, f"{prefix} {name}")
            for spdx, names in LICENSE_NAMES.items()
            for name in names
            for prefix in NOTICE_PREFIXES
        ],
        *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES],
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Find each document's best-matching passage for each template, keeping those that score at least `min_dice`.

    Returns one row per input row: `doc_id`, `matches` (`license`, `dice` and the word range [`start`, `stop`)), and the
    `license` and `dice` of the top match, or null if there is none. Matches are ranked by shared bigram count times
    Dice coefficient, and any match that overlaps a higher-ranked one is dropped. Ties are broken by start position,
    then by license name, both ascending. Case and punctuation are ignored, and a bigram's shared count is capped at its
    count in the template.

    Null texts and texts with fewer than two words never match. Long texts are not truncated. Duplicate rows and rows
    with null or duplicate ids are preserved, extra columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    # The epsilon prevents rounding error from pruning a passage that is exactly at the threshold.
    min_overlap_ratio = min_dice / (2 - min_dice) - 1e-9
    texts = select_keyed_texts(docs)
    template_bigrams = _count_template_bigrams(
        docs, load_common_templates() if templates is None else templates
    )
    doc_bigrams = _extract_bigrams(texts, "key")
    hits = (
        doc_bigrams.join(broadcast(template_bigrams), "bigram")
        if is_small(template_bigrams)
        else join_lookup(
            doc_bigrams, template_bigrams, "bigram", "inner", salt_by="key"
        )
    )
    passages = (
        hits.groupBy("key", "template", "license", "size")
        .agg(collect_set(struct("position", "bigram", "allowed")).alias("hits"))
        .where(F.size("hits") >= col("size") * min_overlap_ratio)
        .select(
            "key",
            "license",
            _make_best_passage_udf(min_overlap_ratio)(sort_array("hits"), "size").alias(
                "best"
            ),
        )
        .where(col("best.dice") >= min_dice)
    )
    match = struct(
        (-col("best.shared") * col("best.dice")),
        "best.start",
        "license",
        "best.stop",
        "best.dice",
    )
    ranked = passages.groupBy("key").agg(
        sort_array(collect_list(match)).alias("ranked")
    )
    scanned = texts.join(ranked, "key", "left").withColumn(
        "matches", coalesce(_drop_overlapping_matches("ranked"), array())
    )
    top_match = get("matches", 0)
    return scanned.select(
        "key.doc_id",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        "matches",
    )


def _extract_bigrams(texts: DataFrame, *keep: str) -> DataFrame:
    """Return one row per word bigram, with the `keep` columns, its `position` and its hash as `bigram`."""
    text = lower("text")
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    words = texts.select(
        *keep, regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0).alias("word")
    )
    pairs = words.withColumn("next", F.slice("word", 2, F.size("word"))).select(
        *keep, posexplode(arrays_zip("word", "next")).alias("position", "pair")
    )
    return pairs.where("pair.next IS NOT NULL").select(
        *keep, "position", xxhash64("pair").alias("bigram")
    )


def _count_template_bigrams(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each bigram's count per template as `allowed`, and the template's total bigram count as `size`."""
    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    templates_df = create_literal_df(
        docs.sparkSession, rows, "template int, license string, text string"
    )
    counts = (
        _extract_bigrams(templates_df, "template", "license")
        .groupBy("template", "license", "bigram")
        .count()
    )
    counts_with_size = counts.withColumn(
        "size", F.sum("count").over(Window.partitionBy("template"))
    )
    return materialize(counts_with_size.withColumnRenamed("count", "allowed"))


def _make_best_passage_udf(min_overlap_ratio: float):
    @arrow_udf("start int, stop int, shared int, dice double")
    def best_passage(hits: pa.Array, sizes: pa.Array) -> pa.Array:
        candidates = zip(hits, sizes.to_pylist())
        return pa.array(
            [
                _find_best_passage(row_hits.values, size, min_overlap_ratio)
                for row_hits, size in candidates
            ],
            PASSAGE_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it in both the filter and the projection.
    return best_passage.asNondeterministic()


def _find_best_passage(
    hits: pa.StructArray, size: int, min_overlap_ratio: float
) -> tuple[int, int, int, float]:
    """Return (start, stop, shared, dice) for the highest-scoring passage within the size bounds.

    Only passages that start and end on a hit are evaluated, since no other passage can be optimal.
    """
    positions, bigrams, max_counts = (field.to_numpy() for field in hits.flatten())
    # A hit exceeds its cap if the passage also includes the same bigram's hit from `max_counts` occurrences earlier.
    order = bigrams.argsort(kind="stable")
    lag_indices = np.arange(len(order)) - max_counts[order]
    can_exceed_cap = (lag_indices >= 0) & (
        bigrams[order[lag_indices.clip(0)]] == bigrams[order]
    )
    cap_cutoffs = np.full(len(order), -1)
    cap_cutoffs[order[can_exceed_cap]] = order[lag_indices[can_exceed_cap]]

    best = (0, 0, 0, 0.0)
    stops = positions.searchsorted(positions + size / min_overlap_ratio)
    for start in np.flatnonzero(
        stops - np.arange(len(stops)) >= size * min_overlap_ratio
    ):
        window = slice(start, stops[start])
        shared_counts = (cap_cutoffs[window] < start).cumsum()
        dice = 2 * shared_counts / (positions[window] - positions[start] + 1 + size)
        if dice[best_offset := dice.argmax()] > best[-1]:
            best = (
                positions[start],
                positions[start + best_offset] + 2,
                shared_counts[best_offset],
                dice[best_offset],
            )
    return best


def _drop_overlapping_matches(ranked_col: str) -> Column:
    """Drop every match that overlaps a higher-ranked match."""

    def has_no_overlap(match: Column, index: Column) -> Column:
        higher_ranked = F.slice(ranked_col, 1, index)
        return ~exists(
            higher_ranked,
            lambda other: (other["start"] < match["stop"])
            & (match["start"] < other["stop"]),
        )

    output_fields = ("license", "dice", "start", "stop")
    return transform(
        F.filter(ranked_col, has_no_overlap),
        lambda match: struct(*[match[f].alias(f) for f in output_fields]),
    )
