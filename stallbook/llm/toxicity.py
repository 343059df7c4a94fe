"""Toxicity scoring that compares how well a text compresses with toxic and non-toxic Zstandard dictionaries.

Each short sliding window of a text is compressed with both. A window is flagged as toxic if the toxic dictionary saves
at least a threshold number of bytes, and a document is scored by the passage with the highest density of toxic windows.
The threshold and the mapping from density to probability are calibrated on all labelled rows.

Toxic text consists mostly of ordinary words, so a frequency-based dictionary would discriminate poorly. Instead, each
dictionary is built by greedily selecting the word stems that best cover its own class but not the other.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    count_if,
    exp,
    expr,
    posexplode_outer,
    sqrt,
    when,
    xxhash64,
)

from stallbook.llm.batches import pack_list_array, release_memory
from stallbook.llm.documents import text_or_empty
from stallbook.operators.sizes import broadcast_if_small
from stallbook.sources.scratch import staged

DEFAULT_CUTOFF = 0.3
# Maximum number of document ids sampled per class for dictionary training.
SAMPLE_ROWS = 2_000

# Words are joined with a three-byte separator, so the minimum match covers the first four bytes of a word.
WORD_GAP, STEM_BYTES = b" | ", range(4, 11)
WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else 0x20
    for byte in range(256)
)
# Maximum candidate stems per dictionary, minimum document frequency, and minimum frequency ratio to the other class.
CANDIDATE_STEMS = 4_000
MIN_DOCUMENTS = 3
MIN_CONTRAST = 4
# Fraction of matched words at which a document's coverage is 0.5, and minimum gain in mean coverage to select a stem.
HALF_COVER, MIN_COVER_GAIN = 0.01, 0.003

# Windows overlap by the length of a stem. A passage has about 600 words.
WINDOW_BYTES = 96
STEP_BYTES = 84
PASSAGE_WINDOWS = 64
# Smoothing pseudocounts added to the word and window totals, so that very short texts carry less weight.
NEUTRAL_WORDS, NEUTRAL_WINDOWS = 50, 4
THRESHOLDS = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, the byte savings threshold for toxic windows, and a logistic fit on sqrt(density)."""

    ordinary: bytes
    toxic: bytes
    threshold: int
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as having no toxic windows."""
        density = _compute_toxic_densities(
            text, self.ordinary, self.toxic, (self.threshold,)
        )[0]
        return 1 / (1 + exp(-self.intercept - self.slope * sqrt(density)))


def fit(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Train a model on the `docs` that have an entry in `labels` (`doc_id`, `toxic` as 0 or 1).

    Only dictionary training uses a sample, of at most `sample_rows` ids per class. Label rows containing nulls are
    ignored, and an id with conflicting labels is treated as toxic. Texts are deduplicated within each class. If either
    class is missing, as with empty input, the returned model scores every text 0.
    """
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with staged(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "semi")
    ) as matched_labels:
        if matched_labels.select("toxic").distinct().count() < 2:
            return ToxicityModel(b"", b"", THRESHOLDS[0], -np.inf, 0.0)
        class_samples = [
            matched_labels.where(matched_labels.toxic == label)
            .orderBy(xxhash64("doc_id"))
            .limit(sample_rows)
            for label in (0, 1)
        ]
        sample = texts.join(
            broadcast(DataFrame.union(*class_samples)), "doc_id"
        ).select("toxic", "text")
        ordinary_dict, toxic_dict = _train_dictionaries(sample.distinct())

        densities = _compute_toxic_densities(
            col("text"), ordinary_dict, toxic_dict, THRESHOLDS
        ).alias("densities")
        features = texts.join(broadcast_if_small(matched_labels), "doc_id").select(
            "toxic", xxhash64("text"), densities
        )
        # Densities are ratios of window counts bounded by the passage size, so their cardinality is low. With a plain
        # explode, Spark would infer a filter and push it below the join, compressing every unlabelled text.
        exploded = features.distinct().select(
            "toxic", posexplode_outer("densities").alias("choice", "density")
        )
        return ToxicityModel(
            ordinary_dict,
            toxic_dict,
            *_calibrate(exploded.groupBy(*exploded.columns).count().toArrow()),
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` between 0 and 1 for each row.

    Scores depend only on the text, which is never truncated, so identical texts score the same. Duplicate rows and rows
    with null or duplicate ids are preserved, extra columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the rows that score below `cutoff`, preserving all columns."""
    return docs.where(model.score(col("text")) < cutoff)


def _tokenize(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(WORD_BYTE_TABLE).split()


def _train_dictionaries(sample: DataFrame) -> list[bytes]:
    keyed_docs = sample.withColumn("doc_no", xxhash64("toxic", "text"))
    with staged(
        keyed_docs.mapInArrow(
            _compute_stem_frequencies,
            "toxic int, doc_no long, stem binary, share double",
        )
    ) as stem_freqs:
        class_sizes = Counter(
            dict(stem_freqs.groupBy("toxic").agg(count_distinct("doc_no")).collect())
        )
        if len(class_sizes) < 2:
            return [b"", b""]
        dictionaries = []
        for label in (0, 1):
            is_target = col("toxic") == label
            weighted = stem_freqs.withColumn(
                "weight",
                when(is_target, 1 / class_sizes[label]).otherwise(
                    -1 / class_sizes[1 - label]
                ),
            )
            target_freq, other_freq = (
                F.sum(when(in_class, expr("abs(weight) * share")).otherwise(0))
                for in_class in (is_target, ~is_target)
            )
            candidates = (
                weighted.groupBy("stem")
                .agg(
                    target_freq.alias("own"),
                    other_freq.alias("other"),
                    count_if(is_target).alias("documents"),
                )
                .where(
                    f"documents >= {MIN_DOCUMENTS} AND own >= {MIN_CONTRAST} * other"
                )
                .orderBy(F.round("own", 12).desc(), "stem")
                .limit(CANDIDATE_STEMS)
            )
            candidate_freqs = weighted.join(
                broadcast(candidates.select("stem")), "stem"
            ).toArrow()
            # Raise the minimum gain to allow for sampling noise, about 0.2 documents in a small sample.
            stems = _greedy_cover(
                candidate_freqs, MIN_COVER_GAIN + 0.2 / min(class_sizes.values())
            )
            dictionaries.append(b"".join(WORD_GAP + stem + b"\x01" for stem in stems))
        return dictionaries


def _compute_stem_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the smoothed relative frequency of each stem (word prefix) in each document."""
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            words = _tokenize(text.as_py())
            stem_counts = Counter(
                word[:size]
                for word in words
                for size in STEM_BYTES
                if size <= len(word)
            )
            doc_cols = batch.drop_columns("text").take(np.full(len(stem_counts), row))
            freqs = pa.array(
                np.fromiter(stem_counts.values(), float) / (len(words) + NEUTRAL_WORDS)
            )
            yield doc_cols.append_column(
                "stem", pa.array(list(stem_counts), pa.binary())
            ).append_column("share", freqs)


def _greedy_cover(stem_freqs: pa.Table, min_gain: float) -> list[bytes]:
    """Greedily select stems by marginal gain in weighted document coverage, preferring the longer stem on ties."""
    stem_freqs = stem_freqs.sort_by(
        [("stem", "descending"), ("doc_no", "ascending")]
    ).to_pandas()
    (stem_idx, stems), (doc_idx, docs) = (
        stem_freqs["stem"].factorize(),
        stem_freqs["doc_no"].factorize(),
    )
    freqs = stem_freqs["share"].to_numpy()
    weights = stem_freqs["weight"].to_numpy()
    selected = []
    covered_freqs = np.zeros(len(docs))
    is_eligible = np.ones(len(stems), bool)
    while is_eligible.any():
        current_freqs = covered_freqs[doc_idx]
        doc_gains = HALF_COVER / (HALF_COVER + current_freqs) - HALF_COVER / (
            HALF_COVER + current_freqs + freqs
        )
        stem_gains = np.bincount(stem_idx, weights * doc_gains) * is_eligible
        best_idx = stem_gains.argmax()
        if stem_gains[best_idx] < min_gain:
            break
        selected.append(stems[best_idx])
        covered_freqs[doc_idx[stem_idx == best_idx]] += freqs[stem_idx == best_idx]
        is_eligible &= [
            not (stem.startswith(selected[-1]) or selected[-1].startswith(stem))
            for stem in stems
        ]
    return selected


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    # These parameters leave literals uncompressed, so size differences come only from dictionary matches.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=len(WORD_GAP) + STEM_BYTES[0],
        hash_log=16,
    )
    # Zstandard sizes its hash table from the dictionary size. Without padding, hash collisions would evict stems.
    padded = (dict_content + b"\x01" * 16).rjust(2**14, b"\x01")
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_toxic_densities(
    text: Column, ordinary_dict: bytes, toxic_dict: bytes, thresholds: tuple[int, ...]
) -> Column:
    """Return, for each threshold, the maximum smoothed fraction of toxic windows in any passage of the text."""

    @arrow_udf("array<double>")
    def densities(texts: pa.Array) -> pa.Array:
        release_memory()
        compress_ordinary = _build_compressor(ordinary_dict).compress
        compress_toxic = _build_compressor(toxic_dict).compress
        # Poorly compressible windows are stored raw, which would hide any savings. Zero padding prevents that.
        padding = bytes(24)
        max_densities = np.empty((len(texts), len(thresholds)))
        for row, value in enumerate(texts):
            joined = WORD_GAP + WORD_GAP.join(_tokenize(value.as_py()))
            windows = (
                joined[start : start + WINDOW_BYTES] + padding
                for start in range(0, len(joined), STEP_BYTES)
            )
            savings = np.array(
                [
                    0,
                    *(
                        len(compress_ordinary(window)) - len(compress_toxic(window))
                        for window in windows
                    ),
                ]
            )
            cum_counts = (savings[:, None] >= thresholds).cumsum(axis=0)
            passage_len = min(len(savings) - 1, PASSAGE_WINDOWS)
            max_densities[row] = (
                cum_counts[passage_len:] - cum_counts[:-passage_len]
            ).max(axis=0) / (passage_len + NEUTRAL_WINDOWS)
        return pack_list_array(
            max_densities.ravel(), np.full(len(texts), len(thresholds))
        )

    return densities(text)


def _calibrate(label_counts: pa.Table) -> tuple[int, float, float]:
    """Return the threshold, intercept and slope that minimize log loss on the aggregated label counts."""
    fits = []
    for threshold_idx, group in (
        label_counts.to_pandas().sort_values(["density", "toxic"]).groupby("choice")
    ):
        densities, labels, counts = (
            group[name].to_numpy() for name in ("density", "toxic", "count")
        )
        loss, intercept, slope = _fit_platt_scaling(np.sqrt(densities), labels, counts)
        fits.append((loss, THRESHOLDS[threshold_idx], intercept, slope))
    return min(fits)[1:]


def _fit_platt_scaling(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Return the Platt scaling loss, intercept and slope. Label smoothing keeps them finite for separable classes."""
    class_sizes = np.bincount(labels, counts)[labels]
    targets = (labels * class_sizes + 1) / (class_sizes + 2)
    features, weights = np.column_stack([np.ones_like(values), values]), np.zeros(2)

    def compute_loss(trial_weights: np.ndarray) -> float:
        return float(
            counts
            @ (
                np.logaddexp(0, features @ trial_weights)
                - targets * (features @ trial_weights)
            )
        )

    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        newton_step = (
            np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probs))
        )
        weights = min(
            (weights + newton_step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=compute_loss,
        )
    return compute_loss(weights), *weights.tolist()
