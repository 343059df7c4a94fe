"""Classify the sentiment of review comments, using the scores of earlier reviews as labels.

Naive Bayes ranks short texts like these as well as iterative methods do, and trains in a single pass. Its raw
probabilities are overconfident, so they are calibrated on a holdout set scored by a model trained on the other comments.
"""

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_and,
    col,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    pmod,
    rint,
    size,
    sqrt,
    when,
    xxhash64,
)

from stallbook.functions.text import tokenize_unaccented
from stallbook.session import run_concurrently
from stallbook.sources.scratch import materialize

MESSAGE_COLUMN = "review_comment_message"
NEGATIVE_SCORES = ("1", "2")
POSITIVE_SCORES = ("4", "5")

# Terms are hashed into this many buckets, so model size is independent of vocabulary size.
NUM_HASH_FEATURES = 2**17
# Additive smoothing: the pseudo-count added to every term in each class.
PRIOR_COMMENTS = 2.5
# One in this many distinct texts is held out for calibration.
NUM_FOLDS = 5
# Bin width and maximum absolute value of the log odds used for calibration.
EVIDENCE_STEP, MAX_EVIDENCE = 0.05, 25.0


def predict_negativity(reviews_clean: DataFrame, cutoff: date) -> DataFrame:
    """Predict from text alone the probability that each comment created on or after `cutoff` is negative."""
    creation_date = col("review_creation_date")
    score = col("review_score")
    label = when(score.isin(*NEGATIVE_SCORES), 1.0).when(
        score.isin(*POSITIVE_SCORES), 0.0
    )
    # Deduplicate identical texts into one weighted example, so common phrases add no training cost.
    examples = materialize(
        reviews_clean.where(
            (creation_date != "")
            & (creation_date < cutoff.isoformat())
            & label.isNotNull()
        )
        .groupBy(MESSAGE_COLUMN, label.alias("label"))
        .agg(count_distinct("review_id", score, creation_date).alias("comments"))
        .withColumn("held_out", pmod(xxhash64(MESSAGE_COLUMN), lit(NUM_FOLDS)) == 0)
    )
    recent_reviews = (
        reviews_clean.where(creation_date >= cutoff.isoformat())
        .select("review_id", MESSAGE_COLUMN)
        .distinct()
    )

    class_stats = (
        examples.groupBy("label").agg(F.sum("comments"), bool_and("held_out")).collect()
    )
    class_counts = {class_label: count for class_label, count, _ in class_stats}
    negative_rate = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
    if len(class_counts) < 2:
        return recent_reviews.withColumn("p_negative", lit(negative_rate))

    # Balance the class weights so that unseen terms favour neither class.
    weight = col("comments") / when(col("label") == 1, 2 * negative_rate).otherwise(
        2 * (1 - negative_rate)
    )
    examples = _with_features(examples).withColumn("weight", weight)
    jobs = [partial(_fit_naive_bayes, examples)]
    if not any(all_held_out for _, _, all_held_out in class_stats):
        jobs.append(partial(_count_holdout_outcomes, examples))
    model, *outcomes = run_concurrently(examples.sparkSession, jobs)

    intercept, slope = _calibrate(np.array(outcomes).reshape(-1, 3), negative_rate)
    scored = _with_log_odds(_with_features(recent_reviews), model)
    p_negative = 1 / (1 + exp(-intercept - slope * col("evidence")))
    return scored.select("review_id", MESSAGE_COLUMN, p_negative.alias("p_negative"))


def _with_features(comments: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram features. Bigrams capture negations."""
    tokenized = comments.withColumn("words", tokenize_unaccented(MESSAGE_COLUMN))
    with_bigrams = NGram(inputCol="words", outputCol="pairs").transform(tokenized)
    with_terms = with_bigrams.withColumn("terms", array_union("words", "pairs"))
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(with_terms)


def _fit_naive_bayes(examples: DataFrame) -> NaiveBayesModel:
    return NaiveBayes(weightCol="weight", smoothing=PRIOR_COMMENTS).fit(examples)


def _with_log_odds(comments: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add the negative-class log odds as `evidence`, length-normalised because long comments have redundant terms."""
    raw_scores = vector_to_array("rawPrediction")
    return model.transform(comments).withColumn(
        "evidence", (raw_scores[1] - raw_scores[0]) / sqrt(size("terms") + 1)
    )


def _count_holdout_outcomes(examples: DataFrame) -> list:
    """Return (binned log odds, label, comment count) rows for the holdout set, scored by a model fit on the rest."""
    scored = _with_log_odds(
        examples.where("held_out"), _fit_naive_bayes(examples.where(~col("held_out")))
    )
    clipped = least(greatest("evidence", lit(-MAX_EVIDENCE)), lit(MAX_EVIDENCE))
    return sorted(
        scored.groupBy(rint(clipped / EVIDENCE_STEP) * EVIDENCE_STEP, "label")
        .sum("comments")
        .collect()
    )


def _calibrate(outcomes: np.ndarray, negative_rate: float) -> list[float]:
    """Fit the Platt scaling intercept and slope. Regularisation keeps them near the prior for small samples."""
    log_odds, labels, counts = outcomes.T
    design = np.column_stack([np.ones_like(log_odds), log_odds])
    prior = np.array([np.log(negative_rate / (1 - negative_rate)), 1.0])
    # The sigmoid's derivative is at most 1/4, which bounds the Hessian, so the updates never overshoot.
    inv_hessian_bound = np.linalg.inv(design.T * counts @ design / 4 + np.eye(2))
    coefficients = prior
    for _ in range(1_000):
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        coefficients = coefficients + inv_hessian_bound @ (
            design.T @ (counts * (labels - probabilities)) + prior - coefficients
        )
    return coefficients.tolist()
