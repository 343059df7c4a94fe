"""Topic modelling for customer complaints.

A topic is a set of co-occurring words. Comments are too short for per-document topic models, so topics are extracted
by non-negative matrix factorisation (NMF) of the word covariance matrix, which takes one pass over the comments. See
Yan, Guo, Liu, Cheng and Wang, "Learning topics in short texts by non-negative matrix factorization on term correlation
matrix" (SDM 2013).

Words are hashed into a fixed number of buckets, so the matrix doesn't grow with the vocabulary. The NMF factors only
provide an initial topic assignment. Per-word weights are then computed in Spark and determine the final assignment.
"""

from itertools import groupby

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sqrt,
    struct,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from stallbook.functions.text import ACCENTED, UNACCENTED, or_blank, tokenize_unaccented
from stallbook.functions.times import to_year_month, parse_timestamp
from stallbook.operators.joins import join_lookup, filter_by_keys
from stallbook.operators.rows import (
    collection_literal,
    top_n_per_group,
    create_literal_df,
)
from stallbook.reports.grains import has_low_score, has_valid_score
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.scratch import materialize

MESSAGE_COLUMN = "review_comment_message"

# Vocabulary thresholds: the minimum number of complaints containing a word, and the minimum ratio of its frequency
# in complaints to its frequency in other comments.
MIN_COMPLAINTS, MIN_LIFT = 3, 1.5
NUM_FEATURES = 2_048
# Keep only correlations at least this many standard errors above 0.
MIN_SIGNIFICANCE = 2.5
# A topic is labelled with up to this many top words, each above this fraction of the highest weight.
MAX_THEME_WORDS, MIN_WEIGHT_SHARE = 8, 0.3
NMF_ITERATIONS = 300


def summarize_complaint_topics(
    order_reviews: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products_clean: DataFrame,
    num_topics: int = 16,
) -> DataFrame:
    """Count complaints by topic, purchase month and category, with each topic's share of its month and category.

    A complaint is a comment with a score of 1 or 2. It is assigned to the topic with the highest total word weight,
    or to topic 0 if none of its words has a weight, and is counted once for each category in its order.
    """
    comments = materialize(
        order_reviews.where(has_valid_score() & col(MESSAGE_COLUMN).isNotNull())
        .select(
            "review_id",
            "order_id",
            has_low_score().alias("is_complaint"),
            MESSAGE_COLUMN,
        )
        .distinct()
        .select(
            "order_id",
            "is_complaint",
            array_distinct(tokenize_unaccented(MESSAGE_COLUMN)).alias("words"),
        )
        .withColumn("comment_no", monotonically_increasing_id())
    )
    weights = fit_word_weights(comments, num_topics)
    complaints = (
        comments.where("is_complaint")
        .join(
            _assign_topics(comments.where("is_complaint"), weights),
            "comment_no",
            "left",
        )
        .groupBy("order_id", coalesce("topic", lit(0)).alias("topic"))
        .count()
    )
    top_words = get_top_words(weights)
    months = orders.select(
        "order_id",
        to_year_month(parse_timestamp("order_purchase_timestamp")).alias("year_month"),
    )
    items = filter_by_keys(order_items, comments.where("is_complaint"), "order_id")
    categories = (
        join_lookup(
            items,
            products_clean,
            "product_id",
            salt_by="order_id",
            keys_from=order_items,
        )
        .select("order_id", or_blank(CATEGORY_COLUMN).alias(CATEGORY_COLUMN))
        .distinct()
    )
    topic_counts = (
        complaints.join(months, "order_id", "left")
        .join(categories, "order_id", "left")
        .fillna("")
        .groupBy("topic", "year_month", CATEGORY_COLUMN)
        .agg(F.sum("count").alias("comments"))
    )
    return topic_counts.select(
        "topic",
        get(
            lit(
                [", ".join(top_words.get(topic, [])) for topic in range(num_topics + 1)]
            ),
            "topic",
        ).alias("top_terms"),
        "year_month",
        CATEGORY_COLUMN,
        "comments",
        (
            col("comments")
            / F.sum("comments").over(Window.partitionBy("year_month", CATEGORY_COLUMN))
        ).alias("share"),
    )


def fit_word_weights(comments: DataFrame, num_topics: int, seed: int = 0) -> DataFrame:
    """Return (`word`, `topic`, `weight`) rows fitted on `comment_no`, `is_complaint` and distinct `words`.

    Topics are numbered from 1, strongest first. A weight measures how much more often the word occurs in the topic's
    complaints than in other complaints.
    """
    vocabulary = materialize(_find_complaint_words(comments))
    tokens = _explode_words(comments.where("is_complaint"))
    bucket = when(
        col("is_typical"), pmod(xxhash64("word"), lit(NUM_FEATURES)).cast("string")
    )
    complaints = materialize(
        join_lookup(
            tokens,
            vocabulary.withColumn("is_typical", lit(True)),
            "word",
            salt_by="comment_no",
        )
        .groupBy("comment_no")
        .agg(
            collect_list(expr("if(is_typical, word, NULL)")).alias("words"),
            collect_set(bucket).alias("slots"),
        )
    )
    buckets = sorted(
        bucket_id
        for (bucket_id,) in complaints.select(explode("slots")).distinct().collect()
    )
    if not buckets:
        return create_literal_df(
            comments.sparkSession, [], "word string, topic int, weight double"
        )

    factors = collection_literal(
        dict(zip(buckets, _fit_topic_factors(complaints, buckets, num_topics, seed))),
        "map<string, array<double>>",
    )
    scores = aggregate(
        "slots",
        lit([0.0] * num_topics),
        lambda acc, bucket_id: zip_with(acc, factors[bucket_id], try_add),
    )
    topic = array_position("scores", nullif(array_max("scores"), lit(0.0))).cast("int")
    return materialize(
        _compute_topic_contrasts(
            complaints.withColumn("scores", scores).select(
                topic.alias("topic"), "words"
            )
        )
    )


def get_top_words(weights: DataFrame) -> dict[int, list[str]]:
    """Return the highest-weighted words for each topic."""
    order_by = [F.round("weight", 9).desc(), "word"]
    ranked = top_n_per_group(
        weights, ["topic"], order_by, MAX_THEME_WORDS, "place"
    ).orderBy("topic", "place")
    top_words = {}
    for topic, rows in groupby(ranked.collect(), key=lambda row: row.topic):
        first, *rest = rows
        top_words[topic] = [first.word] + [
            row.word for row in rest if row.weight > MIN_WEIGHT_SHARE * first.weight
        ]
    return top_words


def _explode_words(comments: DataFrame) -> DataFrame:
    return comments.select("comment_no", explode("words").alias("word"))


def _find_complaint_words(comments: DataFrame) -> DataFrame:
    """Return the words that are overrepresented in complaints, excluding stop words."""
    count_exprs = [
        count_if("is_complaint").alias("complaints"),
        count_if(~col("is_complaint")).alias("others"),
    ]
    complaint_count, other_count = comments.agg(*count_exprs).first()
    accent_map = str.maketrans(ACCENTED, UNACCENTED)
    stop_words = [
        word.translate(accent_map)
        for word in StopWordsRemover.loadDefaultStopWords("portuguese")
    ]
    return (
        comments.select("is_complaint", explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
        .where(
            (col("complaints") >= MIN_COMPLAINTS)
            & ~col("word").rlike(f"^(?:{'|'.join(stop_words)})$")
        )
        .where(
            col("complaints") * float(other_count)
            >= col("others") * (MIN_LIFT * complaint_count)
        )
        .select("word")
    )


def _fit_topic_factors(
    complaints: DataFrame, buckets: list[str], num_topics: int, seed: int
) -> list[list[float]]:
    """Return the topic weights of each hash bucket, L2-normalised per topic."""
    vectorized = CountVectorizerModel.from_vocabulary(
        buckets, inputCol="slots", outputCol="flags"
    ).transform(complaints)
    count, stddev = vectorized.select(
        Summarizer.metrics("count", "std").summary(col("flags"))
    ).first()[0]
    correlation = np.nan_to_num(
        Correlation.corr(vectorized, "flags").first()[0].toArray()
    )
    correlation[correlation < MIN_SIGNIFICANCE / np.sqrt(count)] = 0
    # With its full variance on the diagonal, a frequent but uncorrelated word would form its own topic.
    np.fill_diagonal(correlation, 0)
    np.fill_diagonal(correlation, correlation.max(axis=1))

    factors = _factorise(
        correlation**2 * np.outer(stddev.toArray(), stddev.toArray()), num_topics, seed
    )
    factors[factors < factors.max(axis=1, keepdims=True)] = 0
    norms = np.linalg.norm(factors, axis=0)
    return (factors / norms.clip(1e-15))[:, np.argsort(-norms)].round(9).tolist()


def _compute_topic_contrasts(assigned_complaints: DataFrame) -> DataFrame:
    """Weight words by in-topic minus out-of-topic relative document frequency, L2-normalised per topic."""
    topic_sizes = dict(assigned_complaints.fillna(0).groupBy("topic").count().collect())
    topic_size = get(
        collection_literal(
            [topic_sizes.get(topic, 0) for topic in range(max(topic_sizes) + 1)],
            "array<long>",
        ),
        "topic",
    )
    word_counts = (
        assigned_complaints.select("topic", explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    # Window partitions stay small: each word has at most one row per topic.
    out_of_topic_count = F.sum("count").over(Window.partitionBy("word")) - col("count")
    contrast = col("count") / topic_size - out_of_topic_count / greatest(
        sum(topic_sizes.values()) - topic_size, lit(1)
    )
    positive_weights = materialize(
        word_counts.select("word", "topic", contrast.alias("weight")).where(
            "weight > 0"
        )
    )
    norms = positive_weights.groupBy("topic").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    return positive_weights.join(broadcast(norms), "topic").selectExpr(
        "word", "topic", "weight / length AS weight"
    )


def _factorise(covariance: np.ndarray, num_topics: int, seed: int) -> np.ndarray:
    """Run symmetric NMF to find a non-negative words-by-topics matrix W where W @ W.T approximates `covariance`."""
    weights = np.random.default_rng(seed).random(
        (len(covariance), num_topics)
    ) * np.sqrt(covariance.mean() / num_topics)
    for _ in range(NMF_ITERATIONS):
        weights *= 0.5 + 0.5 * (covariance @ weights) / (
            weights @ (weights.T @ weights) + 1e-15
        )
    return weights


def _assign_topics(complaints: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the top-scoring `topic` per `comment_no` that has a weighted word. Ties go to the stronger topic."""
    weighted_words = join_lookup(
        _explode_words(complaints), weights, "word", "inner", salt_by="comment_no"
    )
    scores = weighted_words.groupBy("comment_no", "topic").agg(
        F.round(F.sum("weight"), 9).alias("score")
    )
    return scores.groupBy("comment_no").agg(
        min_by("topic", struct(-col("score"), "topic")).alias("topic")
    )
