"""Ridge regression on categorical and numeric features that returns the fitted model as a column expression.

The normal equations only need sums of products for each combination of categorical values. A single hash aggregation
computes them, so no per-row feature vector is built for training or inference.

Feature hashing supports categorical features of any cardinality. Each value maps to two of a fixed number of buckets,
and its effect is the sum of their weights. This bounds the system size, and two values share an effect only if they
collide in both buckets.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from stallbook.operators.rows import collection_literal

SLOTS, SLOTS_PER_VALUE = 2_048, 2


def fit_ridge(
    df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    prior_rows: float,
) -> Column:
    """Regress `label_col` on the string `categorical_cols` and the `numeric_cols`, and return the prediction column.

    Each effect shrinks towards 0 as if `prior_rows` extra rows had zero effect. If `df` is empty, the prediction is 0.
    `df` is scanned twice, so it should be materialized.
    """
    hashes = [
        xxhash64(lit(f"{name} {i}"), name)
        for name in categorical_cols
        for i in range(SLOTS_PER_VALUE)
    ]
    buckets = [pmod(hashed, lit(SLOTS)).cast("int") for hashed in hashes]
    scaled_features = _standardise_features(df, numeric_cols)
    gram = _compute_gram_matrix(
        df, buckets, [lit(1.0), *scaled_features, col(label_col)]
    )

    penalty = np.array(
        [prior_rows * SLOTS_PER_VALUE] * SLOTS
        + [1e-9]
        + [prior_rows] * len(numeric_cols)
    )
    weights = np.zeros(len(penalty))
    active = np.flatnonzero(gram.diagonal()[:-1])
    weights[active] = np.linalg.solve(
        gram[np.ix_(active, active)] + np.diag(penalty[active]), gram[active, -1]
    )

    effects, (intercept, *slopes) = (
        collection_literal(weights[:SLOTS].tolist(), "array<double>"),
        weights[SLOTS:].tolist(),
    )
    terms = [get(effects, bucket) for bucket in buckets] + [
        feature * slope for feature, slope in zip(scaled_features, slopes)
    ]
    return reduce(add, terms, lit(intercept))


def _standardise_features(df: DataFrame, numeric_cols: Sequence[str]) -> list[Column]:
    """Return z-score expressions, imputing nulls with the mean and clipping values to the training range."""
    stats = df.agg(
        *[array(avg(x), stddev_pop(x), F.min(x), F.max(x)) for x in numeric_cols]
    ).first()
    return [
        (
            (least(greatest(coalesce(x, lit(mean)), lit(low)), lit(high)) - mean)
            / stddev
            if stddev
            else lit(0.0)
        )
        for x, (mean, stddev, low, high) in zip(numeric_cols, stats)
    ]


def _compute_gram_matrix(
    df: DataFrame, buckets: list[Column], values: list[Column]
) -> np.ndarray:
    """Compute X^T X, where X has one column per hash bucket followed by `values`, the first being the constant 1."""
    bucket_cols = [f"slot_{index}" for index in range(len(buckets))]
    value_cols = [f"value_{index}" for index in range(len(values))]
    products = [
        expr(f"sum({a} * {b}) AS {a}_{b}")
        for a, b in combinations_with_replacement(value_cols, 2)
    ]
    group_sums = (
        df.select(*buckets, *values)
        .toDF(*bucket_cols, *value_cols)
        .groupBy(*bucket_cols)
        .agg(*products)
    )

    # Within a group, the indicator columns of its buckets equal the constant 1, and all other indicators are 0.
    terms = [(key, value_cols[0]) for key in bucket_cols] + [
        (SLOTS + index, name) for index, name in enumerate(value_cols)
    ]
    # Only half of the symmetric matrix is built and then added to its transpose, so self-products are halved.
    entries = ", ".join(
        f"struct({i} AS i, {j} AS j, {a}_{b} / {1 + (i == j)} AS product)"
        for (i, a), (j, b) in combinations_with_replacement(terms, 2)
    )
    entry_sums = (
        group_sums.selectExpr(f"inline(array({entries}))")
        .groupBy("i", "j")
        .sum("product")
        .toArrow()
    )
    half_gram = np.zeros((SLOTS + len(values),) * 2)
    half_gram[entry_sums[0].to_numpy(), entry_sums[1].to_numpy()] = entry_sums[
        2
    ].to_numpy()
    return half_gram + half_gram.T
