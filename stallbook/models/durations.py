"""Predict delivery duration and late-delivery risk from features known at purchase time.

Both predictions share one model. A ridge regression predicts log delivery time from the route, season, parcel and
promised delivery time, and the effect of the order's slowest seller is added to it. The distribution of training
residuals then provides the uncertainty around that prediction.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    month,
    rint,
    sqrt,
    struct,
    when,
)

from stallbook.functions.money import sum_cents, to_amount
from stallbook.functions.times import SECONDS_PER_DAY, days_between, seconds_between
from stallbook.layers.silver import is_delivered, is_late, with_timestamps
from stallbook.models.ridge import fit_ridge
from stallbook.operators.joins import HotKeys, join_children, join_lookup
from stallbook.operators.rows import collection_literal
from stallbook.sources.scratch import materialize

ORDER_COLUMNS = (
    "order_id",
    "bought",
    "promised",
    "arrived",
    "customer_state",
    "customer_zip_code_prefix",
)
CATEGORICAL_FEATURES = ("seller_state", "customer_state", "month")
NUMERIC_FEATURES = (
    "log_promise",
    "within_state",
    "distance",
    "log_weight",
    "log_freight",
    "log_sellers",
)

# Regularisation strength: effects shrink towards 0 as if this many extra orders had zero effect.
TRAIT_PRIOR_ORDERS, SELLER_PRIOR_ORDERS = 3, 8
# Bin width of the residual histogram, and the number of bins on each side of 0.
ERROR_STEP, ERROR_STEPS = 0.005, 600


def build_purchase_facts(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return timestamps, locations, weight and freight per (order, seller) for delivered orders of known duration."""
    delivered_orders = with_timestamps(
        orders.where(is_delivered()), "bought", "promised", "arrived"
    )
    customers_with_state = customers.dropna(subset="customer_state")
    locations = _get_first_per_key(
        customers_with_state,
        "customer_id",
        "customer_state",
        "customer_zip_code_prefix",
    )
    orders_with_location = join_lookup(
        delivered_orders, locations, "customer_id", salt_by="order_id"
    ).dropna(subset=["bought", "arrived"])

    hot_keys = HotKeys(order_items, "order_id", "product_id", "seller_id")
    weights = products.select(
        "product_id", col("product_weight_g").cast("double").alias("weight")
    )
    parcels = (
        join_lookup(
            order_items, weights, "product_id", salt_by="order_id", keys_from=hot_keys
        )
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("weight").alias("weight"), sum_cents("freight_value").alias("freight")
        )
    )
    shipments = join_lookup(
        parcels,
        sellers.drop("seller_city"),
        "seller_id",
        salt_by="order_id",
        keys_from=hot_keys,
    )
    return join_children(
        orders_with_location.select(*ORDER_COLUMNS),
        shipments,
        "order_id",
        salt_by="seller_id",
        keys_from=hot_keys,
    )


def predict_delivery_days(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted delivery days for orders purchased on or after `cutoff`."""
    model = _Model.learn(facts, cutoff)
    # Actual durations are rounded down to whole days, which removes half a day on average.
    predicted_days = greatest(
        expm1(col("expected") + model.median_error()) - 0.5, lit(0.0)
    )
    return model.later_orders.select(
        "order_id", "days_to_deliver", predicted_days.alias("predicted_days")
    )


def predict_late_risk(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual late flag and its predicted probability for orders purchased on or after `cutoff`."""
    model = _Model.learn(facts.dropna(subset="promised"), cutoff)
    p_late = model.chance_of_error_above(col("log_promise") - col("expected"))
    return model.later_orders.select("order_id", "is_late", p_late.alias("p_late"))


@dataclass(frozen=True)
class _Model:
    """Post-cutoff orders with their predicted log days (`expected`), and a histogram of training residuals."""

    later_orders: DataFrame
    errors: np.ndarray

    @classmethod
    def learn(cls, facts: DataFrame, cutoff: date) -> "_Model":
        facts = materialize(facts)
        features = materialize(_build_features(facts, cutoff))
        is_train = col("learns")
        prediction = fit_ridge(
            features.where(is_train),
            "log_days",
            CATEGORICAL_FEATURES,
            NUMERIC_FEATURES,
            TRAIT_PRIOR_ORDERS,
        )
        scored = features.withColumn("prediction", prediction)
        orders = scored.join(
            materialize(_compute_worst_seller_effect(facts, scored)), "order_id", "left"
        ).withColumn("expected", col("prediction") + coalesce("seller_effect", lit(0)))

        histogram = np.zeros(2 * ERROR_STEPS + 1)
        bin_counts = (
            orders.where(is_train)
            .groupBy(_bucketize_error(col("log_days") - col("expected")))
            .count()
        )
        for bin_index, count in bin_counts.collect():
            histogram[bin_index] = count
        if not histogram.any():
            # Fall back to the promised delivery time when there is no training data.
            orders = features.withColumn("expected", coalesce("log_promise", lit(0.0)))
        return cls(orders.where(~is_train), histogram)

    def median_error(self) -> float:
        median_bin = (
            np.searchsorted(self.errors.cumsum(), self.errors.sum() / 2)
            if self.errors.any()
            else ERROR_STEPS
        )
        return float((median_bin - ERROR_STEPS) * ERROR_STEP)

    def chance_of_error_above(self, threshold: Column) -> Column:
        tail_counts = self.errors.sum() - self.errors.cumsum() + self.errors / 2
        probabilities = (tail_counts + 0.5) / (self.errors.sum() + 1)
        return get(
            collection_literal(probabilities.tolist(), "array<double>"),
            _bucketize_error(threshold),
        )


def _build_features(facts: DataFrame, cutoff: date) -> DataFrame:
    """Build labels and purchase-time features per order, excluding orders still in progress at `cutoff`."""
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    is_train = col("bought") < cutoff_ts
    to_zip, from_zip = (
        col(f"{side}_zip_code_prefix").try_cast("int")
        for side in ("customer", "seller")
    )
    distance = sqrt(F.abs(to_zip.cast("long") - from_zip))
    # Use the farthest seller, since an order is only complete once that parcel arrives.
    orders = facts.groupBy(*ORDER_COLUMNS).agg(
        F.max(distance).alias("distance"),
        max_by("seller_state", struct(distance, "seller_state")).alias("seller_state"),
        log(F.sum("weight")).alias("log_weight"),
        log(to_amount(F.sum("freight"))).alias("log_freight"),
        log(F.count("seller_id")).alias("log_sellers"),
    )
    return orders.where(~is_train | (col("arrived") < cutoff_ts)).select(
        "order_id",
        is_train.alias("learns"),
        days_between("bought", "arrived").alias("days_to_deliver"),
        is_late().alias("is_late"),
        _log_days_until("arrived").alias("log_days"),
        "seller_state",
        "customer_state",
        month("bought").cast("string").alias("month"),
        _log_days_until("promised").alias("log_promise"),
        (col("seller_state") == col("customer_state"))
        .cast("double")
        .alias("within_state"),
        "distance",
        "log_weight",
        "log_freight",
        "log_sellers",
    )


def _compute_worst_seller_effect(facts: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute `seller_effect` per order: the largest smoothed mean training residual among its sellers."""
    residual = when(col("learns"), col("log_days") - col("prediction"))
    order_sellers = facts.select("order_id", "seller_id").dropna()
    seller_residuals = join_lookup(
        order_sellers,
        scored.select("order_id", residual.alias("error")),
        "order_id",
        "inner",
        salt_by="seller_id",
    )
    seller_stats = materialize(
        seller_residuals.groupBy("seller_id").agg(
            F.sum("error").alias("sum"), F.count("error").alias("count")
        )
    )
    # Leave-one-out: exclude a training order's own residual, or its error would be underestimated.
    leave_one_out_sum = coalesce("sum", lit(0)) - coalesce("error", lit(0))
    effect = leave_one_out_sum / (
        col("count") - isnotnull("error").cast("int") + SELLER_PRIOR_ORDERS
    )
    joined = join_lookup(
        seller_residuals,
        seller_stats,
        "seller_id",
        "inner",
        salt_by="order_id",
        keys_from=order_sellers,
    )
    return joined.groupBy("order_id").agg(F.max(effect).alias("seller_effect"))


def _get_first_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min(struct(*columns)).alias("first"))
        .select(key, "first.*")
    )


def _log_days_until(timestamp_col: str) -> Column:
    days = greatest(
        seconds_between("bought", timestamp_col) / SECONDS_PER_DAY, lit(0.0)
    )
    return when(isnotnull(timestamp_col), log1p(days))


def _bucketize_error(error: Column) -> Column:
    bin_offset = least(
        greatest(rint(error / ERROR_STEP), lit(-ERROR_STEPS)), lit(ERROR_STEPS)
    )
    return bin_offset.cast("int") + ERROR_STEPS
