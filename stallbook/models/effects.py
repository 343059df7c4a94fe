"""Estimate each seller's delivery days, adjusted for destination state.

Days are modelled as the global mean plus a seller effect plus a state effect, fitted by ridge regression. Given the
state effects, a seller's effect is its shrunken mean residual. Substituting that back leaves a linear system in the
state effects alone. With few states, the system is built in one pass over the (seller, state) totals and solved
directly. With many, it is solved by conjugate gradient, keeping both states and sellers in DataFrames.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
)

from stallbook.operators.rows import collection_literal
from stallbook.sources.scratch import materialize

# Regularisation strength: each effect shrinks towards 0 as if it had this many extra orders of average duration.
PRIOR_ORDERS = 5
MAX_DIRECT_SOLVE_STATES = 256
# The solver has converged once every state's remaining correction is below this many days.
TOLERANCE_DAYS = 1e-9
MAX_ITERATIONS = 500

STATE_COLUMN = "customer_state"


def compute_adjusted_seller_days(
    orders_enriched: DataFrame, max_direct_states: int = MAX_DIRECT_SOLVE_STATES
) -> DataFrame:
    """Return the observation count and adjusted days per seller. Unknown days in the input must be null, not 0."""
    seller_state_totals = materialize(
        orders_enriched.where(
            (col("seller_id") != "") & col("days_to_deliver").isNotNull()
        )
        .select("order_id", "seller_id", STATE_COLUMN, "days_to_deliver")
        .distinct()
        .groupBy("seller_id", STATE_COLUMN)
        .agg(count("*").alias("orders"), F.sum("days_to_deliver").alias("days"))
    )
    agg_exprs = [F.sum("orders").alias("orders"), F.sum("days").alias("days")]
    states = sorted(
        seller_state_totals.groupBy(STATE_COLUMN)
        .agg(*agg_exprs)
        .head(max_direct_states + 1)
    )
    if len(states) <= max_direct_states:
        mean = sum(state.days for state in states) / max(
            sum(state.orders for state in states), 1
        )
        with_effects = seller_state_totals.withColumn(
            "effect", _solve_directly(seller_state_totals, states, mean)
        )
    else:
        global_totals = seller_state_totals.agg(*agg_exprs).first()
        mean = global_totals.days / global_totals.orders
        with_effects = seller_state_totals.join(
            _solve_conjugate_gradient(seller_state_totals, _excess_days(mean)),
            STATE_COLUMN,
        )
    residual_sum = F.sum(_excess_days(mean) - col("orders") * col("effect"))
    return with_effects.groupBy("seller_id").agg(
        F.sum("orders").alias("observations"),
        (mean + residual_sum / (F.sum("orders") + PRIOR_ORDERS)).alias("adjusted_days"),
    )


def _excess_days(mean: float) -> Column:
    """Return the total delivery days in excess of the mean for a (seller, state) pair."""
    return col("days") - col("orders") * mean


def _solve_directly(
    seller_state_totals: DataFrame, states: list[Row], mean: float
) -> Column:
    """Return each row's state effect, solving the normal equations on the driver with seller effects eliminated."""
    if not states:
        return lit(0.0)
    indices = range(len(states))
    state_index = (
        array_position(
            collection_literal(
                [state[STATE_COLUMN] for state in states], "array<string>"
            ),
            col(STATE_COLUMN),
        )
        - 1
    )
    sellers = (
        seller_state_totals.withColumn("state_no", state_index)
        .groupBy("seller_id")
        .agg(
            array(
                *[expr(f"sum(if(state_no = {i}, orders, 0))") for i in indices]
            ).alias("orders_to"),
            (F.sum("orders") + PRIOR_ORDERS).alias("weight"),
            F.sum(_excess_days(mean)).alias("excess"),
        )
    )
    seller_terms = (
        sellers.select("*", posexplode("orders_to").alias("state_no", "orders"))
        .where(col("orders") > 0)
        .withColumn("share", col("orders") / col("weight"))
        .groupBy("state_no")
        .agg(
            expr("sum(share * excess)"),
            *[expr(f"sum(share * orders_to[{i}])") for i in indices],
        )
    )
    seller_terms = np.array(sorted(seller_terms.collect()))
    orders, days = np.array(
        [(state.orders, state.days) for state in states], dtype=float
    ).T
    effects = np.linalg.solve(
        np.diag(orders + PRIOR_ORDERS) - seller_terms[:, 2:],
        days - orders * mean - seller_terms[:, 1],
    )
    return get(
        collection_literal(effects.tolist(), "array<double>"), state_index.cast("int")
    )


def _solve_conjugate_gradient(
    seller_state_totals: DataFrame, excess_days: Column
) -> DataFrame:
    """Solve for the state effects by conjugate gradient, preconditioned by each state's order count."""
    effect, residual, direction, matvec, scale = map(
        col, ("effect", "residual", "direction", "image", "scale")
    )
    states = materialize(
        _compute_state_residuals(seller_state_totals, excess_days).withColumnRenamed(
            "image", "residual"
        )
    ).withColumns({"effect": lit(0.0), "direction": residual / scale})
    for _ in range(MAX_ITERATIONS):
        days = col("orders") * direction
        with_matvec = _compute_state_residuals(
            seller_state_totals.join(states, STATE_COLUMN),
            days,
            "effect",
            "residual",
            "direction",
        )
        states = materialize(
            with_matvec.withColumn("image", matvec + PRIOR_ORDERS * direction)
        )
        stats = states.agg(
            F.max(F.abs(residual / scale)).alias("correction"),
            F.sum(residual * residual / scale).alias("size"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * matvec / scale).alias("overlap"),
            F.sum(matvec * matvec / scale).alias("image_size"),
        ).first()
        if (stats.correction or 0) < TOLERANCE_DAYS:
            return states.select(STATE_COLUMN, "effect")
        alpha = stats.size / stats.curvature
        beta = (alpha * stats.image_size - stats.overlap) / stats.curvature
        next_residual = residual - alpha * matvec
        states = states.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / scale + beta * direction,
            }
        )
    raise ArithmeticError(
        f"The state effects did not settle in {MAX_ITERATIONS} passes."
    )


def _compute_state_residuals(
    seller_state_totals: DataFrame, days: Column, *passthrough_cols: str
) -> DataFrame:
    """Subtract seller effects from `days` and sum the residuals per state into the `image` column."""
    seller_window = Window.partitionBy("seller_id")
    seller_effect = F.sum(days).over(seller_window) / (
        F.sum("orders").over(seller_window) + PRIOR_ORDERS
    )
    return (
        seller_state_totals.withColumn("left", days - col("orders") * seller_effect)
        .groupBy(STATE_COLUMN, *passthrough_cols)
        .agg(
            F.sum("left").alias("image"),
            (F.sum("orders") + PRIOR_ORDERS).alias("scale"),
        )
    )
