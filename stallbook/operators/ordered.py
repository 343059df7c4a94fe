"""Running totals, lag/lead and exact quantiles over ordered groups of any size.

A window function processes each group in a single task. Here the rows are first range-partitioned by group and sort
order into evenly sized slices. Windows then run within a slice, and values from a group's other slices come from a
summary. Only the first and last group of a slice can cross a slice boundary, so that summary has at most two rows
per slice and is safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from stallbook.operators.joins import join_nulls_equal
from stallbook.sources.scratch import materialize

SLICE_COLUMN = "slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending by the `order` columns, which must be unique within a group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    large_groups: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        large_groups: bool = True,
    ) -> "OrderedGroups":
        """Group and order `df`. If no group is large, `large_groups=False` skips slicing and uses plain windows."""
        if large_groups:
            # Range boundaries come from a sample, so materialize the slices to keep them stable across reads.
            df = materialize(
                df.repartitionByRange(*group_by, *order_by).withColumn(
                    SLICE_COLUMN, spark_partition_id()
                )
            )
        return cls(df, group_by, order_by, large_groups)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_totals(self, **values: Column) -> "OrderedGroups":
        """For each integer value, add an inclusive running total `<name>_so_far` and a group total `<name>_total`."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        following_slices = self._across_slices().rowsBetween(
            1, Window.unboundedFollowing
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carried, added = {}, {}
        for name, value in values.items():
            preceding_col = f"{name}_earlier"
            following_col = f"{name}_later"
            carried[preceding_col] = F.sum(name).over(preceding_slices)
            carried[following_col] = F.sum(name).over(following_slices)
            preceding_sum = coalesce(preceding_col, lit(0))
            following_sum = coalesce(following_col, lit(0))
            added[f"{name}_so_far"] = preceding_sum + F.sum(value).over(running_window)
            added[f"{name}_total"] = (
                preceding_sum + F.sum(value).over(slice_window) + following_sum
            )
        return self._extend(
            {name: F.sum(value) for name, value in values.items()}, carried, added
        )

    def with_previous(self, name: str, column: str) -> "OrderedGroups":
        """Add the previous row's value of `column`, which must have no nulls; null on a group's first row."""
        return self._with_neighbour(name, column, lag, max_by)

    def with_next(self, name: str, column: str) -> "OrderedGroups":
        """Add the next row's value of `column`, which must have no nulls; null on a group's last row."""
        return self._with_neighbour(name, column, lead, min_by)

    def _with_neighbour(
        self, name: str, column: str, offset_fn: Callable, boundary_fn: Callable
    ) -> "OrderedGroups":
        return self._extend(
            summary={"border": boundary_fn(column, struct(*self.order))},
            carried={"beyond_border": offset_fn("border").over(self._across_slices())},
            added={
                name: coalesce(
                    offset_fn(column).over(self._within_slice()), "beyond_border"
                )
            },
        )

    def _extend(self, summary: dict, carried: dict, added: dict) -> "OrderedGroups":
        """Aggregate `summary` per slice and group, compute `carried` across slices, then derive the `added` columns."""
        if self.large_groups:
            keys = [SLICE_COLUMN, *self.group]
            per_slice = self.sliced.groupBy(*keys).agg(
                *[value.alias(name) for name, value in summary.items()]
            )
            cross_slice = (
                per_slice.withColumns(carried)
                .select(*keys, *carried)
                .dropna("all", subset=list(carried))
            )
            joined = join_nulls_equal(self.sliced, broadcast(cross_slice), keys, "left")
        else:
            joined = self.sliced.withColumns(dict.fromkeys(carried, lit(None)))
        return replace(self, sliced=joined.withColumns(added).drop(*carried))

    def _within_slice(self) -> WindowSpec:
        keys = [SLICE_COLUMN, *self.group] if self.large_groups else self.group
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)


def compute_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    ranks: dict[str, Callable[[Column], Column]],
    large_groups: bool = True,
) -> DataFrame:
    """Compute exact order statistics of the non-null values of `column` per group, with their count as `value_count`.

    `ranks` maps each output column to a function that takes that count and returns a 1-based ascending rank.
    """
    histogram = df.where(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative = (
        OrderedGroups.of(histogram, group_by, [column], large_groups)
        .with_totals(seen=col("count"))
        .rows
    )
    running_count = col("seen_so_far")
    total = col("seen_total")
    return cumulative.groupBy(*group_by).agg(
        F.max(total).alias("value_count"),
        *[
            F.min(when(running_count >= rank_fn(total), col(column))).alias(name)
            for name, rank_fn in ranks.items()
        ],
    )


def ceil_rank_at(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a function that computes the rank `ceil(count * numerator / denominator)` in exact integer arithmetic."""
    return lambda count: call_function(
        "div", count * numerator + (denominator - 1), lit(denominator)
    )
