"""Merge a batch into a stored table, rewriting only the affected partitions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from stallbook.operators.joins import exclude_by_keys, filter_by_keys
from stallbook.operators.rows import union_all
from stallbook.operators.sizes import get_input_size_bytes
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import WarehouseTransaction

# Each append adds a folder to a partition. Beyond this many, reading them costs more than compacting them.
MAX_FOLDERS = 32
# Compaction also pays off once a table's patches exceed this fraction of its size.
MAX_PATCH_SHARE = 0.25


class RewriteResult(NamedTuple):
    """The rewritten partitions of a table and all the rows they now contain."""

    parts: list[str]
    rows: DataFrame


class UpsertResult(NamedTuple):
    """The rows an upsert replaced, the rows it wrote, and the partitions it rewrote."""

    before: DataFrame
    after: DataFrame
    rewrite: RewriteResult


def get_latest_records(
    df: DataFrame, key: str, version: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `version` per key, plus any extra `aggregates`. Null versions are oldest.

    This uses an aggregation rather than a window, so it also works on streams, and partial aggregation means each
    task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_columns), struct(*version)).alias("newest")
    return (
        df.groupBy(key).agg(latest, *aggregates).select("*", "newest.*").drop("newest")
    )


@contextmanager
def upsert(
    tables: WarehouseTransaction,
    name: str,
    updates: DataFrame,
    key: str,
    version: Sequence[str],
) -> Iterator[UpsertResult]:
    """Apply the latest update per key, replacing stored rows with an older `version` and inserting new keys.

    Stale or already applied updates cause no write. The result can be read inside the `with` block.
    """
    layout = tables.layout(name)
    target = tables.read(name)
    partition = layout.part()
    # Only the version and partition of each stored row are needed here.
    existing = filter_by_keys(target, updates, key).select(
        key, *version, layout.column, lit(True).alias("is_stored")
    )
    candidates = union_all(
        [existing, updates.select(*target.columns, lit(False).alias("is_stored"))]
    )
    old_partitions = collect_set(when(col("is_stored"), partition)).alias("old_parts")
    latest = get_latest_records(
        candidates, key, [*version, "is_stored"], old_partitions
    ).where(~col("is_stored"))
    with staged(latest) as changes:
        affected = changes.select(
            explode(array_append("old_parts", partition))
        ).distinct()
        # An update may move a row, so rewrite its old and new partitions. This collects one name per month or bucket.
        partitions = sorted(row[0] for row in affected.collect())
        old = tables.read(name, partitions)
        after = changes.select(*target.columns)
        merged = (
            tables.add(
                name,
                exclude_by_keys(old, after, key).unionByName(after),
                partitions,
                gather=False,
            )
            if partitions
            else old
        )
        yield UpsertResult(
            old.join(after, key, "semi"), after, RewriteResult(partitions, merged)
        )


def replace_rows(
    tables: WarehouseTransaction,
    name: str,
    key: str,
    outdated: DataFrame,
    fresh: DataFrame,
    salt_by: str | None = None,
) -> RewriteResult:
    """Delete the stored rows whose `key` appears in `outdated`, and insert `fresh`.

    `outdated` must include the table's partition column and cover every partition that `fresh` is written to. If the
    stored rows may be skewed, set `salt_by` to a column that varies within a key.
    """
    partitions = tables.parts_of(name, outdated)
    retained = exclude_by_keys(
        tables.read(name, partitions, hidden=True), outdated, key, salt_by
    )
    return RewriteResult(
        partitions,
        tables.add(name, retained.unionByName(fresh), partitions, gather=False),
    )


def patch_rows(
    tables: WarehouseTransaction,
    name: str,
    key: str,
    outdated: DataFrame,
    fresh: DataFrame,
) -> None:
    """Like `replace_rows`, but write only the delta. Existing patches are compacted first if too many or too large."""
    if patches := tables.patches(name):
        patch_bytes = get_input_size_bytes(
            tables.spark.read.schema(tables.schema(name)).parquet(*patches)
        )
        if len(
            patches
        ) >= MAX_FOLDERS or patch_bytes > MAX_PATCH_SHARE * get_input_size_bytes(
            tables.unpatched(name)
        ):
            compact_patches(tables, name)
    tables.patch(name, key, outdated, fresh)


def compact_patches(tables: WarehouseTransaction, name: str) -> None:
    """Rewrite a table with all of its patches applied."""
    tables.replace(name, tables.read(name, hidden=True), tables.layout(name))


def insert_new_rows(
    tables: WarehouseTransaction, name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Deduplicate `df`, then append and return the rows whose `key` is not yet in the table.

    Rows with the same key must be exact duplicates. They then share a partition, so no other partition is read.
    """
    existing = filter_by_keys(
        tables.read(name, _find_matching_partitions(tables, name, df)), df, key[0]
    )
    return tables.add(name, df.distinct().join(existing, list(key), "anti"))


def add_to_totals(
    tables: WarehouseTransaction,
    name: str,
    increments: DataFrame,
    measures: dict[str, Callable[[str], Column]],
) -> RewriteResult:
    """Merge `increments` into the stored totals, using each column's aggregate function from `measures`."""
    keys = [column for column in increments.columns if column not in measures]
    partitions = _find_matching_partitions(tables, name, increments)
    aggregates = [agg_fn(column).alias(column) for column, agg_fn in measures.items()]
    totals = (
        tables.read(name, partitions)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return RewriteResult(partitions, tables.add(name, totals, partitions))


def compact_fragmented_partitions(
    tables: WarehouseTransaction, name: str, max_folders: int
) -> list[str]:
    """Compact each partition with more than `max_folders` folders into one folder, and return those partitions."""
    if fragmented := [
        partition
        for partition in tables.parts(name)
        if len(tables.folders(name, [partition])) > max_folders
    ]:
        tables.add(
            name, tables.read(name, fragmented, hidden=True), replacing=fragmented
        )
    return fragmented


def _find_matching_partitions(
    tables: WarehouseTransaction, name: str, df: DataFrame
) -> list[str]:
    """Return the partitions that could hold rows matching `df`. Skip scanning `df` if the table has no data."""
    return tables.parts_of(name, df) if tables.folders(name) else []
