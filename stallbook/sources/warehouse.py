"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory in place leaves a partial table if the job fails. Instead, a job writes plain Parquet to
new directories, then commits a small JSON manifest listing the current directories of every table. Readers see the
snapshot from either before or after the job. Nothing is overwritten or deleted, so a rerun is always safe.
"""

import json
import logging
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallbook.functions import column_named
from stallbook.sources.files import Storage
from stallbook.sources.scratch import new_folder

log = logging.getLogger(__name__)

# Spark config key for the warehouse root, used when a job doesn't specify one.
ROOT_CONFIG_KEY = "spark.stallbook.warehouse"

PARTITION_COLUMN = "part"
# Partition values for an unpartitioned table and for rows without a valid month.
WHOLE_TABLE, NO_MONTH = "all", "none"
# Maximum number of upstream tasks whose rows are combined into one file of a monthly partition.
TASKS_PER_FILE = 32
# IDs make up most of the data, and Spark's default codec, snappy, barely compresses them.
COMPRESSION = "zstd"

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class PartitionSpec:
    """How a table is split into partitions that can be read and overwritten independently.

    If `buckets` is set, rows are hash-partitioned by `column`. Otherwise, they are partitioned by the month of
    `column` (a date, a timestamp or a string that starts with 'YYYY-MM').
    """

    column: str
    buckets: int | None = None

    def part(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.buckets:
            return pmod(xxhash64(self.column), lit(self.buckets)).cast("string")
        month = substring(col(self.column).cast("string"), 1, 7)
        return when(month.rlike(r"\A\d{4}-\d\d"), month).otherwise(NO_MONTH)


def hidden_column(column: Column, name: str) -> Column:
    """Mark a column as hidden: stored with its table, but excluded from reads unless requested."""
    return column.alias(name, metadata={"hidden": True})


class ConcurrentModificationError(RuntimeError):
    """Another job committed to one of the same tables first. No changes were applied; rerun the job."""


class WarehouseTransaction:
    """A warehouse snapshot plus the current job's uncommitted writes."""

    def __init__(self, warehouse: "Warehouse", manifest: dict):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self._storage = warehouse.storage
        self._tables = dict(manifest["tables"])
        self._progress = dict(manifest["progress"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def layout(self, name: str) -> PartitionSpec | None:
        spec = self._entry(name)["layout"]
        return PartitionSpec(**spec) if spec else None

    def parts(self, name: str) -> list[str]:
        return sorted(self._entry(name)["parts"])

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the Parquet directories of a table or the given partitions, excluding `patches`."""
        partition_dirs = self._entry(name)["parts"]
        selected = (
            partition_dirs
            if partitions is None
            else sorted(partition_dirs.keys() & partitions)
        )
        return [
            f"{self.root}/{rel_path}"
            for partition in selected
            for rel_path in partition_dirs[partition]
        ]

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        *,
        hidden: bool = False,
    ) -> DataFrame:
        """Read a table or the given partitions. The result is a snapshot, unaffected by later changes.

        If `hidden` is true, include the columns marked with `hidden_column`.
        """
        excluded_cols = [
            field.name
            for field in self.schema(name)
            if field.metadata.get("hidden") and not hidden
        ]
        base_df = self.unpatched(name, partitions)
        if not self.patches(name):
            return base_df.drop(*excluded_cols) if excluded_cols else base_df
        key = self._entry(name)["patched_by"]
        changes = self._read(
            self.schema(name).add("patch_no", "long").add("removes", "boolean"),
            self.patches(name),
        )
        deletes = (
            changes.where("removes")
            .groupBy(key)
            .agg(F.max("patch_no"))
            .toDF("removed_key", "removed_by")
        )
        versions = base_df.withColumn("patch_no", lit(0)).unionByName(
            changes.where("NOT removes").drop("removes")
        )
        is_outdated = (col(key) == col("removed_key")) & (
            col("patch_no") < col("removed_by")
        )
        return versions.join(deletes, is_outdated, "anti").drop(
            "patch_no", *excluded_cols
        )

    def unpatched(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self._read(self.schema(name), self.folders(name, partitions))

    def patches(self, name: str) -> list[str]:
        """Return the directories written by `patch` since the table was last replaced."""
        return [
            f"{self.root}/{rel_path}"
            for rel_path in self._entry(name).get("patches", [])
        ]

    def parts_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the table partitions that `df` touches. The result is bounded by the number of months or buckets."""
        spec = self.layout(name)
        if spec is None:
            return [WHOLE_TABLE]
        return sorted(row[0] for row in df.select(spec.part()).distinct().collect())

    def create(
        self, name: str, schema: StructType | str, spec: PartitionSpec | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._set(
            name,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
            spec,
            {},
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        spec: PartitionSpec | None = None,
        *,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows.

        If `gather` is false, each task writes one file per month in its data, which avoids a full shuffle.
        """
        new_dirs = self._write(name, df, spec, gather)
        self._set(
            name,
            df.schema,
            spec,
            {partition: [rel_path] for partition, rel_path in new_dirs.items()},
        )
        return self.read(name)

    def add(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[str] = (),
        *,
        gather: bool = True,
    ) -> DataFrame:
        """Append `df` to a table, overwriting the partitions in `replacing`, and return the newly stored rows.

        Both `df` and the result include the table's hidden columns. For `gather`, see `replace`.
        """
        schema = self.schema(name)
        spec = self.layout(name)
        new_dirs = self._write(
            name, df.select(*map(column_named, schema.names)), spec, gather
        )
        partitions = {
            partition: dirs
            for partition, dirs in self._entry(name)["parts"].items()
            if partition not in replacing
        }
        partitions |= {
            partition: [*partitions.get(partition, []), rel_path]
            for partition, rel_path in new_dirs.items()
        }
        self._set(name, schema, spec, partitions)
        return self._read(
            schema, [f"{self.root}/{rel_path}" for rel_path in new_dirs.values()]
        )

    def patch(
        self, name: str, key: str, outdated: DataFrame, replacements: DataFrame
    ) -> None:
        """Write a merge-on-read patch that deletes rows whose `key` is in `outdated` and inserts `replacements`."""
        entry = self._entry(name)
        patch_no = lit(len(self.patches(name)) + 1).cast("long")
        inserts = replacements.select(*self.schema(name).names)
        deletes = outdated.select(key).to(self.schema(name))
        changes = inserts.withColumn("removes", lit(False)).union(
            deletes.withColumn("removes", lit(True))
        )
        patch_dir = self._write(name, changes.withColumn("patch_no", patch_no), None)[
            WHOLE_TABLE
        ]
        self._tables[name] = entry | {
            "patched_by": key,
            "patches": [*entry.get("patches", []), patch_dir],
        }

    def progress(self, job: str) -> Any:
        """Return the last progress recorded for `job`, or None."""
        return self._progress.get(job)

    def record_progress(self, job: str, value: Any) -> None:
        """Record progress for `job`. It is committed atomically with the tables, so the two stay consistent."""
        self._progress[job] = value

    def listing(self) -> dict:
        return {"tables": self._tables, "progress": self._progress}

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(
                f"No table {name} in {self.root}; run the job that builds it first."
            )
        return self._tables[name]

    def _set(
        self,
        name: str,
        schema: StructType,
        spec: PartitionSpec | None,
        partitions: dict[str, list[str]],
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        self._tables[name] = {
            "schema": schema_json,
            "layout": spec and asdict(spec),
            "parts": partitions,
        }

    def _read(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            # The optimizer recognizes this as an empty relation and prunes the joins and unions that use it.
            return self.spark.range(0).select().to(schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, name: str, df: DataFrame, spec: PartitionSpec | None, gather: bool = True
    ) -> dict[str, str]:
        """Write `df` to a new directory and return each partition's path relative to the warehouse root."""
        rel_path = f"{name.replace('.', '/')}/{uuid.uuid4().hex}"
        path = f"{self.root}/{rel_path}"
        if spec is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {WHOLE_TABLE: rel_path}
        df = df.withColumn(PARTITION_COLUMN, spec.part())
        if gather or spec.buckets:
            # Rebalance to avoid small files. Unlike buckets, months can be heavily skewed, so split them by file_no.
            file_no = (
                lit(0) if spec.buckets else floor(spark_partition_id() / TASKS_PER_FILE)
            )
            df = (
                df.withColumn("file_no", file_no)
                .hint("rebalance", PARTITION_COLUMN, "file_no")
                .drop("file_no")
            )
        df.write.partitionBy(PARTITION_COLUMN).parquet(path, compression=COMPRESSION)
        dir_names = self._storage.names(f"{path}/{PARTITION_COLUMN}=*")
        return {
            dir_name.removeprefix(f"{PARTITION_COLUMN}="): f"{rel_path}/{dir_name}"
            for dir_name in dir_names
        }


class Warehouse:
    """A directory of tables named `<layer>.<table>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.storage = Storage(spark, self.root)
        latest_file = self.storage.last_name(f"{self.root}/_published/*.json")
        self._seen = int(latest_file.removesuffix(".json")) if latest_file else 0

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root` or the configured root. If neither is set, create one in the shared directory."""
        root = root or spark.conf.get(ROOT_CONFIG_KEY, None)
        if root is None:
            root = new_folder(spark, "warehouse").path
            log.info("No warehouse was named, so the tables go to %s", root)
        return cls(spark, root)

    def tables(self) -> WarehouseTransaction:
        """Return the latest committed snapshot."""
        return WarehouseTransaction(self, self._latest())

    def read(self, name: str) -> DataFrame:
        return self.tables().read(name)

    def written(self, name: str) -> Iterator[str]:
        """Yield all data directories of a table: current, superseded and orphaned by failed jobs."""
        table_dir = f"{self.root}/{name.replace('.', '/')}"
        for write_id in self.storage.names(f"{table_dir}/*"):
            partitions = self.storage.names(
                f"{table_dir}/{write_id}/{PARTITION_COLUMN}=*"
            )
            yield from [
                f"{table_dir}/{write_id}/{partition}" for partition in partitions
            ] or [f"{table_dir}/{write_id}"]

    @contextmanager
    def change(self) -> Iterator[WarehouseTransaction]:
        """Open a transaction and commit its writes atomically on exit. If the block raises, nothing is committed."""
        base_manifest = self._latest()
        tables = WarehouseTransaction(self, base_manifest)
        yield tables
        if tables.listing() != {
            "tables": base_manifest["tables"],
            "progress": base_manifest["progress"],
        }:
            self._publish(base_manifest, tables.listing())

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:012d}.json"

    def _latest(self) -> dict:
        version = self._seen
        while self.storage.exists(self._listing_path(version + 1)):
            version += 1
        self._seen = version
        if version == 0:
            return {"number": 0, "tables": {}, "progress": {}}
        return json.loads(self.storage.read_text(self._listing_path(version)))

    def _publish(self, base_manifest: dict, updated_manifest: dict) -> None:
        """Commit this job's changes on top of the latest manifest, which concurrent jobs may have advanced."""
        temp_path = f"{self.root}/_published/{uuid.uuid4().hex}.draft"
        with _publish_lock:
            manifest = self._latest()
            for section, entries in updated_manifest.items():
                for name, entry in entries.items():
                    if entry == base_manifest[section].get(name):
                        continue
                    if manifest[section].get(name) != base_manifest[section].get(name):
                        raise ConcurrentModificationError(
                            f"{name} was changed while this job ran."
                        )
                    manifest[section][name] = entry
            manifest["number"] += 1
            self.storage.write_text(temp_path, json.dumps(manifest))
            if not self.storage.rename_if_free(
                temp_path, self._listing_path(manifest["number"])
            ):
                raise ConcurrentModificationError(
                    "Another job published at the same moment."
                )
