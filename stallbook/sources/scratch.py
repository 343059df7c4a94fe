"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A result that is read more than once, or that starts the next pass of a loop, is written as Parquet and read
back. Unlike a cache, it survives the loss of executors, and it gives the planner true sizes to choose joins by.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.files import OwnFolder, Storage

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a local temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stallbook-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Create a uniquely named directory under the shared directory."""
    parent = get_shared_dir(spark)
    return Storage(spark, parent).new_folder(
        parent, f"stallbook-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a temporary table that lasts until its `scratch_scope` or the application ends."""
    scratch_dir = new_folder(rows.sparkSession, "scratch")
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    else:
        scratch_dir.remove_at_exit()
    return _write_and_read(rows, rows.sparkSession, scratch_dir, ())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, so long-running jobs don't leak files.

    The table is read back through `spark`, which detaches a micro-batch from its streaming query's session.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield _write_and_read(rows, spark, scratch_dir, partition_by)
    finally:
        scratch_dir.remove()


def _write_and_read(
    rows: DataFrame,
    spark: SparkSession,
    scratch_dir: OwnFolder,
    partition_by: Sequence[str],
) -> DataFrame:
    path = f"{scratch_dir.path}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
