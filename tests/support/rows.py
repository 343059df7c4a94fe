"""Helpers for building rows and writing them as Parquet exports or CSV text. Omitted columns default to null."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.sources.exports import SCHEMAS

# Maps each export table name to its rows.
ShopData = dict[str, list[dict]]


def table(name: str, columns: str, *rows: tuple) -> ShopData:
    """Build a single-table dataset from space-separated column names and row tuples."""
    return {name: [dict(zip(columns.split(), row, strict=True)) for row in rows]}


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema)


def write_export(export_dir: Path, shop: ShopData, files: int = 1) -> str:
    """Write every export table as Parquet. Tables missing from `shop` are written empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            append_export_file(export_dir, name, shop.get(name, [])[file_index::files])
    return str(export_dir)


def append_export_file(export_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an exported table."""
    table_dir = Path(export_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / ".incomplete")
    (table_dir / ".incomplete").rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
    )


def header(source: str) -> str:
    return ",".join(SCHEMAS[f"raw_{source}"].names)


def to_csv_text(source: str, rows: list[dict], **csv_options) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, SCHEMAS[f"raw_{source}"].names, **csv_options)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def landing_files(*files: tuple[str, str]) -> ShopData:
    """Build the `landing_files` table from (source, content) pairs, with file IDs starting at 1."""
    rows = [
        (file_id, source, datetime(2025, 1, 1), content)
        for file_id, (source, content) in enumerate(files, start=1)
    ]
    return table("landing_files", "file_id source_table arrived_at content", *rows)
