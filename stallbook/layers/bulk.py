"""Bulk load Bronze from a database dump: CSV files of any size and column order, possibly with extra columns.

The daily load validates every record and quarantines invalid ones, which requires one task to hold an entire file. The
bulk load uses Spark's CSV file reader instead, which splits large files and fails on the first malformed record.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.functions import column_named
from stallbook.layers import bronze
from stallbook.operators.rows import row_counts
from stallbook.session import run_concurrently
from stallbook.sources.csv_records import (
    QUOTE_OPTIONS,
    cast_source_columns,
    null_if_missing,
)
from stallbook.sources.landing import list_files
from stallbook.sources.schemas import SOURCE_SCHEMAS
from stallbook.sources.warehouse import Warehouse

# Multiline CSV files are not splittable, so enable multiLine only for sources whose fields contain line breaks.
MULTILINE_SOURCES = ("order_reviews",)

_STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",
}


def bulk_load(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Overwrite Bronze from a dump of large, well-formed CSV files and return the row count per source."""
    files = list_files(spark, data_dir).dropna(subset="source_table")
    # Collects one path per file, which the driver holds anyway to plan the read.
    paths = files.select("source_table", "path").collect()
    if missing_sources := set(SOURCE_SCHEMAS) - {source for source, _ in paths}:
        raise FileNotFoundError(
            f"{data_dir} has no .csv file for {', '.join(sorted(missing_sources))}."
        )

    source_dfs = {
        name: read_dump(spark, name, [path for source, path in paths if source == name])
        for name in SOURCE_SCHEMAS
    }
    with Warehouse(spark, warehouse_dir).change() as tables:
        bronze.reset_tables(tables)
        for source, df in source_dfs.items():
            tables.create(f"bronze.{source}", df.schema)
        # Log the files so that streaming ingestion does not reload them. Per-file row counts are not recorded.
        tables.add(
            bronze.FILE_LOG,
            files.withColumn("accepted", lit(True)).to(tables.schema(bronze.FILE_LOG)),
        )
        run_concurrently(
            spark,
            [
                partial(bronze.add_rows, tables, source, df)
                for source, df in source_dfs.items()
            ],
        )
    return row_counts(
        {source: tables.read(f"bronze.{source}") for source in SOURCE_SCHEMAS},
        "source_table",
    )


def read_dump(spark: SparkSession, source: str, paths: list[str]) -> DataFrame:
    """Read the declared columns of `source`, then any extra columns as strings. All files must have the same header."""
    raw_df = spark.read.options(
        **_STRICT_CSV_OPTIONS, **QUOTE_OPTIONS, multiLine=source in MULTILINE_SOURCES
    ).csv(paths)
    cleaned_df = raw_df.select(
        *[
            null_if_missing(column_named(name)).alias(name.lower())
            for name in raw_df.columns
        ]
    )
    extra_columns = [
        column_named(name)
        for name in cleaned_df.columns
        if name not in SOURCE_SCHEMAS[source].names
    ]
    return cleaned_df.select(*cast_source_columns(source), *extra_columns)
