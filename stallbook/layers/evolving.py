"""Bronze ingestion with schema evolution: load files with added or reordered columns, preserving undeclared ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, isnotnull, when
from pyspark.sql.types import StructField, StructType

from stallbook.functions import column_named
from stallbook.functions.money import sum_or_zero
from stallbook.layers import bronze
from stallbook.operators.rows import (
    explode_records,
    create_literal_df,
    record,
    union_all,
)
from stallbook.session import run_concurrently
from stallbook.sources.csv_records import (
    HEADER,
    LOADED,
    split_records_by_header,
    cast_field,
)
from stallbook.sources.schemas import AMOUNT, SOURCE_SCHEMAS, TEXT, WHOLE
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import WarehouseTransaction

INFERRED_TYPE_MAP = {"NUMBER": WHOLE, "FLOAT": AMOUNT, "VARCHAR": TEXT}


def load(tables: WarehouseTransaction, files: DataFrame) -> None:
    """Overwrite all Bronze tables with the contents of `files`, parsing each file by its own header.

    An undeclared column has its type inferred from its values, and is null for rows from files that lack it.
    """
    bronze.reset_tables(tables)
    partition_key = when(col("verdict") == LOADED, col("source_table")).otherwise(
        "not_loaded"
    )
    with staged(
        split_records_by_header(files).withColumn("share", partition_key),
        partition_by=["share"],
    ) as records:
        undeclared_fields = _infer_undeclared_fields(records)

        def load_source(source: str) -> None:
            schema = StructType([*SOURCE_SCHEMAS[source], *undeclared_fields[source]])
            tables.create(f"bronze.{source}", schema)
            columns = [
                cast_field(field, col("fields")[field.name]).alias(field.name)
                for field in schema
            ]
            bronze.add_rows(
                tables, source, records.where(col("share") == source).select(*columns)
            )

        tasks = [
            partial(tables.add, bronze.FILE_LOG, bronze.file_log(records)),
            partial(
                tables.add,
                bronze.QUARANTINE,
                bronze.quarantine(records.where(col("share") == "not_loaded")),
            ),
            *[partial(load_source, source) for source in SOURCE_SCHEMAS],
        ]
        run_concurrently(tables.spark, tasks)


def describe_columns(tables: WarehouseTransaction) -> DataFrame:
    """Profile each column of the eight Bronze source tables: its type and its total, non-null and distinct counts."""
    type_names = {data_type: name for name, data_type in INFERRED_TYPE_MAP.items()}
    metadata, unpivoted_dfs = [], []
    for source, declared_schema in SOURCE_SCHEMAS.items():
        df = tables.read(f"bronze.{source}")
        value_structs = []
        for field in df.schema:
            # Adding 0 normalizes -0.0 to 0.0; otherwise they would cast to different strings.
            value = (
                column_named(field.name)
                if field.dataType == TEXT
                else column_named(field.name) + 0
            )
            value_structs.append(
                record(column_no=len(metadata), value=value.cast("string"))
            )
            attributes = {
                "is_declared": field.name in declared_schema.names,
                "stored_type": type_names[field.dataType],
            }
            metadata.append(
                {
                    "column_no": len(metadata),
                    "source_table": source,
                    "column_name": field.name.upper(),
                    **attributes,
                }
            )
        unpivoted_dfs.append(df.select(explode_records(*value_structs)))

    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_or_zero(when(isnotnull("value"), col("count"))).alias("filled_rows"),
            count("value").alias("distinct_values"),
        )
    )
    schema = "column_no int, source_table string, column_name string, is_declared boolean, stored_type string"
    return (
        create_literal_df(tables.spark, metadata, schema)
        .join(stats_df, "column_no", "left")
        .fillna(0)
        .drop("column_no")
    )


def _infer_undeclared_fields(records: DataFrame) -> dict[str, list[StructField]]:
    """Infer the undeclared fields in each source's accepted headers. Columns with no values default to FLOAT."""
    declared_columns = [
        f"{source}.{name}"
        for source, schema in SOURCE_SCHEMAS.items()
        for name in schema.names
    ]
    fields_df = records.select(
        "source_table", "verdict", explode("fields").alias("name", "text")
    )
    undeclared_df = fields_df.where(
        ~concat_ws(".", "source_table", "name").isin(declared_columns)
    )
    header_columns_df = (
        undeclared_df.where(col("verdict") == HEADER)
        .select("source_table", "name")
        .distinct()
    )
    inferred_df = bronze.infer_field_types(
        undeclared_df.where(col("verdict") == LOADED), "name"
    )
    columns = sorted(
        header_columns_df.join(inferred_df, ["source_table", "name"], "left")
        .fillna("FLOAT")
        .collect()
    )
    return {
        source: [
            StructField(row.name, INFERRED_TYPE_MAP[row.inferred_type])
            for row in columns
            if row.source_table == source
        ]
        for source in SOURCE_SCHEMAS
    }
