"""Parse the raw text of incoming CSV files into records and typed rows.

Spark's CSV file reader cannot distinguish records with too few fields from those with too many, or reject one file
for an invalid header and continue. Files are therefore split into records and given a validation status (`verdict`)
first, and `from_csv` then parses the valid records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    from_csv,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from stallbook.operators.sizes import repartition_if_few_splits
from stallbook.sources.schemas import SOURCE_SCHEMAS, TEXT, WHOLE

# Field values treated as null. Matching is exact and applies to both quoted and unquoted fields.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Validation statuses. Each file yields one HEADER or WRONG_HEADER row, plus one row per data record if accepted.
HEADER, WRONG_HEADER = "header", "wrong_header"
LOADED = "loaded"
TOO_MANY_FIELDS = "too_many_fields"

# A quote opens only at the start of a field, so a stray quote cannot consume subsequent lines. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD_PATTERN = (
    rf"{_UNQUOTED_LINE_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)

# Quotes are escaped only by doubling.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Preserve line breaks inside quoted fields.
_CSV_OPTIONS = {**QUOTE_OPTIONS, "multiLine": "true", "lineSep": "\n"}


def split_records(
    files: DataFrame, sources: Sequence[str] = tuple(SOURCE_SCHEMAS)
) -> DataFrame:
    """Split the files of `sources` into (file_id, source_table, record_no, record, verdict) rows.

    Empty lines are skipped. A rejected file yields a single row with its entire content.
    """
    has_valid_header = select_by_source(
        {source: col("content").rlike(_header_pattern(source)) for source in sources}
    )
    record_array = when(
        col("accepted"), regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    )
    records = (
        repartition_if_few_splits(files, "file_id")
        .where(col("source_table").isin(*sources))
        .withColumn("accepted", has_valid_header)
        .select(
            "file_id",
            "source_table",
            "accepted",
            posexplode(record_array.otherwise(array("content"))).alias(
                "record_no", "record"
            ),
        )
    )
    status = _classify_record(
        too_long=_field_count(col("record")) > _expected_field_count(sources)
    )
    return records.select(
        "file_id", "source_table", "record_no", "record", status.alias("verdict")
    )


def split_records_by_header(files: DataFrame) -> DataFrame:
    """Like `split_records`, but read column names from each file's header and add a `fields` map of name to raw value.

    Names are lowercased. A header must contain all declared columns, in any order, with no empty or duplicate names.
    """
    header_names = col("names")
    required_names = select_by_source(
        {source: lit(schema.names) for source, schema in SOURCE_SCHEMAS.items()}
    )
    has_required_names = size(array_except(required_names, header_names)) == 0
    has_valid_names = size(array_except(header_names, lit([""]))) == size(header_names)
    record_array = when(
        col("accepted"), regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    ).otherwise(array("content"))
    records = (
        repartition_if_few_splits(files, "file_id")
        .where(col("source_table").isin(*SOURCE_SCHEMAS))
        .withColumn(
            "names",
            _split_fields(
                lower(regexp_extract("content", rf"\A(?:{_RECORD_PATTERN})", 0))
            ),
        )
        .withColumn("accepted", has_required_names & has_valid_names)
        .select(
            "file_id",
            "source_table",
            "names",
            "accepted",
            posexplode(record_array).alias("record_no", "record"),
        )
        .withColumn("texts", when(col("accepted"), _split_fields(col("record"))))
    )
    too_long = size("texts") > size(header_names)
    fields = map_from_arrays(
        header_names,
        zip_with(header_names, "texts", lambda _, text: null_if_missing(text)),
    )
    columns = {
        "verdict": _classify_record(too_long),
        "fields": when(col("accepted") & ~too_long, fields),
    }
    return records.withColumns(columns).drop("names", "accepted", "texts")


def parse_text_rows(records: DataFrame, source: str) -> DataFrame:
    """Parse the loaded records of one source into file_id and string columns, with null for missing values."""
    names = SOURCE_SCHEMAS[source].names
    loaded = records.where((col("source_table") == source) & (col("verdict") == LOADED))
    return loaded.select("file_id", _parse_record(names).alias("fields")).select(
        "file_id", *[null_if_missing(col("fields")[name]).alias(name) for name in names]
    )


def explode_text_fields(records: DataFrame) -> DataFrame:
    """Explode all sources' loaded records in one pass to a row per field: source_table, position (0-based), text."""
    names = [
        f"field_{position}"
        for position in range(max(map(len, SOURCE_SCHEMAS.values())))
    ]
    field_count = _expected_field_count(tuple(SOURCE_SCHEMAS))
    # Pad records to the same field count so that a single schema can parse them all.
    padded = records.where(col("verdict") == LOADED).withColumn(
        "record", concat("record", repeat(lit(","), len(names) - field_count))
    )
    source_fields = F.slice(
        array(*[col("fields")[name] for name in names]), 1, field_count
    )
    return (
        padded.select("source_table", _parse_record(names).alias("fields"))
        .select("source_table", posexplode(source_fields).alias("position", "text"))
        .withColumn("text", null_if_missing(col("text")))
    )


def null_if_missing(text: Column) -> Column:
    """Replace values listed in `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def cast_field(field: StructField, text: Column | None = None) -> Column:
    """Cast `text` (default: the field's column) to the field's type. Invalid numbers become null, never coerced."""
    text = col(field.name) if text is None else text
    if field.dataType == TEXT:
        return text
    if field.dataType == WHOLE:
        return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def cast_source_columns(source: str) -> list[Column]:
    """Return expressions that cast a source's columns from `parse_text_rows` to their declared types."""
    return [cast_field(field).alias(field.name) for field in SOURCE_SCHEMAS[source]]


def select_by_source(exprs_by_source: dict[str, Column]) -> Column:
    """Select the expression that matches each row's source_table."""
    return coalesce(
        *[
            when(col("source_table") == source, expr)
            for source, expr in exprs_by_source.items()
        ]
    )


def _classify_record(too_long: Column) -> Column:
    return (
        when(~col("accepted"), WRONG_HEADER)
        .when(col("record_no") == 0, HEADER)
        .when(too_long, TOO_MANY_FIELDS)
        .otherwise(LOADED)
    )


def _split_fields(record: Column) -> Column:
    """Split a record with any number of fields into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(
            concat(record, lit(",")), lit(f"({_QUOTED_PATTERN}[^,]*+),"), 1
        ),
        unquote,
    )


def _header_pattern(source: str) -> str:
    names = ",".join(f'(?:{name}|"{name}")' for name in SOURCE_SCHEMAS[source].names)
    return rf"\A(?i){names}(?:\r?\n|\z)"


def _expected_field_count(sources: Sequence[str]) -> Column:
    return select_by_source(
        {source: lit(len(SOURCE_SCHEMAS[source])) for source in sources}
    )


def _parse_record(names: list[str]) -> Column:
    # Prepend an empty field so the parser doesn't treat a record's first character as a byte order mark (BOM).
    schema = ", ".join(f"{name} string" for name in ["leading_field", *names])
    return from_csv(concat(lit(","), "record"), schema, _CSV_OPTIONS)


def _field_count(record: Column) -> Column:
    quote_aware_count = regexp_count(
        concat(record, lit(",")), lit(_QUOTED_PATTERN + "[^,]*+,")
    )
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)
