"""Detect spelling variants of place names. Reports match strings exactly, so each variant forms a separate group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
)

from stallbook.functions.text import strip_accents
from stallbook.operators.joins import join_lookup
from stallbook.operators.rows import union_all
from stallbook.sources.scratch import materialize

# Captures the name before any suffix starting with a slash, comma, parenthesis or spaced dash, e.g. 'lagoa nova / pr'.
NAME_WITH_SUFFIX_PATTERN = r"(?s)\A([^\p{L}\p{N}]*+.+?)(?:[/,(]|\s-\s).*"


def find_place_name_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Find cities and states that differ from their most common spelling only by case, accents, punctuation or suffix."""
    spelling_counts = materialize(
        union_all(
            df.select(
                col(f"{entity}_city").alias("city"),
                col(f"{entity}_state").alias("state"),
            )
            .unpivot([], ["city", "state"], "kind", "spelling")
            .withColumn(entity, lit(True))
            for entity, df in (("customer", customers), ("seller", sellers))
        )
        .dropna(subset="spelling")
        .groupBy("kind", "spelling")
        .agg(
            count("customer").alias("customer_rows"),
            count("seller").alias("seller_rows"),
        )
        # Values with no letters or digits are not place names. They get a null join key, which never matches.
        .withColumn(
            "place",
            concat(
                "kind", lit(" "), nullif(_normalize_place_name("spelling"), lit(""))
            ),
        )
    )
    most_frequent = min_by(
        "spelling", struct(-col("customer_rows") - col("seller_rows"), "spelling")
    )
    canonical_spellings = spelling_counts.groupBy("place").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        join_lookup(
            spelling_counts, canonical_spellings, "place", "inner", salt_by="spelling"
        )
        .where(col("spelling") != col("usual_spelling"))
        .select("kind", "spelling", "usual_spelling", "customer_rows", "seller_rows")
    )


def _normalize_place_name(column: str) -> Column:
    base_name = regexp_replace(column, NAME_WITH_SUFFIX_PATTERN, "$1")
    return regexp_replace(strip_accents(base_name), r"[^\p{L}\p{N}]", "")
