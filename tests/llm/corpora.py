"""Small test corpora. All of their text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "spans",
    "score",
    "fingerprint",
    "component",
    "shard",
    "slot",
    "slice",
    "row_no",
    "n_tokens",
)
SYLLABLES = (
    "an",
    "be",
    "chi",
    "do",
    "él",
    "fu",
    "gra",
    "ho",
    "iñ",
    "ju",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "pa",
)
INSULTS = ("grumbox", "snarfwit", "twizzle")
# Strings that trigger special boundary rules in tokenizers.
EDGE_CASE_FRAGMENTS = [*"aBs  \n\n\t,.'<1é́  Σ中", "the", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a",
    " \t\n\r\x0b\x0c ",
    "It's  TWO   spaces,\n\n\nthey'll say.  \n 'tis 'S 12,345.60 ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ é ́a Å x   y  z 　\x85\x1c w​",
    "日本語のテキスト 한국어 가 🙂👩‍👩‍👧 \x00\x7f \U0010ffff�",
    "a" * 67 + " " * 41 + "!" * 33 + "ab" * 29,
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_toxic_text(seed: int, num_words: int) -> str:
    """Generate text in which every 25th word is a synthetic insult."""
    rng = random.Random(seed)
    clean_words = generate_text(seed, num_words).split()
    return " ".join(
        rng.choice(INSULTS) if index % 25 == 7 else word
        for index, word in enumerate(clean_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, edge-case and very long texts, duplicate rows and duplicate IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (None, None),
        (None, generate_text(901, 90)),
        (None, generate_text(902, 90)),
        (9100, generate_text(903, 90)),
        (9100, generate_text(904, 90)),
        *[(9101, generate_text(905, 90))] * 3,
        (-5, generate_text(906, 90_000)),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose name collisions in operators."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def read_sample_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_table(
    folder, name: str, rows: Iterable[tuple], **columns: pa.DataType
) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, counting duplicates and ignoring order.

    Only a few differences are reported, as texts can be long.
    """

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    actual_counts = Counter(
        map(to_hashable, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(to_hashable, expected))
    missing, extra = (
        [str(row)[:300] for row in rows][:3]
        for rows in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    assert actual_counts == expected_counts, f"missing: {missing}, extra: {extra}"
