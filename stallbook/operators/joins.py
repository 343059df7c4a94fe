"""Skew-resistant joins.

Hot keys are detected by sampling, and their rows are salted to spread them across tasks. Without hot keys these are
plain joins. Adaptive query execution, which splits oversized partitions, remains as a fallback.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stallbook.functions.text import or_blank
from stallbook.operators.rows import explode_records, top_n_per_group, record
from stallbook.operators.sizes import (
    get_file_metadata,
    is_small,
    some_files,
    get_input_size_bytes,
    is_broadcastable,
)
from stallbook.sources.scratch import materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 50_000
# Keys outside the top 1,000 each hold under 0.1% of the rows, so they are not salted.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot-key threshold. Determines the sample fraction.
SIGHTINGS = 50
# A hot key gets one salt per shuffle partition, with this minimum to keep the distribution even.
MIN_SALTS = 64
# Salts hash unevenly: with one per partition, a third of the partitions stay empty while some get six. So the largest
# keys get several per partition, if they reach that multiple of the hot-key threshold. Each salt copies lookup rows.
DOMINANT_KEYS, DOMINANT_SALTS = 16, 8
# A Bloom filter gets one 64-bit word per this many bytes of keys, up to 8 MiB. Overfilling only adds false positives.
KEY_BYTES_PER_WORD, MAX_FILTER_WORDS = 128, 2**20


class HotKeys:
    """Detects values of the given `columns`, including null, that have too many rows for one task.

    All columns are sampled once, on first use. At most `MAX_HOT_KEYS` key hashes are tracked per column. They only
    affect how work is distributed, so a missed key never changes the result.
    """

    def __init__(self, table: DataFrame, *columns: str):
        self._table, self._columns = table, columns
        self.are_possible = not is_small(table)

    def exist(self, column: str) -> bool:
        return self.are_possible and bool(self._sightings[column])

    def shares(self, column: str) -> Column:
        """Return the number of salts to use for each row's value of `column`."""
        num_partitions = int(
            self._table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_hash = xxhash64(col(column).try_cast(self._table.schema[column].dataType))
        hot_counts = self._sightings[column]
        dominant = [
            key
            for key, count in hot_counts.most_common(DOMINANT_KEYS)
            if count >= DOMINANT_SALTS * SIGHTINGS
        ]
        return (
            when(
                key_hash.isin(dominant), max(DOMINANT_SALTS * num_partitions, MIN_SALTS)
            )
            .when(key_hash.isin(list(hot_counts)), max(num_partitions, MIN_SALTS))
            .otherwise(1)
        )

    @cached_property
    def _sightings(self) -> dict[str, Counter[int]]:
        """Sampled row counts of the hot keys, by column and key hash."""
        sample = (
            some_files(self._table)
            .select(*self._columns)
            .sample(SIGHTINGS / HOT_KEY_ROWS, seed=0)
        )
        hashes = sample.select(
            explode_records(
                *[record(name=name, key=xxhash64(name)) for name in self._columns]
            )
        )
        frequent = (
            hashes.groupBy("name", "key").count().where(col("count") >= SIGHTINGS)
        )
        hot = top_n_per_group(
            frequent, ["name"], [desc("count")], MAX_HOT_KEYS, "place"
        ).collect()
        return {
            name: Counter({row.key: row["count"] for row in hot if row.name == name})
            for name in self._columns
        }


def has_hot_keys(table: DataFrame, key: str) -> bool:
    return HotKeys(table, key).exist(key)


def join_lookup(
    rows: DataFrame,
    details: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    salt_by: str,
    keys_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join the lookup table `details` to `rows`, which may be skewed on the first join key.

    `how` is left, inner, semi or anti. Rows with a hot key are salted by the `salt_by` column and their file row index
    (or partition ID, if unavailable), which spreads even exact duplicates. Lookup rows are replicated per salt. Salts
    don't depend on randomness or arrival order, so task retries assign the same ones. If `rows` is expensive to
    compute, pass `keys_from`: either a table to sample instead, or an existing `HotKeys`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        keys_from
        if isinstance(keys_from, HotKeys)
        else HotKeys(keys_from or rows, keys[0])
    )
    if (
        not hot_keys.are_possible
        or is_broadcastable(details)
        or not hot_keys.exist(keys[0])
    ):
        return rows.join(details, keys, how)
    num_salts = hot_keys.shares(keys[0])
    return (
        _add_salt(rows, num_salts, salt_by)
        .join(_replicate_per_salt(details, num_salts), [*keys, "salt"], how)
        .drop("salt")
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    *,
    salt_by: str,
    keys_from: HotKeys,
) -> DataFrame:
    """Left-join `children` to `parents`, where `children` may be skewed on the join key.

    Children are salted as in `join_lookup`, and their parent is replicated per salt. A hot key is assumed to have
    children, so its unmatched replicas are dropped. Every hot key in `parents` must therefore appear in `children`.
    """
    if not keys_from.exist(on):
        return parents.join(children, on, "left")
    num_salts = when(isnotnull(on), keys_from.shares(on)).otherwise(1)
    salted_children = _add_salt(children, num_salts, salt_by).withColumn(
        "is_child", lit(True)
    )
    joined = _replicate_per_salt(parents, num_salts).join(
        salted_children, [on, "salt"], "left"
    )
    return joined.where(col("is_child") | (num_salts == 1)).drop("salt", "is_child")


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, on: str, *, exact: bool = True
) -> DataFrame:
    """Return the `rows` whose key appears in `wanted`, treating null as ''. A small table is returned unfiltered.

    Use this before joining a large table to a batch. If the batch's distinct keys are small enough to broadcast,
    `rows` is filtered during the scan, without a shuffle. Otherwise a Bloom filter drops nearly all non-matching rows
    during the scan, and only the rest are shuffled for an exact semi join. Callers that match the keys themselves
    after aggregating can skip that join with `exact=False`.
    """
    if is_small(rows):
        return rows
    join_key = or_blank(col(on).cast("string"))
    keys_df = wanted.select(join_key.alias("wanted_key")).distinct()
    if not is_small(keys_df):
        keys_df = materialize(keys_df)
    if is_small(keys_df):
        return rows.join(broadcast(keys_df), join_key == col("wanted_key"), "semi")
    candidates = rows.where(_bloom_might_contain(join_key, keys_df))
    if not exact:
        return candidates
    return join_lookup(
        candidates.withColumn("wanted_key", join_key),
        keys_df,
        "wanted_key",
        "semi",
        salt_by=on,
    ).drop("wanted_key")


def exclude_by_keys(
    rows: DataFrame, excluded: DataFrame, on: str, salt_by: str | None = None
) -> DataFrame:
    """Return the `rows` whose key is not in `excluded`, shuffling far fewer rows than a plain anti join.

    If `rows` may be skewed, set `salt_by` to a column that varies within a key.
    """

    def anti_join(df: DataFrame) -> DataFrame:
        return (
            join_lookup(df, keys_df, on, "anti", salt_by=salt_by)
            if salt_by
            else df.join(keys_df, on, "anti")
        )

    keys_df = excluded.select(on).distinct()
    if is_small(rows):
        return anti_join(rows)
    if not is_small(keys_df):
        keys_df = materialize(keys_df)
    if is_small(keys_df):
        return rows.join(broadcast(keys_df), on, "anti")
    may_match = _bloom_might_contain(col(on), keys_df)
    return anti_join(rows.where(may_match)).unionByName(rows.where(~may_match))


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the `on` columns using null-safe equality, so null matches null as it does in `groupBy`."""
    aliases = {name: f"{name}_partner" for name in on}
    condition: Column = reduce(
        and_, [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def row_hash(rows: DataFrame, column: str) -> Column:
    """Hash `column` with the file row index, falling back to the partition ID."""
    row_index = get_file_metadata(rows, "row_index")
    return xxhash64(column, spark_partition_id() if row_index is None else row_index)


def _bloom_might_contain(key: Column, keys_df: DataFrame) -> Column:
    """Test `key` against a Bloom filter of the stored one-column `keys_df`. May give false positives; never null."""
    num_words = min(
        get_input_size_bytes(keys_df) // KEY_BYTES_PER_WORD + 1, MAX_FILTER_WORDS
    )

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value.cast("string"))
        positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        ]
        return pmod(key_hash, lit(num_words)).cast("int"), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    zeros = keys_df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zeros.union(keys_df.select(*get_word_and_mask(keys_df[0])))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = materialize(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bitmap")
        )
    )
    word_index, mask = get_word_and_mask(key)
    return bitwise_not(get(bitmap.scalar(), word_index)).bitwiseAND(mask) == 0


def _add_salt(rows: DataFrame, num_salts: Column, salt_by: str) -> DataFrame:
    return rows.withColumn("salt", pmod(row_hash(rows, salt_by), num_salts).cast("int"))


def _replicate_per_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
