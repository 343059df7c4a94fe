from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import when

from stallbook.functions import money, text, times
from tests.support.rows import create_df
from tests.support.shops import INVALID_TIMESTAMPS


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_sums_are_exact_to_the_cent(spark):
    amounts_df = create_df(
        spark, "amount double", [(0.1,), (0.2,), (1e13,), (-1e13,), (None,)] * 100
    )
    assert values(amounts_df, money.sum_amounts("amount")) == [30.0]
    assert values(amounts_df.limit(0), money.sum_amounts("amount")) == [0.0]


def test_to_cents_raises_on_overflow_and_reports_amount(spark):
    assert values(
        create_df(spark, "amount double", [(4e16,), (-19.99,)]),
        money.to_cents("amount"),
    ) == [4 * 10**18, -1999]
    with pytest.raises(SparkRuntimeException, match="amount -9.0E16 is too large"):
        values(create_df(spark, "amount double", [(-9e16,)]), money.to_cents("amount"))


def test_percentages_round_half_away_from_zero(spark):
    cases = [
        (part, total) for part in range(-40, 41) for total in (-800, -7, 3, 800, 20_000)
    ] + [(2**62, 2**62 + 1)]
    expected = [
        float((Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for part, total in cases
    ]
    df = create_df(spark, "part bigint, whole bigint", [*cases, (1, 0)])
    assert values(df, money.rounded_percent("part", "whole")) == [*expected, None]


def test_mean_rounds_half_up_despite_floating_point_error(spark):
    assert values(
        create_df(spark, "days double", [(1.0,), (1.01,)]), money.rounded_mean("days")
    ) == [1.01]


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    invalid = [
        *INVALID_TIMESTAMPS,
        "2023-02-29 00:00:00",
        "2024-11-05 10:00:00\n",
        "٢٠٢٤-11-05 10:00:00",
        None,
    ]
    valid = [
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
    ]
    df = create_df(
        spark, "time string", [(timestamp,) for timestamp in invalid + valid]
    )
    assert values(df, times.parse_timestamp("time")) == [None] * len(invalid) + [
        *map(datetime.fromisoformat, valid)
    ]


def test_durations_ignore_dst_and_are_floored(spark):
    start = datetime(2025, 3, 8, 12)
    ends = [
        datetime(2025, 3, 9, 12),
        datetime(2025, 3, 8, 11, 59, 59, 500_000),
        datetime.min,
        datetime.max,
    ]
    df = create_df(
        spark, "start timestamp_ntz, end timestamp_ntz", [(start, end) for end in ends]
    )
    assert values(df, times.days_between("start", "end")) == [
        (end - start).days for end in ends
    ]
    assert values(df, times.seconds_between("start", "end"))[:2] == [86_400, -1]


def test_start_of_hour_ignores_dst_gap_in_session_time_zone(spark):
    df = create_df(spark, "time timestamp_ntz", [(datetime(2025, 3, 9, 2, 30),)])
    assert values(df, times.start_of_hour("time")) == [datetime(2025, 3, 9, 2)]


def test_month_index_handles_year_rollover(spark):
    df = create_df(spark, "month string", [("2024-12",), ("0001-01",), ("",)])
    next_month = times.to_month_index("month") + 1
    assert values(df, when(next_month > 0, times.from_month_index(next_month))) == [
        "2025-01",
        "0001-02",
        None,
    ]


def test_tokenizers_split_on_non_letters_and_handle_combining_accents(spark):
    # Synthetic review comment.
    df = create_df(
        spark, "comment string", [("NÃO chegou2dias, na\N{COMBINING TILDE}o😀bom",)]
    )
    assert values(df, text.words("comment")) == [
        ["não", "chegou", "dias", "na\N{COMBINING TILDE}o", "bom"]
    ]
    assert values(df, text.tokenize_unaccented("comment")) == [
        ["nao", "chegou", "dias", "nao", "bom"]
    ]
