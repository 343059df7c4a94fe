from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from stallbook.operators import joins


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def treated_as_large(spark: SparkSession, hot_key_rows: int) -> Iterator[None]:
    """Force the large-table join strategies, with a hot key threshold of about `hot_key_rows` rows."""
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "is_small", lambda _: False)
        patch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
        patch.setattr(joins, "SIGHTINGS", min(joins.SIGHTINGS, hot_key_rows))
        yield
