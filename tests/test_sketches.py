"""Test sketch estimates against exact counts."""

from collections import Counter

import pytest

from stallbook.plans import customers, sales
from stallbook.plans.sql import render_sql
from stallbook.reports import sketches
from stallbook.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, query
from tests.support.settings import changed_settings


def assert_frequent_products(estimates, exact_units: Counter) -> None:
    total = exact_units.total()
    estimates_by_product = {row.product_id: row for row in estimates.collect()}
    assert {
        product for product, count in exact_units.items() if count >= 0.002 * total
    } <= set(estimates_by_product)
    for product, row in estimates_by_product.items():
        assert row.total_units == total and exact_units[product] >= 0.001 * total
        assert abs(row.approx_units - exact_units[product]) <= 0.0005 * total


@pytest.mark.parametrize("shop", ["large_shop", "odd_shop"])
def test_frequent_products(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    items = query(
        data_dir, "SELECT product_id FROM raw_order_items WHERE product_id IS NOT NULL"
    ).rows
    assert_frequent_products(
        sales.approx_frequent_products(spark, data_dir),
        Counter(row[0] for row in items),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    # Half of the units follow a skewed distribution over 1,000 products; the rest each have a unique product ID.
    product_expr = "string(if(id % 2 = 0, -floor(power(pmod(xxhash64(id), 100000) / 100000, 4) * 1000), id)) AS product_id"
    items = spark.range(600_000, numPartitions=5).selectExpr(product_expr)
    exact_units = Counter(items.toArrow()["product_id"].to_pylist())
    # Disable AQE so that some merge tasks receive no sketch.
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_products(sketches.frequent_products(items), exact_units)


@pytest.mark.parametrize("shop", ["large_shop", "odd_shop"])
def test_stored_sketches_estimate_distinct_customers_at_every_cube_level(
    request, spark, tmp_path, shop
):
    data_dir = request.getfixturevalue(shop)
    estimates = customers.approx_distinct_customers(
        spark, data_dir, str(tmp_path)
    ).collect()
    groups = query(
        data_dir,
        f"""SELECT year_month, category, count(*), count(DISTINCT customer_id) FROM ({render_sql("sales")})
        WHERE customer_id <> '' GROUP BY CUBE (year_month, category)""",
    ).rows
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in groups])
    exact_counts = {row[:2]: row[3] for row in groups}
    assert all(
        row.approx_customers == pytest.approx(exact_counts[row[:2]], rel=0.05)
        for row in estimates
    )
    stored_sketches = Warehouse(spark, str(tmp_path)).read(
        sketches.CUSTOMER_SKETCHES_TABLE
    )
    assert stored_sketches.count() == sum(None not in group for group in exact_counts)
