"""Tests that approximate reports match exact results within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.crosscheck import prepend_cleaning_ctes
from tallyhouse.plans.quality.queries import raw_column_profile
from tallyhouse.plans.sales import queries
from tallyhouse.plans.sales.estimates import QUANTILES, frequent_products
from tallyhouse.tables import TABLES
from tests.comparison import connect


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_exports, data_dir):
    return (
        awkward_exports if request.param == "awkward" else f"{data_dir}/{request.param}"
    )


def run_reference_sql(folder, query):
    return connect(folder).sql(prepend_cleaning_ctes(query)).fetchall()


def approx_count(count, of=None):
    return pytest.approx(count, abs=max(2, 0.05 * (count if of is None else of)))


def assert_frequent_products(actual_df, exact_counts):
    total = sum(exact_counts.values())
    rows_by_product = {row.product_id: row for row in actual_df.collect()}
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= total * 0.002
    } <= rows_by_product.keys()
    for product_id, row in rows_by_product.items():
        assert exact_counts[product_id] >= total * 0.001
        assert (row.approx_lines, row.total_lines) == (
            pytest.approx(exact_counts[product_id], abs=total / 2000),
            total,
        )


def test_column_profile(spark, folder):
    expected = {}
    for table in TABLES.values():
        for column in table.schema.names:
            query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM raw_{table.name}"
            [(row_count, null_count, distinct_count)] = (
                connect(folder).sql(query).fetchall()
            )
            expected[table.name, column] = (
                row_count,
                null_count,
                approx_count(distinct_count),
            )
    assert {
        row[:2]: row[2:] for row in raw_column_profile(spark, folder).collect()
    } == expected


def test_column_profile_of_empty_tables_is_all_zeros(spark, empty_exports):
    assert [row[2:] for row in raw_column_profile(spark, empty_exports).collect()] == [
        (0, 0, 0)
    ] * 34


def test_unique_customers(spark, folder):
    query = """
        SELECT grain, CAST(date_trunc(grain, order_date) AS DATE), region, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM regional_orders)
        WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""
    expected = {
        row[:3]: (row[3], approx_count(row[4]))
        for row in run_reference_sql(folder, query)
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_unique_customers(spark, folder).collect()
    } == expected


def test_order_value_quantiles(spark, folder):
    query = """
        SELECT CAST(date_trunc('month', order_date) AS DATE), channel, list(total_amount ORDER BY total_amount)
        FROM clean_orders GROUP BY 1, 2"""
    groups = {row[:2]: row[2] for row in run_reference_sql(folder, query)}
    actual = queries.approx_order_value_quantiles(spark, folder).collect()
    assert {row[:2]: row.order_count for row in actual} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in actual:
        amounts, size = groups[row[:2]], row.order_count
        for column, quantile in QUANTILES.items():
            allowed_values = [
                value
                for rank, value in enumerate(amounts, 1)
                if abs(rank - quantile * size) <= size / 500 + 1
            ]
            assert row[column] in allowed_values


def test_frequent_products(spark, folder):
    query = "SELECT product_id, count(*) FROM clean_items WHERE product_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(run_reference_sql(folder, query))
    assert_frequent_products(
        queries.approx_frequent_products(spark, folder), exact_counts
    )


def test_frequent_products_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = F.pmod(F.xxhash64("id"), F.lit(100_000))
    product_id = F.when(bucket < 22_500, F.floor(F.sqrt(bucket))).otherwise(
        F.col("id") + 1000
    )
    items_df = spark.range(1_000_000, numPartitions=8).select(
        product_id.cast("string").alias("product_id")
    )
    exact_counts = items_df.groupBy("product_id").count().toArrow()
    assert_frequent_products(
        frequent_products(items_df),
        dict(zip(*(column.to_pylist() for column in exact_counts.columns))),
    )


def test_channel_overlap(spark, folder):
    query = """
        SELECT channel, list(customer_id) FROM clean_orders
        WHERE channel IS NOT NULL AND customer_id IS NOT NULL GROUP BY channel"""
    customers_by_channel = {
        channel: set(ids) for channel, ids in run_reference_sql(folder, query)
    }
    expected = {
        (a, b): (
            approx_count(len(ids_a | ids_b)),
            approx_count(len(ids_a & ids_b), of=len(ids_a | ids_b)),
        )
        for a, ids_a in customers_by_channel.items()
        for b, ids_b in customers_by_channel.items()
        if a < b
    }
    actual = queries.approx_channel_overlap(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert all(0 <= row.approx_both <= row.approx_either for row in actual)
