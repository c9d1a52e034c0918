"""Physical-plan properties that matter at scale: pruning, pushdown, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import tables
from shoplens.plans import analytics, quality
from shoplens.sources.tables import read_table


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return tables(data_dir, "sf0.01")


def test_order_values_read_only_two_item_leaves_and_do_not_shuffle(spark, tables_dir):
    text = plan(analytics.order_totals(spark, tables_dir))
    assert "order_items:array<struct<product_specs:struct<price:double>,quantity:int>>" in text
    assert "Exchange" not in text
    assert "customer" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_single_order_filter_reaches_the_scan(spark, tables_dir):
    text = plan(analytics.order_total(spark, tables_dir, 82))
    assert "EqualTo(order_id,82)" in text


def test_spend_aggregates_partially_before_the_shuffle(spark, tables_dir):
    text = plan(analytics.premium_customers(spark, tables_dir))
    nodes = [line.split(") ", 1)[1] for line in text.splitlines() if re.match(r"^\(\d+\) ", line)]
    assert nodes.count("HashAggregate") == 2 and nodes.count("Exchange") == 1


def test_sales_explode_keeps_nested_pruning(spark, tables_dir):
    text = plan(analytics.sales_by_product(spark, tables_dir))
    read = text.split("ReadSchema:")[1].split("\n")[0]
    assert "brand" not in read and "customer" not in read and "order_status_id" not in read


@pytest.mark.parametrize("job", [analytics.order_totals, analytics.sales_by_product, analytics.spend_by_gender,
                                 analytics.sales_by_status, analytics.lookup_miss_counts,
                                 analytics.sales_by_brand, quality.customer_snapshot_drift,
                                 quality.price_snapshot_drift,
                                 analytics.return_rate_by_product])
def test_no_python_udfs(spark, tables_dir, job):
    text = plan(job(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_feed_parsing_stays_in_the_jvm(spark, tables_dir):
    from shoplens.sources import feed
    from shoplens.sources.tables import read_table
    text = plan(feed.parse_lines(read_table(spark, tables_dir, "feed_lines"), "orders"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "StartsWith(source_file,landing/orders/)" in text


def test_cluster_conf_sizes_partitions_by_input():
    from shoplens.session import cluster_conf
    small = cluster_conf(10 * 1024 ** 3, executors=10, cores_per_executor=4)
    big = cluster_conf(100 * 1024 ** 4, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == 524288


@pytest.mark.parametrize("job", [analytics.customer_order_stats, analytics.spend_by_gender,
                                 analytics.spend_by_address, analytics.sales_by_brand])
def test_distinct_counts_need_no_row_expansion(spark, tables_dir, job):
    text = plan(job(spark, tables_dir))
    assert "Expand" not in text


def test_label_decoding_adds_no_join_or_shuffle(spark, tables_dir):
    from shoplens.operators import lookups
    from shoplens.sources.tables import read_table
    decoded = lookups.customers_with_gender(read_table(spark, tables_dir, "customers"),
                                            read_table(spark, tables_dir, "genders"))
    text = plan(decoded)
    assert "Join" not in text and "Exchange" not in text
    statuses = lookups.orders_with_statuses(read_table(spark, tables_dir, "shop_orders"),
                                            read_table(spark, tables_dir, "order_statuses"))
    text = plan(statuses)
    assert "Join" not in text and "Exchange" not in text


def test_command_line_writes_a_job_result(spark, tables_dir, tmp_path):
    from shoplens import run
    out = str(tmp_path / "premium")
    run.main(["premium_customers", tables_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["customer_id", "total_spend"]
    assert written.count() == analytics.premium_customers(spark, tables_dir).count()
