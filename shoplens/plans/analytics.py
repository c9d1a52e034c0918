"""Analytics jobs over orders, products, customers and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import breakdowns, inventory, lookups, orders, reports, restock
from shoplens.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


# Order values, spend and retention.

def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every order row (repeats kept)."""
    return orders.order_totals(_orders(spark, tables_dir))


def order_total(spark: SparkSession, tables_dir: str, order_id: int = 82) -> DataFrame:
    """Value of each stored row of one order id."""
    return orders.order_total(_orders(spark, tables_dir), order_id)


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per snapshot customer id."""
    return orders.customer_spend(_orders(spark, tables_dir))


def premium_customers(spark: SparkSession, tables_dir: str, threshold: float = 500000) -> DataFrame:
    """Customers whose spend is at least ``threshold``."""
    return orders.premium_customers(_orders(spark, tables_dir), threshold)


def orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per snapshot customer id."""
    return orders.orders_per_customer(_orders(spark, tables_dir))


def retention_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ordering customers with more than one order row."""
    return orders.retention_rate(_orders(spark, tables_dir))


def order_line_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sales row per order item."""
    return orders.order_line_sales(_orders(spark, tables_dir))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per embedded product id and name."""
    return orders.sales_by_product(_orders(spark, tables_dir))


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, distinct orders, items, units, spend and average value per customer."""
    return orders.customer_order_stats(_orders(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend."""
    return orders.top_customers_by_spend(_orders(spark, tables_dir), k)


def top_products_by_sales(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by sales value."""
    return orders.top_products_by_sales(_orders(spark, tables_dir), k)


def order_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per number of items."""
    return orders.order_size_histogram(_orders(spark, tables_dir))


def units_over_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that bought more units than their snapshot's stock."""
    return orders.units_over_stock_items(_orders(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids stored more than once, with rows and distinct versions."""
    return orders.duplicate_order_ids(_orders(spark, tables_dir))


def sales_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product as printed report lines."""
    return reports.sales_report_lines(_orders(spark, tables_dir))


def retention_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three printed retention lines."""
    return reports.retention_report_lines(_orders(spark, tables_dir))


# Catalogue.

def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole inventory, variant struct flattened."""
    return inventory.list_products(_products(spark, tables_dir))


def product_availability(spark: SparkSession, tables_dir: str, product_id: int = 31,
                         size_id: int = 2, color: str = "Red") -> DataFrame:
    """Stored availability flag of one variant."""
    return inventory.product_availability(_products(spark, tables_dir), product_id, size_id, color)


def product_detail(spark: SparkSession, tables_dir: str, product_id: int = 72,
                   size_id: int = 1, color: str = "Red") -> DataFrame:
    """One variant described with its size decoded."""
    return inventory.product_detail(_products(spark, tables_dir),
                                    read_table(spark, tables_dir, "sizes"),
                                    product_id, size_id, color)


def orderable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a size from 1 to 6 and stock of at least 1."""
    return inventory.orderable_products(_products(spark, tables_dir))


def with_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the availability flag recomputed from stock."""
    return inventory.with_availability(_products(spark, tables_dir))


def color_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows per colour as stored."""
    return inventory.color_counts(_products(spark, tables_dir))


def color_count(spark: SparkSession, tables_dir: str, color: str = "Black") -> DataFrame:
    """Product rows of one colour; an absent colour gives no row."""
    return inventory.color_count(_products(spark, tables_dir), color)


def top_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colour with the most product rows."""
    return inventory.top_color(_products(spark, tables_dir))


def stock_value_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants, stock units and stock value per brand."""
    return inventory.stock_value_by_brand(_products(spark, tables_dir))


# Lookups.

def lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three lookups reduced to one label per id."""
    return lookups.lookup_tables(read_table(spark, tables_dir, "genders"),
                                 read_table(spark, tables_dir, "sizes"),
                                 read_table(spark, tables_dir, "order_statuses"))


def lookup_miss_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referenced gender, size and status ids without a usable label."""
    names = ("customers", "products", "shop_orders", "genders", "sizes", "order_statuses")
    return lookups.lookup_miss_counts(*[read_table(spark, tables_dir, n) for n in names])


# Breakdowns.

def spend_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and spend per decoded snapshot gender."""
    return breakdowns.spend_by_gender(_orders(spark, tables_dir), read_table(spark, tables_dir, "genders"))


def repeat_rate_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention rate within each decoded gender."""
    return breakdowns.repeat_rate_by_gender(_orders(spark, tables_dir),
                                            read_table(spark, tables_dir, "genders"))


def sales_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, units and sales per item status, with its label."""
    return breakdowns.sales_by_status(_orders(spark, tables_dir),
                                      read_table(spark, tables_dir, "order_statuses"))


def sales_by_size_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, units and sales per decoded size label."""
    return breakdowns.sales_by_size_label(_orders(spark, tables_dir), read_table(spark, tables_dir, "sizes"))


def sales_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, units, sales and orders per embedded brand."""
    return breakdowns.sales_by_brand(_orders(spark, tables_dir))


def sales_by_color_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and sales by colour and size with subtotals and a total."""
    return breakdowns.sales_by_color_size_rollup(_orders(spark, tables_dir))


def spend_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and spend per snapshot address."""
    return breakdowns.spend_by_address(_orders(spark, tables_dir))


def premium_customers_decoded(spark: SparkSession, tables_dir: str,
                              threshold: float = 500000) -> DataFrame:
    """Premium customers with name, email and gender from customers."""
    return breakdowns.premium_customers_decoded(_orders(spark, tables_dir),
                                                read_table(spark, tables_dir, "customers"),
                                                read_table(spark, tables_dir, "genders"), threshold)


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned and cancelled units and their rates per product."""
    return breakdowns.return_rate_by_product(_orders(spark, tables_dir),
                                             read_table(spark, tables_dir, "order_statuses"))


def restock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants whose open orders need more units than are in stock."""
    return restock.restock_needs(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "products"))
