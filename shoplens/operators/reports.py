"""The job's printed report lines, as DataFrames of text.

Numbers print the way the JVM prints them: integers plainly, doubles with at
least one digit after the point and in scientific form from 10^7 up or below
10^-3; an undefined rate prints as ``NaN`` and a null name as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import text
from shoplens.operators.orders import retention_rate, sales_by_product


def sales_report_lines(orders: DataFrame) -> DataFrame:
    """``Product ID: <id>, Product Name: <name>, Total Sales: <total>`` per product."""
    sales = sales_by_product(orders)
    return sales.select(F.concat(
        F.lit("Product ID: "), F.col("product_id").cast("string"),
        F.lit(", Product Name: "), text.jvm_text(F.col("product_name")),
        F.lit(", Total Sales: "), text.jvm_double(F.col("total_sales"))).alias("line"))


def retention_report_lines(orders: DataFrame) -> DataFrame:
    """The three retention lines, numbered 1 to 3."""
    return retention_lines(retention_rate(orders))


def retention_lines(retention: DataFrame) -> DataFrame:
    """The report lines of retention figures that are already known."""
    lines = F.array(
        F.concat(F.lit("Total No Of Customers: "), F.col("total_customers").cast("string")),
        F.concat(F.lit("Total No Of Customers With More Than One Order: "),
                 F.col("repeat_customers").cast("string")),
        F.concat(F.lit("Retention Rate: "), text.jvm_double_or_nan(F.col("retention_rate"))))
    return retention.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")
