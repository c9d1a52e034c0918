"""Jobs that move records in and out: feed ingestion, JSON-line exports, decoded tables.

Outputs go under the session's shared checkpoint folder (``spark.checkpoint.dir``)
unless a folder is given; each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import feed_trends, lookups
from shoplens.session import new_work_dir
from shoplens.sources import feed, json_lines
from shoplens.sources.tables import read_table

LOOKUP_KINDS = ("gender", "size", "order_status")


def stage_lines(lines: DataFrame, kind: str, out: str) -> DataFrame:
    """Parse one kind of feed line once and write it under ``out``; returns the typed records with their arrival.

    One pass writes both outcomes: ``valid=true`` holds typed records,
    ``valid=false`` the quarantine (see :func:`quarantine_of`).  Only
    quarantined lines keep their text.
    """
    parsed = feed.parse_lines(lines, kind).where(~F.col("blank"))
    text = F.when(~F.col("valid"), F.col("value")).alias("value")
    outcome = parsed.select("record", "source_file", "line_no", "arrived_at", text, "valid")
    outcome.write.partitionBy("valid").mode("errorifexists").parquet(f"{out}/parsed")
    typed = lines.sparkSession.read.schema(outcome.schema).parquet(f"{out}/parsed").where("valid")
    return typed.select(*feed.record_columns(kind), "source_file", "line_no", "arrived_at")


def _write_ingest(spark: SparkSession, lines: DataFrame, kind: str, out_dir: str | None) -> DataFrame:
    return stage_lines(lines, kind, out_dir or new_work_dir(spark, f"ingest-{kind}")).drop("arrived_at")


def quarantine_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by an ingest job: source_file, line_no, value."""
    layout = "source_file string, line_no long, value string, valid boolean"
    return spark.read.schema(layout).parquet(f"{out_dir}/parsed").where("NOT valid").select("source_file", "line_no", "value")


def ingest_customer_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed customers from the landed customer lines; invalid lines are quarantined."""
    return _write_ingest(spark, read_table(spark, tables_dir, "feed_lines"), "customers", out_dir)


def ingest_product_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed products from the landed product lines; invalid lines are quarantined."""
    return _write_ingest(spark, read_table(spark, tables_dir, "feed_lines"), "products", out_dir)


def ingest_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed orders from the landed order lines; a missing item list means no items."""
    return _write_ingest(spark, read_table(spark, tables_dir, "feed_lines"), "orders", out_dir)


def order_value_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed order lines, orders, customers and order value per UTC arrival week."""
    return feed_trends.order_value_by_week(read_table(spark, tables_dir, "feed_lines"))


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who order again in later weeks, by the week of their first landed order."""
    return feed_trends.weekly_cohort_retention(read_table(spark, tables_dir, "feed_lines"))


def latest_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed name of each product id."""
    return feed_trends.latest_product_names(read_table(spark, tables_dir, "feed_lines"))


def feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which unusually many or few lines of a kind landed."""
    return feed_trends.feed_anomalies(read_table(spark, tables_dir, "feed_lines"))


def export_json_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append customers, products and orders to one folder each as comma-ended JSON lines."""
    out = out_dir or new_work_dir(spark, "export")
    parts = []
    for name in ("customers", "products", "shop_orders"):
        json_lines.append_json_lines(read_table(spark, tables_dir, name), f"{out}/{name}")
        parts.append(spark.read.text(f"{out}/{name}")
                     .select(F.lit(name).alias("table"), F.col("value").alias("line")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _lookup_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {kind: read_table(spark, tables_dir, schemas.LOOKUPS[kind][0]) for kind in LOOKUP_KINDS}


def _as_kind_rows(df: DataFrame, kind: str) -> DataFrame:
    _, key, label, _ = schemas.LOOKUPS[kind]
    return df.select(F.lit(kind).alias("kind"), F.col(key).cast("int").alias("id"),
                     F.col(label).cast("string").alias("label"))


def overwrite_lookup_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace each lookup folder's content with the current lookup table; a second run leaves the same lines."""
    out = out_dir or new_work_dir(spark, "lookups")
    result = None
    for kind, df in _lookup_frames(spark, tables_dir).items():
        root = f"{out}/{schemas.LOOKUPS[kind][0]}"
        json_lines.overwrite_json_lines(df, root)
        back = _as_kind_rows(json_lines.read_dimension(spark, root, kind), kind)
        result = back if result is None else result.unionByName(back)
    return result


def ingest_lookup_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each lookup as comma-ended JSON lines and read it back with its fixed schema."""
    out = out_dir or new_work_dir(spark, "lookup-lines")
    result = None
    for kind, df in _lookup_frames(spark, tables_dir).items():
        path = f"{out}/{schemas.LOOKUPS[kind][0]}"
        json_lines.append_json_lines(df, path)
        back = _as_kind_rows(json_lines.read_dimension(spark, path, kind), kind)
        result = back if result is None else result.unionByName(back)
    return result


def decode_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customers with their decoded gender label and return the written table."""
    out = out_dir or new_work_dir(spark, "customers-decoded")
    decoded = lookups.customers_with_gender(read_table(spark, tables_dir, "customers"),
                                            read_table(spark, tables_dir, "genders"))
    decoded.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def decode_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products with their decoded size label and return the written table."""
    out = out_dir or new_work_dir(spark, "products-decoded")
    decoded = lookups.products_with_size(read_table(spark, tables_dir, "products"),
                                         read_table(spark, tables_dir, "sizes"))
    decoded.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
