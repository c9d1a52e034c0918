"""Hand-worked expectations over the small shop in fixture_rows, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_rows import frames
from shoplens import schemas
from shoplens.operators import lookups, orders, reports


@pytest.fixture(scope="module")
def shop(spark):
    return frames(spark)


def as_dict(df, key="customer_id", value=None):
    rows = df.collect()
    return {r[0]: (r[1] if value is None else r[value]) for r in rows}


def test_order_totals(shop):
    got = {r.order_id: r.order_total for r in orders.order_totals(shop["shop_orders"]).collect()}
    assert got == {82: 15500.0, 10: 250000.0, 11: 250000.0, 12: 499999.0, 13: 4998.0}
    assert [tuple(r) for r in orders.order_total(shop["shop_orders"]).collect()] == [(82, 15500.0)]
    assert orders.order_total(shop["shop_orders"], 999).count() == 0


def test_spend_premium_and_counts(shop):
    o = shop["shop_orders"]
    assert as_dict(orders.customer_spend(o)) == {1: 15500.0, 2: 500000.0, 3: 499999.0, 4: 4998.0}
    assert [tuple(r) for r in orders.premium_customers(o).collect()] == [(2, 500000.0)]
    assert as_dict(orders.orders_per_customer(o)) == {1: 1, 2: 2, 3: 1, 4: 1}
    assert [tuple(r) for r in orders.retention_rate(o).collect()] == [(4, 1, 25.0)]


def test_sales_by_product_and_reports(shop):
    o = shop["shop_orders"]
    got = {(r.product_id, r.product_name): r.total_sales for r in orders.sales_by_product(o).collect()}
    assert got == {(31, "Shirt"): 13000.0, (72, "Jeans"): 1000000.0, (6, "Shirt"): 7497.0}
    lines = {r.line for r in reports.sales_report_lines(o).collect()}
    assert "Product ID: 72, Product Name: Jeans, Total Sales: 1000000.0" in lines
    retention = [r.line for r in reports.retention_report_lines(o).orderBy("line_no").collect()]
    assert retention == ["Total No Of Customers: 4", "Total No Of Customers With More Than One Order: 1",
                         "Retention Rate: 25.0"]


def test_grand_totals_agree(shop):
    o = shop["shop_orders"]
    a3 = orders.order_totals(o).agg(F.sum("order_total")).first()[0]
    a5 = orders.customer_spend(o).agg(F.sum("total_spend")).first()[0]
    a9 = orders.sales_by_product(o).agg(F.sum("total_sales")).first()[0]
    p6 = orders.order_line_sales(o).agg(F.sum("sales")).first()[0]
    assert a3 == a5 == a9 == p6 == 1020497.0


def test_gender_decoding(shop):
    got = as_dict(lookups.customers_with_gender(shop["customers"], shop["genders"]), value="gender")
    assert got == {1: "Male", 2: "Female", 3: "Others", 4: "Unknown", 5: "Unknown"}


def test_status_decoding_keeps_position_and_repeats(shop):
    decoded = lookups.orders_with_statuses(shop["shop_orders"], shop["order_statuses"])
    got = {r.order_id: r.order_statuses for r in decoded.collect()}
    assert got[82] == ["Delivered", "", "Cancelled"]
    assert got[12] == ["Shipped", "Shipped", "Shipped", "Delivered", "Confirmed"]
    assert got[13] == [""]


def test_empty_orders_and_duplicates(spark, shop):
    empty = spark.createDataFrame([], schemas.ORDER)
    assert [tuple(r) for r in orders.retention_rate(empty).collect()] == [(0, 0, None)]
    lines = [r.line for r in reports.retention_report_lines(empty).orderBy("line_no").collect()]
    assert lines[2] == "Retention Rate: NaN"
    # An order without items counts as an order with value 0 and adds no sales row.
    no_items = spark.createDataFrame([(99, shop["customers"].first(), 99, [])], schemas.ORDER)
    assert [tuple(r) for r in orders.order_totals(no_items).collect()] == [(99, 0.0)]
    assert orders.order_line_sales(no_items).count() == 0
    # A repeated order id gives one total per stored row.
    twice = shop["shop_orders"].unionByName(shop["shop_orders"].where("order_id = 82"))
    assert [tuple(r) for r in orders.order_total(twice).collect()] == [(82, 15500.0)] * 2
    assert [tuple(r) for r in orders.duplicate_order_ids(twice).collect()] == [(82, 2, 1)]


def test_conflicting_lookup_labels_fail(spark):
    sizes = spark.createDataFrame([(1, "XS"), (1, "S"), (2, "S"), (2, "S")], schemas.SIZE)
    with pytest.raises(Exception, match="more than one label"):
        lookups.lookup_table(sizes, "size_id", "size").collect()
    ok = spark.createDataFrame([(2, "S"), (2, "S"), (-1, "Free"), (8, "")], schemas.SIZE)
    products = spark.createDataFrame([((1, -1, "Red"), "Shirt", None, None, 1000.0, 1, 1),
                                      ((2, 8, "Red"), "Shirt", None, None, 1000.0, 1, 1)], schemas.PRODUCT)
    sized = {r.product.product_id: r.size for r in lookups.products_with_size(products, ok).collect()}
    # A label for -1 wins over 'Unknown'; an empty label is a miss.
    assert sized == {1: "Free", 2: "Invalid size"}


def test_join_fallbacks_beyond_the_map_bound(shop, monkeypatch):
    """Lookups too big for a literal map are joined instead, with the same results."""
    expected = {
        "gender": {r.customer_id: r.gender for r in lookups.customers_with_gender(
            shop["customers"], shop["genders"]).collect()},
        "size": {r.product.product_id: r.size for r in lookups.products_with_size(
            shop["products"], shop["sizes"]).collect()},
        "status": {r.order_id: r.order_statuses for r in lookups.orders_with_statuses(
            shop["shop_orders"], shop["order_statuses"]).collect()},
    }
    monkeypatch.setattr(lookups, "MAX_MAP_ENTRIES", 2)
    assert lookups.label_map(lookups.lookup_table(shop["genders"], "gender_id", "gender"),
                             "gender_id", "gender") is None
    got_gender = {r.customer_id: r.gender for r in lookups.customers_with_gender(
        shop["customers"], shop["genders"]).collect()}
    got_size = {r.product.product_id: r.size for r in lookups.products_with_size(
        shop["products"], shop["sizes"]).collect()}
    got_status = {r.order_id: r.order_statuses for r in lookups.orders_with_statuses(
        shop["shop_orders"], shop["order_statuses"]).collect()}
    assert got_gender == expected["gender"]
    assert got_size == expected["size"]
    assert got_status == expected["status"]


def test_validation_fallbacks_beyond_the_map_bound(spark, data_dir, monkeypatch):
    from conftest import bag, tables
    from shoplens.operators import quality
    from shoplens.sources.tables import read_table
    tables_dir = tables(data_dir, "odd")
    t = {n: read_table(spark, tables_dir, n) for n in ("customers", "products", "shop_orders", "genders",
                                                       "sizes", "order_statuses")}
    runs = {
        "customers": lambda: quality.check_customers(t["customers"], t["genders"]).select("customer_id", "reasons"),
        "products": lambda: quality.check_products(t["products"], t["sizes"]).select("product", "reasons"),
        "orders": lambda: quality.check_orders(t["shop_orders"], t["customers"], t["order_statuses"])
        .select("order_id", "reasons"),
    }
    expected = {k: bag(f().collect()) for k, f in runs.items()}
    monkeypatch.setattr(lookups, "MAX_MAP_ENTRIES", 2)
    for k, f in runs.items():
        assert bag(f().collect()) == expected[k], k


def test_report_numbers_use_jvm_notation(spark, shop):
    # Made-up single order worth 14,534,000 rupees: reports switch to scientific form from 10^7.
    big = spark.createDataFrame(
        [(1, shop["customers"].first(), 1, [(tuple(shop["products"].first()), 5814, 4)])], schemas.ORDER)
    line = reports.sales_report_lines(big).first().line
    assert line.endswith("Total Sales: 5814000.0")
    bigger = spark.createDataFrame(
        [(1, shop["customers"].first(), 1, [(tuple(shop["products"].first()), 14534, 4)])], schemas.ORDER)
    assert reports.sales_report_lines(bigger).first().line.endswith("Total Sales: 1.4534E7")


def test_generators_refuse_an_empty_pool(spark, shop):
    from shoplens.operators import generate
    no_stock = shop["products"].where("quantity = 0")
    with pytest.raises(ValueError, match="no orderable products"):
        generate.generate_orders(shop["customers"], no_stock, 5)
    with pytest.raises(ValueError, match="no customers"):
        generate.generate_orders(shop["customers"].limit(0), shop["products"], 5)


def test_empty_lookup_decodes_everything_as_missing(spark, shop):
    empty = spark.createDataFrame([], schemas.GENDER)
    got = {r.gender for r in lookups.customers_with_gender(shop["customers"], empty).collect()}
    assert got == {"Unknown"}
    statuses = spark.createDataFrame([], schemas.ORDER_STATUS)
    decoded = lookups.orders_with_statuses(shop["shop_orders"], statuses).collect()
    assert all(set(r.order_statuses) == {""} for r in decoded)


def test_an_item_without_price_is_skipped_like_sql_sum(spark, shop):
    # Made-up order whose second item lost its price: the total keeps the first item only.
    product = tuple(shop["products"].first())
    no_price = (product[0], product[1], product[2], product[3], None, product[5], product[6])
    rows = [(5, shop["customers"].first(), 5, [(product, 2, 1), (no_price, 3, 1)])]
    o = spark.createDataFrame(rows, schemas.ORDER)
    assert [tuple(r) for r in orders.order_totals(o).collect()] == [(5, 2 * product[4])]


def test_the_last_label_wins_where_an_order_is_given(spark):
    rows = [(1, "old", 1), (1, "new", 5), (1, "new", 5), (2, "only", None), (2, None, 3), (None, "x", 1)]
    dim = spark.createDataFrame(rows, "id int, label string, stored_at int")
    assert {tuple(r) for r in lookups.lookup_table(dim, "id", "label", "stored_at").collect()} == {(1, "new"), (2, None)}
    with pytest.raises(Exception, match="more than one label"):
        lookups.lookup_table(dim, "id", "label").collect()
    tied = dim.union(spark.createDataFrame([(1, "newer", 5)], dim.schema))
    with pytest.raises(Exception, match="more than one label"):
        lookups.lookup_table(tied, "id", "label", "stored_at").collect()
