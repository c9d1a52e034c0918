"""Small hand-worked shop: five customers, six products, five orders.

All names, emails and phone numbers are made up for the tests.  Every
expected value in the tests was worked out by hand from these rows.
"""

from __future__ import annotations

from shoplens import schemas

GENDERS = [(1, "Male"), (2, "Female"), (3, "Others")]
SIZES = [(1, "XS"), (2, "S"), (3, "M"), (4, "L"), (5, "XL"), (6, "XXL")]
STATUSES = [(1, "Confirmed"), (2, "Processed"), (3, "Shipped"), (4, "Delivered"),
            (5, "Cancelled"), (6, "Returned"), (7, "Refunded")]


def customer(cid: int, gender_id: int) -> tuple:
    return (cid, (f"F{cid}", f"L{cid}"), f"c{cid}@example.com", 7000000000 + cid, "Solan, HP", 40, gender_id)


CUSTOMERS = [customer(1, 1), customer(2, 2), customer(3, 3), customer(4, -1), customer(5, 9)]

PRODUCT_ROWS = {
    31: ((31, 2, "Red"), "Shirt", "Acme", "linen", 1000.0, 10, 1),
    72: ((72, 1, "Red"), "Jeans", "Acme", "denim", 2500.0, 50, 1),
    3: ((3, -1, "Black"), "Hoodie", "Acme", "cotton", 899.0, 5, 1),
    4: ((4, 7, "Black"), "Jacket", "Acme", "satin", 3999.0, 20, 1),
    5: ((5, 6, "Blue"), "Shirt", "Acme", "linen", 1500.0, 0, 0),
    6: ((6, 3, "Olive"), "Shirt", "Acme", "linen", 2499.0, 1, 1),
}
PRODUCTS = list(PRODUCT_ROWS.values())


def order(order_id: int, cid: int, items: list[tuple[int, int, int]]) -> tuple:
    snap = next(c for c in CUSTOMERS if c[0] == cid)
    return (order_id, snap, order_id,
            [(PRODUCT_ROWS[pid], units, status) for pid, units, status in items])


ORDERS = [
    order(82, 1, [(31, 2, 4), (72, 1, 8), (31, 11, 5)]),
    order(10, 2, [(72, 50, 1), (72, 50, 6)]),
    order(11, 2, [(72, 50, 7), (72, 50, 2)]),
    order(12, 3, [(72, 50, 3), (72, 50, 3), (72, 50, 3), (72, 49, 4), (6, 1, 1)]),
    order(13, 4, [(6, 2, 8)]),
]


def frames(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER),
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCT),
        "shop_orders": spark.createDataFrame(ORDERS, schemas.ORDER),
        "genders": spark.createDataFrame(GENDERS, schemas.GENDER),
        "sizes": spark.createDataFrame(SIZES, schemas.SIZE),
        "order_statuses": spark.createDataFrame(STATUSES, schemas.ORDER_STATUS),
    }
