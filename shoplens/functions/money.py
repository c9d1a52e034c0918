"""Money arithmetic that is exact to the cent.

Prices are stored as doubles.  Each price is cast to DECIMAL(18,2) before it
is multiplied and summed, and the sum is turned back into a double last, so
the result does not depend on how rows are partitioned or ordered.

Order values are computed from the leaf arrays ``order_items.quantity`` and
``order_items.product_specs.price``.  Reading those two leaves rather than
whole items lets Parquet prune every other nested field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)


def price(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(PRICE)


def line_value(units: Column | str, unit_price: Column | str) -> Column:
    """Units times price, as an exact decimal."""
    u = F.col(units) if isinstance(units, str) else units
    return (price(unit_price) * u).cast(AMOUNT)


def item_prices(items: str = "order_items") -> Column:
    return F.col(f"{items}.product_specs.price")


def item_units(items: str = "order_items") -> Column:
    return F.col(f"{items}.quantity")


def order_value(items: str = "order_items") -> Column:
    """Sum of units times embedded price over an order's items; 0 without items."""
    values = F.zip_with(item_units(items), item_prices(items),
                        lambda u, p: (p.cast(PRICE) * u).cast(AMOUNT))
    # Like SQL SUM, an item whose value is null is skipped rather than voiding the total.
    total = F.aggregate(values, F.lit(0).cast(AMOUNT),
                        lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast(AMOUNT))).cast(AMOUNT))
    return F.coalesce(total, F.lit(0).cast(AMOUNT))


def order_units(items: str = "order_items") -> Column:
    """Total units bought over an order's items, as BIGINT; 0 without items."""
    units = F.aggregate(item_units(items), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint")))
    return F.coalesce(units, F.lit(0).cast("bigint"))


def item_count(items: str = "order_items") -> Column:
    """Number of items, counted on one leaf array so that no other item field is read."""
    return F.coalesce(F.size(item_units(items)), F.lit(0)).cast("int")


def sum_amount(col: Column | str) -> Column:
    """Sum exact decimal amounts and hand the result back as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double")
