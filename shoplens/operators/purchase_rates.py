"""How often customers will order again, from a model of their purchase rates.

After the first order, each customer orders at a constant random rate; the
rates follow one gamma distribution with shape r and mean r / a.  Both
parameters maximise the likelihood of all customers' repeat orders.  For a
given a the best r follows from a few sums over the customers, so each pass
adds up these sums for a whole grid of values of a, and the next grid lies
between the two values where the slope of the likelihood changes its sign.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.timelines import ARRIVAL
from shoplens.session import checkpoint_root

GRID = 16
PASSES = 8
DAY = 86_400_000_000


def repeat_orders(orders: DataFrame) -> DataFrame:
    """(customer_id, repeat_orders, days): orders after a customer's first, and the days from then to the latest line.

    Lines with one order id are one order: the first of them.
    """
    first = orders.groupBy("order_id").agg(
        F.min(F.struct(*ARRIVAL, F.col("customer.customer_id").alias("customer_id"))).alias("first"))
    customers = first.groupBy("first.customer_id").agg((F.count(F.lit(1)) - 1).alias("repeat_orders"),
                                                       F.min("first.arrived_at").alias("_since"))
    latest = F.lit(orders.agg(F.max(F.unix_micros("arrived_at"))).first()[0])
    return customers.select("customer_id", "repeat_orders", ((latest - F.unix_micros("_since")) / DAY).alias("days"))


def _shape(a: float, logs: float, counts: np.ndarray, customers: np.ndarray) -> float:
    """The r that maximises the likelihood for this a; ``logs`` is the sum of ln(1 + days / a).

    ``customers`` have at least 1, 2, ... repeat orders (``counts``).
    """
    slope = lambda r: (customers / (r + counts - 1)).sum() - logs
    low, high = 1e-12, 1e12
    for _ in range(200):
        middle = np.sqrt(low * high)
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return float(np.sqrt(low * high))


def fit_rates(customers: DataFrame) -> tuple[float, float] | None:
    """(r, a) of greatest likelihood, or None if the likelihood has no finite maximum.

    ``customers`` has the columns of :func:`repeat_orders`.
    """
    histogram = dict(customers.groupBy("repeat_orders").count().collect())
    longest = customers.agg(F.max("days")).first()[0]
    most = max(histogram, default=0)
    if not most or not longest:
        return None
    counts = np.array(sorted(histogram), float)
    people = np.array([histogram[int(c)] for c in counts], float)
    reach = np.arange(1, most + 1)
    at_least = np.array([people[counts >= c].sum() for c in reach])
    total = people.sum()

    def slopes(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best r for each a, and the slope of the likelihood there, times a."""
        share = F.col("days") / (F.col("days") + F.col("a"))
        # The slope is n r / a - sum((r + x) / (a + days)); times a, it needs no difference of large numbers.
        tried = customers.select("repeat_orders", "days", F.explode(F.array(*[F.lit(float(a)) for a in grid])).alias("a"))
        sums = tried.groupBy("a").agg(F.sum(F.log1p(F.col("days") / F.col("a"))), F.sum(share), F.sum(F.col("repeat_orders") * (1 - share)))
        found = np.array(sorted(map(tuple, sums.collect())))[:, 1:]
        shapes = np.array([_shape(a, logs, reach, at_least) for a, logs in zip(grid, found[:, 0])])
        return shapes, shapes * found[:, 1] - found[:, 2]

    low, high = longest * 1e-6, longest * 1e5
    for _ in range(PASSES):
        grid = np.geomspace(low, high, GRID)
        shapes, slope = slopes(grid)
        falls = np.flatnonzero((slope[:-1] > 0) & (slope[1:] <= 0))
        if not len(falls):
            return None
        low, high = grid[falls[0]], grid[falls[0] + 1]
    return float(shapes[falls[0]]), float(low)


def expected_repeat_orders(orders: DataFrame, days: int = 28) -> DataFrame:
    """(customer_id, repeat_orders, expected_orders): what each customer will order in the next ``days``.

    If the model has no finite optimum, all customers share one rate.
    ``orders`` are valid landed orders with their arrival.
    """
    checkpoint_root(orders.sparkSession)
    customers = repeat_orders(orders).checkpoint()
    fitted = fit_rates(customers)
    if fitted:
        rate = (F.lit(fitted[0]) + F.col("repeat_orders")) / (F.lit(fitted[1]) + F.col("days"))
    else:
        again, time = customers.agg(F.sum("repeat_orders"), F.sum("days")).first()
        rate = F.lit(again / time if again and time else 0.0)
    return customers.select("customer_id", "repeat_orders", (days * rate).alias("expected_orders"))
