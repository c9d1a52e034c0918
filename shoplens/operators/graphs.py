"""Customer identity clusters and products bought together.

Identity clusters are connected components of customer ids that share a
contact key (phone number, normalised email).  Each key is first reduced to
links between its customers and the smallest of them, so the rounds that
follow work on pairs of ids, one link per customer and key at most.

Frequent pairs count, per unordered pair of product ids, the distinct order
ids containing both.  Products in fewer than ``min_orders`` orders cannot be
part of a frequent pair (Apriori), so they are removed before pairs are
formed inside each order.  An order with at most ``block`` remaining
products forms its pairs from one sorted id list; a larger order is cut into
hash blocks of about ``block`` products, and its pairs come from joins on
(order, block) pairs, so no single task ever holds or pairs up a whole huge
basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

def contact_edges(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) links: the phone number, and the trimmed lower-case email."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    phone = customers.where(F.col("contact_no").isNotNull()).select(
        "customer_id", F.concat(F.lit("p:"), F.col("contact_no").cast("string")).alias("key"))
    mail = customers.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("key"))
    return phone.unionByName(mail).where(F.col("customer_id").isNotNull()).distinct()


def _stored(links: DataFrame) -> DataFrame:
    """Write links under the shared checkpoint folder and read them back, which cuts the lineage."""
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


BUSY_SHARE = 1_000
"""An id is busy if it has more than one in so many of all links; there are few such ids at any size."""


FEW_LINKS = 100_000
"""So many links have few enough minimums to broadcast them all."""


def with_least(links: DataFrame, count: int) -> DataFrame:
    """``links`` (a, b) plus ``_least``: the smallest b of the same a.

    ``count`` is about the number of links.  Only a few thousand ids can have
    more than a ``BUSY_SHARE``-th of them, so the values of these are
    broadcast and their links stay where they are; the others are shuffled,
    also where Spark underestimates them, unless there are few links in all.
    """
    least = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"), F.count(F.lit(1)).alias("_n"))
    busy = F.col("_n") > F.lit(max(1, count // BUSY_SHARE))
    ordinary = least.where(~busy) if count <= FEW_LINKS else least.where(~busy).hint("merge")
    marked = links.join(F.broadcast(least.where(busy)), F.col("a") == F.col("_a"), "left")
    rest = marked.where(F.col("_a").isNull()).select("a", "b").join(ordinary, F.col("a") == F.col("_a"))
    return marked.where(F.col("_a").isNotNull()).select("a", "b", "_least").unionByName(rest.select("a", "b", "_least"))


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches; ``links`` are pairs (a, b) of longs.

    Rounds of large-star and small-star steps connect every id to ever
    smaller ones until each component is a star around its smallest id.  Each
    step is a grouped minimum and an ordinary join back, so one task streams
    the links of a busy id, as pairs of numbers.  The number of rounds grows
    with the logarithm of a chain's length.  Ids without a link to another id
    are not returned.
    """
    edges = _stored(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).head())
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where(F.col("b") > F.col("a")).join(_smallest_neighbour(both), F.col("a") == F.col("_a"))
                 .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")).distinct())
        small = (large.join(_smallest_neighbour(large), F.col("a") == F.col("_a"))
                 .select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct())
        edges = _stored(small)


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """(customer_id, cluster_id): the smallest customer id linked to it through shared keys."""
    edges = _stored(contact_edges(customers).select(F.col("key").alias("a"), F.col("customer_id").alias("b")))
    links = with_least(edges, edges.count()).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (ids.join(connected_components(links), F.col("customer_id") == F.col("id"), "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))


ORDERS_PER_TASK = 100_000
"""Orders whose pairs one task forms and counts, about; most pairs are rare, so its memory grows with them."""

PAIR_BLOCK = 256
"""Largest basket paired inside one row; bigger baskets are split into blocks."""


def _pairs_in_lists(baskets: DataFrame) -> DataFrame:
    """(a, b) pairs, a < b, from each order's sorted id list (small baskets)."""
    per_order = baskets.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("ids"))
    n = F.size("ids")
    pairs = per_order.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice("ids", i + 1, F.greatest(n - i, F.lit(0))),
                              lambda b: F.struct(F.element_at("ids", i).alias("a"), b.alias("b")))))).alias("p"))
    return pairs.select(F.col("p.a").alias("a"), F.col("p.b").alias("b"))


def _pairs_in_blocks(baskets: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """(a, b) pairs, a < b, of big baskets: products hashed into blocks, joined block pair by block pair."""
    nblocks = sizes.select("order_id", F.ceil(F.col("m") / F.lit(block)).cast("int").alias("nb"))
    placed = (baskets.join(nblocks, "order_id")
              .withColumn("blk", F.pmod(F.xxhash64("product_id"), F.col("nb")).cast("int")))
    block_pairs = (nblocks.select("order_id", "nb", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bi"))
                   .select("order_id", "bi", F.explode(F.sequence(F.col("bi"), F.col("nb") - 1)).alias("bj")))
    left = placed.select("order_id", F.col("blk").alias("bi"), F.col("product_id").alias("pa"))
    right = placed.select("order_id", F.col("blk").alias("bj"), F.col("product_id").alias("pb"))
    joined = block_pairs.join(left, ["order_id", "bi"]).join(right, ["order_id", "bj"])
    kept = joined.where((F.col("bi") < F.col("bj")) | (F.col("pa") < F.col("pb")))
    return kept.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))


def frequent_product_pairs(orders: DataFrame, min_orders: int = 3, block: int = PAIR_BLOCK) -> DataFrame:
    """(product_a, product_b, orders) for pairs bought together in at least ``min_orders`` orders."""
    baskets = (orders.select("order_id", F.explode(
        F.col("order_items.product_specs.product.product_id")).alias("product_id"))
        .distinct())
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    tasks = max(1, -(-orders.count() // ORDERS_PER_TASK))
    kept = baskets.join(frequent, "product_id", "left_semi").repartition(tasks, "order_id")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= 2)
    sized = kept.join(sizes, "order_id")
    small = sized.where(F.col("m") <= block).select("order_id", "product_id")
    big = sized.where(F.col("m") > block).select("order_id", "product_id")
    big_sizes = sizes.where(F.col("m") > block)
    pairs = _pairs_in_lists(small).unionByName(_pairs_in_blocks(big, big_sizes, block))
    counts = pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders)


def product_pair_lift(orders: DataFrame, min_orders: int = 3, block: int = PAIR_BLOCK) -> DataFrame:
    """Frequent pairs with each product's order support, confidence a->b and lift.

    With N orders holding items, n_a orders containing a and n_ab both:
    confidence = n_ab / n_a and lift = n_ab * N / (n_a * n_b); a lift above 1
    means the pair sells together more often than independent choice would.
    """
    baskets = (orders.select("order_id", F.explode(
        F.col("order_items.product_specs.product.product_id")).alias("product_id"))
        .distinct())
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    pairs = frequent_product_pairs(orders, min_orders, block)
    a = support.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    b = support.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a", "product_b", "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") / F.col("orders_a").cast("double")).alias("confidence_a_to_b"),
        (F.col("orders").cast("double") * total.cast("double")
         / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double"))).alias("lift"))


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, UNNEST(order_items).product_specs.product.product_id AS pid
           FROM shop_orders)
SELECT x.pid AS product_a, y.pid AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.pid < y.pid
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

PRODUCT_PAIR_LIFT_SQL = """
WITH b AS (SELECT DISTINCT order_id, UNNEST(order_items).product_specs.product.product_id AS pid
           FROM shop_orders),
s AS (SELECT pid, COUNT(*) AS n FROM b GROUP BY pid),
t AS (SELECT COUNT(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.pid AS product_a, y.pid AS product_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.pid < y.pid
      GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT p.product_a, p.product_b, p.orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(p.orders AS DOUBLE) / sa.n AS confidence_a_to_b,
       CAST(p.orders AS DOUBLE) * t.total / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.pid = p.product_a JOIN s sb ON sb.pid = p.product_b, t
"""
