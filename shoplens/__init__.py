"""shoplens: e-commerce analytics on Spark DataFrames.

Reads nested customer, product and order records, decodes them against small
lookup tables and answers questions about inventory, order value, premium
customers, retention and product sales.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and the same code runs on a
laptop or a cluster.
"""

__all__ = ["session", "schemas"]
