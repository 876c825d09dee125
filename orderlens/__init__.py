"""orderlens: batch and streaming customer analytics on Apache Spark.

The library reads a retail order model (customers, products, orders and
order lines), audits it against its declared constraints, and builds one
analytics row per customer: distinct orders, revenue, average order value
and top category by revenue. Every step is a DataFrame-to-DataFrame
function, so the whole job is one lazy plan that Catalyst optimizes and the
cluster executes in parallel.
"""

__version__ = "0.1.0"
