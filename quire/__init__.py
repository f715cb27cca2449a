"""Bookshop sales analytics on Spark.

The library turns the nightly customer, catalogue and sales exports into cleaned tables,
daily and per-title summaries, a star schema and an operational warehouse, and answers the
daily-sales, best-seller and purchase-history requests. Every step is a DataFrame function
built from Spark's own operators, so Catalyst plans it and the work scales with the cluster.
"""
