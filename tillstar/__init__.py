"""tillstar: a retail sales star-schema warehouse on Spark.

Reads customer, product and till feeds (and raw CSV drops), validates them,
loads an idempotent star schema, keeps it current from a stream, and answers
the sales reports, all with DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
