"""tillstream: point-of-sale analytics on Spark.

Catalogue, orders, expenses and till inputs of a fast-food business are held as
Parquet tables; every job here is a plain function from DataFrames to
DataFrames, so Catalyst plans each one and it scales from a laptop to a
cluster.  See README.md for the list of jobs.
"""

from tillstream.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
