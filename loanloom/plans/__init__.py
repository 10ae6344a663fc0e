"""Built-in queries over a directory of the lender's tables.

Each query takes a Spark session and the data directory and returns a DataFrame. Queries that also write data
take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each ``_sql`` module holds
independent DuckDB reference queries that the tests compare with the matching Spark module's results.
"""
