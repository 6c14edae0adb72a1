"""Predefined queries that take a Spark session and an input table source, and return a DataFrame.

Queries that write data also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The files in ``sql`` contain equivalent queries in plain SQL.
"""
