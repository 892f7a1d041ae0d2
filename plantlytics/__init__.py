"""Workforce, finance, production and warehouse analytics for manufacturers, on Spark.

Every job is a function ``job(spark, source, **parameters)`` that returns a DataFrame. ``source``
is a folder of Parquet tables or a mapping from table name to DataFrame.
"""
