"""DataFrame operators that Spark lacks or that need special handling for skewed keys.

They take and return DataFrames and are independent of the business tables.
"""
