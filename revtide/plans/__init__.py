"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new directory under the
shared checkpoint directory, leave the inputs unchanged and return their output as read back. Each module has a
companion ``_sql`` module with equivalent DuckDB queries wherever SQL can express them; the tests compare the two.
"""
