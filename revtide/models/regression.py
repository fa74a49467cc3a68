"""Least squares as an aggregation: the normal equations are sums, so Spark can compute them per group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normal_equations(features: Sequence[str], target: str) -> Column:
    """Aggregate the matrix ``[X'X | X'y]``, flattened in row-major order. Symmetric entries are summed only once."""
    products = (
        " * ".join(sorted((row, column)))
        for row in features
        for column in (*features, target)
    )
    return expr(f"array({', '.join(f'sum({product})' for product in products)})")
