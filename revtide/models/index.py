"""A revenue index for the typical company that is robust to listings, delistings and missing filings.

It uses a two-way fixed effects model, ``ln(revenue) = company level + month effect``. Given the month effects, each
company's least-squares level is a simple mean, so the levels can be eliminated exactly, leaving one linear system in
the month effects.

The system matrix is never materialized. A company couples every pair of its months, but those months form a few
contiguous runs, so its contribution is determined by the run boundaries (edges). Spark aggregates the couplings between
edges, and the conjugate gradient method solves the system from these sums, whose count depends only on the date range.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    ln,
    sort_array,
    struct,
    transform,
)

from revtide.functions.months import period_to_month, month_to_period
from revtide.session import run_concurrently
from revtide.sources.workspace import materialize

RESIDUAL_TOLERANCE = 1e-14


def compute_market_index(facts: DataFrame) -> DataFrame:
    """Compute the index for each month with positive revenue, with the earliest month as base 100.

    The index is null for months that no chain of companies connects to the base month.
    """
    observation = struct(
        month_to_period("date").alias("period"), ln("revenue").alias("log_revenue")
    )
    company_aggs = (
        collect_list(observation).alias("months"),
        avg(ln("revenue")).alias("level"),
    )
    companies = materialize(
        facts.filter(col("revenue") > 0).groupBy("code").agg(*company_aggs)
    )
    month_aggs = (
        count("*").alias("n_companies"),
        F.sum(col("log_revenue") - col("level")).alias("excess"),
    )
    by_month = (
        companies.select("level", inline("months")).groupBy("period").agg(*month_aggs)
    )
    months, couplings = run_concurrently(
        facts.sparkSession, by_month.toArrow, _compute_edge_couplings(companies).toArrow
    )
    effects = (
        _solve_month_effects(months, couplings) if months.num_rows else np.empty(0)
    )
    values = pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    index_table = months.drop_columns("excess").append_column("index_value", values)
    index_df = facts.sparkSession.createDataFrame(
        index_table, "period int, n_companies bigint, index_value double"
    )
    return index_df.select(
        period_to_month("period").alias("date"), "n_companies", "index_value"
    )


def _compute_edge_couplings(companies: DataFrame) -> DataFrame:
    """For each pair of edges, count the companies that have both and sum the reciprocals of their month counts.

    An edge has sign 1 at the first period of a contiguous run and -1 at the period after the run ends.
    """
    periods = col("months.period")
    next_periods = transform(periods, lambda period: period + 1)
    starts = transform(
        array_except(periods, next_periods),
        lambda period: struct(period.alias("at"), lit(1)),
    )
    ends = transform(
        array_except(next_periods, periods),
        lambda period: struct(period.alias("at"), lit(-1)),
    )
    return (
        companies.groupBy(sort_array(concat(starts, ends)).alias("edges"))
        .agg(
            F.sum(1 / F.size(periods)).alias("weight"), count("*").alias("n_companies")
        )
        .select("*", inline("edges").alias("row", "row_sign"))
        .select("*", inline("edges").alias("column", "column_sign"))
        .groupBy("row", "row_sign", "column", "column_sign")
        .agg(F.sum("weight"), F.sum("n_companies"))
    )


def _solve_month_effects(months: pa.Table, couplings: pa.Table) -> np.ndarray:
    """Solve for the month effects with the earliest fixed at 0. Months outside its connected component get NaN."""
    periods, n_companies, demeaned_sums = (
        column.to_numpy() for column in months.columns
    )
    row, row_sign, column, column_sign, weight, pair_counts = (
        column.to_numpy() for column in couplings.columns
    )
    row, column, periods = (
        row - periods.min(),
        column - periods.min(),
        periods - periods.min(),
    )
    size = row.max() + 1
    signed_weight = row_sign * column_sign * weight
    filer_counts = np.bincount(periods, n_companies, size)

    # Adjacent months are in the same segment if any company has both. Companies with gaps connect separate segments.
    is_start_pair = (row_sign > 0) & (column_sign > 0)
    segment = np.cumsum(
        filer_counts
        == np.bincount(row, pair_counts * is_start_pair * (row == column), size)
    )
    reachable = np.arange(size + 1) == segment[0]
    while (
        frontier := is_start_pair
        & reachable[segment[row]]
        & ~reachable[segment[column]]
    ).any():
        reachable[segment[column[frontier]]] = True
    is_free = reachable[segment] & (np.arange(size) > 0)

    def matvec(effects: np.ndarray) -> np.ndarray:
        suffix_sums = np.cumsum(effects[::-1])[::-1]
        return is_free * (
            filer_counts * effects
            - np.cumsum(np.bincount(row, signed_weight * suffix_sums[column], size))
        )

    effects = _solve_conjugate_gradient(
        matvec,
        is_free * np.bincount(periods, demeaned_sums, size),
        np.maximum(filer_counts, 1),
    )
    return np.where(reachable[segment], effects, np.nan)[periods]


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    error = initial_error = residual @ direction
    while error > RESIDUAL_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / prev_error * direction
    return solution
