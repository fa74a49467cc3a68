"""Filters that select the incoming rows to upsert. Both inputs must have one row per company and month."""

from collections.abc import Callable, Sequence
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from revtide.operators.updates import UPDATE_ORDER
from revtide.schemas import FACT_KEY


def filter_new_or_later(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that are new or were fetched after the stored row. A null fetch time counts as oldest."""
    return _drop_superseded(ge, UPDATE_ORDER, incoming, stored)


def filter_new_or_earlier(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that are new or were first seen before the stored row."""
    return _drop_superseded(le, ("first_seen_at", "update_id"), incoming, stored)


def _drop_superseded(
    supersedes: Callable[[Column, Column], Column],
    order_cols: Sequence[str],
    incoming: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    stored_versions = stored.filter(col(order_cols[0]).isNotNull()).select(
        *FACT_KEY, struct(*order_cols).alias("rival")
    )
    stored_version = col("rival")
    joined = incoming.join(stored_versions, list(FACT_KEY), "left")
    return joined.filter(
        stored_version.isNull() | ~supersedes(stored_version, struct(*order_cols))
    ).drop("rival")
