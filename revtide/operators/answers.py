"""Parse raw JSON API responses into monthly revenue records.

The quota cutoff and the inferred unit apply to a whole run. A run may hold a large share of all responses, so both
are computed by aggregation and joined back; parsed responses are checkpointed so that each body is read only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    rint,
    trim,
    when,
)

from revtide.functions.documents import DocumentSchema
from revtide.functions.months import period_to_month
from revtide.functions.numbers import NTD_PER_STORED_UNIT, parse_decimal
from revtide.operators.skew import broadcast_if_small, repartition_small_scan
from revtide.sources.workspace import materialize

# Record fields are declared as strings because the API sends numbers as strings and codes as numbers.
API_RESPONSE_SCHEMA = DocumentSchema(
    fields="status double",
    array="data",
    record_fields="stock_id string, revenue_year string, revenue_month string, revenue string",
)

QUOTA_STATUS = 402

# No company earns this many thousands of NTD in a month, so a run with a larger value must be in plain NTD.
PLAIN_NTD_THRESHOLD = 1e10


def extract_api_revenue(raw_api: DataFrame, plain_ntd: bool | None = None) -> DataFrame:
    """Return the complete records received before each run's first quota error, with revenue in thousands of NTD.

    The unit is inferred per run, which is unreliable if a run has only small companies. Set ``plain_ntd`` to override.
    """
    records = materialize(_extract_records(raw_api))
    response_id = col("response_id")
    quota_at = col("quota_at")
    is_complete = (
        col("period").isNotNull() & col("code").isNotNull() & col("revenue").isNotNull()
    )
    is_large = is_complete & (col("revenue") > PLAIN_NTD_THRESHOLD)
    annotated = _with_first_response_ids(
        records, quota_at=col("is_quota"), large_at=is_large
    )

    inferred_plain_ntd = coalesce(
        col("large_at") < quota_at, col("large_at").isNotNull()
    )
    rescaled = inferred_plain_ntd if plain_ntd is None else lit(plain_ntd)
    return annotated.filter(
        is_complete & (quota_at.isNull() | (response_id < quota_at))
    ).select(
        "response_id",
        "pos",
        "run_id",
        period_to_month("period").alias("date"),
        "code",
        (col("revenue") / when(rescaled, NTD_PER_STORED_UNIT).otherwise(1.0)).alias(
            "revenue"
        ),
        rescaled.alias("rescaled"),
    )


def summarize_run_units(api_revenue: DataFrame) -> DataFrame:
    """Summarize ``extract_api_revenue`` output per run: rescaled flag, row count and max revenue in stored units."""
    runs = api_revenue.groupBy("run_id", "rescaled")
    return runs.agg(
        count("*").alias("n_figures"), F.max("revenue").alias("max_revenue")
    )


def compute_api_coverage(raw_api: DataFrame) -> DataFrame:
    """Return each request's outcome and, for successful responses, the number of records."""
    request_cols = ("response_id", "run_id", "code")
    responses = _parse_responses(raw_api).select(
        *request_cols,
        "is_quota",
        col("answer").isNull().alias("unreadable"),
        array_size("data").alias("length"),
    )
    outcome = (
        when(col("response_id") > col("quota_at"), "after_quota")
        .when(col("unreadable"), "unreadable")
        .when(col("is_quota"), "quota")
        .when(col("length") > 0, "ok")
        .otherwise("empty")
    )
    n_months = when(outcome == "ok", col("length")).otherwise(0)
    annotated = _with_first_response_ids(
        materialize(responses), quota_at=col("is_quota")
    )
    return annotated.select(
        *request_cols, outcome.alias("outcome"), n_months.alias("n_months")
    )


def _parse_responses(raw_api: DataFrame) -> DataFrame:
    responses = repartition_small_scan(raw_api, "response_id").withColumn(
        "answer", API_RESPONSE_SCHEMA.parse("body")
    )
    is_quota = col("answer.status").eqNullSafe(QUOTA_STATUS)
    return responses.withColumns(
        {"is_quota": is_quota, "data": API_RESPONSE_SCHEMA.records("body", "answer")}
    )


def _extract_records(raw_api: DataFrame) -> DataFrame:
    """Return one row per record that has all fields, and at least one per quota error. Invalid values become null."""
    response_cols = ("response_id", "run_id", "is_quota")
    numeric_cols = {
        name: parse_decimal(trim(name))
        for name in ("revenue_year", "revenue_month", "revenue")
    }
    period = (
        _parse_bounded_int("revenue_year", 9999) * 12
        + _parse_bounded_int("revenue_month", 12)
        - 1
    )
    return (
        _parse_responses(raw_api)
        .select(*response_cols, posexplode_outer("data"))
        .select(*response_cols, "pos", "col.*")
        .filter(
            col("is_quota")
            | expr(
                " AND ".join(
                    f"{name} IS NOT NULL" for name in ("stock_id", *numeric_cols)
                )
            )
        )
        .withColumns(numeric_cols)
        .select(
            *response_cols,
            "pos",
            period.alias("period"),
            col("stock_id").alias("code"),
            "revenue",
        )
    )


def _with_first_response_ids(df: DataFrame, **conditions: Column) -> DataFrame:
    """Add a column per named condition with the run's first matching ``response_id``, or null if none matches."""
    first_ids = (
        F.min(when(condition, col("response_id"))).alias(name)
        for name, condition in conditions.items()
    )
    return df.join(
        broadcast_if_small(df.groupBy("run_id").agg(*first_ids)), "run_id", "left"
    )


def _parse_bounded_int(col_name: str, max_value: int) -> Column:
    number = col(col_name)
    return when(
        number.between(1, max_value) & (number == rint(number)), number.try_cast("int")
    )
