"""Test physical plan properties that matter at scale, including the plans of checkpoints, writes and batches."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from revtide.plans import (
    collection,
    dashboard,
    extraction,
    feed,
    growth,
    market,
    planning,
)
from revtide.plans.catalog import discover_queries
from tests.support import LARGE_TABLE_CONF, settings

UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


@pytest.fixture
def plans_of(spark, small_data_dir, capsys, monkeypatch):
    dataframe_cls = type(spark.range(0))
    for action in ("checkpoint", "toArrow", "collect"):

        def explain_and_run(df, original=getattr(dataframe_cls, action)):
            df.explain()
            return original(df)

        monkeypatch.setattr(dataframe_cls, action, explain_and_run)

    for file_format in ("parquet", "csv", "json"):

        def explain_and_write(
            writer, *args, original=getattr(DataFrameWriter, file_format), **options
        ):
            writer._df.explain()
            return original(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, file_format, explain_and_write)

    def capture_plans(query, conf=LARGE_TABLE_CONF):
        with settings(spark, conf | {"spark.sql.maxMetadataStringLength": "500"}):
            query(spark, small_data_dir).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize("query", discover_queries().values())
def test_no_cross_join_row_wise_udf_or_unpartitioned_window(plans_of, query):
    plans = plans_of(query)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not UNPARTITIONED_WINDOW.search(plans)


def test_unpartitioned_window_is_detected(plans_of):
    for window in ("row_number() OVER (ORDER BY id)", "sum(id) OVER ()"):
        assert UNPARTITIONED_WINDOW.search(
            plans_of(lambda spark, _, window=window: spark.range(1).selectExpr(window))
        )


@pytest.mark.parametrize(
    "query",
    [
        growth.revenue_metrics,
        growth.calendar_metrics,
        growth.ytd_growth,
        dashboard.latest_kpis,
        dashboard.recent_months,
    ],
)
def test_metrics_shuffle_once_sort_once_and_prune_columns(plans_of, query):
    plans = plans_of(query)
    assert (plans.count("Exchange"), plans.count("Sort ")) == (1, 1)
    assert "ReadSchema: struct<date:string,code:string,revenue:double>" in plans


@pytest.mark.parametrize(
    "query", [extraction.filing_rows, extraction.page_revenue, planning.run_batches]
)
def test_pages_are_parsed_once_and_status_filter_is_pushed_down(plans_of, query):
    plans = plans_of(query)
    assert plans.count("split_batch") == 1
    assert "EqualNullSafe(status,200)" in plans


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (collection.store_upsert, "revenue_updates"),
        (collection.analyze_and_export, "revenue_history"),
    ],
)
def test_job_scans_largest_table_once(plans_of, query, table):
    assert plans_of(query).count(f"{table}.parquet") == 1


def test_backfill_does_not_broadcast_company_months_even_for_small_files(plans_of):
    plans = plans_of(
        collection.backfill_companies, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    assert not re.search(r"BroadcastHashJoin \[[^]]*\b(date|period)#", plans)
    assert "Generate explode" not in plans


def test_top_five_limit_is_applied_before_shuffle(plans_of):
    assert re.search(
        "WindowGroupLimit .* 5, Partial", plans_of(market.group_growth_leaders)
    )


@pytest.mark.parametrize("query", [feed.filing_punctuality, feed.frequent_codes_approx])
def test_total_aggregation_reuses_feed_exchange(spark, small_data_dir, capsys, query):
    result_df = query(spark, small_data_dir)
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
