"""Test metrics on series small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtide.operators.dashboard import build_trend_views
from revtide.operators.metrics import build_metrics_table, compute_year_to_date
from revtide.operators.rankings import rank_by_size, yoy_ranking
from tests.support import (
    assert_same_rows,
    column,
    collect_rows,
    make_revenue_series,
    table,
)


def history(spark, *company_series):
    return table(
        spark, "revenue_history", [row for series in company_series for row in series]
    )


def compute_metric(spark, metric_name, revenues, start="2020-01", **options):
    return column(
        build_metrics_table(
            history(spark, make_revenue_series("1001", start, revenues)), **options
        ),
        metric_name,
        "date",
    )


def test_mom_spans_gaps_unless_calendar_aligned(spark):
    assert compute_metric(spark, "mom", [100, None, 150]) == [None, 50.0]
    assert compute_metric(spark, "mom", [100, None, 150], by_calendar=True) == [
        None,
        None,
    ]


def test_rolling_metrics_require_full_window(spark):
    assert compute_metric(spark, "ma3", [10, 20, 30, None, 40], start="2020-11") == [
        None,
        None,
        20.0,
        30.0,
    ]
    assert compute_metric(
        spark, "ma3", [10, 20, 30, None, 40], start="2020-11", by_calendar=True
    ) == [None, None, 20.0, None]
    assert compute_metric(spark, "ttm_yoy", [100] * 12 + [150] * 12) == [None] * 23 + [
        50.0
    ]


def test_first_row_and_ties_are_record_highs(spark):
    assert compute_metric(spark, "record", [-5, 100, 100, 90, 120]) == [
        True,
        True,
        True,
        False,
        True,
    ]


def test_ytd_resets_in_january(spark):
    assert compute_metric(spark, "cum", [1] * 14, start="2020-12") == [
        1,
        *range(1, 13),
        1,
    ]


def test_partial_base_year_is_flagged_as_not_comparable(spark):
    rows = {
        row["date"]: row
        for row in collect_rows(
            compute_year_to_date(
                history(spark, make_revenue_series("1001", "2018-12", [100] * 14))
            )
        )
    }
    assert (rows["2019-12"]["cum_yoy"], rows["2019-12"]["ytd_comparable"]) == (
        1100.0,
        False,
    )
    assert (rows["2020-01"]["cum_yoy"], rows["2020-01"]["ytd_comparable"]) == (
        0.0,
        True,
    )


def test_yoy_ranking_sorts_nulls_last_and_excludes_late_filers(spark):
    facts_df = history(
        spark,
        make_revenue_series("0001", "2021-01", [9]),
        make_revenue_series("2000", "2020-01", [10] * 12 + [5]),
        make_revenue_series("9999", "2020-01", [10] * 12 + [20]),
        make_revenue_series("10000", "2020-01", [1] * 12 + [2]),
        make_revenue_series("3000", "2019-12", [1] * 12 + [99]),
    )
    assert column(yoy_ranking(facts_df), "code", "rank") == [
        "10000",
        "9999",
        "2000",
        "0001",
    ]
    assert column(rank_by_size(facts_df), "code", "rank") == [
        "3000",
        "9999",
        "0001",
        "2000",
        "10000",
    ]


@pytest.mark.parametrize(
    ("start", "shown"), [("2020-03", [20.0]), ("2020-04", [None, None, 20.0])]
)
def test_trend_view_filters_after_computing_metrics_and_falls_back_to_full_series(
    spark, start, shown
):
    requests_df = table(
        spark,
        "view_requests",
        [{"request_id": 1, "code": "1001", "unit": "k", "start_month": start}],
    )
    facts_df = history(spark, make_revenue_series("1001", "2020-01", [10, 20, 30]))
    assert column(build_trend_views(requests_df, facts_df), "ma3", "date") == shown


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-3, 50), min_size=25, max_size=40),
    st.integers(1, 12),
    st.randoms(use_true_random=False),
)
def test_gapless_metrics_are_independent_of_alignment_and_row_order(
    spark, revenues, first_month, rng
):
    rows = make_revenue_series("1001", f"2020-{first_month:02d}", revenues)
    shuffled_df = history(spark, rng.sample(rows, len(rows))).repartition(3)
    assert_same_rows(
        build_metrics_table(shuffled_df, by_calendar=True),
        build_metrics_table(history(spark, rows)),
    )
