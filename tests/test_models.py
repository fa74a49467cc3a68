"""Test models and sketches against brute-force NumPy references, held-out data and injected anomalies."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from revtide.models import anomalies, cells, clusters, forecast, index, peers
from revtide.operators.updates import estimate_coverage
from revtide.plans import feed, market, modelling
from revtide.plans.feed_sql import VALID_UPDATES_SQL
from revtide.plans.growth_sql import REVENUE_METRICS_SQL, SEASONAL_INDEX_SQL
from revtide.sources.inputs import read_history
from tests.support import (
    LARGE_TABLE_CONF,
    add_months,
    assert_same_rows,
    column,
    get_revenue_by_key,
    load,
    collect_rows,
    run_sql,
    make_revenue_series,
    settings,
    table,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_positive_revenue_series(rows):
    series_by_code = defaultdict(dict)
    for (code, month), revenue in sorted(get_revenue_by_key(rows).items()):
        if revenue > 0:
            series_by_code[code][month] = revenue
    return series_by_code


def make_synthetic_history(log_revenues, start="2018-01"):
    """Build a revenue history with one synthetic company per matrix row, alternating between two sectors."""
    companies = (
        make_revenue_series(f"{i:05d}", start, np.exp(row), sector=f"s{i % 2}")
        for i, row in enumerate(log_revenues)
    )
    return [row for company in companies for row in company]


@pytest.mark.parametrize(
    "query",
    [
        modelling.market_index,
        modelling.trend_season_fit,
        modelling.revenue_forecast,
        modelling.next_month_forecast,
        modelling.growth_peers_approx,
        modelling.seasonality_clusters,
        modelling.revenue_anomalies,
        market.growth_quantiles_approx,
        feed.update_coverage_approx,
    ],
)
def test_schema_is_stable_for_empty_and_edge_case_inputs(
    spark, empty_dir, odd_dir, small_data_dir, query
):
    empty_df, edge_case_df, sample_df = (
        query(spark, input_dir) for input_dir in (empty_dir, odd_dir, small_data_dir)
    )
    assert empty_df.dtypes == edge_case_df.dtypes == sample_df.dtypes
    assert not empty_df.collect() and sample_df.collect()
    assert all(
        np.isfinite(value)
        for row in edge_case_df.collect()
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("since", ["0000-01", "2020-01"])
def test_market_index_matches_full_least_squares_solution(spark, folder, since):
    rows = [
        row
        for row in load(folder, "revenue_history")
        if row["revenue"] > 0 and row["date"] >= since
    ]
    codes, company_idx = np.unique([row["code"] for row in rows], return_inverse=True)
    months, month_idx = np.unique([row["date"] for row in rows], return_inverse=True)
    design = np.hstack(
        [np.eye(len(months))[month_idx, 1:], np.eye(len(codes))[company_idx]]
    )
    values = 100 * np.exp(
        [0, *np.linalg.lstsq(design, np.log([row["revenue"] for row in rows]))[0]]
    )
    connected = [0]
    for _ in codes:
        connected = month_idx[
            np.isin(company_idx, company_idx[np.isin(month_idx, connected)])
        ]
    expected = [
        {
            "date": str(months[i]),
            "n_companies": int(count),
            "index_value": float(values[i]) if i in connected else None,
        }
        for i, count in enumerate(np.bincount(month_idx))
    ]
    assert_same_rows(
        index.compute_market_index(
            read_history(spark, folder).filter(col("date") >= since)
        ),
        expected,
    )


def test_market_index_is_null_for_months_disconnected_from_base_month(spark):
    connected = make_revenue_series(
        "1001", "2020-01", [0, 5, 10]
    ) + make_revenue_series("1002", "2020-03", [7, None, 21])
    disconnected = make_revenue_series("1003", "2020-04", [1]) + make_revenue_series(
        "1004", "2020-06", [1, 2]
    )
    values = column(
        index.compute_market_index(
            table(spark, "revenue_history", connected + disconnected)
        ),
        "index_value",
        "date",
    )
    assert values == pytest.approx([100, 200, None, 600, None, None])


def test_market_index_scales_to_thousands_of_months(spark):
    month_effects = np.random.default_rng(5).normal(0, 0.1, 3001)
    history = [
        row
        for i, start in enumerate(range(0, 3000, 50))
        for row in make_revenue_series(
            f"{i:04d}",
            add_months("1800-01", start),
            (i + 1) * np.exp(month_effects[start : start + 60]),
        )
    ]
    values = column(
        index.compute_market_index(table(spark, "revenue_history", history)),
        "index_value",
        "date",
    )
    assert values == pytest.approx(
        100 * np.exp(month_effects - month_effects[0]), rel=1e-9
    )


def test_seasonal_trend_matches_per_company_regression(spark, folder):
    factor_names = ("annual_factor", "season_factor", "february_factor")
    expected = []
    for code, series in get_positive_revenue_series(
        load(folder, "revenue_history")
    ).items():
        year, month = np.array([date.split("-") for date in series], dtype=int).T
        if len(series) >= 24 and len(set(month)) == 12:
            time = year + (month - 1) / 12
            angle = 2 * np.pi * month / 12
            design = np.column_stack(
                [
                    np.ones(len(series)),
                    time - time.mean(),
                    np.sin(angle),
                    np.cos(angle),
                    month == 2,
                ]
            )
            _, slope, sin_coef, cos_coef, feb_coef = np.linalg.lstsq(
                design, np.log(list(series.values()))
            )[0]
            factors = dict(
                zip(
                    factor_names,
                    np.exp([slope, np.hypot(sin_coef, cos_coef), feb_coef]).tolist(),
                )
            )
            expected.append({"code": code, "n_months": len(series), **factors})
    assert_same_rows(modelling.trend_season_fit(spark, folder), expected)


def test_backtest_covers_months_with_two_years_of_contiguous_history(spark, folder):
    history = load(folder, "revenue_history")
    months = [
        add_months(max(row["date"] for row in history), -lag) for lag in range(12)
    ]
    expected = [
        {
            "code": code,
            "date": month,
            "actual": lagged[0],
            "naive": lagged[1] * lagged[12] / lagged[13],
        }
        for code, series in get_positive_revenue_series(history).items()
        for month in months
        if all(lagged := [series.get(add_months(month, -lag)) for lag in range(25)])
    ]
    forecast_df = modelling.revenue_forecast(spark, folder)
    assert_same_rows(forecast_df.drop("forecast"), expected)
    assert all(0 < value < np.inf for value in column(forecast_df, "forecast"))


def test_forecast_beats_both_naive_baselines_on_held_out_months(spark, data_dir):
    revenue = get_revenue_by_key(load(data_dir, "revenue_history"))
    rows = collect_rows(modelling.revenue_forecast(spark, data_dir))
    predictions = [
        (
            row["forecast"],
            row["naive"],
            revenue[row["code"], add_months(row["date"], -1)],
        )
        for row in rows
    ]
    model_error, naive_error, last_month_error = np.median(
        np.abs(np.log(np.array(predictions).T / [row["actual"] for row in rows])),
        axis=1,
    )
    assert len(rows) >= 500
    assert model_error < 0.8 * naive_error and model_error < 0.8 * last_month_error


def test_backtest_has_no_lookahead_leakage(spark, small_data_dir):
    history_df = read_history(spark, small_data_dir)
    month = "2025-09"
    backtest_df = (
        forecast.backtest(history_df).filter(col("date") == month).drop("actual")
    )
    forecast_df = forecast.forecast_next_month(history_df.filter(col("date") < month))
    assert backtest_df.count() > 0
    assert_same_rows(
        forecast_df.join(backtest_df, "code", "left_semi"),
        backtest_df.withColumn("method", lit("model")),
    )


def test_next_month_forecast_covers_every_company(spark):
    cases = {
        "1001": ("2023-07", [8] * 30, 8, "model"),
        "1002": ("2025-11", [5, 6], 6, "last_positive"),
        "1003": ("2024-12", [10, 15, None, *[9] * 9, 20], 30, "naive"),
        "1004": ("2023-07", [7] * 29 + [0], 7, "last_positive"),
        "1005": ("2025-12", [-3], 0, "last_positive"),
        "1006": ("2025-01", [1, 4], 4, "not_filing"),
    }
    history_df = table(
        spark,
        "revenue_history",
        [
            row
            for code, case in cases.items()
            for row in make_revenue_series(code, *case[:2])
        ],
    )
    expected = [
        {"code": code, "date": "2026-01", "forecast": float(value), "method": method}
        for code, (*_, value, method) in cases.items()
    ]
    assert_same_rows(forecast.forecast_next_month(history_df).drop("naive"), expected)


def test_next_month_forecast_is_robust_to_unit_error(spark):
    history_df = table(
        spark,
        "revenue_history",
        make_revenue_series("1001", "2020-01", [500] * 30 + [500_000]),
    )
    assert column(
        forecast.forecast_next_month(history_df), "forecast"
    ) == pytest.approx([500])


def validate_and_score_peers(peers_df, history):
    """Assert that every eligible company has a full, ranked peer list with exact correlations.

    Return the fraction of peers whose correlation is at most 0.02 below the true fifth-highest.
    """
    months = [
        add_months(max(row["date"] for row in history), offset)
        for offset in range(-35, 1)
    ]
    complete_series = {
        code: series
        for code, series in get_positive_revenue_series(history).items()
        if series.keys() >= set(months)
    }
    revenues = {
        code: np.array([series[month] for month in months])
        for code, series in complete_series.items()
    }
    profiles = {
        code: profile
        for code, series in revenues.items()
        if np.ptp(profile := np.log(series[12:] / series[:-12]))
    }
    correlations = {
        code: dict(zip(profiles, row))
        for code, row in zip(profiles, np.corrcoef(list(profiles.values())))
    }
    peers_by_code, hits = defaultdict(list), []
    for row in sorted(
        collect_rows(peers_df), key=lambda row: (-row["correlation"], row["peer_code"])
    ):
        peers_by_code[row["code"]].append(row)
    assert peers_by_code.keys() == correlations.keys()
    for code, rows in peers_by_code.items():
        del correlations[code][code]
        top_correlations = sorted(correlations[code].values())[-5:]
        assert [row["rank"] for row in rows] == list(
            range(1, len(top_correlations) + 1)
        )
        assert len({row["peer_code"] for row in rows}) == len(top_correlations)
        assert all(
            abs(row["correlation"] - correlations[code][row["peer_code"]]) < 1e-9
            for row in rows
        )
        hits += [row["correlation"] >= top_correlations[0] - 0.02 for row in rows]
    return np.mean(hits)


def test_peer_search_on_sample_data(spark, data_dir):
    assert (
        validate_and_score_peers(
            modelling.growth_peers_approx(spark, data_dir),
            load(data_dir, "revenue_history"),
        )
        == 1
    )


def test_peer_search_on_noise_with_many_duplicates_and_small_tiles(spark):
    noise = np.random.default_rng(1).normal(8, 0.2, (1500, 36))
    noise[:500] = noise[0]
    history = make_synthetic_history(noise)
    peers_df = peers.find_growth_peers(
        table(spark, "revenue_history", history), tile_size=25
    )
    assert validate_and_score_peers(peers_df, history) > 0.9


def test_peer_search_with_multi_level_tree(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_BRANCHES", 12)
    history = make_synthetic_history(
        np.random.default_rng(6).normal(8, 0.2, (1200, 36))
    )
    assert (
        validate_and_score_peers(
            peers.find_growth_peers(table(spark, "revenue_history", history)), history
        )
        > 0.85
    )


def test_probe_count_grows_sublinearly_with_company_count():
    assert peers.get_probe_count(64_000, peers=5) < 8 * peers.get_probe_count(
        64, peers=5
    )


def test_peer_search_with_few_eligible_companies(spark):
    history = make_synthetic_history(np.random.default_rng(2).normal(8, 0.2, (3, 36)))
    history += make_revenue_series("1001", "2018-01", [7] * 36) + make_revenue_series(
        "1002", "2018-01", range(36)
    )
    assert (
        validate_and_score_peers(
            peers.find_growth_peers(table(spark, "revenue_history", history)), history
        )
        == 1
    )


def test_peer_search_handles_extreme_values(spark):
    history = make_synthetic_history([[700] * 12 + [-700] * 24, [2] * 12 + [1] * 24])
    assert column(
        peers.find_growth_peers(table(spark, "revenue_history", history)), "correlation"
    ) == pytest.approx([1, 1])


def compute_best_kmeans_cost(profiles):
    rng, costs = np.random.default_rng(3), []
    for _ in range(10):
        centroids = rng.choice(profiles, 6, replace=False)
        for _ in range(100):
            distances = np.square(profiles[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    "plans", [{}, LARGE_TABLE_CONF], ids=["one_task", "many_tasks"]
)
def test_clusters_converge_with_cost_close_to_reference_kmeans(spark, data_dir, plans):
    factors = run_sql(data_dir, f"{SEASONAL_INDEX_SQL} ORDER BY 1, 2")
    profiles = factors["factor"].to_numpy().reshape(-1, 12)
    history_df = read_history(spark, data_dir)
    with settings(spark, plans):
        assignments = (
            clusters.seasonality_clusters(history_df).toArrow().sort_by("code")
        )
    cluster_ids, labels = np.unique(assignments["cluster"], return_inverse=True)
    centroids = [
        profiles[labels == label].mean(axis=0) for label in range(len(cluster_ids))
    ]
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert assignments["code"].to_pylist() == factors["code"].to_pylist()[::12]
    assert set(cluster_ids) <= set(range(6))
    assert assignments["distance"].to_pylist() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.sum(assignments["distance"]) <= 1.25 * compute_best_kmeans_cost(profiles)


def test_identical_profiles_share_a_cluster(spark):
    history = [
        row
        for i in range(9)
        for row in make_revenue_series(f"100{i}", "2020-01", [1, 1 + i % 2] * 18)
    ]
    clusters_df = clusters.seasonality_clusters(
        table(spark, "revenue_history", history)
    )
    assert sorted(Counter(column(clusters_df, "cluster")).values()) == [4, 5]
    assert column(clusters_df, "distance") == pytest.approx([0] * 9)


def test_flags_injected_anomalies_but_not_seasonality_or_sector_shocks(spark):
    rng = np.random.default_rng(4)
    log_revenues = (
        9
        + rng.normal(0, 0.04, (120, 96))
        + np.outer(rng.normal(0, 0.005, 120), range(96))
    )
    log_revenues += np.tile(rng.normal(0, 0.15, (120, 12)), 8)
    log_revenues[::2, 50] -= 0.35
    history = make_synthetic_history(log_revenues)
    multipliers = {
        "spike": 1.8,
        "drop": 0.5,
        "unit_slip": 1000,
        "zero": 0,
        "negative": -1,
    }
    injected = set()
    for row, kind in zip(history[17::379], [*multipliers] * 6):
        row["revenue"] *= multipliers[kind]
        injected.add((row["code"], row["date"], kind))
    anomalies_df = anomalies.detect_revenue_anomalies(
        table(spark, "revenue_history", history)
    )
    flagged = set(anomalies_df.select("code", "date", "kind").collect())
    assert injected <= flagged
    assert len(flagged - injected) <= 3


def test_growth_quantiles_are_within_rank_error_bound(spark, folder):
    sql = f"SELECT date, list(yoy ORDER BY yoy) FROM ({REVENUE_METRICS_SQL}) WHERE yoy IS NOT NULL GROUP BY date"
    yoy_by_date = dict(zip(*run_sql(folder, sql).to_pydict().values()))
    actual = collect_rows(market.growth_quantiles_approx(spark, folder))
    assert {row["date"]: row["n_companies"] for row in actual} == {
        date: len(values) for date, values in yoy_by_date.items()
    }
    for row in actual:
        values = yoy_by_date[row["date"]]
        for percentile in (10, 25, 50, 75, 90):
            ranks = np.flatnonzero(np.array(values) == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.01 * len(values) + 1
            )


def test_coverage_estimate_is_exact_at_low_cardinality(spark, folder):
    sql = f"""
        SELECT date, coalesce(origin, 'all') AS origin, count(*) AS n_rows, count(DISTINCT code) AS n_companies
        FROM revenue_updates u WHERE update_id IN (SELECT update_id FROM ({VALID_UPDATES_SQL}))
        GROUP BY date, ROLLUP (u.origin)
    """
    assert_same_rows(feed.update_coverage_approx(spark, folder), run_sql(folder, sql))


def test_coverage_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    updates_df = spark.range(100_000, 300_000, numPartitions=1).selectExpr(
        "CAST(id AS STRING) AS code",
        "'2026-01' AS date",
        "IF(id % 2 = 0, 'api', 'pages') AS origin",
        "1D AS revenue",
    )
    estimates = column(estimate_coverage(updates_df), "n_companies", "origin")
    assert estimates == pytest.approx([200_000, 100_000, 100_000], rel=0.03)
    assert (
        column(
            estimate_coverage(updates_df.union(updates_df).repartition(5)),
            "n_companies",
            "origin",
        )
        == estimates
    )
