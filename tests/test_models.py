"""Test fitted models and iterative algorithms against brute-force references or holdout data."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_df,
    make_price_rows,
    read_rows,
    collect_rows,
    write_tables,
)
from wickline.models import (
    bad_ticks,
    cells,
    forecasts,
    neighbours,
    portfolio,
    profiles,
    regimes,
)
from wickline.plans import modelling
from wickline.schemas import CANDLES, COINS, DAILY_PRICES, MARKET_EVENTS, MARKET_POINTS
from wickline.sources.tables import read_table
from wickline.sources.warehouse import Warehouse


def make_closes_from_returns(returns: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"coin-{index}": 100 * np.cumprod([1, *(1 + row)])
        for index, row in enumerate(returns)
    }


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a price dataset with many highly correlated coins.

    A third of the coins are exact or noisy copies of one series. The rest include a long chain of
    correlated coins and pairs near the correlation threshold.
    """
    noise = np.random.default_rng(1).standard_normal
    chain = [noise(60)]
    while len(chain) < 80:
        chain.append(0.98 * chain[-1] + 0.2 * noise(60))
    weakly_correlated = noise((200, 60)) + 0.5 * noise(60)
    near_duplicates = (
        noise(60) + noise((200, 60)) * np.repeat([0, 0.05, 0.2, 0.25], 50)[:, None]
    )
    returns = (
        np.vstack(
            [
                chain,
                weakly_correlated,
                weakly_correlated[:120] + 0.36 * noise((120, 60)),
                near_duplicates,
            ]
        )
        * 0.02
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {DAILY_PRICES: make_price_rows(make_closes_from_returns(returns))},
    )


def compute_correlation_matrix(data_dir: str) -> pd.DataFrame:
    coin_ids, returns = brute_force.compute_recent_returns(data_dir)
    matrix = pd.DataFrame(returns.T, columns=coin_ids).corr()
    return matrix.mask(np.eye(len(coin_ids), dtype=bool))


def expected_groups(data_dir: str) -> list[tuple]:
    adjacency = compute_correlation_matrix(data_dir) >= 0.95
    group_by_coin = brute_force.components(
        adjacency.index,
        zip(*(adjacency.index[indices] for indices in adjacency.to_numpy().nonzero())),
    )
    return [
        (coin, min(group), len(group), int(adjacency[coin].sum()))
        for coin, group in group_by_coin.items()
    ]


def assert_peer_recall(result_df, data_dir: str) -> None:
    matrix = compute_correlation_matrix(data_dir)
    peers = brute_force.group_rows_by(result_df.orderBy("place").collect(), "coin_id")
    assert list(peers) == list(matrix.index)
    hits = []
    for coin_id, rows in peers.items():
        correlations = [row.correlation for row in rows]
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.similar_coin_id for row in rows}) == 5
        assert correlations == sorted(correlations, reverse=True)
        assert correlations == pytest.approx(
            [matrix[coin_id][row.similar_coin_id] for row in rows]
        )
        hits += [
            value >= matrix[coin_id].nlargest(5).min() - 0.01 for value in correlations
        ]
    assert sum(hits) >= 0.9 * len(hits)


def test_comoving_groups(spark, data_dir):
    assert_same_rows(
        modelling.comoving_groups(spark, data_dir), expected_groups(data_dir)
    )


@pytest.mark.parametrize(
    "grid",
    [
        cells.GridConfig(4, cells_per_district=2),
        cells.GridConfig(16, cells_per_district=10),
    ],
)
def test_edges_across_cells_are_counted_exactly_once(spark, crowded_dir, grid):
    groups_df = neighbours.comoving_groups(
        read_table(spark, crowded_dir, DAILY_PRICES), grid=grid
    )
    assert_same_rows(groups_df, expected_groups(crowded_dir))


def test_similar_coins(spark, data_dir):
    assert_peer_recall(modelling.similar_coins(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "grid",
    [
        cells.GridConfig(2, cells_per_district=4),
        cells.GridConfig(16, cells_per_district=10),
    ],
)
def test_peers_are_found_across_cells(spark, crowded_dir, grid):
    peers_df = neighbours.similar_coins(
        read_table(spark, crowded_dir, DAILY_PRICES), grid=grid
    )
    assert_peer_recall(peers_df, crowded_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "crowded_dir"])
def test_risk_contributions_are_equal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    coin_ids, returns = brute_force.compute_recent_returns(data_dir)
    actual_ids, volatilities, weights = zip(
        *sorted(collect_rows(modelling.risk_parity_weights(spark, data_dir)))
    )
    covariance = np.cov(returns)
    contributions = weights * (
        (covariance + np.diag(np.diag(covariance))) / 2 @ weights
    )

    assert list(actual_ids) == coin_ids
    assert volatilities == pytest.approx(100 * returns.std(axis=1, ddof=1))
    assert min(weights) > 0 and sum(weights) == pytest.approx(1)
    assert contributions / contributions.mean() == pytest.approx(1, rel=1e-9)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "crowded_dir"])
def test_factors_match_principal_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    coin_ids, returns = brute_force.compute_recent_returns(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns))
    loadings = eigenvectors[:, :-4:-1] * np.sqrt(eigenvalues[:-4:-1])
    loadings *= np.sign(loadings.sum(axis=0))
    expected = [
        (coin, *row.tolist(), float(row @ row)) for coin, row in zip(coin_ids, loadings)
    ]
    assert_same_rows(modelling.market_factors(spark, data_dir), expected)


def test_models_handle_single_eligible_coin(spark):
    prices_df = make_price_df(
        spark, {"only": [100 + day % 7 for day in range(61)], "flat": [1] * 61}
    )
    assert_same_rows(
        portfolio.market_factors(prices_df), [("only", 1.0, 0.0, 0.0, 1.0)]
    )
    assert_same_rows(
        portfolio.risk_parity_weights(prices_df).select("coin_id", "weight"),
        [("only", 1.0)],
    )
    assert_same_rows(neighbours.comoving_groups(prices_df), [("only", "only", 1, 0)])
    assert neighbours.similar_coins(prices_df).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        modelling.risk_parity_weights,
        modelling.market_factors,
        modelling.coin_risk_clusters,
        modelling.category_prediction,
        modelling.bad_tick_detection,
        modelling.market_regimes,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def get_holdout_rows(data_dir: str, ahead: int):
    """Yield the coin ID, date, 30 trailing returns and `ahead` forward returns for each row after the cutoff."""
    series = brute_force.read_price_series(data_dir)
    latest_date = max((rows[-1].price_date for rows in series.values()), default=None)
    for coin_id, rows in series.items():
        returns = brute_force.compute_returns(rows)
        for index in range(29, len(rows) - ahead):
            window = returns[index - 29 : index + ahead + 1]
            if (latest_date - rows[index].price_date).days < 60 and None not in window:
                yield coin_id, rows[index].price_date, window[:30], window[30:]


def test_volatility_forecast_covers_holdout_rows(spark, data_dir):
    result = collect_rows(modelling.volatility_forecast(spark, data_dir))
    expected = [
        (
            coin_id,
            day,
            *(
                100 * statistics.stdev(map(float, returns))
                for returns in (trailing, forward)
            ),
        )
        for coin_id, day, trailing, forward in get_holdout_rows(data_dir, ahead=7)
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] < math.inf for row in result)


def test_drop_forecast_covers_holdout_rows(spark, data_dir):
    result = collect_rows(modelling.large_drop_forecast(spark, data_dir))
    expected = [
        (*row[:2], row[3][0] <= Fraction("-0.04995"))
        for row in get_holdout_rows(data_dir, ahead=1)
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] <= 1 for row in result)


def test_volatility_forecast_beats_trailing_baseline(spark, sample_dir, output_dir):
    log_values = np.log1p(
        modelling.volatility_forecast(spark, sample_dir, output_dir)
        .toPandas()
        .iloc[:, 2:]
    )
    errors = [
        ((log_values[name] - log_values.actual_pct) ** 2).mean()
        for name in ("forecast_pct", "trailing_pct")
    ]
    assert errors[0] <= 0.95 * errors[1]
    assert_same_rows(
        Warehouse(spark, output_dir).read("volatility_forecast_quality"),
        [(len(log_values), *errors)],
    )


def test_drop_forecast_meets_auc_and_calibration_thresholds(
    spark, large_dir, output_dir
):
    predictions = (
        modelling.large_drop_forecast(spark, large_dir, output_dir)
        .toArrow()
        .to_pandas()
    )
    drop_count = predictions.dropped.sum()
    auc = (
        predictions.probability.rank()[predictions.dropped].mean()
        - (drop_count + 1) / 2
    ) / (len(predictions) - drop_count)
    assert auc >= 0.6
    assert predictions.probability.mean() == pytest.approx(
        predictions.dropped.mean(), abs=0.05
    )
    metrics = Warehouse(spark, output_dir).read("large_drop_forecast_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize(
    "forecast", [forecasts.volatility_forecast, forecasts.large_drop_forecast]
)
def test_forecasts_have_no_lookahead_bias(spark, forecast):
    returns = np.random.default_rng(2).normal(0, 0.04, (6, 150))
    perturbed = np.hstack([returns[:, :92], returns[:, 92:] * -3])
    date_filter = f"price_date <= DATE '{date(2024, 1, 1) + timedelta(92)}'"
    baseline_df, perturbed_df = (
        forecast(make_price_df(spark, make_closes_from_returns(scenario))).rows
        for scenario in (returns, perturbed)
    )
    columns = ["coin_id", "price_date", baseline_df.columns[-1]]
    assert baseline_df.where(date_filter).count() == 12
    assert_same_rows(
        baseline_df.where(date_filter).select(*columns),
        perturbed_df.where(date_filter).select(*columns),
    )


def test_forecasts_fall_back_to_trailing_stats_without_training_data(spark):
    prices_df = make_price_df(spark, {"new": [100, 90] * 22})
    for row in forecasts.volatility_forecast(prices_df).rows.collect():
        assert row.forecast_pct == pytest.approx(row.trailing_pct)
    assert forecasts.large_drop_forecast(
        prices_df
    ).quality.first().mean_probability == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "large_dir"])
def test_risk_clusters_are_compact_and_ordered_by_volatility(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for coin_id, rows in brute_force.read_price_series(data_dir).items():
        returns = np.array(
            [value for value in brute_force.compute_returns(rows) if value is not None],
            float,
        )
        closes = np.array(
            [row.close_price for row in rows if row.close_price is not None], float
        )
        if len(returns) >= 30:
            max_drawdown = min(
                100 * (close / peak - 1)
                for close, peak in zip(closes, np.maximum.accumulate(closes))
                if peak
            )
            expected.append(
                (
                    coin_id,
                    np.log1p(returns.std(ddof=1) * 100 * 365**0.5),
                    max_drawdown,
                    (returns > 0).mean(),
                )
            )
    result_df = modelling.coin_risk_clusters(spark, data_dir)
    assert_same_rows(result_df.drop("cluster"), expected)

    coins = result_df.toPandas()
    features = coins.iloc[:, 1:4] / coins.iloc[:, 1:4].std()
    centroids = features.groupby(coins.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_volatility.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == coins.cluster).mean() >= 0.98
    assert distances[coins.index, coins.cluster - 1].sum() <= 3 * (len(coins) - 1) / 2


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_risk_profiles_get_one_cluster_each(spark, kinds):
    closes = {f"copy-{n}": [100, 101] * 20 for n in range(30)}
    closes |= {f"odd-{n}": [100, 101 + 0.001 * 50**n] * 20 for n in range(kinds - 1)}
    clusters = {
        row.cluster
        for row in profiles.coin_risk_clusters(make_price_df(spark, closes)).collect()
    }
    assert clusters == set(range(1, kinds + 1))


def test_category_prediction_beats_majority_class_baseline(spark, large_dir):
    rows = modelling.category_prediction(spark, large_dir).collect()
    label_counts = Counter(row.label for row in rows if row.label)
    correct_count = sum(row.label == row.predicted_label for row in rows)
    assert {row.predicted_label for row in rows} <= label_counts.keys()
    assert correct_count >= max(label_counts.values()) + 0.15 * label_counts.total()


def test_every_coin_with_thirty_closes_gets_a_category(spark, odd_dir):
    label_by_coin = {
        c.coin_id: (c.category or "").strip(" ").lower() or None
        for c in read_rows(odd_dir, COINS)
    }
    close_counts = Counter(
        row.coin_id
        for row in read_rows(odd_dir, DAILY_PRICES)
        if row.close_price is not None
    )
    result = collect_rows(modelling.category_prediction(spark, odd_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [pair for pair in label_by_coin.items() if close_counts[pair[0]] >= 30],
    )
    assert {row[2] for row in result} <= {"defi", "meme"}


def test_category_prediction_has_no_label_leakage(spark):
    prices_df = make_price_df(
        spark,
        make_closes_from_returns(np.random.default_rng(3).normal(0, 0.03, (4, 40))),
    )

    def predict(*categories: str | None) -> list:
        coins_df = make_df(
            spark,
            COINS,
            [(f"coin-{n}", "", "", category) for n, category in enumerate(categories)],
        )
        return [
            row[2]
            for row in sorted(
                collect_rows(profiles.category_prediction(prices_df, coins_df))
            )
        ]

    assert (
        len(
            {predict(own_label, "a", "b", "c")[0] for own_label in ("a", "b", "unique")}
        )
        == 1
    )
    assert predict(" Only", None, "", None) == [None, "only", "only", "only"]


@pytest.mark.parametrize("per_block", [100, 1000])
def test_category_prediction_handles_many_rare_categories(spark, per_block):
    noise = np.random.default_rng(6).standard_normal
    prices_df = make_price_df(
        spark,
        make_closes_from_returns(
            0.03 * noise((250, 40)).repeat(4, axis=0) + 0.005 * noise((1000, 40))
        ),
    )
    coins_df = make_df(
        spark, COINS, [(f"coin-{n}", "", "", f"category {n // 4}") for n in range(1000)]
    )
    result = collect_rows(profiles.category_prediction(prices_df, coins_df, per_block))
    assert len(result) == 1000
    assert all(label == predicted for _, label, predicted in result)


def test_flags_consecutive_bad_ticks_but_not_level_shifts_or_market_cap_errors(spark):
    closes = 50 * np.exp(np.cumsum(np.random.default_rng(7).normal(0, 0.001, 300)))
    closes[220:] *= 10
    market_caps = closes * 1000
    market_caps[150:160] *= 10
    bad_tick_ids = [*range(30, 33), *range(80, 90)]
    closes[bad_tick_ids] *= 10
    candles = [
        {
            "candle_id": n,
            "coin_id": "a",
            "ts_ms": n * 300_000,
            "close_price": Decimal(f"{close:.8f}"),
        }
        for n, close in enumerate(closes)
    ]
    points = [
        (n, "a", n * 300_000, "market_caps", Decimal(f"{cap:.2f}"))
        for n, cap in enumerate(market_caps)
    ]
    verdicts_df = bad_ticks.bad_tick_detection(
        make_df(spark, CANDLES, candles), make_df(spark, MARKET_POINTS, points)
    )
    assert (
        sorted(row.candle_id for row in verdicts_df.where("is_bad_tick").collect())
        == bad_tick_ids
    )


def test_distinguishes_bad_ticks_from_real_price_moves(spark):
    noise = np.random.default_rng(4).standard_normal
    low_vol, high_vol = (
        50 * np.exp(np.cumsum(noise(400) * sigma)) for sigma in (0.001, 0.06)
    )
    low_vol[300:] *= 0.5
    low_vol[200] *= 1.4
    market_caps = low_vol * 1000
    low_vol[[0, 50, 100, 101, 150]] *= [10, 1.12, 10, 10, 0]
    high_vol[[50, 120]] *= [1.12, 0.1]
    ticks = [
        (coin, n, close)
        for coin, series in (("quiet", low_vol), ("wild", high_vol))
        for n, close in enumerate(series)
    ]
    candles = [
        {
            "candle_id": candle_id,
            "coin_id": coin,
            "ts_ms": n * 300_000,
            "close_price": Decimal(f"{close:.8f}"),
        }
        for candle_id, (coin, n, close) in enumerate(ticks)
    ]
    points = [
        (n, "quiet", n * 300_000, "market_caps", Decimal(f"{cap:.2f}"))
        for n, cap in enumerate(market_caps)
    ]

    verdicts_df = bad_ticks.bad_tick_detection(
        make_df(spark, CANDLES, candles), make_df(spark, MARKET_POINTS, points)
    )
    assert verdicts_df.count() == len(candles)
    assert_same_rows(
        verdicts_df.where("verdict <> 'normal'").selectExpr(
            "coin_id", "ts_ms div 300000", "verdict", "is_bad_tick"
        ),
        [
            *(("quiet", n, "spike", True) for n in (0, 50, 100, 101)),
            ("quiet", 150, "not_positive", True),
            ("quiet", 200, "confirmed_by_cap", False),
            ("wild", 120, "spike", True),
        ],
    )


def test_flags_original_versions_of_corrected_candles(spark, sample_dir):
    versions_by_key = {}
    for candle in sorted(read_rows(sample_dir, CANDLES), key=lambda row: row.candle_id):
        if candle.ts_ms is not None and candle.close_price:
            versions_by_key.setdefault((candle.coin_id, candle.ts_ms), []).append(
                candle
            )
    bad_tick_ids = {
        versions[0].candle_id
        for versions in versions_by_key.values()
        if versions[0].close_price > 2 * versions[-1].close_price
    }

    originals_df = make_df(
        spark, CANDLES, [vars(versions[0]) for versions in versions_by_key.values()]
    )
    verdicts_df = bad_ticks.bad_tick_detection(
        originals_df, read_table(spark, sample_dir, MARKET_POINTS)
    )
    flagged_ids = {row.candle_id for row in verdicts_df.where("is_bad_tick").collect()}
    assert len(flagged_ids & bad_tick_ids) >= 0.9 * max(
        len(bad_tick_ids), len(flagged_ids), 1
    )


def test_edge_case_candles_get_one_verdict_per_key(spark, odd_dir):
    candle_keys = {
        (row.coin_id, row.ts_ms)
        for row in read_rows(odd_dir, CANDLES)
        if row.ts_ms is not None
    }
    classified_df = modelling.bad_tick_detection(spark, odd_dir).where(
        "is_bad_tick IS NOT NULL"
    )
    assert_same_rows(classified_df.select("coin_id", "ts_ms"), candle_keys)


def test_simulated_regimes_are_recovered_and_matched_to_events(spark):
    true_regimes = (
        ["calm"] * 70
        + ["stressed"] * 30
        + ["calm"] * 50
        + ["rally"] * 40
        + ["calm"] * 30
    )
    regime_params = {
        "calm": (0, 0.01),
        "stressed": (-0.02, 0.05),
        "rally": (0.02, 0.02),
    }
    drift, volatility = np.array([regime_params[regime] for regime in true_regimes]).T
    noise = np.random.default_rng(5).standard_normal
    prices_df = make_price_df(
        spark,
        make_closes_from_returns(
            drift + volatility * (noise(220) * 0.5 + noise((25, 220)))
        ),
    )
    crash_date = date(2024, 1, 1) + timedelta(71)
    events = [
        (1, crash_date, "Halt", "crash"),
        (2, crash_date - timedelta(3), "Rumour", None),
        (3, date(2024, 1, 30), "Fair"),
    ]

    rows = (
        regimes.market_regimes(prices_df, make_df(spark, MARKET_EVENTS, events))
        .orderBy("price_date")
        .collect()
    )
    assert (
        np.mean(
            [
                row.regime == regime
                for row, regime in zip(rows, true_regimes, strict=True)
            ]
        )
        >= 0.95
    )
    assert [(row.regime, row.event_name) for row in rows if row.event_id] == [
        ("stressed", "Halt")
    ]


@pytest.mark.parametrize(
    ("returns", "expected"),
    [
        ([0.0], ["calm"]),
        ([0.0] * 50, ["calm"] * 50),
        ([0.003, -0.003] * 7 + [-0.2] * 10, ["calm"] * 14 + ["stressed"] * 10),
        ([-0.2] * 3, ["stressed"] * 3),
    ],
)
def test_regimes_handle_short_or_flat_history(spark, returns, expected):
    prices_df = make_price_df(spark, make_closes_from_returns(np.array([returns])))
    rows = (
        regimes.market_regimes(prices_df, make_df(spark, MARKET_EVENTS, []))
        .orderBy("price_date")
        .collect()
    )
    assert [row.regime for row in rows] == expected
    assert all(0 < row.probability <= 1 for row in rows)
