"""Risk clustering and category classification of coins, based on their price behaviour."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    sequence,
    tanh,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.functions.statistics import (
    MAX_ABS_MOVE,
    annualised_volatility_pct,
    deviation,
)
from wickline.operators import series
from wickline.operators.risk import MIN_RETURNS, compute_coin_statistics
from wickline.session import materialize

_RISK_FEATURES = ("log_volatility", "max_drawdown_pct", "rising_share")
_MAX_KMEANS_ATTEMPTS = 5

_MIN_CLOSES = 30
# Category means are shrunk towards the market mean with a pseudo-count of this many coins.
_MARKET_PRIOR_WEIGHT = 3
# Typical standard deviation of log volatility within a category.
_VOLATILITY_SPREAD = 0.3
_DEFAULT_BLOCK_SIZE = 1000
_SUGGESTIONS_SCHEMA = pa.schema(
    {"coin_id": "string", "label": "string", "category": "string", "merit": "float64"}
)
# Sentinel ID. All other features are keyed by epoch day, which is never this low.
_VOLATILITY_FEATURE_ID = -(2**31)


def _fit_kmeans_with_retries(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=clusters, seed=seed, initSteps=2 + 2 * seed, maxIter=100, tol=5e-3
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            break
    return model


def coin_risk_clusters(prices: DataFrame, clusters: int = 5) -> DataFrame:
    """Return the risk features and cluster of each coin with enough returns.

    Runs k-means on standardised features. Clusters are numbered by ascending mean log volatility.
    """
    coins = materialize(
        compute_coin_statistics(prices)
        .where(col("return_count") >= MIN_RETURNS)
        .select(
            "coin_id",
            log1p(annualised_volatility_pct(col("deviation"))).alias("log_volatility"),
            "max_drawdown_pct",
            expr("rising_count / return_count AS rising_share"),
        )
    )
    feature_stats = coins.agg(
        *(array(avg(name), deviation(name)) for name in _RISK_FEATURES)
    ).first()
    scaled_cols = [
        zeroifnull((col(name) - mean) / stddev)
        for name, (mean, stddev) in zip(_RISK_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_cols:
        return coins.withColumn("cluster", lit(1))
    features_df = coins.withColumn("features", array_to_vector(array(*scaled_cols)))
    predictions = _fit_kmeans_with_retries(features_df, clusters).transform(features_df)
    cluster_volatility = dict(
        predictions.groupBy("prediction").avg("log_volatility").collect()
    )
    cluster_rank = array_position(
        lit(sorted(cluster_volatility, key=cluster_volatility.get)), col("prediction")
    )
    return predictions.select(*coins.columns, cluster_rank.cast("int").alias("cluster"))


def _build_coin_features(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Build long-format features: one ``value`` per coin and feature ID (``trait``), scaled to about unit variance.

    Each day with a return is a feature. Volatility is an additional feature, present for every coin.
    """
    coin_window = Window.partitionBy("coin_id")
    daily_feature_sql = (
        "IF(gap = 1, struct(unix_date(price_date), try_divide(move, usual_move)), NULL)"
    )
    volatility_sql = f"ln(nvl(usual_move, 0) + 1e-4) / {_VOLATILITY_SPREAD}"
    volatility_feature_sql = (
        f"IF(gap IS NULL, struct({_VOLATILITY_FEATURE_ID}, {volatility_sql}), NULL)"
    )
    return (
        series.with_returns(prices)
        .withColumn("move", tanh(col("daily_return") / MAX_ABS_MOVE) * MAX_ABS_MOVE)
        .withColumn("gap", datediff("price_date", "previous_date"))
        .withColumn("closes", F.count("close_price").over(coin_window))
        .withColumn("usual_move", expr("avg(abs(move) / sqrt(gap))").over(coin_window))
        .where(col("closes") >= _MIN_CLOSES)
        .join(
            coins.selectExpr("coin_id", "nullif(lower(trim(category)), '') AS label"),
            "coin_id",
        )
        .selectExpr(
            "coin_id",
            "label",
            f"inline(array({daily_feature_sql}, {volatility_feature_sql})) AS (trait, value)",
        )
        .where("value IS NOT NULL")
    )


def _build_feature_matrices(
    table: pa.Table, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot the ``traits`` lists into dense sum and count matrices, with one column per entry of ``feature_ids``."""
    feature_lists = table["traits"].combine_chunks()
    ids, totals, counts = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    is_known = np.isin(ids, feature_ids)
    matrices = np.zeros((2, len(table), len(feature_ids)))
    row_idx = feature_lists.value_parent_indices().to_numpy()[is_known]
    col_idx = np.searchsorted(feature_ids, ids[is_known])
    matrices[:, row_idx, col_idx] = totals[is_known], counts[is_known]
    return matrices[0], matrices[1]


def _predict_block_categories(coins: pa.Table, categories: pa.Table) -> pa.Table:
    """Predict each coin's most likely category in a block. A category containing only that coin gets no score."""
    if not len(coins) or not len(categories):
        return _SUGGESTIONS_SCHEMA.empty_table()
    categories = categories.sort_by([("category", "descending")])
    feature_ids = np.unique(pc.struct_field(pc.list_flatten(coins["traits"]), "trait"))
    (values, present), (totals, counts) = _build_feature_matrices(
        coins, feature_ids
    ), _build_feature_matrices(categories, feature_ids)
    means = totals / (counts + _MARKET_PRIOR_WEIGHT)
    # The first feature is volatility, which every coin has, so its count is the category size.
    scores = values @ means.T - present @ (means**2).T / 2 + np.log(counts[:, 0])

    label_idx = (
        pc.index_in(coins["label"], categories["category"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    member_idx = np.flatnonzero(label_idx >= 0)
    label_idx = label_idx[member_idx]
    values = values[member_idx]
    present = present[member_idx]
    means = (totals[label_idx] - values) / (
        counts[label_idx] - present + _MARKET_PRIOR_WEIGHT
    )
    peer_counts = counts[label_idx, 0] - 1
    log_prior = np.log(
        peer_counts, out=np.full(len(peer_counts), -np.inf), where=peer_counts > 0
    )
    scores[member_idx, label_idx] = (values * means - present * means**2 / 2).sum(
        axis=1
    ) + log_prior

    best_category = categories["category"].take(scores.argmax(axis=1))
    best_score = np.ma.masked_invalid(scores.max(axis=1))
    return pa.table(
        [coins["coin_id"], coins["label"], best_category, pa.array(best_score)],
        schema=_SUGGESTIONS_SCHEMA,
    )


def _group_by_block_pair(
    df: DataFrame,
    key: str,
    block_col: str,
    other_block_col: str,
    num_blocks: dict[str, int],
) -> GroupedData:
    """Hash ``key`` into ``block_col``, replicate rows for every ``other_block_col`` value, and group by block pair."""
    return (
        df.withColumn(block_col, pmod(F.hash(key), num_blocks[block_col]))
        .withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(num_blocks[other_block_col] - 1))),
        )
        .groupBy(*num_blocks)
    )


def category_prediction(
    prices: DataFrame, coins: DataFrame, per_block: int = _DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Predict each coin's category from its features using Gaussian naive Bayes.

    The model consists only of sums and counts, so each coin's contribution is subtracted before it is
    scored. This gives leave-one-out predictions, free of label leakage, from a single fit. Every category
    is a candidate, however rare. Each task scores about ``per_block`` coins against as many categories.
    """
    features = materialize(_build_coin_features(prices, coins))
    # Safe to broadcast: one row per calendar day.
    market_means = broadcast(
        features.groupBy("trait").agg(avg("value").alias("market"))
    )
    centred_features = features.join(market_means, "trait").withColumn(
        "total", expr("value - market")
    )
    feature_list = expr("collect_list(struct(trait, total, count)) AS traits")
    coin_profiles = (
        centred_features.withColumn("count", lit(1))
        .groupBy("coin_id", "label")
        .agg(feature_list)
    )
    category_profiles = materialize(
        centred_features.where("label IS NOT NULL")
        .groupBy("label", "trait")
        .agg(F.sum("total").alias("total"), F.count("*").alias("count"))
        .groupBy(col("label").alias("category"))
        .agg(feature_list)
    )

    eligible_coins = features.where(col("trait") == _VOLATILITY_FEATURE_ID)
    row_counts = {
        "coin_block": eligible_coins.count(),
        "category_block": category_profiles.count(),
    }
    if not row_counts["category_block"]:
        return eligible_coins.selectExpr(
            "coin_id", "label", "string(NULL) AS predicted_label"
        )
    num_blocks = {
        name: math.ceil(count / per_block) for name, count in row_counts.items()
    }
    return (
        _group_by_block_pair(
            coin_profiles, "coin_id", "coin_block", "category_block", num_blocks
        )
        .cogroup(
            _group_by_block_pair(
                category_profiles,
                "category",
                "category_block",
                "coin_block",
                num_blocks,
            )
        )
        .applyInArrow(_predict_block_categories, from_arrow_schema(_SUGGESTIONS_SCHEMA))
        .groupBy("coin_id", "label")
        .agg(
            expr(
                "max_by(category, nvl2(merit, struct(merit, category), NULL)) AS predicted_label"
            )
        )
    )
