"""Market regime detection, with regime changes matched to nearby events.

Spark aggregates all coins to one row per date. A three-state hidden Markov model is fitted to that
series, which is small enough for a single task, and Spark joins the regime changes to the events.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_add, expr

from wickline.functions.statistics import MAX_ABS_MOVE, NORMAL_MAD_FACTOR
from wickline.operators import series

REGIMES = ("stressed", "calm", "rally")

# Prior mean and variance of each regime's daily return, in standard deviations of a typical day.
# The priors prevent label switching, even if a regime never occurs in the data.
_PRIOR_MEANS = np.array([-1.0, 0.0, 0.5])
_PRIOR_VARIANCES = np.array([4.0, 1.0, 1.0])
# Pseudo-counts: this many days per regime, and transitions that imply regimes lasting about a month.
_PRIOR_DAYS = 20
_PRIOR_TRANSITIONS = 0.5 + 30 * np.eye(len(REGIMES))
# Prior and lower bound for the typical absolute daily return.
_PRIOR_MOVE_PCT = 1.0
_MIN_MOVE_PCT = 0.01

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3


def _daily_market_returns(prices: DataFrame) -> DataFrame:
    return (
        series.with_one_day_returns(prices)
        .where("daily_return IS NOT NULL")
        .groupBy("price_date")
        .agg(
            count("*").alias("coin_count"),
            expr(
                f"avg(greatest(least(daily_return, {MAX_ABS_MOVE}), -{MAX_ABS_MOVE})) * 100 AS return_pct"
            ),
        )
    )


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, returning daily state posteriors and expected transition counts."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    state_prior = np.ones(len(transition))
    for day, emission in enumerate(likelihood):
        forward[day] = state_prior * emission / (state_prior @ emission)
        state_prior = forward[day] @ transition
    for day in range(len(likelihood) - 1, 0, -1):
        unnormalised = transition @ (likelihood[day] * backward[day])
        backward[day - 1] = unnormalised / unnormalised.sum()
    posteriors = forward * backward
    pairwise = forward[:-1, :, None] * transition * (likelihood * backward)[1:, None, :]
    return posteriors / posteriors.sum(axis=1, keepdims=True), (
        pairwise / pairwise.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def _regime_probabilities(returns: np.ndarray) -> np.ndarray:
    """Fit a Gaussian HMM by Baum-Welch and return the state posteriors. Priors stabilise short histories."""
    median_abs_return = np.median(
        np.append(np.abs(returns), [_PRIOR_MOVE_PCT] * _PRIOR_DAYS)
    )
    observations = returns[:, None] / (
        max(median_abs_return, _MIN_MOVE_PCT) / NORMAL_MAD_FACTOR
    )
    means = _PRIOR_MEANS
    variances = _PRIOR_VARIANCES
    transition_counts = 0
    posteriors = 0
    for _ in range(_MAX_ITERATIONS):
        log_likelihood = (
            -((observations - means) ** 2 / variances + np.log(variances)) / 2
        )
        transition = (transition_counts + _PRIOR_TRANSITIONS) / (
            transition_counts + _PRIOR_TRANSITIONS
        ).sum(axis=1, keepdims=True)
        previous_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True)),
            transition,
        )
        if np.abs(posteriors - previous_posteriors).max() < _CONVERGENCE_TOLERANCE:
            break
        state_counts = posteriors.sum(axis=0) + _PRIOR_DAYS
        means = (
            (posteriors * observations).sum(axis=0) + _PRIOR_DAYS * _PRIOR_MEANS
        ) / state_counts
        variances = (
            (posteriors * (observations - means) ** 2).sum(axis=0)
            + _PRIOR_DAYS * _PRIOR_VARIANCES
        ) / state_counts
    return posteriors


def _label_regimes(days: pa.Table) -> pa.Table:
    days = days.sort_by("price_date")
    posteriors = _regime_probabilities(days["return_pct"].to_numpy())
    regime_idx = posteriors.argmax(axis=1)
    return (
        days.append_column("regime", pa.array(REGIMES).take(regime_idx))
        .append_column("probability", pa.array(posteriors.max(axis=1)))
        .append_column(
            "regime_changed", pa.array(np.diff(regime_idx, prepend=regime_idx[:1]) != 0)
        )
    )


def market_regimes(
    prices: DataFrame, events: DataFrame, event_reach: int = 3
) -> DataFrame:
    """Return the most likely ``regime`` and its ``probability`` for each date with a return.

    Rows where ``regime_changed`` is true include the nearest event within ``event_reach`` days, if any.
    Regimes are inferred from both earlier and later days, so they are not a forecast.
    """
    market_returns = _daily_market_returns(prices)
    output_schema = f"{market_returns.schema.toNullable().toDDL()}, regime string, probability double, regime_changed boolean"
    regimes = market_returns.groupBy().applyInArrow(_label_regimes, output_schema)
    nearest_event_sql = "min_by(struct(event_id, event_name, event_type, event_date), struct(abs(days), -days, event_id))"
    nearest_events = (
        events.selectExpr(
            "*", f"explode(sequence({-event_reach}, {event_reach})) AS days"
        )
        .groupBy(date_add("event_date", "days").alias("price_date"))
        .agg(expr(nearest_event_sql).alias("event"))
        .selectExpr("price_date", "true AS regime_changed", "event.*")
    )
    return regimes.join(
        nearest_events, ["price_date", "regime_changed"], "left"
    ).select(*regimes.columns, "event_id", "event_name", "event_type", "event_date")
