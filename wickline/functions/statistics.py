"""Risk statistics of daily returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_samp, signum, stddev_samp, try_divide, when

# Coins trade on every day of the year.
DAYS_PER_YEAR = 365

# A standard deviation below this fraction of the mean is floating-point error on constant values.
ROUNDING_TOLERANCE = 1e-14

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
NORMAL_MAD_FACTOR = 0.6745

# Models cap absolute returns at this value, because larger ones are mostly bad ticks.
MAX_ABS_MOVE = 0.25


def denoise_stddev(stddev: Column, mean: Column) -> Column:
    """Return ``stddev``, or exactly 0 if it is within floating-point tolerance relative to ``mean``."""
    return when(stddev <= F.abs(mean) * ROUNDING_TOLERANCE, 0.0).otherwise(stddev)


def deviation(value: str) -> Column:
    """Compute the sample standard deviation: null for a single value and exactly 0 for constant values."""
    return denoise_stddev(stddev_samp(value), avg(value))


def annualised_volatility_pct(
    daily_stddev: Column, periods: int = DAYS_PER_YEAR
) -> Column:
    return daily_stddev * 100 * math.sqrt(periods)


def sharpe(mean: Column, daily_stddev: Column, periods: int = DAYS_PER_YEAR) -> Column:
    """Compute the annualised Sharpe ratio to four decimal places, with no risk-free rate; null at zero volatility."""
    return F.round(try_divide(mean, daily_stddev) * math.sqrt(periods), 4)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two columns that are null in the same rows; null if either is constant."""
    coefficient = try_divide(covar_samp(x, y), deviation(x) * deviation(y))
    return when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
