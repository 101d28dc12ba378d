"""Per-coin price trends: returns, OHLC bars, crossovers, streaks, drawdowns and bull/bear phases."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from wickline.functions.dates import format_year_month
from wickline.functions.numbers import percent_change
from wickline.operators import series
from wickline.operators.per_coin import get_coin_indices, map_coin_batches
from wickline.schemas import AMOUNT_TYPE, PRICE_TYPE


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return each close with the coin's previous close and the change between them."""
    return series.with_returns(prices.select("coin_id", "price_date", "close_price"))


def drawdown_series(prices: DataFrame) -> DataFrame:
    """Return each close with the coin's running peak and the percentage drawdown from it."""
    return series.with_drawdown(
        prices.select("coin_id", "price_date", "close_price")
    ).drop("drawdown")


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate prices into one OHLC bar per coin and calendar month, with the monthly return.

    Nulls are ignored per column. The return is null unless the immediately preceding month has a bar.
    """

    def date_if_not_null(column: str) -> Column:
        return expr(f"IF({column} IS NOT NULL, price_date, NULL)")

    bars = prices.groupBy("coin_id", trunc("price_date", "month").alias("month")).agg(
        count("*").alias("days_of_data"),
        min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("volume").alias("volume"),
        max_by("market_cap", date_if_not_null("market_cap")).alias("market_cap"),
    )
    month_window = Window.partitionBy("coin_id").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    return (
        bars.withColumn(
            "base", when(is_consecutive, lag("close_price").over(month_window))
        )
        .withColumns(
            {
                "month": format_year_month("month"),
                "return_pct": percent_change("close_price", "base"),
            }
        )
        .drop("base")
    )


def filled_calendar(prices: DataFrame) -> DataFrame:
    """Forward-fill closes to every day of each coin's history, recording the source date of each close.

    Each stored row is repeated up to the day before the coin's next row.
    """
    running_window = series.cumulative_window()
    date_ranges = prices.select(
        "coin_id",
        col("price_date").alias("first_day"),
        coalesce(
            date_sub(lead("price_date").over(series.coin_window()), 1), "price_date"
        ).alias("last_day"),
        last("close_price", ignorenulls=True).over(running_window).alias("close_price"),
        F.max(expr("IF(close_price IS NOT NULL, price_date, NULL)"))
        .over(running_window)
        .alias("source_date"),
    )
    return date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, first_day))) AS age"
    ).selectExpr(
        "coin_id",
        "date_add(first_day, age) AS price_date",
        "age = 0 AS stored",
        "close_price",
        "source_date",
    )


def moving_average_crossovers(
    prices: DataFrame, short: int = 7, long: int = 30
) -> DataFrame:
    """Return the rows where a coin's short moving average crosses its long moving average.

    The averages are compared exactly. Rows where they are equal or a window is incomplete are ignored.
    """
    scaled_diff = f"sum_{short} * {long} - sum_{long} * {short}"
    return (
        series.with_trailing_closes(prices, (short, long))
        .where(
            f"count_{short} = {short} AND count_{long} = {long} AND {scaled_diff} <> 0"
        )
        .withColumn("side", expr(f"IF({scaled_diff} > 0, 'above', 'below')"))
        .withColumn("previous_side", lag("side").over(series.coin_window()))
        .where("side <> previous_side")
        .select(
            "coin_id",
            "price_date",
            "side",
            "close_price",
            *map(series.complete_mean, (short, long)),
        )
    )


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return one row per drawdown episode, a run of closes below the coin's running peak.

    Each row at the running peak starts a new group; the next such row marks the recovery.
    """
    running_window = series.cumulative_window()
    episodes = (
        series.with_drawdown(prices.where("close_price IS NOT NULL"))
        .withColumn(
            "peak_date",
            expr("max(IF(close_price = peak_price, price_date, NULL))").over(
                running_window
            ),
        )
        .groupBy("coin_id", "peak_date", "peak_price")
        .agg(
            expr("min(struct(close_price, price_date)) AS trough"),
            expr("count(*) - 1 AS rows_below"),
        )
    )
    return (
        episodes.selectExpr(
            "coin_id",
            "peak_date",
            "peak_price",
            "trough.price_date AS trough_date",
            "trough.close_price AS trough_price",
            "rows_below",
            "lead(peak_date) OVER (PARTITION BY coin_id ORDER BY peak_date) AS recovery_date",
        )
        .where("rows_below > 0")
        .withColumn("depth_pct", percent_change("trough_price", "peak_price"))
    )


def return_streaks(prices: DataFrame) -> DataFrame:
    """Return the longest streak and the streak count for each coin and direction (up or down).

    A zero or null change ends a streak. Ties on length go to the earliest streak.
    """
    direction = expr(
        "CASE WHEN price_change > 0 THEN 'up' WHEN price_change < 0 THEN 'down' END"
    )
    streaks = (
        series.with_returns(prices)
        .withColumn("direction", direction)
        .withColumn(
            "turns",
            ~col("direction").eqNullSafe(lag("direction").over(series.coin_window())),
        )
        .withColumn(
            "start_date",
            expr("max(IF(turns, price_date, NULL))").over(series.cumulative_window()),
        )
        .where("direction IS NOT NULL")
        .groupBy("coin_id", "direction", "start_date")
        .agg(count("*").alias("streak_length"), F.max("price_date").alias("end_date"))
    )
    longest_streak = "min_by(struct(streak_length, start_date, end_date), struct(-streak_length, start_date))"
    return (
        streaks.groupBy("coin_id", "direction")
        .agg(expr(longest_streak).alias("longest"), count("*").alias("streak_count"))
        .select("coin_id", "direction", "longest.*", "streak_count")
    )


def _with_median_volume_bounds(rows: pa.Table, span: int) -> pa.Table:
    """Add the lower and upper median of the coin's previous ``span`` volumes, dropping rows with fewer.

    The sliding windows hold volume ranks, which preserve the exact decimal order but sort as integers.
    """
    coin_indices = get_coin_indices(rows)
    sort_order = pc.sort_indices(rows["volume"]).to_numpy()
    row_indices = np.flatnonzero(coin_indices[span:] == coin_indices[:-span]) + span
    ranks = np.sort(
        sort_order.argsort().astype(np.int32)[
            row_indices[:, None] - np.arange(1, span + 1)
        ],
        axis=1,
    )
    lower, upper = (
        rows["volume"].take(sort_order[ranks[:, pos]])
        for pos in ((span - 1) // 2, span // 2)
    )
    return (
        rows.take(row_indices)
        .append_column("lower", lower)
        .append_column("upper", upper)
    )


def volume_spikes(prices: DataFrame, span: int = 30, factor: int = 3) -> DataFrame:
    """Return days whose volume exceeds ``factor`` times the median of the coin's previous ``span`` positive volumes."""
    volumes = (
        prices.where("volume > 0")
        .select("coin_id", "price_date", "volume")
        .repartition("coin_id")
    )
    schema = f"coin_id string, price_date date, volume {AMOUNT_TYPE}, lower {AMOUNT_TYPE}, upper {AMOUNT_TYPE}"
    return (
        map_coin_batches(
            volumes, partial(_with_median_volume_bounds, span=span), schema
        )
        .selectExpr(
            *volumes.columns,
            "CAST((lower + upper) * 0.5 AS DECIMAL(25, 3)) AS usual_volume",
        )
        .where(f"volume > usual_volume * {factor}")
        .withColumn("ratio", expr("double(volume) / double(usual_volume)"))
    )


def exponential_averages(
    prices: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return each close with its exponential moving average (EMA) for each span.

    Each EMA is seeded with the coin's first close; a null close carries the previous EMA forward.
    """
    closes = prices.selectExpr(
        "coin_id", "price_date", "close_price", "double(close_price) AS close"
    )

    def add_ema_columns(rows: pa.Table) -> pa.Table:
        closes_by_coin = pd.Series(rows["close"].to_numpy()).groupby(
            get_coin_indices(rows)
        )
        for span in spans:
            ema = closes_by_coin.ewm(span=span, adjust=False, ignore_na=True).mean()
            rows = rows.append_column(
                f"ema{span}", pa.array(ema.to_numpy(), from_pandas=True)
            )
        return rows.drop_columns("close")

    ema_fields = ", ".join(f"ema{span} double" for span in spans)
    schema = f"coin_id string, price_date date, close_price {PRICE_TYPE}, {ema_fields}"
    return map_coin_batches(closes.repartition("coin_id"), add_ema_columns, schema)


def _start_phase(day: Column, is_bull: Column, row_count: int) -> Column:
    return struct(
        is_bull.alias("is_bull"),
        day.price_date.alias("start_date"),
        day.price_date.alias("end_date"),
        lit(row_count).cast("bigint").alias("row_count"),
        day.close_price.alias("extreme_price"),
    )


def _extend_phase(day: Column, phase: Column) -> Column:
    closes = phase.extreme_price, day.close_price
    return (
        phase.withField("end_date", day.price_date)
        .withField("row_count", phase.row_count + 1)
        .withField(
            "extreme_price",
            when(phase.is_bull, greatest(*closes)).otherwise(least(*closes)),
        )
    )


def bull_bear_phases(prices: DataFrame, reversal_pct: int = 20) -> DataFrame:
    """Segment each coin's positive closes into bull and bear phases, one row per phase.

    A coin starts in a bull phase; a reversal of at least ``reversal_pct`` percent from the phase's peak or
    trough starts the next. Each reversal depends on the previous one, so the closes are folded in date
    order, with an accumulator holding the finished phases and the current one.
    """

    def build_state(finished: Column, current: Column) -> Column:
        return struct(finished.alias("finished"), current.alias("current"))

    def get_all_phases(state: Column) -> Column:
        return array_append(state.finished, state.current)

    def update_state(state: Column, day: Column) -> Column:
        phase = state.current
        scaled_reversal = (phase.extreme_price - day.close_price) * when(
            phase.is_bull, 100
        ).otherwise(-100)
        reversed_state = build_state(
            get_all_phases(state), _start_phase(day, ~phase.is_bull, row_count=1)
        )
        extended_state = build_state(state.finished, _extend_phase(day, phase))
        return when(
            scaled_reversal >= phase.extreme_price * reversal_pct, reversed_state
        ).otherwise(extended_state)

    first_phase = _start_phase(col("days")[0], lit(True), row_count=0)
    phases = aggregate(
        "days",
        build_state(array_repeat(first_phase, 0), first_phase),
        update_state,
        get_all_phases,
    )
    return (
        prices.where("close_price > 0")
        .repartition("coin_id")
        .groupBy("coin_id")
        .agg(
            sort_array(collect_list(struct("price_date", "close_price"))).alias("days")
        )
        .select("coin_id", posexplode(phases).alias("place", "span"))
        .selectExpr(
            "coin_id",
            "place + 1 AS phase_no",
            "IF(span.is_bull, 'bull', 'bear') AS phase",
            "span.*",
        )
        .drop("is_bull")
    )
