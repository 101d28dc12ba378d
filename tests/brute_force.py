"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import numpy as np

from tests.support import read_rows
from wickline.schemas import DAILY_PRICES, MEASURE_COLUMNS

OVERFLOW_SENTINEL = object()


def group_rows_by(rows: Iterable, attribute: str) -> dict:
    """Group rows by an attribute and return the groups sorted by key."""
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, attribute)].append(row)
    return dict(sorted(groups.items()))


def read_price_series(data_dir: str) -> dict[str, list]:
    return group_rows_by(
        sorted(read_rows(data_dir, DAILY_PRICES), key=lambda row: row.price_date),
        "coin_id",
    )


def compute_returns(rows: list) -> list[Fraction | None]:
    closes = [row.close_price for row in rows]
    return [
        (
            Fraction(close) / Fraction(previous) - 1
            if previous and close is not None
            else None
        )
        for previous, close in zip([None, *closes], closes)
    ]


def compute_recent_returns(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the eligible coin ids and a matrix of their last 60 daily returns.

    A coin is eligible if it has 61 positive closes ending on the latest date and its returns are not constant.
    """
    series = read_price_series(data_dir)
    latest_date = max((rows[-1].price_date for rows in series.values()), default=None)
    eligible = {}
    for coin_id, rows in series.items():
        recent = [
            row
            for row in rows
            if (latest_date - row.price_date).days <= 60 and (row.close_price or 0) > 0
        ]
        if len(recent) == 61 and len(set(returns := compute_returns(recent)[1:])) > 1:
            eligible[coin_id] = returns
    return list(eligible), np.array(list(eligible.values()), float).reshape(-1, 60)


def stored_value(name: str, value: float | Decimal | None):
    """Round a measure to its column's decimal scale, or return ``OVERFLOW_SENTINEL`` if it does not fit."""
    if value is None or math.isnan(value):
        return None
    step, limit = (
        (Decimal("1e-8"), 10**10)
        if name.endswith("price")
        else (Decimal("0.01"), 10**22)
    )
    if not -limit < value < limit:
        return OVERFLOW_SENTINEL
    rounded = Decimal(str(value)).quantize(step, ROUND_HALF_UP, Context(prec=40))
    return rounded if abs(rounded) < limit else OVERFLOW_SENTINEL


def classify_batches(
    records: list,
    existing_keys: set,
    key_fn: Callable,
    error_checks: dict[str, Callable],
) -> dict[int, str]:
    outcomes = {}
    for batch_id, batch in group_rows_by(records, "batch_id").items():
        keys = set(map(key_fn, batch))
        errors = [
            name
            for name, has_error in error_checks.items()
            if any(map(has_error, batch))
        ]
        if len(keys) < len(batch) or keys & existing_keys:
            errors.append("duplicate_key")
        outcomes[batch_id] = errors[0] if errors else "loaded"
        if not errors:
            existing_keys = existing_keys | keys
    return outcomes


def get_loaded_coin_records(records: list, existing_ids: set) -> list:
    def is_invalid(record) -> bool:
        fields = (record.coin_id, record.name, record.symbol, record.category or "")
        return any(
            field is None or len(field) > limit
            for field, limit in zip(fields, (50, 100, 10, 50))
        )

    outcomes = classify_batches(
        records, existing_ids, lambda record: record.coin_id, {"invalid": is_invalid}
    )
    return [record for record in records if outcomes[record.batch_id] == "loaded"]


def _parse_response_body(response):
    if response is None or response.status is None or response.status >= 400:
        return None
    try:
        return json.loads(response.body or "", parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


def _is_valid_point_list(points, width: int) -> bool:
    return isinstance(points, list) and all(
        isinstance(point, list)
        and len(point) == width
        and all(entry is None or isinstance(entry, Decimal) for entry in point)
        and point[0] is not None
        and 0 <= point[0] < 253_402_300_800_000
        and point[0] % 1 == 0
        for point in points
    )


def expected_ingested_prices(payloads: list, tracked_ids: set) -> list[tuple]:
    """Return the coin id, date, six measures and ``load_id`` of each price, keeping the earliest load per key."""
    responses = {(row.load_id, row.coin_id, row.endpoint): row for row in payloads}
    prices = {}
    for load_id, coin_id in sorted(
        {key[:2] for key in responses if key[1] in tracked_ids}
    ):
        candles = _parse_response_body(responses.get((load_id, coin_id, "ohlc")))
        market = _parse_response_body(responses.get((load_id, coin_id, "market_chart")))
        if not isinstance(market, dict):
            continue
        volumes, caps = market.get("total_volumes"), market.get("market_caps")
        if not (
            _is_valid_point_list(candles, 5)
            and _is_valid_point_list(volumes, 2)
            and _is_valid_point_list(caps, 2)
        ):
            continue
        pairs = [
            (ms // 86_400_000, (volume, cap))
            for ms, volume in volumes
            for cap_ms, cap in caps
            if cap_ms == ms
        ]
        first_pairs = dict(reversed(pairs))
        first_candles = {ms // 86_400_000: ohlc for ms, *ohlc in reversed(candles)}
        for day, (open_price, high, low, close) in first_candles.items():
            raw_measures = (
                open_price,
                close,
                high,
                low,
                *first_pairs.get(day, (None, None)),
            )
            measures = list(map(stored_value, MEASURE_COLUMNS, raw_measures))
            if OVERFLOW_SENTINEL not in measures:
                prices.setdefault(
                    (coin_id, date(1970, 1, 1) + timedelta(int(day))),
                    (*measures, load_id),
                )
    return [(*key, *values) for key, values in prices.items()]


def exponential_averages(closes: list, span: int) -> list[float | None]:
    averages, average = [], None
    for close in closes:
        if close is not None:
            average = (
                close
                if average is None
                else average + (close - average) * 2 / (span + 1)
            )
        averages.append(None if average is None else float(average))
    return averages


def compute_market_phases(rows: list) -> list[tuple]:
    phases = []
    for row in (row for row in rows if (row.close_price or 0) > 0):
        closes = [prior_row.close_price for prior_row in phases[-1]] if phases else []
        if len(phases) % 2:
            is_new_phase = row.close_price <= max(closes) * Decimal("0.8")
        else:
            is_new_phase = not phases or row.close_price >= min(closes) * Decimal("1.2")
        if is_new_phase:
            phases.append([])
        phases[-1].append(row)
    phase_types = [("bear", min), ("bull", max)]
    return [
        (
            number,
            phase_type,
            phase[0].price_date,
            phase[-1].price_date,
            len(phase),
            agg_fn(row.close_price for row in phase),
        )
        for number, phase in enumerate(phases, start=1)
        for phase_type, agg_fn in [phase_types[number % 2]]
    ]


def sigma_clip_returns(returns: list[float]) -> tuple[list[float], int]:
    """Apply iterative 4-sigma clipping and return the inliers and the number of passes that removed outliers."""
    mean = statistics.mean(returns)
    stddev = statistics.stdev(returns)
    inliers = [value for value in returns if abs(value - mean) <= 4 * stddev]
    if len(inliers) == len(returns):
        return inliers, 0
    inliers, passes = sigma_clip_returns(inliers)
    return inliers, passes + 1


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
