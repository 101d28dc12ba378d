"""SQL fragments shared by the DuckDB reference queries.

DuckDB performs decimal division in double precision, so exact rounding uses integers scaled by 1e8.
"""

from wickline.schemas import MEASURE_FIELDS


def to_scaled_integer(price: str) -> str:
    return f"CAST(CAST({price} AS DECIMAL(28, 8)) * 100000000 AS HUGEINT)"


def rounded_ratio(numerator: str, denominator: str, step: str = "0.01") -> str:
    """Build SQL that divides two integers, rounds half away from zero and multiplies by ``step``."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(24, 0)) * {step}"


def percent_change(new: str, old: str) -> str:
    return rounded_ratio(
        f"({to_scaled_integer(new)} - {to_scaled_integer(old)}) * 10000",
        to_scaled_integer(old),
    )


def ratio(new: str, old: str) -> str:
    return f"CAST({to_scaled_integer(new)} - {to_scaled_integer(old)} AS BIGINT) / CAST(nullif({to_scaled_integer(old)}, 0) AS BIGINT)"


def mean_price(total: str, count: str) -> str:
    return rounded_ratio(to_scaled_integer(total), f"{count} * 1000000")


def sample_stddev(value: str, over_clause: str = "") -> str:
    """Build SQL for the sample standard deviation, forced to exactly 0 when all values are equal."""
    return f"stddev_samp({value}) {over_clause} * CAST(min({value}) {over_clause} < max({value}) {over_clause} AS INTEGER)"


def utc_day(epoch_ms: str) -> str:
    return f"DATE '1970-01-01' + CAST({epoch_ms} // 86400000 AS INTEGER)"


COIN_WINDOW = "PARTITION BY coin_id ORDER BY price_date"

_RETURN_EXPRESSIONS = f"""{ratio("close_price", "previous_close")} AS r,
               {percent_change("close_price", "previous_close")} AS pct"""

RETURNS_CTE = f"""returns AS (
    SELECT *, {_RETURN_EXPRESSIONS}
    FROM (SELECT *, lag(price_date) OVER ({COIN_WINDOW}) AS previous_date,
                 lag(close_price) OVER ({COIN_WINDOW}) AS previous_close
          FROM daily_prices))"""

ONE_DAY_RETURNS_CTE = f"""returns AS (
    SELECT *, {_RETURN_EXPRESSIONS}
    FROM (SELECT today.*, eve.close_price AS previous_close, eve.market_cap AS previous_cap
          FROM daily_prices today
          LEFT JOIN daily_prices eve
            ON eve.coin_id = today.coin_id AND eve.price_date = today.price_date - 1))"""

PEAKS_CTE = f"peaks AS (SELECT *, max(close_price) OVER ({COIN_WINDOW}) AS peak_price FROM daily_prices)"

CURRENT_CANDLES_CTE = f"""current_candles AS (
    SELECT *, {utc_day("ts_ms")} AS price_date FROM candles WHERE ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, ts_ms ORDER BY candle_id DESC) = 1)"""

IS_VALID_COIN = """coin_id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND length(coin_id) <= 50
    AND length(name) <= 100 AND length(symbol) <= 10 AND coalesce(length(category), 0) <= 50"""

IS_VALID_EVENT_DATE = """(regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND event_date >= '0001'
    AND try_cast(event_date AS DATE) IS NOT NULL)"""


def cast_to_stored_types(source: str) -> str:
    """Build a query that casts the double measures in ``source`` to their stored types and adds ``overflow_columns``."""
    cast_exprs = {
        field.name: f"try_cast(CAST(if(abs({field.name}) < 1e-9, 0, {field.name}) AS VARCHAR) AS {field.type})"
        for field in MEASURE_FIELDS
    }
    overflow_checks = ", ".join(
        f"if(NOT isnan({name}) AND {cast_exprs[name]} IS NULL, '{name}', NULL)"
        for name in sorted(cast_exprs)
    )
    return f"""SELECT list_filter([{overflow_checks}], lambda name: name IS NOT NULL) AS overflow_columns,
                      * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())})
               FROM {source}"""


def _is_point_array(array: str, point_length: int) -> str:
    is_valid_point = f"""json_array_length(point) = {point_length}
        AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'], json_type(point, '$[*]'))
        AND try_cast(point ->> 0 AS DOUBLE) BETWEEN 0 AND 253402300799999
        AND try_cast(point ->> 0 AS DOUBLE) % 1 = 0"""
    malformed_points = f"list_filter(json_extract({array}, '$[*]'), lambda point: ({is_valid_point}) IS NOT TRUE)"
    return f"json_type({array}) = 'ARRAY' AND len({malformed_points}) = 0"


def _unnest_entries(endpoint: str, json_path: str) -> str:
    return f"""SELECT load_id, coin_id, CAST(place - 1 AS INTEGER) AS place,
                      CAST(point AS DOUBLE[]) AS entry, CAST(entry[1] AS BIGINT) AS ts_ms
               FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS place
                     FROM (SELECT load_id, coin_id, json_extract(content, '{json_path}[*]') AS points
                           FROM responses WHERE endpoint = '{endpoint}' AND reason IS NULL))"""


RESPONSES_CTE = f"""responses AS MATERIALIZED (
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
                   WHEN status >= 400 THEN 'http_error'
                   WHEN endpoint = 'ohlc' AND {_is_point_array("content", 5)} THEN NULL
                   WHEN endpoint = 'market_chart' AND {_is_point_array("(content -> 'total_volumes')", 2)}
                        AND {_is_point_array("(content -> 'market_caps')", 2)} THEN NULL
                   ELSE 'bad_body' END AS reason
    FROM (SELECT DISTINCT load_id, coin_id, endpoint, status, try_cast(body AS JSON) AS content
          FROM payloads))"""

DECODED_CTE = f"""{RESPONSES_CTE},
decoded_candles AS (
    SELECT load_id, coin_id, place AS candle_index, ts_ms, {utc_day("ts_ms")} AS price_date,
           entry[2] AS open_price, entry[3] AS high_price, entry[4] AS low_price, entry[5] AS close_price
    FROM ({_unnest_entries("ohlc", "$")})),
decoded_points AS (
    SELECT load_id, coin_id, volumes.place AS volume_index, caps.place AS cap_index, ts_ms,
           {utc_day("ts_ms")} AS price_date, volumes.entry[2] AS volume, caps.entry[2] AS market_cap
    FROM ({_unnest_entries("market_chart", "$.total_volumes")}) volumes
    JOIN ({_unnest_entries("market_chart", "$.market_caps")}) caps USING (load_id, coin_id, ts_ms))"""

# Numbers are parsed as doubles here, so results are only guaranteed exact up to 15 significant digits.
FETCHED_PRICES_CTE = f"""{DECODED_CTE},
good_fetches AS (
    SELECT load_id, coin_id FROM responses WHERE reason IS NULL AND coin_id IN (SELECT coin_id FROM coins)
    GROUP BY ALL HAVING count(*) = 2),
fetched_days AS (
    SELECT coin_id, price_date, open_price, close_price, high_price, low_price, volume, market_cap, load_id
    FROM decoded_candles
    JOIN good_fetches USING (load_id, coin_id)
    LEFT JOIN decoded_points USING (load_id, coin_id, price_date)
    QUALIFY row_number() OVER (PARTITION BY load_id, coin_id, price_date
                               ORDER BY candle_index, volume_index, cap_index) = 1),
fetched_prices AS (
    SELECT * EXCLUDE (overflow_columns) FROM ({cast_to_stored_types("fetched_days")})
    WHERE len(overflow_columns) = 0)"""
