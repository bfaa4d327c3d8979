"""Common table expressions (CTEs) and fragments shared by the queries' SQL statements."""

from wickline.schemas import PRICE_COLUMNS

SERIES_WINDOW = "PARTITION BY series ORDER BY ts"
VALUE_COLUMNS = "open, high, low, close, volume, open_interest"
FINITE_PRICES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PRICE_COLUMNS
)
RSI_ZONE = """CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold'
    WHEN rsi IS NOT NULL THEN 'neutral' END"""


def build_statement(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def trailing_window(n_rows: int, window: str = SERIES_WINDOW) -> str:
    """Build an ``OVER`` clause for the last ``n_rows`` rows, including the current row."""
    return f"OVER ({window} ROWS {n_rows - 1} PRECEDING)"


def ema_step(value: str, prev_ema: str, span: int | str) -> str:
    """Build the expression for one exponential moving average (EMA) update."""
    alpha = f"(2::DOUBLE / ({span} + 1))"
    return f"(({value}) * {alpha} + {prev_ema} * (1 - {alpha}))"


def cleaned_select(source: str, extra_columns: str = "") -> str:
    """Build a ``SELECT`` of cleaned rows keyed by series and whole-second timestamp."""
    return f"""
    SELECT concat_ws('|', symbol, instrument_type) AS series, date_trunc('second', ts) AS ts,
           instrument_type, {FINITE_PRICES}, volume, open_interest {extra_columns}
    FROM {source} WHERE ts IS NOT NULL AND instrument_type IS NOT NULL"""


def prepared_cte(source: str = "bars") -> str:
    """Build the ``prepared`` CTE: ``source`` deduplicated by bar key, preferring higher volume."""
    return f"""prepared AS (
    SELECT * FROM ({cleaned_select(source)})
    QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY
        volume DESC NULLS LAST, open_interest DESC NULLS LAST, close DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1)"""


def market_cte(source: str = "prepared") -> str:
    """Build the ``market`` CTE: non-external bars with the Heikin-Ashi close as ``c``."""
    return f"""market AS (
    SELECT series, ts, instrument_type, {VALUE_COLUMNS}, (close + open + high + low) / 4 AS c
    FROM {source} WHERE instrument_type <> 'EXT')"""


MARKET_CTE = f"{prepared_cte()},\n{market_cte()}"

MERGED_CTE = """totals AS (
    SELECT ts, count(*) AS n_constituents, sum(volume)::BIGINT AS volume
    FROM market WHERE instrument_type = 'N50_CONS' GROUP BY ts),
merged AS (
    SELECT * FROM market WHERE instrument_type <> 'Index'
    UNION ALL
    SELECT m.* REPLACE (t.volume AS volume)
    FROM market m JOIN totals t USING (ts) WHERE instrument_type = 'Index')"""


def candles_cte(source: str = "market") -> str:
    """Build the ``candles`` CTE: ``source`` with Heikin-Ashi prices, direction and VWAP."""
    return f"""candles AS (
    SELECT *, greatest(high, ha_open, c) AS ha_high, least(low, ha_open, c) AS ha_low,
           c AS ha_close, CASE WHEN c >= ha_open THEN 'up' ELSE 'down' END AS volume_direction,
           turnover / CASE WHEN traded = 0 THEN 1 ELSE traded END AS vwap
    FROM (SELECT *, coalesce(lag(open + c) OVER ({SERIES_WINDOW}) / 2, open) AS ha_open,
                 sum(c * volume) {trailing_window(5)} AS turnover, sum(volume) {trailing_window(5)} AS traded
          FROM {source}))"""


def framed_cte(source: str = "market", interval: int = 14) -> str:
    """Build the ``framed`` CTE: ``source`` with price changes and both SMA and RSI variants."""
    frame = trailing_window(interval + 1)
    return f"""changes AS (
    SELECT *, c - prev_close AS change,
           CASE WHEN c > prev_close THEN c - prev_close ELSE 0 END AS gain,
           CASE WHEN c < prev_close THEN prev_close - c ELSE 0 END AS loss
    FROM (SELECT *, lag(c) OVER ({SERIES_WINDOW}) AS prev_close,
                 row_number() OVER ({SERIES_WINDOW}) AS bar_index
          FROM {source})),
sums AS (
    SELECT *, avg(c) {frame} AS sma_partial,
           CASE WHEN count(c) {trailing_window(14)} = 14 THEN avg(c) {trailing_window(14)} END AS sma,
           avg(gain) {frame} AS mean_gain, sum(loss) {frame} AS total_loss,
           sum(gain) {trailing_window(14)} AS rises, sum(loss) {trailing_window(14)} AS falls
    FROM changes),
framed AS (
    SELECT *, {RSI_ZONE} AS rsi_zone
    FROM (SELECT *,
                 CASE WHEN total_loss > 0 THEN 100 - 100 * total_loss / (1 + mean_gain)
                      WHEN mean_gain > 0 THEN 100 ELSE 0 END AS rsi_table,
                 CASE WHEN bar_index >= 14 AND rises + falls > 0
                      THEN 100 * rises / (rises + falls) END AS rsi
          FROM sums))"""


def macd_cte(source: str = "market", spans: str = "14") -> str:
    """Build the ``macd`` CTE: EMAs and MACD per span for bars with non-null prices."""
    fast_ema = ema_step("c", "ema_fast", "span")
    slow_ema = ema_step("c", "ema_slow", "2 * span")
    return f"""steps AS MATERIALIZED (
    SELECT series, ts, close, c, row_number() OVER ({SERIES_WINDOW}) AS step
    FROM {source} WHERE c IS NOT NULL),
averages(series, step, span, ema_fast, ema_slow, macd_signal) AS (
    SELECT series, step, unnest([{spans}]), c, c, 0::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT s.series, s.step, span, {fast_ema}, {slow_ema}, {ema_step(f"{fast_ema} - {slow_ema}", "macd_signal", 9)}
    FROM averages a JOIN steps s ON s.series = a.series AND s.step = a.step + 1),
macd AS (
    SELECT *, ema_fast - ema_slow AS macd, ema_fast - ema_slow - macd_signal AS macd_hist
    FROM steps JOIN averages USING (series, step))"""


FLOW_CTE = f"""flow AS (
    SELECT *,
           CASE WHEN (instrument_type = 'PE' AND c > earlier)
                  OR (instrument_type = 'CE' AND c < earlier)
                THEN oi_volume_score ELSE 0 END AS bull,
           CASE WHEN (instrument_type = 'PE' AND c < earlier)
                  OR (instrument_type = 'CE' AND c > earlier)
                THEN oi_volume_score ELSE 0 END AS bear
    FROM (SELECT *, lag(c) OVER ({SERIES_WINDOW}) AS earlier,
                 CASE WHEN open_interest >= 0 AND volume >= 0
                      THEN ln(1 + open_interest::DOUBLE) * ln(1 + volume::DOUBLE)
                 END AS oi_volume_score
          FROM market))"""

FLOW_AGGREGATES = """coalesce(sum(bull), 0) AS bull, coalesce(sum(bear), 0) AS bear,
    coalesce(sum(bull), 0) / coalesce(nullif(sum(bear), 0), 1) AS adr"""


def sentiment_cte(interval: int = 14) -> str:
    """Build the ``sentiment`` CTE: the option bull/bear ratio per timestamp and its EMA."""
    return f"""{FLOW_CTE},
ratios AS MATERIALIZED (
    SELECT ts, row_number() OVER (ORDER BY ts) AS ts_index, {FLOW_AGGREGATES}
    FROM flow SEMI JOIN merged USING (ts) GROUP BY ts),
smoothed_ratios(ts_index, adr_ema) AS (
    SELECT ts_index, adr FROM ratios WHERE ts_index = 1
    UNION ALL
    SELECT r.ts_index, {ema_step("adr", "adr_ema", interval)}
    FROM smoothed_ratios s JOIN ratios r ON r.ts_index = s.ts_index + 1),
sentiment AS (SELECT * FROM ratios JOIN smoothed_ratios USING (ts_index))"""


def indicators_cte(interval: int = 14) -> str:
    """Build the ``indicators`` CTE: indicator table and chart columns for all of ``market``."""
    return f"""{MERGED_CTE},
{candles_cte("merged")},
{framed_cte("candles", interval)},
{macd_cte("merged", str(interval))},
{sentiment_cte(interval)},
indicators AS (
    SELECT ts, series, rsi_table, sma_partial, vwap, ha_close AS close, ha_open AS open,
           ha_high AS high, ha_low AS low, volume, bar_index, ema_fast, ema_slow, macd.macd,
           macd_signal, macd_hist, ts_index, adr_ema, sma, rsi, rsi_zone, volume_direction
    FROM framed LEFT JOIN macd USING (series, ts) JOIN sentiment USING (ts))"""


SENTIMENT_CTE = sentiment_cte()

INDICATORS_CTE = indicators_cte()

INDICATOR_TABLE_SELECT = (
    "SELECT * EXCLUDE (sma, rsi, rsi_zone, volume_direction) FROM indicators"
)

CHART_SELECT = """SELECT series, ts, ts::DATE AS trade_date, open, high, low, close, volume, ema_fast, sma,
       vwap, macd, macd_signal, macd_hist, rsi, adr_ema, rsi_zone, volume_direction,
       CASE WHEN macd_hist >= -1e-9 THEN 'up' ELSE 'down' END AS hist_sign
FROM indicators"""

DAILY_CTE = """closes AS (
    SELECT series, instrument_type, ts::DATE AS trade_date, arg_max(close, ts) AS day_close
    FROM market WHERE close > 0 GROUP BY ALL),
daily AS (
    SELECT *, day_close / lag(day_close) OVER (PARTITION BY series ORDER BY trade_date) AS growth,
           ln(growth) AS log_return
    FROM closes QUALIFY growth IS NOT NULL)"""

LISTED_CTE = """listed AS (
    SELECT * EXCLUDE (symbol), symbol || '|' || instrument_type AS series FROM instruments)"""

UPDATES_CTE = f"""updates AS (
    SELECT DISTINCT * FROM ({cleaned_select("bar_updates", ", update_id, change_kind, sent_at")})
    WHERE change_kind IN ('upsert', 'delete'))"""

CORRECTED_CTE = f"""{prepared_cte()},
{UPDATES_CTE},
corrected AS (
    SELECT *, NULL::BIGINT AS update_id FROM prepared ANTI JOIN updates USING (series, ts)
    UNION ALL
    SELECT * EXCLUDE (change_kind, sent_at) FROM updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY series, ts) AND change_kind = 'upsert')"""

FIELDS_CTE = r"""split AS (
    SELECT file_name, line_no, list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
           ) AS f
    FROM bar_lines),
data_lines AS (
    SELECT * FROM split WHERE len(f) = 9 AND lower(f[1]) IS DISTINCT FROM 'timestamp'),
fields AS (
    SELECT *,
           regexp_full_match(text, '[+-]?\d+')
               AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_double,
           regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
               AND try_strptime(replace(text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AS is_timestamp
    FROM (SELECT file_name, line_no, unnest(f) AS text, unnest(range(1, 10)) AS place
          FROM data_lines))"""

ACCEPTED_CTE = f"""{FIELDS_CTE},
bad_lines AS (
    SELECT file_name, line_no FROM fields
    WHERE text IS NOT NULL AND NOT CASE WHEN place = 1 THEN is_timestamp WHEN place <= 3 THEN true
                                        WHEN place <= 7 THEN is_double ELSE is_bigint END),
accepted AS (
    SELECT file_name, ts, symbol, instrument_type, {FINITE_PRICES}, volume, open_interest
    FROM (SELECT file_name, try_cast(f[1] AS TIMESTAMP) AS ts, f[2] AS symbol,
                 f[3] AS instrument_type, try_cast(f[4] AS DOUBLE) AS open,
                 try_cast(f[5] AS DOUBLE) AS high, try_cast(f[6] AS DOUBLE) AS low,
                 try_cast(f[7] AS DOUBLE) AS close, try_cast(f[8] AS BIGINT) AS volume,
                 try_cast(f[9] AS BIGINT) AS open_interest
          FROM data_lines ANTI JOIN bad_lines USING (file_name, line_no)))"""

VALID_TICKS_CTE = """usable AS (
    SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND price > 0 AND quantity > 0)"""

TICK_CANDLE_AGGREGATES = """first(price ORDER BY usable.ts, tick_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY usable.ts, tick_id) AS close,
       sum(quantity)::BIGINT AS volume"""
