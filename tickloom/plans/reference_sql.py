"""DuckDB statements of what several jobs return, used as independent checks.

Each statement reads the landed tables as views named after them
(price_bars, fetch_requests, index_members, core_watchlist, macro_series,
macro_observations) and states the job's result directly in SQL.
"""

from __future__ import annotations

# NaN is detected through its text form: over Parquet input DuckDB's isnan()
# can be folded away from column statistics.
# Clean bars: NaN prices are NULL, rows are validated, then the latest fetch
# (ties to the higher request id) wins per normalised symbol and date.
LANDED_CTE = """
landed AS (
  SELECT symbol, bar_date,
         CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
         volume, request_id, fetched_at
  FROM price_bars
),
flagged AS (
  SELECT *,
    CASE
      WHEN bar_date > CAST(timezone('UTC', fetched_at) AS DATE) THEN 'future_date'
      WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
      WHEN high < low THEN 'high_below_low'
      WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
           AND (open < low OR open > high OR close < low OR close > high) THEN 'outside_range'
      WHEN volume < 0 THEN 'negative_volume'
    END AS reason
  FROM landed
),
clean_bars AS (
  SELECT upper(trim(symbol)) AS symbol, bar_date, open, high, low, close, volume,
         request_id, fetched_at
  FROM flagged
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), bar_date
                             ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

CLEAN_BARS_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, bar_date, open, high, low, close, volume, request_id, fetched_at
FROM clean_bars
"""

QUARANTINED_BARS_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, bar_date, open, high, low, close, volume, request_id, fetched_at, reason
FROM flagged
WHERE reason IS NOT NULL
"""

MISSING_SYMBOLS_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, CAST(count(*) AS BIGINT) AS requests, min(requested_at) AS first_requested_at
FROM fetch_requests
WHERE symbol NOT IN (SELECT symbol FROM clean_bars)
GROUP BY symbol
"""

SYMBOL_UNIVERSE_SQL = """
WITH norm AS (
  SELECT replace(upper(regexp_replace(symbol, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')), '.', '-')
           AS symbol, list_name
  FROM index_members
)
SELECT symbol, bool_or(list_name = 'broad_index') AS in_broad,
       bool_or(list_name = 'growth_index') AS in_growth
FROM norm
WHERE symbol <> '' AND symbol NOT IN (SELECT symbol FROM core_watchlist)
GROUP BY symbol
"""

# Fifty-row bands with the warm-up guard; a frame of equal closes has its
# value itself as the mean.
BANDS_CTE = """
bands AS (
  SELECT symbol, bar_date, close,
    CASE WHEN count(close) OVER w50 = 50 THEN
      CASE WHEN min(close) OVER w50 = max(close) OVER w50 THEN min(close) OVER w50
           ELSE avg(close) OVER w50 END END AS bbm,
    CASE WHEN count(close) OVER w50 = 50 THEN stddev_samp(close) OVER w50 END AS sd
  FROM clean_bars
  WINDOW w50 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)"""

BOLLINGER_BANDS_SQL = f"""
WITH {LANDED_CTE}, {BANDS_CTE}
SELECT symbol, bar_date, bbm AS sma_50, bbm, bbm + 2 * sd AS bbu, bbm - 2 * sd AS bbl
FROM bands
"""

BAND_BREAKS_SQL = f"""
WITH {LANDED_CTE}, {BANDS_CTE},
b AS (SELECT symbol, bar_date, close, bbm, bbm + 2 * sd AS bbu, bbm - 2 * sd AS bbl FROM bands)
SELECT symbol, bar_date, close, bbm, bbu, bbl,
       CASE WHEN close > bbu THEN 'above' ELSE 'below' END AS side
FROM b
WHERE close > bbu OR close < bbl
"""

RSI_SQL = f"""
WITH {LANDED_CTE},
d AS (
  SELECT symbol, bar_date, close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS delta
  FROM clean_bars
),
g AS (
  SELECT symbol, bar_date,
         CASE WHEN delta > 0 THEN delta ELSE 0.0 END AS gain,
         CASE WHEN delta < 0 THEN -delta ELSE 0.0 END AS loss
  FROM d
),
m AS (
  SELECT symbol, bar_date,
    CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS gm,
    CASE WHEN count(loss) OVER w = 14 THEN avg(loss) OVER w END AS lm
  FROM g
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, 100 * gm / nullif(gm + lm, 0) AS rsi_14 FROM m
"""

MOMENTUM_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, bar_date,
  close - lag(close, 1) OVER w AS momentum_1,
  close - lag(close, 3) OVER w AS momentum_3,
  close - lag(close, 7) OVER w AS momentum_7,
  close - lag(close, 30) OVER w AS momentum_30,
  close - lag(close, 50) OVER w AS momentum_50
FROM clean_bars
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

FILL_GAPS_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, bar_date,
  coalesce(last_value(open IGNORE NULLS) OVER r, first_value(open IGNORE NULLS) OVER a) AS open,
  coalesce(last_value(high IGNORE NULLS) OVER r, first_value(high IGNORE NULLS) OVER a) AS high,
  coalesce(last_value(low IGNORE NULLS) OVER r, first_value(low IGNORE NULLS) OVER a) AS low,
  coalesce(last_value(close IGNORE NULLS) OVER r, first_value(close IGNORE NULLS) OVER a) AS close,
  coalesce(last_value(volume IGNORE NULLS) OVER r, first_value(volume IGNORE NULLS) OVER a) AS volume
FROM clean_bars
WINDOW r AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

CLEAN_MACRO_CTE = """
clean_macro AS (
  SELECT series_name, obs_date,
         CASE WHEN lower(CAST(arg_max_null(value, fetched_at) AS VARCHAR)) = 'nan' THEN NULL
              ELSE arg_max_null(value, fetched_at) END AS value
  FROM (SELECT DISTINCT * FROM macro_observations)
  GROUP BY series_name, obs_date
)"""

FIRST_DIFFERENCE_SQL = f"""
WITH {CLEAN_MACRO_CTE}
SELECT series_name, obs_date,
       value - lag(value) OVER (PARTITION BY series_name ORDER BY obs_date) AS diff
FROM clean_macro
"""

ROLLING_STATS_SQL = f"""
WITH {CLEAN_MACRO_CTE}
SELECT series_name, obs_date,
  CASE WHEN count(value) OVER w7 = 7 THEN avg(value) OVER w7 END AS ma_7,
  CASE WHEN count(value) OVER w7 = 7 THEN stddev_samp(value) OVER w7 END AS std_7,
  CASE WHEN count(value) OVER w30 = 30 THEN avg(value) OVER w30 END AS ma_30,
  CASE WHEN count(value) OVER w30 = 30 THEN stddev_samp(value) OVER w30 END AS std_30
FROM clean_macro
WINDOW w7 AS (PARTITION BY series_name ORDER BY obs_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY series_name ORDER BY obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

NULL_PROFILE_SQL = f"""
WITH {LANDED_CTE},
c AS (
  SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL) AS missing FROM clean_bars
  UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL) FROM clean_bars
  UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL) FROM clean_bars
  UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM clean_bars
  UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM clean_bars
)
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM c WHERE missing > 0
"""

NULL_MAP_SQL = f"""
WITH {LANDED_CTE},
long AS (
  SELECT symbol, last_day(bar_date) AS month_end, 'open' AS column_name, open IS NULL AS gap FROM clean_bars
  UNION ALL SELECT symbol, last_day(bar_date), 'high', high IS NULL FROM clean_bars
  UNION ALL SELECT symbol, last_day(bar_date), 'low', low IS NULL FROM clean_bars
  UNION ALL SELECT symbol, last_day(bar_date), 'close', close IS NULL FROM clean_bars
  UNION ALL SELECT symbol, last_day(bar_date), 'volume', volume IS NULL FROM clean_bars
)
SELECT symbol, month_end, column_name, CAST(count(*) AS BIGINT) AS missing
FROM long WHERE gap GROUP BY symbol, month_end, column_name
"""

SYMBOL_COUNTS_SQL = f"""
WITH {LANDED_CTE}
SELECT symbol, CAST(count(*) AS BIGINT) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM clean_bars GROUP BY symbol
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH {LANDED_CTE},
long AS (
  SELECT 'open' AS column_name, open AS v FROM clean_bars
  UNION ALL SELECT 'high', high FROM clean_bars
  UNION ALL SELECT 'low', low FROM clean_bars
  UNION ALL SELECT 'close', close FROM clean_bars
  UNION ALL SELECT 'volume', CAST(volume AS DOUBLE) FROM clean_bars
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
"""

MONTHLY_VOLUME_SQL = f"""
WITH {LANDED_CTE},
span AS (
  SELECT symbol, min(date_trunc('month', bar_date)) AS m0, max(date_trunc('month', bar_date)) AS m1
  FROM clean_bars GROUP BY symbol
),
months AS (
  SELECT symbol, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM span, LATERAL (SELECT unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS m)
),
v AS (
  SELECT symbol, last_day(bar_date) AS month_end, sum(volume) AS s FROM clean_bars GROUP BY ALL
)
SELECT months.symbol, months.month_end, CAST(coalesce(v.s, 0) AS BIGINT) AS volume_sum
FROM months LEFT JOIN v USING (symbol, month_end)
"""

# Daily returns of close after a forward fill; NULL and infinite ones dropped.
RETURNS_CTE = """
filled AS (
  SELECT symbol, bar_date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM clean_bars
),
rets AS (
  SELECT symbol, bar_date,
         c / nullif(lag(c) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1 AS x
  FROM filled
),
vals AS (SELECT symbol, bar_date, x FROM rets WHERE x IS NOT NULL AND NOT isinf(x))"""

BOX_STATS_SQL = f"""
WITH {LANDED_CTE}, {RETURNS_CTE},
q AS (
  SELECT symbol, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM vals GROUP BY symbol
),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
    (SELECT min(x) FROM vals v WHERE v.symbol = q.symbol AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    (SELECT max(x) FROM vals v WHERE v.symbol = q.symbol AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q
)
SELECT symbol, CAST(n AS BIGINT) AS n, q1, median, q3, iqr, whisker_low, whisker_high,
  CAST((SELECT count(*) FROM vals v WHERE v.symbol = w.symbol AND x < whisker_low) AS BIGINT) AS outliers_low,
  CAST((SELECT count(*) FROM vals v WHERE v.symbol = w.symbol AND x > whisker_high) AS BIGINT) AS outliers_high
FROM w
"""

HISTOGRAM_SQL = f"""
WITH {LANDED_CTE}, {RETURNS_CTE},
s AS (
  SELECT symbol, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY symbol
),
bins AS (
  SELECT symbol, n, lo, hi, b AS bin,
         b * ((hi - lo) / 50) + lo AS lower,
         CASE WHEN b = 49 THEN hi ELSE (b + 1) * ((hi - lo) / 50) + lo END AS upper
  FROM s, range(50) t(b)
),
c AS (
  SELECT bins.symbol, bins.bin, bins.lower, bins.upper, bins.n,
         count(vals.x) AS cnt
  FROM bins LEFT JOIN vals ON vals.symbol = bins.symbol AND vals.x >= bins.lower
       AND (vals.x < bins.upper OR (bins.bin = 49 AND vals.x <= bins.upper))
  GROUP BY ALL
)
SELECT symbol, CAST(bin AS INTEGER) AS bin, lower, upper, CAST(cnt AS BIGINT) AS count,
       100.0 * cnt / n AS percent, cnt / (n * (upper - lower)) AS density
FROM c
"""


# The exogenous table: clean macro values on the union of dates in the
# research range, each series filled forward then backward, trimmed.
EXOGENOUS_CTE = f"""
{CLEAN_MACRO_CTE},
ranged AS (
  SELECT * FROM clean_macro
  WHERE obs_date >= DATE '2019-01-01' AND obs_date < DATE '2024-08-15'
),
grid AS (
  SELECT d.obs_date, s.series_name, r.value
  FROM (SELECT DISTINCT obs_date FROM ranged) d
  CROSS JOIN (SELECT series_name FROM macro_series) s
  LEFT JOIN ranged r ON r.obs_date = d.obs_date AND r.series_name = s.series_name
),
filled AS (
  SELECT obs_date, series_name,
    coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY series_name ORDER BY obs_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(value IGNORE NULLS) OVER (PARTITION BY series_name ORDER BY obs_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS v
  FROM grid
),
exogenous AS (
  SELECT obs_date,
       max(v) FILTER (WHERE series_name = 'interest_rates_10yr') AS interest_rates_10yr,
       max(v) FILTER (WHERE series_name = 'gold') AS gold,
       max(v) FILTER (WHERE series_name = 'copper') AS copper,
       max(v) FILTER (WHERE series_name = 'platinum') AS platinum,
       max(v) FILTER (WHERE series_name = 'silver') AS silver,
       max(v) FILTER (WHERE series_name = 'crude_oil') AS crude_oil,
       max(v) FILTER (WHERE series_name = 'natural_gas') AS natural_gas,
       max(v) FILTER (WHERE series_name = 'corn') AS corn,
       max(v) FILTER (WHERE series_name = 'wheat') AS wheat,
       max(v) FILTER (WHERE series_name = 'volatility_index') AS volatility_index,
       max(v) FILTER (WHERE series_name = 'exchange_rate_usd_eur') AS exchange_rate_usd_eur,
       max(v) FILTER (WHERE series_name = 'exchange_rate_usd_jpy') AS exchange_rate_usd_jpy,
       max(v) FILTER (WHERE series_name = 'sp500') AS sp500,
       max(v) FILTER (WHERE series_name = 'nasdaq_100') AS nasdaq_100,
       max(v) FILTER (WHERE series_name = 'dow_jones_industrial_average') AS dow_jones_industrial_average,
       max(v) FILTER (WHERE series_name = 'consumer_confidence_index') AS consumer_confidence_index,
       max(v) FILTER (WHERE series_name = 'vanguard_total_world_stock_etf') AS vanguard_total_world_stock_etf,
       max(v) FILTER (WHERE series_name = 'us_treasury_bond_etf') AS us_treasury_bond_etf
  FROM filled WHERE obs_date >= DATE '2019-03-14' GROUP BY obs_date
)"""

EXOGENOUS_TABLE_SQL = f"""
WITH {EXOGENOUS_CTE}
SELECT * FROM exogenous
"""

# Dates of the core indicator table: core symbols' clean bars in the
# research range, after the warm-up cut.
CORE_DATES_CTE = """
core_dates AS (
  SELECT symbol AS root, bar_date AS obs_date FROM clean_bars
  WHERE symbol IN (SELECT symbol FROM core_watchlist)
    AND bar_date >= DATE '2019-03-14' AND bar_date < DATE '2024-08-15'
)"""

RESTRICT_CALENDAR_SQL = f"""
WITH {LANDED_CTE}, {EXOGENOUS_CTE}, {CORE_DATES_CTE}
SELECT c.root, e.*
FROM core_dates c JOIN exogenous e ON e.obs_date = c.obs_date
"""

CALENDAR_DIFFERENCE_SQL = f"""
WITH {LANDED_CTE}, {EXOGENOUS_CTE}, {CORE_DATES_CTE}
SELECT r.root, e.obs_date
FROM (SELECT DISTINCT root FROM core_dates) r CROSS JOIN (SELECT obs_date FROM exogenous) e
WHERE NOT EXISTS (SELECT 1 FROM core_dates c WHERE c.root = r.root AND c.obs_date = e.obs_date)
"""

# Previous row's close, high and low per symbol, and the true range.
PREV_CTE = """
prev AS (
  SELECT symbol, bar_date, open, high, low, close, volume,
         lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS pc,
         lag(high) OVER (PARTITION BY symbol ORDER BY bar_date) AS ph,
         lag(low) OVER (PARTITION BY symbol ORDER BY bar_date) AS pl
  FROM clean_bars
),
tr AS (
  SELECT *, CASE WHEN high - low IS NULL AND abs(high - pc) IS NULL AND abs(low - pc) IS NULL THEN NULL
                 ELSE greatest(coalesce(high - low, -1e308), coalesce(abs(high - pc), -1e308),
                               coalesce(abs(low - pc), -1e308)) END AS true_range
  FROM prev
)"""

ATR_SQL = f"""
WITH {LANDED_CTE}, {PREV_CTE}
SELECT symbol, bar_date, true_range,
  CASE WHEN count(true_range) OVER w = 14 THEN avg(true_range) OVER w END AS atr_14
FROM tr
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

ADX_SQL = f"""
WITH {LANDED_CTE}, {PREV_CTE},
dm AS (
  SELECT *, CASE WHEN high - ph > 0 THEN high - ph ELSE 0.0 END AS pdm,
            CASE WHEN pl - low > 0 THEN pl - low ELSE 0.0 END AS mdm
  FROM tr
),
s AS (
  SELECT symbol, bar_date,
    CASE WHEN count(true_range) OVER w = 14 THEN sum(true_range) OVER w END AS s_tr,
    sum(pdm) OVER w AS s_p, sum(mdm) OVER w AS s_m
  FROM dm
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
di AS (
  SELECT symbol, bar_date, 100 * s_p / nullif(s_tr, 0) AS plus_di, 100 * s_m / nullif(s_tr, 0) AS minus_di
  FROM s
),
dx AS (
  SELECT *, 100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0) AS dx FROM di
)
SELECT symbol, bar_date, plus_di, minus_di, dx,
  CASE WHEN count(dx) OVER w = 14 THEN avg(dx) OVER w END AS adx_14
FROM dx
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

CCI_SQL = f"""
WITH {LANDED_CTE},
tp AS (SELECT symbol, bar_date, (high + low + close) / 3 AS tp FROM clean_bars),
m AS (
  SELECT symbol, bar_date, tp,
    CASE WHEN count(tp) OVER w = 20 THEN
      CASE WHEN min(tp) OVER w = max(tp) OVER w THEN min(tp) OVER w ELSE avg(tp) OVER w END END AS m
  FROM tp
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
d AS (SELECT symbol, bar_date, tp - m AS d FROM m),
mad AS (
  SELECT symbol, bar_date, d,
    CASE WHEN count(abs(d)) OVER w = 20 THEN avg(abs(d)) OVER w END AS mad
  FROM d
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, d / nullif(0.015 * mad, 0) AS cci_20 FROM mad
"""

STOCHASTIC_SQL = f"""
WITH {LANDED_CTE},
hl AS (
  SELECT symbol, bar_date, close,
    CASE WHEN count(low) OVER w = 14 THEN min(low) OVER w END AS lo,
    CASE WHEN count(high) OVER w = 14 THEN max(high) OVER w END AS hi
  FROM clean_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (SELECT symbol, bar_date, 100 * (close - lo) / nullif(hi - lo, 0) AS stoch_k FROM hl)
SELECT symbol, bar_date, stoch_k,
  CASE WHEN count(stoch_k) OVER w = 3 THEN avg(stoch_k) OVER w END AS stoch_d
FROM k
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

OBV_SQL = f"""
WITH {LANDED_CTE}, {PREV_CTE},
st AS (
  SELECT symbol, bar_date,
    CASE WHEN volume IS NULL THEN NULL
         WHEN close > pc THEN volume WHEN close < pc THEN -volume ELSE 0 END AS step
  FROM prev
)
SELECT symbol, bar_date,
  CASE WHEN step IS NOT NULL THEN CAST(sum(step) OVER (PARTITION BY symbol ORDER BY bar_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS obv
FROM st
"""

RETURNS_SQL = f"""
WITH {CLEAN_MACRO_CTE},
f AS (
  SELECT series_name, obs_date,
    last_value(value IGNORE NULLS) OVER (PARTITION BY series_name ORDER BY obs_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
  FROM clean_macro
),
r AS (
  SELECT series_name, obs_date,
    ff / nullif(lag(ff) OVER (PARTITION BY series_name ORDER BY obs_date), 0) - 1 AS ret
  FROM f
)
SELECT series_name, obs_date, ret, 100 * ret AS roc FROM r
"""
