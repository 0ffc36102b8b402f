"""Column and feature names shared by the jobs.

Every table that carries bars and indicators uses the same 25 numeric columns
in the same order; feature tables derive their names from that list by rule.
"""

from __future__ import annotations

# The five bar columns as landed.
BAR_PRICES = ["open", "high", "low", "close"]
BAR_COLUMNS = BAR_PRICES + ["volume"]

# The twenty indicator columns, in table order.
INDICATOR_COLUMNS = [
    "sma_50", "ema_50", "rsi_14", "bbm", "bbu", "bbl",
    "macd", "macd_signal", "macd_hist", "adx_14", "cci_20", "atr_14",
    "stoch_k", "stoch_d",
    "momentum_1", "momentum_3", "momentum_7", "momentum_30", "momentum_50",
    "obv",
]

# The 25 numeric columns of an indicator table.
NUMERIC_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

# Columns held as integers in an indicator table; the rest are doubles.
LONG_COLUMNS = {"volume", "obv"}

LAGS = (1, 2, 3)

# The eighteen macro series, in the order of the research configuration.
MACRO_SERIES = [
    "interest_rates_10yr", "gold", "copper", "platinum", "silver",
    "crude_oil", "natural_gas", "corn", "wheat", "volatility_index",
    "exchange_rate_usd_eur", "exchange_rate_usd_jpy", "sp500", "nasdaq_100",
    "dow_jones_industrial_average", "consumer_confidence_index",
    "vanguard_total_world_stock_etf", "us_treasury_bond_etf",
]

# Research windows: bars are loaded from RANGE_START (inclusive) to
# RANGE_END (exclusive); rows before TRIM_FROM only warm up the windows.
RANGE_START = "2019-01-01"
RANGE_END = "2024-08-15"
TRIM_FROM = "2019-03-14"


def lag_name(column: str, k: int) -> str:
    return f"{column}_lag_{k}"


def lag_avg_name(column: str) -> str:
    return f"{column}_lag_avg_1_3"


def lag_std_name(column: str) -> str:
    return f"{column}_lag_std_1_3"


def lag_feature_names(columns=NUMERIC_COLUMNS) -> list[str]:
    return [lag_name(c, k) for c in columns for k in LAGS]


def lag_stat_names(columns=NUMERIC_COLUMNS) -> list[str]:
    out = []
    for c in columns:
        out += [lag_avg_name(c), lag_std_name(c)]
    return out


CLOSE_VS_EMA = ["diff_close_ema", "ratio_close_ema"]

# The 152 stock features: the 25 columns, their lags, lag statistics and the
# two close-versus-EMA columns.
STOCK_FEATURES = (
    NUMERIC_COLUMNS + lag_feature_names() + lag_stat_names() + CLOSE_VS_EMA
)

# The 125 lag features used for feature selection, in selection order.
SELECTION_FEATURES = lag_feature_names() + [
    n for c in NUMERIC_COLUMNS for n in (lag_avg_name(c), lag_std_name(c))
]

# Suffixes of the ten derived features of each macro series.
MACRO_DERIVED = ["lag_1", "lag_2", "lag_3", "ma_7", "ma_30", "std_7", "std_30",
                 "roc", "diff"]


def macro_feature_names(series=MACRO_SERIES) -> list[str]:
    out = []
    for s in series:
        out.append(s)
        out += [f"{s}_{d}" for d in MACRO_DERIVED]
    return out


# The 25 features of the ridge baseline.
RIDGE_FEATURES = [
    "atr_14_lag_3", "momentum_1_lag_std_1_3", "open_lag_std_1_3",
    "momentum_30_lag_std_1_3", "momentum_50_lag_std_1_3", "low_lag_std_1_3",
    "high_lag_std_1_3", "ema_50_lag_std_1_3", "macd_hist_lag_std_1_3", "obv",
    "macd_lag_std_1_3", "atr_14_lag_std_1_3", "macd_signal_lag_std_1_3",
    "obv_lag_3", "momentum_50_lag_1", "momentum_50_lag_3", "diff_close_ema",
    "bbu_lag_std_1_3", "bbl_lag_std_1_3", "volume_lag_std_1_3",
    "momentum_7_lag_3", "momentum_3_lag_avg_1_3", "macd_hist_lag_3",
    "momentum_1_lag_2", "momentum_1_lag_3",
]

# The ten partner features of the tree models.
TREE_FEATURES = [
    "volume", "momentum_30", "macd_lag_std_1_3", "macd_hist_lag_std_1_3",
    "macd_signal_lag_std_1_3", "momentum_1_lag_std_1_3",
    "momentum_3_lag_std_1_3", "momentum_7_lag_std_1_3",
    "momentum_30_lag_std_1_3", "momentum_50_lag_std_1_3",
]

# The five per-symbol features that score the secondary universe.
SCORE_FEATURES = [
    "atr_14_lag_3", "open_lag_std_1_3", "momentum_1_lag_std_1_3",
    "momentum_30_lag_std_1_3", "momentum_50_lag_std_1_3",
]
