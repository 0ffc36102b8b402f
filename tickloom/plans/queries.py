"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder that holds the landed
Parquet tables, and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import names
from tickloom.functions.columns import series_window
from tickloom.operators import cleaning as clean
from tickloom.operators import cointegration as co
from tickloom.operators import eda
from tickloom.operators import gaps
from tickloom.operators import indicators as ind
from tickloom.operators import neighbours
from tickloom.operators import profile as prof
from tickloom.operators import ridge as rd
from tickloom.operators import screening as scr
from tickloom.operators import windows as win
from tickloom.plans.tables import Landing, in_research_range
from tickloom.session import work_dir
from tickloom.sources import bars as bars_src
from tickloom.sources import csv_files
from tickloom.sources import macro as macro_src
from tickloom.sources import universe as universe_src
from tickloom.streaming import landing as streaming

KEYS = ["symbol", "bar_date"]


# Landing ---------------------------------------------------------------------

def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write a job's table under the run folder and read it back."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def land_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily bars: validated, one row per symbol and day, latest fetch wins.
    Rows that break a rule are written beside them, with the rule."""
    path = work_dir(spark, "bars")
    return bars_src.land_with_quarantine(Landing(spark, folder).price_bars(), f"{path}/clean", f"{path}/quarantine")


def quarantined_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bar row that breaks a validation rule, with the rule."""
    return bars_src.quarantined_bars(Landing(spark, folder).price_bars())


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols for which no usable bar came back."""
    t = Landing(spark, folder)
    return bars_src.missing_symbols(t.fetch_requests(), t.clean_bars())


def head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fifteen clean bars of every symbol."""
    bars = Landing(spark, folder).clean_bars()
    return gaps.head_tail(bars.select(*KEYS, *names.BAR_COLUMNS))


def refetch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges to request again: trading days inside a symbol's history for
    which the vendor returned no bar."""
    t = Landing(spark, folder)
    start, end = (dt.date.fromisoformat(str(d)) for d in (names.RANGE_START, names.RANGE_END))
    calendar = gaps.trading_calendar(in_research_range(t.core_bars()), start, end)
    return gaps.refetch_ranges(in_research_range(t.clean_bars()), calendar)


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary universe: both index lists, normalised, minus the core symbols."""
    t = Landing(spark, folder)
    return universe_src.symbol_universe(t.index_members(), t.core_watchlist())


# Indicators -------------------------------------------------------------------

def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    """All twenty indicators for every symbol's clean daily bars."""
    return ind.indicator_panel(Landing(spark, folder).clean_bars())


def band_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a symbol closed outside its 50-day Bollinger bands."""
    return ind.band_breaks(ind.bollinger_only(Landing(spark, folder).clean_bars()))


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    bands = ind.bollinger_only(Landing(spark, folder).clean_bars())
    return bands.select(*KEYS, "sma_50", "bbm", "bbu", "bbl")


def ema(spark: SparkSession, folder: str) -> DataFrame:
    bars = Landing(spark, folder).clean_bars().select(*KEYS, "close")
    return ind.with_ema(bars).select(*KEYS, "ema_12", "ema_26", "ema_50")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    bars = Landing(spark, folder).clean_bars().select(*KEYS, "close")
    return ind.with_ema(bars).select(*KEYS, "macd", "macd_signal", "macd_hist")


def close_vs_ema(spark: SparkSession, folder: str) -> DataFrame:
    bars = Landing(spark, folder).clean_bars().select(*KEYS, "close")
    return (ind.with_ema(bars).withColumns(ind.close_vs_ema_exprs())
            .select(*KEYS, *names.CLOSE_VS_EMA))


def _with_prev(spark, folder):
    return ind.with_prev(Landing(spark, folder).clean_bars())


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return ind.with_rsi(_with_prev(spark, folder)).select(*KEYS, "rsi_14")


def atr(spark: SparkSession, folder: str) -> DataFrame:
    return ind.with_atr(_with_prev(spark, folder)).select(*KEYS, "true_range", "atr_14")


def adx(spark: SparkSession, folder: str) -> DataFrame:
    df = ind.with_adx(ind.with_atr(_with_prev(spark, folder)), keep_parts=True)
    return df.select(*KEYS, "plus_di", "minus_di", "dx", "adx_14")


def cci(spark: SparkSession, folder: str) -> DataFrame:
    return ind.with_cci(Landing(spark, folder).clean_bars()).select(*KEYS, "cci_20")


def stochastic(spark: SparkSession, folder: str) -> DataFrame:
    df = ind.with_stochastic(Landing(spark, folder).clean_bars())
    return df.select(*KEYS, "stoch_k", "stoch_d")


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    df = ind.with_momentum(Landing(spark, folder).clean_bars())
    return df.select(*KEYS, *[f"momentum_{k}" for k in ind.MOMENTUM_LAGS])


def obv(spark: SparkSession, folder: str) -> DataFrame:
    return ind.with_obv(_with_prev(spark, folder)).select(*KEYS, "obv")


def indicator_signals(spark: SparkSession, folder: str) -> DataFrame:
    return ind.indicator_signals(indicator_panel(spark, folder))


# Research tables ----------------------------------------------------------------

def core_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Core symbols' bars with all indicators, filled and trimmed; written."""
    return _written(Landing(spark, folder).core_indicator_table(), spark, "core-indicators")


def secondary_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary universe's bars with all indicators, filled and trimmed; written."""
    return _written(Landing(spark, folder).secondary_indicator_table(), spark,
                    "secondary-indicators")


def exogenous_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide daily table of the macro series on the union of their calendars; written."""
    return _written(Landing(spark, folder).exogenous_table(), spark, "exogenous")


# Fills ------------------------------------------------------------------------------

def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    bars = Landing(spark, folder).clean_bars().select(*KEYS, *names.BAR_COLUMNS)
    return win.fill_forward_back(bars, names.BAR_COLUMNS)


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    bars = Landing(spark, folder).clean_bars().select(*KEYS, *names.BAR_COLUMNS)
    return win.interpolate_linear(bars, names.BAR_COLUMNS)


# Macro series -----------------------------------------------------------------------

def _clean_macro(spark, folder):
    return macro_src.clean_macro(Landing(spark, folder).macro_observations())


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = win.rolling_stats(_clean_macro(spark, folder))
    return df.select("series_name", "obs_date", "ma_7", "std_7", "ma_30", "std_30")


def returns(spark: SparkSession, folder: str) -> DataFrame:
    return win.returns(_clean_macro(spark, folder)).select("series_name", "obs_date", "ret", "roc")


def first_difference(spark: SparkSession, folder: str) -> DataFrame:
    return win.first_difference(_clean_macro(spark, folder)).select(
        "series_name", "obs_date", "diff")


# Lag features -------------------------------------------------------------------------

def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags 1 to 3 of the 25 numeric columns, one row per symbol, date and feature."""
    rows = Landing(spark, folder).indicator_rows()
    wide = win.lag_features_in_order(rows, names.NUMERIC_COLUMNS)
    return wide.unpivot(KEYS, names.lag_feature_names(), "feature", "value")


def lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample std of each column's three previous values."""
    rows = Landing(spark, folder).indicator_rows()
    out = win.lag_stats(rows.select(*KEYS, *names.NUMERIC_COLUMNS), names.NUMERIC_COLUMNS)
    return out.select(*KEYS, *names.lag_stat_names())


# Cleaning -------------------------------------------------------------------------------

def _core_numeric(spark, folder):
    return Landing(spark, folder).core_indicator_table().select(*KEYS, *names.NUMERIC_COLUMNS)


def floor_nonpositive(spark: SparkSession, folder: str) -> DataFrame:
    return clean.floor_nonpositive(_core_numeric(spark, folder))


def replace_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return clean.replace_extremes(_core_numeric(spark, folder))


def log_transform(spark: SparkSession, folder: str) -> DataFrame:
    return clean.log_transform(clean.floor_nonpositive(_core_numeric(spark, folder)))


def zscore_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.zscore_outlier_counts(_core_numeric(spark, folder))


def zscore_filter(spark: SparkSession, folder: str) -> DataFrame:
    return clean.zscore_filter(Landing(spark, folder).core_indicator_table())


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised log features; the fitted scaler is written beside the run."""
    logged = clean.log_transform(clean.floor_nonpositive(_core_numeric(spark, folder)))
    return clean.standard_scale(logged, params_path=work_dir(spark, "scaler"))


# Profiles -------------------------------------------------------------------------------

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_profile(Landing(spark, folder).clean_bars())


def null_map(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_map(Landing(spark, folder).clean_bars())


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return prof.describe_columns(Landing(spark, folder).clean_bars())


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.describe_approx(Landing(spark, folder).clean_bars())


def large_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return prof.large_value_report(Landing(spark, folder).core_indicator_table())


def global_extrema(spark: SparkSession, folder: str) -> DataFrame:
    return prof.global_extrema(Landing(spark, folder).core_indicator_table())


def symbol_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.symbol_counts(Landing(spark, folder).clean_bars())


# Exploratory statistics -------------------------------------------------------------------

def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return eda.correlation_matrix(Landing(spark, folder).core_indicator_table())


def exogenous_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return eda.exogenous_correlation(Landing(spark, folder).exogenous_table())


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    return eda.linear_trend(Landing(spark, folder).core_closes())


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return eda.histogram(Landing(spark, folder).clean_bars())


def kde(spark: SparkSession, folder: str) -> DataFrame:
    return eda.kde(Landing(spark, folder).clean_bars())


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return eda.box_stats(Landing(spark, folder).clean_bars())


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return eda.monthly_volume(Landing(spark, folder).clean_bars())


def monthly_last(spark: SparkSession, folder: str) -> DataFrame:
    return eda.monthly_last(ind.with_rsi(_with_prev(spark, folder)))


def monthly_candles(spark: SparkSession, folder: str) -> DataFrame:
    needed = [*names.BAR_COLUMNS, "sma_50", "ema_50"]
    return eda.monthly_candles(ind.indicator_panel(Landing(spark, folder).clean_bars(), only=needed))


# Screening and calendars -------------------------------------------------------------------

def symbol_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scr.symbol_scores(Landing(spark, folder).secondary_indicator_table(scr.SCORED_COLUMNS))


def top_symbols(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    return scr.top_symbols(symbol_scores(spark, folder), k)


def screen_universe(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """Indicator rows of the k best-scoring secondary symbols, written out."""
    table = secondary_indicator_table(spark, folder)
    return _written(scr.screen(table, scr.top_symbols(scr.symbol_scores(table), k)), spark, "screened")


def restrict_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return scr.restrict_calendar(t.exogenous_table(), t.core_closes())


def calendar_difference(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return scr.calendar_difference(t.exogenous_table(), t.core_closes())


# Feature tables --------------------------------------------------------------------------


def exogenous_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Values of each macro series one to three rows earlier in the exogenous
    table, long form (obs_date, feature, value)."""
    lags = F.array(*[F.struct(F.concat("series_name", F.lit(f"_lag_{k}")).alias("feature"),
                              F.lag("value", k).over(series_window("series_name", "obs_date")).alias("value"))
                     for k in (1, 2, 3)])
    long = Landing(spark, folder).exogenous_long()
    return long.select("obs_date", lags.alias("lags")).select("obs_date", F.inline("lags"))


# Incremental landing ------------------------------------------------------------------------

REFRESH_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _split_at(raw: DataFrame, cutoff: dt.datetime):
    at = F.lit(cutoff)
    return raw.where(F.col("fetched_at") < at), raw.where(F.col("fetched_at") >= at)


def stream_land_bars(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the whole bar feed through the streaming job; returns the clean table.
    With the ``work`` folder of an earlier run only files that arrived since are
    landed."""
    root = work or work_dir(spark, "bar-stream")
    return streaming.land_stream(spark, Landing(spark, folder).path("price_bars"),
                                 f"{root}/clean", root)


# Unit roots and cointegration -------------------------------------------------------------------

def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """ADF unit-root test of each core symbol's close."""
    return co.adf_test(Landing(spark, folder).core_closes())


def engle_granger(spark: SparkSession, folder: str) -> DataFrame:
    """Engle-Granger test of every ordered pair of core symbols."""
    core = Landing(spark, folder).core_closes()
    return co.engle_granger(core, scr.root_symbols(core))


def coint_screen_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every core root against every secondary symbol."""
    t = Landing(spark, folder)
    core = t.core_closes()
    return co.coint_screen_stocks(core, t.secondary_closes(), scr.root_symbols(core))


def pair_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Hedge ratio, daily spread and its z-score of every cointegrated pair."""
    t = Landing(spark, folder)
    core = _written(t.core_closes(), spark, "core-closes")
    secondary = _written(t.secondary_closes(), spark, "secondary-closes")
    return co.pair_spreads(core, secondary, co.coint_screen_stocks(core, secondary, scr.root_symbols(core)))


def coint_screen_exogenous(spark: SparkSession, folder: str) -> DataFrame:
    """Every core root against every macro series on the root's calendar."""
    t = Landing(spark, folder)
    core = t.core_closes()
    return co.coint_screen_exogenous(core, t.exogenous_long(), scr.root_symbols(core))


def symbol_eda(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol exploratory report of the core symbols, as one long table."""
    bars = _written(Landing(spark, folder).core_bars(), spark, "core-bars")
    return eda.symbol_report(core_indicator_table(spark, folder), bars)


# Ridge baseline ------------------------------------------------------------------------------------

def _model_rows(spark, folder):
    return rd.model_rows(Landing(spark, folder).core_indicator_table())


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """First 80% of each core symbol's model rows train, the rest test."""
    return rd.chronological_split(_model_rows(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five expanding-window folds over each symbol's train rows."""
    return rd.expanding_folds(_model_rows(spark, folder))


def ridge_fit(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients per symbol and term with a fixed penalty."""
    return rd.coefficients(rd.fit(_model_rows(spark, folder), alpha=alpha))


def _tuned(spark, folder):
    rows = _written(_model_rows(spark, folder), spark, "ridge-rows")
    fitted = _written(rd.fit(rows), spark, "ridge-fit")
    return rows, fitted


def ridge_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Best penalty and its cross-validated MSE per symbol; the refit
    coefficients are written per symbol and term."""
    _, fitted = _tuned(spark, folder)
    rd.coefficients(fitted).write.mode("overwrite").parquet(work_dir(spark, "ridge-coefficients"))
    return fitted.select("symbol", "best_alpha", "cv_mse")


def predict_residuals(spark: SparkSession, folder: str) -> DataFrame:
    rows, fitted = _tuned(spark, folder)
    return rd.predictions(rows, fitted)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rows, fitted = _tuned(spark, folder)
    return rd.metrics(rd.predictions(rows, fitted))


def ridge_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole baseline: tuned penalty and train/test metrics per symbol;
    coefficients, predictions and metrics are written."""
    rows, fitted = _tuned(spark, folder)
    rd.coefficients(fitted).write.mode("overwrite").parquet(work_dir(spark, "ridge-coefficients"))
    preds = _written(rd.predictions(rows, fitted), spark, "ridge-predictions")
    scores = _written(rd.metrics(preds), spark, "ridge-metrics")
    return (scores.join(F.broadcast(fitted.select("symbol", "best_alpha")), "symbol")
            .select("symbol", "split", "best_alpha", "n", "rmse", "mape", "mape_pct", "r2",
                    "adj_r2"))


# Partner trees ---------------------------------------------------------------------------------------


def _metric_rows(r: DataFrame) -> DataFrame:
    return (r.where(F.col("r.settings").isNotNull())
            .select("root", "partner", "r.settings.*", F.explode("r.metrics").alias("m"),
                    F.col("r.mean_rmse").alias("mean_rmse"))
            .select("root", "partner", F.col("m.split").alias("split"), "max_depth",
                    "min_samples_leaf", "min_samples_split", "cv_mse", "m.n", "m.rmse", "m.mape",
                    "m.mape_pct", "m.r2", "m.adj_r2", "mean_rmse"))


# Feature selection -------------------------------------------------------------------------------------
