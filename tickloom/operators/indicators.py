"""Technical indicators over daily bars, per symbol in date order.

All windows count rows, not days, and are partitioned by symbol, so every
indicator of a panel shares one hash exchange on ``symbol``. Rolling values
carry a warm-up guard: they stay NULL until their frame holds n values.

The exponential averages are recurrences, not window aggregates. They run in
one Arrow pass per symbol (``applyInArrow``), which computes every span and
the MACD signal together; a symbol's daily series is bounded by the number of
trading days, so a group never grows with the size of the panel.

``indicator_panel`` computes all indicators in such a pass, on arrays: a window
of fifty rows costs fifty steps a row as a window aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions.columns import (full_max, full_mean, full_min, full_std,
                                        full_sum, running, safe_div, series_window)
from tickloom.operators.windows import fill_forward_back

KEY = "symbol"
ORDER = "bar_date"


def ema_recurrence(x: np.ndarray, span: float) -> np.ndarray:
    """Exponential average with a recursive start and gap decay.

    NaN marks a missing value. Rows before the first value are NaN; a missing
    value carries the average unchanged; a value d rows after the previous
    one gives e = (w*e + a*x) / (w + a) with w = (1 - a)**d.
    """
    return pd.Series(x).ewm(span=span, adjust=False, ignore_na=False).mean().to_numpy()


EMA_OUTPUTS = ["ema_12", "ema_26", "ema_50", "macd", "macd_signal", "macd_hist"]


def _ema_arrow(fill=()):
    """Arrow task for one symbol: the exponential averages and MACD, then
    (for the columns in ``fill``) a forward fill and a leading backward fill
    in date order."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(ORDER).combine_chunks()
        close = table.column("close").to_numpy(zero_copy_only=False).astype(float)
        e12 = ema_recurrence(close, 12)
        e26 = ema_recurrence(close, 26)
        e50 = ema_recurrence(close, 50)
        macd = e12 - e26
        signal = ema_recurrence(macd, 9)
        hist = macd - signal
        for name, arr in zip(EMA_OUTPUTS, (e12, e26, e50, macd, signal, hist)):
            table = table.append_column(
                name, pa.array(arr, type=pa.float64(), from_pandas=True))
        for c in fill:
            i = table.schema.get_field_index(c)
            filled = pc.fill_null_backward(pc.fill_null_forward(table.column(i)))
            table = table.set_column(i, c, filled)
        return table
    return run


def with_ema(bars: DataFrame, fill=()) -> DataFrame:
    """Add ema_12, ema_26, ema_50 and the MACD line, signal and histogram.

    Columns named in ``fill`` (which may include the new ones) are filled
    forward, then their leading gap backward, in the same pass.
    """
    schema = T.StructType(bars.schema.fields +
                          [T.StructField(c, T.DoubleType()) for c in EMA_OUTPUTS])
    return bars.groupBy(KEY).applyInArrow(_ema_arrow(tuple(fill)), schema)


def with_bollinger(df: DataFrame, n: int = 50) -> DataFrame:
    w = series_window(KEY, ORDER)
    mid = full_mean("close", w, n, exact_flat=True)
    sd = full_std("close", w, n)
    return (df.withColumns({"bbm": mid, "_bb_sd": sd})
            .withColumns({"sma_50": F.col("bbm"),
                          "bbu": F.col("bbm") + 2 * F.col("_bb_sd"),
                          "bbl": F.col("bbm") - 2 * F.col("_bb_sd")})
            .drop("_bb_sd"))


def with_prev(df: DataFrame) -> DataFrame:
    """Previous row's close, high and low within the symbol."""
    w = series_window(KEY, ORDER)
    return df.withColumns({"_pc": F.lag("close").over(w),
                           "_ph": F.lag("high").over(w),
                           "_pl": F.lag("low").over(w)})


def rsi_expr(n: int = 14):
    w = series_window(KEY, ORDER)
    delta = F.col("close") - F.col("_pc")
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    return gain, loss, w


def with_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    gain, loss, w = rsi_expr(n)
    df = df.withColumns({"_gain": gain, "_loss": loss})
    g = full_mean("_gain", w, n)
    d = full_mean("_loss", w, n)
    return (df.withColumns({"_g": g, "_d": d})
            .withColumn("rsi_14", safe_div(100 * F.col("_g"), F.col("_g") + F.col("_d")))
            .drop("_gain", "_loss", "_g", "_d"))


def true_range_expr():
    h, l, pc = F.col("high"), F.col("low"), F.col("_pc")
    return F.greatest(h - l, F.abs(h - pc), F.abs(l - pc))


def with_atr(df: DataFrame, n: int = 14) -> DataFrame:
    w = series_window(KEY, ORDER)
    df = df.withColumn("true_range", true_range_expr())
    return df.withColumn("atr_14", full_mean("true_range", w, n))


def with_adx(df: DataFrame, n: int = 14, keep_parts: bool = False) -> DataFrame:
    """Directional indicators in the simple-sum form; needs true_range."""
    w = series_window(KEY, ORDER)
    up = F.col("high") - F.col("_ph")
    down = F.col("_pl") - F.col("low")
    df = df.withColumns({
        "_pdm": F.when(up > 0, up).otherwise(F.lit(0.0)),
        "_mdm": F.when(down > 0, down).otherwise(F.lit(0.0)),
    })
    df = df.withColumns({
        "_str": full_sum("true_range", w, n),
        "_spdm": F.sum("_pdm").over(w.rowsBetween(-(n - 1), 0)),
        "_smdm": F.sum("_mdm").over(w.rowsBetween(-(n - 1), 0)),
    })
    df = df.withColumns({
        "plus_di": safe_div(100 * F.col("_spdm"), F.col("_str")),
        "minus_di": safe_div(100 * F.col("_smdm"), F.col("_str")),
    })
    df = df.withColumn("dx", safe_div(100 * F.abs(F.col("plus_di") - F.col("minus_di")),
                                      F.col("plus_di") + F.col("minus_di")))
    df = df.withColumn("adx_14", full_mean("dx", w, n))
    df = df.drop("_pdm", "_mdm", "_str", "_spdm", "_smdm")
    if not keep_parts:
        df = df.drop("plus_di", "minus_di", "dx")
    return df


def with_cci(df: DataFrame, n: int = 20) -> DataFrame:
    w = series_window(KEY, ORDER)
    df = df.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    df = df.withColumn("_tpm", full_mean("_tp", w, n, exact_flat=True))
    df = df.withColumn("_dev", F.col("_tp") - F.col("_tpm"))
    df = df.withColumn("_mad", full_mean(F.abs(F.col("_dev")), w, n))
    return (df.withColumn("cci_20", safe_div(F.col("_dev"), 0.015 * F.col("_mad")))
            .drop("_tp", "_tpm", "_dev", "_mad"))


def with_stochastic(df: DataFrame, n: int = 14, d: int = 3) -> DataFrame:
    w = series_window(KEY, ORDER)
    df = df.withColumns({"_lo": full_min("low", w, n), "_hi": full_max("high", w, n)})
    df = df.withColumn("stoch_k", safe_div(100 * (F.col("close") - F.col("_lo")),
                                           F.col("_hi") - F.col("_lo")))
    return df.withColumn("stoch_d", full_mean("stoch_k", w, d)).drop("_lo", "_hi")


MOMENTUM_LAGS = (1, 3, 7, 30, 50)


def with_momentum(df: DataFrame) -> DataFrame:
    w = series_window(KEY, ORDER)
    return df.withColumns({f"momentum_{k}": F.col("close") - F.lag("close", k).over(w)
                           for k in MOMENTUM_LAGS})


def with_obv(df: DataFrame) -> DataFrame:
    w = series_window(KEY, ORDER)
    c, pc, v = F.col("close"), F.col("_pc"), F.col("volume")
    step = (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(c > pc, v).when(c < pc, -v).otherwise(F.lit(0).cast("long")))
    df = df.withColumn("_step", step)
    return (df.withColumn("obv", F.when(F.col("_step").isNotNull(),
                                        F.sum("_step").over(running(w))).cast("long"))
            .drop("_step"))


def close_vs_ema_exprs():
    return {"diff_close_ema": F.col("close") - F.col("ema_50"),
            "ratio_close_ema": safe_div(F.col("close"), F.col("ema_50"))}


def _frames(x: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` values up to each row; rows before the n-th have missing ones."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(n - 1, np.nan), x]), n)


def _rolling_sum(x: np.ndarray, n: int) -> np.ndarray:
    """Values are added from the oldest on, as a window aggregate adds them, so both round alike."""
    padded, total = np.concatenate([np.full(n - 1, np.nan), x]), np.zeros(len(x))
    for i in range(n):
        total += padded[i:i + len(x)]
    return total


def _rolling_mean(x: np.ndarray, n: int, exact_flat: bool = False) -> np.ndarray:
    mean, frames = _rolling_sum(x, n) / n, _frames(x, n)
    return np.where(frames.min(axis=1) == frames.max(axis=1), frames[:, -1], mean) if exact_flat else mean


def _lagged(x: np.ndarray, k: int = 1) -> np.ndarray:
    return np.concatenate([np.full(k, np.nan), x])[:len(x)]


def _ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    return num / np.where(den == 0, np.nan, den)


def _bollinger_arrays(b: dict, n: int = 50) -> dict:
    mid = _rolling_mean(b["close"], n, exact_flat=True)
    sd = np.sqrt(((_frames(b["close"], n) - mid[:, None]) ** 2).sum(axis=1) / (n - 1))
    return {"sma_50": mid, "bbm": mid, "bbu": mid + 2 * sd, "bbl": mid - 2 * sd}


def _rsi_arrays(b: dict, n: int = 14) -> dict:
    delta = b["close"] - _lagged(b["close"])
    gain = _rolling_mean(np.where(delta > 0, delta, 0.0), n)
    loss = _rolling_mean(np.where(delta < 0, -delta, 0.0), n)
    return {"rsi_14": _ratio(100 * gain, gain + loss)}


def _direction_arrays(b: dict, n: int = 14) -> dict:
    high, low, before = b["high"], b["low"], _lagged(b["close"])
    true_range = np.fmax(np.fmax(high - low, np.abs(high - before)), np.abs(low - before))
    up, down = high - _lagged(high), _lagged(low) - low
    total = _rolling_sum(true_range, n)
    plus = _ratio(100 * _rolling_sum(np.where(up > 0, up, 0.0), n), total)
    minus = _ratio(100 * _rolling_sum(np.where(down > 0, down, 0.0), n), total)
    dx = _ratio(100 * np.abs(plus - minus), plus + minus)
    return {"true_range": true_range, "atr_14": total / n, "dx": dx, "adx_14": _rolling_mean(dx, n)}


def _cci_arrays(b: dict, n: int = 20) -> dict:
    typical = (b["high"] + b["low"] + b["close"]) / 3
    off = typical - _rolling_mean(typical, n, exact_flat=True)
    return {"cci_20": _ratio(off, 0.015 * _rolling_mean(np.abs(off), n))}


def _stochastic_arrays(b: dict, n: int = 14, d: int = 3) -> dict:
    low, high = _frames(b["low"], n).min(axis=1), _frames(b["high"], n).max(axis=1)
    k = _ratio(100 * (b["close"] - low), high - low)
    return {"stoch_k": k, "stoch_d": _rolling_mean(k, d)}


def _momentum_arrays(b: dict) -> dict:
    return {f"momentum_{k}": b["close"] - _lagged(b["close"], k) for k in MOMENTUM_LAGS}


# What each step gives; the names that a caller wants decide which steps run.
STEPS = [
    (("sma_50", "bbm", "bbu", "bbl"), _bollinger_arrays),
    (("rsi_14",), _rsi_arrays),
    (("true_range", "atr_14", "adx_14", "dx"), _direction_arrays),
    (("cci_20",), _cci_arrays),
    (("stoch_k", "stoch_d"), _stochastic_arrays),
    (tuple(f"momentum_{k}" for k in MOMENTUM_LAGS), _momentum_arrays),
]


# Few and short windows, which need no pass over arrays.
SHORT_WINDOWS = {*names.BAR_COLUMNS, "true_range", "atr_14", *(f"momentum_{k}" for k in MOMENTUM_LAGS)}


def _on_balance_volume(table: pa.Table, close: np.ndarray) -> pa.Array:
    """Whole numbers throughout: a volume missing leaves that row without a sum."""
    missing = table.column("volume").is_null().to_numpy()
    volume = pc.fill_null(table.column("volume"), 0).to_numpy()
    before = _lagged(close)
    steps = np.where(close > before, volume, np.where(close < before, -volume, 0))
    return pa.array(np.cumsum(steps), pa.int64(), mask=missing)


def _panel_arrow(wanted: tuple, carry: tuple, fill: tuple):
    """Arrow task for one symbol: its indicators in date order, then the fills."""
    averages = _ema_arrow()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(ORDER).combine_chunks()
        bars = {c: table.column(c).to_numpy(zero_copy_only=False).astype(float) for c in names.BAR_PRICES}
        found = {}
        with np.errstate(invalid="ignore", over="ignore"):
            for outputs, step in STEPS:
                if set(outputs) & set(wanted):
                    found |= {c: pa.array(x, pa.float64(), from_pandas=True) for c, x in step(bars).items()}
        if "obv" in wanted:
            found["obv"] = _on_balance_volume(table, bars["close"])
        if set(EMA_OUTPUTS) & set(wanted):
            table = averages(table)
        columns = {c: found[c] if c in found else table.column(c) for c in (KEY, ORDER, *wanted, *carry)}
        for c in fill:
            columns[c] = pc.fill_null_backward(pc.fill_null_forward(columns[c]))
        return pa.table(columns)
    return run


def indicator_panel(bars: DataFrame, extra=(), carry=(), fill=(), only=names.NUMERIC_COLUMNS) -> DataFrame:
    """All twenty indicators for every symbol's daily bars, or the columns ``only``.

    ``bars`` holds one row per (symbol, bar_date) with the five bar columns.
    Extra columns listed in ``extra`` (intermediate indicators such as
    true_range) are kept in the output, and so are the input columns listed
    in ``carry`` (constants per symbol, such as its role). Columns in
    ``fill`` are filled forward and then backward within each symbol.
    """
    wanted = tuple(dict.fromkeys([*[c for c in names.NUMERIC_COLUMNS if c in set(only)], *extra]))
    df = bars.select(KEY, ORDER, *[F.col(c).cast("double").alias(c) for c in names.BAR_PRICES],
                     F.col("volume").cast("long").alias("volume"), *carry)
    if set(wanted) <= SHORT_WINDOWS:
        df = with_momentum(with_atr(with_prev(df))).select(KEY, ORDER, *wanted, *carry)
        return fill_forward_back(df, [c for c in fill if c in wanted])
    kinds = {f.name: f.dataType for f in df.schema.fields} | {"obv": T.LongType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.DoubleType())) for c in (KEY, ORDER, *wanted, *carry)])
    return df.groupBy(KEY).applyInArrow(_panel_arrow(wanted, tuple(carry), tuple(c for c in fill if c in wanted)), schema)


def indicator_signals(panel: DataFrame) -> DataFrame:
    """Threshold flags read off the indicators; NULL when an input is NULL."""
    return panel.select(
        "symbol", "bar_date",
        (F.col("rsi_14") > 70).alias("rsi_overbought"),
        (F.col("rsi_14") < 30).alias("rsi_oversold"),
        (F.col("close") > F.col("bbu")).alias("above_upper"),
        (F.col("close") < F.col("bbl")).alias("below_lower"),
        (F.col("ema_50") > F.col("sma_50")).alias("ema_above_sma"))


def band_breaks(bands: DataFrame) -> DataFrame:
    """Days a symbol closed outside its 50-day Bollinger bands."""
    side = (F.when(F.col("close") > F.col("bbu"), F.lit("above"))
            .when(F.col("close") < F.col("bbl"), F.lit("below")))
    return (bands.select("symbol", "bar_date", "close", "bbm", "bbu", "bbl",
                         side.alias("side"))
            .where(F.col("side").isNotNull()))


def bollinger_only(bars: DataFrame) -> DataFrame:
    """The bands alone, without the Arrow pass: close, bbm, bbu, bbl, sma_50."""
    return with_bollinger(bars.select("symbol", "bar_date", "close"))
