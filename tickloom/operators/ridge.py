"""Ridge baseline per core symbol: model rows, time-ordered splits and folds,
penalty search, refit, predictions and metrics.

Every fit and every fold score is computed from Gram matrices of
z = [1, x, y]: a group's rows (one symbol's fold train or test block, or all
its train rows) are reduced to z'z in one Arrow task, and one task per
symbol then solves all penalties from its handful of 27 x 27 matrices. A
fold's test error for a penalty follows from the test block's Gram matrix
and the fitted weights, so no row is replayed per penalty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions.columns import safe_div, series_window
from tickloom.operators import cleaning as clean

FEATURES = names.RIDGE_FEATURES
TRAIN_SHARE = 0.8
FOLDS = 5
MIN_TRAIN = 12
ALPHAS = [10 ** (-3 + 6 * i / 99) for i in range(100)]
EPS = float(np.finfo(float).eps)


def raw_model_rows(table: DataFrame, features=FEATURES) -> DataFrame:
    """The ridge features and y = log(1 + close) of each indicator row; rows
    with a NULL are dropped."""
    w = series_window()
    prev3 = w.rowsBetween(-3, -1)
    exprs = {}
    for f in features:
        if f in names.NUMERIC_COLUMNS:
            exprs[f] = F.col(f).cast("double")
        elif "_lag_avg_1_3" in f:
            exprs[f] = F.avg(F.col(f.replace("_lag_avg_1_3", "")).cast("double")).over(prev3)
        elif "_lag_std_1_3" in f:
            exprs[f] = F.stddev_samp(F.col(f.replace("_lag_std_1_3", "")).cast("double")).over(prev3)
        elif "_lag_" in f:
            base, k = f.rsplit("_lag_", 1)
            exprs[f] = F.lag(F.col(base).cast("double"), int(k)).over(w)
        elif f == "diff_close_ema":
            exprs[f] = F.col("close") - F.col("ema_50")
        elif f == "ratio_close_ema":
            exprs[f] = safe_div(F.col("close"), F.col("ema_50"))
        else:
            raise ValueError(f"unknown feature {f}")
    exprs["y"] = F.when(F.col("close") > -1, F.log1p(F.col("close").cast("double")))
    out = table.select("symbol", "bar_date", *[e.alias(n) for n, e in exprs.items()])
    return out.dropna(subset=list(features) + ["y"])


def model_rows(table: DataFrame, features=FEATURES) -> DataFrame:
    """Standardised model rows with their chronological split.

    Features and y are scaled by moments pooled over all symbols' model rows
    (one aggregate, applied as literals).
    """
    raw = raw_model_rows(table, features)
    cols = list(features) + ["y"]
    scaled = clean.apply_scaler(raw, clean.pooled_moments(raw, cols))
    return with_split(scaled)


def with_split(rows: DataFrame) -> DataFrame:
    """row_number in date order per symbol; the first floor(0.8 n) train."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rows = rows.withColumns({"row_number": F.row_number().over(w).cast("int"), "_n": n})
    train = F.col("row_number") <= F.floor(F.col("_n") * TRAIN_SHARE)
    return (rows.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
            .withColumn("_m", F.floor(F.col("_n") * TRAIN_SHARE).cast("int")).drop("_n"))


def chronological_split(rows: DataFrame) -> DataFrame:
    return rows.select("symbol", "bar_date", "row_number", "split")


def fold_memberships(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(symbol, fold, bar_date, role) of the expanding-window folds.

    With m train rows and b = m // (folds + 1), fold f tests rows
    m - (folds + 1 - f) b + 1 .. m - (folds - f) b and trains on all earlier
    rows. Each train row lists its folds through an array expression, so no
    join is needed.
    """
    train = rows.where(F.col("split") == "train")
    b = F.floor(F.col("_m") / (folds + 1))
    r = F.col("row_number")

    def role(f):
        test_start = F.col("_m") - (folds + 1 - f) * b + 1
        test_end = F.col("_m") - (folds - f) * b
        return (F.when(r < test_start, F.lit("train"))
                .when(r <= test_end, F.lit("test")))

    tagged = train.withColumn("_roles", F.array(*[
        F.struct(F.lit(f).alias("fold"), role(f).alias("role")) for f in range(1, folds + 1)]))
    return (tagged.select("*", F.explode("_roles").alias("_fr"))
            .where(F.col("_fr.role").isNotNull())
            .withColumn("fold", F.col("_fr.fold")).withColumn("role", F.col("_fr.role"))
            .drop("_roles", "_fr"))


def expanding_folds(rows: DataFrame) -> DataFrame:
    return fold_memberships(rows).select("symbol", "fold", "bar_date", "role")


# Gram matrices -------------------------------------------------------------------------------

GRAM_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("group", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("gram", T.ArrayType(T.DoubleType())),
])


def _gram(features):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        z = np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float),
                             pdf["y"].to_numpy(dtype=float)])
        g = z.T @ z
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "group": [pdf["group"].iloc[0]],
                             "n": [len(pdf)], "gram": [g.ravel().tolist()]})
    return run


def grams(rows: DataFrame, features=FEATURES, folds: int = FOLDS) -> DataFrame:
    """z'z for every fold's train and test block and for all train rows."""
    fold_rows = fold_memberships(rows, folds).withColumn(
        "group", F.concat(F.col("role"), F.lit("_"), F.col("fold").cast("string")))
    all_train = rows.where(F.col("split") == "train").withColumn("group", F.lit("all"))
    cols = ["symbol", "group", *features, "y"]
    both = fold_rows.select(*cols).unionByName(all_train.select(*cols))
    return both.groupBy("symbol", "group").applyInPandas(_gram(features), GRAM_SCHEMA)


def solve(gram: np.ndarray, alpha: float) -> np.ndarray:
    """[b, w] minimising |y - b - Xw|^2 + alpha |w|^2 from z'z, z = [1, x, y]."""
    p = gram.shape[0] - 2
    n = gram[0, 0]
    sx = gram[0, 1:p + 1]
    sy = gram[0, p + 1]
    sxx = gram[1:p + 1, 1:p + 1]
    sxy = gram[1:p + 1, p + 1]
    cxx = sxx - np.outer(sx, sx) / n
    cxy = sxy - sx * sy / n
    w = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    b = (sy - sx @ w) / n
    return np.concatenate([[b], w])


def sse(gram: np.ndarray, coef: np.ndarray) -> float:
    """Sum of squared errors of y - [1, x] coef over the rows of z'z."""
    v = np.concatenate([-coef, [1.0]])
    return float(v @ gram @ v)


FIT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("best_alpha", T.DoubleType()),
    T.StructField("cv_mse", T.DoubleType()), T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("coefs", T.ArrayType(T.DoubleType())),
])


def _search(features, alphas, folds, fixed_alpha=None):
    terms = ["intercept", *features]
    size = len(features) + 2

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = {r.group: (r.n, np.asarray(r.gram, dtype=float).reshape(size, size))
             for r in pdf.itertuples()}
        sym = pdf["symbol"].iloc[0]
        if "all" not in g or (fixed_alpha is None and g["all"][0] < MIN_TRAIN):
            return pd.DataFrame(columns=FIT_SCHEMA.fieldNames())
        if fixed_alpha is not None:
            best, cv = fixed_alpha, None
        else:
            scores = []
            for a in alphas:
                errs = []
                for f in range(1, folds + 1):
                    tr, te = g.get(f"train_{f}"), g.get(f"test_{f}")
                    if tr is None or te is None:
                        errs.append(np.nan)
                        continue
                    errs.append(sse(te[1], solve(tr[1], a)) / te[0])
                scores.append(float(np.mean(errs)))
            i = int(np.nanargmin(scores))
            best, cv = alphas[i], scores[i]
        coef = solve(g["all"][1], best)
        return pd.DataFrame({"symbol": [sym], "best_alpha": [best], "cv_mse": [cv],
                             "terms": [terms], "coefs": [coef.tolist()]})

    return run


def fit(rows: DataFrame, alpha: float | None = None, features=FEATURES,
        alphas=ALPHAS, folds: int = FOLDS) -> DataFrame:
    """Per symbol: the tuned (or, with ``alpha``, fixed-penalty) refit on all
    train rows, as (symbol, best_alpha, cv_mse, terms, coefs)."""
    g = grams(rows, features, folds)
    return g.groupBy("symbol").applyInPandas(_search(features, alphas, folds, alpha), FIT_SCHEMA)


def coefficients(fitted: DataFrame) -> DataFrame:
    return fitted.select("symbol", F.explode(F.arrays_zip("terms", "coefs")).alias("_t")).select(
        "symbol", F.col("_t.terms").alias("term"), F.col("_t.coefs").alias("coef"))


def predictions(rows: DataFrame, fitted: DataFrame, features=FEATURES) -> DataFrame:
    """predicted, actual and residual of every model row.

    ``fitted`` has one row per core symbol (a fixed watchlist), so it is
    broadcast.
    """
    coefs = F.col("coefs")
    pred = coefs[0]
    for i, f in enumerate(features):
        pred = pred + coefs[i + 1] * F.col(f)
    joined = rows.join(F.broadcast(fitted.select("symbol", "coefs")), "symbol")
    return joined.select("symbol", "bar_date", "split", pred.alias("predicted"),
                         F.col("y").alias("actual"),
                         (F.col("y") - pred).alias("residual"))


def metrics(preds: DataFrame, p: int = len(FEATURES)) -> DataFrame:
    """RMSE, MAPE, R2 and adjusted R2 per (symbol, split)."""
    res, act = F.col("residual"), F.col("actual")
    g = (preds.groupBy("symbol", "split")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(res * res).alias("_mse"),
              F.avg(F.abs(res) / F.greatest(F.abs(act), F.lit(EPS))).alias("mape"),
              F.sum(res * res).alias("_sse"), F.var_pop(act).alias("_var")))
    sst = F.col("_var") * F.col("n")
    r2 = F.when(sst > 0, 1 - F.col("_sse") / sst)
    dof = F.col("n") - p - 1
    adj = F.when(dof > 0, 1 - (1 - r2) * (F.col("n") - 1) / dof)
    return g.select("symbol", "split", "n", F.sqrt("_mse").alias("rmse"), "mape",
                    (100 * F.col("mape")).alias("mape_pct"), r2.alias("r2"), adj.alias("adj_r2"))
