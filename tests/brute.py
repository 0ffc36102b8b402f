"""Plain-Python statements of the indicator rules, one loop per rule.

They are deliberately naive (row by row, no windows) so that they share no
code or shortcuts with the Spark jobs they check.
"""

from __future__ import annotations

import math

NAN = float("nan")


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def val(v):
    return None if isnull(v) else float(v)


def ema(xs, span):
    a = 2.0 / (span + 1.0)
    out, e, last = [], None, None
    for i, x in enumerate(xs):
        x = val(x)
        if x is None:
            out.append(e)
            continue
        if last is None:
            e = x
        else:
            w = (1.0 - a) ** (i - last)
            e = (w * e + a * x) / (w + a)
        last = i
        out.append(e)
    return out


def full_window(xs, i, n):
    if i < n - 1:
        return None
    win = [val(x) for x in xs[i - n + 1:i + 1]]
    return None if any(v is None for v in win) else win


def mean(v):
    return sum(v) / len(v)


def sample_std(v):
    m = mean(v)
    return math.sqrt(sum((x - m) ** 2 for x in v) / (len(v) - 1))


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def panel(rows):
    """rows: list of dicts with open, high, low, close, volume in date order
    for one symbol. Returns a list of dicts with the twenty indicators."""
    n = len(rows)
    o = [val(r["open"]) for r in rows]
    h = [val(r["high"]) for r in rows]
    lo = [val(r["low"]) for r in rows]
    c = [val(r["close"]) for r in rows]
    v = [None if isnull(r["volume"]) else int(r["volume"]) for r in rows]
    out = [dict() for _ in range(n)]
    e12, e26, e50 = ema(c, 12), ema(c, 26), ema(c, 50)
    macd = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
    sig = ema(macd, 9)
    for i in range(n):
        out[i]["ema_50"] = e50[i]
        out[i]["macd"] = macd[i]
        out[i]["macd_signal"] = sig[i]
        out[i]["macd_hist"] = None if macd[i] is None or sig[i] is None else macd[i] - sig[i]
        w = full_window(c, i, 50)
        if w is None:
            sma = sd = None
        else:
            sma = w[0] if min(w) == max(w) else mean(w)
            sd = sample_std(w)
        out[i]["sma_50"] = out[i]["bbm"] = sma
        out[i]["bbu"] = None if sma is None else sma + 2 * sd
        out[i]["bbl"] = None if sma is None else sma - 2 * sd
    # RSI
    gains, losses = [], []
    for i in range(n):
        d = None if i == 0 or c[i] is None or c[i - 1] is None else c[i] - c[i - 1]
        gains.append(d if d is not None and d > 0 else 0.0)
        losses.append(-d if d is not None and d < 0 else 0.0)
    for i in range(n):
        g, l_ = full_window(gains, i, 14), full_window(losses, i, 14)
        out[i]["rsi_14"] = None if g is None else div(100 * mean(g), mean(g) + mean(l_))
    # True range, ATR, ADX
    tr = []
    for i in range(n):
        pc = c[i - 1] if i > 0 else None
        terms = []
        if h[i] is not None and lo[i] is not None:
            terms.append(h[i] - lo[i])
        if h[i] is not None and pc is not None:
            terms.append(abs(h[i] - pc))
        if lo[i] is not None and pc is not None:
            terms.append(abs(lo[i] - pc))
        tr.append(max(terms) if terms else None)
    pdm, mdm = [], []
    for i in range(n):
        up = None if i == 0 or h[i] is None or h[i - 1] is None else h[i] - h[i - 1]
        dn = None if i == 0 or lo[i] is None or lo[i - 1] is None else lo[i - 1] - lo[i]
        pdm.append(up if up is not None and up > 0 else 0.0)
        mdm.append(dn if dn is not None and dn > 0 else 0.0)
    dx = []
    for i in range(n):
        w = full_window(tr, i, 14)
        out[i]["atr_14"] = None if w is None else mean(w)
        s = None if w is None else sum(w)
        lo_i = max(0, i - 13)
        sp, sm = sum(pdm[lo_i:i + 1]), sum(mdm[lo_i:i + 1])
        pdi, mdi = div(100 * sp, s) if s is not None else None, div(100 * sm, s) if s is not None else None
        dx.append(None if pdi is None or mdi is None else div(100 * abs(pdi - mdi), pdi + mdi))
    for i in range(n):
        w = full_window(dx, i, 14)
        out[i]["adx_14"] = None if w is None else mean(w)
    # CCI
    tp = [None if h[i] is None or lo[i] is None or c[i] is None else (h[i] + lo[i] + c[i]) / 3
          for i in range(n)]
    dev = []
    for i in range(n):
        w = full_window(tp, i, 20)
        if w is None:
            dev.append(None)
        else:
            m = w[0] if min(w) == max(w) else mean(w)
            dev.append(tp[i] - m)
    for i in range(n):
        w = full_window([None if d is None else abs(d) for d in dev], i, 20)
        out[i]["cci_20"] = None if w is None else div(dev[i], 0.015 * mean(w))
    # Stochastic
    k = []
    for i in range(n):
        wl, wh = full_window(lo, i, 14), full_window(h, i, 14)
        if wl is None or wh is None or c[i] is None:
            k.append(None)
        else:
            k.append(div(100 * (c[i] - min(wl)), max(wh) - min(wl)))
    for i in range(n):
        out[i]["stoch_k"] = k[i]
        w = full_window(k, i, 3)
        out[i]["stoch_d"] = None if w is None else mean(w)
    # Momentum
    for i in range(n):
        for lag in (1, 3, 7, 30, 50):
            p = c[i - lag] if i >= lag else None
            out[i][f"momentum_{lag}"] = None if p is None or c[i] is None else c[i] - p
    # OBV
    total = 0
    for i in range(n):
        if v[i] is None:
            out[i]["obv"] = None
            continue
        pc = c[i - 1] if i > 0 else None
        if c[i] is None or pc is None or c[i] == pc:
            step = 0
        elif c[i] > pc:
            step = v[i]
        else:
            step = -v[i]
        total += step
        out[i]["obv"] = total
    return out
