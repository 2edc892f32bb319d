"""Plain-Python models of the bar rules, written row by row for comparison.

These are deliberately naive: one series at a time, one bar at a time, in the
order the rules are stated.  Tests compare the Spark jobs against them.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd

VALUE_COLS = ["open", "high", "low", "close", "volume", "trade_count"]


def _present(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x)) and not pd.isna(x)


def reason(row) -> str | None:
    prices = [row[c] for c in ("open", "high", "low", "close")]
    if any(_present(p) and p <= 0 for p in prices):
        return "non_positive_price"
    o, h, l, c = prices
    if _present(h) and _present(l) and h < l:
        return "high_below_low"
    for p in (o, c):
        if _present(p) and ((_present(l) and p < l) or (_present(h) and p > h)):
            return "outside_range"
    return None


def current_bars(feed: pd.DataFrame) -> pd.DataFrame:
    df = feed.copy()
    for c in ("open", "high", "low", "close"):
        df[c] = df[c].astype(float)
    df["reason"] = [reason(r) for r in df.to_dict("records")]
    df = df[df.reason.isna()].drop(columns="reason")
    df = df.sort_values(["symbol", "timeframe", "ts", "revision", "ingest_ts", "bar_id"],
                        ascending=[True, True, True, False, False, False])
    df = df.drop_duplicates(["symbol", "timeframe", "ts"], keep="first")
    df = df.sort_values(["symbol", "timeframe", "ts"]).reset_index(drop=True)
    df["seq"] = df.groupby(["symbol", "timeframe"]).cumcount() + 1
    return df


def rsi(closes, w=14):
    r = (w - 1) / w
    sg = sl = 0.0
    prev = None
    out = []
    for i, x in enumerate(closes):
        ok = _present(x) and _present(prev)
        d = (x - prev) if ok else 0.0
        sg = r * sg + max(d, 0.0) / w
        sl = r * sl + max(-d, 0.0) / w
        prev = x
        if i + 1 < w or not _present(x):
            out.append(None)
        elif sl == 0:
            out.append(100.0)
        else:
            out.append(100.0 - 100.0 / (1.0 + sg / sl))
    return out


def sma(closes, n):
    out = []
    for i in range(len(closes)):
        frame = closes[max(0, i - n + 1): i + 1]
        if i + 1 < n or any(not _present(x) for x in frame):
            out.append(None)
        else:
            out.append(sum(frame) / n)
    return out


def exact_sum(closes, n):
    out = []
    for i in range(len(closes)):
        frame = closes[max(0, i - n + 1): i + 1]
        if i + 1 < n or any(not _present(x) for x in frame):
            out.append(None)
        else:
            out.append(sum(Decimal(repr(float(x))).quantize(Decimal("0.000001")) for x in frame))
    return out


def regime(closes, short=5, long=21):
    a, b = exact_sum(closes, short), exact_sum(closes, long)
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        else:
            d = x * long - y * short
            out.append(1 if d > 0 else (-1 if d < 0 else 0))
    return out


def prepared(series: pd.DataFrame, rule: str, w=14, short=5, long=21) -> pd.DataFrame:
    s = series.sort_values("ts").reset_index(drop=True).copy()
    s["rsi"] = rsi(list(s.close), w)
    keep = s.rsi.notna()
    for c in VALUE_COLS:
        keep &= s[c].notna()
    s = s[keep].reset_index(drop=True)
    if rule == "sma_cross":
        s["regime"] = regime(list(s.close), short, long)
        s = s[s.regime.notna()].reset_index(drop=True)
    s["seq"] = np.arange(1, len(s) + 1)
    return s


def exit_bar(closes, entry: int, stop: float, take: float):
    """Index and reason of the first later close beyond a level, else (None, None)."""
    for at in range(entry + 1, len(closes)):
        if closes[at] < stop:
            return at, "stop_loss"
        if closes[at] > take:
            return at, "take_profit"
    return None, None


def wanted_entries(bars: pd.DataFrame, rule: str, threshold: float):
    """For the rules without memory: on which bars the rule asks for a lot."""
    if rule == "bullish_bar":
        return (bars.close > bars.open).tolist()
    return (bars.rsi < threshold).tolist()


def backtest(bars: pd.DataFrame, rule: str, shares, initial, rate, stop, take, threshold=30.0):
    """One account over prepared bars; returns (lots, equity, refused).

    A lot's exit depends on prices alone, so it is looked up the moment the lot
    is bought and booked as income of its exit bar.  What remains is a ledger:
    income first, then at most one purchase that the cash must exceed.
    """
    closes, times, seqs = bars.close.tolist(), bars.ts.tolist(), bars.seq.tolist()
    crossing = rule == "sma_cross"
    above = [r == 1 for r in bars.regime] if crossing else []
    below = [r == -1 for r in bars.regime] if crossing else []
    asks = [] if crossing else wanted_entries(bars, rule, threshold)
    ready = crossing and len(closes) > 0 and not above[0]
    income = [[] for _ in closes]
    held = [0] * (len(closes) + 1)  # change in lots held, by bar
    cash, lots, equity, refused, count = initial, [], [initial], 0, 0
    for at, price in enumerate(closes):
        for amount in income[at]:
            cash += amount
        price_of_lot = price * shares * (1 + rate)
        ample = cash > price_of_lot
        ask = (at > 0 and above[at] and ready) if crossing else asks[at]
        if ask and ample:
            out, why = exit_bar(closes, at, price * stop, price * take)
            lots.append({
                "entry_seq": seqs[at], "entry_ts": times[at], "entry_price": price, "shares": shares,
                "stop_loss": price * stop, "take_profit": price * take,
                "exit_seq": None if out is None else seqs[out],
                "exit_ts": None if out is None else times[out],
                "exit_price": None if out is None else closes[out], "exit_reason": why})
            cash -= price_of_lot
            held[at] += 1
            if out is not None:
                income[out].append(closes[out] * shares * (1 - rate))
                held[out] -= 1
        refused += bool(ask and not ample)
        if crossing and at > 0 and ample:  # a short account's latch stays as it is
            ready = (ready and not above[at]) or below[at]
        count += held[at]
        equity.append(cash + count * shares * price)
    return lots, equity, refused
