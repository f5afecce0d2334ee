"""Studies of the price series: how the trend signal did, and which names move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import simple_return
from pricewell.operators.series import by_ticker, daily_returns

# Tickers whose returns one task compares with as many others; 1,000 of them with 5,000 sessions take 40 MB.
BLOCK = 1000


def usable_closes(staged: DataFrame) -> DataFrame:
    """Staged rows whose close is a finite number above zero."""
    return staged.where((F.col("close_price") > 0) & (F.col("close_price") < F.lit(float("inf"))))


def trend_backtest(staged: DataFrame, windows: tuple[int, int] = (5, 20), ahead: tuple[int, int] = (5, 21)) -> DataFrame:
    """Per month and trend signal: readings, and the mean return and hit rate over the next week and month.

    A reading is an uptrend if the short average is at or above the long one, once the long one is full. A hit is a
    price that went the signal's way; an unchanged one is none.
    """
    close, in_order = F.col("close_price"), by_ticker()
    later = lambda n: simple_return(F.lead(close, n).over(in_order), close)
    rows = (daily_returns(usable_closes(staged), windows=windows)
            .withColumns({"session": F.row_number().over(in_order), "next_5d": later(ahead[0]), "next_1m": later(ahead[1])})
            .where(F.col("session") >= windows[1])
            .withColumns({"month": F.trunc("trade_date", "month").cast("date"),
                          "trend_signal": F.when(F.round("ma_5", 9) >= F.round("ma_20", 9), "uptrend").otherwise("downtrend")}))
    hit = lambda c: F.avg(F.when(F.col(c).isNotNull(), F.when(F.col("trend_signal") == "uptrend", F.col(c) > 0).otherwise(F.col(c) < 0).cast("double")))
    return rows.groupBy("month", "trend_signal").agg(
        F.count("*").alias("readings"), F.avg("next_5d").alias("next_5d"), F.avg("next_1m").alias("next_1m"), hit("next_5d").alias("hit_5d"), hit("next_1m").alias("hit_1m"))


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, 0 where there is none, and where there is one."""
    values, known = np.zeros((2, len(rows), len(days)))
    for i, (at, returns) in enumerate(zip(rows["days"], rows["returns"])):
        place = np.searchsorted(days, at)
        values[i, place], known[i, place] = returns, 1
    return values, known


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` over the days both have, and the number of those days.

    NaN where one side never varies.
    """
    n, sx, sy = has_x @ has_y.T, x @ has_y.T, has_x @ y.T
    xx, yy = n * (x**2 @ has_y.T), n * (has_x @ (y**2).T)
    vx, vy = xx - sx**2, yy - sy**2
    # What rounding leaves of the variance of equal values is far below this share.
    varies = (vx > xx * 1e-12) & (vy > yy * 1e-12)
    return np.where(varies, (n * (x @ y.T) - sx * sy) / np.sqrt(np.where(varies, vx * vy, 1)), np.nan), n


def return_neighbours(staged: DataFrame, instruments: DataFrame, k: int = 5, min_days: int = 60) -> DataFrame:
    """For each holding, the ``k`` listed names other than benchmarks whose daily returns correlate most with its own.

    Holdings and candidates are cut into blocks. Each pair of blocks is compared by matrix products in one task, which returns
    only the best ``k`` of each holding, so no pair of tickers is ever a row. Correlations are ranked to nine places, ties by ticker.
    """
    listed = instruments.groupBy("ticker").agg(F.bool_or("is_holding").alias("holding"), (~F.bool_or("is_benchmark")).alias("candidate"))
    listed = listed.where("holding or candidate")
    moves = daily_returns(usable_closes(staged).join(listed, "ticker")).where("daily_return is not null")
    series = (moves.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "daily_return"))).alias("r"))
              .join(listed, "ticker").select("ticker", "holding", "candidate", F.col("r.day").alias("days"), F.col("r.daily_return").alias("returns")))
    blocks = max(-(-listed.count() // BLOCK), 1)
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Aliases keep the columns of the two sides apart.
    columns = [F.col(c).alias(c) for c in ("ticker", "days", "returns")]
    holdings = series.where("holding").select(*columns, own.cast("int").alias("h"), other.alias("c"))
    candidates = series.where("candidate").select(*columns, own.cast("int").alias("c"), other.alias("h"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("ticker")
            days = np.unique(np.concatenate([*left["days"], *right["days"]]))
            corr, shared = correlations(*_matrix(left, days), *_matrix(right, days))
            corr = np.round(np.where(shared >= min_days, corr, np.nan), 9)
            names = right["ticker"].to_numpy()
            for ticker, row, n in zip(left["ticker"], corr, shared):
                row = np.where(names == ticker, np.nan, row)
                best = np.argsort(-row, kind="stable")[:k]
                found += [(ticker, names[i], row[i], int(n[i])) for i in best if not np.isnan(row[i])]
        return pd.DataFrame(found, columns=["ticker", "neighbour", "corr", "shared_days"])

    best = holdings.groupBy("h", "c").cogroup(candidates.groupBy("h", "c")).applyInPandas(compare, "ticker string, neighbour string, corr double, shared_days long")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("corr").desc(), "neighbour"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "neighbour", "corr", "shared_days")
