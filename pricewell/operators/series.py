"""Per-ticker time-series windows: returns, moving averages, drawdowns, rebasing.

Every window is partitioned by ticker and ordered by trade date. One ticker has
at most one row per calendar day, so no window partition can grow with the
number of instruments; scale comes from the number of tickers, which spreads
over the shuffle partitions. All columns share one window specification, so
Spark plans a single exchange and sort for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import simple_return

RETURN_COLUMNS = ["ticker", "trade_date", "close_price", "prev_close", "daily_return",
                  "ret_5d", "ret_1m", "ma_5", "ma_20", "running_peak", "drawdown_from_peak"]


def by_ticker() -> Window:
    """Rows of one ticker in trade-date order."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_returns(staged: DataFrame, lags: tuple[int, int, int] = (1, 5, 21),
                  windows: tuple[int, int] = (5, 20)) -> DataFrame:
    """Previous close, simple returns, trailing averages, running peak, drawdown.

    Lags count rows, not days, so the 21-row return is a month of sessions on
    any calendar. A missing or zero base close gives a NULL return. Averages
    use partial frames at the start of a series. NaN closes propagate.
    """
    w = by_ticker()
    close = F.col("close_price")
    lag1, lag5, lag21 = lags
    short, long_ = windows
    peak = F.max(close).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (staged.select("ticker", "trade_date", "close_price")
            .withColumns({
                "prev_close": F.lag(close, 1).over(w),
                "daily_return": simple_return(close, F.lag(close, lag1).over(w)),
                "ret_5d": simple_return(close, F.lag(close, lag5).over(w)),
                "ret_1m": simple_return(close, F.lag(close, lag21).over(w)),
                "ma_5": F.avg(close).over(w.rowsBetween(1 - short, 0)),
                "ma_20": F.avg(close).over(w.rowsBetween(1 - long_, 0)),
                "running_peak": peak,
            })
            .withColumn("drawdown_from_peak",
                        F.try_divide(close, F.col("running_peak")) - F.lit(1.0))
            .select(*RETURN_COLUMNS))


def latest_snapshot(returns: DataFrame) -> DataFrame:
    """Each ticker's own most recent row, however old it is."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return (returns.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def with_volatility(returns: DataFrame) -> DataFrame:
    """Adds ``vol_daily``: the sample standard deviation of all daily returns of
    the ticker, latest day included, not annualised; NULL with fewer than two.

    It is a whole-partition window on the same ticker partitioning as the
    returns, so it needs no extra shuffle.
    """
    return returns.withColumn(
        "vol_daily", F.stddev_samp("daily_return").over(Window.partitionBy("ticker")))


def volatility(returns: DataFrame) -> DataFrame:
    """Per ticker, the sample standard deviation of its daily returns."""
    return returns.groupBy("ticker").agg(F.stddev_samp("daily_return").alias("vol_daily"))


def drawdown_history(staged: DataFrame, ticker: str | None = None) -> DataFrame:
    """Close, running peak and drawdown of one ticker over its whole history.

    Without a ticker it returns every ticker's history, keyed by ticker.
    """
    rows = staged if ticker is None else staged.filter(F.col("ticker") == F.lit(ticker))
    w = by_ticker()
    close = F.col("close_price")
    out = (rows.select("ticker", "trade_date", "close_price")
           .withColumn("running_peak", F.max(close).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("drawdown_from_peak", F.try_divide(close, F.col("running_peak")) - F.lit(1.0)))
    cols = ["trade_date", "close_price", "running_peak", "drawdown_from_peak"]
    return out.select(*cols) if ticker is not None else out.select("ticker", *cols)


def rebase_series(staged: DataFrame, base: float = 100.0) -> DataFrame:
    """Each ticker's closes relative to its own first close, times ``base``.

    Tickers whose first close is zero are dropped entirely; a NaN first close
    gives NaN throughout.
    """
    w = by_ticker()
    first_close = F.first("close_price").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (staged.select("ticker", "trade_date", "close_price")
            .withColumn("_first", first_close)
            .filter(F.col("_first").isNotNull() & (F.col("_first") != F.lit(0.0)))
            .select("ticker", "trade_date",
                    (F.col("close_price") / F.col("_first") * F.lit(base)).alias("index_level")))
