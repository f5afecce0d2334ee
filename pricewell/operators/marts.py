"""The four marts and the joins built on them.

The instrument list is a dimension keyed by ticker. It is joined without a
broadcast hint: Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at run
time) and falls back to a sort-merge join on ticker beyond that, where the
latest snapshot is already partitioned by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.series import latest_snapshot, with_volatility

MOVERS_COLUMNS = ["ticker", "name", "sector", "asset_class", "as_of_date", "close_price",
                  "ret_1d", "ret_5d", "ret_1m"]
MOMENTUM_COLUMNS = ["ticker", "name", "sector", "asset_class", "as_of_date", "close_price",
                    "ma_5", "ma_20", "trend_signal", "drawdown_from_peak", "vol_daily",
                    "daily_return_z"]


def movers(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Latest close and 1-day, 5-day and 1-month returns with each listing's
    name, sector and asset class. Benchmarks are included; a ticker listed
    twice gives two rows; unlisted tickers are absent."""
    dim = instruments.select("ticker", "name", "sector", "asset_class")
    return (latest.join(dim, "ticker", "inner")
            .select("ticker", "name", "sector", "asset_class",
                    F.col("trade_date").alias("as_of_date"), "close_price",
                    F.col("daily_return").alias("ret_1d"), "ret_5d", "ret_1m"))


def trend_signal(ma_short: Column, ma_long: Column) -> Column:
    """'uptrend' when the short average is at or above the long one, else
    'downtrend' (a NULL comparison included)."""
    return F.when(ma_short >= ma_long, F.lit("uptrend")).otherwise(F.lit("downtrend"))


def latest_with_volatility(returns: DataFrame) -> DataFrame:
    """The latest row of each ticker carrying its whole-history volatility."""
    return latest_snapshot(with_volatility(returns))


def momentum(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trend signal, drawdown, daily volatility and the volatility-scaled latest
    move for each listed ticker. The z score has no mean subtracted and is NULL
    when the volatility is zero or NULL."""
    latest = latest_with_volatility(returns)
    dim = instruments.select("ticker", "name", "sector", "asset_class")
    return (latest.join(dim, "ticker", "inner")
            .select("ticker", "name", "sector", "asset_class",
                    F.col("trade_date").alias("as_of_date"), "close_price", "ma_5", "ma_20",
                    trend_signal(F.col("ma_5"), F.col("ma_20")).alias("trend_signal"),
                    "drawdown_from_peak", "vol_daily",
                    F.try_divide(F.col("daily_return"), F.col("vol_daily")).alias("daily_return_z")))


def default_benchmark(instruments: DataFrame) -> DataFrame:
    """One row, one column ``benchmark``: the smallest ticker flagged as a benchmark."""
    return instruments.agg(F.min(F.when(F.col("is_benchmark"), F.col("ticker"))).alias("benchmark"))


def bias_tickers(instruments: DataFrame, benchmark: str | None = None) -> DataFrame:
    """Distinct tickers that :func:`portfolio_bias` reads: holdings and the benchmark.

    Returns are per-ticker windows, so restricting the staged rows to these
    tickers before the windows gives the same returns for them while skipping
    the work for every other instrument.
    """
    holdings = instruments.filter(F.col("is_holding")).select("ticker")
    if benchmark is None:
        bench = default_benchmark(instruments).select(F.col("benchmark").alias("ticker"))
    else:
        bench = instruments.sparkSession.range(1).select(F.lit(benchmark).alias("ticker"))
    return holdings.unionByName(bench).filter(F.col("ticker").isNotNull()).distinct()


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL under two
    pairs or when either side has zero variance."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def portfolio_bias(returns: DataFrame, instruments: DataFrame,
                   benchmark: str | None = None) -> DataFrame:
    """Per holding: correlation of daily returns with the benchmark on shared
    dates, the number of shared dates and the current drawdown.

    Returns are computed on each ticker's own calendar and only then paired by
    date. The benchmark side has at most one row per calendar day, a bound that
    does not grow with the data, so it is broadcast. Holdings with no shared
    date have no row.
    """
    if benchmark is None:
        bench_ticker = default_benchmark(instruments)
    else:
        bench_ticker = returns.sparkSession.range(1).select(F.lit(benchmark).alias("benchmark"))
    bench = (returns.join(F.broadcast(bench_ticker), F.col("ticker") == F.col("benchmark"))
             .select("trade_date", F.col("daily_return").alias("bench_return")))
    holdings = instruments.filter(F.col("is_holding")).select("ticker", "name")
    held = returns.join(holdings.select("ticker").distinct(), "ticker", "left_semi")
    paired = (held.select("ticker", "trade_date", "daily_return")
              .join(F.broadcast(bench), "trade_date", "inner"))
    stats = paired.groupBy("ticker").agg(
        pearson(F.col("daily_return"), F.col("bench_return")).alias("corr_to_benchmark"),
        F.count(F.lit(1)).alias("overlapping_days"))
    current = latest_snapshot(held).select("ticker", F.col("drawdown_from_peak").alias("current_drawdown"))
    return (holdings.join(stats, "ticker", "inner")
            .join(current, "ticker", "left")
            .select("ticker", "name", "corr_to_benchmark", "overlapping_days", "current_drawdown"))


def best_key(value: Column, tiebreak: Column) -> Column:
    """A struct whose minimum is the largest value (NaN counts as largest),
    ties going to the smallest tie-break. NULL values never win."""
    return F.when(value.isNotNull(),
                  F.struct((~F.isnan(value)).alias("n"), (-value).alias("v"), tiebreak.alias("t")))


def worst_key(value: Column, tiebreak: Column) -> Column:
    """A struct whose minimum is the smallest value, ties to the smallest tie-break."""
    return F.when(value.isNotNull(), F.struct(value.alias("v"), tiebreak.alias("t")))


def sector_overview(movers_df: DataFrame, exclude_sector: str = "benchmark") -> DataFrame:
    """Per sector: name count, mean returns, breadth, best and worst of the day.

    Rows whose sector is NULL or the benchmark sector are left out. Means skip
    NULL returns; breadth counts strictly positive returns over all rows.
    """
    rows = movers_df.filter(F.col("sector") != F.lit(exclude_sector))
    ret = F.col("ret_1d")
    agg = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.avg("ret_1d").alias("avg_ret_1d"),
        F.avg("ret_5d").alias("avg_ret_5d"),
        F.avg("ret_1m").alias("avg_ret_1m"),
        (F.count_if(ret > F.lit(0.0)).cast("double") / F.count(F.lit(1)).cast("double")).alias("pct_up_1d"),
        F.min(best_key(ret, F.col("ticker"))).alias("_top"),
        F.min(worst_key(ret, F.col("ticker"))).alias("_bottom"),
    )
    return agg.select(
        "sector", "n_names", "avg_ret_1d", "avg_ret_5d", "avg_ret_1m", "pct_up_1d",
        F.col("_top.t").alias("top_ticker"), (-F.col("_top.v")).alias("top_ret_1d"),
        F.col("_bottom.t").alias("bottom_ticker"), F.col("_bottom.v").alias("bottom_ret_1d"))


def ticker_board(movers_df: DataFrame, momentum_df: DataFrame) -> DataFrame:
    """Movers with trend, z score and drawdown attached; a mover without a
    momentum row is kept. Momentum values agree across listings of a ticker,
    so one row per ticker is taken before the join."""
    mom = (momentum_df.groupBy("ticker")
           .agg(F.first("trend_signal").alias("trend_signal"),
                F.first("daily_return_z").alias("daily_return_z"),
                F.first("drawdown_from_peak").alias("drawdown_from_peak")))
    return movers_df.join(mom, "ticker", "left")


def snapshot_close_lookup(movers_df: DataFrame, staged: DataFrame, k: int = 5) -> DataFrame:
    """The staged row at each of the top k movers' as-of date, by 5-day return.

    Distinct mover tickers are ranked by ret_5d descending with NULLs last, then
    ticker; the top k are joined to the staged row of the same ticker and date.
    """
    distinct = movers_df.select("ticker", "as_of_date", "ret_5d").distinct()
    w = Window.orderBy(F.col("ret_5d").desc_nulls_last(), F.col("ticker"))
    top = (distinct.orderBy(F.col("ret_5d").desc_nulls_last(), F.col("ticker")).limit(k)
           .withColumn("rank", F.row_number().over(w).cast("int")))
    return (top.join(staged.select("ticker", F.col("trade_date").alias("as_of_date"),
                                   "close_price", "volume"),
                     ["ticker", "as_of_date"], "inner")
            .select("rank", "ticker", F.col("as_of_date").alias("trade_date"), "ret_5d",
                    "close_price", "volume"))


def mover_context(momentum_df: DataFrame, movers_df: DataFrame, sectors: DataFrame,
                  z: float = 2.0, exclude_sector: str = "benchmark") -> DataFrame:
    """Each latest move against its own volatility, its sector's mean and
    breadth, and its trend. ``unusual`` flags an absolute z above the limit."""
    mom = momentum_df.filter(F.col("sector") != F.lit(exclude_sector))
    ret = movers_df.groupBy("ticker").agg(F.first("ret_1d").alias("ret_1d"))
    sec = sectors.select("sector", F.col("avg_ret_1d").alias("sector_avg_ret_1d"),
                         F.col("pct_up_1d").alias("sector_pct_up_1d"))
    zc = F.col("daily_return_z")
    return (mom.join(ret, "ticker", "left")
            .join(sec, "sector", "left")
            .select("ticker", "sector", "ret_1d", "daily_return_z", "sector_avg_ret_1d",
                    "sector_pct_up_1d",
                    (F.col("ret_1d") - F.col("sector_avg_ret_1d")).alias("vs_sector"),
                    "trend_signal",
                    F.coalesce(F.abs(zc) > F.lit(z), F.lit(False)).alias("unusual")))


def asset_class_asof(movers_df: DataFrame) -> DataFrame:
    """Name count and as-of range per asset class, plus one overall row.

    A rollup gives both levels in one aggregation; ``grouping`` tells the
    overall row from a NULL asset class.
    """
    return (movers_df.rollup("asset_class")
            .agg(F.count(F.lit(1)).alias("n_names"),
                 F.min("as_of_date").alias("first_asof"),
                 F.max("as_of_date").alias("last_asof"),
                 F.grouping("asset_class").alias("_g"))
            .select("asset_class", (F.col("_g") == 1).alias("is_total"),
                    "n_names", "first_asof", "last_asof"))


def price_history(staged: DataFrame, instruments: DataFrame, only_flagged: bool = False) -> DataFrame:
    """Staged closes joined to each listing's name, sector and flags."""
    dim = instruments.select("ticker", "name", "sector", "is_holding", "is_benchmark")
    if only_flagged:
        dim = dim.filter(F.col("is_holding") | F.col("is_benchmark"))
    return (staged.select("ticker", "trade_date", "close_price")
            .join(dim, "ticker", "inner")
            .select("ticker", "trade_date", "close_price", "name", "sector",
                    "is_holding", "is_benchmark"))
