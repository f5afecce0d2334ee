"""Rankings, screens and presentation views over the marts.

The marts hold one row per listing, so these are small; top-k screens are a
sort plus a limit, which Spark plans as a per-partition top-k followed by one
merge of k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import round_half_up

RETURN_HORIZONS = ("ret_1d", "ret_5d", "ret_1m")
SECTOR_METRICS = ("avg_ret_1d", "avg_ret_5d", "avg_ret_1m")


def ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank`` column.

    The rank window runs over at most k rows left after the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_movers(movers_df: DataFrame, metric: str = "ret_1d", k: int = 5, ascending: bool = False,
               include_benchmarks: bool = False, benchmark_sector: str = "benchmark") -> DataFrame:
    """Best (or worst) k listed names by a return horizon."""
    if metric not in RETURN_HORIZONS:
        raise ValueError(f"metric must be one of {RETURN_HORIZONS}")
    rows = movers_df.filter(F.col(metric).isNotNull())
    if not include_benchmarks:
        rows = rows.filter(~F.col("sector").eqNullSafe(F.lit(benchmark_sector)))
    value = F.col(metric).asc() if ascending else F.col(metric).desc()
    out = ranked_top(rows.withColumn("value", F.col(metric)), [value, F.col("ticker"), F.col("name")], k)
    return out.select("rank", "ticker", "name", "sector", "value")


def _sector_order() -> list[Column]:
    return [F.col("ret_1d").desc_nulls_last(), F.col("ticker"), F.col("name")]


def in_sector_order(movers_df: DataFrame) -> DataFrame:
    """Movers dealt into consecutive ranges of (sector, rank order), numbered by ``range_no``.

    A large sector spans several ranges. The numbers depend on sampled range
    bounds, so store the result before it is read more than once.
    """
    return (movers_df.select("sector", "ticker", "name", "ret_1d")
            .repartitionByRange(F.col("sector"), *_sector_order())
            .withColumn("range_no", F.spark_partition_id()))


def movers_by_sector(ordered: DataFrame) -> DataFrame:
    """Each sector's movers ranked by 1-day return, best first, without ties.

    ``ordered`` is a stored table from :func:`in_sector_order`. Rows are ranked
    within their range and then moved up by the sector's rows in earlier
    ranges, so no task sorts a whole sector.
    """
    sizes = ordered.groupBy("sector", "range_no").count()
    earlier = Window.partitionBy("sector").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("sector").alias("_sector"), F.col("range_no").alias("_range_no"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("sector", "range_no").orderBy(*_sector_order()))
    same = F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("range_no") == F.col("_range_no"))
    return (ordered.withColumn("_inside", inside).join(offsets, same)
            .select("sector", (F.col("_inside") + F.col("_offset")).cast("int").alias("rank"),
                    "ticker", "name", "ret_1d"))


def sector_ranking(sectors: DataFrame, metric: str = "avg_ret_1d") -> DataFrame:
    """Sectors ranked by a mean return, best first, NULLs last."""
    if metric not in SECTOR_METRICS:
        raise ValueError(f"metric must be one of {SECTOR_METRICS}")
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("sector").asc_nulls_last())
    # One row per sector: a small table, ranked in a single partition.
    return sectors.select(F.row_number().over(w).cast("int").alias("rank"), "sector",
                          F.col(metric).alias("value"))


def deepest_drawdowns(momentum_df: DataFrame, k: int = 5) -> DataFrame:
    """The k names furthest below their running peak (NaN counts as largest)."""
    rows = momentum_df.filter(F.col("drawdown_from_peak").isNotNull())
    out = ranked_top(rows, [F.col("drawdown_from_peak").asc(), F.col("ticker"), F.col("name")], k)
    return out.select("rank", "ticker", "name", "drawdown_from_peak")


def unusual_moves(momentum_df: DataFrame, k: int = 6) -> DataFrame:
    """The k largest latest moves in units of each name's own volatility."""
    rows = momentum_df.filter(F.col("daily_return_z").isNotNull())
    out = ranked_top(rows, [F.abs("daily_return_z").desc(), F.col("ticker"), F.col("name")], k)
    return out.select("rank", "ticker", "name", "daily_return_z", "trend_signal")


def uptrend_screen(momentum_df: DataFrame, k: int = 8) -> DataFrame:
    """Names in an uptrend ranked by close over the 20-session average."""
    rows = (momentum_df.filter(F.col("trend_signal") == "uptrend")
            .withColumn("stretch", F.try_divide(F.col("close_price"), F.col("ma_20"))))
    out = ranked_top(rows, [F.col("stretch").desc_nulls_last(), F.col("ticker"), F.col("name")], k)
    return out.select("rank", "ticker", "stretch", "drawdown_from_peak")


def percent_view(df: DataFrame, cols: list[str], places: int = 2, suffix: str = "_pct") -> DataFrame:
    """Fractions shown as percentages rounded half-up; NULL stays NULL."""
    return df.withColumns({f"{c}{suffix}": round_half_up(F.col(c) * F.lit(100.0), places) for c in cols})


def movers_percent_view(movers_df: DataFrame, places: int = 2) -> DataFrame:
    """The movers mart with its returns as rounded percentages."""
    view = percent_view(movers_df, list(RETURN_HORIZONS), places)
    return view.select("ticker", "name", "sector", "as_of_date", "close_price",
                       "ret_1d_pct", "ret_5d_pct", "ret_1m_pct")


def coverage(fact: DataFrame) -> DataFrame:
    """Rows, distinct tickers, first and last trade date of the fact."""
    return fact.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("ticker").alias("n_tickers"),
                    F.min("trade_date").alias("first_date"),
                    F.max("trade_date").alias("last_date"))


def recent_sessions(fact: DataFrame, as_of: dt.date = dt.date(2026, 12, 31), n: int = 6) -> DataFrame:
    """The last n distinct trading dates on or before ``as_of``; rank 1 is the latest."""
    dates = fact.filter(F.col("trade_date") <= F.lit(as_of)).select("trade_date").distinct()
    out = ranked_top(dates, [F.col("trade_date").desc()], n)
    return out.select("trade_date", "rank")
