"""Equal-weight sector indices and the rebased price matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.columns import round_half_up


def bucket_of(is_benchmark, sector):
    """'benchmark' for benchmark funds, else the sector as stored (NULL stays NULL)."""
    return F.when(is_benchmark, F.lit("benchmark")).otherwise(sector)


def sector_index(rebased: DataFrame, instruments: DataFrame) -> DataFrame:
    """Mean rebased level of the tickers of each bucket present on each date.

    Each listing of a ticker counts once. The grouping on (bucket, date) is
    partially aggregated on the map side, so the shuffle carries at most one
    row per bucket and date from each task.
    """
    dim = instruments.select("ticker", bucket_of(F.col("is_benchmark"), F.col("sector")).alias("bucket"))
    return (rebased.join(dim, "ticker", "inner")
            .groupBy("bucket", "trade_date")
            .agg(F.avg("index_level").alias("index_level")))


def sector_index_aligned(index: DataFrame, places: int = 2) -> DataFrame:
    """Every bucket on the union of all index dates, rounded; NULL where a
    bucket did not trade.

    The distinct buckets travel as one row to each distinct date, which is then
    expanded to one row per bucket. The levels are attached with a null-safe
    join on (bucket, date). ``index`` is read three times: pass a stored table.
    """
    labels = index.select("bucket").distinct().agg(F.collect_list(F.struct("bucket")).alias("_b"))
    grid = (index.select("trade_date").distinct().crossJoin(F.broadcast(labels))
            .select("trade_date", F.explode("_b").alias("_b")).select(F.col("_b.bucket").alias("bucket"), "trade_date"))
    levels = index.select(F.col("bucket").alias("_bucket"), F.col("trade_date").alias("_date"),
                          round_half_up(F.col("index_level"), places).alias("index_level"))
    cond = grid["bucket"].eqNullSafe(levels["_bucket"]) & (grid["trade_date"] == levels["_date"])
    return grid.join(levels, cond, "left").select("bucket", "trade_date", "index_level")


def rebased_long(history: DataFrame, base: float = 100.0) -> DataFrame:
    """Each ticker's close divided by its close on the first date of the whole
    history (the matrix's first row), times ``base``.

    A ticker without a price on that date has no base and stays NULL. Close
    prices of a ticker listed twice are the same, so one is kept per date.
    """
    px = history.groupBy("trade_date", "ticker").agg(F.avg("close_price").alias("close_price"))
    first_date = px.agg(F.min("trade_date").alias("_first_date"))
    base_row = (px.join(F.broadcast(first_date), px["trade_date"] == first_date["_first_date"])
                .select("ticker", F.col("close_price").alias("_base")))
    return (px.join(base_row, "ticker", "left")
            .select("trade_date", "ticker",
                    (F.try_divide(F.col("close_price"), F.col("_base")) * F.lit(base)).alias("rebased")))


def rebased_matrix(history: DataFrame, base: float = 100.0) -> DataFrame:
    """Date-by-ticker matrix of all tickers: a row per date, its cells as a map from ticker to rebased close.

    A map takes any number of tickers, where a column for each would not. Tickers without a price on the first date have no cells.
    """
    cell = F.when(F.col("rebased").isNotNull(), F.struct("ticker", "rebased"))
    return rebased_long(history, base).groupBy("trade_date").agg(F.map_from_entries(F.sort_array(F.collect_list(cell))).alias("rebased"))


def rebased_pivot(history: DataFrame, tickers: list[str], base: float = 100.0) -> DataFrame:
    """Date-by-ticker matrix of rebased closes for the given tickers.

    The matrix is as wide as ``tickers``; pass the names to chart, not a whole
    universe. :func:`rebased_long` gives the same numbers in long form.
    """
    long = rebased_long(history.filter(F.col("ticker").isin(tickers)), base)
    return (long.groupBy("trade_date").pivot("ticker", sorted(tickers))
            .agg(F.first("rebased")))
