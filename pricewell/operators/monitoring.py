"""Monitoring of the price feed: how late loads arrive, which listings went
quiet, and what each landed file held. These are the questions behind the
lookback setting and the completeness check: a lookback shorter than the
lateness of real loads drops corrections, and a bad vendor file is cheaper
to spot before it is upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import parse_number


def load_latency(loads: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Per source (and overall): loads arriving by the next day, within the
    lookback, beyond it, and the largest delay in days after the session."""
    delay = F.datediff(F.to_date(F.col("ingested_at")), F.col("trade_date"))
    return (loads.withColumn("_delay", delay)
            .rollup("source")
            .agg(F.count(F.lit(1)).alias("n_loads"),
                 F.count_if(F.col("_delay") <= 1).alias("n_within_1d"),
                 F.count_if(F.col("_delay") <= lookback_days).alias("n_within_lookback"),
                 F.count_if(F.col("_delay") > lookback_days).alias("n_beyond_lookback"),
                 F.max("_delay").alias("max_delay_days"),
                 F.grouping("source").alias("_g"))
            .select("source", (F.col("_g") == 1).alias("is_total"), "n_loads", "n_within_1d",
                    "n_within_lookback", "n_beyond_lookback", "max_delay_days"))


def last_prices(staged: DataFrame) -> DataFrame:
    """The newest staged date of each ticker."""
    return staged.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))


def stale_listings(last: DataFrame, instruments: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Listings whose newest staged price is more than ``max_gap_days`` older
    than the newest staged price of any ticker, or that have no price at all.

    ``last`` comes from :func:`last_prices` and is read twice, once for the
    newest date of all: pass a stored table.
    """
    newest = last.agg(F.max("last_date")).scalar()
    dim = instruments.select("ticker", "name")
    joined = (dim.join(last, "ticker", "left")
              .withColumn("days_behind", F.datediff(newest, F.col("last_date"))))
    status = (F.when(F.col("last_date").isNull(), F.lit("no_prices"))
              .when(F.col("days_behind") > max_gap_days, F.lit("stale")))
    return (joined.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("ticker", "name", "last_date", "days_behind", "status"))


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, bars without a usable close, distinct
    ticker-days, exact repeats, the dates it covers and when it landed."""
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("file_name")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.sum(F.when(parse_number(F.col("close")).isNull(), F.col("_copies")).otherwise(0)).alias("n_rejected"),
                 F.count_distinct("ticker", "trade_date").alias("n_ticker_days"),
                 F.sum(F.col("_copies") - 1).alias("n_repeated"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date"),
                 F.min("landed_at").alias("landed_at"))
            .select("file_name", F.col("n_rows").cast("bigint"), F.col("n_rejected").cast("bigint"),
                    "n_ticker_days", F.col("n_repeated").cast("bigint"), "first_date", "last_date", "landed_at"))


def ingest_log(feed: DataFrame) -> DataFrame:
    """Per landing date: what the night's load received and did to a raw table that started empty.

    ``bars`` counts landed rows and ``skipped`` those without a usable close. Of the distinct ticker-days
    ``upserted``, those that no earlier night had brought are ``inserted``, the others ``replaced``.
    The first night of each ticker-day tells the two apart, so the nights need not run one after another.
    """
    usable = parse_number(F.col("close")).isNotNull()
    night = feed.withColumn("landing_date", F.to_date("landed_at"))
    landed = night.groupBy("landing_date").agg(F.count("*").alias("bars"), F.count_if(~usable).alias("skipped"))
    nights = night.where(usable).groupBy("ticker", "trade_date").agg(F.collect_set("landing_date").alias("nights"))
    loaded = (nights.select(F.explode("nights").alias("landing_date"), F.array_min("nights").alias("first"))
              .groupBy("landing_date").agg(F.count("*").alias("upserted"), F.count_if(F.col("landing_date") == F.col("first")).alias("inserted")))
    so_far = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per night
    return (landed.join(loaded, "landing_date", "left").fillna(0, ["upserted", "inserted"])
            .select("landing_date", "bars", "skipped", "upserted", "inserted", (F.col("upserted") - F.col("inserted")).alias("replaced"),
                    F.sum("inserted").over(so_far).alias("table_rows")))
