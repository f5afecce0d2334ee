"""Landing, staging and keying of daily price bars.

The raw table holds one row per (ticker, trade_date); the staged view keeps the
newest load of each ticker-day; the fact adds a surrogate key. All of them are
keyed on (ticker, trade_date), so the heavy work is one shuffle on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import parse_number
from pricewell.schemas import FACT_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS

KEY = ["ticker", "trade_date"]
PAYLOAD = ["close", "open", "high", "low", "adj_close", "volume", "source"]


def newest_first(time_col: str = "ingested_at", payload: list[str] | None = None) -> list[Column]:
    """Sort order that puts the newest load of a key first.

    Latest time first, then close, open, high, low, adj_close, volume and
    source, each descending with NULLs last. NaN sorts above every number.
    """
    cols = [time_col] + (PAYLOAD if payload is None else payload)
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_newest(df: DataFrame, key: list[str] | None = None, time_col: str = "ingested_at",
                payload: list[str] | None = None) -> DataFrame:
    """One row per key: the newest load by :func:`newest_first`.

    A ``row_number() == 1`` filter lets Spark plan a group limit, which drops
    older loads on the map side before the shuffle on the key.
    """
    key = KEY if key is None else key
    w = Window.partitionBy(*key).orderBy(*newest_first(time_col, payload))
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def bars_sanitize(feed: DataFrame, source: str = "vendor_feed") -> DataFrame:
    """Typed raw price rows from vendor feed cells that are still text.

    A cell is missing when it is NULL, NaN or not a decimal number. Bars without
    a close are dropped; open, high, low and adjusted close fall back to the
    close, volume falls back to 0 and is truncated toward zero. Provenance is
    the given source and the file's landing time.
    """
    close = parse_number(F.col("close"))
    volume = parse_number(F.col("volume")).try_cast("bigint")
    typed = feed.select(
        "ticker", "trade_date",
        F.coalesce(parse_number(F.col("open")), close).alias("open"),
        F.coalesce(parse_number(F.col("high")), close).alias("high"),
        F.coalesce(parse_number(F.col("low")), close).alias("low"),
        close.alias("close"),
        F.coalesce(parse_number(F.col("adj_close")), close).alias("adj_close"),
        F.coalesce(volume, F.lit(0).cast("bigint")).alias("volume"),
        F.lit(source).alias("source"),
        F.col("landed_at").alias("ingested_at"),
    )
    return typed.filter(F.col("close").isNotNull())


def bars_rejected(feed: DataFrame) -> DataFrame:
    """Per ticker, the number of feed bars dropped for lacking a usable close."""
    return (feed.filter(parse_number(F.col("close")).isNull())
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("rejected")))


def dedupe_batch(batch: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """The newest row of each (ticker, trade_date) within one batch."""
    return keep_newest(batch, KEY, time_col).select(*RAW_COLUMNS)


def upsert(target: DataFrame | None, batch: DataFrame, batch_always_wins: bool = True) -> DataFrame:
    """Merge a de-duplicated batch into a raw table on (ticker, trade_date).

    With ``batch_always_wins`` a batch row replaces the stored row of its key
    even when the stored one is newer. Otherwise the stored row survives when
    its ``ingested_at`` is later, which makes the result independent of the
    order in which batches arrive.
    """
    batch = dedupe_batch(batch)
    if target is None:
        return batch
    target = target.select(*RAW_COLUMNS)
    if batch_always_wins:
        kept = target.join(batch.select(*KEY), KEY, "left_anti")
        return kept.unionByName(batch)
    return keep_newest(target.unionByName(batch), KEY).select(*RAW_COLUMNS)


def prices_stage(raw: DataFrame) -> DataFrame:
    """Staged prices: the newest load of each ticker-day, renamed, with a close.

    Ranking happens before the NULL filter: when the newest load has no close
    the ticker-day disappears, and an older valid load does not come back.
    """
    newest = keep_newest(raw)
    return (newest.filter(F.col("close").isNotNull())
            .select("ticker", "trade_date",
                    F.col("open").alias("open_price"),
                    F.col("high").alias("high_price"),
                    F.col("low").alias("low_price"),
                    F.col("close").alias("close_price"),
                    F.col("adj_close").alias("adj_close_price"),
                    "volume", "source", "ingested_at"))


def price_key(ticker: Column, trade_date: Column) -> Column:
    """Surrogate key: ticker, a vertical bar, the ISO date. NULL if either is."""
    return F.concat(ticker, F.lit("|"), F.date_format(trade_date, "yyyy-MM-dd"))


def price_fact(staged: DataFrame) -> DataFrame:
    """The price fact: staged rows with their surrogate key in front."""
    return staged.select(price_key(F.col("ticker"), F.col("trade_date")).alias("price_key"),
                         *STAGED_COLUMNS)


def trade_month(trade_date: Column) -> Column:
    """The partition value of a fact row: its trade month as yyyy-MM."""
    return F.date_format(trade_date, "yyyy-MM")


LOOKBACK_FLOOR = dt.date(1900, 1, 1)


def lookback_cutoff(fact: DataFrame | None, days: int) -> dt.date:
    """Newest trade date of the existing fact minus ``days``; 1900-01-01 if empty.

    It is one global value, not one per ticker, and the cutoff is inclusive.
    Only the one-row aggregate reaches the driver.
    """
    if fact is None:
        return LOOKBACK_FLOOR
    newest = fact.agg(F.max("trade_date").alias("d")).first()["d"]
    if newest is None:
        return LOOKBACK_FLOOR
    return newest - dt.timedelta(days=days)


def lookback_slice(staged: DataFrame, cutoff: dt.date) -> DataFrame:
    """Staged rows dated on or after the cutoff.

    The filter is on a key of the staging window, so Spark pushes it below the
    window into the Parquet scan.
    """
    return staged.filter(F.col("trade_date") >= F.lit(cutoff))


def merge_fact(old: DataFrame, slice_fact: DataFrame) -> DataFrame:
    """Update matched keys with the slice's values and insert new keys.

    Nothing is deleted, and a NULL in the slice overwrites a stored value.
    """
    kept = old.select(*FACT_COLUMNS).join(slice_fact.select("price_key"), "price_key", "left_anti")
    return kept.unionByName(slice_fact.select(*FACT_COLUMNS))
