"""Data-quality checks. A check returns its violations and passes when empty.

Row rules (not-null, positive close) are plain filters. Key rules (unique,
accepted values) are aggregations with map-side partial counts. Relationship
and completeness rules are anti joins, which Spark plans as a broadcast when
the parent side is measured small and as a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED_SECTORS = ["tech", "industrials", "financials", "crypto", "benchmark"]
ACCEPTED_ASSET_CLASSES = ["crypto", "equity", "etf"]

NOT_NULL_COLUMNS = ["table_name", "column_name", "ticker", "trade_date"]
UNIQUE_COLUMNS = ["table_name", "column_name", "key_value", "n_rows"]
ACCEPTED_COLUMNS = ["column_name", "value", "n_rows"]


def check_not_null(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Rows where a required column is NULL, identified by ticker and date."""
    return (df.filter(F.col(column).isNull())
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "ticker", "trade_date"))


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Each non-NULL key value that occurs more than once, with its count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "key_value", "n_rows"))


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Each distinct non-NULL value outside the closed set, with its row count.

    Comparison is exact, so 'Tech ' is not 'tech'.
    """
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(column).alias("column_name"), "value", "n_rows"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys are ignored."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_positive_close(staged: DataFrame) -> DataFrame:
    """Staged rows with a close of zero or less. NaN is not <= 0."""
    return (staged.filter(F.col("close_price") <= F.lit(0.0))
            .select("ticker", "trade_date", "close_price"))


def check_completeness(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged ticker-days that have no row in the fact. Keys only."""
    return (staged.select("ticker", "trade_date")
            .join(fact.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti"))


def source_freshness(raw: DataFrame, now: dt.datetime, warn_h: float = 48,
                     error_h: float = 120) -> DataFrame:
    """Grade the age of the newest load: 'pass', 'warn' or 'error'.

    The age is exact to the microsecond; a threshold trips when the age is
    strictly above it; an empty table is an error.
    """
    newest = raw.agg(F.max("ingested_at").alias("max_ingested_at"))
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    age = (F.timestamp_diff("MICROSECOND", F.col("max_ingested_at"), now_lit).cast("double")
           / F.lit(3_600_000_000.0))
    return (newest.withColumn("age_hours", age)
            .withColumn("status",
                        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > F.lit(float(error_h))),
                               F.lit("error"))
                        .when(F.col("age_hours") > F.lit(float(warn_h)), F.lit("warn"))
                        .otherwise(F.lit("pass")))
            .select("max_ingested_at", "age_hours", "status"))


def violation_count(check_name: str, violations: DataFrame) -> DataFrame:
    """One row (check_name, status, failures) for a violations DataFrame."""
    return (violations.agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(check_name).alias("check_name"),
                    F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
                    "failures"))


def freshness_row(fresh: DataFrame) -> DataFrame:
    """The freshness grade as a suite row; failures is 1 unless it passes."""
    return fresh.select(F.lit("freshness").alias("check_name"), "status",
                        F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1))
                        .cast("bigint").alias("failures"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


LATE_COMPARED = ["open_price", "high_price", "low_price", "close_price", "adj_close_price",
                 "volume", "source"]


def late_corrections(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged ticker-days the fact lacks ('missing') or holds with any other
    price, volume or source ('stale'). NULL equals NULL and NaN equals NaN."""
    f = fact.select("ticker", "trade_date",
                    *[F.col(c).alias(f"_f_{c}") for c in LATE_COMPARED], F.lit(True).alias("_in_fact"))
    joined = staged.join(f, ["ticker", "trade_date"], "left")
    same = None
    for c in LATE_COMPARED:
        eq = F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        same = eq if same is None else same & eq
    issue = (F.when(F.col("_in_fact").isNull(), F.lit("missing"))
             .when(~same, F.lit("stale")))
    return (joined.withColumn("issue", issue)
            .filter(F.col("issue").isNotNull())
            .select("ticker", "trade_date", "issue",
                    F.col("close_price").alias("staged_close"),
                    F.col("_f_close_price").alias("fact_close")))


def backfill_impact(corrections: DataFrame) -> DataFrame:
    """Per ticker, how many staged days the incremental fact holds differently
    from a full rebuild, split into days it lacks and days it holds with old
    values, and the first and last such day.

    ``corrections`` is the output of :func:`late_corrections`. The grouping
    on ticker is partially aggregated before the shuffle, so a ticker with many
    corrections still sends one row per task.
    """
    return (corrections.groupBy("ticker")
            .agg(F.count_if(F.col("issue") == "missing").alias("n_missing"),
                 F.count_if(F.col("issue") == "stale").alias("n_stale"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date"))
            .select("ticker", F.col("n_missing").cast("bigint"), F.col("n_stale").cast("bigint"),
                    "first_date", "last_date"))
