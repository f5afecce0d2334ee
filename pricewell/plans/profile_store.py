"""Column profiles from stored monthly summaries that merge.

A month's rows are read once and summed up in sketches of bounded size: distinct values
(HyperLogLog), quantiles (KLL) and frequent values. The profile of any longer period comes from
merging them, so a new month costs one month, and the summaries grow with the
calendar, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators.prices import trade_month

NUMBERS = ["open", "high", "low", "close", "adj_close", "volume"]
LABELS = ["ticker", "source"]
COLUMNS = ["ticker", "trade_date", *NUMBERS, "source", "ingested_at"]
QUANTILES = [0.05, 0.5, 0.95]
# Sketch sizes: distinct counts within about 2 %, quantiles within half a per cent of rank, shares within 0.2 % of the rows.
DISTINCT_BITS, QUANTILE_SIZE, TRACKED_VALUES = 12, 800, 2000
# A value is listed from this share of the rows on; fewer than 100 values can have it.
FREQUENT_SHARE, MOST_FREQUENT = 0.015, 100


def month_summaries(loads: DataFrame) -> DataFrame:
    """One row per trade month and column: exact counts and the three sketches."""
    def parts(c: str) -> list[Column]:
        number = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) if c in NUMBERS else None
        return [F.count_if(F.col(c).isNull()).alias(f"{c}_null"), F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_BITS).alias(f"{c}_distinct"),
                *([F.count(number).alias(f"{c}_numbers"), F.kll_sketch_agg_double(number, QUANTILE_SIZE).alias(f"{c}_quantiles")] if c in NUMBERS else []),
                *([F.expr(f"approx_top_k_accumulate({c}, {TRACKED_VALUES}) filter (where {c} is not null)").alias(f"{c}_top")] if c in LABELS else [])]

    wide = loads.groupBy(trade_month(F.col("trade_date")).alias("period")).agg(F.count("*").alias("n_rows"), *[a for c in COLUMNS for a in parts(c)])
    # A column without a sketch of some kind gets a null of that sketch's type.
    of = lambda c, kind, like: F.col(f"{c}_{kind}") if f"{c}_{kind}" in wide.columns else F.when(F.lit(False), F.col(f"{like}_{kind}"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_null").alias("n_null"), F.col(f"{c}_distinct").alias("distinct"),
                     F.coalesce(of(c, "numbers", "open"), F.lit(0)).alias("numbers"), of(c, "quantiles", "open").alias("quantiles"), of(c, "top", "ticker").alias("top"))
            for c in COLUMNS]
    return wide.select("period", "n_rows", F.explode(F.array(*rows)).alias("c")).select("period", "n_rows", "c.*")


def store_months(loads: DataFrame, path: str) -> None:
    """Add the months of ``loads`` to the store, or replace them; other months are neither read nor written."""
    (month_summaries(loads).repartition("period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(path))


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile of each stored month and of all months together, from the summaries alone.

    Distinct counts and quantiles are estimates. ``frequent`` lists every value in more than 2 % of the rows and none
    in fewer than 1 %. Text columns have no quantiles, and only labels have frequent values.
    """
    # Spark may read a folder name such as 2026-06 as a date.
    months = spark.read.parquet(path).withColumn("period", F.date_format(F.col("period").cast("date"), "yyyy-MM"))
    labels = months.where("top is not null").groupBy("column_name").agg(F.expr(f"approx_top_k_combine(top, {TRACKED_VALUES})").alias("top"))
    total = months.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"), F.hll_union_agg("distinct").alias("distinct"), F.sum("numbers").alias("numbers"),
        F.kll_merge_agg_double("quantiles").alias("quantiles")).join(labels, "column_name", "left").withColumn("period", F.lit("all"))
    both = months.unionByName(total)
    quantile = lambda q: F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(q)))
    found = F.expr(f"approx_top_k_estimate(top, {MOST_FREQUENT})")
    frequent = F.transform(F.filter(found, lambda t: t["item"].isNotNull() & (t["count"] >= F.col("n_rows") * FREQUENT_SHARE)), lambda t: t["item"])
    return both.select("period", "column_name", "n_rows", "n_null", F.hll_sketch_estimate("distinct").alias("n_distinct"),
                       *[quantile(q).alias(f"p{round(q * 100):02d}") for q in QUANTILES], F.when(F.col("top").isNotNull(), frequent).alias("frequent"))
