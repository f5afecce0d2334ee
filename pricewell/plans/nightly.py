"""The nightly build and the reports that describe the built tables.

:func:`marts_refresh` stages the raw prices, merges the fact incrementally,
derives the daily returns and writes the four marts, running the
data-quality checks between the steps. A failed check stops the nodes that
depend on it, and every node reports its status.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators import marts as M
from pricewell.operators import prices as P
from pricewell.operators import quality as Q
from pricewell.operators import series as S
from pricewell.plans import storage
from pricewell.plans.jobs import DEFAULT_LOOKBACK_DAYS, incremental_fact_merge

LOG = logging.getLogger(__name__)

NODES = ["staged", "fact", "returns", "movers", "momentum", "portfolio_bias", "sector_overview"]
MARTS = ["movers", "momentum", "portfolio_bias", "sector_overview"]
NODE_REPORT = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class BuildState:
    """Status and row count of each node as the build proceeds."""

    status: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int | None] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def ok(self, *nodes: str) -> bool:
        return all(self.status.get(n) == "success" for n in nodes)

    def run(self, node: str, action, *, requires: tuple[str, ...] = (), gates: bool = True) -> object:
        """Run ``action`` unless a dependency or gating check failed."""
        if not gates or not self.ok(*requires):
            self.status[node], self.rows[node] = "skipped", None
            failed = [n for n in requires if not self.ok(n)]
            cause = f"{', '.join(failed)} did not succeed" if failed else "a check it depends on failed"
            self.errors.setdefault(node, cause)
            LOG.warning("%s skipped: %s", node, cause)
            return None
        try:
            df, n = action()
        except Exception as exc:  # a node that cannot run is reported, not raised
            self.status[node], self.rows[node] = "error", None
            self.errors[node] = f"{type(exc).__name__}: {exc}"
            LOG.warning("%s can't run: %s", node, exc)
            return None
        self.status[node], self.rows[node] = "success", n
        return df

    def passes(self, node: str, *checks: Callable[[], DataFrame]) -> bool:
        """True when no check of ``node`` finds a violation (each stops at the first one).

        The violation found is logged. A check that cannot run counts as failed; its error is kept and logged."""
        try:
            for check in checks:
                if found := check().limit(1).collect():
                    LOG.warning("a check of %s failed: %s", node, found[0])
                    return False
            return True
        except Exception as exc:
            self.errors[node] = f"{type(exc).__name__}: {exc}"
            LOG.warning("checks of %s can't run: %s", node, exc)
            return False


def marts_refresh(spark: SparkSession, raw: DataFrame, instruments: DataFrame, out_dir: str,
                  days: int = DEFAULT_LOOKBACK_DAYS, benchmark: str | None = None) -> DataFrame:
    """Run the nightly build into ``out_dir`` and report each node.

    The fact lives at ``out_dir/fct_prices`` and is merged incrementally on
    later runs; the marts are overwritten as Parquet tables. The returns are
    persisted for the length of the run because all four marts read them.
    """
    state = BuildState()
    out = out_dir.rstrip("/")

    staged = P.prices_stage(raw).persist(StorageLevel.MEMORY_AND_DISK)
    state.run("staged", lambda: (staged, staged.count()))

    fact_checks_pass = state.ok("staged") and state.passes(
        "fact",
        *[lambda c=c: Q.check_not_null(staged, c, "staged") for c in ("ticker", "trade_date", "close_price")],
        lambda: Q.check_positive_close(staged))
    dim_checks_pass = state.passes(
        "instruments",
        lambda: Q.check_unique(instruments, "ticker", "instruments"),
        lambda: Q.check_accepted_values(instruments, "sector", Q.ACCEPTED_SECTORS),
        lambda: Q.check_accepted_values(instruments, "asset_class", Q.ACCEPTED_ASSET_CLASSES))

    def build_fact():
        fact = incremental_fact_merge(spark, f"{out}/fct_prices", staged, days)
        return fact, fact.count()

    fact = state.run("fact", build_fact, requires=("staged",), gates=fact_checks_pass)

    returns_gate = fact is not None and state.passes(
        "returns",
        lambda: Q.check_unique(fact, "price_key", "fact"),
        lambda: Q.check_relationships(fact, "ticker", instruments, "ticker"),
        lambda: Q.check_completeness(staged, fact))

    def build_returns():
        rets = S.daily_returns(fact).persist(StorageLevel.MEMORY_AND_DISK)
        return rets, rets.count()

    rets = state.run("returns", build_returns, requires=("fact",), gates=returns_gate)

    def write_mart(name: str, df_fn):
        def action():
            path = f"{out}/mart_{name}"
            df_fn().write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
            return written, written.count()
        return action

    latest = S.latest_snapshot(rets) if rets is not None else None
    movers_df = state.run("movers", write_mart("movers", lambda: M.movers(latest, instruments)),
                          requires=("returns",), gates=dim_checks_pass)
    state.run("momentum", write_mart("momentum", lambda: M.momentum(rets, instruments)),
              requires=("returns",), gates=dim_checks_pass)
    state.run("portfolio_bias",
              write_mart("portfolio_bias", lambda: M.portfolio_bias(rets, instruments, benchmark)),
              requires=("returns",), gates=dim_checks_pass)
    state.run("sector_overview", write_mart("sector_overview", lambda: M.sector_overview(movers_df)),
              requires=("movers",), gates=dim_checks_pass)

    if rets is not None:
        rets.unpersist()
    staged.unpersist()
    report = [(n, state.status[n], state.rows[n]) for n in NODES]
    return spark.createDataFrame(report, NODE_REPORT)


def table_profile(tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per table: kind, row count and its columns in schema order.

    ``tables`` maps a name to (kind, DataFrame). The counts are one-row
    aggregates unioned into a single job.
    """
    rows = [df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n_rows",
                    F.lit(", ".join(df.columns)).alias("columns"))
            for name, (kind, df) in tables.items()]
    return Q.union_all(rows)


def _decimal_text(c):
    """A rounded double as text in its shortest plain form (no exponent)."""
    # Spark's own text form has an exponent below 0.001 and from ten million on.
    small = ((F.abs(c) < F.lit(1e-3)) | (F.abs(c) >= F.lit(1e7))) & (c != F.lit(0.0)) & ~F.isnan(c)
    plain = F.regexp_replace(F.regexp_replace(F.format_number(c, 10), ",", ""), r"\.?0+$", "")
    return F.when(small, plain).otherwise(c.cast("string"))


def headline_metrics(staged: DataFrame, movers_df: DataFrame, momentum_df: DataFrame,
                     bias: DataFrame, sectors: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ten standing answers about the data as (metric, value) text pairs."""
    def top_by(df: DataFrame, value: str, key: str) -> DataFrame:
        return (df.filter(F.col(value).isNotNull())
                .orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(1))

    def one(metric: str, df: DataFrame, value) -> DataFrame:
        """A one-row aggregate as (metric, value); NULL when ``df`` is empty."""
        return df.agg(F.max(value).alias("value")).select(F.lit(metric).alias("metric"),
                                                          F.col("value").cast("string").alias("value"))

    top = top_by(movers_df, "ret_1d", "ticker")
    best_sector = top_by(sectors, "avg_ret_1d", "sector")
    most_corr = top_by(bias, "corr_to_benchmark", "ticker")
    bench = M.default_benchmark(instruments)
    bench_rows = staged.join(F.broadcast(bench), F.col("ticker") == F.col("benchmark"))
    rows = [
        one("top_ticker_1d", top, F.col("ticker")),
        one("top_ret_1d", top, _decimal_text(F.round(F.col("ret_1d"), 4))),
        staged.agg(F.count_distinct("ticker").cast("string").alias("value"))
        .select(F.lit("n_tickers").alias("metric"), "value"),
        staged.agg(F.date_format(F.min("trade_date"), "yyyy-MM-dd").alias("value"))
        .select(F.lit("first_date").alias("metric"), "value"),
        sectors.agg(F.count_distinct("sector").cast("string").alias("value"))
        .select(F.lit("n_sectors").alias("metric"), "value"),
        one("best_sector_1d", best_sector, F.col("sector")),
        bias.agg(F.count(F.lit(1)).cast("string").alias("value")).select(F.lit("n_holdings").alias("metric"), "value"),
        one("most_correlated_holding", most_corr, F.col("ticker")),
        momentum_df.agg(F.count_if(F.col("trend_signal") == "uptrend").cast("string").alias("value"))
        .select(F.lit("n_uptrend").alias("metric"), "value"),
        bench_rows.agg(F.date_format(F.max("trade_date"), "yyyy-MM-dd").alias("value"))
        .select(F.lit("benchmark_last_date").alias("metric"), "value"),
    ]
    return Q.union_all([r.select("metric", "value") for r in rows])


READ_ONLY_START = re.compile(r"^\s*(select|with)\b", re.I)


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, limit: int = 50) -> DataFrame:
    """Run one read-only SELECT over the named tables with a row cap.

    The statement must start with SELECT or WITH and is wrapped as a subquery,
    which Spark's parser rejects for anything but a query. One row beyond the
    cap is fetched so that ``truncated`` is exact: it is true only when rows
    were actually cut. This guards against accidents; it is not access control.
    """
    text = sql.strip().rstrip(";")
    if not READ_ONLY_START.match(text):
        raise ValueError("only a single SELECT or WITH statement is allowed")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    capped = spark.sql(f"SELECT * FROM ({text}\n) AS q LIMIT {int(limit) + 1}")
    w = Window.orderBy(F.lit(1))
    # The window spans at most limit + 1 rows, the cap fetched above.
    numbered = capped.withColumn("_n", F.row_number().over(w)).withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy()))
    return (numbered.filter(F.col("_n") <= limit)
            .withColumn("truncated", F.col("_total") > F.lit(limit))
            .drop("_n", "_total"))
