"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the input tables, composes the
operators and returns a DataFrame. Jobs that maintain a table write it under a
fresh folder below the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import history
from pricewell.operators import marts as M
from pricewell.operators import prices as P
from pricewell.operators import quality as Q
from pricewell.operators import series as S
from pricewell.plans import storage
from pricewell.session import new_work_dir
from pricewell.sources.tables import read_table

LOG = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.datetime(2026, 7, 1)
DEFAULT_LOOKBACK_DAYS = 30
DEFAULT_NOW = dt.datetime(2027, 1, 3)


# ---------------------------------------------------------------------------
# Inputs and the staged view
# ---------------------------------------------------------------------------

def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_loads")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prices_stage(loads(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_returns(staged(spark, data_dir))


def loads_before(spark: SparkSession, data_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Loads that had arrived before a point in time."""
    return loads(spark, data_dir).filter(F.col("ingested_at") < F.lit(ts_literal(cutoff)).cast("timestamp_ntz"))


def loads_since(spark: SparkSession, data_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Loads that arrived at or after a point in time."""
    return loads(spark, data_dir).filter(F.col("ingested_at") >= F.lit(ts_literal(cutoff)).cast("timestamp_ntz"))


def ts_literal(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def smallest_benchmark(spark: SparkSession, data_dir: str) -> str | None:
    """The smallest ticker flagged as a benchmark (a one-row aggregate)."""
    return M.default_benchmark(instruments(spark, data_dir)).first()["benchmark"]


@dataclass
class PriceInputs:
    """The inputs a many-output job reads repeatedly.

    ``staged`` has been written once to the shared folder and read back, and
    ``returns`` is kept for the length of the job, partitioned by ticker. A fact
    that the job only compares with goes to ``fact_path``, which is removed after the job.
    """

    loads: DataFrame
    instruments: DataFrame
    staged: DataFrame
    returns: DataFrame
    fact_path: str | None = None


@contextmanager
def shared_prices(spark: SparkSession, data_dir: str, keep_returns: bool = True) -> Iterator[PriceInputs]:
    """Stage the raw loads once for a job with many outputs.

    Each check or mart built from the loads would otherwise repeat the
    de-duplicating shuffle of the largest table on (ticker, trade_date); the
    small variations between them (pruned columns, inferred filters) keep
    Spark from reusing one exchange. Here the staged rows are written once and
    re-read, and the daily returns are persisted: their partitioning by ticker
    is kept, so the latest-row and volatility windows of every mart reuse it.
    A job that never reads the returns passes ``keep_returns=False``.
    """
    raw = loads(spark, data_dir)
    st, folder = storage.materialise(P.prices_stage(raw), "staged")
    fact_path = new_work_dir(spark, "fact")
    rets = S.daily_returns(st)
    if keep_returns:
        rets = rets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keep_returns:
            # Filled once, before the job's branches read it side by side.
            rets.count()
        yield PriceInputs(raw, instruments(spark, data_dir), st, rets, fact_path)
    finally:
        if keep_returns:
            rets.unpersist()
        storage.remove_own_folder(spark, folder)
        storage.remove_own_folder(spark, fact_path)


def lazy_prices(spark: SparkSession, data_dir: str) -> PriceInputs:
    """The same inputs as plain lazy DataFrames, for a query that reads few of them."""
    raw = loads(spark, data_dir)
    st = P.prices_stage(raw)
    return PriceInputs(raw, instruments(spark, data_dir), st, S.daily_returns(st))


def on_shared_prices(spark: SparkSession, data_dir: str, label: str,
                     build: Callable[[PriceInputs], DataFrame], keep_returns: bool = True) -> DataFrame:
    """Run ``build`` over inputs staged once and return its result, written
    to a fresh folder so that it no longer depends on the shared inputs."""
    with shared_prices(spark, data_dir, keep_returns) as inputs:
        result, _ = storage.materialise(build(inputs), label)
    return result


# ---------------------------------------------------------------------------
# Landing and staging
# ---------------------------------------------------------------------------

def instruments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument list, typed by its declared schema, unchanged."""
    return instruments(spark, data_dir)


def bars_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bars_sanitize(read_table(spark, data_dir, "feed_cells"))


def bars_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bars_rejected(read_table(spark, data_dir, "feed_cells"))


def feed_ingest_batch(spark: SparkSession, data_dir: str, raw_path: str | None = None) -> DataFrame:
    """Land every vendor feed file into a raw table and return the table.

    Sanitised bars are de-duplicated by newest landing time and upserted. The
    rows upserted, the rows the table then holds and the rejected bars are logged;
    :func:`feed_ingest_report` gives them, with the rejected bars per ticker, as values.
    """
    path = raw_path or new_work_dir(spark, "raw") + "/raw_prices"
    result, rejected = feed_ingest_report(spark, data_dir, path)
    table = storage.read_raw_table(spark, path)
    dropped = rejected.agg(F.sum("rejected"), F.count("*")).first()
    LOG.info("feed: %d rows upserted, %d rows in the table, %d bars of %d tickers rejected",
             result.rows_upserted, table.count(), dropped[0] or 0, dropped[1])
    return table


def feed_ingest_report(spark: SparkSession, data_dir: str, raw_path: str) -> tuple[storage.UpsertResult, DataFrame]:
    """Upsert all feed files into ``raw_path``; return what the upsert did and
    the rejected-bar counts per ticker."""
    feed = read_table(spark, data_dir, "feed_cells")
    result = storage.upsert_raw_table(spark, raw_path, P.bars_sanitize(feed), batch_always_wins=False)
    return result, P.bars_rejected(feed)


def raw_upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the raw table from loads before ``cutoff``, then upsert the later
    loads into it; the batch wins every key it holds."""
    path = new_work_dir(spark, "raw") + "/raw_prices"
    storage.upsert_raw_table(spark, path, loads_before(spark, data_dir, cutoff))
    result = storage.upsert_raw_table(spark, path, loads_since(spark, data_dir, cutoff))
    table = storage.read_raw_table(spark, path)
    LOG.info("loads: %d rows upserted, %d rows in the table", result.rows_upserted, table.count())
    return table


def prices_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def price_fact_build(spark: SparkSession, data_dir: str, fact_path: str | None = None,
                     buckets: int = storage.DEFAULT_BUCKETS) -> DataFrame:
    """Build the full price fact and write it partitioned by trade month and ``buckets``
    ticker buckets; a table already at ``fact_path`` is replaced as a whole."""
    path = fact_path or new_work_dir(spark, "fact") + "/fct_prices"
    storage.write_by_month(P.price_fact(staged(spark, data_dir)), path, buckets)
    return storage.read_fact_table(spark, path)


def incremental_fact_merge(spark: SparkSession, fact_path: str, new_staged: DataFrame,
                           days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Merge the lookback slice of ``new_staged`` into the fact at ``fact_path``.

    A missing fact is a first run and loads everything. Otherwise only the
    (month, ticker bucket) partitions the slice touches are read and rewritten. Rerunning with the same
    input changes nothing.
    """
    storage.finish_merges(spark, fact_path)
    if not storage.stored_months(spark, fact_path):
        storage.write_by_month(P.price_fact(new_staged), fact_path)
        return storage.read_fact_table(spark, fact_path)
    # The newest date lies in the newest month partition: read only that one.
    cutoff = P.lookback_cutoff(storage.newest_rows(spark, fact_path, storage.fact_schema()), days)
    slice_fact = P.price_fact(P.lookback_slice(new_staged, cutoff)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = storage.table_buckets(spark, fact_path)
        parts = storage.touched_partitions(slice_fact, n)
        if parts:
            old = storage.read_fact_table(spark, fact_path, parts)
            storage.replace_partitions(P.merge_fact(old, slice_fact), fact_path, n)
    finally:
        slice_fact.unpersist()
    return storage.read_fact_table(spark, fact_path)


def lookback_slice(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                   days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Staged rows from all loads dated on or after the existing fact's newest
    date minus ``days``; the existing fact is what loads before ``cutoff`` built."""
    old = P.prices_stage(loads_before(spark, data_dir, cutoff))
    date_cut = P.lookback_cutoff(old, days)
    return P.lookback_slice(staged(spark, data_dir), date_cut)


def fact_incremental_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                           days: int = DEFAULT_LOOKBACK_DAYS, all_staged: DataFrame | None = None,
                           fact_path: str | None = None) -> DataFrame:
    """Build the fact from loads before ``cutoff``, then merge the lookback
    slice of all loads (``all_staged`` when already staged) into it."""
    path = fact_path or new_work_dir(spark, "fact") + "/fct_prices"
    storage.write_by_month(P.price_fact(P.prices_stage(loads_before(spark, data_dir, cutoff))), path)
    new_staged = staged(spark, data_dir) if all_staged is None else all_staged
    return incremental_fact_merge(spark, path, new_staged, days)


def _missing_from_fact(spark: SparkSession, data_dir: str, cutoff: dt.datetime, days: int, p: PriceInputs) -> DataFrame:
    return Q.check_completeness(p.staged, fact_incremental_merge(spark, data_dir, cutoff, days, p.staged, p.fact_path))


def check_completeness(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                       days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Staged ticker-days missing from the fact after an incremental load.

    The staged rows feed both the merge and the comparison, so they are staged once (see :func:`shared_prices`).
    """
    return on_shared_prices(spark, data_dir, "completeness", lambda p: _missing_from_fact(spark, data_dir, cutoff, days, p),
                            keep_returns=False)


def late_correction_audit(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Staged ticker-days that the incremental fact lacks ('missing') or holds
    with other prices, volume or source ('stale')."""
    def build(p: PriceInputs) -> DataFrame:
        fact = fact_incremental_merge(spark, data_dir, cutoff, days, p.staged, p.fact_path)
        return Q.late_corrections(p.staged, fact)
    return on_shared_prices(spark, data_dir, "late-corrections", build, keep_returns=False)


def backfill_impact(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per ticker: days the incremental fact lacks or holds stale after loads
    beyond the lookback, and the range of dates they span."""
    def build(p: PriceInputs) -> DataFrame:
        fact = fact_incremental_merge(spark, data_dir, cutoff, days, p.staged, p.fact_path)
        return Q.backfill_impact(Q.late_corrections(p.staged, fact))
    return on_shared_prices(spark, data_dir, "backfill-impact", build, keep_returns=False)


# ---------------------------------------------------------------------------
# Series and marts
# ---------------------------------------------------------------------------

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns(spark, data_dir)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_snapshot(returns(spark, data_dir))


def drawdown_history(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's drawdown history; by default the smallest benchmark."""
    if ticker is None:
        ticker = smallest_benchmark(spark, data_dir)
    st = staged(spark, data_dir)
    if ticker is None:
        return S.drawdown_history(st.limit(0), "")
    return S.drawdown_history(st, ticker)


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rebase_series(staged(spark, data_dir))


def movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.movers(S.latest_snapshot(returns(spark, data_dir)), instruments(spark, data_dir))


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.momentum(returns(spark, data_dir), instruments(spark, data_dir))


def portfolio_bias(spark: SparkSession, data_dir: str, benchmark: str | None = None) -> DataFrame:
    """Correlation of each holding with the benchmark, computed from the staged
    rows of the holdings and the benchmark only.

    Loads are de-duplicated before the join on ticker, so that a benchmark loaded
    again and again brings one row per day to its task. An inner join on distinct
    tickers keeps that order; Spark would move a semi join below the de-duplication.
    """
    inst = instruments(spark, data_dir)
    wanted = staged(spark, data_dir).join(M.bias_tickers(inst, benchmark).distinct(), "ticker")
    return M.portfolio_bias(S.daily_returns(wanted), inst, benchmark)


def sector_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sector_overview(movers(spark, data_dir))


def ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    def build(p: PriceInputs) -> DataFrame:
        return M.ticker_board(M.movers(S.latest_snapshot(p.returns), p.instruments),
                              M.momentum(p.returns, p.instruments))
    return on_shared_prices(spark, data_dir, "ticker-board", build)


def snapshot_close_lookup(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    def build(p: PriceInputs) -> DataFrame:
        return M.snapshot_close_lookup(M.movers(S.latest_snapshot(p.returns), p.instruments), p.staged, k)
    return on_shared_prices(spark, data_dir, "close-lookup", build)


def mover_context(spark: SparkSession, data_dir: str, z: float = 2.0) -> DataFrame:
    def build(p: PriceInputs) -> DataFrame:
        mv = M.movers(S.latest_snapshot(p.returns), p.instruments)
        return M.mover_context(M.momentum(p.returns, p.instruments), mv, M.sector_overview(mv), z)
    return on_shared_prices(spark, data_dir, "mover-context", build)


def asset_class_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.asset_class_asof(movers(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str, only_flagged: bool = False) -> DataFrame:
    return M.price_history(staged(spark, data_dir), instruments(spark, data_dir), only_flagged)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators.screens import coverage as cov
    return cov(staged(spark, data_dir))


# ---------------------------------------------------------------------------
# Screens, rankings and indices
# ---------------------------------------------------------------------------

def top_movers(spark: SparkSession, data_dir: str, metric: str = "ret_1d", k: int = 5,
               ascending: bool = False, include_benchmarks: bool = False) -> DataFrame:
    from pricewell.operators import screens
    return screens.top_movers(movers(spark, data_dir), metric, k, ascending, include_benchmarks)


def movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import screens
    ordered, _ = storage.materialise(screens.in_sector_order(movers(spark, data_dir)), "movers")
    return screens.movers_by_sector(ordered)


def sector_ranking(spark: SparkSession, data_dir: str, metric: str = "avg_ret_1d") -> DataFrame:
    from pricewell.operators import screens
    return screens.sector_ranking(sector_overview(spark, data_dir), metric)


def deepest_drawdowns(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from pricewell.operators import screens
    return screens.deepest_drawdowns(momentum(spark, data_dir), k)


def unusual_moves(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    from pricewell.operators import screens
    return screens.unusual_moves(momentum(spark, data_dir), k)


def uptrend_screen(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    from pricewell.operators import screens
    return screens.uptrend_screen(momentum(spark, data_dir), k)


def movers_percent_view(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import screens
    return screens.movers_percent_view(movers(spark, data_dir))


def recent_sessions(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31),
                    n: int = 6) -> DataFrame:
    from pricewell.operators import screens
    return screens.recent_sessions(staged(spark, data_dir), as_of, n)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import indices
    return indices.sector_index(S.rebase_series(staged(spark, data_dir)), instruments(spark, data_dir))


def sector_index_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket's index on the union of all dates; the small index is stored once and read for dates, labels and levels."""
    from pricewell.operators import indices
    index, _ = storage.materialise(sector_index(spark, data_dir), "sector-index")
    return indices.sector_index_aligned(index)


def rebased_pivot(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Holdings and benchmarks rebased to the first date of the whole matrix.

    A date-by-ticker matrix: with ``tickers``, the ones to chart, a column for each; without, one
    map column ``rebased`` with the cells of all of them.
    """
    from pricewell.operators import indices
    hist = price_history(spark, data_dir, only_flagged=True)
    return indices.rebased_matrix(hist) if tickers is None else indices.rebased_pivot(hist, tickers)


# ---------------------------------------------------------------------------
# Data-quality suite
# ---------------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = loads(spark, data_dir)
    st = staged(spark, data_dir)
    return Q.union_all([
        Q.check_not_null(raw, "ticker", "price_loads"),
        Q.check_not_null(raw, "trade_date", "price_loads"),
        Q.check_not_null(st, "ticker", "staged"),
        Q.check_not_null(st, "trade_date", "staged"),
        Q.check_not_null(st, "close_price", "staged"),
    ])


def unique_rules(p: PriceInputs) -> list[DataFrame]:
    """The seven uniqueness rules over the instrument list, fact and marts."""
    inst, rets = p.instruments, p.returns
    latest = S.latest_snapshot(rets)
    mv = M.movers(latest, inst)
    return [
        Q.check_unique(inst, "ticker", "instruments"),
        Q.check_unique(P.price_fact(p.staged), "price_key", "fact"),
        Q.check_unique(latest, "ticker", "latest"),
        Q.check_unique(mv, "ticker", "movers"),
        Q.check_unique(M.momentum(rets, inst), "ticker", "momentum"),
        Q.check_unique(M.portfolio_bias(rets, inst), "ticker", "portfolio_bias"),
        Q.check_unique(M.sector_overview(mv), "sector", "sector_overview"),
    ]


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_shared_prices(spark, data_dir, "check-unique", lambda p: Q.union_all(unique_rules(p)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = instruments(spark, data_dir)
    return Q.union_all([
        Q.check_accepted_values(inst, "sector", Q.ACCEPTED_SECTORS),
        Q.check_accepted_values(inst, "asset_class", Q.ACCEPTED_ASSET_CLASSES),
    ])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = P.price_fact(staged(spark, data_dir))
    return (Q.check_relationships(fact, "ticker", instruments(spark, data_dir), "ticker")
            .select("price_key", "ticker", "trade_date"))


def check_positive_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_positive_close(staged(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                     warn_h: float = 48, error_h: float = 120) -> DataFrame:
    return Q.source_freshness(loads(spark, data_dir), now, warn_h, error_h)


def quality_report(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                   days: int = DEFAULT_LOOKBACK_DAYS, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The whole suite: one row per check with its status and failure count.

    The loads are staged once for all eighteen checks (see :func:`shared_prices`).
    """
    def build(p: PriceInputs) -> DataFrame:
        raw, st, inst = p.loads, p.staged, p.instruments
        fact = P.price_fact(st)
        rows = [
            Q.violation_count("not_null:price_loads.ticker", Q.check_not_null(raw, "ticker", "price_loads")),
            Q.violation_count("not_null:price_loads.trade_date", Q.check_not_null(raw, "trade_date", "price_loads")),
            Q.violation_count("not_null:staged.ticker", Q.check_not_null(st, "ticker", "staged")),
            Q.violation_count("not_null:staged.trade_date", Q.check_not_null(st, "trade_date", "staged")),
            Q.violation_count("not_null:staged.close_price", Q.check_not_null(st, "close_price", "staged")),
        ]
        names = ["instruments.ticker", "fact.price_key", "latest.ticker", "movers.ticker",
                 "momentum.ticker", "portfolio_bias.ticker", "sector_overview.sector"]
        for name, rule in zip(names, unique_rules(p)):
            rows.append(Q.violation_count(f"unique:{name}", rule))
        rows += [
            Q.violation_count("accepted_values:instruments.sector",
                              Q.check_accepted_values(inst, "sector", Q.ACCEPTED_SECTORS)),
            Q.violation_count("accepted_values:instruments.asset_class",
                              Q.check_accepted_values(inst, "asset_class", Q.ACCEPTED_ASSET_CLASSES)),
            Q.violation_count("relationships:fact.ticker", Q.check_relationships(fact, "ticker", inst, "ticker")),
            Q.violation_count("positive_close", Q.check_positive_close(st)),
            Q.violation_count("completeness", _missing_from_fact(spark, data_dir, cutoff, days, p)),
            Q.freshness_row(Q.source_freshness(raw, now)),
        ]
        return Q.union_all(rows)
    return on_shared_prices(spark, data_dir, "quality-report", build)


# ---------------------------------------------------------------------------
# Report audit, graded answers, published reports and pages
# ---------------------------------------------------------------------------

def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    return audit.text_normalize(read_table(spark, data_dir, "report_drafts"))


def evidence_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    return audit.evidence_extract(read_table(spark, data_dir, "report_evidence"))


def claims_check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    return audit.claims_check_dates(read_table(spark, data_dir, "report_drafts"),
                                    read_table(spark, data_dir, "report_evidence"))


def claims_check_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    return audit.claims_check_numbers(read_table(spark, data_dir, "report_drafts"),
                                      read_table(spark, data_dir, "report_evidence"))


def claim_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claim failures; the drafts are matched once and their claims stored for both kinds of checks."""
    from pricewell.operators import audit
    drafts = read_table(spark, data_dir, "report_drafts")
    claims, _ = storage.materialise(audit.draft_claims(drafts), "claims")
    return audit.claim_failures(drafts, read_table(spark, data_dir, "report_evidence"), claims)


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    drafts = read_table(spark, data_dir, "report_drafts")
    return audit.publication_gate(drafts, claim_failures(spark, data_dir), read_table(spark, data_dir, "claim_verdicts"))


def answers_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    graded = audit.answers_grade(read_table(spark, data_dir, "eval_answers"),
                                 read_table(spark, data_dir, "eval_cases"))
    return graded.drop("match")


def eval_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    cases = read_table(spark, data_dir, "eval_cases")
    graded = audit.answers_grade(read_table(spark, data_dir, "eval_answers"), cases)
    return audit.eval_scoreboard(graded, cases)


def report_latest(spark: SparkSession, data_dir: str, target: str = "offline") -> DataFrame:
    from pricewell.operators import audit
    return audit.report_latest(read_table(spark, data_dir, "report_files"), target)


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import audit
    return audit.page_metadata(read_table(spark, data_dir, "pages"))


# ---------------------------------------------------------------------------
# Run logs and traces
# ---------------------------------------------------------------------------

def run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import runlogs
    return runlogs.run_failures(read_table(spark, data_dir, "run_artifacts"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import runlogs
    return runlogs.run_summary(read_table(spark, data_dir, "run_artifacts"))


def test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import runlogs
    return runlogs.test_history(read_table(spark, data_dir, "run_artifacts"))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.operators import runlogs
    return runlogs.trace_summary(read_table(spark, data_dir, "trace_events"))


# ---------------------------------------------------------------------------
# Nightly build and table reports
# ---------------------------------------------------------------------------

def marts_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nightly build over the settled loads and instruments and report each node."""
    from pricewell.plans import nightly
    out = out_dir or new_work_dir(spark, "build")
    return nightly.marts_refresh(spark, read_table(spark, data_dir, "settled_loads"),
                                 read_table(spark, data_dir, "settled_instruments"), out)


def built_tables(p: PriceInputs) -> dict[str, tuple[str, DataFrame]]:
    """The source tables and the tables the nightly build derives from them."""
    inst, rets = p.instruments, p.returns
    mv = M.movers(S.latest_snapshot(rets), inst)
    return {
        "price_loads": ("source", p.loads),
        "instruments": ("source", inst),
        "staged": ("table", p.staged),
        "fact": ("table", P.price_fact(p.staged)),
        "returns": ("table", rets),
        "movers": ("table", mv),
        "momentum": ("table", M.momentum(rets, inst)),
        "portfolio_bias": ("table", M.portfolio_bias(rets, inst)),
        "sector_overview": ("table", M.sector_overview(mv)),
    }


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.plans import nightly
    return on_shared_prices(spark, data_dir, "table-profile",
                            lambda p: nightly.table_profile(built_tables(p)))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricewell.plans import nightly

    def build(p: PriceInputs) -> DataFrame:
        inst, rets = p.instruments, p.returns
        mv = M.movers(S.latest_snapshot(rets), inst)
        return nightly.headline_metrics(p.staged, mv, M.momentum(rets, inst), M.portfolio_bias(rets, inst),
                                        M.sector_overview(mv), inst)
    return on_shared_prices(spark, data_dir, "headline-metrics", build)


DEFAULT_ADHOC_SQL = """
select ticker, count(*) as n_loads, min(trade_date) as first_date, max(trade_date) as last_date
from price_loads group by ticker order by n_loads desc, ticker
"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL, limit: int = 50) -> DataFrame:
    """A user's SELECT over the source and built tables, capped at ``limit`` rows.

    The tables are lazy views, so only those the statement names are computed.
    """
    from pricewell.plans import nightly
    tables = {name: df for name, (_, df) in built_tables(lazy_prices(spark, data_dir)).items()}
    return nightly.adhoc_sql(spark, tables, sql, limit)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the sample standard deviation of its daily returns."""
    return S.volatility(returns(spark, data_dir))


# ---------------------------------------------------------------------------
# Feed monitoring
# ---------------------------------------------------------------------------

def load_latency(spark: SparkSession, data_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """How late loads arrive per source, against the merge lookback."""
    from pricewell.operators import monitoring
    return monitoring.load_latency(loads(spark, data_dir), lookback_days)


def stale_listings(spark: SparkSession, data_dir: str, max_gap_days: int = 7) -> DataFrame:
    """Listings whose prices stopped arriving, or never arrived."""
    from pricewell.operators import monitoring
    last, _ = storage.materialise(monitoring.last_prices(staged(spark, data_dir)), "last-prices")
    return monitoring.stale_listings(last, instruments(spark, data_dir), max_gap_days)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed feed file: rows, rejected bars, ticker-days, repeats and coverage."""
    from pricewell.operators import monitoring
    return monitoring.feed_quality(read_table(spark, data_dir, "feed_cells"))


def ingest_log(spark: SparkSession, data_dir: str, raw_path: str | None = None) -> DataFrame:
    """Load the vendor feed into a new raw table and log what each night's load brought to it."""
    from pricewell.operators import monitoring
    feed_ingest_report(spark, data_dir, raw_path or new_work_dir(spark, "raw") + "/raw_prices")
    return monitoring.ingest_log(read_table(spark, data_dir, "feed_cells"))


# ---------------------------------------------------------------------------
# History of prices, risk and the book
# ---------------------------------------------------------------------------

def returns_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end returns as known at the time, against today's restated figures."""
    return history.returns_as_known(loads(spark, data_dir))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility over 30, 60 and 90 sessions, and returns since month and year began."""
    return history.rolling_risk(staged(spark, data_dir))


def book_vs_benchmark(spark: SparkSession, data_dir: str, benchmark: str | None = None) -> DataFrame:
    """The holdings as one equally weighted book against a benchmark (default: the smallest benchmark ticker)."""
    return history.book_vs_benchmark(staged(spark, data_dir), instruments(spark, data_dir),
                                     benchmark or smallest_benchmark(spark, data_dir) or "")


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions on which a listed ticker should have traded but has no usable bar."""
    days, folder = storage.materialise(history.trading_days(loads(spark, data_dir)), "trading-days")
    try:
        gaps, _ = storage.materialise(history.session_gaps(days, instruments(spark, data_dir)), "session-gaps")
    finally:
        storage.remove_own_folder(spark, folder)
    return gaps
