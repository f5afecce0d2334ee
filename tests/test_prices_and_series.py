"""Hand-computed cases for staging, returns, marts and the merge rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewell import schemas
from pricewell.operators import marts as M
from pricewell.operators import prices as P
from pricewell.operators import series as S

D0 = dt.date(2026, 1, 5)
T0 = dt.datetime(2026, 1, 6, 12, 0, 0)


def loads_df(spark, rows):
    """Rows of (ticker, day offset, close, ingested offset hours[, open, volume])."""
    out = []
    for r in rows:
        ticker, day, close, hours = r[:4]
        open_ = r[4] if len(r) > 4 else close
        volume = r[5] if len(r) > 5 else 100
        out.append((ticker, D0 + dt.timedelta(days=day), open_, close, close, close, close, volume,
                    "test", T0 + dt.timedelta(hours=hours + day * 24)))
    ordered = [(t, d, o, h, lo, c, a, v, s, i) for (t, d, o, c, h, lo, a, v, s, i) in out]
    return spark.createDataFrame(ordered, schemas.PRICE_LOADS)


SIX = [64.0, 80.0, 60.0, 60.0, 120.0, 90.0]


def six_sessions(spark, ticker="AAAAA"):
    return loads_df(spark, [(ticker, i, c, 0) for i, c in enumerate(SIX)])


def test_returns_hand_computed(spark):
    rows = S.daily_returns(P.prices_stage(six_sessions(spark))).orderBy("trade_date").collect()
    assert [r.daily_return for r in rows] == [None, 0.25, -0.25, 0.0, 1.0, -0.25]
    assert [r.ret_5d for r in rows][:5] == [None] * 5
    assert rows[5].ret_5d == pytest.approx(0.40625)
    assert all(r.ret_1m is None for r in rows)
    assert [r.ma_5 for r in rows] == pytest.approx([64, 72, 68, 66, 76.8, 82])
    assert [r.ma_20 for r in rows] == pytest.approx([64, 72, 68, 66, 76.8, 79])
    assert [r.running_peak for r in rows] == [64, 80, 80, 80, 120, 120]
    assert [r.drawdown_from_peak for r in rows] == pytest.approx([0, 0, -0.25, -0.25, 0, -0.25])


def test_momentum_volatility_and_z(spark):
    inst = spark.createDataFrame([("AAAAA", "A Co", "tech", "equity", True, False)], schemas.INSTRUMENTS)
    rets = S.daily_returns(P.prices_stage(six_sessions(spark)))
    row = M.momentum(rets, inst).collect()[0]
    assert row.vol_daily == pytest.approx(math.sqrt(0.26875))
    assert row.daily_return_z == pytest.approx(-0.482243, abs=1e-6)
    assert row.trend_signal == "uptrend"


def test_constant_prices_give_null_z_and_uptrend(spark):
    inst = spark.createDataFrame([("CCCCC", "C Co", "tech", "equity", True, False)], schemas.INSTRUMENTS)
    loads = loads_df(spark, [("CCCCC", i, 50.0, 0) for i in range(6)])
    row = M.momentum(S.daily_returns(P.prices_stage(loads)), inst).collect()[0]
    assert row.vol_daily == 0.0
    assert row.daily_return_z is None
    assert row.trend_signal == "uptrend"


def test_zero_previous_close_gives_null_return(spark):
    loads = loads_df(spark, [("ZZZZZ", 0, 0.0, 0), ("ZZZZZ", 1, 5.0, 0)])
    rows = S.daily_returns(P.prices_stage(loads)).orderBy("trade_date").collect()
    assert rows[1].daily_return is None
    assert rows[0].drawdown_from_peak is None


def test_newest_load_with_null_close_hides_the_day(spark):
    loads = loads_df(spark, [("AAAAA", 0, 10.0, 0), ("AAAAA", 0, None, 5), ("AAAAA", 1, 11.0, 0)])
    staged = P.prices_stage(loads).collect()
    assert [r.trade_date for r in staged] == [D0 + dt.timedelta(days=1)]


def test_ties_on_ingested_at_break_on_close_then_open(spark):
    loads = loads_df(spark, [("AAAAA", 0, 10.0, 0, 1.0), ("AAAAA", 0, 12.0, 0, 0.5),
                             ("AAAAA", 0, 12.0, 0, 0.7)])
    row = P.prices_stage(loads).collect()[0]
    assert (row.close_price, row.open_price) == (12.0, 0.7)


def test_nan_close_ranks_above_numbers_and_stays(spark):
    loads = loads_df(spark, [("AAAAA", 0, 10.0, 0), ("AAAAA", 0, float("nan"), 0)])
    row = P.prices_stage(loads).collect()[0]
    assert math.isnan(row.close_price)


def test_price_key_format(spark):
    key = P.price_fact(P.prices_stage(six_sessions(spark))).orderBy("trade_date").first().price_key
    assert key == "AAAAA|2026-01-05"


def test_upsert_batch_always_wins_and_is_idempotent(spark):
    target = P.dedupe_batch(loads_df(spark, [("AAAAA", 0, 10.0, 10), ("AAAAA", 1, 11.0, 0)]))
    batch = loads_df(spark, [("AAAAA", 0, 99.0, 0), ("BBBBB", 0, 5.0, 0)])
    once = P.upsert(target, batch)
    twice = P.upsert(once, batch)
    got = sorted((r.ticker, r.trade_date, r.close) for r in once.collect())
    assert got == [("AAAAA", D0, 99.0), ("AAAAA", D0 + dt.timedelta(days=1), 11.0), ("BBBBB", D0, 5.0)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_keeps_newer_stored_row_when_asked(spark):
    target = P.dedupe_batch(loads_df(spark, [("AAAAA", 0, 10.0, 10)]))
    batch = loads_df(spark, [("AAAAA", 0, 99.0, 0)])
    assert P.upsert(target, batch, batch_always_wins=False).collect()[0].close == 10.0


def test_lookback_cutoff_is_inclusive_and_global(spark):
    staged = P.prices_stage(loads_df(spark, [("AAAAA", 0, 1.0, 0), ("AAAAA", 31, 1.0, 0),
                                             ("BBBBB", 30, 1.0, 0)]))
    fact = P.price_fact(staged.filter(F.col("ticker") == "AAAAA"))
    cutoff = P.lookback_cutoff(fact, 30)
    assert cutoff == D0 + dt.timedelta(days=1)
    assert P.lookback_cutoff(None, 30) == dt.date(1900, 1, 1)
    kept = {r.trade_date for r in P.lookback_slice(staged, cutoff).collect()}
    assert kept == {D0 + dt.timedelta(days=31), D0 + dt.timedelta(days=30)}


def test_merge_overwrites_with_nulls_and_never_deletes(spark):
    old = P.price_fact(P.prices_stage(loads_df(spark, [("AAAAA", 0, 10.0, 0, 9.0), ("AAAAA", 1, 11.0, 0)])))
    new = P.price_fact(P.prices_stage(loads_df(spark, [("AAAAA", 1, 12.0, 5, None)])))
    merged = {r.trade_date: r for r in P.merge_fact(old, new).collect()}
    assert merged[D0].close_price == 10.0
    assert merged[D0 + dt.timedelta(days=1)].close_price == 12.0
    assert merged[D0 + dt.timedelta(days=1)].open_price is None


def test_rebase_drops_zero_first_close(spark):
    loads = loads_df(spark, [("ZZZZZ", 0, 0.0, 0), ("ZZZZZ", 1, 5.0, 0), ("AAAAA", 0, 10.0, 0),
                             ("AAAAA", 1, 20.0, 0), ("AAAAA", 2, 30.0, 0)])
    rows = S.rebase_series(P.prices_stage(loads)).orderBy("trade_date").collect()
    assert [(r.ticker, r.index_level) for r in rows] == [("AAAAA", 100.0), ("AAAAA", 200.0), ("AAAAA", 300.0)]


def test_sector_index_averages_tickers_present(spark):
    from pricewell.operators.indices import sector_index
    loads = loads_df(spark, [("AAAAA", 0, 10.0, 0), ("AAAAA", 1, 20.0, 0), ("AAAAA", 2, 30.0, 0),
                             ("BBBBB", 1, 50.0, 0), ("BBBBB", 2, 25.0, 0)])
    inst = spark.createDataFrame([("AAAAA", "A", "tech", "equity", False, False),
                                  ("BBBBB", "B", "tech", "equity", False, False)], schemas.INSTRUMENTS)
    rows = sector_index(S.rebase_series(P.prices_stage(loads)), inst).orderBy("trade_date").collect()
    assert [r.index_level for r in rows] == pytest.approx([100.0, 150.0, 175.0])


def test_portfolio_bias_identical_series_correlate_fully(spark):
    inst = spark.createDataFrame([("HHHHH", "H", "tech", "equity", True, False),
                                  ("BENCH", "B", "benchmark", "etf", False, True),
                                  ("KKKKK", "K", "tech", "equity", True, False),
                                  ("NNNNN", "N", "tech", "equity", True, False)], schemas.INSTRUMENTS)
    rows = ([("HHHHH", i, c, 0) for i, c in enumerate(SIX)] + [("BENCH", i, c, 0) for i, c in enumerate(SIX)]
            + [("KKKKK", i, 7.0, 0) for i in range(6)] + [("NNNNN", 40 + i, 7.0, 0) for i in range(3)])
    rets = S.daily_returns(P.prices_stage(loads_df(spark, rows)))
    out = {r.ticker: r for r in M.portfolio_bias(rets, inst).collect()}
    assert out["HHHHH"].corr_to_benchmark == pytest.approx(1.0)
    assert out["HHHHH"].overlapping_days == 6
    assert out["KKKKK"].corr_to_benchmark is None
    assert "NNNNN" not in out


def test_sector_overview_breadth_over_all_names(spark):
    mv = spark.createDataFrame(
        [("A", "a", "tech", "equity", D0, 1.0, 0.1, None, None),
         ("B", "b", "tech", "equity", D0, 1.0, 0.0, None, None),
         ("C", "c", "tech", "equity", D0, 1.0, None, None, None),
         ("D", "d", None, "equity", D0, 1.0, 0.5, None, None),
         ("E", "e", "benchmark", "etf", D0, 1.0, 0.5, None, None)],
        "ticker string, name string, sector string, asset_class string, as_of_date date, "
        "close_price double, ret_1d double, ret_5d double, ret_1m double")
    rows = M.sector_overview(mv).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.n_names, r.avg_ret_1d, r.pct_up_1d) == (3, pytest.approx(0.05), pytest.approx(1 / 3))
    assert (r.top_ticker, r.top_ret_1d, r.bottom_ticker, r.bottom_ret_1d) == ("A", 0.1, "B", 0.0)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from pricewell.sources.tables import read_table
    loads = read_table(spark, sf001, "price_loads")
    def rows(df):
        canon = [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()]
        return sorted(canon, key=lambda r: (r[0], r[1]))

    a = rows(S.daily_returns(P.prices_stage(loads)))
    b = rows(S.daily_returns(P.prices_stage(loads.repartition(13, "close"))))
    assert a == b


def test_newest_date_is_read_from_the_newest_month_only(spark, tmp_path):
    from pricewell.plans import storage
    staged = P.prices_stage(loads_df(spark, [("AAAAA", d, 10.0 + d, 0) for d in (0, 31, 62)]
                                     + [("BBBBB", 70, 5.0, 0)]))
    path = str(tmp_path / "fact")
    storage.write_by_month(P.price_fact(staged), path)
    assert storage.stored_months(spark, path) == ["2026-01", "2026-02", "2026-03"]
    newest = storage.newest_rows(spark, path, storage.fact_schema())
    assert {r.ticker for r in newest.collect()} == {"AAAAA", "BBBBB"}
    assert P.lookback_cutoff(newest, 30) == P.lookback_cutoff(storage.read_fact_table(spark, path), 30)
    assert storage.stored_months(spark, str(tmp_path / "absent")) == []


def test_upsert_rewrites_only_the_touched_ticker_buckets(spark, tmp_path):
    import os
    from pricewell.plans import storage
    names = ["AAAAA", "BBBBB", "CCCCC", "DDDDD", "EEEEE"]
    buckets = {r.t: r.b for r in spark.createDataFrame([(n,) for n in names], "t string")
               .select("t", storage.ticker_bucket(F.col("t"), 16).alias("b")).collect()}
    a = names[0]
    b = next(n for n in names if buckets[n] != buckets[a])
    path = str(tmp_path / "raw")
    storage.upsert_raw_table(spark, path, loads_df(spark, [(t, d, 10.0, 0) for t in (a, b) for d in range(3)]),
                             buckets=16)
    assert storage.stored_buckets(spark, path) == 16

    def files(ticker):
        folder = os.path.join(path, "trade_month=2026-01", f"ticker_bucket={buckets[ticker]}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before_b = files(b)
    # A later batch keeps the stored bucket count, whatever its own size.
    result = storage.upsert_raw_table(spark, path, loads_df(spark, [(a, 1, 11.0, 5)]))
    assert (result.months_rewritten, result.partitions_rewritten) == (1, 1)
    assert files(b) == before_b
    rows = {(r.ticker, r.trade_date.day, r.close) for r in storage.read_raw_table(spark, path).collect()}
    assert (a, 6, 11.0) in rows and (a, 6, 10.0) not in rows and len(rows) == 6
