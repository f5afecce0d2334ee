"""Jobs over a few made-up loads whose results are worked out by hand."""

import datetime as dt

import pytest

from pricewell import schemas
from pricewell.plans import jobs

MON, TUE, WED = dt.date(2026, 6, 29), dt.date(2026, 6, 30), dt.date(2026, 7, 1)
NIGHT = dt.datetime(2026, 6, 30, 23)


def load(ticker, date, close, ingested_at=NIGHT, volume=None):
    return (ticker, date, None, None, None, close, None, volume, "vendor_feed", ingested_at)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """AAA is listed twice, its Tuesday was corrected and its Wednesday lost its close; ZZZ isn't listed; some rows repeat."""
    folder = str(tmp_path_factory.mktemp("market"))
    later = NIGHT + dt.timedelta(days=3)
    loads = [load("AAA", MON, 10.0), load("AAA", TUE, 11.0), load("AAA", TUE, 12.0, later), load("AAA", TUE, 12.0, later),
             load("AAA", WED, 13.0), load("AAA", WED, None, later), load("BBB", MON, 20.0), load("BBB", TUE, 22.0), load("BBB", WED, 11.0),
             load("CCC", MON, 7.0), load("FUND", MON, 100.0), load("FUND", TUE, 110.0), load("FUND", WED, 121.0), load("ZZZ", MON, 5.0)]
    listed = [("AAA", "Aaa", "tech", "equity", True, False), ("AAA", "AAA OLD", "tech", "equity", False, False), ("BBB", "Bbb", "tech", "equity", False, False),
              ("CCC", "Ccc", None, "equity", True, False), ("FUND", "Fund", "benchmark", "etf", False, True)]
    spark.createDataFrame(loads, schemas.PRICE_LOADS).write.parquet(f"{folder}/price_loads.parquet")
    spark.createDataFrame(listed, schemas.INSTRUMENTS).write.parquet(f"{folder}/instruments.parquet")
    return folder


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_coverage_and_recent_sessions(spark, market):
    assert rows(jobs.coverage(spark, market)) == [(10, 5, MON, WED)]
    assert rows(jobs.recent_sessions(spark, market, as_of=TUE, n=1)) == [(TUE, 1)]
    assert rows(jobs.recent_sessions(spark, market)) == sorted([(WED, 1), (TUE, 2), (MON, 3)], key=repr)


def test_latest_snapshot_and_volatility(spark, market):
    latest = {r["ticker"]: r for r in jobs.latest_snapshot(spark, market).collect()}
    assert tuple(latest["AAA"])[1:] == (TUE, 12.0, 10.0, pytest.approx(0.2), None, None, 11.0, 11.0, 12.0, 0.0)
    assert tuple(latest["BBB"])[1:] == (WED, 11.0, 22.0, -0.5, None, None, pytest.approx(53 / 3), pytest.approx(53 / 3), 22.0, -0.5)
    assert rows(jobs.volatility(spark, market)) == [("AAA", None), ("BBB", 0.424264069), ("CCC", None), ("FUND", 0.0), ("ZZZ", None)]


def test_price_history(spark, market):
    history = rows(jobs.price_history(spark, market))
    assert [r[:4] for r in history if r[0] == "AAA"] == [("AAA", MON, 10.0, "AAA OLD"), ("AAA", MON, 10.0, "Aaa"), ("AAA", TUE, 12.0, "AAA OLD"), ("AAA", TUE, 12.0, "Aaa")]
    assert len(history) == 11
    assert [r[:2] for r in rows(jobs.price_history(spark, market, only_flagged=True))] == [
        ("AAA", MON), ("AAA", TUE), ("CCC", MON), ("FUND", MON), ("FUND", TUE), ("FUND", WED)]


def test_sector_index_aligned(spark, market):
    assert rows(jobs.sector_index_aligned(spark, market)) == sorted(
        [("tech", MON, 100.0), ("tech", TUE, 116.67), ("tech", WED, 55.0), ("benchmark", MON, 100.0), ("benchmark", TUE, 110.0), ("benchmark", WED, 121.0),
         (None, MON, 100.0), (None, TUE, None), (None, WED, None)], key=repr)


def test_rebased_matrix(spark, market):
    assert {r["trade_date"]: {k: round(v, 9) for k, v in r["rebased"].items()} for r in jobs.rebased_pivot(spark, market).collect()} == {
        MON: {"AAA": 100.0, "CCC": 100.0, "FUND": 100.0}, TUE: {"AAA": 120.0, "FUND": 110.0}, WED: {"FUND": 121.0}}


def test_rolling_risk(spark, market):
    risk = {r[:2]: r[2:] for r in rows(jobs.rolling_risk(spark, market))}
    assert risk["BBB", WED] == (0.424264069, 0.424264069, 0.424264069, -0.5, None)
    assert risk["BBB", TUE] == (None, None, None, None, None)
    assert ("AAA", WED) not in risk and len(risk) == 10


def test_headline_metrics(spark, market):
    found = dict(rows(jobs.headline_metrics(spark, market)))
    assert found == {"top_ticker_1d": "AAA", "top_ret_1d": "0.2", "n_tickers": "5", "first_date": "2026-06-29", "n_sectors": "1", "best_sector_1d": "tech",
                     "n_holdings": "2", "most_correlated_holding": None, "n_uptrend": "5", "benchmark_last_date": "2026-07-01"}


def test_table_profile(spark, market):
    found = {r["table_name"]: (r["kind"], r["n_rows"]) for r in jobs.table_profile(spark, market).collect()}
    assert found == {"price_loads": ("source", 14), "instruments": ("source", 5), "staged": ("table", 10), "fact": ("table", 10), "returns": ("table", 10),
                     "movers": ("table", 5), "momentum": ("table", 5), "portfolio_bias": ("table", 2), "sector_overview": ("table", 1)}


def test_backfill_impact(spark, tmp_path):
    january, late = dt.date(2026, 1, 5), dt.datetime(2026, 7, 2)
    day = lambda n: january + dt.timedelta(days=n)
    loads = [load("AAA", day(0), 5.0), load("AAA", day(0), 6.0, late), load("AAA", day(0), 6.0, late), load("AAA", day(2), 7.0, late),
             load("AAA", day(3), 8.0), load("AAA", day(3), 8.0, late), load("AAA", TUE, 9.0), load("AAA", TUE, 10.0, late),
             load("BBB", day(1), 1.0, late), load("BBB", day(4), 2.0), load("BBB", day(4), None, late)]
    spark.createDataFrame(loads, schemas.PRICE_LOADS).write.parquet(f"{tmp_path}/price_loads.parquet")
    spark.createDataFrame([], schemas.INSTRUMENTS).write.parquet(f"{tmp_path}/instruments.parquet")
    # The correction of the newest day lies within the lookback; a day that lost its close is no staged day.
    assert rows(jobs.backfill_impact(spark, str(tmp_path))) == [("AAA", 1, 1, day(0), day(2)), ("BBB", 1, 0, day(1), day(1))]
