"""Marts, screens and monitoring on small cases whose results are worked out by hand:
ties, NULLs and a ticker listed twice."""

import datetime as dt

import pytest

from pricewell.operators import marts as M
from pricewell.operators import monitoring, screens
from pricewell.plans import storage

DAY, BEFORE = dt.date(2026, 3, 10), dt.date(2026, 3, 9)
MOVERS = ("ticker string, name string, sector string, asset_class string, as_of_date date, "
          "close_price double, ret_1d double, ret_5d double, ret_1m double")
MOMENTUM = ("ticker string, name string, sector string, close_price double, ma_20 double, trend_signal string, "
            "drawdown_from_peak double, daily_return_z double")


@pytest.fixture(scope="module")
def movers(spark):
    """B is listed twice, A and B tie on the 1-day return, C has no return, N no sector."""
    return spark.createDataFrame([
        ("B", "Bee", "tech", "stock", DAY, 10.0, 0.5, 0.25, 0.0),
        ("B", "Bee 2", "tech", "stock", DAY, 10.0, 0.5, 0.25, 0.0),
        ("A", "Ay", "tech", "stock", DAY, 20.0, 0.5, None, -0.12345),
        ("C", "Cee", "tech", "stock", BEFORE, 30.0, None, 0.75, None),
        ("D", "Dee", "energy", None, DAY, 40.0, -0.25, -0.5, 1.0),
        ("N", "En", None, "fund", DAY, 50.0, 0.75, 0.0, 0.0),
        ("X", "Index", "benchmark", "fund", DAY, 60.0, 1.0, 0.0, 0.0)], MOVERS)


@pytest.fixture(scope="module")
def momentum(spark):
    return spark.createDataFrame([
        ("B", "Bee", "tech", 10.0, 8.0, "uptrend", -0.5, -3.0),
        ("B", "Bee 2", "tech", 10.0, 8.0, "uptrend", -0.5, -3.0),
        ("A", "Ay", "tech", 20.0, 10.0, "uptrend", 0.0, 2.0),
        ("D", "Dee", "energy", 40.0, 50.0, "downtrend", -0.75, None),
        ("E", "Ee", "energy", 5.0, 0.0, "uptrend", None, 3.0)], MOMENTUM)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_movers(movers):
    assert rows(screens.top_movers(movers, k=3)) == [
        (1, "N", "En", None, 0.75), (2, "A", "Ay", "tech", 0.5), (3, "B", "Bee", "tech", 0.5)]
    assert rows(screens.top_movers(movers, k=1, include_benchmarks=True)) == [(1, "X", "Index", "benchmark", 1.0)]
    assert rows(screens.top_movers(movers, "ret_5d", k=1, ascending=True)) == [(1, "D", "Dee", "energy", -0.5)]


def test_movers_by_sector(movers):
    stored, _ = storage.materialise(screens.in_sector_order(movers), "movers")
    found = sorted(rows(screens.movers_by_sector(stored)), key=lambda r: (r[0] or "", r[1]))
    assert found == [
        (None, 1, "N", "En", 0.75), ("benchmark", 1, "X", "Index", 1.0), ("energy", 1, "D", "Dee", -0.25),
        ("tech", 1, "A", "Ay", 0.5), ("tech", 2, "B", "Bee", 0.5), ("tech", 3, "B", "Bee 2", 0.5), ("tech", 4, "C", "Cee", None)]


def test_a_sector_that_spans_ranges_is_ranked_as_a_whole(spark):
    one = [(f"T{i:03}", "", "tech", "stock", DAY, 1.0, (i * 7 % 200) / 8, 0.0, 0.0) for i in range(200)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        stored, _ = storage.materialise(screens.in_sector_order(spark.createDataFrame(one, MOVERS)), "movers")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert stored.select("range_no").distinct().count() > 1
    best_first = sorted(one, key=lambda r: -r[6])
    ranked = sorted(rows(screens.movers_by_sector(stored)), key=lambda r: r[1])
    assert [(r[1], r[2]) for r in ranked] == [(i + 1, r[0]) for i, r in enumerate(best_first)]


def test_sector_ranking(movers):
    ranked = rows(screens.sector_ranking(M.sector_overview(movers)))
    assert ranked == [(1, "tech", 0.5), (2, "energy", -0.25)]


def test_momentum_screens(momentum):
    assert rows(screens.deepest_drawdowns(momentum, 2)) == [(1, "D", "Dee", -0.75), (2, "B", "Bee", -0.5)]
    assert rows(screens.unusual_moves(momentum, 3)) == [
        (1, "B", "Bee", -3.0, "uptrend"), (2, "B", "Bee 2", -3.0, "uptrend"), (3, "E", "Ee", 3.0, "uptrend")]
    # A zero average gives no stretch and comes last.
    assert rows(screens.uptrend_screen(momentum)) == [
        (1, "A", 2.0, 0.0), (2, "B", 1.25, -0.5), (3, "B", 1.25, -0.5), (4, "E", None, None)]


def test_percent_view(movers):
    view = {r.name: (r.ret_1d_pct, r.ret_5d_pct, r.ret_1m_pct) for r in screens.movers_percent_view(movers, 1).collect()}
    assert view["Ay"] == (50.0, None, -12.3)
    assert view["Cee"] == (None, 75.0, None)


def test_asset_classes_and_board(movers, momentum):
    classes = {(r.asset_class, r.is_total): (r.n_names, r.first_asof, r.last_asof) for r in M.asset_class_asof(movers).collect()}
    assert classes == {("stock", False): (4, BEFORE, DAY), ("fund", False): (2, DAY, DAY),
                       (None, False): (1, DAY, DAY), (None, True): (7, BEFORE, DAY)}
    board = {r.name: (r.trend_signal, r.daily_return_z) for r in M.ticker_board(movers, momentum).collect()}
    assert len(board) == movers.count() == 7
    assert board["Bee 2"] == ("uptrend", -3.0) and board["Cee"] == (None, None)


def test_snapshot_close_lookup(spark, movers):
    staged = spark.createDataFrame([("C", BEFORE, 30.0, 7), ("C", DAY, 31.0, 8), ("B", DAY, 10.0, None)],
                                   "ticker string, trade_date date, close_price double, volume long")
    assert sorted(rows(M.snapshot_close_lookup(movers, staged, 2))) == [
        (1, "C", BEFORE, 0.75, 30.0, 7), (2, "B", DAY, 0.25, 10.0, None)]


def test_mover_context(movers, momentum):
    context = {r.ticker: r for r in M.mover_context(momentum, movers, M.sector_overview(movers)).collect()}
    # Three of the four tech listings rose; the mean skips the missing return.
    assert tuple(context["A"]) == ("A", "tech", 0.5, 2.0, 0.5, 0.75, 0.0, "uptrend", False)
    assert context["B"].unusual and not context["D"].unusual
    assert context["E"].ret_1d is None and context["E"].vs_sector is None


def test_stale_listings(spark):
    staged = spark.createDataFrame(
        [("A", DAY), ("B", DAY - dt.timedelta(7)), ("C", DAY - dt.timedelta(8)), ("C", DAY - dt.timedelta(30))],
        "ticker string, trade_date date")
    listed = spark.createDataFrame([(t, t.lower()) for t in "BCZ"], "ticker string, name string")
    assert sorted(rows(monitoring.stale_listings(monitoring.last_prices(staged), listed))) == [
        ("C", "c", DAY - dt.timedelta(8), 8, "stale"), ("Z", "z", None, None, "no_prices")]


def test_load_latency(spark):
    at = lambda days: dt.datetime.combine(DAY + dt.timedelta(days), dt.time(9))
    loads = spark.createDataFrame([("v1", DAY, at(1)), ("v1", DAY, at(30)), ("v1", DAY, at(31)), (None, DAY, at(0))],
                                  "source string, trade_date date, ingested_at timestamp_ntz")
    found = {(r[0], r[1]): tuple(r)[2:] for r in monitoring.load_latency(loads).collect()}
    assert found == {("v1", False): (3, 1, 2, 1, 31), (None, False): (1, 1, 1, 0, 0), (None, True): (4, 2, 3, 1, 31)}


def test_feed_quality(spark):
    at = dt.datetime(2026, 3, 11)
    cells = [("f1", "A", DAY, "1.5", at), ("f1", "A", DAY, "1.5", at), ("f1", "B", BEFORE, "n/a", at), ("f2", "A", DAY, None, at)]
    feed = spark.createDataFrame(cells, "file_name string, ticker string, trade_date date, close string, landed_at timestamp_ntz")
    assert sorted(rows(monitoring.feed_quality(feed))) == [
        ("f1", 3, 1, 2, 1, BEFORE, DAY, at), ("f2", 1, 1, 1, 0, DAY, DAY, at)]
