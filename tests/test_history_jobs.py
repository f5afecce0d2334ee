"""Restated returns, nightly loads and test histories on small cases worked out by hand."""

import datetime as dt
import json

from pricewell import schemas
from pricewell.operators import history, monitoring, runlogs

D = dt.date


def _load(ticker, day, close, arrived):
    return (ticker, day, close, close, close, close, close, 1, "vendor_feed", arrived)


def test_a_snapshot_never_learns_from_later_loads(spark):
    raw = spark.createDataFrame([
        _load("AAAAA", D(2024, 1, 30), 10.0, dt.datetime(2024, 1, 31, 23, 59)),
        _load("AAAAA", D(2024, 1, 31), 11.0, dt.datetime(2024, 2, 1, 0, 0)),
        _load("AAAAA", D(2024, 1, 30), 12.0, dt.datetime(2024, 3, 5)),
        _load("AAAAA", D(2024, 1, 31), None, dt.datetime(2024, 3, 6)),
    ], schemas.PRICE_LOADS)
    rows = sorted(tuple(r) for r in history.returns_as_known(raw).collect())
    assert rows == [
        (D(2024, 1, 31), "AAAAA", D(2024, 1, 30), 10.0, None, 12.0, None, True),
        (D(2024, 2, 29), "AAAAA", D(2024, 1, 31), 11.0, None, None, None, True),
        (D(2024, 3, 31), "AAAAA", D(2024, 1, 30), 12.0, None, 12.0, None, False)]
    assert history.returns_as_known(raw.limit(0)).count() == 0


def test_nights_tell_inserts_from_replacements(spark):
    def cell(day, close, landed):
        return ("f", "AAAAA", day, close, close, close, close, close, "1", landed)
    first, second, third = (dt.datetime(2024, 1, d, 22) for d in (2, 3, 4))
    feed = spark.createDataFrame([
        cell(D(2024, 1, 1), "1", first), cell(D(2024, 1, 1), "1", first), cell(D(2024, 1, 2), "n/a", first),
        cell(D(2024, 1, 1), "1", second), cell(D(2024, 1, 2), " 2 ", second), cell(D(2024, 1, 3), "nan", third),
    ], schemas.FEED_CELLS)
    assert sorted(tuple(r) for r in monitoring.ingest_log(feed).collect()) == [
        (D(2024, 1, 2), 3, 1, 1, 1, 0, 1), (D(2024, 1, 3), 2, 0, 2, 1, 1, 2), (D(2024, 1, 4), 1, 1, 0, 0, 0, 2)]


def test_a_failing_series_starts_after_the_last_run_without_a_failure(spark):
    def run(run_id, at, status, node=None):
        return (run_id, json.dumps({"metadata": {"generated_at": at}, "results": [
            {"unique_id": "test.a", "status": status}, {"unique_id": "model.m", "status": "fail"}]}), json.dumps({"nodes": node or {}}))
    node = {"test.a": {"resource_type": "test", "column_name": "ticker", "test_metadata": {"name": "unique"}, "depends_on": {"nodes": ["model.m"]}}}
    runs = spark.createDataFrame([
        run("r5", None, "FAIL"), run("r1", "2024-01-01", "error"), run("r2", "2024-01-02", "warn", node), run("r3", "2024-01-03", "Fail"),
        run("r4", "2024-01-04", "runtime error"), run("r6", "2024-01-05", "Skipped"), ("r7", "{", None),
    ], schemas.TABLES["run_artifacts"])
    assert [tuple(r) for r in runlogs.test_history(runs).collect()] == [
        ("test.a", "unique", "ticker", "model.m", 5, 4, 2, "2024-01-03")]


def test_what_a_holding_does_between_sessions_falls_to_the_next_one(spark):
    staged = spark.createDataFrame([
        ("BENCH", D(2024, 1, 5), 100.0), ("BENCH", D(2024, 1, 8), 110.0), ("BENCH", D(2024, 1, 9), 110.0),
        ("COIN", D(2024, 1, 4), 1.0), ("COIN", D(2024, 1, 6), 3.0), ("COIN", D(2024, 1, 7), 2.0), ("COIN", D(2024, 1, 9), float("nan")),
    ], "ticker string, trade_date date, close_price double")
    instruments = spark.createDataFrame([("COIN", True), ("COIN", True), ("BENCH", False)], "ticker string, is_holding boolean")
    rows = [tuple(r) for r in history.book_vs_benchmark(staged, instruments, "BENCH").orderBy("trade_date").collect()]
    assert [(r[0], r[1], r[2], r[4]) for r in rows] == [(D(2024, 1, 8), 1, 1.0, 2.0), (D(2024, 1, 9), 0, None, 2.0)]
    assert history.book_vs_benchmark(staged, instruments, "").count() == 0


def test_gaps_are_sessions_of_the_class_within_a_tickers_life(spark):
    days = [D(2024, 1, d) for d in range(1, 6)]
    raw = [_load(t, d, 1.0, dt.datetime(2024, 2, 1)) for t in ("A", "B") for d in days if (t, d.day) not in {("A", 2), ("B", 4)}]
    raw.append(_load("B", days[3], None, dt.datetime(2024, 2, 1)))
    listed = spark.createDataFrame([("A", "equity"), ("B", "equity"), ("B", "equity"), ("C", "equity")], "ticker string, asset_class string")
    gaps = history.session_gaps(history.trading_days(spark.createDataFrame(raw, schemas.PRICE_LOADS)), listed)
    assert sorted(tuple(r) for r in gaps.collect()) == [("equity", "A", days[1], "no_load"), ("equity", "B", days[3], "no_close")]
