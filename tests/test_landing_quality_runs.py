"""Feed sanitising, stored upserts, the incremental fact, data-quality checks
and run logs. Feed cells, run logs and traces below are made up for the tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pricewell import schemas
from pricewell.operators import prices as P
from pricewell.operators import quality as Q
from pricewell.operators import runlogs as R
from pricewell.plans import jobs, nightly, storage

LANDED = dt.datetime(2026, 3, 2, 6, 0, 0)
DAY = dt.date(2026, 3, 2)


def feed_df(spark, rows):
    """Rows of (ticker, close, open, volume[, day offset, landed offset minutes])."""
    out = []
    for r in rows:
        ticker, close, open_, volume = r[:4]
        day = r[4] if len(r) > 4 else 0
        mins = r[5] if len(r) > 5 else 0
        out.append(("f.csv", ticker, DAY + dt.timedelta(days=day), open_, None, None, close, None, volume,
                    LANDED + dt.timedelta(minutes=mins)))
    return spark.createDataFrame(out, schemas.FEED_CELLS)


def test_sanitize_rules(spark):
    feed = feed_df(spark, [("A", "NaN", "1", "1"), ("B", "10", "abc", "2.7"), ("C", " 1e1 ", "-1.5", None),
                           ("D", "1,234.50", "1", "1"), ("E", "inf", "", "-2.7"), ("F", None, "1", "1"),
                           ("G", "", "1", "1"), ("H", "-inf", "nan", "N/A")])
    rows = {r.ticker: r for r in P.bars_sanitize(feed).collect()}
    assert sorted(rows) == ["B", "C", "E", "H"]
    assert (rows["B"].open, rows["B"].high, rows["B"].volume) == (10.0, 10.0, 2)
    assert (rows["C"].close, rows["C"].open, rows["C"].volume) == (10.0, -1.5, 0)
    assert rows["E"].close == float("inf") and rows["E"].volume == -2
    assert rows["H"].open == float("-inf")
    assert rows["B"].source == "vendor_feed" and rows["B"].ingested_at == LANDED
    rejected = {r.ticker: r.rejected for r in P.bars_rejected(feed).collect()}
    assert rejected == {"A": 1, "D": 1, "F": 1, "G": 1}


def test_stored_upsert_is_idempotent_and_keeps_newest(spark):
    path = tempfile.mkdtemp(prefix="pricewell-raw-") + "/raw"
    first = P.bars_sanitize(feed_df(spark, [("A", "10", "1", "1", 0, 0), ("A", "11", "1", "1", 40, 0)]))
    later = P.bars_sanitize(feed_df(spark, [("A", "12", "1", "1", 0, 60), ("A", "9", "1", "1", 0, -60)]))
    r1 = storage.upsert_raw_table(spark, path, first, batch_always_wins=False)
    assert r1.created and r1.rows_upserted == 2
    storage.upsert_raw_table(spark, path, later, batch_always_wins=False)
    once = sorted(storage.read_raw_table(spark, path).collect())
    storage.upsert_raw_table(spark, path, later, batch_always_wins=False)
    assert sorted(storage.read_raw_table(spark, path).collect()) == once
    assert [r.close for r in once] == [12.0, 11.0]


def test_incremental_equals_full_when_lateness_within_lookback(spark, sf0001):
    loads = jobs.loads(spark, sf0001)
    full = P.price_fact(P.prices_stage(loads))
    # Loads that arrive at most five days after their session are within a 30-day lookback.
    timely = loads.filter(F.col("ingested_at") < F.col("trade_date").cast("timestamp_ntz") + F.expr("INTERVAL 5 DAYS"))
    cut = dt.datetime(2026, 6, 1)
    path = tempfile.mkdtemp(prefix="pricewell-fact-") + "/fact"
    old = timely.filter(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz"))
    storage.write_by_month(P.price_fact(P.prices_stage(old)), path)
    merged = jobs.incremental_fact_merge(spark, path, P.prices_stage(timely), 30)
    expected = P.price_fact(P.prices_stage(timely))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    rerun = jobs.incremental_fact_merge(spark, path, P.prices_stage(timely), 30)
    assert rerun.exceptAll(expected).count() == 0 and rerun.count() == expected.count()
    assert full.count() >= expected.count()


def test_late_backfill_outside_lookback_is_reported(spark, sf0001):
    missing = jobs.check_completeness(spark, sf0001)
    audit = jobs.late_correction_audit(spark, sf0001)
    keys = {(r.ticker, r.trade_date) for r in audit.filter("issue = 'missing'").collect()}
    assert keys == {(r.ticker, r.trade_date) for r in missing.collect()}


def test_checks_catch_planted_faults(spark):
    inst = spark.createDataFrame([("AAA", "A", "tech", "equity", True, False),
                                  ("AAA", "A2", "Tech ", "equity", False, False),
                                  ("CCC", "C", "crypto", "crypto", False, False),
                                  ("DDD", "D", None, "stock", False, False)], schemas.INSTRUMENTS)
    assert [(r.key_value, r.n_rows) for r in Q.check_unique(inst, "ticker", "instruments").collect()] == [("AAA", 2)]
    narrowed = Q.check_accepted_values(inst, "sector", ["tech", "industrials", "financials", "benchmark"]).collect()
    assert sorted((r.value, r.n_rows) for r in narrowed) == [("Tech ", 1), ("crypto", 1)]
    assert [r.value for r in Q.check_accepted_values(inst, "asset_class", Q.ACCEPTED_ASSET_CLASSES).collect()] == ["stock"]
    staged = spark.createDataFrame([("AAA", DAY, 1.0), ("ZZZ", DAY, 0.0), (None, DAY, float("nan"))],
                                   "ticker string, trade_date date, close_price double")
    assert [r.ticker for r in Q.check_relationships(staged, "ticker", inst, "ticker").collect()] == ["ZZZ"]
    assert [r.ticker for r in Q.check_positive_close(staged).collect()] == ["ZZZ"]
    assert Q.check_not_null(staged, "ticker", "staged").count() == 1


@pytest.mark.parametrize("hours,status", [(48, "pass"), (49, "warn"), (121, "error")])
def test_freshness_grades(spark, hours, status):
    now = dt.datetime(2027, 1, 3)
    raw = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ingested_at timestamp_ntz")
    row = Q.source_freshness(raw, now).collect()[0]
    assert row.status == status and row.age_hours == pytest.approx(hours)


def test_freshness_of_empty_table_is_error(spark):
    raw = spark.createDataFrame([], "ingested_at timestamp_ntz")
    assert Q.source_freshness(raw, dt.datetime(2027, 1, 3)).collect()[0].status == "error"


def test_quality_report_has_one_row_per_check(spark, sf0001):
    rows = jobs.quality_report(spark, sf0001).collect()
    assert len(rows) == 18 and len({r.check_name for r in rows}) == 18
    assert {r.status for r in rows} <= {"pass", "fail", "warn", "error"}


def test_marts_refresh_gates_dependents(spark):
    inst = spark.createDataFrame([("AAAAA", "A", "tech", "equity", True, False),
                                  ("BENCH", "B", "benchmark", "etf", False, True)], schemas.INSTRUMENTS)
    rows = [("AAAAA", DAY + dt.timedelta(days=i), 10.0 + i, 10.0 + i, 10.0 + i, 10.0 + i, 10.0 + i, 5, "t",
             LANDED + dt.timedelta(days=i)) for i in range(8)]
    rows += [("BENCH", DAY + dt.timedelta(days=i), 20.0 - i, 20.0, 20.0, 20.0 - i, 20.0, 5, "t",
              LANDED + dt.timedelta(days=i)) for i in range(8)]
    raw = spark.createDataFrame(rows, schemas.PRICE_LOADS)
    out = tempfile.mkdtemp(prefix="pricewell-build-")
    report = {r.node: r for r in nightly.marts_refresh(spark, raw, inst, out).collect()}
    assert all(r.status == "success" for r in report.values()), report
    assert report["fact"].row_count == 16 and report["movers"].row_count == 2
    bad = raw.union(spark.createDataFrame([("AAAAA", DAY + dt.timedelta(days=20), 1.0, 1.0, 1.0, -1.0, 1.0, 5, "t",
                                            LANDED + dt.timedelta(days=20))], schemas.PRICE_LOADS))
    report = {r.node: r.status for r in nightly.marts_refresh(spark, bad, inst, tempfile.mkdtemp()).collect()}
    assert report["staged"] == "success" and report["fact"] == "skipped" and report["movers"] == "skipped"
    dup = inst.union(inst.limit(1))
    report = {r.node: r.status for r in nightly.marts_refresh(spark, raw, dup, tempfile.mkdtemp()).collect()}
    assert report["returns"] == "success" and report["momentum"] == "skipped"


def test_run_logs(spark):
    results = {"metadata": {"dbt_version": "1"}, "args": {"which": "build"}, "results": [
        {"unique_id": "model.m.a", "status": "ERROR", "failures": None, "message": "boom",
         "compiled_code": "x" * 6010},
        {"unique_id": "test.m.t", "status": "fail", "failures": 3, "message": "3 rows", "compiled_code": "select"},
        {"unique_id": "test.m.u", "status": "warn", "failures": 1, "message": "w", "compiled_code": None},
        {"unique_id": "model.m.b", "status": "success", "failures": None, "message": "ok", "compiled_code": ""}]}
    manifest = {"nodes": {"model.m.a": {"name": "a", "resource_type": "model", "original_file_path": "a.sql"},
                          "test.m.t": {"name": "t", "resource_type": "test", "attached_node": None,
                                       "depends_on": {"nodes": ["model.m.a", "model.m.b"]}}}}
    runs = spark.createDataFrame([("r1", json.dumps(results), json.dumps(manifest)),
                                  ("r2", None, None), ("r3", '{"results": [', None),
                                  ("r4", json.dumps({"results": []}), "not json")], schemas.RUN_ARTIFACTS)
    fails = {r.unique_id: r for r in R.run_failures(runs).collect()}
    assert sorted(fails) == ["model.m.a", "test.m.t"]
    assert fails["model.m.a"].status == "error" and fails["model.m.a"].code_cut == 10
    assert len(fails["model.m.a"].compiled_code) == 6000
    assert fails["test.m.t"].subject == "model.m.a" and fails["model.m.a"].subject is None
    summary = {r.run_id: (r.n_failures, r.n_warnings, r.outcome) for r in R.run_summary(runs).collect()}
    assert summary == {"r1": (2, 1, "failures_found"), "r2": (0, 0, "no_run_results"),
                       "r3": (0, 0, "no_run_results"), "r4": (0, 0, "clean")}


def test_trace_summary(spark):
    ev = [("t1", "2026-01-01T00:00:00Z", "run_start", "Q?", None, None, None, None, None, None),
          ("t1", "2026-01-01T00:00:05Z", "turn", None, 1, 10, 2, [{"name": "run_sql"}, {"name": "x"}], None, None),
          ("t1", "2026-01-01T00:00:05Z", "turn", None, 1, 10, 2, [{"name": "run_sql"}, {"name": "x"}], None, None),
          ("t1", "2026-01-01T00:00:09Z", "turn", None, 2, 5, 1, [{"name": "run_sql"}], None, None),
          ("t1", "2026-01-01T00:00:10Z", "run_end", None, None, None, None, None, "answered", 9.5),
          ("t2", "2026-01-01T00:00:00Z", "run_start", "R?", None, None, None, None, None, None)]
    rows = {r.trace_id: r for r in R.trace_summary(spark.createDataFrame(ev, schemas.TRACE_EVENTS)).collect()}
    t1 = rows["t1"]
    assert (t1.question, t1.stop, t1.elapsed_s, t1.input_tokens, t1.output_tokens, t1.n_turns, t1.sql_calls) == \
        ("Q?", "answered", 9.5, 15, 3, 2, 2)
    assert rows["t2"].stop is None and rows["t2"].n_turns == 0
