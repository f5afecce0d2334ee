"""Shape of the physical plans: shared windows, no Python evaluation, pushdown."""

import re

import pytest

from pricewell.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_returns_need_one_shuffle_on_ticker(spark, sf001):
    plan = plan_text(jobs.daily_returns(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2, exchanges
    assert any(e.startswith("ticker#") and "trade_date" not in e for e in exchanges)
    assert "WindowGroupLimit" in plan


def test_latest_and_volatility_reuse_the_ticker_partitioning(spark, sf001):
    plan = plan_text(jobs.momentum(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


@pytest.mark.parametrize("name", ["momentum", "portfolio_bias", "claim_failures", "sector_index_aligned",
                                  "run_failures", "answers_grade", "feed_ingest_batch"])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ticker_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.drawdown_history(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker", plan)


def test_projection_is_pruned(spark, sf001):
    plan = plan_text(jobs.bars_rejected(spark, sf001))
    scan = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert scan.startswith("struct<ticker:string,close:string>"), scan


STAGING = r"WindowGroupLimit \[ticker#\d+, trade_date#\d+\], .*, Partial"


@pytest.mark.parametrize("name", ["quality_report", "headline_metrics", "table_profile", "ticker_board"])
def test_many_output_jobs_stage_the_loads_once(spark, sf001, monkeypatch, name):
    """The de-duplicating shuffle of the loads (a map-side group limit on
    ticker and date, then an exchange) runs once, when the staged rows are
    written; the checks and marts read the written rows and the kept returns."""
    from pricewell.plans import storage
    plans = {}
    real = storage.materialise

    def spy(df, label="stage"):
        plans[label] = plan_text(df)
        return real(df, label)

    monkeypatch.setattr(storage, "materialise", spy)
    getattr(jobs, name)(spark, sf001).collect()
    assert len(re.findall(STAGING, plans["staged"])) == 1
    results = [p for label, p in plans.items() if label not in ("staged", "fact-merge", "raw-merge")]
    assert len(results) == 1
    assert "InMemoryTableScan" in results[0]
    assert not re.search(STAGING, results[0])


def test_portfolio_bias_removes_repeated_loads_before_it_joins_on_ticker(spark, sf0001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    try:
        plan = jobs.portfolio_bias(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(key)
    lines = plan.split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [k for k, line in enumerate(lines) if "price_loads" in line or "ingested_at" in line and "Relation" in line]
    assert scans
    for k in scans:
        above, at = [], depth(lines[k])
        for line in reversed(lines[:k]):
            if depth(line) < at:
                at = depth(line)
                above.append(line)
        steps = [kind for line in above for kind in ("Join", "Window") if re.search(rf"(^|[ :+-]){kind} ", line)]
        assert steps[0] == "Window", above
