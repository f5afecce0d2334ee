"""The stored series, signal studies and sessions against SQL over whole tables, and against cases worked out by hand."""

import datetime as dt
import os

import numpy as np
import pytest

from pricewell import schemas
from pricewell.operators import sessions
from pricewell.operators.prices import prices_stage
from pricewell.operators.series import daily_returns
from pricewell.plans import profile_store


def load(ticker, day, close, at=0, hour=0):
    """A made-up load of a day counted from 2025-01-01, arriving ``at`` days after the year's end."""
    date = dt.date(2025, 1, 1) + dt.timedelta(days=day)
    return (ticker, date, 1.0, 1.0, 1.0, close, 1.0, 5, "feed", dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=at))


def month_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, files in os.walk(f"{path}/series") for f in files if f.endswith(".parquet")}


def test_a_new_month_is_added_without_touching_others(spark, tmp_path):
    path = str(tmp_path / "profile")
    table = lambda rows: spark.createDataFrame(rows, schemas.PRICE_LOADS)
    profile_store.store_months(table([load("A", 0, None), load("A", 1, 2.0)]), path)
    old = {f: os.stat(f"{path}/period=2025-01/{f}").st_mtime_ns for f in os.listdir(f"{path}/period=2025-01")}
    profile_store.store_months(table([load("B", 40, float("nan"))]), path)
    assert old == {f: os.stat(f"{path}/period=2025-01/{f}").st_mtime_ns for f in os.listdir(f"{path}/period=2025-01")}
    found = {(r["period"], r["column_name"]): r for r in profile_store.column_profile(spark, path).collect()}
    close, everything = found["2025-02", "close"], found["all", "close"]
    assert (close["n_null"], close["n_distinct"], close["p50"]) == (0, 1, None)
    assert (everything["n_rows"], everything["n_null"], everything["n_distinct"], everything["p50"]) == (3, 1, 2, 2.0)
    assert sorted(found["all", "ticker"]["frequent"]) == ["A", "B"]


def test_sessions_part_at_the_gap(spark):
    def trace(name, *times, tokens=None):
        return [(name, f"2026-07-01T{t}Z", "turn", None, 1, tokens, None, [("run_sql",), ("RUN_SQL",)], None, None) for t in times]
    rows = (trace("a", "09:00:00", "11:00:00", tokens=5) + trace("b", "09:10:00") + trace("c", "11:29:59") + trace("d", "11:59:59", tokens=7)
            + trace("e", "23:59:59") + trace("f", "9:00:00") + trace("d", "11:59:59", tokens=7) + trace("g", "25:00:00"))
    rows.append(("h", None, "turn", None, 1, 1, None, None, None, None))
    found = sorted(tuple(r) for r in sessions.question_sessions(spark.createDataFrame(rows, schemas.TRACE_EVENTS)).collect())
    at = lambda *t: dt.datetime(2026, 7, 1, *t)
    assert found == [(at(9), at(11, 29, 59), 3, 10, 0, 4), (at(11, 59, 59), at(11, 59, 59), 1, 7, 0, 1), (at(23, 59, 59), at(23, 59, 59), 1, 0, 0, 1)]
    assert sessions.question_sessions(spark.createDataFrame([], schemas.TRACE_EVENTS)).count() == 0
