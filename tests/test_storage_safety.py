"""Stored tables keep their rows whatever the session's overwrite mode, and survive an interrupted merge."""

from __future__ import annotations

import json
import os
import shutil
from pathlib import Path

import pytest

from pricewell.operators import prices as P
from pricewell.operators import runlogs
from pricewell.plans import jobs, storage
from pricewell.session import checkpoint_root
from tests.test_prices_and_series import loads_df


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(params=["static", "dynamic"], autouse=True)
def overwrite_mode(spark, request):
    """Spark's default is static; either must give the same tables."""
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, request.param)
    yield
    spark.conf.unset(key)


def test_a_merge_keeps_the_partitions_it_does_not_touch(spark, tmp_path):
    path = str(tmp_path / "raw")
    storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", d, 10.0, 0) for d in (0, 31, 62)] + [("BBBBB", 31, 5.0, 0)]))
    storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", 31, 11.0, 5)]))
    closes = sorted((r.ticker, r.close) for r in storage.read_raw_table(spark, path).collect())
    assert closes == [("AAAAA", 10.0), ("AAAAA", 10.0), ("AAAAA", 11.0), ("BBBBB", 5.0)]


def test_a_rebuild_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "fact")
    for days in ((0, 31, 62), (31,)):
        storage.write_by_month(P.price_fact(P.prices_stage(loads_df(spark, [("AAAAA", d, 10.0, 0) for d in days]))), path)
    assert storage.stored_months(spark, path) == ["2026-02"]


def test_an_interrupted_merge_is_completed_by_the_next_one(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "raw")
    storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", d, 10.0, 0) for d in (0, 1)]), buckets=8)

    def crash(df, target, *args, **kwargs):
        shutil.rmtree(os.path.join(target, "trade_month=2026-01"))
        raise RuntimeError("lost between deleting old files and moving new ones in")
    with monkeypatch.context() as m:
        m.setattr(storage, "write_by_month", crash)
        with pytest.raises(RuntimeError):
            storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", 1, 11.0, 5)]))
    assert storage.read_raw_table(spark, path).count() == 0
    storage.upsert_raw_table(spark, path, loads_df(spark, [("BBBBB", 40, 7.0, 0)]))
    assert sorted(r.close for r in storage.read_raw_table(spark, path).collect()) == [7.0, 10.0, 11.0]
    assert storage.stored_buckets(spark, path) == 8
    assert storage.finish_merges(spark, path) == 0


def test_an_empty_feed_gives_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "raw")
    result = storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", 0, 1.0, 0)]).where("false"))
    assert result.rows_upserted == 0 and storage.read_raw_table(spark, path).count() == 0


def test_upserts_that_another_run_added_are_merged_once_and_kept(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "raw")
    storage.add_upsert(path, loads_df(spark, [("AAAAA", 0, 10.0, 5)]))
    monkeypatch.setattr(storage, "_added_here", set())
    storage.upsert_raw_table(spark, path, loads_df(spark, [("AAAAA", 0, 11.0, 1), ("BBBBB", 0, 5.0, 1)]))
    assert sorted(r.close for r in storage.read_raw_table(spark, path).collect()) == [5.0, 11.0]
    assert storage.merge_added_upserts(spark, path) == 0 and len(list(Path(path).glob("_upsert-*"))) == 1


def test_long_strings_and_leading_newlines_are_valid_run_logs(spark):
    results = "\n" + json.dumps({"results": [{"unique_id": "m.a", "status": "error", "failures": 1, "message": "x" * 25_000_000}]})
    runs = spark.createDataFrame([("r1", results, "{}"), ("r2", "[1]", None), ("r3", '{"results": [', None)],
                                 "run_id string, results_json string, manifest_json string")
    assert [(r.run_id, r.unique_id) for r in runlogs.run_failures(runs).select("run_id", "unique_id").collect()] == [("r1", "m.a")]


def test_jobs_that_compare_with_a_fact_leave_only_their_result(spark, sf0001):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {f.name for f in folder.iterdir()}
    assert jobs.late_correction_audit(spark, sf0001).count() > 0
    left = {f.name for f in folder.iterdir()} - before
    assert len(left) == 1 and next(iter(left)).startswith("pricewell-late-corrections-")


def test_the_ingest_log_adds_up_to_the_loaded_table(spark, odd):
    nights = jobs.ingest_log(spark, odd).orderBy("landing_date").collect()
    assert nights[-1].table_rows == sum(n.inserted for n in nights) == jobs.feed_ingest_batch(spark, odd).count()
