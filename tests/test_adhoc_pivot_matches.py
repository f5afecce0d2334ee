"""Ad-hoc SQL capping, the rebased matrix against a direct pandas pivot, and
regex match offsets against Python's own matcher."""

import re

import pandas as pd
import pytest
from hypothesis import strategies as st
from pricewell.plans import jobs, nightly
from pricewell.sources.tables import read_table


@pytest.fixture(scope="module")
def inst(spark, sf0001):
    return read_table(spark, sf0001, "instruments")


@pytest.mark.parametrize("cap_offset,truncated", [(1, False), (0, False), (-1, True)])
def test_adhoc_truncation_is_exact(spark, inst, cap_offset, truncated):
    n = inst.count()
    out = nightly.adhoc_sql(spark, {"instruments": inst}, "select ticker from instruments", n + cap_offset)
    rows = out.collect()
    assert len(rows) == min(n, n + cap_offset)
    assert {r.truncated for r in rows} == {truncated}


@pytest.mark.parametrize("sql", [
    "drop table instruments",
    "select 1; select 2",
    "with x as (select 1 as a) insert into instruments select * from x",
])
def test_adhoc_rejects_anything_but_one_query(spark, inst, sql):
    with pytest.raises(Exception):
        nightly.adhoc_sql(spark, {"instruments": inst}, sql).collect()


@pytest.mark.parametrize("sf", ["sf0001", "odd"])
def test_rebased_pivot_matches_pandas(spark, request, sf):
    data_dir = request.getfixturevalue(sf)
    hist = jobs.price_history(spark, data_dir, only_flagged=True).toPandas()
    got = jobs.rebased_pivot(spark, data_dir, sorted(set(hist.ticker))).toPandas().set_index("trade_date").sort_index()
    cells = {r["trade_date"]: r["rebased"] for r in jobs.rebased_pivot(spark, data_dir).collect()}
    matrix = pd.DataFrame.from_dict(cells, orient="index").reindex(index=got.index, columns=got.columns)
    pd.testing.assert_frame_equal(got, matrix, check_names=False)
    wide = hist.pivot_table(index="trade_date", columns="ticker", values="close_price", aggfunc="mean").sort_index()
    expected = wide / wide.iloc[0] * 100
    assert list(got.columns) == sorted(expected.columns)
    assert list(got.index) == list(expected.index)
    pd.testing.assert_frame_equal(got[sorted(expected.columns)], expected[sorted(expected.columns)],
                                  check_names=False, check_dtype=False, rtol=1e-12)


def test_adhoc_accepts_comments_and_semicolons_in_strings(spark, inst):
    out = nightly.adhoc_sql(spark, {"instruments": inst}, "select ';' as mark -- the only row").collect()
    assert [r.mark for r in out] == [";"]


# Texts are made up for the test: digits, dashes, quotes and non-ASCII letters.
TEXTS = st.text(alphabet="ab 12-3'\\é\u2014.,$%\n", max_size=60)
# Java patterns carry (?U), as the library's do, to get Python's Unicode classes.
PATTERNS = [r"(?U)\d+", r"(?U)[-+]?\$?\d[\d,]*(?:\.\d+)?%?", r"(?U)'\w", r"\\", r"é+"]
