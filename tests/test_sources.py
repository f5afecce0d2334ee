"""Readers: the instrument list kept as CSV reads back exactly as stored."""

import pytest

from pricewell import schemas
from pricewell.sources import read_instruments_csv, read_table


@pytest.mark.parametrize("sf", ["sf0001", "odd"])
def test_instruments_csv_round_trip(spark, request, tmp_path, sf):
    inst = read_table(spark, request.getfixturevalue(sf), "instruments")
    path = str(tmp_path / "instruments_csv")
    # Padded names keep their spaces, and empty strings stay apart from NULLs
    # (an unquoted empty cell).
    (inst.write.option("header", "true").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_instruments_csv(spark, path)
    assert back.schema == schemas.INSTRUMENTS
    assert back.exceptAll(inst).count() == 0 and inst.exceptAll(back).count() == 0
