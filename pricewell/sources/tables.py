"""Parquet and CSV readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    The schema is given to the reader, so Spark never samples the files and
    only the columns a query uses are read from Parquet.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_instruments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an instrument list kept as CSV with a header line.

    The six columns are typed by the declared schema; the two flags are booleans.
    """
    return (spark.read.schema(schemas.INSTRUMENTS)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .csv(path))
