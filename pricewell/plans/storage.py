"""Parquet tables partitioned by trade month and ticker bucket, upserted by
rewriting only the partitions a batch touches.

A table's rows of one month are split into a fixed number of buckets by a
hash of the ticker, so a batch that corrects a few tickers over many months
(a vendor file holds one ticker's trailing window; backfills reach back more
than a year) rewrites a few buckets of those months rather than whole months
of every ticker.

Parquet has no MERGE, so a merge reads every row of each touched partition,
writes the merged rows once to a hidden folder inside the table and overwrites
those partitions from it. Other partitions are left as they are. Spark deletes
old files before it moves new ones in, so a crash in between would lose stored
rows; they still lie in the hidden folder, from which the next merge into the
table first completes the interrupted one. Run one writer per table.

Many small upserts in a row would each rewrite most of the table. They can be
added instead: an added upsert is written beside the partitions, counts at
once for whoever reads through ``read_raw_table``, and is merged into the
partitions together with others.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell import schemas
from pricewell.operators.prices import dedupe_batch, trade_month, upsert
from pricewell.session import new_work_dir, path_exists

MONTH = "trade_month"
BUCKET = "ticker_bucket"
PARTITION_COLUMNS = [MONTH, BUCKET]
# Ticker buckets of a new table unless its creator names a number. About one
# per gigabyte that a month holds keeps partitions at a size one task rewrites.
DEFAULT_BUCKETS = 4
# Merged rows wait in folders of this prefix and the table's bucket count, which readers of the table skip.
PENDING, APPLIED = "_merge-", "_applied"
# Added upserts wait in folders of this prefix; those that this run made are listed, so that it can remove them.
ADDED = "_upsert-"
_added_here: set[str] = set()


def ticker_bucket(ticker: Column, buckets: int) -> Column:
    """The partition value of a ticker: ``k-of-n`` with k a stable hash bucket
    in [0, n). Carrying n in the value lets a later writer read the table's
    bucket count from its folder names."""
    k = F.pmod(F.xxhash64(ticker), F.lit(buckets))
    return F.concat(k.cast("string"), F.lit(f"-of-{buckets}"))


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count a stored table was created with, read from the name
    of one bucket folder; None when the table has no partitions yet."""
    months = stored_months(spark, path)
    if not months:
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{MONTH}={months[0]}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(hpath):
        m = re.fullmatch(rf"{BUCKET}=\d+-of-(\d+)", st.getPath().getName())
        if st.isDirectory() and m:
            return int(m.group(1))
    return None


def table_buckets(spark: SparkSession, path: str, new: int = DEFAULT_BUCKETS) -> int:
    """The stored table's bucket count, or ``new`` for one that has no partitions yet."""
    return stored_buckets(spark, path) or new


def with_month(df: DataFrame, buckets: int) -> DataFrame:
    """Adds the partition columns derived from trade_date and ticker."""
    return df.withColumns({MONTH: trade_month(F.col("trade_date")),
                           BUCKET: ticker_bucket(F.col("ticker"), buckets)})


def write_by_month(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, only_touched: bool = False) -> None:
    """Write a table partitioned by trade month and ticker bucket.

    The whole table is replaced, or, with ``only_touched``, the partitions
    that ``df`` has rows in; either holds whatever overwrite mode the session
    is set to. The rebalance hint clusters rows by partition so each task
    writes few files, while adaptive execution splits a partition that is too
    large for one task and merges small ones.
    """
    (with_month(df, buckets).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_touched else "static")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def replace_partitions(merged: DataFrame, path: str, buckets: int) -> None:
    """Replace the partitions of ``merged``, which may read from the same table."""
    spark = merged.sparkSession
    staging = f"{path.rstrip('/')}/{PENDING}{buckets}-{uuid.uuid4().hex}"
    merged.write.parquet(staging)
    write_by_month(spark.read.schema(merged.schema).parquet(staging), path, buckets, only_touched=True)
    remove_own_folder(spark, staging)


def finish_merges(spark: SparkSession, path: str) -> int:
    """Complete merges into the table that were interrupted while replacing partitions.

    A folder of merged rows that was written whole is applied again and then
    marked as applied; it is left in place, since this run did not make it.
    Returns the number of merges completed.
    """
    folders = unapplied_folders(spark, path, PENDING)
    for folder in folders:
        buckets = int(folder.rsplit("/", 1)[1].split("-")[1])
        write_by_month(spark.read.parquet(folder), path, buckets, only_touched=True)
        mark_applied(spark, folder)
    return len(folders)


def unapplied_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The table's hidden folders of ``prefix`` that were written whole and not applied yet."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in (fs.listStatus(root) if fs.exists(root) else [])]
    inside = lambda folder, name: fs.exists(jvm.org.apache.hadoop.fs.Path(folder, name))
    return [f.toString() for f in folders
            if f.getName().startswith(prefix) and inside(f, "_SUCCESS") and not inside(f, APPLIED)]


def mark_applied(spark: SparkSession, folder: str) -> None:
    """Note in a hidden folder that the table's partitions hold its rows."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, APPLIED)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


Partition = tuple[str, str]


def partition_filter(parts: list[Partition]) -> Column:
    """A predicate on the partition columns selecting exactly ``parts``, one
    term per month, which Spark evaluates against the folder names."""
    by_month: dict[str, list[str]] = {}
    for month, bucket in parts:
        by_month.setdefault(month, []).append(bucket)
    cond = F.lit(False)
    for month, buckets in sorted(by_month.items()):
        cond = cond | ((F.col(MONTH) == F.lit(month)) & F.col(BUCKET).isin(sorted(buckets)))
    return cond


def read_by_month(spark: SparkSession, path: str, schema: T.StructType,
                  months: list[str] | None = None, parts: list[Partition] | None = None) -> DataFrame:
    """Read a partitioned table with its partition columns; with ``months`` or
    ``parts`` (month, bucket) only those partitions are read."""
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH, T.StringType()),
                                               T.StructField(BUCKET, T.StringType())])
    df = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    if months is not None:
        df = df.filter(F.col(MONTH).isin(months))
    if parts is not None:
        df = df.filter(partition_filter(parts))
    return df


def touched_partitions(df: DataFrame, buckets: int) -> list[Partition]:
    """The distinct (month, bucket) partitions of a batch. Bounded by the
    calendar times the bucket count, not by the number of rows, so the list is
    safe to bring to the driver."""
    rows = (df.select(trade_month(F.col("trade_date")).alias("m"),
                      ticker_bucket(F.col("ticker"), buckets).alias("b"))
            .distinct().collect())
    return sorted((r["m"], r["b"]) for r in rows if r["m"] is not None)


def materialise(df: DataFrame, label: str = "stage") -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and read it back, cutting the lineage to the files it came from.

    Unlike an eager ``checkpoint()``, the plan is computed a single time.
    Returns the re-read DataFrame and the folder, which the caller removes
    with :func:`remove_own_folder` once it is no longer read.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself under the checkpoint folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stored_months(spark: SparkSession, path: str) -> list[str]:
    """The trade months a month-partitioned table holds, oldest first, read
    from its partition folder names (one per calendar month, so the list is
    bounded by the calendar, not by the rows)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{MONTH}="
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n[len(prefix):] for n in names
                  if n.startswith(prefix) and re.fullmatch(r"\d{4}-\d{2}", n[len(prefix):]))


def newest_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest stored month of a month-partitioned table.

    The newest trade date of the table lies in that month, so a maximum over
    these rows reads one partition instead of the whole table.
    """
    months = stored_months(spark, path)
    return read_by_month(spark, path, schema, months[-1:]).drop(*PARTITION_COLUMNS)


@dataclass
class UpsertResult:
    """What an upsert did: rows in the batch after de-duplication, months and
    (month, bucket) partitions rewritten."""

    rows_upserted: int
    months_rewritten: int
    created: bool
    partitions_rewritten: int = 0


def upsert_raw_table(spark: SparkSession, path: str, batch: DataFrame,
                     batch_always_wins: bool = True, buckets: int = DEFAULT_BUCKETS) -> UpsertResult:
    """Create the raw table if absent, else upsert a batch on (ticker, trade_date).

    The batch is de-duplicated first (newest ``ingested_at`` wins) and kept
    for the length of the upsert. Only the (month, bucket) partitions that the
    batch touches are read and rewritten. ``buckets`` sets the bucket count of a
    new table, whatever the size of its first batch; a stored table keeps its own.
    Upserts added before are merged first.
    """
    finish_merges(spark, path)
    merge_added_upserts(spark, path, buckets)
    return _merge_batch(spark, path, batch, batch_always_wins, buckets)


def _merge_batch(spark: SparkSession, path: str, batch: DataFrame, batch_always_wins: bool, buckets: int) -> UpsertResult:
    deduped = dedupe_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = table_buckets(spark, path, buckets)
        parts = touched_partitions(deduped, n)
        if not parts:
            return UpsertResult(0, 0, False)
        created = not stored_months(spark, path)
        if created:
            write_by_month(deduped, path, n, only_touched=path_exists(spark, path))
        else:
            existing = read_by_month(spark, path, schemas.RAW_PRICES, parts=parts).drop(*PARTITION_COLUMNS)
            replace_partitions(upsert(existing, deduped, batch_always_wins), path, n)
        return UpsertResult(deduped.count(), len({m for m, _ in parts}), created, len(parts))
    finally:
        deduped.unpersist()


def add_upsert(path: str, batch: DataFrame) -> None:
    """Upsert a batch, the newest load of a key winning, without rewriting partitions.

    The cost depends on the batch alone. :func:`read_raw_table` sees its rows as soon as
    they are written; :func:`merge_added_upserts` moves them into the partitions. As the newest
    load wins, neither the order of such upserts nor adding one twice changes the table.
    """
    folder = f"{path.rstrip('/')}/{ADDED}{uuid.uuid4().hex}"
    batch.select(*schemas.RAW_COLUMNS).write.parquet(folder)
    _added_here.add(folder.rsplit("/", 1)[1])


def merge_added_upserts(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """Merge all added upserts into the partitions at once and return their number.

    Folders that another run left behind are marked as applied and stay in place.
    """
    folders = unapplied_folders(spark, path, ADDED)
    if folders:
        finish_merges(spark, path)
        _merge_batch(spark, path, spark.read.schema(schemas.RAW_PRICES).parquet(*folders), False, buckets)
    for folder in folders:
        name = folder.rsplit("/", 1)[1]
        if name in _added_here:
            remove_own_folder(spark, folder)
            _added_here.remove(name)
        else:
            mark_applied(spark, folder)
    return len(folders)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table without its partition columns, added upserts included."""
    table = read_by_month(spark, path, schemas.RAW_PRICES).drop(*PARTITION_COLUMNS)
    folders = unapplied_folders(spark, path, ADDED)
    if not folders:
        return table
    return upsert(table, spark.read.schema(schemas.RAW_PRICES).parquet(*folders), batch_always_wins=False)


def fact_schema() -> T.StructType:
    """Schema of the price fact as stored."""
    staged = [T.StructField("price_key", T.StringType()),
              T.StructField("ticker", T.StringType()),
              T.StructField("trade_date", T.DateType()),
              T.StructField("open_price", T.DoubleType()),
              T.StructField("high_price", T.DoubleType()),
              T.StructField("low_price", T.DoubleType()),
              T.StructField("close_price", T.DoubleType()),
              T.StructField("adj_close_price", T.DoubleType()),
              T.StructField("volume", T.LongType()),
              T.StructField("source", T.StringType()),
              T.StructField("ingested_at", T.TimestampNTZType())]
    return T.StructType(staged)


def read_fact_table(spark: SparkSession, path: str, parts: list[Partition] | None = None) -> DataFrame:
    """The price fact without its partition columns; with ``parts``, only those partitions."""
    return read_by_month(spark, path, fact_schema(), parts=parts).drop(*PARTITION_COLUMNS)
