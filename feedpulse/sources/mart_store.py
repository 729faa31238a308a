"""The stored daily mart: a Parquet table partitioned by ``event_date``.

Rebuilding a day replaces that day's partition as a whole (dynamic partition overwrite), so a
rerun or a backfill changes nothing it should not; appending is kept for loaders that only
ever add rows.

A replaced day may have no rows left. Its partition then holds one empty marker row, which
readers skip: Spark replaces a partition only by writing to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.schemas import MART_COLUMNS, MART_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def create_mart_table(spark: SparkSession, path: str) -> None:
    """Create an empty mart table at ``path`` unless one is there already."""
    if _exists(spark, path):
        return
    (
        spark.createDataFrame([], MART_SCHEMA)
        .write.mode("ignore")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart with its declared schema and column order.

    ``event_date`` comes from the partition folders; filters on it prune whole days.
    """
    stored = spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_COLUMNS)
    return stored.where(F.col("dimension").isNotNull())


def _by_day(rows: DataFrame) -> DataFrame:
    # A day of mart rows is small: one task per day writes one file per partition.
    return rows.select(*MART_COLUMNS).repartition("event_date")


def overwrite_mart_days(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the partitions of every day present in ``rows``; other days stay as stored."""
    create_mart_table(spark, path)
    (
        _by_day(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def replace_mart_days(
    spark: SparkSession, rows: DataFrame, path: str, first: date, last: date
) -> None:
    """Make ``rows`` all that the store holds for the days from ``first`` to ``last``. Stored
    days of that range without new rows are emptied; other days stay as stored."""
    create_mart_table(spark, path)
    ensure_checkpoint_dir(spark)
    rows = rows.select(*MART_COLUMNS).checkpoint()
    in_range = F.col("event_date").between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))
    emptied = (
        read_mart(spark, path).where(in_range).select("event_date").distinct()
        .join(rows.select("event_date").distinct(), "event_date", "left_anti")
    )
    markers = emptied.select(
        *[(F.col(f.name) if f.name == "event_date" else F.lit(None)).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields]
    ).checkpoint()
    overwrite_mart_days(spark, rows.where(in_range).unionByName(markers), path)


def append_mart_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the mart, replacing nothing (a repeated load repeats rows)."""
    create_mart_table(spark, path)
    _by_day(rows).write.mode("append").partitionBy("event_date").parquet(path)


def quarantine_mart_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the quarantine table at ``path``; rows that it holds already stay single."""
    create_mart_table(spark, path)
    ensure_checkpoint_dir(spark)
    days = rows.select("event_date").distinct()
    held = read_mart(spark, path).join(days, "event_date", "left_semi")
    overwrite_mart_days(spark, rows.unionByName(held).distinct().checkpoint(), path)
