"""Where the corpus jobs find their tables, and how they keep intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it. The shuffle files behind it
    go as soon as it is written, not when the JVM next collects garbage."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """The id and text of every document with an id; a null text counts as empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def text_key(docs: DataFrame):
    """A hash of a row's text. With the id it tells rows apart that repeat an id."""
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))
