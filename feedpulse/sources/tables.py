"""Readers for the event tables and the stored mart, batch and streaming.

Tables are read with their declared schema, never an inferred one. Before reading, the file
footer's schema is checked: a missing column, or one whose stored type cannot become the
declared type, fails the job instead of turning silently into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources.schemas import FEED_SCHEMA, MART_SCHEMA, MESSAGE_SCHEMA


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


# Stored types that the Parquet reader widens to the declared type on its own.
_WIDENS_TO = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType()),
}

# Stored types that can be cast to the declared type (checked before reading).
_CASTABLE = {
    T.TimestampType(): (T.TimestampNTZType(), T.DateType(), T.StringType()),
    T.DateType(): (T.TimestampType(), T.TimestampNTZType(), T.StringType()),
    T.LongType(): (T.DecimalType, T.StringType(), T.DoubleType()),
    T.IntegerType(): (T.LongType(), T.DecimalType, T.StringType(), T.DoubleType()),
    T.StringType(): (T.IntegerType(), T.LongType()),
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-file Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _castable(stored: T.DataType, declared: T.DataType) -> bool:
    for candidate in _CASTABLE.get(declared, ()):
        if isinstance(candidate, type):
            if isinstance(stored, candidate):
                return True
        elif stored == candidate:
            return True
    return False


def check_schema(stored: T.StructType, declared: T.StructType, source: str) -> bool:
    """Raise :class:`SchemaMismatch` unless ``stored`` can serve ``declared``.

    Returns True when every declared column is stored with the declared type or one the
    reader widens by itself, so the declared schema can be handed to the reader directly.
    """
    by_name = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise SchemaMismatch(f"{source}: missing column(s) {', '.join(missing)}")
    direct = True
    for field in declared.fields:
        have = by_name[field.name]
        if have == field.dataType or have in _WIDENS_TO.get(field.dataType, ()):
            continue
        if _castable(have, field.dataType):
            direct = False
            continue
        raise SchemaMismatch(
            f"{source}: column {field.name} is {have.simpleString()}, "
            f"cannot become {field.dataType.simpleString()}"
        )
    return direct


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns of any DataFrame (Parquet, JDBC, a catalog table), cast to
    the declared types, in declared order. Values that cannot be cast fail the job under ANSI
    mode, and so does a fraction in a column of whole numbers."""
    check_schema(df.schema, schema, source)
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name)
        stored = df.schema[field.name].dataType
        if isinstance(field.dataType, T.IntegralType) and isinstance(stored, T.FractionalType):
            fraction = F.raise_error(F.lit(f"{source}: column {field.name} holds a fraction"))
            col = F.when(col.isNull() | (col % 1 == 0), col.cast(field.dataType)).otherwise(fraction)
        elif stored != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, checked against the stored one."""
    stored = spark.read.parquet(path).schema
    if check_schema(stored, schema, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return conform(spark.read.parquet(path), schema, path)


def read_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed actions in the declared feed schema; nothing filtered or cleaned."""
    return read_table(spark, path, FEED_SCHEMA)


def read_message_actions(spark: SparkSession, path: str) -> DataFrame:
    """Raw message events in the declared message schema; nothing filtered or cleaned."""
    return read_table(spark, path, MESSAGE_SCHEMA)


def read_stored_mart(spark: SparkSession, path: str) -> DataFrame:
    """A mart stored as plain Parquet (no partition folders), in declared column order."""
    return read_table(spark, path, MART_SCHEMA)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source watches folders. A single-file table is watched through a glob that
    matches exactly that file name.
    """
    if not _is_file(spark, path):
        return path
    head, name = path[:-1], path[-1]
    for ch in "[]{}*?\\":
        head = head.replace(ch, "\\" + ch)
    return f"{head}[{name}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (a folder that grows by files, or one file) as a stream with a
    declared schema, checked against the stored one, so the folder must hold a file already. Files
    are taken oldest first."""
    stored = spark.read.parquet(path).schema
    direct = check_schema(stored, schema, path)
    reader = spark.readStream.schema(schema if direct else stored).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(stream_source_path(spark, path))
    return rows if direct else conform(rows, schema, path)
