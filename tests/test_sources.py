"""Declared schemas: tables are read with them, and incompatible tables fail loudly."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from feedpulse.sources import FEED_SCHEMA, MESSAGE_SCHEMA, SchemaMismatch, conform, read_table, stream_table


def test_scan_keeps_every_row_and_declared_types(spark, data_root):
    df = read_table(spark, f"{data_root}/odd/feed_actions.parquet", FEED_SCHEMA)
    assert df.schema == FEED_SCHEMA
    raw = spark.read.parquet(f"{data_root}/odd/feed_actions.parquet")
    assert df.count() == raw.count()


def test_missing_column_fails(spark, scratch):
    spark.createDataFrame([(1, 2)], "user_id long, receiver_id long").write.parquet(scratch)
    with pytest.raises(SchemaMismatch, match="time"):
        read_table(spark, scratch, MESSAGE_SCHEMA)


def test_incompatible_type_fails(spark, scratch):
    spark.createDataFrame(
        [(True, 1, 2, True)], "time boolean, user_id long, receiver_id long, received_at boolean"
    ).write.parquet(scratch)
    with pytest.raises(SchemaMismatch, match="time"):
        read_table(spark, scratch, MESSAGE_SCHEMA)


def test_streams_check_the_stored_columns(spark, scratch):
    spark.createDataFrame([(1, 2)], "user_id long, receiver_id long").write.parquet(scratch)
    with pytest.raises(SchemaMismatch, match="time"):
        stream_table(spark, scratch, MESSAGE_SCHEMA)


def test_whole_number_columns_take_no_fractions(spark):
    numbers = lambda *values: spark.createDataFrame([(v,) for v in values], "user_id double")
    schema = T.StructType([T.StructField("user_id", T.LongType())])
    assert [r[0] for r in conform(numbers(3.0, None), schema).collect()] == [3, None]
    with pytest.raises(Exception, match="holds a fraction"):
        conform(numbers(3.5), schema).collect()


def test_conform_casts_compatible_types(spark):
    df = spark.createDataFrame(
        [("2025-11-03 00:00:00", 1, 2, "2025-11-03 00:00:01")],
        "time string, user_id int, receiver_id int, received_at string",
    )
    out = conform(df, MESSAGE_SCHEMA)
    assert out.schema == MESSAGE_SCHEMA
    assert out.first().user_id == 1
