"""feedpulse: product analytics for a content feed and a messenger, on Spark.

The package turns two event tables (``feed_actions`` and ``message_actions``) into

* a daily activity mart summed by operating system, gender and age,
* morning report figures (DAU, views, likes, CTR, messenger totals and ratios),
* 15-minute alert metrics judged against a rolling interquartile band,

in batch and with Structured Streaming. Every operator is a function from DataFrames to a
DataFrame built from Spark's built-in functions, so Catalyst plans, prunes and pushes filters
down for the whole chain.

Layout:

``sources``    declared schemas, table readers, the mart store and result tables
``functions``  column expressions (time buckets, ratios, rounding, alert text)
``operators``  DataFrame -> DataFrame building blocks (feed, messages, mart, buckets, detector, reports)
``plans``      end-to-end jobs that read a folder of tables and return a result
``streaming``  incremental versions of the bucket metrics, alerts, daily feed series and mart
"""

__version__ = "0.1.0"
