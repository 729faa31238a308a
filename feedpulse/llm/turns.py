"""Conversations cut into blocks of turns, so that one of any length is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 1_000  # turn numbers in a block
NULLS_FIRST = -(2**63)


def turn_order():
    """The number that orders a conversation's rows; rows without one come first."""
    return F.coalesce(F.col("turn").cast("long"), F.lit(NULLS_FIRST))


def turn_block():
    """The block of a row's ``at``."""
    return F.floor(F.col("at") / BLOCK_TURNS)


def turn_blocks(rows: DataFrame, fields: list[str]) -> DataFrame:
    """``conv_id``, ``block`` and ``turns``, an array of structs of ``fields``, sorted by them.

    ``rows`` has ``at``, its :func:`turn_order`, which must be the first field. Blocks hold the
    turns of ``BLOCK_TURNS`` successive numbers, and their own numbers ascend with time."""
    turns = F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    return rows.groupBy("conv_id", turn_block().alias("block")).agg(turns)
