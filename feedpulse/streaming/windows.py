"""Closing-window aggregation of event streams.

Every row belongs to a time window (a 15-minute bucket or a UTC day) by its event time, and counts
only if it was received before the window's end plus an allowed lateness. A window *closes* when
the stream's arrival clock passes that point; it is then finalized and written. When the input is
exhausted, :meth:`ClosingWindows.finish` closes the rest.

Several collectors write files side by side, so a file can hold rows for windows that have been
written already. Such a window is *amended*: written again with all its rows. The order and the
overlap of files therefore change nothing in the result.

Each micro-batch (``foreachBatch``):

1. aggregates its counted rows into partial aggregates that merge by summing (one row per window
   and user, so distinct counts stay exact), and writes them to the state tables;
2. records the latest arrival per source; the stream's clock is the slowest source's latest one;
3. finalizes the windows that closed since the batch before, and the written ones that got rows.

State doesn't grow with the age of a stream. After every ``MERGE_EVERY`` batches their partial
aggregates are merged into one set, without the windows that closed more than ``keep`` ago. Rows
for those can't be counted any more; they are kept in the ``missed`` table, so none is lost unseen.

Every write replaces a partition, so a micro-batch that Spark replays after a failure rewrites the
same rows. State tables reuse a fixed number of partitions in turn. Their rows carry the number of
the batch that wrote them in ``stamp``, which tells them from what an earlier turn left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import from_micros, ts_literal
from feedpulse.sources.mart_store import _exists

# Partition value of windows closed by finish() rather than by a micro-batch.
FINAL = -1
MERGE_EVERY = 32
KEEP = timedelta(days=3)
# Columns of partial aggregates that add up; the others are their keys.
COUNTS = ("rows", "views", "likes", "messages")


def _overwrite(rows: DataFrame, partition: str, path: str) -> None:
    (
        rows.hint("rebalance", partition)  # splits a partition that is large
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def write_emission(rows: DataFrame, emit_id: int, path: str) -> None:
    """Make ``rows`` all that the table at ``path`` holds of one emission.

    The emission of ``finish`` can be written again with no rows. It always holds one marker row of
    NULLs, which readers skip: Spark replaces a partition only by writing to it.
    """
    if emit_id == FINAL:
        marker = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
        rows = rows.unionByName(rows.sparkSession.range(1).select(*marker))
    _overwrite(rows.withColumn("emit_batch", F.lit(emit_id)), "emit_batch", path)


@dataclass
class SlottedTable:
    """A table of ``slots`` partitions that are written in turn, each by a numbered step."""

    spark: SparkSession
    path: str
    schema: T.StructType
    slots: int

    def write(self, rows: DataFrame, stamp: int) -> None:
        _overwrite(rows.withColumns({"stamp": F.lit(stamp), "slot": F.lit(stamp % self.slots)}), "slot", self.path)

    def read(self, first: int, last: int) -> DataFrame:
        """What the steps ``first`` to ``last`` wrote, with their ``stamp``."""
        schema = T.StructType([*self.schema, T.StructField("stamp", T.IntegerType()), T.StructField("slot", T.IntegerType())])
        if first > last or not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).drop("slot")
        slots = sorted({stamp % self.slots for stamp in range(max(first, last - self.slots + 1), last + 1)})
        rows = self.spark.read.schema(schema).parquet(self.path).where(F.col("slot").isin(slots))
        return rows.where(F.col("stamp").between(first, last)).drop("slot")


@dataclass
class ClosingWindows:
    """Incremental, exactly-once aggregation of windows that are written once closed.

    ``window_start`` maps an input row to the start of its window; ``length`` is the window
    length and ``lateness`` the allowed lateness. ``partials`` turns counted rows (with a
    ``wstart`` column) into named partial aggregates, each keeping ``wstart``. ``finalize``
    turns the partials of windows into output rows. ``input_schema`` is the stream's schema and
    ``sources`` the values of ``source_column`` that tag its input streams. ``keep`` is how long
    after closing a window can still be amended. ``on_emit`` is called with the emission id (the
    output partition value) after each write of windows.
    """

    spark: SparkSession
    state_dir: str
    output_path: str
    window_start: Callable[[], Column]
    length: timedelta
    lateness: timedelta
    partials: Callable[[DataFrame], dict[str, DataFrame]]
    finalize: Callable[[dict[str, DataFrame]], DataFrame]
    input_schema: T.StructType
    sources: tuple[str, ...]
    source_column: str = "kind"
    output_partition: str = "emit_batch"
    keep: timedelta = KEEP
    on_emit: Callable[[int], None] | None = None
    recent: dict[str, SlottedTable] = field(init=False)
    merged: dict[str, SlottedTable] = field(init=False)

    def __post_init__(self) -> None:
        empty = self.spark.createDataFrame([], self.input_schema).withColumn("wstart", self.window_start())
        schemas = {name: df.schema for name, df in self.partials(empty).items()}
        tables = lambda kind, slots: {n: SlottedTable(self.spark, f"{self.state_dir}/{kind}/{n}", s, slots) for n, s in schemas.items()}
        # Two rounds of batches fit: a replayed merge still finds what it merged.
        self.recent, self.merged = tables("recent", 2 * MERGE_EVERY), tables("merged", 2)
        clocks = T.StructType([T.StructField("source", T.StringType()), T.StructField("clock", T.LongType())])
        self.progress = SlottedTable(self.spark, f"{self.state_dir}/progress", clocks, 2)

    @property
    def missed_path(self) -> str:
        """Rows that came in time but were delivered after their window could be amended."""
        return f"{self.state_dir}/missed"

    # -- clock ------------------------------------------------------------------------------

    def _clocks(self, batch_id: int) -> dict[str, int]:
        """Latest arrival per source up to a batch, in microseconds since the epoch."""
        rows = self.progress.read(batch_id, batch_id).collect()
        return {r["source"]: r["clock"] for r in rows if r["clock"] is not None}

    def _last_batch(self) -> int:
        last = self.progress.read(0, 2**31 - 1).agg(F.max("stamp").alias("stamp")).first()["stamp"]
        return -1 if last is None else last

    def _closed_until(self, per_source: dict[str, int]) -> datetime | None:
        """Latest start of a closed window. No source can close a window while another may still
        deliver rows for it."""
        if any(source not in per_source for source in self.sources):
            return None
        return from_micros(min(per_source[source] for source in self.sources)) - self.length - self.lateness

    # -- state ------------------------------------------------------------------------------

    def _state(self, batch_id: int) -> dict[str, DataFrame]:
        """The partial aggregates after a batch."""
        turn = batch_id // MERGE_EVERY
        return {
            name: self.merged[name].read(max(turn, 1), turn).unionByName(recent.read(max(turn, 0) * MERGE_EVERY, batch_id)).drop("stamp")
            for name, recent in self.recent.items()
        }

    def _merge(self, batch_id: int, expired: datetime | None) -> None:
        """Merge what the batches before hold, without the windows that have expired."""
        for name, rows in self._state(batch_id - 1).items():
            if expired is not None:
                rows = rows.where(F.col("wstart") > ts_literal(expired))
            counts = [c for c in rows.columns if c in COUNTS]
            merged = rows.groupBy(*(c for c in rows.columns if c not in counts)).agg(*(F.sum(c).alias(c) for c in counts))
            self.merged[name].write(merged.select(*rows.columns), batch_id // MERGE_EVERY)

    # -- emission ---------------------------------------------------------------------------

    def _emit(self, windows: Column, batch_id: int, emit_id: int) -> None:
        rows = self.finalize({name: rows.where(windows) for name, rows in self._state(batch_id).items()})
        if self.output_partition == "emit_batch":
            write_emission(rows, emit_id, self.output_path)
        else:
            _overwrite(rows, self.output_partition, self.output_path)
        if self.on_emit is not None:
            self.on_emit(emit_id)

    def _reopen(self) -> None:
        """Take back the windows that an earlier ``finish`` closed."""
        if self.output_partition == "emit_batch" and _exists(self.spark, f"{self.output_path}/emit_batch={FINAL}"):
            write_emission(self.finalize(self._state(-1)), FINAL, self.output_path)
            if self.on_emit is not None:
                self.on_emit(FINAL)

    # -- micro-batch ------------------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to replay."""
        before = self._clocks(batch_id - 1)
        written = self._closed_until(before)
        expired = written - self.keep if written else None
        if batch_id and batch_id % MERGE_EVERY == 0:
            self._merge(batch_id, expired)

        start = F.col("wstart")
        until = lambda moment: F.lit(False) if moment is None else start <= ts_literal(moment)
        accepted = int((self.length + self.lateness).total_seconds())
        rows = batch.withColumn("wstart", self.window_start())
        in_time = F.col("received_at") < start + F.expr(f"INTERVAL {accepted} SECONDS")
        rows = rows.withColumn("in_time", F.coalesce(in_time, F.lit(False))).persist()
        try:
            counted = rows.where(F.col("in_time") & ~until(expired)).drop("in_time")
            for name, partial in self.partials(counted).items():
                self.recent[name].write(partial, batch_id)
            amended = F.when(F.col("in_time") & until(written) & ~until(expired), F.unix_micros("wstart"))
            facts = rows.groupBy(F.col(self.source_column).alias("source")).agg(
                F.max(F.unix_micros("received_at")).alias("clock"),
                F.collect_set(amended).alias("amended"),  # no more windows than ``keep`` holds
                F.count_if(F.col("in_time") & until(expired)).alias("missed"),
            ).collect()
            if any(fact["missed"] for fact in facts):
                missed = rows.where(F.col("in_time") & until(expired)).drop("in_time", "wstart")
                _overwrite(missed.withColumn("batch_id", F.lit(batch_id)), "batch_id", self.missed_path)
        finally:
            rows.unpersist()

        now = dict(before)
        for fact in facts:
            if fact["clock"] is not None:
                now[fact["source"]] = max(fact["clock"], before.get(fact["source"], fact["clock"]))
        self.progress.write(self.spark.createDataFrame([*now.items()] or [(None, None)], self.progress.schema), batch_id)
        closed = self._closed_until(now)
        again = sorted({micros for fact in facts for micros in fact["amended"]})
        if closed is not None and (closed != written or again):
            windows = until(closed) & ~until(written)
            if again:
                windows = windows | F.unix_micros("wstart").isin(again)
            self._emit(windows, batch_id, batch_id)

    def finish(self) -> None:
        """The input is exhausted: close every window not closed yet."""
        last = self._last_batch()
        written = self._closed_until(self._clocks(last))
        self._emit(F.lit(True) if written is None else F.col("wstart") > ts_literal(written), last, FINAL)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the streaming query; returns the ``StreamingQuery``."""
        self._reopen()
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
