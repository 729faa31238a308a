"""SHA-256 of the rows of each group in their order, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], piece: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each group's ``piece`` texts, joined by ``separator``
    in the order of ``order``. A digest depends on all that comes before, so a group's rows pass
    through one task; it reads them as a stream and keeps nothing but the digest's state."""
    kinds = dict(rows.dtypes)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            pieces = batch.column(piece)
            for key, text in zip(zip(*(batch.column(k).to_pylist() for k in keys)), pieces):
                if key != group:
                    if state is not None:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update((text.as_py() or "").encode("utf-8", "replace"))
            if done:
                yield as_batch(done)
        if state is not None:
            yield as_batch([(*group, state.hexdigest())])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*keys, "sha256"])

    sorted_rows = rows.select(*keys, *(c for c in order if c not in keys), piece).repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(digest, ", ".join(f"{k} {kinds[k]}" for k in keys) + ", sha256 string")
