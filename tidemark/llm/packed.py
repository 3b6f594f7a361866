"""Shuffles of many small numbers as a few packed rows.

A corpus has billions of shingles. One Spark row for each would cost several
times its bytes, so tasks deal their numbers into one bucket for each shuffle
partition and send one row of arrays per bucket. Buckets are ranges of uniform
hashes, so they're even whatever the data hold. The numbers' first
bytes come together, then their second ones and so on, so that the shuffle's
compression finds what neighbours have in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers that a task gathers before it sends them.
FLUSH = 1_000_000


@dataclass(frozen=True)
class Packed:
    """Arrays of unsigned 64-bit numbers by name, with the bytes that each number needs."""

    widths: dict[str, int]
    buckets: int

    def schema(self) -> str:
        return ", ".join(["bucket int", *(f"`{k}` binary" for k in self.widths)])

    def dealt(self, parts: Iterable[dict[str, np.ndarray]], by: str) -> Iterator[pa.RecordBatch]:
        """Rows (bucket, one binary per array) with the numbers of ``parts``, dealt by the top of array ``by``."""
        held: list[dict[str, np.ndarray]] = []
        shift = np.uint64(8 * self.widths[by] - 32)

        def sent() -> pa.RecordBatch:
            bucket = np.concatenate([h[by] for h in held]) >> shift
            bucket = (bucket * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            columns = {"bucket": pa.array(names, pa.int32())}
            for k, width in self.widths.items():
                values = np.concatenate([h[k] for h in held])[order]
                planes = values.view(np.uint8).reshape(-1, 8)[:, :width]
                raw = b"".join(planes[a:b].T.tobytes() for a, b in zip(starts, [*starts[1:], len(order)]))
                offsets = np.append(starts, len(order)).astype(np.int32) * width
                columns[k] = pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])
            return pa.record_batch(columns)

        n = 0
        for part in parts:
            held.append(part)
            n += len(part[by])
            if n >= FLUSH:
                yield sent()
                held, n = [], 0
        if n:
            yield sent()

    def gathered(self, frame: DataFrame, work: Callable[[dict[str, np.ndarray]], Iterator[pa.RecordBatch]],
                 schema: str) -> DataFrame:
        """``work`` on the arrays of each bucket."""
        def values(pieces: list[pa.Array], width: int) -> np.ndarray:
            raw = [np.frombuffer(x.as_buffer(), np.uint8) for piece in pieces for x in piece]
            out = np.zeros((sum(map(len, raw)) // width, 8), np.uint8)
            at = 0
            for x in raw:
                out[at:at + len(x) // width, :width] = x.reshape(width, -1).T
                at += len(x) // width
            return out.reshape(-1).view(np.uint64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [batch for batch in batches if batch.num_rows]
            if held:
                arrays = {k: values([batch.column(k) for batch in held], width) for k, width in self.widths.items()}
                held.clear()
                yield from work(arrays)

        return frame.repartitionById(self.buckets, "bucket").mapInArrow(run, schema)
