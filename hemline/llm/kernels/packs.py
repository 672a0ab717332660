"""Serialization of fixed-size records into compressed shuffle rows, grouped by destination partition.

A shuffle row costs about twenty bytes and a microsecond, which is too expensive to pay for every word of a corpus.
A pack is a single row holding all of one chunk's records for one destination, at a few bytes per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard

from hemline.llm.kernels.tokens import iter_chunks, run_starts

SCHEMA = "part int, salt int, size int, planes binary"
_REPACK_BATCH_SIZE = 1 << 20
_MIN_BLOCK_SIZE = 256

# Takes the records for a range of buckets and returns equivalent records for the same range.
Combiner = Callable[[np.ndarray, range], np.ndarray]


@dataclass(frozen=True)
class PackLayout:
    """Layout of records that have a ``bucket`` ID below ``buckets`` and additional ``fields``.

    Fields listed in ``rising`` mostly increase in small steps and are delta-encoded. A chunk is split into at most
    ``fan_out`` packs. With more buckets than that, a pack holds a range of buckets and is split in a later shuffle.
    """

    fields: dict[str, str]
    rising: tuple[str, ...]
    buckets: int
    fan_out: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype([("bucket", "<u4"), *self.fields.items()])

    @property
    def widths(self) -> list[int]:
        """Number of buckets per pack in each shuffle stage. The last value is always 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def records(self, bucket: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        records = np.empty(len(bucket), self.dtype)
        for name, values in {"bucket": bucket, **fields}.items():
            records[name] = values
        return records

    def pack(
        self, records: np.ndarray, width: int | None = None, salt: int | None = None
    ) -> pa.RecordBatch:
        """Serialize records into one row per ``width`` buckets, defaulting to the width of the first shuffle stage.

        Record order is preserved within a pack. ``salt`` defaults to an order-independent checksum of each pack.
        """
        partition_ids = (records["bucket"] // (width or self.widths[0])).astype(
            np.int64
        )
        sort_keys = np.sort(partition_ids << 32 | np.arange(len(records)))
        records, partition_ids = records.take(sort_keys & 0xFFFFFFFF), sort_keys >> 32
        starts = np.flatnonzero(run_starts(partition_ids))
        for name in self.rising:
            values = records[name].copy()
            records[name][1:] -= values[:-1]
            records[name][starts] = values[starts]
        raw = records.view(np.uint8).reshape(len(records), records.itemsize)
        offsets = np.append(starts, len(records))
        compressor = zstandard.ZstdCompressor(level=1)
        planes = [
            _compress(compressor, np.ascontiguousarray(raw[start:stop].T))
            for start, stop in pairwise(offsets)
        ]
        salts = (
            np.add.reduceat(records["bucket"] + 1, starts)
            if salt is None
            else np.full(len(starts), salt)
        )
        int_columns = [
            column.astype(np.int32)
            for column in (partition_ids[starts], salts, np.diff(offsets))
        ]
        return pa.record_batch(
            [*int_columns, pa.array(planes, pa.binary())],
            ["part", "salt", "size", "planes"],
        )

    def unpack(self, packs: pa.Table) -> np.ndarray:
        offsets = np.cumsum([0, *packs["size"].to_pylist()])
        records = np.empty(offsets[-1], self.dtype)
        decompressor = zstandard.ZstdDecompressor()
        raw = records.view(np.uint8).reshape(len(records), records.itemsize)
        for (start, stop), compressed in zip(pairwise(offsets), packs["planes"]):
            planes = decompressor.decompress(compressed.as_buffer())
            raw[start:stop] = (
                np.frombuffer(planes, np.uint8).reshape(records.itemsize, -1).T
            )
            for name in self.rising:
                records[name][start:stop] = np.cumsum(
                    records[name][start:stop], dtype=records.dtype[name]
                )
        return records

    def repack(
        self,
        batches: Iterable[pa.RecordBatch],
        width: int,
        combine: Combiner | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Merge packs sorted by ``part`` and ``salt``, then split them into narrower bucket ranges of the same salt."""
        packs = (pack for batch in batches for pack in batch.to_pylist())
        input_width = width * self.fan_out
        for (partition_id, salt), group in groupby(packs, itemgetter("part", "salt")):
            buckets = range(self.buckets)[
                partition_id * input_width : (partition_id + 1) * input_width
            ]
            for chunk in iter_chunks(group, _REPACK_BATCH_SIZE, itemgetter("size")):
                records = self.unpack(pa.Table.from_pylist(chunk))
                yield self.pack(
                    combine(records, buckets) if combine else records, width, salt
                )


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress byte planes, each of which holds one byte position of every record.

    Unless the planes are small, each gets its own zstd block and therefore its own entropy code.
    """
    if planes.shape[1] < _MIN_BLOCK_SIZE:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])
