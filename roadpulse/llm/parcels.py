"""Shuffle small per-word records in compressed batches instead of one Spark row per record.

Records are stored in NumPy structured arrays, with the destination in the ``bucket`` field. A batch (parcel) is a row
holding one sender's records for one address, which is the shuffle key. With more buckets than ``fan_out``, batches
would be too small, so the shuffle runs in multiple stages over successively narrower bucket ranges, as in a radix sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from roadpulse.llm.arrays import run_start_mask
from roadpulse.llm.tasks import group_into_balanced_tasks

PARCEL_SCHEMA = "address long, sender long, kind int, records int, payload binary"

# Bytes of input text per bucket or block: at most about two million words.
BLOCK_BYTES = 4 << 20
FAN_OUT = 1024


def bucket_count(total_bytes: int, block_bytes: int) -> int:
    return max(1, -(-total_bytes // block_bytes))


@dataclass(frozen=True)
class BucketRouter:
    """Routes records to a fixed number of buckets. ``kinds`` lists the supported record dtypes."""

    buckets: int
    kinds: tuple[np.dtype, ...]
    fan_out: int = FAN_OUT

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to buckets using their high bits."""
        return (hashes >> 32) * self.buckets >> 32

    def pack(self, kind: np.dtype, sender: int, **fields: np.ndarray | int) -> pa.Table:
        """Pack the fields into compressed record batches. ``sender`` is any integer that is mostly unique per call."""
        records = np.empty(len(fields["bucket"]), kind)
        for name in kind.names:
            records[name] = fields[name]
        return self._pack(records, sender, self._strides()[0])

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Run the shuffle stages and group the batches by ``address``, which by then equals their bucket."""
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            batches = self._forward(batches, stride, next_stride)
        return group_into_balanced_tasks(batches, "address", self.buckets)

    def unpack(self, kind: np.dtype, batches: pa.Table) -> np.ndarray:
        batches = batches.filter(pc.equal(batches["kind"], self.kinds.index(kind)))
        codec = pa.Codec("zstd")
        byte_planes = [np.empty((kind.itemsize, 0), np.uint8)]
        for count, payload in zip(
            batches["records"].to_pylist(), batches["payload"].to_pylist()
        ):
            byte_planes.append(
                np.frombuffer(
                    codec.decompress(payload, count * kind.itemsize), np.uint8
                ).reshape(-1, count)
            )
        return (
            np.concatenate([np.ascontiguousarray(chunk.T) for chunk in byte_planes])
            .view(kind)
            .ravel()
        )

    def _strides(self) -> list[int]:
        """Return the number of buckets per address at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _pack(self, records: np.ndarray, sender: int, stride: int) -> pa.Table:
        addresses = records["bucket"] // stride
        order = np.argsort((addresses % self.fan_out).astype(np.uint16), kind="stable")
        addresses = addresses[order]
        record_bytes = (
            records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        )
        bounds = np.append(np.flatnonzero(run_start_mask(addresses)), len(order))
        # Transpose the records into byte planes so that zeros and repeated values compress well.
        codec = pa.Codec("zstd", 1)
        payloads = [
            codec.compress(record_bytes[start:end].T.copy(), asbytes=True)
            for start, end in zip(bounds, bounds[1:])
        ]
        columns = {
            "address": pa.array(addresses[bounds[:-1]], pa.int64()),
            "sender": pa.array([sender] * len(payloads), pa.int64()),
            "kind": pa.array(
                [self.kinds.index(records.dtype)] * len(payloads), pa.int32()
            ),
            "records": pa.array(np.diff(bounds), pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
        return pa.table(columns)

    def _forward(self, batches: DataFrame, stride: int, next_stride: int) -> DataFrame:
        """Repack batches for the next stage. Each address gets one salt value per bucket to keep groups bucket-sized."""

        def repack(group: pa.Table) -> pa.Table:
            sender = pc.min(group["sender"]).as_py()
            return pa.concat_tables(
                self._pack(self.unpack(kind, group), sender, next_stride)
                for kind in self.kinds
            )

        salt = pmod(xxhash64("sender", lit(stride)), lit(stride))
        return (
            batches.withColumn("lane", salt)
            .groupBy("address", "lane")
            .applyInArrow(repack, PARCEL_SCHEMA)
        )
