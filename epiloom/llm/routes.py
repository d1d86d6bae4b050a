"""Shuffle fixed-width records between large numbers of tasks in compressed blocks.

With one block per sender and target, blocks would shrink to single records as the data grows.
Each sender therefore writes to at most ``fan_out`` target ranges. When there are more targets than
that, relay tasks collect the blocks for one range from many senders and partition them further.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from epiloom.llm import arrays

# Maps each payload length field to its payload column. Payloads compress better in separate columns.
_PAYLOAD_COLUMNS = {"n_bytes": "text", "n_ordered": "suffix_order"}
BLOCK_SCHEMA = "target long, records binary, text binary, suffix_order binary"
_ARROW_SCHEMA = pa.schema(
    {
        "target": pa.int64(),
        **dict.fromkeys(("records", *_PAYLOAD_COLUMNS.values()), pa.binary()),
    }
)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records by their ``to`` field, which must be less than ``n_targets``.

    The record dtype must contain either all or none of the length fields in ``_PAYLOAD_COLUMNS``.
    """

    layout: np.dtype
    n_targets: int
    fan_out: int

    def records(self, *columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array from one column or scalar per field."""
        records = np.empty(np.broadcast(*columns).size, self.layout)
        for name, column in zip(self.layout.names, columns, strict=True):
            records[name] = column
        return records

    def send(
        self, records: np.ndarray, *payloads: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Serialize a task's records as ``BLOCK_SCHEMA`` rows. Each payload concatenates the bytes of all records."""
        targets = records["to"] // self._strides()[level]
        if (np.diff(targets) < 0).any():
            order = np.argsort(targets, kind="stable")
            payloads = [
                payload[
                    arrays.concat_ranges(
                        arrays.lengths_to_offsets(records[size_field])[order],
                        records[size_field][order],
                    )
                ]
                for payload, size_field in zip(payloads, self._sizes(), strict=True)
            ]
            records, targets = records[order], targets[order]
        block_offsets = arrays.find_run_offsets(targets)
        compress = zstandard.ZstdCompressor(1).compress
        # Transpose the records into byte planes so that near-constant fields compress to almost nothing.
        byte_planes = records.view(np.uint8).reshape(-1, self.layout.itemsize).T
        columns = [
            [
                compress(byte_planes[:, start:end].tobytes())
                for start, end in pairwise(block_offsets)
            ]
        ]
        for payload, size_field in zip(payloads, self._sizes(), strict=True):
            payload_offsets = arrays.lengths_to_offsets(records[size_field])[
                block_offsets
            ]
            columns.append(
                [
                    compress(payload[start:end].tobytes())
                    for start, end in pairwise(payload_offsets)
                ]
            )
        null_columns = [pa.nulls(len(block_offsets) - 1, pa.binary())] * (
            len(_PAYLOAD_COLUMNS) - len(payloads)
        )
        return pa.table(
            [targets[block_offsets[:-1]], *columns, *null_columns], schema=_ARROW_SCHEMA
        )

    def receive(self, blocks: pa.Table) -> tuple[np.ndarray, ...]:
        """Deserialize blocks into their records, followed by one concatenated byte array per payload."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.layout.itemsize
        block_planes = [
            np.frombuffer(decompress(block), np.uint8).reshape(record_size, -1)
            for block in blocks["records"].to_pylist()
        ]
        records = np.frombuffer(
            b"".join(planes.T.tobytes() for planes in block_planes), self.layout
        )
        payloads = (
            blocks[_PAYLOAD_COLUMNS[size_field]].to_pylist()
            for size_field in self._sizes()
        )
        return records, *(
            np.frombuffer(b"".join(map(decompress, payload)), np.uint8)
            for payload in payloads
        )

    def deliver(self, blocks: DataFrame, n_partitions: int) -> GroupedData:
        """Shuffle blocks through any relay levels and group them by final target."""
        for level, stride in enumerate(self._strides()[:-1], start=1):
            blocks = self._relay(
                blocks,
                level,
                n_partitions,
                max(n_partitions * stride // self.n_targets, 1),
            )
        return blocks.repartition(n_partitions, "target").groupBy("target")

    def _relay(
        self, blocks: DataFrame, level: int, n_partitions: int, n_relays: int
    ) -> DataFrame:
        salted = blocks.withColumn("relay", spark_partition_id() % n_relays)
        grouped = salted.repartition(n_partitions, "target", "relay").groupBy(
            "target", "relay"
        )
        return grouped.applyInArrow(
            lambda group: self.send(*self.receive(group), level=level), BLOCK_SCHEMA
        )

    def _sizes(self) -> list[str]:
        return [
            size_field
            for size_field in _PAYLOAD_COLUMNS
            if size_field in self.layout.names
        ]

    def _strides(self) -> list[int]:
        """Return the maximum number of targets covered by one block at each level."""
        n_levels = 1
        while self.fan_out**n_levels < self.n_targets:
            n_levels += 1
        base = min(math.ceil(self.n_targets ** (1 / n_levels)), self.fan_out)
        return [base**level for level in reversed(range(n_levels))]
