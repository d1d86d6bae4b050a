"""Write documents as token ID matrices that a trainer can memory-map."""

from __future__ import annotations

import io
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from epiloom.llm import arrays
from epiloom.llm.arrays import Batches
from epiloom.llm.frames import select_id_and_text
from epiloom.llm.tokens import ID_TYPE, Tokenization, make_batch_tokenizer

INDEX_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, shard string, row long, offset long"


class Shard(NamedTuple):
    ids: np.ndarray  # one sequence per row, padded with the EOS token
    position_ids: np.ndarray  # same shape as ids; positions reset to 0 for each segment
    cu_seqlens: (
        np.ndarray
    )  # segment boundaries in the flattened matrix; padding counts as a segment
    row_lengths: np.ndarray  # length of each row, excluding padding


def write_token_matrices(
    documents: DataFrame,
    path: str,
    config: Tokenization = Tokenization(),
    shard_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize, pack and write all documents to a new directory, and return the chunk index.

    Each task packs about ``shard_tokens`` tokens at a time using best-fit decreasing, so no shuffle
    is needed. A shard consists of two files: ``<shard>.ids.npy`` (16-bit IDs if the vocabulary fits)
    and ``<shard>.segments.npz`` (the remaining ``Shard`` arrays). ``<path>/index`` is a Parquet table
    with each chunk's shard, row, offset and checksum. It is committed last and never references files
    from failed task attempts, so read only the shards it lists. Shards are written through Arrow,
    which ignores Spark's Hadoop configuration. If Arrow cannot open ``path``, ``ValueError`` is raised
    before tokenization starts.

    Long documents, null or empty texts and duplicate rows are handled as in ``tokenize``. Chunks of
    equal length are packed in input order. Empty input produces an empty index and no shards.
    """
    spark = documents.sparkSession
    output_dir = path.rstrip("/")
    try:
        filesystem, shard_dir = fs.FileSystem.from_uri(f"{output_dir}/shards")
        filesystem.get_file_info(shard_dir)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"Arrow cannot write to {path}; give an absolute path or a scheme that it knows."
        ) from error
    tokenize_batches = make_batch_tokenizer(spark, config)
    id_dtype = np.uint16 if config.largest_id() < 1 << 16 else np.uint32

    def write_partition(batches: Batches) -> Batches:
        context = TaskContext.get()
        for shard_idx, chunks in enumerate(
            _coalesce_batches(tokenize_batches(batches), shard_tokens)
        ):
            shard_name = (
                f"{context.partitionId():06d}-{shard_idx:04d}-{context.taskAttemptId()}"
            )
            rows, offsets = best_fit_decreasing(
                chunks["length"].to_numpy(), config.sequence_length
            )
            _write_shard(
                output_dir,
                shard_name,
                _build_shard(chunks, rows, offsets, config, id_dtype),
            )
            yield pa.record_batch(
                {
                    **{
                        column: chunks[column]
                        for column in ("doc_id", "piece", "start", "length")
                    },
                    "ids_crc32": pa.array(
                        [zlib.crc32(ids.as_buffer()) for ids in chunks["ids"]],
                        pa.int64(),
                    ),
                    "shard": pa.repeat(shard_name, len(rows)),
                    "row": rows,
                    "offset": offsets,
                }
            )

    select_id_and_text(documents).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{output_dir}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_shard(path: str, shard_name: str) -> Shard:
    """Load a shard listed in the index."""
    filesystem, shard_dir = fs.FileSystem.from_uri(f"{path.rstrip('/')}/shards")
    with filesystem.open_input_file(f"{shard_dir}/{shard_name}.ids.npy") as ids_file:
        with filesystem.open_input_file(
            f"{shard_dir}/{shard_name}.segments.npz"
        ) as segments_file:
            return Shard(np.load(ids_file), **np.load(segments_file))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign chunks, longest first, to the fullest row that fits, and return their rows and offsets."""
    open_rows, n_rows = _FreeSpaceTree(capacity), 0
    rows = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = open_rows.take(length) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        rows[chunk_idx], offsets[chunk_idx] = row, capacity - free_space
        if free_space > length:
            open_rows.put(row, free_space - length)
    return rows, offsets


class _FreeSpaceTree:
    """Open rows bucketed by free space and indexed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` and return ``(row, free_space)``, or ``None`` if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _coalesce_batches(batches: Batches, target_tokens: int) -> Batches:
    buffered, n_tokens = [], 0
    for batch in batches:
        buffered.append(batch)
        n_tokens += batch["length"].sum().as_py()
        if n_tokens >= target_tokens:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_tokens = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def _build_shard(
    chunks: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray,
    config: Tokenization,
    id_dtype: type,
) -> Shard:
    seq_len = config.sequence_length
    lengths = chunks["length"].to_numpy()
    ids = np.full((rows.max() + 1, seq_len), config.end_id, id_dtype)
    position_ids = np.zeros(ids.shape, np.min_scalar_type(seq_len - 1))
    data, byte_offsets = arrays.unpack_binary_array(chunks["ids"])
    position_range = np.arange(seq_len)
    for row, offset, length, byte_offset in zip(
        rows.tolist(), offsets.tolist(), lengths.tolist(), byte_offsets.tolist()
    ):
        ids[row, offset : offset + length] = np.frombuffer(
            data, ID_TYPE, length, byte_offset
        )
        position_ids[row, offset : offset + length] = position_range[:length]
    row_lengths = np.bincount(rows, lengths).astype(np.int32)
    for row in np.flatnonzero(row_lengths < seq_len):
        position_ids[row, row_lengths[row] :] = position_range[
            : seq_len - row_lengths[row]
        ]
    boundaries = np.union1d(
        rows * seq_len + offsets + lengths, np.arange(len(ids) + 1) * seq_len
    )
    return Shard(ids, position_ids, boundaries.astype(np.int32), row_lengths)


def _write_shard(path: str, shard_name: str, shard: Shard) -> None:
    filesystem, shard_dir = fs.FileSystem.from_uri(f"{path}/shards")
    filesystem.create_dir(shard_dir)
    with filesystem.open_output_stream(f"{shard_dir}/{shard_name}.ids.npy") as file:
        np.save(file, shard.ids)
    segments_buffer = io.BytesIO()
    np.savez_compressed(
        segments_buffer, **{field: getattr(shard, field) for field in Shard._fields[1:]}
    )
    with filesystem.open_output_stream(
        f"{shard_dir}/{shard_name}.segments.npz"
    ) as file:
        file.write(segments_buffer.getbuffer())
