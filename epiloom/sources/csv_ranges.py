"""Read CSV files with headers in parallel byte ranges, including files with multiline quoted cells.

Spark's CSV reader assigns a multiline file to a single task, because a split cannot tell whether it
starts inside quotes. It also rewrites line breaks in cells. This module uses the text reader instead:

1. The first scan covers files with multiple ranges. It computes each range's final quote state for both
   possible start states (outside and inside quotes). Chaining the results gives the actual states.
2. The second scan parses each range in the task that reads it, from its first record boundary to its last.

Only records that cross a range boundary (at most one per range) are reassembled from fragments.
Small files go through the same reader as a single range, so results do not depend on file or split size.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, greatest, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from epiloom.errors import SourceError
from epiloom.operators.scaling import checkpoint
from epiloom.session import copy_session, rebind_to_session
from epiloom.sources.csv_records import RecordSplitter, to_record_batches, split_cells
from epiloom.sources.files import Folder
from epiloom.sources.inline import create_inline_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 128 << 20
# Estimated cost of opening a file. Splits are never made smaller than this just to use all cores.
_OPEN_BYTES = 4 << 20
# Tasks process each range in chunks of about this size.
_PIECE_BYTES = 1 << 20
# The first scan truncates fragments to this size. Files with longer fragments are rescanned.
_FRAGMENT_BYTES = 256 << 10
# Number of headers fetched concurrently.
_PROBES = 16
# File extensions of non-splittable compression codecs.
_UNSPLITTABLE = r"\.(gz|zst|lz4|snappy|deflate)$"
_BYTE_ORDER_MARK = "\ufeff".encode()
_LINE_BREAK = re.compile(rb"[\r\n]")

_RANGE = ["file", "start"]
_EDGES = (
    "file bigint, start bigint, starts_inside boolean, ends_inside boolean, has_records boolean,"
    " head binary, tail binary"
)
# A range is keyed by its file path hash and start offset.
Range = tuple[int, int]


class _RangeBoundaries(NamedTuple):
    starts_inside: bool = False
    ends_inside: bool = False
    has_header: bool = False


def read_ranges(
    spark: SparkSession, path: str, multiline: bool, split_bytes: int
) -> DataFrame:
    """Read CSV files into string columns, using ranges of at most ``split_bytes``."""
    if split_bytes < 1:
        raise ValueError("The split size must be at least one byte.")
    files = _list_files(spark, path)
    split_bytes = min(split_bytes, _default_split_bytes(spark, files))
    large_files = [file for file in files if file.size > split_bytes]
    column_names, cr_files = _read_headers(spark, path, files, large_files)

    lines_df = _scan_lines(spark, path, split_bytes, cr_files)
    boundaries = {}
    ranges_df = lines_df.select(*_RANGE, "line")
    if multiline and not all(
        re.search(_UNSPLITTABLE, file.uri) for file in large_files
    ):
        is_split = (col("size") > split_bytes) & ~col("uri").rlike(_UNSPLITTABLE)
        boundaries, cross_boundary_df = _resolve_boundaries(
            lines_df.where(is_split), path
        )
        ranges_df = ranges_df.union(cross_boundary_df)
    return _parse_ranges(ranges_df, boundaries, column_names, path)


def _list_files(spark: SparkSession, path: str) -> list[Row]:
    """Collect one row per file, comparable to the listing Spark already holds for a scan."""
    try:
        files_df = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise SourceError(
            f"Cannot read CSV files at {path}: {error.getCondition()}"
        ) from error
    return sorted(
        files_df.selectExpr(
            "path", "_metadata.file_path AS uri", "length AS size"
        ).collect()
    )


def _default_split_bytes(spark: SparkSession, files: Sequence[Row]) -> int:
    """Compute the split size as Spark does: ``maxPartitionBytes``, or less if cores would sit idle."""
    parse_bytes = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    bytes_per_core = (
        sum(file.size + _OPEN_BYTES for file in files)
        // spark.sparkContext.defaultParallelism
    )
    return min(
        parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")),
        max(bytes_per_core, _OPEN_BYTES),
    )


def _read_headers(
    spark: SparkSession, path: str, files: Sequence[Row], large: Sequence[Row]
) -> tuple[list[str], list[str]]:
    """Return the column names and the files to split on CR because their header ends with one.

    Tasks validate every header. If there are ``large`` files, a sample is also compared here to fail fast.
    """
    folder = Folder(spark, path)
    sampled_files = {*large, *files[:_PROBES]} if large else ()
    with ThreadPoolExecutor(_PROBES) as pool:
        records = pool.map(
            lambda file: _read_first_record(folder, file.path), sampled_files
        )
        headers = {
            file.uri: header for file, header in zip(sampled_files, records) if header
        }
    candidates = headers.values() or filter(
        None, (_read_first_record(folder, file.path) for file in files)
    )
    column_names, _ = next(iter(candidates), (None, None))
    if column_names is None:
        raise SourceError(f"The CSV files at {path} have no header.")
    if "" in column_names or len({name.lower() for name in column_names}) < len(
        column_names
    ):
        raise SourceError(f"The CSV files at {path} name a column twice or not at all.")
    if any(other_names != column_names for other_names, _ in headers.values()):
        raise SourceError(f"The CSV files at {path} have different headers.")
    return column_names, [
        uri for uri, (_, line_end) in headers.items() if line_end == b"\r"
    ]


def _read_first_record(folder: Folder, file: str) -> tuple[list[str], bytes] | None:
    """Return a file's header cells and line terminator, or ``None`` if it has only empty lines."""
    n_bytes = 1 << 14
    while True:
        prefix = folder.read_start(file, n_bytes)
        reached_eof = len(prefix) < n_bytes
        splitter = RecordSplitter()
        lines = (
            prefix.removeprefix(_BYTE_ORDER_MARK).lstrip(b"\r\n") + b"\n"
        ).splitlines(keepends=True)
        for line in lines if reached_eof else lines[:-1]:
            record = splitter.feed(line)
            if splitter.has_records:
                try:
                    return split_cells(record)[0].as_py(), line[-1:]
                except ValueError as error:
                    raise SourceError(
                        f"The header of {file} has broken quoting."
                    ) from error
        if reached_eof and splitter.is_inside:
            raise SourceError(f"The header of {file} has broken quoting.")
        if reached_eof:
            return None
        n_bytes *= 4


def _scan_lines(
    spark: SparkSession, path: str, split_bytes: int, cr_files: Sequence[str]
) -> DataFrame:
    """Read each ``line`` with its terminator and range key. Splitting on CR or LF preserves the same bytes.

    A scan takes its split size from the session that created it. Using a dedicated session keeps the
    ranges deterministic across runs, even if the caller's configuration or the cluster size changes.
    """
    split_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": _OPEN_BYTES,
        "minPartitionNum": 1,
    }
    session = copy_session(
        spark,
        {f"spark.sql.files.{key}": str(value) for key, value in split_conf.items()},
    )

    def scan(line_sep: str) -> DataFrame:
        return session.read.text(path, lineSep=line_sep).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_size").alias("size"),
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            concat("value", lit(line_sep)).cast("binary").alias("line"),
        )

    has_cr = col("uri").isin(*cr_files)
    return rebind_to_session(
        spark,
        (
            scan("\n").where(~has_cr).union(scan("\r").where(has_cr))
            if cr_files
            else scan("\n")
        ),
    )


def _resolve_boundaries(
    lines_df: DataFrame, path: str
) -> tuple[dict[Range, _RangeBoundaries], DataFrame]:
    """Return each range's boundary states, plus the cross-boundary records as additional ranges."""
    candidates_df = _scan_both_quote_states(lines_df, None)
    head_len = octet_length("head")
    tail_len = octet_length("tail")
    flags_df = candidates_df.withColumns(
        {
            "has_tail": tail_len > 0,
            "is_cut_off": greatest(head_len, tail_len) >= _FRAGMENT_BYTES,
        }
    )
    # Safe to collect: two rows of flags per range is no more than Spark holds to schedule the scan.
    resolved_states = _resolve_quote_states(
        flags_df.drop("head", "tail").collect(), path
    )
    boundaries, fragment_links = _link_fragments(resolved_states)
    if not fragment_links:
        return boundaries, lines_df.select(*_RANGE, "line").limit(0)
    if files_to_rescan := {state.file for state in resolved_states if state.is_cut_off}:
        needs_rescan = col("file").isin(*files_to_rescan)
        candidates_df = candidates_df.where(~needs_rescan).union(
            _scan_both_quote_states(lines_df.where(needs_rescan), boundaries)
        )

    link_schema = "file bigint, start bigint, starts_inside boolean, is_head boolean, record bigint"
    fragments_df = candidates_df.join(
        create_inline_df(lines_df.sparkSession, fragment_links, link_schema),
        [*_RANGE, "starts_inside"],
    )
    sorted_df = fragments_df.repartition("file", "record").sortWithinPartitions(
        "file", "record", "start"
    )
    return boundaries, checkpoint(
        sorted_df.selectExpr(
            "file", "record AS start", "IF(is_head, head, tail) AS line"
        )
    )


def _scan_both_quote_states(
    lines_df: DataFrame, known_boundaries: Mapping[Range, _RangeBoundaries] | None
) -> DataFrame:
    """Compute each range's final quote state and fragments for both possible start states.

    With ``known_boundaries``, only the actual start state is scanned and fragments are not truncated.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EDGES))
    max_fragment_bytes = sys.maxsize if known_boundaries else _FRAGMENT_BYTES

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in _group_by_range(batches):
            start_states = (
                [known_boundaries[key].starts_inside]
                if known_boundaries
                else [False, True]
            )
            splitters = {
                state: RecordSplitter(state, max_fragment_bytes)
                for state in start_states
            }
            for chunk in chunks:
                for splitter in splitters.values():
                    splitter.feed(chunk)
            rows = [
                (*key, state, s.is_inside, s.has_records, s.head, s.tail)
                for state, s in splitters.items()
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return checkpoint(
        lines_df.select(*_RANGE, "line").mapInArrow(scan_partition, _EDGES)
    )


def _resolve_quote_states(candidates: Iterable[Row], path: str) -> list[Row]:
    """Select, in file order, the candidate whose start state matches the previous range's end state."""
    resolved_states = []
    for _, file_candidates in groupby(sorted(candidates), itemgetter(0)):
        in_quotes = False
        for _, (outside, inside) in groupby(file_candidates, itemgetter(1)):
            resolved_states.append(inside if in_quotes else outside)
            in_quotes = resolved_states[-1].ends_inside
        if in_quotes:
            raise SourceError(
                f"A row in {path} has broken quoting: a quote is never closed."
            )
    return resolved_states


def _link_fragments(
    resolved_states: Iterable[Row],
) -> tuple[dict[Range, _RangeBoundaries], list[tuple]]:
    """Return the boundaries of all ranges and the links from fragments to their cross-boundary records.

    Each such record becomes its own range, keyed by the bitwise complement of its first range's offset.
    """
    boundaries, fragment_links = {}, []
    for file, file_states in groupby(resolved_states, itemgetter(0)):
        header_pending, record_id = True, None
        for state in file_states:
            boundaries[file, state.start] = _RangeBoundaries(
                state.starts_inside, state.ends_inside, header_pending
            )
            header_pending &= not state.has_records
            if state.starts_inside:
                fragment_links.append(
                    (file, state.start, state.starts_inside, True, record_id)
                )
            if state.has_tail:
                record_id = ~state.start
                boundaries[file, record_id], header_pending = (
                    _RangeBoundaries(has_header=header_pending),
                    False,
                )
                fragment_links.append(
                    (file, state.start, state.starts_inside, False, record_id)
                )
    return boundaries, fragment_links


def _parse_ranges(
    ranges_df: DataFrame,
    boundaries: Mapping[Range, _RangeBoundaries],
    column_names: list[str],
    path: str,
) -> DataFrame:
    """Parse all ranges into rows. A range missing from ``boundaries`` must hold only complete records."""
    boundaries_bc = ranges_df.sparkSession.sparkContext.broadcast(
        {key: tuple(boundary) for key, boundary in boundaries.items()}
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_range(batches):
            starts_inside, ends_inside, header_pending = boundaries_bc.value.get(
                (file, start), (False, False, start == 0)
            )
            splitter = RecordSplitter(starts_inside)
            for rows in map(split_cells, map(splitter.feed, chunks)):
                if header_pending and len(rows):
                    if rows[0].as_py() != column_names:
                        raise ValueError(
                            f"The CSV files at {path} have different headers."
                        )
                    rows, header_pending = rows[1:], False
                yield from to_record_batches(rows, column_names)
            if splitter.is_inside != ends_inside:
                raise ValueError(
                    f"A row in {path} has broken quoting: a quote is not closed."
                )

    return ranges_df.mapInArrow(
        parse_partition,
        StructType([StructField(name, StringType()) for name in column_names]),
    )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Range, Iterator[bytes]]]:
    """Yield each range key in a partition with an iterator over its chunks of complete lines."""
    for key, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
        yield key, map(itemgetter(1), chunks)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Range, bytes]]:
    for batch in filter(len, batches):
        files, starts = (batch[name].to_numpy() for name in _RANGE)
        split_indices = (
            np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        )
        _, offsets, data = batch["line"].cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)
        data = memoryview(data)
        for start_row, end_row in pairwise([0, *split_indices, len(batch)]):
            pos = int(offsets[start_row])
            end = int(offsets[end_row])
            while pos < end:
                chunk_end = _LINE_BREAK.search(
                    data, min(pos + _PIECE_BYTES, end - 1)
                ).end()
                yield (int(files[start_row]), int(starts[start_row])), bytes(
                    data[pos:chunk_end]
                )
                pos = chunk_end
