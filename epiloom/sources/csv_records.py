"""Executor-side CSV parsing: find record boundaries in a byte range and split records into cells.

A cell that starts with a quote is quoted, with inner quotes doubled; any other quote is a literal.
Outside quotes, a comma ends a cell and a CR or LF ends a record. Empty records are skipped, which
also handles CRLF. All input to this module must be complete lines, ending with a line break.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_BATCH_CELLS = 1 << 20


class RecordSplitter:
    """Incrementally assemble the lines of a range into complete records.

    If the range ``starts_inside`` a quoted cell, the rest of that record is stored in ``head``. An
    incomplete trailing record is buffered in ``tail``. Both are truncated to ``max_fragment_bytes``.
    """

    def __init__(
        self, starts_inside: bool = False, max_fragment_bytes: int = sys.maxsize
    ):
        self.is_inside = self._is_in_head = starts_inside
        self.head, self.tail = bytearray(), bytearray()
        self.has_records = False
        self._limit = max_fragment_bytes

    def feed(self, lines: bytes) -> bytes:
        """Consume ``lines`` and return the records they complete."""
        data = np.frombuffer(lines, np.uint8)
        line_breaks = np.flatnonzero(_is_line_break(data))
        record_ends = (
            line_breaks[~_QuoteRuns(data, self.is_inside).cover(line_breaks)] + 1
        )
        if len(record_ends):
            start = record_ends[0] if self._is_in_head else 0
            end = record_ends[-1]
            records = bytes(self.tail) + lines[start:end]
            self.head += lines[:start]
            self.tail[:] = lines[end:]
            self.is_inside, self._is_in_head = bool(self.tail), False
            self.has_records = self.has_records or bool(records.strip(b"\r\n"))
        else:
            records, self.is_inside = b"", True
            (self.head if self._is_in_head else self.tail).extend(lines)
        del self.head[self._limit :], self.tail[self._limit :]
        return records


def split_cells(records: bytes) -> pa.ListArray:
    """Split each non-empty record into a list of strings. Invalid UTF-8 is replaced with U+FFFD."""
    data = np.frombuffer(
        records if records.isascii() else records.decode(errors="replace").encode(),
        np.uint8,
    )
    quote_runs = _QuoteRuns(data, False)
    is_break = _is_line_break(data)
    separators = np.flatnonzero(is_break | (data == _COMMA))
    separators = separators[~quote_runs.cover(separators)]
    is_text = np.ones(len(data), bool)
    is_text[separators] = is_text[quote_runs.markup()] = False

    cell_ends = separators[~(is_break[separators] & is_break[separators - 1])]
    offsets = np.insert(np.cumsum(is_text, dtype=np.int32)[cell_ends], 0, 0)
    cells = pa.StringArray.from_buffers(
        len(cell_ends), pa.py_buffer(offsets), pa.py_buffer(data[is_text])
    )
    return pa.ListArray.from_arrays(
        np.insert(np.flatnonzero(is_break[cell_ends]) + 1, 0, 0), cells
    )


def to_record_batches(
    rows: pa.ListArray, column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Convert rows of cells to Arrow record batches. Empty and missing trailing cells become null."""
    offsets = rows.offsets.to_numpy()
    cells = rows.values
    if np.diff(offsets).max(initial=0) > len(column_names):
        raise ValueError("A row has more fields than its header.")
    is_non_empty = np.diff(np.frombuffer(cells.buffers()[1], np.int32)) > 0
    batch_size = _BATCH_CELLS // len(column_names) + 1
    for start_row in range(0, len(rows), batch_size):
        bounds = offsets[start_row : start_row + batch_size + 1]
        n_rows, cell_indices = len(bounds) - 1, bounds[0] + np.flatnonzero(
            is_non_empty[bounds[0] : bounds[-1]]
        )
        row_indices = np.searchsorted(bounds, cell_indices, "right") - 1
        take_indices = np.full(len(column_names) * n_rows, -1, np.int32)
        take_indices[(cell_indices - bounds[row_indices]) * n_rows + row_indices] = (
            cell_indices
        )
        column_major = cells.take(pa.array(take_indices, mask=take_indices < 0))
        yield pa.record_batch(
            [column_major.slice(i * n_rows, n_rows) for i in range(len(column_names))],
            list(column_names),
        )


class _QuoteRuns:
    """Index of the runs of consecutive quotes in a buffer, and the quote state between them.

    An even-length run never changes the state. An odd-length run toggles it after a comma or line
    break, and otherwise resets it to unquoted, so all states can be derived from two cumulative scans.
    """

    def __init__(self, data: np.ndarray, starts_inside: bool):
        self._data = data
        self._quotes = np.flatnonzero(data == _QUOTE)
        run_indices = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._starts, self._lengths = self._quotes[run_indices], np.diff(
            run_indices, append=len(self._quotes)
        )
        # For a run at offset 0, index -1 wraps to the last byte, which is always a line break.
        self._leads = _is_separator(data[self._starts - 1])
        is_odd = self._lengths % 2 == 1
        toggles = np.cumsum(is_odd & self._leads) + starts_inside
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self._leads, toggles, 0)
        )
        self._states = np.insert(
            (toggles - toggles_at_reset) % 2 == 1, 0, starts_inside
        )

    def cover(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the ``positions`` that are inside a quoted cell. They must be in ascending order."""
        return np.repeat(
            self._states,
            np.diff(
                np.searchsorted(positions, self._starts),
                prepend=0,
                append=len(positions),
            ),
        )

    def markup(self) -> np.ndarray:
        """Return the positions of non-literal quotes: those enclosing a cell and one of each escaped pair."""
        inside_before = self._states[:-1]
        inside_after = self._states[1:]
        is_quoted = inside_before | self._leads
        if not _is_separator(
            self._data[(self._starts + self._lengths)[is_quoted & ~inside_after]]
        ).all():
            raise ValueError("A row has broken quoting: text follows a closing quote.")
        n_literal = np.where(
            is_quoted,
            (self._lengths - ~inside_before - ~inside_after) // 2,
            self._lengths,
        )
        return self._quotes[
            self._quotes >= np.repeat(self._starts + n_literal, self._lengths)
        ]


def _is_line_break(data: np.ndarray) -> np.ndarray:
    return (data == _LF) | (data == _CR)


def _is_separator(data: np.ndarray) -> np.ndarray:
    return _is_line_break(data) | (data == _COMMA)
