"""Vectorized word splitting. A word is a run of ASCII letters, digits and non-ASCII characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epiloom.llm import arrays

# Byte translation table that lowercases A-Z and maps word separators to 0.
_CASE_FOLD_TABLE = bytes(
    ord(chr(byte).lower()) * chr(byte).isalnum() if byte < 128 else byte
    for byte in range(256)
)


class Words(NamedTuple):
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array  # distinct words as bytes, with A-Z lowercased
    offsets: np.ndarray  # text boundaries, as word indices
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split UTF-8 texts, as returned by ``arrays.unpack_binary_array``, into dictionary-encoded words."""
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_word = folded != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = arrays.build_binary_array(
        folded[in_word], arrays.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def sliding_windows(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sliding windows of ``size`` words per text. A shorter, non-empty text yields one zero-padded window.

    Returns the values with zero padding after each text, each window's start in that array, and each
    window's text index.
    """
    n_words = np.diff(offsets)
    n_windows = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    padded = np.insert(values, np.repeat(offsets[1:], size - 1), 0)
    starts = arrays.concat_ranges(
        offsets[:-1] + (size - 1) * np.arange(len(n_words)), n_windows
    )
    return (
        padded,
        starts,
        arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(n_windows)),
    )
