"""Vectorised tokenisation of text batches on their UTF-8 bytes, without creating a Python object per text or word.

A term is a run of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

from collections.abc import Iterator
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokenising takes about ten times the memory of the text, so batches are processed in chunks of this size.
CHUNK_BYTES = 2 << 20

# Maps each term byte to its case-folded value and each separator byte to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in digits + ascii_lowercase else 0
    for byte in bytes(range(256)).lower()
)


class Terms(NamedTuple):
    """The flattened terms of a batch of texts, with the term count of each text."""

    values: pa.Array
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of each term's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each holding at most ``CHUNK_BYTES`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_terms(texts: pa.Array) -> Terms:
    """Tokenise texts into terms, returned as bytes. A null text yields no terms."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), space, empty
    )
    bounds = np.r_[0, np.cumsum(pc.binary_length(terminated).to_numpy())]
    case_folded = (
        terminated.buffers()[2][: bounds[-1]].to_pybytes().translate(_CASE_FOLD_TABLE)
    )
    edges = np.flatnonzero(
        np.diff(np.frombuffer(case_folded, np.uint8) > 0, prepend=False)
    )
    starts = edges[::2]
    offsets = np.r_[0, np.cumsum(edges[1::2] - edges[::2])]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(case_folded.translate(None, b"\0")),
    ]
    return Terms(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        np.diff(starts.searchsorted(bounds)),
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[non_empty])
    return sums
