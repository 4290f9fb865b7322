"""Task-local routines for near-duplicate detection: circulant MinHash signatures and exact set intersections.

Circulant MinHash (Li and Li, 2022) needs only two permutations for a signature of any length. The first is applied
to the shingles once. Signature element k is their minimum under the second permutation, circularly shifted by k.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# Odd multipliers that define the two permutations of the 32-bit integers.
_FIRST_PERMUTATION = (0x85EBCA6B, 0xC2B2AE35)
_SECOND_PERMUTATION = (0x7FEB352D, 0x846CA68B)

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


def _permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Permute uint32 values in place. Each of the three steps is invertible."""
    values *= np.uint32(multipliers[0])
    values ^= values >> np.uint32(15)
    values *= np.uint32(multipliers[1])
    return values


def _tokenize(text: bytes) -> list[bytes]:
    """Lowercase and split into words. On bytes, this only handles A-Z and the six ASCII whitespace characters."""
    return text.lower().split()


@dataclass(frozen=True)
class Similarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A text shorter than the shingle size is a single shingle. Two texts are a candidate pair if they share an LSH band
    of ``band_rows`` signature values. The band count is chosen so that the false negative probability is at most
    ``max_miss`` at the threshold, and far lower for more similar pairs. Low thresholds need fewer rows per band.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    max_miss: float = 3e-7

    def __post_init__(self) -> None:
        if (
            not (0 < self.percent <= 100 and 0 < self.max_miss < 1)
            or min(self.shingle_words, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must be within 1..100, max_miss a probability, and the sizes positive"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )

    @staticmethod
    def digest(text: bytes) -> bytes:
        """Return the SHA-256 digest of a text after normalizing case and whitespace."""
        return hashlib.sha256(b" ".join(_tokenize(text))).digest()

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _tokenize(text)), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ hashes >> np.uint64(32)
            ) * _WORD_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set of shingle hashes."""
        permuted = _permute(
            (hashes >> np.uint64(32)).astype(np.uint32), _FIRST_PERMUTATION
        )
        shifts = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint32)
        min_hashes = np.full(len(shifts), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            shifted = permuted[start : start + _SHINGLE_BATCH_SIZE, None] - shifts
            np.minimum(
                min_hashes,
                _permute(shifted, _SECOND_PERMUTATION).min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each LSH band to a 64-bit key. Each band has its own seed, so keys are independent across bands."""
        bands = self.signature(hashes).reshape(self.bands, self.band_rows)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, bands, range(self.bands)), np.uint64
        ).view(np.int64)

    def links(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the near-duplicate adjacency matrix for a bounded batch of texts, comparing shingles, not hashes."""
        vocab: dict[bytes, int] = {}
        shingle_sets = [
            {vocab.setdefault(shingle, len(vocab)) for shingle in self._shingles(text)}
            for text in texts
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingle_ids = np.fromiter(
            (shingle_id for shingle_set in shingle_sets for shingle_id in shingle_set),
            np.int64,
        )
        intersections = _intersection_sizes(
            np.repeat(np.arange(len(shingle_sets)), sizes),
            shingle_ids,
            len(shingle_sets),
        )
        return (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )

    def _shingles(self, text: bytes) -> Iterator[bytes]:
        words = _tokenize(text)
        return map(
            b" ".join,
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            ),
        )


def _intersection_sizes(
    set_ids: np.ndarray, shingle_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute intersection sizes between different sets using batched products of their incidence matrix."""
    is_shared = np.bincount(shingle_ids) > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((num_sets, _COLUMN_BATCH_SIZE), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
