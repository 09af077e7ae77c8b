"""Array helpers for the work inside a task."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers and the shifts of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MAX_CACHE_BYTES = 24 * 1024 * 1024


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges that begin at ``starts``, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` hashes from each position on; near the end, of those that remain."""
    combined = hashes.copy()
    for offset in range(1, length):
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def lists_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """One list for each of ``n_rows``, from values that are sorted by their ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class SparseMatrix(NamedTuple):
    """A matrix in compressed rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(cls, rows, columns, values, width: int) -> "SparseMatrix":
        """Build it from entries in any order."""
        order = np.argsort(rows, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(rows)))
        return cls(offsets, columns[order], values[order], width)

    def sum_rows(self, owners, rows, weights, n_owners: int) -> np.ndarray:
        """A dense row per owner: the weighted sum of the ``rows`` listed for it."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        entries = concat_ranges(starts, lengths)
        cells = np.repeat(owners * self.width, lengths) + self.columns[entries]
        terms = np.repeat(weights, lengths) * self.values[entries]
        sums = np.bincount(cells, terms, n_owners * self.width)
        return sums.astype(float, copy=False).reshape(n_owners, self.width)


class BatchMemoizer:
    """A function of distinct strings that remembers results from slice to slice of one task.

    When its memory is full it starts afresh, which costs time but changes no result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Probing the few new keys with the many old ones spares a large hash table.
        asked = pc.index_in(self._keys, keys).fill_null(len(keys)).to_numpy()
        places = np.full(len(keys) + 1, -1)
        places[asked] = np.arange(len(asked))
        new = np.flatnonzero(places[:-1] < 0)
        places[new] = len(asked) + np.arange(len(new))
        new_keys = keys.take(new)
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        return self._values.take(places[:-1])

    def _forget(self) -> None:
        self._keys = pa.array([], pa.string())
        self._values = self._compute(self._keys)
