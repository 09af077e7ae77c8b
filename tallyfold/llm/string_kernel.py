"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Two words are similar if they share four-character subsequences, with the word boundaries counted
as characters. Each skipped character multiplies the weight by ``DECAY``, so an inserted letter
weakens a match but does not break it.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.arrays import SparseMatrix, mix64
from tallyfold.llm.characters import TEXT_END, to_code_points

SUBSEQUENCE_LENGTH = 4
DECAY = 0.8
MAX_SKIPS = 1
# A power of the normalized kernel is still a valid kernel, and it suppresses spurious matches.
KERNEL_DEGREE = 2

# Sort key bit layout: word index, subsequence hash, number of skipped characters.
_WORD_BITS, _HASH_BITS, _SKIP_BITS = 9, 52, 2
_WORD_BATCH_SIZE = 1 << _WORD_BITS
# Polynomial hash base: odd and greater than any code point.
_HASH_BASE = np.uint64(0x110001)


def add_word_boundaries(
    words: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    """Pad words with a space on each side, as the kernel expects. Stems omit the trailing space."""
    return pc.binary_join_element_wise(" ", words, " ", "")


class Landmarks:
    """Reference strings for kernel approximation, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, hashes, weights = [], [], []
        for offset, batch in _iter_batches(self.words):
            entries = _subsequence_vectors(batch)
            word_ids.append(offset + entries[0])
            hashes.append(entries[1])
            weights.append(entries[2])
        unique_hashes, rows = np.unique(np.concatenate(hashes), return_inverse=True)
        self._known = pa.array(unique_hashes)
        self._postings = SparseMatrix.from_entries(
            rows, np.concatenate(word_ids), np.concatenate(weights), len(self.words)
        )

    def project(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix between ``words`` and the landmarks by ``projection``."""
        return np.concatenate(
            [self._kernel(batch) @ projection for _, batch in _iter_batches(words)]
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix that makes ``project`` the Nystroem map (Williams and Seeger, 2001)."""
        eigvals, eigvecs = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        return eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])

    def _kernel(self, words: Sequence[str]) -> np.ndarray:
        word_ids, hashes, weights = _subsequence_vectors(words)
        rows = pc.index_in(hashes, self._known).fill_null(-1).to_numpy()
        shared = np.flatnonzero(rows >= 0)
        cosines = self._postings.sum_rows(
            word_ids[shared], rows[shared], weights[shared], len(words)
        )
        return cosines**KERNEL_DEGREE


def _iter_batches(words: Sequence[str]) -> Iterator[tuple[int, Sequence[str]]]:
    for offset in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
        yield offset, words[offset : offset + _WORD_BATCH_SIZE]


def _subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors as arrays of word index, subsequence hash and weight."""
    code_points = to_code_points(words).astype(np.uint64)
    is_word_end = code_points == TEXT_END
    char_word_ids = np.cumsum(is_word_end) - is_word_end
    remaining_chars = np.flatnonzero(is_word_end)[char_word_ids] - np.arange(
        len(code_points)
    )
    keys = []
    for n_skips in range(MAX_SKIPS + 1):
        span = SUBSEQUENCE_LENGTH + n_skips
        starts = np.flatnonzero(remaining_chars >= span)
        window = [code_points[starts + offset] for offset in range(span)]
        base_keys = char_word_ids[starts] << (_HASH_BITS + _SKIP_BITS) | n_skips
        for middle in combinations(window[1:-1], SUBSEQUENCE_LENGTH - 2):
            hashes = reduce(
                lambda acc, x: acc * _HASH_BASE + x, (window[0], *middle, window[-1])
            )
            keys.append(
                base_keys
                | (mix64(hashes) >> (64 - _HASH_BITS)).view(np.int64) << _SKIP_BITS
            )
    keys = np.sort(np.concatenate(keys))
    entries = keys >> _SKIP_BITS
    is_new = np.diff(entries, prepend=-1) != 0
    decays = (DECAY ** np.arange(MAX_SKIPS + 1))[keys & (1 << _SKIP_BITS) - 1]
    entries = entries[is_new]
    weights = np.bincount(np.cumsum(is_new) - 1, decays)
    word_ids = entries >> _HASH_BITS
    norms = np.sqrt(np.bincount(word_ids, weights**2))
    return word_ids, entries & (1 << _HASH_BITS) - 1, weights / norms[word_ids]
