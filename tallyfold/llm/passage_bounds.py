"""Vectorized upper-bound pruning of seed contexts that cannot contain similar passages.

Passages of sizes m and n with h shared shingles reach the similarity t only if
(1 + t) h >= t (m + n). So each side scores (1 + t) / 2 per shared shingle minus t per shingle,
and the two maximum scores must sum to at least zero. Pruning produces no false negatives.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyfold.llm.arrays import SparseMatrix, concat_ranges
from tallyfold.llm.paragraphs import DedupConfig

# Up to this many contexts, direct verification is faster than computing bounds.
_SMALL_GROUP_SIZE = 5
_FIRST_BLOCK, _BLOCK = 64, 256
_ROUNDING_TOLERANCE = 1e-6


class SeedContexts:
    """The contexts of one seed. Each extent is (seed shingle index, context start, context end)."""

    def __init__(
        self,
        shingles: list[int],
        extents: list[tuple],
        members: list[int],
        rule: DedupConfig,
    ):
        self._rule = rule
        self._members = members
        self._is_able = [True] * len(extents)
        if len(extents) <= _SMALL_GROUP_SIZE:
            return
        pos, low, high = np.array(extents).T[:, :, None]
        frames = pos + np.arange(
            -rule.reach, rule.reach + rule.seed_words - rule.shingle_words + 1
        )
        in_bounds = (frames >= low) & (frames < high)
        contexts = pa.array(
            [shingles[start:end] for _, start, end in extents], pa.list_(pa.int32())
        )
        encoded = contexts.flatten().dictionary_encode()
        # Code 0 pads positions outside the text and never counts as shared.
        self._codes = np.zeros(frames.shape, np.intp)
        self._n_codes = len(encoded.dictionary) + 1
        self._codes[in_bounds] = encoded.indices.to_numpy() + 1

        row_ids = np.arange(len(frames))[:, None]
        row_by_code = np.zeros(self._n_codes, np.intp)
        row_by_code[self._codes] = row_ids
        is_shared = np.zeros(self._n_codes, bool)
        is_shared[self._codes[in_bounds & (row_by_code[self._codes] != row_ids)]] = True
        shared_mask = is_shared[self._codes]
        self._is_able = shared_mask.sum(axis=1) >= rule.min_shared
        candidates = np.flatnonzero(self._is_able)
        for start in range(0, len(candidates), _BLOCK):
            block = candidates[start : start + _BLOCK]
            self._is_able[block] = (
                self._surplus(shared_mask[block], 1.0) >= -_ROUNDING_TOLERANCE
            )
        self._members = np.array(members, np.intp)[self._is_able[members]]

    def partners(self, probe: int) -> Iterator[int]:
        """Yield, in order, a superset of the members similar to ``probe``, pruning lazily."""
        if not self._is_able[probe]:
            return
        if len(self._members) <= _SMALL_GROUP_SIZE:
            yield from map(int, self._members)
            return
        yield int(self._members[0])
        candidates = self._members[1:_FIRST_BLOCK]
        yield from candidates[self._may_match(probe, candidates)].tolist()
        if len(self._members) > _FIRST_BLOCK:
            remaining = self._members[_FIRST_BLOCK:]
            remaining = remaining[
                self._n_shared(probe)[remaining] >= self._rule.min_shared
            ]
            for start in range(0, len(remaining), _BLOCK):
                candidates = remaining[start : start + _BLOCK]
                yield from candidates[self._may_match(probe, candidates)].tolist()

    @cached_property
    def _holders(self) -> SparseMatrix:
        """Inverted index with one row per shingle, giving its count in each context."""
        n_contexts = len(self._codes)
        cells = self._codes * n_contexts + np.arange(n_contexts)[:, None]
        cells, counts = np.unique(cells, return_counts=True)
        return SparseMatrix.from_entries(
            *np.divmod(cells, n_contexts), counts, n_contexts
        )

    def _n_shared(self, probe: int) -> np.ndarray:
        """Count the shingles each context shares with ``probe``, using the lower side's count."""
        codes, freqs = np.unique(
            self._codes[probe][self._codes[probe] > 0], return_counts=True
        )
        offsets, context_ids, counts, n_contexts = self._holders
        lengths = offsets[codes + 1] - offsets[codes]
        entries = concat_ranges(offsets[codes], lengths)
        postings = context_ids[entries]
        side_counts = (counts[entries], np.repeat(freqs, lengths))
        return np.minimum(
            *(np.bincount(postings, weights, n_contexts) for weights in side_counts)
        )

    def _may_match(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        codes = self._codes[probe]
        slots = np.zeros(self._n_codes, np.min_scalar_type(len(codes)))
        slots[codes] = np.arange(1, len(codes) + 1)
        slots[0] = 0
        candidate_slots = slots.take(self._codes[candidates])
        seen = np.zeros((len(candidates), len(codes) + 1), bool)
        seen.ravel()[
            candidate_slots + np.arange(0, seen.size, len(codes) + 1)[:, None]
        ] = True
        seen[:, 0] = False
        shared_masks = np.array([candidate_slots > 0, seen.take(slots[codes], axis=1)])
        viable = self._sizes_fit(
            shared_masks, shared_masks[0] & (candidate_slots == slots[codes])
        )
        if viable.any():
            pair_masks = shared_masks[:, viable].reshape(-1, len(codes))
            scores = self._surplus(pair_masks, (1 + self._rule.min_similarity) / 2)
            viable[viable] = scores.reshape(2, -1).sum(axis=0) >= -_ROUNDING_TOLERANCE
        return viable

    def _sizes_fit(
        self, shared_masks: np.ndarray, aligned_mask: np.ndarray
    ) -> np.ndarray:
        """Flag pairs that match exactly or overlap enough for the shingle runs at their seed."""
        rule = self._rule
        masks = np.concatenate([shared_masks, [aligned_mask]])
        halves = masks[:, :, rule.reach - 1 :: -1], masks[:, :, rule.reach :]
        runs = sum(
            np.where(run.all(axis=2), run.shape[2], run.argmin(axis=2))
            for run in halves
        )
        overlap = shared_masks.sum(axis=2, dtype=np.int32).min(axis=0)
        sizes = np.maximum(runs[:2], np.maximum(overlap, rule.passage_shingles)).sum(
            axis=0
        )
        return (overlap / (sizes - overlap) >= rule.min_similarity) | (
            runs[2] >= rule.passage_shingles
        )

    def _surplus(self, shared_mask: np.ndarray, gain: float) -> np.ndarray:
        """Return each row's maximum score over spans around the seed of at least passage length."""
        reach = self._rule.reach
        min_length = self._rule.passage_shingles
        counts = np.zeros((shared_mask.shape[1] + 1, len(shared_mask)), np.int32)
        np.cumsum(shared_mask.T, axis=0, dtype=np.int32, out=counts[1:])
        prefix_sums = (
            gain * counts - self._rule.min_similarity * np.arange(len(counts))[:, None]
        )
        running_min = np.minimum.accumulate(prefix_sums[: reach + 1])
        last_starts = np.minimum(np.arange(reach, len(prefix_sums)) - min_length, reach)
        return (prefix_sums[reach:] - running_min[last_starts]).max(axis=0)
