"""Split texts into paragraphs and compute their digests and MinHash bands (Broder, 1997).

Each line is a paragraph. Comparing lines misses passages pasted into the middle of a line, so
winnowing (Schleimer et al., 2003) also selects seeds: short word sequences at content-defined
positions. Every window of ``min_words`` words contains a seed, starting at the window's minimum
shingle hash. One edit changes several shingles, so with the default config two similar passages
share an unedited window, and therefore a seed. Each seed's context window is emitted as an
additional ("floating") paragraph.

A text too short to contain a passage is also treated as one paragraph, however few words it has.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfold.functions.arrow import to_lists
from tallyfold.llm import characters
from tallyfold.llm.arrays import mix64, shingle_hashes
from tallyfold.llm.documents import DOC_KEY, split_batches

SCHEMA = (
    "doc_id long, text_hash long, start int, end int, digest binary, again boolean, "
    "bands array<long>, lead int"
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class DedupConfig(NamedTuple):
    """Thresholds for detecting duplicate paragraphs and passages.

    Paragraphs of at least ``min_words`` words are duplicates if the Jaccard similarity of their
    shingle sets is at least ``min_similarity``. The LSH bands use at most ``max_hashes`` hashes in
    total and detect a pair at that threshold with probability ``recall``, or higher for more
    similar pairs. The same threshold applies to passages of ``passage_words`` words at any
    position, and verbatim copies are always detected.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_words: int = 25
    passage_words: int = 50
    recall: float = 0.99
    max_hashes: int = 40

    @property
    def seed_words(self) -> int:
        """The seed length in words, long enough to make chance matches rare."""
        return min(2 * self.shingle_words, self.min_words)

    @property
    def passage_shingles(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles that two similar passages share."""
        return int(
            2 * self.passage_shingles * self.min_similarity / (1 + self.min_similarity)
        )

    @property
    def reach(self) -> int:
        """The number of context words on each side of a seed."""
        return self.min_words - self.seed_words + self.passage_words

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, hashes per band) that meets the target recall."""
        for n_rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.min_similarity**n_rows
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - math.pow(miss_probability, n_bands) >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def cut_paragraphs(
    rule: DedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents with ``DOC_KEY`` and ``text`` columns into paragraph rows of ``SCHEMA``.

    Words are split on ASCII whitespace and compared in lowercase. ``digest`` is a 128-bit hash, and
    ``again`` flags a digest already seen in the same text. Seed context rows have no bands. For
    these, ``lead`` is the number of words before the seed, and the second half of the digest is the
    seed's hash.
    """
    for batch in split_batches(batches):
        code_points = characters.to_code_points(batch["text"].to_pylist())
        words = characters.split_words(code_points)
        is_text_end = code_points == characters.TEXT_END
        text_ids = words.segments(is_text_end)
        lowered = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowered), np.uint64)[
            words.codes
        ]
        shingles = shingle_hashes(hashes, rule.shingle_words)
        word_counts = np.bincount(text_ids)
        text_starts = np.cumsum(word_counts) - word_counts
        # Treat a text shorter than a shingle as a single shingle.
        for size in range(1, rule.shingle_words):
            short_starts = text_starts[word_counts == size]
            short_hashes = hashes[(short_starts[:, None] + np.arange(size)).ravel()]
            shingles[short_starts] = shingle_hashes(short_hashes, size)[::size]
        # A digest is the sums of two independent shingle hashes, so derive it from prefix sums.
        prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])

        def build_batch(
            starts, lengths, bands, seeds=None, salt: int = 0
        ) -> pa.RecordBatch:
            ends = starts + np.maximum(lengths - rule.shingle_words + 1, 1)
            digests = (
                prefix_sums[:, ends] - prefix_sums[:, starts] + np.uint64(salt)
            ).T.copy()
            lead = pa.nulls(len(starts), pa.int32())
            if seeds is not None:
                lead = pa.array(seeds - starts, pa.int32())
                seed_ends = seeds + rule.seed_words - rule.shingle_words + 1
                digests[:, 0] += mix64((seeds - starts).astype(np.uint64))
                digests[:, 1] = prefix_sums[1, seed_ends] - prefix_sums[1, seeds]
            is_duplicate = np.ones(len(starts), bool)
            dedup_keys = digests[:, 0] + text_ids[starts].astype(np.uint64)
            is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
            packed = pa.Array.from_buffers(
                pa.binary(16), len(starts), [None, pa.py_buffer(digests)]
            )
            return pa.record_batch(
                {
                    **{name: batch[name].take(text_ids[starts]) for name in DOC_KEY},
                    "start": (
                        words.starts[starts] - text_offsets[text_ids[starts]]
                    ).astype(np.int32),
                    "end": (
                        words.ends[starts + lengths - 1]
                        - text_offsets[text_ids[starts]]
                    ).astype("i4"),
                    "digest": packed.cast(pa.binary()),
                    "again": is_duplicate,
                    "bands": to_lists(bands),
                    "lead": lead,
                }
            )

        text_offsets = np.append(0, np.flatnonzero(is_text_end) + 1)
        lengths = np.bincount(
            words.segments(is_text_end | (code_points == characters.NEWLINE))
        )
        starts = (np.cumsum(lengths) - lengths)[lengths >= rule.min_words]
        lengths = lengths[lengths >= rule.min_words]
        max_lengths = np.zeros_like(word_counts)
        np.maximum.at(max_lengths, text_ids[starts], lengths)
        use_full_text = (max_lengths < word_counts) & (word_counts < rule.passage_words)
        use_bands = (
            use_full_text & (max_lengths == 0) & (word_counts >= rule.shingle_words)
        )
        starts, lengths = np.append(starts, text_starts[use_bands]), np.append(
            lengths, word_counts[use_bands]
        )
        yield build_batch(
            starts, lengths, _minhash_band_keys(shingles, starts, lengths, rule)
        )
        # Use exact matching only, so a text is not flagged as a near-duplicate of its own long line.
        exact_only = use_full_text & ~use_bands
        yield build_batch(
            text_starts[exact_only],
            word_counts[exact_only],
            np.zeros((exact_only.sum(), 0), np.int64),
            salt=1,
        )
        seeds = _select_seeds(hashes, shingles, text_ids, rule)
        empty_bands = np.zeros((len(seeds), 0), np.int64)
        yield build_batch(
            *_seed_context_windows(seeds, text_ids, rule), empty_bands, seeds
        )


def jaccard_matrix(sets: pa.ListArray, chunk_size: int = 4096) -> np.ndarray:
    """Return exact pairwise Jaccard similarities of non-empty sets. The diagonal is not valid."""
    set_ids = sets.value_parent_indices().to_numpy()
    _, elements, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[elements] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[elements[is_shared]]
    n_columns = int((counts > 1).sum())
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    sizes = sets.value_lengths().to_numpy()
    return intersections / (sizes[:, None] + sizes - intersections)


def _minhash_band_keys(
    shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rule: DedupConfig
) -> np.ndarray:
    """Return one key per band for each paragraph, permuting hashes with odd multipliers."""
    n_bands, n_rows = rule.banding()
    multipliers = (
        mix64(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = np.append(shingles.astype(np.uint32), np.uint32(0))
    bounds = np.column_stack(
        [starts, starts + lengths - rule.shingle_words + 1]
    ).ravel()
    keys = np.tile(mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(starts), 1))
    for index, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(values * multiplier, bounds)[::2]
        keys[:, index // n_rows] = mix64(keys[:, index // n_rows] ^ min_hashes)
    return keys.view(np.int64)


def _select_seeds(
    hashes: np.ndarray, shingles: np.ndarray, text_ids: np.ndarray, rule: DedupConfig
) -> np.ndarray:
    """Return the index of each seed's first word, for texts long enough to contain a passage.

    Each window prefers the seeds with the fewest consecutive repeated words, since runs of a single
    word would link otherwise unrelated texts.
    """
    n_windows = max(len(text_ids) - rule.min_words + 1, 0)
    within_text = text_ids[:n_windows] == text_ids[len(text_ids) - n_windows :]
    n_candidates = rule.min_words - rule.seed_words + 1
    positions = np.arange(len(shingles))
    repeats = np.cumsum(hashes == np.roll(hashes, 1), dtype=np.uint64)
    seed_repeats = repeats.take(positions + rule.seed_words - 1, mode="clip") - repeats
    min_keys = (seed_repeats << 56 | shingles >> 8) & ~_LOW_32_MASK | positions.astype(
        np.uint64
    )
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    seeds = (min_keys[:n_windows][within_text] & _LOW_32_MASK).astype(np.int64)
    # All seeds in a run of one repeated word tie, so align adjacent windows on the same seed.
    run_starts = np.maximum.accumulate(
        np.where(hashes == np.roll(hashes, 1), 0, positions)
    )
    is_tie = seed_repeats[seeds] == rule.seed_words - 1
    seeds += is_tie * ((run_starts[seeds] - seeds) % n_candidates)
    seeds = np.unique(seeds[np.diff(seeds, prepend=-1) != 0])
    return seeds[np.bincount(text_ids)[text_ids[seeds]] >= rule.passage_words]


def _seed_context_windows(
    seeds: np.ndarray, text_ids: np.ndarray, rule: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and length of each seed's context window.

    The context extends one passage length beyond the winnowing window on each side, clipped to the
    text.
    """
    low, high = (
        np.searchsorted(text_ids, text_ids[seeds], side) for side in ("left", "right")
    )
    starts = np.maximum(seeds - rule.reach, low)
    return starts, np.minimum(seeds + rule.seed_words + rule.reach, high) - starts
