"""Find similar passages in the context windows of matching seeds, using exact Jaccard similarity.

The boundaries of a pasted passage can only be found by comparing it with its copy, so they are
derived from the shingles that two context windows share rather than fixed in advance.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.functions.arrow import flatten_with_indices
from tallyfold.llm.documents import DOC_KEY
from tallyfold.llm.excerpts import shingle_texts, rebatch_by_tile
from tallyfold.llm.paragraphs import DedupConfig
from tallyfold.llm.passage_bounds import SeedContexts

MATCH_SCHEMA = pa.schema(
    {
        "circle": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "first_id": pa.int64(),
        "is_first": pa.bool_(),
        "is_shared": pa.bool_(),
    }
)
_RUN_PATTERN = re.compile(b"\x01+")

Bounds = tuple[int, int]


class _SeedOccurrence(NamedTuple):
    """A seed in an excerpt at shingle index ``at``, with the context window ``[low, high)``.

    All excerpts in a batch share ``shingles`` and ``words``. Adding ``shift`` to a word's offsets
    converts them to document offsets. ``origin`` is the excerpt's start offset in its document.
    """

    doc_id: int
    text_hash: int
    origin: int
    is_probe: int
    is_member: int
    shift: int
    at: int
    low: int
    high: int
    shingles: list[int]
    words: np.ndarray


def match_passages(
    rule: DedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``MATCH_SCHEMA`` rows for similar passages around the excerpts' ``seeds``.

    The input must be sorted by ``circle`` and ``tile``. Within a tile, each ``is_probe`` excerpt is
    compared with each ``is_member`` excerpt. If one of a probe's seeds has no match in another
    document, the probe also gets a row with its ``start`` and a null ``end``.
    """
    for excerpts in rebatch_by_tile(batches):
        matches = []
        for (circle, _), seeds in groupby(
            _group_by_seed(excerpts, rule), itemgetter(0)
        ):
            matches += {
                (circle, *row)
                for _, occurrences in seeds
                for row in _find_matches(occurrences, rule)
            }
        if matches:
            yield pa.record_batch(list(zip(*matches)), schema=MATCH_SCHEMA)


def _group_by_seed(
    excerpts: pa.Table, rule: DedupConfig
) -> Iterator[tuple[list[int], list[_SeedOccurrence]]]:
    """Yield ``[circle, tile]`` and the occurrences, earliest first, of each seed in each tile."""
    hashes, word_bounds, text_offsets = shingle_texts(
        excerpts["text"], rule.shingle_words
    )
    # Intern equal shingles as one small int object to speed up set operations.
    encoded = pa.array(hashes).dictionary_encode()
    shingles = (
        np.arange(len(encoded.dictionary)).astype(object).take(encoded.indices).tolist()
    )
    row_ids, seeds = flatten_with_indices(excerpts["seeds"])
    start, end, lead = (
        pc.struct_field(seeds, n).to_numpy() for n in ("start", "end", "lead")
    )
    shift = (excerpts["start"].to_numpy() - text_offsets)[row_ids]
    low, word_end = np.searchsorted(word_bounds[0], [start - shift, end - shift])
    columns = (
        excerpts[n].to_numpy()[row_ids]
        for n in (*DOC_KEY, "start", "is_probe", "is_member")
    )
    occurrences = np.column_stack(
        [*columns, shift, low + lead, low, word_end - rule.shingle_words + 1]
    )

    codes = pc.struct_field(seeds, "seed").combine_chunks().dictionary_encode().indices
    keys = np.column_stack(
        [*(excerpts[n].to_numpy()[row_ids] for n in ("circle", "tile")), codes]
    )
    order = np.lexsort([low + lead, *keys.T[::-1]])
    keys = keys[order]
    occurrences = occurrences[order]
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for group_start, group_end in pairwise([0, *boundaries.tolist(), len(keys)]):
        rows = occurrences[group_start:group_end].tolist()
        yield keys[group_start, :2].tolist(), [
            _SeedOccurrence(*row, shingles, word_bounds) for row in rows
        ]


def _find_matches(
    occurrences: list[_SeedOccurrence], rule: DedupConfig
) -> Iterator[tuple]:
    """Match each probe to its earliest similar member, and to one in another document if any."""

    def to_doc_span(occurrence: _SeedOccurrence, bounds: Bounds) -> tuple:
        start = occurrence.words.item(0, bounds[0])
        end = occurrence.words.item(1, bounds[1] + rule.shingle_words - 2)
        return (
            occurrence.doc_id,
            occurrence.text_hash,
            occurrence.shift + start,
            occurrence.shift + end,
        )

    members = [
        index for index, occurrence in enumerate(occurrences) if occurrence.is_member
    ]
    extents = [
        (occurrence.at, occurrence.low, occurrence.high) for occurrence in occurrences
    ]
    contexts = SeedContexts(occurrences[0].shingles, extents, members, rule)
    cross_doc_matched = set()
    for probe_idx, occurrence in reversed(list(enumerate(occurrences))):
        if not occurrence.is_probe:
            continue
        is_matched = False
        for member_idx in contexts.partners(probe_idx):
            if member_idx > probe_idx and probe_idx in cross_doc_matched:
                break
            first = occurrences[min(probe_idx, member_idx)]
            later = occurrences[max(probe_idx, member_idx)]
            is_shared = first.doc_id != later.doc_id
            if member_idx == probe_idx or (is_matched and not is_shared):
                continue
            if pair := _find_similar_passages(first, later, rule):
                is_matched = True
                yield *to_doc_span(first, pair[0]), first.doc_id, True, is_shared
                yield *to_doc_span(later, pair[1]), first.doc_id, False, is_shared
                if is_shared:
                    cross_doc_matched |= {probe_idx, member_idx}
                    break
        if probe_idx not in cross_doc_matched:
            yield occurrence.doc_id, occurrence.text_hash, occurrence.origin, None, None, None, None


def _find_similar_passages(
    a: _SeedOccurrence, b: _SeedOccurrence, rule: DedupConfig
) -> tuple[Bounds, Bounds] | None:
    """Return the shingle bounds of the longest similar passages around ``a`` and a later ``b``."""
    max_back = min(a.at - a.low, b.at - b.low)
    max_ahead = min(a.high - a.at, b.high - b.at)
    aligned = (
        seed.shingles[seed.at - max_back : seed.at + max_ahead] for seed in (a, b)
    )
    match_mask = np.equal(*aligned).tobytes() + b"\0"
    back = max_back - 1 - match_mask.rfind(0, 0, max_back)
    ahead = match_mask.find(0, max_back) - max_back

    verbatim = (a.at - back, a.at + ahead), (b.at - back, b.at + ahead)
    is_verbatim = back + ahead >= rule.passage_shingles

    disjoint = [(a, b)]
    if b.low < a.high:
        # Split overlapping context windows, since the overlap alone would make them look similar.
        splits = (
            split for split in (b.at - back, a.at + ahead) if a.at < split <= b.at
        )
        disjoint = [
            (a._replace(high=min(a.high, n)), b._replace(low=max(b.low, n)))
            for n in splits
        ]
    if is_verbatim:
        disjoint = [
            (first, later)
            for first, later in disjoint
            if later.high - later.low >= back + ahead
        ]
    matches = [
        pair
        for contexts in disjoint
        if (pair := _find_longest_similar_pair(*contexts, rule))
    ]
    if is_verbatim:
        matches.append(verbatim)
    return max(matches, key=lambda pair: pair[1][1] - pair[1][0], default=None)


def _find_longest_similar_pair(
    a: _SeedOccurrence, b: _SeedOccurrence, rule: DedupConfig
) -> tuple[Bounds, Bounds] | None:
    candidates_b = _candidate_passages(b, a, rule)
    for later, first in product(
        candidates_b, candidates_b and _candidate_passages(a, b, rule)
    ):
        (size_a, n_shared_a, start_a, end_a), (size_b, n_shared_b, start_b, end_b) = (
            first,
            later,
        )
        max_common = min(n_shared_a, n_shared_b)
        if max_common / (size_a + size_b - max_common) < rule.min_similarity:
            continue
        set_a = set(a.shingles[start_a:end_a])
        set_b = set(b.shingles[start_b:end_b])
        padding = size_a + size_b - (end_a - start_a) - (end_b - start_b)
        n_common = len(set_a & set_b)
        if (
            n_common / (len(set_a) + len(set_b) - n_common + padding)
            >= rule.min_similarity
        ):
            return (start_a, end_a), (start_b, end_b)
    return None


def _candidate_passages(
    seed: _SeedOccurrence, other: _SeedOccurrence, rule: DedupConfig
) -> list[tuple[int, int, int, int]]:
    """Return candidate passages around the seed as (size, n_shared, start, end), longest first.

    Each candidate starts and ends with a shared shingle. Short candidates are scored as if padded
    with unshared shingles, so an edit near a boundary neither hides a match nor pulls in the text
    beyond it.
    """
    other_shingles = set(other.shingles[other.low : other.high])
    shared_mask = bytes(
        map(other_shingles.__contains__, seed.shingles[seed.low : seed.high])
    )
    seed_offset = seed.at - seed.low
    min_size = rule.passage_shingles
    min_similarity = rule.min_similarity
    starts, ends, n_shared = [], [], 0
    for start, end in map(re.Match.span, _RUN_PATTERN.finditer(shared_mask)):
        if start <= seed_offset:
            starts.append((seed.low + start, n_shared))
        n_shared += end - start
        if end > seed_offset:
            ends.append((seed.low + end, n_shared))
    candidates = []
    for (start, shared_at_start), (end, shared_at_end) in product(starts, ends):
        size = max(end - start, min_size)
        n_shared = shared_at_end - shared_at_start
        if n_shared / size >= min_similarity:
            candidates.append((size, n_shared, start, end))
    return sorted(candidates, reverse=True)
