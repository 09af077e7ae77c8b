"""Executor-side helpers that batch excerpts by tile and compute their word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfold.llm import characters
from tallyfold.llm.arrays import mix64, concat_ranges, shingle_hashes
from tallyfold.llm.documents import DOC_KEY, slice_by_size, split_batches

_EXCERPT_KEY = ["circle", "tile", *DOC_KEY, "start"]


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup excerpts into small, deduplicated tables without splitting a tile.

    The input must be sorted by ``circle`` and ``tile``.
    """
    pending, last_key = [], None
    for batch in split_batches(batches):
        tile_keys = np.column_stack([batch["circle"], batch["tile"]])
        split_idx = int((tile_keys == tile_keys[-1]).all(axis=1).argmax())
        if pending and (tile_keys[-1] != last_key).any():
            yield _deduplicate_excerpts(
                pa.Table.from_batches([*pending, batch[:split_idx]])
            )
            pending, batch = [], batch[split_idx:]
        pending.append(batch)
        last_key = tile_keys[-1]
    if pending:
        yield _deduplicate_excerpts(pa.Table.from_batches(pending))


def shingle_texts(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hash at each word, the word offsets and each text's start offset.

    Word offsets have two rows: starts and ends. All offsets are in code points, relative to the
    concatenated texts.
    """
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    text_offsets = np.cumsum(sizes) - sizes
    hashes = []
    bounds = []
    for rows in slice_by_size(pc.binary_length(texts)):
        words = characters.split_words(
            characters.to_code_points(texts[rows].to_pylist())
        )
        lowered = map(
            str.encode, map(str.lower, words.vocabulary.to_numpy(zero_copy_only=False))
        )
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, lowered), np.uint64)[words.codes]
        )
        bounds.append(np.stack([words.starts, words.ends]) + text_offsets[rows.start])
    return (
        shingle_hashes(np.concatenate(hashes), shingle_words),
        np.hstack(bounds),
        text_offsets,
    )


def list_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode excerpts into (``owner``, ``shingle``) rows, keeping duplicates.

    Each shingle hash is combined with the hash of the excerpt's ``circle``.
    """
    for batch in split_batches(batches):
        shingles, word_bounds, text_offsets = shingle_texts(
            batch["text"], shingle_words
        )
        starts = np.searchsorted(word_bounds[0], text_offsets)
        counts = np.diff(starts, append=len(shingles)) - shingle_words + 1
        circle_hashes = np.repeat(
            mix64(batch["circle"].to_numpy().view(np.uint64)), counts
        )
        yield pa.record_batch(
            {
                "owner": np.repeat(batch["owner"].to_numpy(), counts),
                "shingle": (
                    shingles[concat_ranges(starts, counts)] ^ circle_hashes
                ).view(np.int64),
            }
        )


def _deduplicate_excerpts(excerpts: pa.Table) -> pa.Table:
    """Deduplicate and sort each tile's excerpts, ORing their probe and member flags."""
    indexed = excerpts.append_column("row", pa.array(np.arange(len(excerpts))))
    aggregates = [("row", "min"), ("is_probe", "any"), ("is_member", "any")]
    deduped = indexed.group_by(_EXCERPT_KEY, use_threads=False).aggregate(aggregates)
    deduped = deduped.sort_by([(name, "ascending") for name in _EXCERPT_KEY])
    columns = {
        name: excerpts[name].take(deduped["row_min"])
        for name in (*_EXCERPT_KEY, "seeds", "text")
    }
    return pa.table(
        columns | {flag: deduped[f"{flag}_any"] for flag in ("is_probe", "is_member")}
    )
