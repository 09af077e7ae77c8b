"""Executor-side co-occurrence counting, with one bitmap per item and one bit per basket."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.functions.arrow import flatten_with_indices


def build_item_bitmaps(
    baskets: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct items in code point order and a basket membership bitmap for each."""
    basket_idx, items = flatten_with_indices(baskets)
    unique_items = pc.unique(items).sort()
    bitmaps = np.zeros((len(unique_items), len(baskets) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (basket_idx % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps, (np.asarray(pc.index_in(items, unique_items)), basket_idx // 64), masks
    )
    return unique_items, bitmaps


def count_baskets(bitmaps: np.ndarray) -> np.ndarray:
    """Count the baskets (set bits) in each bitmap."""
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def find_frequent_pairs(bitmaps: np.ndarray, min_count: int) -> np.ndarray:
    """Return (i, j, count) for each bitmap pair i < j sharing at least ``min_count`` baskets."""
    pairs = [np.empty((0, 3), np.int64)]
    for i, bitmap in enumerate(bitmaps):
        counts = count_baskets(bitmap & bitmaps[i + 1 :])
        (frequent_idx,) = np.nonzero(counts >= min_count)
        pairs.append(
            np.column_stack(
                [
                    np.full_like(frequent_idx, i),
                    frequent_idx + i + 1,
                    counts[frequent_idx],
                ]
            )
        )
    return np.concatenate(pairs)
