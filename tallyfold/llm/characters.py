"""Represent a slice of texts as one array of code points for vectorized processing."""

import unicodedata
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.arrays import concat_ranges

SPACE, NEWLINE = ord(" "), ord("\n")
# A form feed terminates each text. Form feeds within a text are replaced with newlines.
TEXT_END = ord("\f")
_ASCII_WHITESPACE = " \t\n\v\f\r"

# Longer words are split to bound the cost of junk text and scripts written without spaces.
MAX_WORD_LENGTH = 32


class Words(NamedTuple):
    """The code point span of each word and its index in ``vocabulary``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def segments(self, is_delimiter: np.ndarray) -> np.ndarray:
        """Return each word's segment index: the number of delimiters that precede it."""
        words_before = np.searchsorted(self.starts, np.flatnonzero(is_delimiter))
        return np.repeat(np.arange(len(words_before)), np.diff(words_before, prepend=0))


def to_code_points(texts: Iterable[str]) -> np.ndarray:
    """Concatenate texts into one code point array, terminating each with ``TEXT_END``."""
    joined = "".join(text.replace("\f", "\n") + "\f" for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype=np.uint32
) -> np.ndarray:
    """Map each character through ``func``, calling it once per distinct character."""
    seen = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    seen[code_points] = True
    lookup_table = np.zeros(len(seen), dtype)
    lookup_table[seen] = [func(chr(code_point)) for code_point in np.flatnonzero(seen)]
    return lookup_table.take(code_points)


def normalize_letters(code_points: np.ndarray, others: int) -> np.ndarray:
    """Lowercase letters and marks, and replace other non-whitespace characters with ``others``.

    ASCII whitespace is preserved; any other whitespace becomes a space.
    """

    def normalize_character(character: str) -> int:
        if unicodedata.category(character)[0] in "LM":
            return ord(character.lower()[0])
        if character in _ASCII_WHITESPACE:
            return ord(character)
        return SPACE if character.isspace() else others

    return map_code_points(code_points, normalize_character)


def is_whitespace(code_points: np.ndarray) -> np.ndarray:
    """Return an ASCII whitespace mask for an array of unsigned code points or bytes."""
    return (code_points == SPACE) | (code_points - ord("\t") <= ord("\r") - ord("\t"))


def split_long_words(code_points: np.ndarray) -> np.ndarray:
    """Split long words by inserting a space every ``MAX_WORD_LENGTH`` characters."""
    starts, ends = _word_bounds(code_points)
    too_long = ends - starts > MAX_WORD_LENGTH
    starts, n_splits = (
        starts[too_long],
        (ends - starts - 1)[too_long] // MAX_WORD_LENGTH,
    )
    split_points = np.repeat(starts, n_splits) + MAX_WORD_LENGTH * concat_ranges(
        np.ones_like(starts), n_splits
    )
    return np.insert(code_points, split_points, SPACE)


def split_words(code_points: np.ndarray) -> Words:
    """Split on ASCII whitespace and return the dictionary-encoded words with their spans."""
    starts, ends = _word_bounds(code_points)
    text = code_points.tobytes().decode("utf-32-le").lstrip(_ASCII_WHITESPACE)
    words = (
        pc.ascii_split_whitespace(pa.array([text]))
        .flatten()[: len(starts)]
        .dictionary_encode()
    )
    return Words(starts, ends, words.indices.to_numpy(), words.dictionary)


def _word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(is_whitespace(code_points), prepend=True))
    return boundaries[::2].copy(), boundaries[1::2].copy()
