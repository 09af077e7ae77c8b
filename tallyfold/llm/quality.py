"""Document quality scoring with an interpretable additive model over document-level features."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.functions.arrow import to_lists, to_matrix
from tallyfold.llm import characters
from tallyfold.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tallyfold.llm.arrays import mix64, shingle_hashes
from tallyfold.llm.documents import map_texts
from tallyfold.llm.training import (
    fit_on_executor,
    sample_per_class,
    logistic,
    with_score,
)

# Ratios of the six character classes, followed by word-level and line-level features.
FEATURES = (
    "blanks",
    "capitals",
    "other_letters",
    "digits",
    "commas_and_stops",
    "symbols",
    "log_words",
    "word_length",
    "short_words",
    "words_starting_with_letter",
    "words_ending_in_symbol",
    "words_equal_to_previous",
    "distinct_words",
    "distinct_word_triples",
    "log_words_per_line",
    "repeated_lines",
    "characters_in_repeated_lines",
    "lines_ending_a_sentence",
)
_BLANK, _CAPITAL, _LETTER, _DIGIT, _STOP, _SYMBOL = range(6)
_SHORT_WORD_LENGTH = 3
_HASH_BITS = 42


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on a sample of at most ``per_class`` documents from each class, good and bad.

    The sample is reweighted to the true class proportions. The model's tables are keyed by index
    into ``FEATURES``. See ``sample_per_class`` for how unexpected labels are handled. With no
    labels, every text scores 0.5.
    """
    features = map_texts(
        lambda slices: map(to_lists, map(text_features, slices)), "array<double>"
    )
    examples = sample_per_class(docs, labels, label, per_class).select(
        "doc_id", "label", "weight", features.alias("features")
    )
    return fit_on_executor(examples, partial(_fit, boosting)) or AdditiveModel(
        0.0, [], {}
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted`` to each row, based only on its full text.

    The score estimates the probability of label 1. A null or empty text is scored like any other,
    with all features set to zero.
    """
    return with_score(docs, map_texts(partial(_predict_scores, model), "double"))


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Ratios with a zero denominator are zero."""
    texts = texts.to_pylist()
    code_points = characters.to_code_points(texts)
    classes = characters.map_code_points(code_points, _classify_character, np.uint8)
    n_characters = np.array([len(text) for text in texts])
    text_offsets = np.cumsum(n_characters + 1) - n_characters - 1
    char_counts = [
        np.add.reduceat(classes == c, text_offsets, dtype=np.int32) for c in range(1, 6)
    ]
    char_counts.insert(_BLANK, n_characters - sum(char_counts))

    words = characters.split_words(code_points)
    rows = words.segments(code_points == characters.TEXT_END)

    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(rows[selector], minlength=len(texts))

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        starts = np.flatnonzero(rows[n - 1 :] == rows[: max(len(rows) - n + 1, 0)])
        hashes = shingle_hashes(word_hashes, n)[starts] >> (64 - _HASH_BITS)
        keys = np.sort(rows[starts] << _HASH_BITS | hashes.view(np.int64))
        return count_per_text(starts[np.diff(keys, prepend=-1) != 0]) / np.maximum(
            count_per_text(starts), 1
        )

    word_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))[
        words.codes
    ]
    first_char_class = classes[words.starts]
    n_words = np.bincount(rows, minlength=len(texts))
    word_stats = [
        n_characters - char_counts[_BLANK],
        count_per_text(words.ends - words.starts <= _SHORT_WORD_LENGTH),
        count_per_text((first_char_class == _CAPITAL) | (first_char_class == _LETTER)),
        count_per_text(classes[words.ends - 1] == _SYMBOL),
        count_per_text(np.diff(rows << 32 | words.codes, prepend=-1) == 0),
    ]
    n_lines, *line_ratios = np.array([_line_features(text) for text in texts]).T
    return np.column_stack(
        [
            *(counts / np.maximum(n_characters, 1) for counts in char_counts),
            np.log1p(n_words),
            *(counts / np.maximum(n_words, 1) for counts in word_stats),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            *line_ratios,
        ]
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BLANK
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _STOP if character in ",." else _SYMBOL


def _line_features(text: str) -> tuple[float, float, float, float]:
    """Return the number of non-blank lines and the last three ``FEATURES``."""
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    if not lines:
        return 0, 0, 0, 0
    distinct = set(lines)
    return (
        len(lines),
        1 - len(distinct) / len(lines),
        1 - sum(map(len, distinct)) / sum(map(len, lines)),
        sum(line[-1] in ".!?" for line in lines) / len(lines),
    )


def _fit(boosting: BoostingParams, examples: pa.Table) -> AdditiveModel:
    examples = examples.sort_by("doc_id")
    labels = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    return fit_additive_model(
        to_matrix(examples["features"]), labels, weights, boosting
    )


def _predict_scores(
    model: AdditiveModel, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        yield pa.array(logistic(model.log_odds(text_features(texts))))
