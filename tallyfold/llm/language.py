"""Word-based language identification with character n-gram back-off (Jauhiainen et al., 2016)."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tallyfold.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from tallyfold.llm import characters
from tallyfold.llm.arrays import BatchMemoizer, SparseMatrix
from tallyfold.llm.documents import (
    map_texts,
    split_batches,
    sanitized_text,
    with_struct_fields,
)
from tallyfold.operators.joins import join_lookup

UNDETERMINED = "und"
# Feature level for whole words. Every other level is an n-gram length.
WORD_LEVEL = 0
# A feature unseen in a language is assigned the frequency min_frequency / UNSEEN_PENALTY.
UNSEEN_PENALTY = 10


class LanguageModel(NamedTuple):
    """Features and their per-language gains for each level, in back-off order.

    A gain is the feature's log frequency minus that of an unseen feature, so most gains are zero.
    """

    languages: list[str]
    levels: dict[int, tuple[pa.Array, SparseMatrix]]


def train_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    min_frequency: float = 1e-5,
    max_entries: int = 20_000_000,
) -> LanguageModel:
    """Train a model on word and character n-gram counts from each ``text`` that has a ``lang``.

    A word is a lowercased run of letters, padded with a space on each side for n-grams. Each
    language keeps the features whose relative frequency within a level is at least
    ``min_frequency``, so at most ``1 / min_frequency`` per level regardless of corpus size. The
    model is copied to every task, so a ValueError is raised if it exceeds ``max_entries`` across
    all languages. Duplicate rows are counted each time. If no labelled text contains a letter, the
    model has no languages.
    """
    counts = checkpoint_to_parquet(
        docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_count_features, longest_ngram),
            "lang string, feature string, n long, level long",
        )
        .groupBy("lang", "level", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    gain = log(frequency * UNSEEN_PENALTY / min_frequency)
    model_entries, n_entries = checkpoint_with_metrics(
        join_lookup(counts, totals, ["lang", "level"])
        .filter(frequency >= min_frequency)
        .select("lang", "level", "feature", gain.alias("gain")),
        count("*"),
    )
    if n_entries > max_entries:
        raise ValueError(
            f"The model would have {n_entries} entries; raise min_frequency."
        )
    model_entries = model_entries.toArrow()
    languages = pc.unique(model_entries["lang"]).sort()
    levels = {}
    for level in (WORD_LEVEL, *range(longest_ngram, 0, -1)):
        level_entries = model_entries.filter(pc.equal(model_entries["level"], level))
        features = pc.unique(level_entries["feature"])
        gains = SparseMatrix.from_entries(
            pc.index_in(level_entries["feature"], features).to_numpy(),
            pc.index_in(level_entries["lang"], languages).to_numpy(),
            level_entries["gain"].to_numpy(),
            len(languages),
        )
        levels[level] = features, gains
    return LanguageModel(languages.to_pylist(), levels)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full text.

    A word in the model's vocabulary contributes its log frequency in each language. Any other word
    backs off to the longest n-gram length with a match and contributes the mean over its known
    n-grams. The language with the highest sum is predicted, with ties broken alphabetically. The
    score is that language's softmax probability times the fraction of words with any known feature.
    Null texts, texts without letters and models without languages all give ``und`` and 0.
    """
    return with_struct_fields(docs, _prediction(model), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Set ``lang`` to the prediction, dropping undetermined rows and those below ``min_score``."""
    return (
        docs.withColumn("lang", _prediction(model))
        .filter(
            (col("lang.lang_pred") != UNDETERMINED) & (col("lang.score") >= min_score)
        )
        .withColumn("lang", col("lang.lang_pred"))
    )


def _prediction(model: LanguageModel) -> Column:
    return map_texts(
        partial(_predict, model), "struct<lang_pred: string, score: double>"
    )


def _tokenize(texts: list[str]) -> tuple[characters.Words, np.ndarray]:
    """Return the words in ``texts`` and the index of the text containing each word."""
    letters = characters.normalize_letters(
        characters.to_code_points(texts), others=characters.SPACE
    )
    code_points = characters.split_long_words(letters)
    words = characters.split_words(code_points)
    return words, words.segments(code_points == characters.TEXT_END)


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of source word indices and features for one level."""
    if level == WORD_LEVEL or len(words) == 0:
        return np.arange(len(words)), words
    # Don't pad unigrams: a lone space occurs in every language and carries no signal.
    padded = words if level == 1 else pc.binary_join_element_wise(" ", words, " ", "")
    ngram_counts = pc.utf8_length(padded).to_numpy() - level + 1
    word_ids = [
        np.flatnonzero(ngram_counts > start)
        for start in range(max(ngram_counts.max(), 1))
    ]
    ngrams = [
        pc.utf8_slice_codeunits(padded.take(indices), start, start + level)
        for start, indices in enumerate(word_ids)
    ]
    return np.concatenate(word_ids), pa.concat_arrays(ngrams)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, text_ids = _tokenize(batch["text"].to_pylist())
        langs = batch["lang"].dictionary_encode()
        keys = langs.indices.to_numpy().astype(np.int64)[text_ids] << 32 | words.codes
        keys, counts = np.unique(keys, return_counts=True)
        lang = langs.dictionary.take(keys >> 32)
        word = words.vocabulary.take(keys & 0xFFFFFFFF)
        yield pa.record_batch({"lang": lang, "word": word, "n": counts})


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for level in range(longest_ngram + 1):
            word_ids, features = _extract_features(batch["word"], level)
            counts = pa.table(batch.select(["lang", "n"]).take(word_ids))
            groups = counts.append_column("feature", features).group_by(
                ["lang", "feature"], False
            )
            sums = groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            yield from sums.append_column(
                "level", pa.repeat(level, len(sums))
            ).to_batches()


def _word_gains(model: LanguageModel, words: pa.Array) -> pa.Array:
    """Return each word's per-language gains from the first back-off level with a known feature."""
    gains = np.zeros((len(words), len(model.languages)))
    unmatched = np.arange(len(words))
    for level, (vocabulary, matrix) in model.levels.items():
        word_ids, features = _extract_features(words.take(unmatched), level)
        feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_known = np.bincount(word_ids, minlength=len(unmatched))
        gains[unmatched] = matrix.sum_rows(
            word_ids, feature_ids, 1 / n_known[word_ids], len(unmatched)
        )
        unmatched = unmatched[n_known == 0]
    return pa.FixedSizeListArray.from_arrays(
        pa.array(gains.ravel()), len(model.languages)
    )


def _predict(model: LanguageModel, slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    labels = pa.array([*model.languages, UNDETERMINED])
    word_gains = BatchMemoizer(partial(_word_gains, model)) if model.languages else None
    for texts in map(pa.Array.to_pylist, slices):
        label_ids, scores = (
            _best_languages(texts, word_gains) if word_gains else (0, 0.0)
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        label_ids = np.where(has_letter, label_ids, len(model.languages))
        fields = [labels.take(label_ids), np.where(has_letter, scores, 0.0)]
        yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _best_languages(
    texts: list[str], word_gains: BatchMemoizer
) -> tuple[np.ndarray, np.ndarray]:
    words, text_ids = _tokenize(texts)
    gain_lists = word_gains(words.vocabulary)
    gains = gain_lists.flatten().to_numpy().reshape(-1, gain_lists.type.list_size)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values.take(words.codes), len(texts))

    sums = np.column_stack([sum_by_text(language_gains) for language_gains in gains.T])
    n_words = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    # Words are not independent, so divide the log odds by the square root of the word count.
    odds = np.exp((sums - sums.max(axis=1, keepdims=True)) / np.sqrt(n_words)[:, None])
    return sums.argmax(axis=1), sum_by_text(gains.any(axis=1)) / n_words / odds.sum(
        axis=1
    )
