"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

A sentence's score is the maximum of its word scores, so benign words neither offset a toxic word
nor accumulate into a false positive. The SVM is trained on the top-scoring word of each labelled
sentence (multiple-instance learning; Andrews et al., 2002), with the kernel approximated through
Nystroem landmarks. A document's score pools its top-k sentences, so toxic content is not diluted
in a long document and a single spurious match does not flag it.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    left,
    lit,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tallyfold.checkpoints import checkpoint
from tallyfold.functions.arrow import to_lists, to_matrix
from tallyfold.llm import characters
from tallyfold.llm.arrays import BatchMemoizer, lists_by_row
from tallyfold.llm.documents import map_texts
from tallyfold.llm.string_kernel import Landmarks, add_word_boundaries
from tallyfold.llm.training import (
    fit_on_executor,
    sample_per_class,
    fit_linear_svm,
    logistic,
    with_score,
)

# Sentences without punctuation are split after this many words.
MAX_SENTENCE_WORDS = 24
# Number of top-scoring sentences that determine a document's score.
TOP_K_SENTENCES = 4
# How far below the decision boundary a toxic document's sentence can be and still be labelled toxic.
_CLEAN_BIAS = 0.5
# Log odds assigned to a document that lies exactly on the margin.
_LOG_ODDS_PER_MARGIN = 4.0
# Additive smoothing for the initial stem odds: extra words per document and clean votes per stem.
_EXTRA_WORDS, _EXTRA_CLEAN_VOTES = 50, 0.3
# Odds threshold high enough that a few mislabelled documents cannot push a stem over it.
_CONFIDENT_ODDS = 1.5
_MIN_STEM_LENGTH = len(" abc")
_BATCH_ROWS = 1024

WordScorer = Callable[[pa.Array], pa.Array]


class SentenceModel(NamedTuple):
    """Sentence classifier whose margin is ``bias`` plus the maximum of ``word_scores``."""

    word_scores: WordScorer
    bias: float


class ToxicityModel(NamedTuple):
    """Document classifier. ``pooling`` weights the top margins, log sentence count and intercept."""

    sentences: SentenceModel
    pooling: np.ndarray


class _Sentences(NamedTuple):
    """A batch of texts tokenized into sentences and words.

    Per word: sentence index (``numbers``) and index into ``vocabulary`` (``codes``).
    Per sentence: offset of the first word (``firsts``) and text index (``texts``).
    """

    numbers: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    firsts: np.ndarray
    texts: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 4000,
    n_landmarks: int = 512,
    passes: int = 2,
    cost: float = 3.0,
) -> ToxicityModel:
    """Train a toxicity model on a sample of at most ``per_class`` documents per class.

    A labelled document may be a single sentence. Otherwise its label is propagated to its
    top-scoring sentences, ranked first by the stems most associated with toxic documents and in
    later ``passes`` by the current model. Each pass therefore adds at most ``TOP_K_SENTENCES``
    examples per document, and none for a toxic document with no sentence above the threshold.
    ``cost`` is the penalty for margin violations. Duplicate texts count once. See
    ``sample_per_class`` for invalid and conflicting labels. With no toxic examples, the model
    always predicts clean.
    """
    sampled_docs = sample_per_class(docs, labels, label, per_class)
    sample = checkpoint(sampled_docs.select("label", "text").distinct())
    toxic_stems = _find_toxic_stems(sample, n_landmarks // 2)
    model = SentenceModel(partial(_stem_scores, toxic_stems), -1 - _CLEAN_BIAS)
    labelled_dfs = []
    for _ in range(passes):
        labelled_dfs.append(checkpoint(_label_sentences(sample, model)))
        examples = (
            reduce(DataFrame.unionByName, labelled_dfs)
            .groupBy("label", "word")
            .agg(count("*").alias("n_sentences"), F.max("margin").alias("margin"))
        )
        fit = partial(_fit_sentence_model, list(toxic_stems), n_landmarks, cost)
        model = fit_on_executor(examples, fit) or model
    pooling = fit_on_executor(
        _with_top_sentences(sample, model).drop("sentences"), _fit_pooling
    )
    return ToxicityModel(model, _always_clean_weights() if pooling is None else pooling)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label, based only on each row's full text.

    Case and symbols within a word are ignored, and space-separated single letters are merged into
    one word. Null texts and texts without letters score 0. Duplicate rows get the same score.
    """
    return with_score(docs, map_texts(partial(_predict_scores, model), "double"))


def _always_clean_weights() -> np.ndarray:
    return np.append(np.zeros(TOP_K_SENTENCES + 1), -1)


def _split_sentences(texts: pa.Array) -> _Sentences:
    chars = characters.to_code_points(texts.to_pylist())
    is_terminator = (chars == ord(".")) | (chars == ord("!")) | (chars == ord("?"))
    chars = characters.normalize_letters(chars, others=0)
    chars[is_terminator & np.roll(characters.is_whitespace(chars), -1)] = (
        characters.NEWLINE
    )
    chars = chars[chars != 0]
    is_letter = chars > characters.SPACE
    is_isolated = is_letter & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    is_letter_gap = (
        (chars == characters.SPACE) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    chars = characters.split_long_words(chars[~is_letter_gap])

    words = characters.split_words(chars)
    is_text_end = chars == characters.TEXT_END
    is_start = (
        np.diff(words.segments(is_text_end | (chars == characters.NEWLINE)), prepend=-1)
        > 0
    )
    offsets = np.arange(len(is_start))
    is_start = (
        offsets - np.maximum.accumulate(offsets * is_start)
    ) % MAX_SENTENCE_WORDS == 0
    text_ids = words.segments(is_text_end)[is_start]
    return _Sentences(
        np.cumsum(is_start) - 1,
        words.codes,
        words.vocabulary,
        offsets[is_start],
        text_ids,
    )


def _score_sentences(
    sentences: _Sentences, model: SentenceModel, n_texts: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's pooling features, and the top word and margin of its top-k sentences.

    In the features, margins are clipped to [-1, 1] and missing sentences are padded with -1.
    """
    word_scores = (
        model.word_scores(sentences.vocabulary).to_numpy().round(9)[sentences.codes]
    )
    max_scores = np.maximum.reduceat(word_scores, sentences.firsts)
    ranks = np.arange(len(max_scores)) - np.searchsorted(
        sentences.texts, sentences.texts
    )
    top_indices = np.lexsort((-max_scores, sentences.texts))[ranks < TOP_K_SENTENCES]
    text_ids = sentences.texts[top_indices]
    margins = model.bias + max_scores[top_indices]
    top_margins = np.full((n_texts, TOP_K_SENTENCES), -1.0)
    top_margins[text_ids, ranks[ranks < TOP_K_SENTENCES]] = margins.clip(-1, 1)
    log_counts = np.log1p(np.bincount(sentences.texts, minlength=n_texts))

    max_offsets = np.flatnonzero(word_scores == max_scores[sentences.numbers])
    codes = sentences.codes[
        max_offsets[np.searchsorted(max_offsets, sentences.firsts[top_indices])]
    ]
    fields = sentences.vocabulary.take(codes), margins
    top_sentences = lists_by_row(
        text_ids, pa.StructArray.from_arrays(fields, ["word", "margin"]), n_texts
    )
    return np.column_stack([top_margins, log_counts, np.ones(n_texts)]), top_sentences


def _score_slices(model: SentenceModel, slices: Iterator[pa.Array]) -> Iterator[tuple]:
    memoized_model = model._replace(word_scores=BatchMemoizer(model.word_scores))
    return (
        _score_sentences(_split_sentences(texts), memoized_model, len(texts))
        for texts in slices
    )


def _predict_scores(
    model: ToxicityModel, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for features, top_sentences in _score_slices(model.sentences, slices):
        has_words = top_sentences.value_lengths().to_numpy() > 0
        yield pa.array(
            logistic(_LOG_ODDS_PER_MARGIN * features @ model.pooling) * has_words
        )


def _with_top_sentences(sample: DataFrame, model: SentenceModel) -> DataFrame:
    def score_batches(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features, top_sentences in _score_slices(model, slices):
            yield pa.StructArray.from_arrays(
                [to_lists(features), top_sentences], ["measures", "sentences"]
            )

    schema = "struct<measures: array<double>, sentences: array<struct<word: string, margin: double>>>"
    return sample.select(
        "label", map_texts(score_batches, schema).alias("found")
    ).select("label", "found.*")


def _label_sentences(sample: DataFrame, model: SentenceModel) -> DataFrame:
    """Propagate document labels to top sentences, requiring a minimum margin for toxic labels."""
    return (
        _with_top_sentences(sample, model)
        .select("label", inline("sentences"))
        .filter((col("label") == 0) | (col("margin") > -_CLEAN_BIAS))
    )


def _distinct_words(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slices:
        sentences = _split_sentences(texts)
        keys = np.sort(sentences.texts[sentences.numbers] << 32 | sentences.codes)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        words = add_word_boundaries(sentences.vocabulary).take(keys & 0xFFFFFFFF)
        yield lists_by_row(keys >> 32, words, len(texts))


def _find_toxic_stems(sample: DataFrame, limit: int) -> dict[str, float]:
    """Return the word prefixes with the highest toxic odds, giving short documents more weight.

    When several prefixes match exactly the same words, only the longest is kept.
    """
    doc_weight = 1 / sqrt(size("words") + _EXTRA_WORDS)
    label = col("label")
    toxic_weight = F.sum(col("vote") * label)
    clean_weight = F.sum(col("vote") * (1 - label))
    lengths = sequence(lit(_MIN_STEM_LENGTH), F.length("word"))
    return dict(
        sample.select(
            "label", map_texts(_distinct_words, "array<string>").alias("words")
        )
        .select("label", doc_weight.alias("vote"), explode("words").alias("word"))
        .filter(F.length("word") >= _MIN_STEM_LENGTH)
        .groupBy("label", "word")
        .agg(F.sum("vote").alias("vote"))
        .withColumn("length", explode(lengths))
        .groupBy(left("word", "length").alias("stem"))
        .agg(
            F.round(toxic_weight / (clean_weight + _EXTRA_CLEAN_VOTES), 9).alias("odds")
        )
        .filter(col("odds") > 0)
        .groupBy(left("stem", lit(_MIN_STEM_LENGTH)), "odds")
        .agg(F.max("stem").alias("stem"))
        .select("stem", "odds")
        .orderBy(desc("odds"), xxhash64("stem"))
        .limit(limit)
        .collect()
    )


def _stem_scores(odds: dict[str, float], words: pa.Array) -> pa.Array:
    """Score each word by its highest stem odds, scaled so that 1 is the labelling threshold."""
    stems = pa.array(list(odds), pa.string())
    padded = add_word_boundaries(words)
    values = np.array([*odds.values(), 0])
    scores = np.zeros(len(words))
    for length in set(map(len, odds)):
        indices = pc.index_in(
            pc.utf8_slice_codeunits(padded, 0, length), stems
        ).fill_null(-1)
        scores = np.maximum(
            scores, values[indices.to_numpy()] / min(_CONFIDENT_ODDS, values.max() / 2)
        )
    return pa.array(scores)


def _kernel_scores(
    landmarks: Landmarks, weights: np.ndarray, words: pa.Array
) -> pa.Array:
    return pa.array(landmarks.project(add_word_boundaries(words).to_pylist(), weights))


def _augment_with_obfuscations(examples: pa.Table) -> Iterator[tuple[str, int, float]]:
    """Yield (word, label, weight) per example, plus variants of toxic words with ``*`` inserted."""
    columns = (
        add_word_boundaries(examples["word"]),
        examples["label"],
        examples["n_sentences"],
    )
    for word, label, weight in zip(*(column.to_pylist() for column in columns)):
        yield word, label, weight
        positions = range(2, len(word) - 1) if label else ()
        yield from (
            (f"{word[:i]}*{word[i:]}", label, weight / len(positions))
            for i in positions
        )


def _fit_sentence_model(
    suspects: list[str], n_landmarks: int, cost: float, examples: pa.Table
) -> SentenceModel:
    """Fit the sentence SVM, using toxic stems (``suspects``) and hard negatives as landmarks."""
    sort_keys = [
        (name, "descending") for name in ("margin", "n_sentences", "word", "label")
    ]
    words, labels, weights = zip(
        *_augment_with_obfuscations(examples.sort_by(sort_keys))
    )
    hard_negatives = (word for word, label in zip(words, labels) if not label)
    landmarks = Landmarks(
        list(dict.fromkeys([*suspects, *hard_negatives]))[:n_landmarks]
    )
    whitening = landmarks.whitening()

    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for offset in range(0, len(words), _BATCH_ROWS):
        rows = slice(offset, offset + _BATCH_ROWS)
        features[rows, :-1] = landmarks.project(words[rows], whitening)
    coefficients = fit_linear_svm(features, np.array(labels), cost * np.array(weights))
    word_scores = partial(_kernel_scores, landmarks, whitening @ coefficients[:-1])
    return SentenceModel(word_scores, float(coefficients[-1]))


def _fit_pooling(documents: pa.Table) -> np.ndarray:
    labels = documents["label"].to_numpy()
    if not labels.any():
        return _always_clean_weights()
    return fit_linear_svm(
        to_matrix(documents["measures"]), labels, np.ones(len(labels))
    )
