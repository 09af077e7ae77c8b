"""Tests for language identification against a reference back-off model and on held-out texts."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyfold.llm import queries
from tallyfold.llm.inputs import read_documents
from tallyfold.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(200, seed, lang), lang) for lang in SYLLABLES for seed in range(3)
]
MIN_FREQUENCY = 0.002


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_ROWS,
        (None, "aa"),
        ("words without a language", None),
        ("123", "digits"),
    ]
    return train_language_model(
        table(spark, rows, LABELLED_SCHEMA), min_frequency=MIN_FREQUENCY
    )


def features(word, level):
    padded = word if level == 1 else f" {word} "
    return (
        [padded[pos : pos + level] for pos in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def plain_prediction(text):
    freq_tables = {}
    for lang in SYLLABLES:
        training_tokens = re.findall(
            r"\w+", " ".join(t for t, label in TRAINING_ROWS if label == lang).lower()
        )
        for level in range(5):
            counts = Counter(
                feature for word in training_tokens for feature in features(word, level)
            )
            frequencies = {feature: n / counts.total() for feature, n in counts.items()}
            freq_tables[lang, level] = {
                f: freq for f, freq in frequencies.items() if freq >= MIN_FREQUENCY
            }
    log_scores = dict.fromkeys(SYLLABLES, 0)
    n_known = 0
    tokens = re.findall(r"\w+", text.lower())
    for word in tokens:
        for level in (0, 4, 3, 2, 1):
            known = [
                f
                for f in features(word, level)
                if any(f in freq_tables[x, level] for x in log_scores)
            ]
            if known:
                n_known += 1
                for lang in log_scores:
                    log_probs = [
                        math.log(freq_tables[lang, level].get(f, MIN_FREQUENCY / 10))
                        for f in known
                    ]
                    log_scores[lang] += sum(log_probs) / len(log_probs)
                break
    best_lang = max(log_scores, key=log_scores.get)
    normalizer = sum(
        math.exp((total - log_scores[best_lang]) / math.sqrt(len(tokens)))
        for total in log_scores.values()
    )
    return best_lang, pytest.approx(n_known / len(tokens) / normalizer)


def test_scores_match_reference_backoff_model(spark, model):
    texts = [generate_text(n, 99, lang) for lang in SYLLABLES for n in (1, 2, 30)]
    texts += ["Kaung qqq", "ka ung", "xßx", "жаsch MO, mo!", "qqq"]
    predictions = collect_by_id(identify_language(documents(spark, texts), model))
    assert [predictions[i][-2:] for i in range(len(texts))] == list(
        map(plain_prediction, texts)
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = generate_text(150_000, 1, "aa") + " " + generate_text(300_000, 1, "cc")
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "cc"


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": lit("x"), "a.b": lit(1)}
    )
    result = identify_language(docs.union(docs), model)
    assert result.columns == ["doc_id", "text", "score", "a.b", "lang_pred"]
    rows = result.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(0, 0), (1, 0), (2, 0), (4, 0)}


def test_filter_drops_low_scoring_documents_and_sets_language(spark, model):
    docs = documents(spark, [generate_text(20, 7, "bb"), None, "42", "漢字 かな"])
    assert collect_by_id(filter_by_language_score(docs, model), "lang") == {0: "bb"}


def test_handles_ties_and_empty_tables(spark):
    docs = documents(spark, ["same"])
    tied_model = train_language_model(
        table(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    assert identify_language(docs, tied_model).first()[-2:] == ("x", 0.5)
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_language(docs, empty_model).first()[-2:] == ("und", 0.0)
    assert identify_language(documents(spark, []), tied_model).isEmpty()


def test_raises_when_model_exceeds_max_entries(spark):
    with pytest.raises(ValueError, match="raise min_frequency"):
        train_language_model(
            table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=100
        )


def test_held_out_accuracy(spark, data):
    joined_df = queries.language_id(spark, data).join(
        read_documents(spark, data), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in joined_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98
