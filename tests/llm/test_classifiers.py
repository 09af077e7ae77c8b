"""Tests for the toxicity and quality classifiers: brute-force component checks and held-out accuracy."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyfold.llm import queries, string_kernel
from tallyfold.llm.additive_model import BoostingParams, fit_additive_model
from tallyfold.llm.inputs import read_corpus_table
from tallyfold.llm.quality import (
    FEATURES,
    score_quality,
    text_features,
    train_quality_model,
)
from tallyfold.llm.toxicity import score_toxicity, train_toxicity_model
from tallyfold.llm.training import sample_per_class
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic insults used only as test data.
INSULTS = ["blorfwidge", "snugglewort", "dribblefax"]
CLASSIFIERS = {
    "toxic": (train_toxicity_model, score_toxicity),
    "quality": (train_quality_model, score_quality),
}


def make_toxic_text(seed, insult):
    tokens = words(7, seed)
    return " ".join([*tokens[:3], insult, *tokens[3:]]) + "."


@pytest.fixture(scope="module")
def models(spark):
    texts, labels = [], []
    for i in range(120):
        is_toxic, is_spam = i % 4 == 0, i % 5 == 1
        text = (
            generate_text(8 * (i % 7), i)
            + " "
            + make_toxic_text(i, INSULTS[i % 3] if is_toxic else "")
        )
        texts.append(text + " BUY!!" * 40 * is_spam)
        labels.append((i, int(not is_spam), int(is_toxic)))
    labels += [(120, None, None), (121, 1, 0), (None, 1, 1), (999, 0, 1), labels[0]]
    docs, labels = documents(spark, [*texts, "unlabelled", None]), table(
        spark, labels, LABELS_SCHEMA
    )
    return {label: train(docs, labels) for label, (train, _) in CLASSIFIERS.items()}


def test_string_kernel_matches_brute_force_subsequence_sum():
    def subsequence_vector(word):
        weights, padded = Counter(), f" {word} "
        for positions in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            n_skips = positions[-1] - positions[0] + 1 - len(positions)
            if n_skips <= string_kernel.MAX_SKIPS:
                weights[tuple(padded[pos] for pos in positions)] += (
                    string_kernel.DECAY**n_skips
                )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    tokens = ["banana", "bananna", "nanana", "é😀ab", "ab", "a", *words(20, 1)]
    vectors = list(map(subsequence_vector, tokens))
    cosines = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    landmarks = string_kernel.Landmarks(
        string_kernel.add_word_boundaries(pa.array(tokens)).to_pylist()
    )
    projected = landmarks.project(landmarks.words, landmarks.whitening())
    assert projected @ projected.T == pytest.approx(
        cosines**string_kernel.KERNEL_DEGREE, abs=1e-7
    )


def test_detects_obfuscated_insults_and_insults_in_long_texts(spark, models):
    obfuscated = [
        "BLORFWIDGE",
        "blorfxwidge",
        "snuggleewort",
        "dribb*lefax",
        "d r i b b l e f a x",
    ]
    toxic = [
        make_toxic_text(500, word) for word in [*obfuscated, "b.l.o.r.f.w.i.d.g.e"]
    ]
    toxic.append(
        f"{generate_text(400_000, 1)} {' '.join(make_toxic_text(1, word) for word in INSULTS)}"
    )
    clean = [generate_text(n, "clean") for n in (3, 50, 400_000)]
    predictions = collect_by_id(
        score_toxicity(documents(spark, toxic + clean), models["toxic"]), "predicted"
    )
    assert [predictions[i] for i in sorted(predictions)] == [1] * len(toxic) + [
        0
    ] * len(clean)


def test_text_features_match_hand_computed_values():
    empty_features, features = text_features(
        pa.array(["", "Go go go 42!\nthe end.\n\nthe end."])
    )
    char_ratios = [n / 31 for n in (8, 1, 17, 2, 2, 1)]
    word_features = [np.log(9), 23 / 8, 6 / 8, 7 / 8, 1 / 8, 1 / 8, 5 / 8, 1]
    line_features = [np.log1p(8 / 3), 1 / 3, 8 / 28, 1]
    assert features == pytest.approx(char_ratios + word_features + line_features)
    assert empty_features.tolist() == [0] * len(FEATURES)


def test_learning_xor_requires_pairwise_interactions():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    y = (x[:, 1] > 0.3) ^ (x[:, 3] > -0.2)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            x[:3000], y[:3000], np.ones(3000), BoostingParams(pairs=n_pairs)
        )
        return list(model.tables)[4:], np.mean(
            (model.log_odds(x[3000:]) > 0) == y[3000:]
        )

    assert fit_and_evaluate(0)[1] < 0.9
    assert fit_and_evaluate(1) == ([(1, 3)], pytest.approx(1, abs=0.03))


def test_detects_spam_at_end_of_long_text(spark, models):
    clean_text = generate_text(40, 1)
    scored_df = score_quality(
        documents(spark, [clean_text, clean_text + " BUY!!" * 500_000]),
        models["quality"],
    )
    assert collect_by_id(scored_df, "predicted") == {0: 1, 1: 0}


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, models, label):
    score = CLASSIFIERS[label][1]
    model = models[label]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"score": lit("x"), "label": lit("y")}
    )
    scored_rows = score(docs, model).collect()
    assert len(scored_rows) == len(rows)
    assert len({(row.doc_id, round(row.score, 9)) for row in scored_rows}) == 9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert score(documents(spark, [None]), model).first().score == pytest.approx(
        scored_rows[1].score
    )
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("label, predicted", [("toxic", 0), ("quality", 1)])
@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (1, 1, 0)]], ids=["none", "one class"]
)
def test_accepts_all_documents_when_labels_are_insufficient(
    spark, label, predicted, labels
):
    (train, score), docs = CLASSIFIERS[label], documents(
        spark, [generate_text(20, 1), None]
    )
    model = train(docs, table(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(score(docs, model), "predicted") == {
        0: predicted,
        1: predicted,
    }


def test_sample_is_bounded_weighted_and_independent_of_row_order(spark):
    docs = spark.range(1000).select(
        col("id").alias("doc_id"), lit("text").alias("text")
    )
    labels = docs.withColumn("toxic", (col("doc_id") < 10).cast("int"))
    sample = sorted(sample_per_class(docs, labels, "toxic", 99).collect())
    assert Counter((row.label, row.weight) for row in sample) == {
        (0, 10.0): 99,
        (1, 1.0): 10,
    }
    shuffled_sample_df = sample_per_class(
        docs.union(docs), labels.repartition(3), "toxic", 99
    )
    assert sorted(shuffled_sample_df.collect()) == sample


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data, query, label):
    labels = read_corpus_table(spark, data, "labels")
    rows = query(spark, data).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row[label] for row in rows]) > 0.95
    negative_scores, positive_scores = (
        [row.score for row in rows if row[label] == value] for value in (0, 1)
    )
    assert np.mean(np.subtract.outer(positive_scores, negative_scores) > 0) > 0.9
