"""Tests for benchmark leak detection against a reference that fingerprints every window for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tallyfold.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def fingerprint(tokens):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in tokens], np.uint64
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) > len(
        tokens
    )


def reference_contamination(texts, items, config):
    def shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(config.shingle_words))))

    item_frequencies = Counter(shingle for item in items for shingle in shingles(item))
    idf_weights = {
        shingle: round(1000 * math.log1p(len(items) / n))
        for shingle, n in item_frequencies.items()
    }
    for doc_id, tokens in enumerate(re.findall(r"\w+", text.lower()) for text in texts):
        for item_id, item in enumerate(items):
            matches = []
            for start in range(max(len(tokens) - len(item), 0) + 1):
                window = tokens[start : start + len(item)]
                distance = (fingerprint(window) != fingerprint(item)).sum()
                overlap_weight = sum(
                    map(idf_weights.get, shingles(item) & shingles(window))
                )
                similarity = overlap_weight / sum(map(idf_weights.get, shingles(item)))
                if (
                    distance <= config.max_distance
                    and similarity >= config.min_similarity
                ):
                    matches.append((-similarity, distance, start))
            if matches:
                neg_similarity, distance, start = min(matches)
                yield doc_id, item_id, start, min(
                    len(item), len(tokens)
                ), distance, -neg_similarity


@pytest.mark.parametrize(
    "rule", [LeakConfig(), LeakConfig(2, 0.4, 7, 4)], ids=["default", "loose"]
)
def test_leaks_match_brute_force_window_search(spark, rule):
    rng = random.Random(1)
    preamble = words(8, "preamble")
    items = [
        preamble * (i % 2) + words(n, i) for i, n in enumerate([5, 20, 28, 20, 60, 41])
    ]
    texts = []
    for seed in range(40):
        leak = rng.choice(items)[rng.choice([0, 0, 2, 9]) :]
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            pos = rng.randrange(len(leak) + 1)
            leak[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        context = words(rng.choice([0, 30]), f"around {seed}")
        texts.append(
            " ".join(context[:10] + leak + context[10:] + leak * (seed % 9 == 0))
        )
    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents(spark, texts), benchmark, rule).drop("text_hash")
    expected = list(reference_contamination(texts, items, rule))
    assert sorted(leaks_df.collect()) == expected
    assert 8 < len(expected) < 40 and any(similarity < 1 for *_, similarity in expected)


def test_handles_edge_cases_long_texts_and_duplicates_above_broadcast_limit(
    spark, configure
):
    configure({"spark.tallyfold.broadcastBytes": -1})
    item = generate_text(30, "item", "bb")
    reformatted = "!!\n".join(
        word.capitalize() if word.isascii() else word for word in item.split()
    )
    contaminated = [
        (20, reformatted),
        (20, reformatted),
        (None, item),
        (21, f"{generate_text(100_000, 1)} {item}"),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "another text under that id"),
        (None, None),
    ]
    colliding_columns = dict.fromkeys(
        ["n", "text_hash", "words", "similarity"], lit("mine")
    )
    docs = table(spark, contaminated + clean, DOCUMENTS_SCHEMA).withColumns(
        colliding_columns
    )
    benchmark = table(
        spark, [(None, item), (1, item), (2, None), (3, ""), (4, "x")], BENCHMARK_SCHEMA
    )
    rows = flag_contaminated(docs, benchmark).collect()
    assert Counter(row[:2] for row in rows if row.contaminated) == Counter(contaminated)
    assert Counter(row[2:] for row in rows) == {
        ("mine", "mine", "mine", 1.0, True, 1): len(contaminated),
        ("mine", "mine", "mine", 0.0, False, 0): len(clean),
    }


def test_handles_empty_tables_and_plan_has_no_python_udfs(spark):
    docs = documents(spark, [generate_text(20, 1)]).withColumn(
        "contaminated", lit(True)
    )
    clean_df = drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA))
    assert clean_df.collect() == docs.collect()
    assert not re.search(
        "Python|Arrow", clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert drop_contaminated(
        docs.limit(0), table(spark, [(1, generate_text(20, 1))], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_handles_long_text_where_every_window_is_a_candidate(spark):
    benchmark = table(
        spark, [(1, "a " * 8), (2, generate_text(30, "item"))], BENCHMARK_SCHEMA
    )
    docs = documents(spark, ["a " * 500_000, f"{generate_text(30, 'item')}\n" * 5000])
    leaks_df = find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "start", "similarity"
    )
    assert sorted(leaks_df.collect()) == [(0, 1, 0, 1.0), (1, 2, 0, 1.0)]


def test_document_shorter_than_item_is_treated_as_single_window(spark):
    item = words(40, "item")
    texts = [
        " ".join(part)
        for part in (item[1:], item[:-1], item[2:-2], item[:20], item[:3])
    ]
    benchmark = table(spark, [(0, " ".join(item))], BENCHMARK_SCHEMA)
    actual = sorted(
        find_leaks(documents(spark, texts), benchmark).drop("text_hash").collect()
    )
    assert actual == list(reference_contamination(texts, [item], LeakConfig()))
    metrics = [(row.doc_id, row.size, row.similarity) for row in actual]
    assert metrics == [(0, 39, 35 / 36), (1, 39, 35 / 36), (2, 36, 32 / 36)]
