"""Tests for passage deduplication: its guarantees and agreement with exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyfold.llm.paragraphs import DedupConfig, cut_paragraphs
from tallyfold.llm.repeated_passages import (
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.events import logged_tasks
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    brute_force_components,
    table,
    words,
)


def shingles(tokens, length):
    return list(zip(*(tokens[offset:] for offset in range(length))))


def test_selects_most_selective_banding_that_meets_target_recall():
    assert DedupConfig().banding() == (9, 4)
    assert 1 - (1 - 0.8**4) ** 9 >= 0.99 > 1 - (1 - 0.8**5) ** 8
    with pytest.raises(ValueError, match="cannot reach"):
        DedupConfig(max_hashes=2).banding()


def test_line_clusters_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = words(60, "boilerplate")
    lines = [words(100, seed) for seed in range(6)]
    lines += [
        boilerplate + words(rng.randint(3, 25), f"tail {seed}") for seed in range(30)
    ]
    for edit_id in range(150):
        line = list(rng.choice([lines[0], rng.choice(lines)]))
        for pos in rng.sample(range(len(line)), rng.randint(0, 3)):
            line[pos] = f"edit{edit_id}"
        lines.append(line)
    rng.shuffle(lines)
    shingle_sets = [set(shingles(line, 5)) for line in lines]
    components = brute_force_components(
        range(len(lines)),
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8,
    )
    component_sizes = Counter(components.values())
    lines_only_config = DedupConfig(passage_words=1000, recall=0.999999, max_hashes=120)
    duplicates_df = find_duplicate_passages(
        documents(spark, map(" ".join, lines)), lines_only_config, tile_rows=16
    )
    assert sorted(
        duplicates_df.select("doc_id", "first_id", "is_first", "is_shared").collect()
    ) == [
        (i, first_id, i == first_id, True)
        for i, first_id in components.items()
        if component_sizes[first_id] > 1
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    line = " ".join(words(30, "line"))
    passages = [words(50 + seed, f"passage {seed // 2}") for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 first\n{line}\nshort line",
        f"😀😀 second\n{line.upper()}\nshort line",
        "\n".join(["between", " ".join(words(30, "twice"))] * 2),
        " ".join(words(200_000, "long")) + "\n" + line,
        *(
            " ".join(words(7 * i, i) + passage + words(90, -i - 1))
            for i, passage in enumerate(passages)
        ),
    ]
    duplicate_row_text = " ".join(words(80, "own"))
    rows = [
        *enumerate(texts),
        (100, duplicate_row_text),
        (100, duplicate_row_text),
        (None, line),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"spans": lit(1), "of": lit(2)}
    )
    result = remove_duplicate_passages(docs).cache()
    assert result.select("spans", "of").collect() == [(1, 2)] * len(rows)
    return dict(rows), collect_by_id(result)


def test_preserves_text_of_edge_cases_first_occurrences_and_duplicate_rows(cleaned):
    before, after = cleaned
    for doc_id in [*range(9), 100, None]:
        assert after[doc_id][1:] == (before[doc_id], 1, 2, [], 0, None, doc_id == 8)


def test_removes_duplicate_lines_but_keeps_short_lines(cleaned):
    before, after = cleaned
    assert (after[9].text, after[9].duplicate_of) == ("😀😀 second\n\nshort line", 8)
    assert after[10].text.startswith(before[10][: len(before[10]) // 2])
    assert after[10].duplicate_of == 10 and len(after[10].text.split()) <= 32
    assert after[11].text == before[11].split("\n")[0] + "\n"
    for doc_id, row in after.items():
        assert row.removed_chars == len(before[doc_id] or "") - len(row.text or "")


def test_deduplicates_long_passages_at_any_offset(cleaned):
    before, after = cleaned
    for first_id in range(12, 32, 2):
        assert after[first_id].text == before[first_id]
        assert after[first_id + 1].duplicate_of == first_id
        assert (
            after[first_id + 1].text.split()[-90:] == before[first_id + 1].split()[-90:]
        )
    shingle_counts = Counter(
        shingle
        for i in range(12, 32)
        for shingle in shingles(after[i].text.split(), 50)
    )
    assert max(shingle_counts.values()) == 1


def test_shares_passage_flags_both_documents_but_not_self_duplicates(cleaned):
    flagged_ids = {doc_id for doc_id, row in cleaned[1].items() if row.shares_passage}
    assert flagged_ids == {8, 9, 11, *range(12, 32)}


def test_empty_table_returns_empty_result(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


def test_fully_removes_near_duplicate_passages_within_or_across_lines(spark):
    # The passages and their edits are synthetic test data.
    edits = [
        (60, lambda p: p[:30] + ["edit"] + p[31:]),
        (52, lambda p: p[:26] + ["edit"] + p[27:]),
        (100, lambda p: p[:33] + ["edit"] + p[34:66] + ["edit"] + p[67:]),
        (50, lambda p: p[:25] + ["edit"] + p[25:]),
        (51, lambda p: p[:25] + p[26:]),
        (60, lambda p: p[30:] + p[:30]),
        (60, lambda p: p[:15] + ["edit"] + p[16:45] + ["edit"] + p[46:]),
    ]
    texts, expected = [], []
    for case, (length, edit) in enumerate(edits * 10):
        passage = words(length, f"edited {case}")
        a, b = (set(shingles(variant, 5)) for variant in (passage, edit(passage)))
        is_similar = len(a & b) / len(a | b) >= 0.8
        for is_copy, variant in enumerate([passage, edit(passage)]):
            context = [f"w{len(texts)}x{pos}" for pos in range(150)]
            tokens, width = (
                context[:case] + variant + context[case:],
                [9, 1000][case % 2],
            )
            lines = (
                " ".join(tokens[pos : pos + width])
                for pos in range(0, len(tokens), width)
            )
            texts.append("\n".join(lines))
            should_remove = is_copy and is_similar
            expected.append(
                (context, 2 * case, True)
                if should_remove
                else (tokens, None, is_similar)
            )
    rows = sorted(remove_duplicate_passages(documents(spark, texts)).collect())
    assert [
        (row.text.split(), row.duplicate_of, row.shares_passage) for row in rows
    ] == expected
    assert sum(is_shared for *_, is_shared in expected) == 120


def test_repeated_word_yields_sparse_evenly_spaced_seeds():
    batch = pa.record_batch({"doc_id": [0], "text_hash": [0], "text": ["a " * 100]})
    rows = [
        row
        for output_batch in cut_paragraphs(DedupConfig(), [batch])
        for row in output_batch.to_pylist()
    ]
    seeds = [row["start"] // 2 + row["lead"] for row in rows if row["lead"] is not None]
    assert seeds == [0, 16, 32, 48, 64, 80]


def test_finds_near_duplicates_in_skewed_seed_buckets_and_within_document(spark):
    # The passages and their edits are synthetic test data.
    head = words(28, "head")
    tail = words(28, "tail")
    repeated = words(60, "own")
    passages = [head, tail] * 10 + [head + [edit] + tail for edit in ("one", "two")]
    passages.append(repeated + repeated[:30] + ["edit"] + repeated[31:])
    texts = [
        " ".join(passage + [f"w{i}x{pos}" for pos in range(40)])
        for i, passage in enumerate(passages)
    ]
    docs = documents(spark, texts)
    duplicates = (
        find_duplicate_passages(docs.union(docs), tile_rows=3)
        .filter("is_shared OR NOT is_first")
        .collect()
    )
    assert {
        (row.doc_id, len(texts[row.doc_id][row.start : row.end].split()), *row[4:])
        for row in duplicates
    } == {
        (20, 57, 20, True, True),
        (21, 57, 20, False, True),
        (22, 60, 22, False, False),
    }


def test_deduplicates_short_texts_with_short_lines(spark):
    line_lengths = [(12, 13, 12), (3, 30), (4, 4), (2,)]
    texts = [
        "\n".join(" ".join(words(n, (lengths, i))) for i, n in enumerate(lengths))
        for lengths in line_lengths
    ]
    rows = sorted(
        remove_duplicate_passages(
            documents(spark, [*texts, *texts, f"{texts[0]} more"])
        ).collect()
    )
    assert [(row.text, row.duplicate_of, row.shares_passage) for row in rows] == [
        *((text, None, True) for text in texts),
        *(("", first_id, True) for first_id in (0, 1, 2, 3, 0)),
    ]


def make_boilerplate_corpus(n_docs):
    """Yield synthetic texts sharing a boilerplate line; one in 50 is a near-duplicate of the previous text."""
    boilerplate = words(30, "boilerplate")
    for i in range(n_docs):
        source_id = i - (i % 50 == 1)
        body = [f"w{source_id}x{pos}" for pos in range(30)]
        yield " ".join(
            [f"first{i}", *boilerplate, *body[:20], f"edit{i}", *body[20:], f"last{i}"]
        )


def test_shuffle_size_scales_linearly_on_boilerplate_corpus(spark, tmp_path):
    shuffle_bytes = []
    for n_docs in (200, 800):
        with logged_tasks(spark, tmp_path / str(n_docs)) as tasks:
            duplicates = find_duplicate_passages(
                documents(spark, make_boilerplate_corpus(n_docs)), tile_rows=8
            ).collect()
        assert {(row.doc_id, row.first_id, row.is_first) for row in duplicates} == {
            (first_id + n, first_id, n == 0)
            for first_id in range(0, n_docs, 50)
            for n in (0, 1)
        }
        shuffle_bytes.append(sum(task.bytes_shuffled for task in tasks))
    assert shuffle_bytes[1] < 5 * shuffle_bytes[0]


def test_splitting_skewed_bucket_preserves_single_tile_matches(spark):
    # The passages and their edits are synthetic test data.
    rng = random.Random(2)
    passages = [words(70, "copied")]
    for edit_id in range(90):
        passage = list(rng.choice([passages[0], rng.choice(passages)]))
        for pos in rng.sample(range(60), rng.randint(1, 3)):
            passage[pos : pos + 1] = [f"edit{edit_id}"] * rng.randint(0, 2)
        passages.append(passage)
    rng.shuffle(passages)
    docs = documents(spark, map("\n".join, passages))
    single_tile, multi_tile = (
        set(find_duplicate_passages(docs, tile_rows=n).collect()) for n in (512, 4)
    )
    assert {row for row in single_tile if not row.is_first} <= multi_tile
    assert {row.doc_id for row in single_tile} == {row.doc_id for row in multi_tile}
    assert 30 < len({row.doc_id for row in multi_tile}) < len(passages)
