"""End-to-end tests for the corpus pipeline on a small corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyfold.sources.tables import table_path
from tests.llm.corpus import collect_by_id, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(25, "item")


def write_input_data(spark, data_dir, rows):
    colliding_columns = dict.fromkeys(
        ["score", "row", "contaminated", "secrets", "words"], lit("mine")
    )
    docs = table(spark, rows, SCHEMA).withColumns(colliding_columns)
    docs.write.parquet(table_path(data_dir, "documents"))
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return docs


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    long_text = generate_text(50_000, 1)
    # Dummy password used only as test data.
    text_with_secret = (
        f"{generate_text(40, 3)} password=hunter2hunter2 {generate_text(8, 4)}"
    )
    texts = [
        long_text,
        long_text + " mo",
        generate_text(60, 2, "bb"),
        f"{generate_text(30, 5)} {BENCHMARK_ITEM}",
        text_with_secret,
        None,
        "",
        "7",
    ]
    rows = [
        (i, text, "bb" if i == 2 else "aa", None, None) for i, text in enumerate(texts)
    ]
    rows += [
        rows[2],
        (8, generate_text(30, 6, "bb"), None, "web", 1),
        (None, generate_text(9, 7), "aa", None, 1),
    ]
    docs = write_input_data(spark, str(tmp_path), rows)

    result = collect_by_id(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
    stages = [spark.table(name) for name, _ in corpus_pipeline.STAGES]
    assert [stage.count() for stage in stages] == [8, 6, 5, 5, 5]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    assert result.keys() == {0, 2, 4, 8, None} and result[8].lang == "bb"
    assert result[0].text == long_text
    assert result[4].text == text_with_secret.replace(
        "password=hunter2hunter2", "[REDACTED]"
    )
    for row in result.values():
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0
        assert row.n_chars == len(row.text) and row[5:10] == ("mine",) * 5

    monkeypatch.setattr(corpus_pipeline, "train_language_model", pytest.fail)
    assert (
        collect_by_id(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
        == result
    )


def test_keeps_texts_when_corpus_has_no_language_labels(spark):
    docs = table(spark, [(1, "words", None, None, 5), (2, "1", None, None, 1)], SCHEMA)
    assert collect_by_id(
        corpus_pipeline.identify_languages(spark, docs, "")
    ).keys() == {1}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_input_data(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
