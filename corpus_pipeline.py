"""Five-stage pipeline that converts raw documents into training-ready token ids.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns. ``run`` writes each stage's output to Parquet and reads it back, so
executor loss or a restart recomputes at most one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tallyfold.jobs.stages import Stages
from tallyfold.llm.byte_bpe import encode_texts
from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.documents import configure_arrow_batch_size, sanitized_text
from tallyfold.llm.inputs import read_corpus_table, read_documents, read_vocabulary
from tallyfold.llm.language import filter_by_language_score, train_language_model
from tallyfold.llm.near_duplicates import drop_near_duplicates
from tallyfold.llm.secret_scan import redact_secrets


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, and set ``lang``.

    The model is trained on rows with a ``lang`` label and scores labelled and unlabelled rows
    alike. Texts that are null, empty, without letters or in an unknown script are dropped. If no
    rows are labelled, classification is skipped and every text containing a letter is kept.
    """
    configure_arrow_batch_size(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return filter_by_language_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    A repeated row stays once. Null and blank texts are one group. Rows without an id all stay.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    No rows are dropped. Null or empty text produces no tokens.
    """
    configure_arrow_batch_size(spark)
    encoded = encode_texts(docs, read_vocabulary(), offsets=False, round_trip=True)
    round_trips = col("decoded_bytes") == sanitized_text().cast("binary")
    metrics = {"n_tokens": size("token_ids").cast("long"), "round_trips": round_trips}
    return encoded.withColumns(metrics).drop("decoded_bytes")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the final stage's output.

    Stage outputs are written under ``output_dir``, and a rerun resumes after the last completed
    stage. The default is a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_documents(spark, sf_dir)
    stage_store = Stages(spark, output_dir, source=docs)
    for name, stage in STAGES:
        docs = stage_store.build_once(name, partial(stage, spark, docs, sf_dir))
    return docs
