"""Queries that run each corpus operator over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyfold.checkpoints import new_scratch_path
from tallyfold.llm.byte_bpe import encode_texts
from tallyfold.llm.decontamination import flag_contaminated
from tallyfold.llm.inputs import read_corpus_table, read_documents, read_vocabulary
from tallyfold.llm.language import identify_language, train_language_model
from tallyfold.llm.near_duplicates import near_duplicate_groups
from tallyfold.llm.quality import score_quality, train_quality_model
from tallyfold.llm.repeated_passages import remove_duplicate_passages
from tallyfold.llm.secret_scan import PATTERN_RULES, find_secrets
from tallyfold.llm.top_k import quantize, top_k_inner_products
from tallyfold.llm.toxicity import score_toxicity, train_toxicity_model
from tallyfold.llm.training import in_fold
from tallyfold.llm.warc import read_warc, write_warc


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the data from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark).select(
        "doc_id", "contaminated", "n_leaks", "similarity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the data from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier passages removed."""
    return remove_duplicate_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "removed_chars",
        "removed_spans",
        "duplicate_of",
        "shares_passage",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""
    archive_dir = f"{output_dir or new_scratch_path(spark)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for ids that are a multiple of ``every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(vectors.filter(col("vec_id") % every == 0), vectors, k)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each document's fingerprint and the least id in its group of near duplicates."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the data from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    kinds = [rule.kind for rule in PATTERN_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = read_documents(spark, data_dir)
    vocabulary = read_vocabulary(ranks_path)
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(docs, vocabulary, offsets=False, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
