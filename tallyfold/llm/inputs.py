"""Readers for the corpus tables and the default tokenizer vocabulary."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.byte_bpe import Vocabulary, load_ranks
from tallyfold.llm.documents import configure_arrow_batch_size
from tallyfold.sources.tables import table_path
from tallyfold.tuning import repartition_for_parallelism

_DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small for Spark to split across cores."""
    configure_arrow_batch_size(spark)
    return repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", _MIN_SPLIT_BYTES
    )


def read_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    """Load a BPE rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    return load_ranks(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS)
    )
