"""Test that results are unchanged under large-input query plans and after executor loss."""

import pytest

from tallyfold.checkpoints import new_scratch_path
from tallyfold.llm.decontamination import flag_contaminated
from tallyfold.llm.near_duplicates import drop_near_duplicates
from tallyfold.llm.repeated_passages import remove_duplicate_passages
from tallyfold.llm.warc import read_warc, write_warc
from tests.llm.corpus import documents, generate_text, table

N_DOCUMENTS = 240
BENCHMARK_ITEM = generate_text(20, "item")
DUPLICATE_TEXT = f"{generate_text(200, 'copied')} {BENCHMARK_ITEM}"
DUPLICATE_IDS = list(range(0, N_DOCUMENTS, 3))


def near_duplicates(docs):
    return docs.join(drop_near_duplicates(docs), "doc_id", "anti")


def repeats(docs):
    return remove_duplicate_passages(docs).filter("removed_chars > 0")


def leaks(docs):
    benchmark = table(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    return flag_contaminated(docs, benchmark).filter("contaminated")


def revisits(docs):
    warc_dir = new_scratch_path(docs.sparkSession)
    write_warc(
        docs.selectExpr("doc_id page_id", "'http://a.example' url", "text html"),
        warc_dir,
    )
    return (
        read_warc(docs.sparkSession, warc_dir).filter("refers_to = 0").select("page_id")
    )


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as if every executor had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "find, expected",
    [
        (near_duplicates, DUPLICATE_IDS[1:]),
        (repeats, DUPLICATE_IDS[1:]),
        (leaks, DUPLICATE_IDS),
        (revisits, DUPLICATE_IDS[1:]),
    ],
    ids=["near duplicates", "repeats", "leaks", "revisits"],
)
def test_handles_skewed_duplicates_and_executor_loss_without_broadcast(
    spark, beyond_limits, find, expected
):
    texts = [
        DUPLICATE_TEXT if i in DUPLICATE_IDS else generate_text(60, i)
        for i in range(N_DOCUMENTS)
    ]
    result = find(documents(spark, texts).repartition(6, "doc_id"))
    simulate_executor_loss(spark)
    assert sorted(row[0] for row in result.collect()) == expected
