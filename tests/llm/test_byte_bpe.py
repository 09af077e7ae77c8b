"""Test byte-level BPE for parity with tiktoken and for encode/decode round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tallyfold.llm import queries
from tallyfold.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    load_ranks,
)
from tallyfold.llm.inputs import read_documents, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def by_ranks():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, by_ranks):
    rng = random.Random(1)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + [" ", "\n"] * 10
    fragments = [
        *whitespace,
        *"aé漢😀1½.'-᠎​",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "aaa",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400_000, 1, "cc"),
        "".join(map(chr, range(0x800))),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    encoded = encode_texts(
        documents(spark, texts), vocabulary, offsets=False, round_trip=True
    )
    rows = encoded.toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == by_ranks.encode_ordinary(row["text"] or "")
        assert row["decoded_bytes"] == (row["text"] or "").encode()


def test_offsets_match_token_character_spans(spark, vocabulary, by_ranks):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "a 🫠 a 🫠"] * 2).withColumn(
        "offsets", lit("mine")
    )
    for row in encode_texts(docs, vocabulary).collect():
        byte_to_char = [
            i for i, char in enumerate(row.text or "") for _ in char.encode()
        ]
        expected = []
        for token in by_ranks.decode_tokens_bytes(row.token_ids):
            expected.append((byte_to_char[0], byte_to_char[len(token) - 1] + 1))
            del byte_to_char[: len(token)]
        assert row.offsets == expected


def test_decode_joins_multibyte_characters_and_replaces_invalid_sequences(
    spark, vocabulary, by_ranks
):
    token_ids = by_ranks.encode_ordinary("a🫠")
    sequences = [token_ids, token_ids[:-1], [], None, [token_ids[0], None, -1, 10**6]]
    df = table(spark, list(enumerate(sequences)), "doc_id long, token_ids array<int>")
    actual = collect_by_id(decode_tokens(df, vocabulary), "decoded_text")
    assert len(token_ids) > 2
    assert actual == dict(enumerate(["a🫠", "a�", "", "", "a���"]))


def test_encode_handles_null_text_and_empty_input(spark, vocabulary):
    encoded = encode_texts(documents(spark, [None]), vocabulary, round_trip=True)
    assert encoded.first()[2:] == ([], [], b"")
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_load_ranks_rejects_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        load_ranks(str(tmp_path / "ranks"))


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, small_data, by_ranks
):
    actual = collect_by_id(queries.bpe_round_trip(spark, small_data))
    for doc_id, text in collect_by_id(
        read_documents(spark, small_data), "text"
    ).items():
        token_ids = by_ranks.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, token_ids)), text)
        )
        assert actual[doc_id] == (doc_id, len(token_ids), *digests)
