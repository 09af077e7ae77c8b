"""Byte-level BPE encoding and decoding of Arrow batches, using the tokenizers library."""

import base64
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tallyfold.llm.arrays import BatchMemoizer, lists_by_row
from tallyfold.llm.characters import is_whitespace
from tallyfold.llm.documents import map_texts, slice_by_size, with_struct_fields

# Pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The library works on characters. Printable bytes map to themselves, the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CHARACTER = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest one.
_UNICODE_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]

_OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded_bytes": "binary",
}
_CHUNKS_PER_CALL = 2048
_IDS_PER_SLICE = 1_000_000


class Vocabulary(NamedTuple):
    """A tokenizer serialized as JSON, and the bytes for each of its token ids."""

    definition: str
    token_bytes: pa.Array


def load_ranks(path: str) -> Vocabulary:
    """Build a tokenizer from a rank file with one base64 token and its id per line.

    Rank-based BPE merges the adjacent pair whose concatenated bytes have the lowest rank. To match
    it, every way of forming a token from two others becomes a merge rule, in rank order.
    """
    with open(path, "rb") as rank_file:
        entries = [fields for fields in map(bytes.split, rank_file) if fields]
    token_to_id = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(_BYTE_TO_CHARACTER): int(rank)
        for token, rank in entries
    }
    if sum(len(token) == 1 for token in token_to_id) < 256:
        raise ValueError(
            f"{path} lacks a token for some byte, so it cannot encode every text."
        )
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(token_to_id, key=token_to_id.get)
        for split_index in range(1, len(token))
        if token[:split_index] in token_to_id and token[split_index:] in token_to_id
    ]
    tokenizer = Tokenizer(
        models.BPE(token_to_id, merges, cache_capacity=0, ignore_merges=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    token_bytes = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        token_bytes[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
    return Vocabulary(tokenizer.to_str(), pa.array(token_bytes, pa.binary()))


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids``. Null or empty text yields no tokens.

    Special tokens are encoded as ordinary text. With ``offsets``, each token's span in code points
    is added; if a character is split across tokens, each of their spans includes it. With
    ``round_trip``, the ids are decoded to ``decoded_bytes`` in the same pass for validation.
    """
    names = ["token_ids", *["offsets"] * offsets, *["decoded_bytes"] * round_trip]
    fields_ddl = ", ".join(f"{name}: {_OUTPUT_TYPES[name]}" for name in names)
    encoded = map_texts(partial(_encode, vocabulary, names), f"struct<{fields_ddl}>")
    return with_struct_fields(docs, encoded, *names)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and add ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Truncated characters become U+FFFD in the text, as do null or unknown ids. A null list is
    treated as empty.
    """
    token_bytes = vocabulary.token_bytes

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(id_lists), _IDS_PER_SLICE
            ):
                yield _decode(token_bytes, id_lists[row_slice])

    decoded = arrow_udf(decode, "binary")(coalesce("token_ids", array()))
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decoded).withColumn("decoded_text", text)


def _encode(
    vocabulary: Vocabulary, names: list[str], text_slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode slices of texts. Most words repeat, so only uncached chunks are tokenized."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encode_cached = BatchMemoizer(
        partial(_encode_chunks, tokenizer, "offsets" in names)
    )
    for texts in text_slices:
        chunks, chunk_offsets = _split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        chunk_tokens = encode_cached(dict_encoded.dictionary).take(dict_encoded.indices)
        tokens, token_offsets = chunk_tokens.flatten(), chunk_tokens.offsets.take(
            chunk_offsets
        )
        fields = [pa.ListArray.from_arrays(token_offsets, tokens.field("id"))]
        if "offsets" in names:
            positions = np.append(0, np.cumsum(pc.utf8_length(chunks).to_numpy()))
            chunk_starts = positions[:-1] - np.repeat(
                positions[chunk_offsets[:-1]], np.diff(chunk_offsets)
            )
            shift = pa.array(chunk_starts, pa.int32()).take(
                chunk_tokens.value_parent_indices()
            )
            bounds = [pc.add(tokens.field(bound), shift) for bound in ("start", "end")]
            spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
            fields.append(pa.ListArray.from_arrays(token_offsets, spans))
        if "decoded_bytes" in names:
            fields.append(_decode(vocabulary.token_bytes, fields[0]))
        yield pa.StructArray.from_arrays(fields, names)


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows non-whitespace, a boundary no pre-token spans.

    Returns the chunks and their offsets: each text's first chunk index, then the chunk count.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data[int(bounds[0]) : int(bounds[-1])]
    utf8_bytes = np.frombuffer(data, np.uint8)
    bounds = bounds - bounds[0]
    whitespace_mask = is_whitespace(utf8_bytes)
    starts = np.flatnonzero(whitespace_mask[1:] & ~whitespace_mask[:-1]) + 1
    suffixes = (
        utf8_bytes[np.maximum(starts - 2, 0)].astype(np.int32) << 8
        | utf8_bytes[starts - 1]
    )
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[
        starts[~np.isin(suffixes, _UNICODE_WHITESPACE_SUFFIXES, kind="table")]
    ] = True
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), data
    )
    return chunks, np.searchsorted(split_points, bounds)


def _encode_chunks(
    tokenizer: Tokenizer, offsets: bool, chunks: pa.Array
) -> pa.ListArray:
    """Return each chunk's tokens: ``id`` and, optionally, chunk-relative ``start`` and ``end``."""
    chunk_indices, ids, spans = [], [], []
    for batch_start in range(0, max(len(chunks), 1), _CHUNKS_PER_CALL):
        words = chunks[batch_start : batch_start + _CHUNKS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        chunk_indices.append(batch_start + np.array(encoding.word_ids, np.int32))
        ids.append(np.array(encoding.ids, np.int32))
        spans.append(
            np.array(encoding.offsets if offsets else [], np.int32).reshape(-1, 2)
        )
    fields = {"id": np.concatenate(ids)}
    if offsets:
        fields["start"], fields["end"] = np.concatenate(spans).T
    tokens = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return lists_by_row(np.concatenate(chunk_indices), tokens, len(chunks))


def _decode(token_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    decoded_tokens = token_bytes.take(masked_ids).fill_null(
        "\N{REPLACEMENT CHARACTER}".encode()
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, decoded_tokens), b"")
