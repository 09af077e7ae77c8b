"""Synthetic texts and tables for the corpus tests. They contain no real prose or credentials."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "mo", "ri", "tu", "na", "shi", "po", "ya", "me", "ko"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "lich", "ö", "ach", "ver", "ß"],
    "cc": ["жа", "ло", "ни", "ско", "ве", "тр", "ый", "да", "пу", "ём"],
}

# Edge cases that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 34 ?!",
    "nul\0inside and a\ffeed",
    "﻿mark 😀 é İstanbul ΣΊΣΥΦΟΣ  nbsp　 漢字かな",
    "z" * 5000,
]


def words(num_words, seed, language="aa"):
    """Generate ``num_words`` synthetic words, of which a few are frequent and most are rare."""
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="aa"):
    """Generate a text of ``num_words`` synthetic words in eight-word sentences."""
    word_list = words(num_words, seed, language)
    return " ".join(
        " ".join(word_list[i : i + 8]).capitalize() + "."
        for i in range(0, num_words, 8)
    )


def documents(spark, texts, first_id=0):
    """Create a two-partition DataFrame of documents with sequential IDs."""
    return table(spark, list(enumerate(texts, first_id)), DOCUMENTS_SCHEMA)


def table(spark, rows, schema):
    """Create a two-partition DataFrame from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def collect_by_id(df, column=None):
    """Collect the rows, or the values of one column, into a dict keyed by ``doc_id``."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a in nodes:
        for b in nodes:
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
