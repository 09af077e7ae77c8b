"""Product dimension: resolve each stock code's canonical description from its invoice lines."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, when

from tallyfold import defaults
from tallyfold.functions.predicates import is_one_of, starts_with_any
from tallyfold.functions.sales import product_family, product_type
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.ordering import with_row_number

TieStrategy = Literal["keep", "first"]


def description_counts(lines: DataFrame) -> DataFrame:
    """Count lines by stock code and description, including null keys. Supports streaming input."""
    return lines.groupBy("stock_code", "description").agg(count("*").alias("n_rows"))


def get_most_frequent_descriptions(
    counts: DataFrame, ties: TieStrategy = "keep"
) -> DataFrame:
    """Return the ``description_counts`` rows with the highest count for each stock code.

    Spark also applies the rank limit before the shuffle, so each task emits only its local
    top-ranked rows, regardless of how many descriptions a code has.
    """
    code_window = Window.partitionBy("stock_code")
    if ties == "keep":
        rank = F.rank().over(code_window.orderBy(desc("n_rows")))
    elif ties == "first":
        rank = F.rank().over(
            code_window.orderBy(desc("n_rows"), asc_nulls_last("description"))
        )
    else:
        raise ValueError(f"ties must be 'keep' or 'first', got {ties!r}.")
    return counts.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def resolve_product_names(lines: DataFrame, ties: TieStrategy = "keep") -> DataFrame:
    """Return each stock code with its most frequent description, which may be null.

    ``ties="keep"`` returns one row per tied description, so joins to the result fan out.
    ``ties="first"`` keeps the first description in code point order, with nulls last.
    """
    return get_most_frequent_descriptions(description_counts(lines), ties)


def relabel_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each line once per canonical description of its product, dropping null stock codes."""
    lines_with_code = lines.filter(col("stock_code").isNotNull()).drop("description")
    product_names = products.select("stock_code", "description")
    return join_lookup(lines_with_code, product_names, ["stock_code"]).select(
        *lines.columns
    )


def find_ambiguous_products(counts: DataFrame) -> DataFrame:
    """Count non-null descriptions per code in ``description_counts``; keep codes with several."""
    counts_by_code = counts.groupBy("stock_code").agg(
        count("description").alias("n_desc")
    )
    return counts_by_code.filter(col("n_desc") > 1)


def find_description_conflicts(counts: DataFrame) -> DataFrame:
    """Return ``description_counts`` for ambiguous non-null codes, numbered most ambiguous first."""
    counts_with_code = counts.filter(col("stock_code").isNotNull())
    conflicts = join_lookup(
        counts_with_code, find_ambiguous_products(counts_with_code), ["stock_code"]
    )
    return with_row_number(
        conflicts.select("stock_code", "description", "n_desc", "n_rows"),
        [desc("n_desc"), "stock_code", desc("n_rows"), "description"],
    )


def build_product_catalog(products: DataFrame) -> DataFrame:
    """List products with their type, numbered in lexicographic order of code and description."""
    catalog = products.select(
        "stock_code", "description", product_type().alias("product_type")
    )
    return with_row_number(catalog, ["stock_code", "description"])


def look_up_products(
    products: DataFrame,
    families: Sequence[str] = defaults.LOOKUP_FAMILIES,
    codes: Sequence[str] = defaults.LOOKUP_CODES,
) -> DataFrame:
    """Return products matching ``families`` or ``codes``, with the match type in ``matched_by``."""
    in_family = is_one_of(product_family(), families)
    matched_by = when(in_family, "family").otherwise("code").alias("matched_by")
    # Unlike the exact predicate, the prefix filter can be pushed down to the Parquet scan.
    prefix_filter = starts_with_any("stock_code", families) | starts_with_any(
        "stock_code", codes
    )
    matches = products.filter(
        prefix_filter & (in_family | is_one_of("stock_code", codes))
    )
    return matches.select("stock_code", "description", matched_by)


def count_products(lines: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct stock codes."""
    return lines.agg(count_distinct("stock_code").alias("n_dist_products"))


def count_products_by_type(products: DataFrame) -> DataFrame:
    """Count product rows and distinct stock codes by product type."""
    return products.groupBy(product_type().alias("product_type")).agg(
        count("*").alias("n_rows"), count_distinct("stock_code").alias("n_codes")
    )
