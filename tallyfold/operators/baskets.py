"""Market baskets: the distinct product names per invoice number."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    greatest,
    grouping,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.products import TieStrategy, get_most_frequent_descriptions


def min_support_count(min_support: float | Decimal, min_freq: int = 1) -> Column:
    """Return the minimum basket count, out of ``n_baskets``, for an itemset to be frequent.

    Uses decimal arithmetic because ceil(0.07 * 100) evaluates to 8 with doubles.
    """
    threshold = ceil(col("n_baskets") * Decimal(str(min_support))).cast("bigint")
    return greatest(threshold, lit(min_freq))


def _collect_items() -> Column:
    return sort_array(collect_set("description")).alias("items")


def build_invoice_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per invoice number, with its non-null product names as sorted ``items``.

    Items are deduplicated before the shuffle, so basket size is bounded by the catalogue size.
    """
    names = products.select("stock_code", "description")
    named_lines = join_lookup(
        lines.select("invoice_no", "stock_code"), names, ["stock_code"]
    )
    return named_lines.groupBy("invoice_no").agg(_collect_items())


class LineCounts(NamedTuple):
    """Per-group counts: ``n_rows`` by stock code and description, and ``n_baskets``."""

    descriptions: DataFrame
    baskets: DataFrame


def basket_count(lines: DataFrame) -> DataFrame:
    """Return one row with ``n_baskets``, the count of distinct invoice numbers including null."""
    return lines.select("invoice_no").distinct().agg(count("*").alias("n_baskets"))


def count_lines(lines: DataFrame, by: Sequence[str] = ()) -> LineCounts:
    """Compute description and basket counts per ``by`` group in a single pass over ``lines``."""
    description_keys = [*by, "stock_code", "description"]
    is_basket = col("is_basket")
    counts = checkpoint(
        lines.groupingSets(
            [description_keys, [*by, "invoice_no"]], *description_keys, "invoice_no"
        )
        .agg(
            (grouping("invoice_no") == 0).alias("is_basket"), count("*").alias("n_rows")
        )
        .groupBy(*description_keys, is_basket)
        .agg(F.sum(when(is_basket, 1).otherwise(col("n_rows"))).alias("n_rows"))
    )
    return LineCounts(
        counts.filter(~is_basket).select(*description_keys, "n_rows"),
        counts.filter(is_basket).select(*by, col("n_rows").alias("n_baskets")),
    )


def build_mining_baskets(
    lines: DataFrame,
    min_support: float = defaults.MIN_SUPPORT,
    *,
    by: Sequence[str] = (),
    min_freq: int = 1,
    ties: TieStrategy = "keep",
    counts: LineCounts | None = None,
) -> DataFrame:
    """Build baskets for itemset mining, pruning product names that cannot be frequent.

    An item's line count is an upper bound on its basket count, so pruning by line count preserves
    all frequent itemsets. This removes most lines before the shuffle and bounds basket size by the
    mean number of lines per basket divided by ``min_support``. Empty baskets are omitted but still
    count towards ``n_baskets``. ``by`` lists grouping columns, such as country; each group has its
    own baskets and threshold. ``lines`` is scanned twice, or once if ``counts`` is provided.
    """
    counts = counts or count_lines(lines, by)
    n_rows = F.sum("n_rows").alias("n_rows")
    keys = [*by, "stock_code"]
    description_counts = counts.descriptions.groupBy("stock_code", "description").agg(
        n_rows
    )
    products = (
        get_most_frequent_descriptions(description_counts, ties).drop("n_rows").dropna()
    )
    item_counts = (
        counts.descriptions.groupBy(*keys)
        .agg(n_rows)
        .join(products, "stock_code")
        .withColumn(
            "n_rows", F.sum("n_rows").over(Window.partitionBy(*by, "description"))
        )
    )
    if by:
        item_counts = join_lookup(item_counts, counts.baskets, by)
    else:
        item_counts = item_counts.withColumn(
            "n_baskets", zeroifnull(counts.baskets.scalar())
        )
    candidates = item_counts.filter(
        col("n_rows") >= min_support_count(min_support, min_freq)
    )
    named_lines = join_lookup(lines.select(*keys, "invoice_no"), candidates, keys)
    return named_lines.groupBy(*by, "n_baskets", "invoice_no").agg(_collect_items())
