"""Revenue by country: totals, world map data and gross-to-merchandise reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    lower,
    regexp_replace,
    when,
    zeroifnull,
)

from tallyfold import defaults
from tallyfold.functions.predicates import is_one_of
from tallyfold.functions.sales import (
    MONEY_TYPE,
    band_index,
    customer_group,
    is_valid_sale,
    line_amount,
    format_whole_units,
)
from tallyfold.operators.joins import join_lookup


def revenue_by_country(sales: DataFrame, amount_col: str | None = None) -> DataFrame:
    """Sum valid line amounts, or ``amount_col`` of valid invoices, by country (including null)."""
    return sales.groupBy("country").agg(
        F.sum(amount_col or line_amount()).alias("amount")
    )


def aggregate_revenue_by_country_and_group(valid_lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by country and customer group. Supports streaming input."""
    return valid_lines.groupBy("country", customer_group().alias("customer_group")).agg(
        count("*").alias("n_lines"), F.sum(line_amount()).alias("amount")
    )


def revenue_map(
    revenue: DataFrame,
    world: DataFrame,
    lower_bounds: Sequence[int] = defaults.REVENUE_BANDS,
    currency: str = "GBP",
) -> DataFrame:
    """Build map data for each country with revenue: revenue band, hover label and outline.

    Country names must match exactly; ``find_unmapped_revenue`` returns the unmatched ones.
    """
    amount = col("amount")
    label = format_string(
        "<strong>%s</strong><br/>%s %s",
        "country",
        format_whole_units(amount),
        lit(currency),
    )
    return (
        revenue.filter(amount.isNotNull())
        .join(world, col("country") == col("country_name"))
        .select(
            "country",
            "country_code",
            amount,
            band_index(amount, lower_bounds).alias("band"),
            label.alias("label"),
            "outline",
        )
    )


def find_unmapped_revenue(revenue: DataFrame, world: DataFrame) -> DataFrame:
    """Return revenue for countries with no exact match in ``world``.

    ``likely_country`` suggests a name that matches when case and whitespace are ignored.
    """

    def normalize_name(col_name: str) -> Column:
        return lower(regexp_replace(col_name, r"(?U)\s", ""))

    name_lookup = world.groupBy(normalize_name("country_name").alias("spelling")).agg(
        F.min("country_name").alias("likely_country")
    )
    return (
        revenue.filter(col("amount").isNotNull())
        .join(world, col("country") == col("country_name"), "left_anti")
        .join(name_lookup, normalize_name("country") == col("spelling"), "left")
        .drop("spelling")
    )


def reconcile_revenue(
    lines: DataFrame, products: DataFrame, fee_codes: Sequence[str] = defaults.FEE_CODES
) -> DataFrame:
    """Reconcile the gross revenue of all cleaned lines to merchandise revenue, per country.

    gross = prefixed + flagged + valid, and merchandise = valid - uncoded - fee + tie_excess.
    ``tie_excess`` is the revenue that product reports overcount for codes with tied descriptions.
    """
    tied_codes = (
        products.groupBy("stock_code")
        .agg((count("*") - 1).cast("int").alias("extra_names"))
        .filter(col("extra_names") > 0)
    )
    kind = (
        when(col("invoice_prefix").isNotNull(), "prefixed")
        .when(~is_valid_sale(), "flagged")
        .when(col("stock_code").isNull(), "uncoded")
        .when(is_one_of("stock_code", fee_codes), "fee")
        .otherwise("goods")
    )
    subtotals = (
        join_lookup(lines, tied_codes, ["stock_code"], "left")
        .groupBy(
            "country",
            kind.alias("kind"),
            zeroifnull("extra_names").alias("extra_names"),
        )
        .agg(F.sum(line_amount()).alias("amount"))
    )

    def sum_amounts(*kinds: str, multiplier: Column | int = 1) -> Column:
        amount = when(col("kind").isin(*kinds), col("amount") * multiplier)
        return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)

    return subtotals.groupBy("country").agg(
        sum_amounts("prefixed", "flagged", "uncoded", "fee", "goods").alias(
            "gross_amount"
        ),
        sum_amounts("prefixed").alias("prefixed_amount"),
        sum_amounts("flagged").alias("flagged_amount"),
        sum_amounts("uncoded", "fee", "goods").alias("valid_amount"),
        sum_amounts("uncoded").alias("uncoded_amount"),
        sum_amounts("fee").alias("fee_amount"),
        sum_amounts("goods", multiplier=col("extra_names")).alias("tie_excess"),
        sum_amounts("goods", multiplier=col("extra_names") + 1).alias(
            "merchandise_amount"
        ),
    )
