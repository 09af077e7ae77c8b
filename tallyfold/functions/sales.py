"""Column expressions for invoice lines, stock codes and monetary amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    format_number,
    lit,
    nullif,
    substring,
    translate,
    when,
)

MONEY_TYPE = "decimal(38,3)"
PERCENT_TYPE = "decimal(38,2)"
FAMILY_LENGTH = 5


def line_amount() -> Column:
    """Return the line amount as an exact decimal, so sums do not depend on row order."""
    return col("quantity") * col("unit_price")


def _starts_with_letter(text: Column) -> Column:
    """Check whether ``text`` starts with an ASCII letter; '[' follows Z, and '{' follows z."""
    return ((text >= "A") & (text < "[")) | ((text >= "a") & (text < "{"))


def invoice_prefix() -> Column:
    """Return the first character of ``invoice_no`` if it is an ASCII letter, otherwise null."""
    return when(_starts_with_letter(col("invoice_no")), substring("invoice_no", 1, 1))


def is_cancellation() -> Column:
    """Check whether ``invoice_no`` starts with C. Supports Parquet predicate pushdown."""
    return col("invoice_no").startswith("C")


def is_valid_sale() -> Column:
    """Check whether a cleaned line or invoice is a sale: its prefix and status are both null."""
    return col("invoice_prefix").isNull() & col("invoice_status").isNull()


def customer_group(
    anonymous_label: str = "Retail", known_label: str = "Wholesale"
) -> Column:
    """Return the customer segment. Only wholesale customers have a ``customer_id``."""
    return when(col("customer_id").isNull(), anonymous_label).otherwise(known_label)


def is_variation() -> Column:
    """Check whether ``stock_code`` ends in an ASCII letter, marking a colour or size variation."""
    return _starts_with_letter(substring("stock_code", -1, 1))


def product_type() -> Column:
    """Return 'Variation' or 'Regular', or null if ``stock_code`` is null."""
    return when(is_variation(), "Variation").when(
        col("stock_code").isNotNull(), "Regular"
    )


def product_family() -> Column:
    """Return the ``stock_code`` prefix shared by all variations of a product."""
    return substring("stock_code", 1, FAMILY_LENGTH)


def band_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the zero-based band index, or null below the first bound. Bounds are inclusive."""
    if not lower_bounds or list(lower_bounds) != sorted(set(lower_bounds)):
        raise ValueError(
            f"Band bounds must be strictly increasing, got {lower_bounds}."
        )
    bands = [when(value >= bound, index) for index, bound in enumerate(lower_bounds)]
    return coalesce(*reversed(bands))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half away from zero to two decimal places.

    The result is null if ``total`` is zero. Spark rounds a decimal quotient to six places, so
    double rounding can be off by 0.01. Subtracting the remainder before dividing avoids this.
    """
    dividend = F.abs(part) * 20000 + F.abs(total)
    divisor = nullif(F.abs(total) * 2, lit(0))
    magnitude = (dividend - dividend % divisor) / divisor / 100
    return (
        when((part < 0) != (total < 0), -magnitude)
        .otherwise(magnitude)
        .cast(PERCENT_TYPE)
    )


def format_whole_units(amount: Column) -> Column:
    """Round half to even and format with dot thousands separators: 1234567.5 -> '1.234.568'."""
    return translate(format_number(bround(amount, 0), 0), ",", ".")
