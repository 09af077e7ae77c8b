"""Data profiling for invoice lines: table shape, sampling, distinct counts and null counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    rand,
    trunc,
    when,
    xxhash64,
)

from tallyfold import defaults

_DISTINCT_COUNTS = {
    "n_invoices": "invoice_no",
    "n_customers": "customer_id",
    "n_dist_stocks": "stock_code",
    "n_dist_desc": "description",
}


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def sample_rows(df: DataFrame, n: int = 10, seed: int = defaults.SEED) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement. Each task keeps only its local top ``n``."""
    return df.withColumn("_draw", rand(seed)).orderBy("_draw").limit(n).drop("_draw")


def _count_nulls(column: str) -> Column:
    return count_if(col(column).isNull())


def line_profile(lines: DataFrame) -> DataFrame:
    """Return one row of exact line, distinct key and null counts. Blank strings count as values."""
    return lines.agg(
        count("*").alias("n_records"),
        count_distinct("invoice_no").alias("n_invoices"),
        _count_nulls("invoice_no").alias("n_missing_inv_rec"),
        count_distinct("customer_id").alias("n_customers"),
        _count_nulls("customer_id").alias("n_missing_cust_rec"),
        count_distinct("stock_code").alias("n_dist_stocks"),
        _count_nulls("stock_code").alias("n_missing_stocks"),
        count_distinct("description").alias("n_dist_desc"),
        _count_nulls("description").alias("n_missing_desc"),
        _count_nulls("quantity").alias("n_missing_quant"),
        _count_nulls("unit_price").alias("n_missing_prices"),
    )


def approx_line_profile(lines: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count lines and estimate distinct keys per ``period``: each month, 'undated' and 'all'.

    A single scan builds HyperLogLog sketches per month and merges them for 'all', so only sketches
    are shuffled. The default precision has a standard error of about 0.6%.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash values first because HLL sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, precision_bits)

    month = trunc(col("invoice_date").cast("date"), "month").alias("month")
    monthly_sketches = lines.groupBy(month).agg(
        count("*").alias("n_records"),
        *(
            build_hll_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNTS.items()
        ),
    )
    month_label = coalesce(date_format("month", "yyyy-MM"), lit("undated"))
    return (
        monthly_sketches.withColumn("period", explode(array(month_label, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_records").alias("n_records"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNTS
            ),
        )
    )
