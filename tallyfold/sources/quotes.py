"""Parse daily bars from raw CSV price feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tallyfold.operators.bars import BAR_KEY, PRICE_FIELDS
from tallyfold.tuning import repartition_for_parallelism

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

# The seven CSV fields in order, as (column name, data type, validation regex).
_PRICE_SPEC = ("double", r"-?[0-9]+(\.[0-9]+)?|null|")
FIELDS = (
    ("trade_date", "date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("open_price", *_PRICE_SPEC),
    ("high_price", *_PRICE_SPEC),
    ("low_price", *_PRICE_SPEC),
    ("close_price", *_PRICE_SPEC),
    ("adjusted_price", *_PRICE_SPEC),
    ("volume", "bigint", r"-?[0-9]+|null|"),
)

# Sort keys that determine the latest download, in order of precedence.
DOWNLOAD_ORDER = ("fetched_at", "download_id")


def parse_quotes(downloads: DataFrame) -> DataFrame:
    """Parse each response line into a typed row, setting ``problem`` if it is not a valid bar.

    A response without the header, such as an error page, yields a single row for its first line.
    Fields are not trimmed or unquoted, zero and negative prices are kept, and empty lines are
    skipped.
    """
    body = coalesce("body", lit(""))
    line = col("line")
    line_no = col("line_no")
    lines = when(body.rlike(rf"\A{HEADER}(\r?\n|\z)"), split(body, r"\r?\n")).otherwise(
        array(substring_index(body, "\n", 1))
    )
    numbered_lines = (
        repartition_for_parallelism(downloads, "download_id")
        .select("symbol", *DOWNLOAD_ORDER, posexplode(lines).alias("line_no", "line"))
        .withColumn("line_no", line_no + 1)
        .filter(line != when(line_no == 1, HEADER).otherwise(""))
        # The explode blocks predicate pushdown, so filters reuse this split without recomputing it.
        .withColumn("fields", explode(array(split(line, ","))))
    )
    typed_columns = {
        name: get("fields", i).try_cast(dtype)
        for i, (name, dtype, _) in enumerate(FIELDS)
    }
    is_well_formed = line.rlike(
        r"\A" + ",".join(f"({pattern})" for *_, pattern in FIELDS) + r"\z"
    )
    rejection_reason = (
        when(line_no == 1, "no_header")
        .when(size("fields") != len(FIELDS), "field_count")
        .when(col("trade_date").isNull(), "bad_date")
        .when(~is_well_formed, "bad_format")
        .when(col("volume").isNull() & line.rlike(r"[0-9]\z"), "volume_out_of_range")
        .when(coalesce(*PRICE_FIELDS.values()).isNull(), "no_values")
    )
    return (
        numbered_lines.withColumns(typed_columns)
        .withColumn("problem", rejection_reason)
        .drop("fields")
    )


def get_rejected_quotes(parsed: DataFrame) -> DataFrame:
    """Return the rejected responses and malformed lines from the output of ``parse_quotes``."""
    rejected = parsed.filter(col("problem").isNotNull())
    return rejected.select("download_id", "symbol", "line_no", "problem", "line")


def get_latest_bars(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid bars by symbol and day, keeping the whole row from the latest download.

    Ties within a download go to the highest line number. The ``DOWNLOAD_ORDER`` columns are
    retained for lineage.
    """
    latest_bar = F.max(
        struct(*DOWNLOAD_ORDER, "line_no", *PRICE_FIELDS.values())
    ).alias("bar")
    return (
        parsed.filter(col("problem").isNull())
        .groupBy(*BAR_KEY)
        .agg(latest_bar)
        .select(
            *BAR_KEY,
            *(f"bar.{name}" for name in (*PRICE_FIELDS.values(), *DOWNLOAD_ORDER)),
        )
    )
