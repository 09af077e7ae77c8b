"""Schemas and Parquet readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INVOICE_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price decimal(12,3), customer_id bigint, country string"
)
WORKBOOKS_SCHEMA = (
    "workbook_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
)
DAILY_PRICES_SCHEMA = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, adjusted_price double"
)
QUOTE_DOWNLOADS_SCHEMA = (
    "download_id bigint, symbol string, fetched_at timestamp_ntz, body string"
)
WORLD_COUNTRIES_SCHEMA = (
    "country_name string, country_code string, continent string, "
    "outline array<struct<lon:double,lat:double>>"
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "workbooks": WORKBOOKS_SCHEMA,
    "daily_prices": DAILY_PRICES_SCHEMA,
    "quote_downloads": QUOTE_DOWNLOADS_SCHEMA,
    "world_countries": WORLD_COUNTRIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to the Parquet file or directory for table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table ``name`` exists in ``data_dir``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def check_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``. Raise ValueError on a missing column or type mismatch."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"The input does not match its schema: {'; '.join(mismatches)}."
        )
    return df.select(*expected_types)
