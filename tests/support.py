"""Helpers that build input tables and compare results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2023, 1, 2, 9)


def line(
    invoice_no="1",
    stock_code="10001",
    description="MUG",
    quantity=1,
    price="1",
    **others,
):
    """Build an invoice line; ``others`` may set day, customer_id and country."""
    day = others.get("day", 0)
    return (
        invoice_no,
        stock_code,
        description,
        quantity,
        None if day is None else MONDAY + timedelta(days=day),
        None if price is None else Decimal(price),
        others.get("customer_id", 7),
        others.get("country", "France"),
    )


def make_bars(symbol, prices, start_date=date(2019, 1, 1)):
    """Build one daily bar per price, with all five price fields set to that value."""
    prices = [None if price is None else float(price) for price in prices]
    return [
        (symbol, start_date + timedelta(t), p, p, p, p, 100, p)
        for t, p in enumerate(prices)
    ]


def _make_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of input table ``table_name``."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_baskets_df(spark, item_lists):
    """Create the input DataFrame for basket mining from lists of items."""
    baskets_df = spark.createDataFrame(
        enumerate(item_lists), "invoice_no string, items array<string>"
    )
    return baskets_df.withColumn("n_baskets", lit(len(item_lists)).cast("long"))


def add_input_file(data_dir, table_name, rows):
    """Append ``rows`` to input table ``table_name`` as one Parquet file. Requires an active SparkSession."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def run_duckdb_query(data_dir, sql):
    """Run ``sql`` in DuckDB over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result):
    """Collect the rows of a DataFrame or an Arrow table as dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_sorted_tuples(result):
    """Collect rows as tuples, sorted so that floating-point error does not affect the order."""
    rows = (
        result
        if isinstance(result, list)
        else [tuple(r.values()) for r in collect_dicts(result)]
    )

    def sort_key(row):
        exact_key = [
            (v is not None, v)
            for v in (0.0 if isinstance(v, float) else v for v in row)
        ]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets, comparing doubles within an absolute or relative ``tolerance``."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    schemas = (
        df.schema.simpleString(),
        from_arrow_schema(expected.schema, True).simpleString(),
    )
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)
    return len(actual)
