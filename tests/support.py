"""Helpers for building test tables and comparing results with Python values or DuckDB output."""

import json
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from payout_directory import schemas
from payout_directory.sources.directory import ParquetDirectory

SOURCE_TABLES = [*schemas.STORED_TABLES, *schemas.INPUT_TABLES]
START = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_ids = count(1)


class FailingDirectory(ParquetDirectory):
    """Simulate an interrupted run by raising before the first append to each given table."""

    def __init__(self, directory, tables):
        super().__init__(directory.spark, directory.folder, directory.base)
        self.pending = set(tables)

    def append(self, table, df):
        if table in self.pending:
            self.pending.remove(table)
            raise InterruptedError(table)
        return super().append(table, df)


def write_table(path, table, rows):
    """Write tuples or dicts to a single Parquet file. Columns omitted from a dict are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in schemas.get_column_types(table).items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write all stored and input tables and return the folder. Tables default to empty."""
    for table in SOURCE_TABLES:
        write_table(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def at(**elapsed):
    return START + timedelta(**elapsed)


def bank_row(name, bank_code="01", country_code="AAA", **columns):
    defaults = {
        "row_id": next(_ids),
        "sheet_id": 1,
        "issued_at": START,
        "company_id": 1,
    }
    return {
        **defaults,
        "country_code": country_code,
        "name": name,
        "bank_code": bank_code,
        **columns,
    }


def branch_row(name, bank_name="Abc Bank", country_code="AAA", **columns):
    """Build a branch sheet row whose ``present_columns`` lists exactly the optional columns passed in."""
    present_columns = [
        column for column in schemas.OPTIONAL_BRANCH_COLUMNS if column in columns
    ]
    defaults = {
        "row_id": next(_ids),
        "sheet_id": 1,
        "issued_at": START,
        "present_columns": present_columns,
    }
    return {
        **defaults,
        "country_code": country_code,
        "name": name,
        "bank_name": bank_name,
        **columns,
    }


def response(body, payee_code=None, **columns):
    defaults = {
        "response_id": next(_ids),
        "run_id": 1,
        "msb_id": 1,
        "country_code": "AAA",
        "fetched_at": START,
    }
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        **defaults,
        "payee_code": payee_code,
        "elapsed_ms": 10,
        "http_status": 200,
        "body": text,
        **columns,
    }


def payer_list_response(*entries, **columns):
    return response({"StatusCode": 0, "PayerList": list(entries)}, **columns)


def entry(name, code, address="1 Road", phone="555"):
    return {
        "PayeeName": name,
        "PayeeCode": code,
        "AddressLine1": address,
        "Phone1": phone,
    }


def lookup(payee_code, *contacts, status=0, **columns):
    return response(
        {"StatusCode": status, "PointOfContactList": list(contacts)},
        payee_code,
        **columns,
    )


def contact(currency="USD", method="CASH PICKUP", **fields):
    return {"DeliveryMethod": method, "ReceipientCurrencyISOCode": currency, **fields}


def as_arrow(data):
    return data if isinstance(data, pa.Table) else data.toArrow()


def to_multiset(data, *columns):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = as_arrow(data)
    column_values = (
        table[column].to_pylist() for column in columns or table.column_names
    )
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*column_values)
    )


def assert_rows(actual, expected, *columns):
    actual_rows = to_multiset(actual, *columns)
    expected_rows = Counter(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, data_dir):
    return list(to_multiset(run_sql(sql, data_dir)).elements())


def assert_matches_sql(actual, sql, data_dir):
    """Assert that the column names, types and rows match the DuckDB result for ``sql``."""
    actual_table = as_arrow(actual)
    expected_table = run_sql(sql, data_dir)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows(actual_table, to_multiset(expected_table))


def evaluate_expression(spark, expression, values, data_type=pa.string()):
    """Evaluate an expression on a ``value`` column built from ``values`` and return the results in order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(expression).collect()]


def create_dataframe(spark, columns, rows):
    """Create a DataFrame from tuples, using Arrow to infer the column types."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]
