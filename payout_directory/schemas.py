"""Schemas for every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Core payout directory tables.
STORED_TABLES = {
    "country": "id BIGINT, name STRING, three_char_code STRING",
    "bank": "id BIGINT, name STRING, country_id BIGINT",
    "bank_metadata": "data STRING, bank_id BIGINT, company_id BIGINT",
    "bank_branch": "id BIGINT, name STRING, bank_id BIGINT, payment_type_code STRING",
    "branch_metadata": "data STRING, branch_id BIGINT, company_id BIGINT",
    "payer": "id BIGINT, name STRING, country_id BIGINT",
    "payer_metadata": (
        "company_id BIGINT, payer_id BIGINT, code STRING, address STRING, phone_number STRING, "
        "receiving_currency STRING, data STRING"
    ),
    "mto_bank": "id STRING, created_at TIMESTAMP_NTZ, bank_id BIGINT, company_id BIGINT",
    "mto_payer": "id STRING, created_at TIMESTAMP_NTZ, payer_id BIGINT, mto_id BIGINT",
}

# Partner inputs: sheets and landed API responses.
INPUT_TABLES = {
    "bank_sheet": (
        "row_id BIGINT, sheet_id BIGINT, issued_at TIMESTAMP_NTZ, country_code STRING, "
        "name STRING, bank_code STRING, company_id BIGINT"
    ),
    "branch_sheet": (
        "row_id BIGINT, sheet_id BIGINT, issued_at TIMESTAMP_NTZ, country_code STRING, "
        "present_columns ARRAY<STRING>, name STRING, bank_name STRING, branch_code STRING, address STRING, "
        "city STRING, state STRING, district STRING, routing_no STRING, address_bytes BINARY"
    ),
    "partner_response": (
        "response_id BIGINT, run_id BIGINT, msb_id BIGINT, country_code STRING, payee_code STRING, "
        "fetched_at TIMESTAMP_NTZ, elapsed_ms INT, http_status INT, body STRING"
    ),
}

# Tables that the jobs maintain alongside the core tables. These start empty.
DERIVED_TABLES = {
    "sheet_reject": "source STRING, row_id BIGINT, country_code STRING, bank_name STRING, reason STRING",
    "response_reject": "response_id BIGINT, run_id BIGINT, msb_id BIGINT, country_code STRING, reason STRING",
    "orphan_row": "table_name STRING, parent_id BIGINT, reason STRING, content STRING",
    "load_audit": (
        "audited_at TIMESTAMP_NTZ, source STRING, country_code STRING, incoming_rows BIGINT, "
        "matched_rows BIGINT, proposed_rows BIGINT, stored_rows BIGINT, new_rows BIGINT"
    ),
    "contact_answer": "country_code STRING, payee_code STRING, http_status INT, body STRING",
    "branch_summary": "blocks BIGINT, block BIGINT, word_0 BIGINT, word_1 BIGINT, word_2 BIGINT, word_3 BIGINT",
    "branch_detail": (
        "country_code STRING, bank_name STRING, name STRING, branch_code STRING, address STRING, "
        "city STRING, state STRING, district STRING, routing_no STRING, last_issued_at TIMESTAMP_NTZ, "
        "action STRING, origins ARRAY<STRUCT<issued_at:TIMESTAMP_NTZ,row_id:BIGINT>>"
    ),
    "branch_address_history": (
        "country_code STRING, bank_name STRING, name STRING, version INT, address STRING, "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "cash_pickup_status": (
        "msb_id BIGINT, country_code STRING, payee_code STRING, response_id BIGINT, "
        "fetched_at TIMESTAMP_NTZ, has_cash_pickup BOOLEAN, currency STRING, batch_id BIGINT"
    ),
    "response_health": (
        "msb_id BIGINT, day DATE, calls BIGINT, timeouts BIGINT, http_errors BIGINT, "
        "mean_elapsed_ms DOUBLE, batch_id BIGINT"
    ),
    "failure_slot": (
        "msb_id BIGINT, slot BIGINT, run_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "failures BIGINT, batch_id BIGINT"
    ),
}

TABLES = STORED_TABLES | INPUT_TABLES | DERIVED_TABLES

# Optional branch sheet columns, in canonical order.
OPTIONAL_BRANCH_COLUMNS = (
    "branch_code",
    "address",
    "city",
    "state",
    "district",
    "routing_no",
)

# Maps each table with sequential ids to its parent id column.
PARENT_COLUMN = {"bank": "country_id", "bank_branch": "bank_id", "payer": "country_id"}

# Maps each child table to its (foreign key column, parent table).
FOREIGN_KEYS = {
    "bank": ("country_id", "country"),
    "payer": ("country_id", "country"),
    "bank_metadata": ("bank_id", "bank"),
    "bank_branch": ("bank_id", "bank"),
    "mto_bank": ("bank_id", "bank"),
    "branch_metadata": ("branch_id", "bank_branch"),
    "payer_metadata": ("payer_id", "payer"),
    "mto_payer": ("payer_id", "payer"),
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string. Raises ``ValueError`` for an unknown table."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(TABLES)}")
    return TABLES[table]


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type, in schema order."""
    return dict(field.split(" ") for field in get_schema_ddl(table).split(", "))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the table's columns, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in get_column_types(table).items()
        )
    )


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in get_column_types(table).items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
