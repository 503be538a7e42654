"""What the jobs over the sheets return, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import (
    TITLE_CASED_BRANCH_ROW_CTE,
    is_routing_number_sql,
)
from payout_directory.schemas import OPTIONAL_BRANCH_COLUMNS


def _format_optional_columns(template: str) -> str:
    return ", ".join(template.format(column) for column in OPTIONAL_BRANCH_COLUMNS)


_OPTIONAL_COLUMN_LITERALS = _format_optional_columns("'{0}'")
_LATEST_VALUE_EXPRS = _format_optional_columns(
    "arg_max({0}, (issued_at, row_id)) AS {0}"
)

RESTORED_CODES = r"""SELECT column_name, row_id, raw_code,
    repeat('0', width + 2 - length(raw_code)) || left(raw_code, -2) AS code
FROM (
    SELECT 'bank_code' AS column_name, row_id, bank_code AS raw_code, 8 AS width FROM bank_sheet
    UNION ALL SELECT 'routing_no', row_id, routing_no, 9 FROM branch_sheet)
WHERE regexp_full_match(raw_code, '[0-9]+\.0')"""

IMPUTED_STATES = """WITH placed AS (
    SELECT row_id, country_code, lower(city) AS city, if(state IN ('', 'N/A'), NULL, state) AS state
    FROM branch_sheet WHERE branch_sheet.city NOT IN ('', 'N/A')),
winner AS (
    SELECT country_code, city, state, count(*) AS votes FROM placed WHERE state IS NOT NULL
    GROUP BY country_code, city, state
    QUALIFY row_number() OVER (PARTITION BY country_code, city ORDER BY votes DESC, state) = 1)
SELECT row_id, winner.state, coalesce(votes, 0) AS votes
FROM placed LEFT JOIN winner USING (country_code, city) WHERE placed.state IS NULL"""

FIRST_ROW_PER_BRANCH = f"""WITH {TITLE_CASED_BRANCH_ROW_CTE}
SELECT country_code, bank_name, name, row_id, branch_code, address, city, count(*) OVER branch AS copies
FROM titled_row WINDOW branch AS (PARTITION BY country_code, bank_name, name)
QUALIFY row_id = min(row_id) OVER branch"""

MERGED_DETAILS = f"""WITH {TITLE_CASED_BRANCH_ROW_CTE},
named AS (FROM titled_row WHERE bank_name IS NOT NULL AND name IS NOT NULL),
earlier AS (SELECT country_code, bank_name, name, {_LATEST_VALUE_EXPRS} FROM named WHERE issued_at < '2025-07-01' GROUP BY ALL),
merged AS (SELECT country_code, bank_name, name, {_LATEST_VALUE_EXPRS}, max(issued_at) AS last_issued_at FROM named GROUP BY ALL)
SELECT merged.*, CASE
    WHEN earlier.name IS NULL THEN 'inserted'
    WHEN [{_format_optional_columns("merged.{0}")}] IS DISTINCT FROM [{_format_optional_columns("earlier.{0}")}] THEN 'updated'
    ELSE 'unchanged' END AS action
FROM merged LEFT JOIN earlier USING (country_code, bank_name, name)"""

ADDRESS_HISTORY = f"""WITH {TITLE_CASED_BRANCH_ROW_CTE},
issued AS (
    SELECT country_code, bank_name, name, issued_at, arg_max(address, row_id) AS address FROM titled_row
    WHERE bank_name IS NOT NULL AND name IS NOT NULL AND titled_row.address IS NOT NULL GROUP BY ALL),
moved AS (
    FROM issued
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY country_code, bank_name, name ORDER BY issued_at))
SELECT country_code, bank_name, name, (row_number() OVER history)::INT AS version, address,
    issued_at AS valid_from, lead(issued_at) OVER history AS valid_to
FROM moved WINDOW history AS (PARTITION BY country_code, bank_name, name ORDER BY issued_at)"""

COLUMN_PROFILE = f"""WITH cell AS (
    SELECT country_code, present_columns, unnest([{_OPTIONAL_COLUMN_LITERALS}]) AS column_name, unnest([{_format_optional_columns("{0}")}]) AS value
    FROM branch_sheet),
checked AS (
    SELECT *, list_contains(present_columns, column_name) AS present,
        present AND replace(value, ' ', '') <> '' AS filled
    FROM cell)
SELECT country_code, column_name, count(*) FILTER (NOT present) AS absent_rows,
    count(*) FILTER (present AND value IS NULL) AS null_rows, count(*) FILTER (present AND NOT filled) AS blank_rows,
    count(*) FILTER (filled) AS filled_rows, count(DISTINCT value) FILTER (filled) AS distinct_values,
    (max(length(value)) FILTER (filled))::INT AS max_length
FROM checked GROUP BY ALL"""

SHARED_ROUTING_NUMBERS = f"""SELECT country_code, routing_no,
    count(DISTINCT (lower(bank_name), lower(name))) AS branches, count(DISTINCT lower(bank_name)) AS banks,
    count(*) AS sheet_rows, max(issued_at) AS last_issued_at
FROM branch_sheet WHERE bank_name IS NOT NULL AND name IS NOT NULL AND {is_routing_number_sql("routing_no")}
GROUP BY ALL HAVING branches > 1"""

FREQUENT_BANKS = """SELECT country_code, lower(bank_name) AS bank_name, count(*) AS sheet_rows
FROM branch_sheet WHERE bank_name IS NOT NULL
GROUP BY ALL HAVING 1000 * sheet_rows >= (SELECT count(bank_name) FROM branch_sheet)"""

SHEET_FILE_ROWS = f"""SELECT row_id, country_code,
    concat_ws(',', {_format_optional_columns("if(list_contains(present_columns, '{0}'), '{0}', NULL)")}) AS present_columns,
    nullif(name, '') AS name, nullif(bank_name, '') AS bank_name,
    {_format_optional_columns("if(list_contains(branch_sheet.present_columns, '{0}'), nullif({0}, ''), NULL) AS {0}")}
FROM branch_sheet"""
