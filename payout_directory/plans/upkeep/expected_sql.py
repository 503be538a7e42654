"""What the upkeep jobs return, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import (
    BRANCH_ROW_CTES,
    COUNTRY_CODE_CTE,
    RESPONSE_CTES,
    title_case_sql,
    valid_json_sql,
    valid_json_object_sql,
)
from payout_directory.schemas import FOREIGN_KEYS


def _orphan_count_sql(table: str, column: str, parent: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count(c.{column}) AS null_rows,
    count(c.{column}) - count(p.id) AS dangling_rows, count(DISTINCT c.{column}) - count(DISTINCT p.id) AS dangling_ids
FROM {table} c LEFT JOIN {parent} p ON p.id = c.{column}"""


ORPHAN_COUNTS = "\nUNION ALL\n".join(
    [
        *(
            _orphan_count_sql(table, "country_id", "country")
            for table in ("bank", "payer")
        ),
        *(
            _orphan_count_sql(table, "bank_id", "bank")
            for table in ("bank_metadata", "bank_branch", "mto_bank")
        ),
        _orphan_count_sql("branch_metadata", "branch_id", "bank_branch"),
        *(
            _orphan_count_sql(table, "payer_id", "payer")
            for table in ("payer_metadata", "mto_payer")
        ),
    ]
)

MISCASED_NAMES = f"""WITH named AS (
    SELECT *, {title_case_sql("name")} AS new_name FROM (
        SELECT 'bank' AS table_name, id, name, country_id AS parent FROM bank
        UNION ALL SELECT 'bank_branch', id, name, bank_id FROM bank_branch
        UNION ALL SELECT 'payer', id, name, country_id FROM payer))
SELECT table_name, id, name, new_name, count(*) OVER (PARTITION BY table_name, parent, new_name) > 1 AS collides
FROM named QUALIFY name <> new_name"""

CONFLICTING_FIELDS = f"""WITH cell AS (
    SELECT branch_id, member.key AS field, member.value ->> '$' AS value
    FROM branch_metadata, json_each({valid_json_object_sql("data")}) member
    WHERE branch_id IS NOT NULL AND member.type = 'VARCHAR')
SELECT branch_id, field, count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM cell WHERE value <> 'Not Available' GROUP BY ALL HAVING distinct_values > 1"""

UNLISTED_BRANCHES = f"""WITH {COUNTRY_CODE_CTE}, {BRANCH_ROW_CTES},
deposit AS (
    SELECT *, coalesce({title_case_sql("name")}, 'Not Available') AS titled_name FROM bank_branch WHERE payment_type_code = 'D')
SELECT id AS branch_id, bank_id, name FROM deposit b
WHERE bank_id IN (SELECT bank_id FROM branch_row) AND NOT EXISTS (
    FROM branch_row r WHERE r.bank_id = b.bank_id AND coalesce(r.name, 'Not Available') = b.titled_name)"""

EARLIEST_LINKS = """SELECT *, count(*) OVER (PARTITION BY kind, company_id, entity_id) - 1 AS removed
FROM (
    SELECT 'bank' AS kind, company_id, bank_id AS entity_id, id, created_at FROM mto_bank
    UNION ALL SELECT 'payer', mto_id, payer_id, id, created_at FROM mto_payer)
QUALIFY row_number() OVER (PARTITION BY kind, company_id, entity_id ORDER BY created_at, id) = 1"""

# Branch documents are flat, so only their top level is sorted here.
COMPACTED_DOCUMENTS = f"""WITH parsed AS (
    SELECT *, json({valid_json_sql("data")})::VARCHAR AS compact FROM branch_metadata),
sorted AS (
    SELECT *, (
        SELECT '{{' || string_agg(to_json(member.key) || ':' || member.value, ',' ORDER BY member.key) || '}}'
        FROM json_each(if(starts_with(compact, '{{'), compact, NULL)) member) AS ordered
    FROM parsed)
SELECT branch_id, company_id, coalesce(ordered, compact, data) AS data, compact IS NOT NULL AS is_valid,
    count(*) AS copies
FROM sorted GROUP BY ALL"""

UPDATED_PAYER_DETAILS = f"""WITH {RESPONSE_CTES},
latest AS (
    FROM entry QUALIFY row_number() OVER (
        PARTITION BY msb_id, payee_code ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1)
SELECT company_id, payer_id, code, coalesce(e.address, m.address) AS address,
    coalesce(e.phone_number, m.phone_number) AS phone_number,
    coalesce(e.address, m.address) IS DISTINCT FROM m.address
        OR coalesce(e.phone_number, m.phone_number) IS DISTINCT FROM m.phone_number AS changed
FROM payer_metadata m LEFT JOIN latest e ON e.msb_id = m.company_id AND e.payee_code = m.code"""

MERGED_BANKS = """WITH duplicate AS (
    SELECT id AS bank_id, min(id) OVER (PARTITION BY country_id, lower(trim(name, ' '))) AS survivor_id
    FROM bank WHERE name IS NOT NULL AND country_id IS NOT NULL QUALIFY bank_id <> survivor_id)
SELECT *,
    (SELECT count(*) FROM bank_branch c WHERE c.bank_id = d.bank_id) AS moved_branches,
    (SELECT count(*) FROM bank_metadata c WHERE c.bank_id = d.bank_id) AS moved_metadata,
    (SELECT count(*) FROM mto_bank c WHERE c.bank_id = d.bank_id) AS moved_links
FROM duplicate d"""

_PURGE_REASONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {column} AS parent_id, CASE
        WHEN {column} IS NULL THEN 'null_parent'
        WHEN {column} IN (SELECT id FROM {parent}) THEN 'removed_parent' ELSE 'unknown_parent' END AS reason
    FROM {table} child ANTI JOIN kept_{parent} parent ON child.{column} = parent.id"""
    for table, (column, parent) in FOREIGN_KEYS.items()
)

PURGED_ROWS = f"""WITH kept_country AS (FROM country),
kept_bank AS (FROM bank WHERE country_id IN (SELECT id FROM country)),
kept_payer AS (FROM payer WHERE country_id IN (SELECT id FROM country)),
kept_bank_branch AS (FROM bank_branch WHERE bank_id IN (SELECT id FROM kept_bank))
SELECT *, count(*) AS removed_rows FROM ({_PURGE_REASONS}) GROUP BY ALL"""
