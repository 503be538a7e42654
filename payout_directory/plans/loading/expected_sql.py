"""What the loads and their steps return, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import (
    BANK_ROW_CTE,
    BRANCH_ROW_CTES,
    COUNTRY_CODE_CTE,
    RESPONSE_CTES,
    TITLE_CASED_BRANCH_ROW_CTE,
    canonical_json_sql,
    title_case_sql,
)


def _assign_ids_ctes(table: str, parent: str, rows: str) -> str:
    """The CTEs ``new_<table>``, which numbers ``rows`` after the stored ids, and ``every_<table>``."""
    return f"""new_{table} AS (
    SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY {parent}, name NULLS FIRST) AS id, *
    FROM ({rows})),
every_{table} AS (
    SELECT *, id AS stored_id FROM {table} UNION ALL BY NAME SELECT * FROM new_{table})"""


def _new_metadata_cte(table: str, owner: str) -> str:
    """The CTE ``new_<table>``: the rows of ``proposed_<table>`` whose document is not stored."""
    return f"""new_{table} AS (
    SELECT p.* EXCLUDE (content)
    FROM (SELECT *, {canonical_json_sql("data")} AS content FROM proposed_{table}) p
    ANTI JOIN (SELECT *, {canonical_json_sql("data")} AS content FROM {table}) s
    ON s.{owner} = p.{owner} AND s.company_id IS NOT DISTINCT FROM p.company_id AND s.content = p.content)"""


def _filled_cell_sql(column: str) -> str:
    return f"CASE WHEN list_contains(present_columns, '{column}') THEN coalesce({column}, 'Not Available') END"


def _json_member_sql(key: str, column: str) -> str:
    return f"""coalesce(',"{key}":' || to_json({_filled_cell_sql(column)}), '')"""


_BANK_LOAD_CTES = f"""{BANK_ROW_CTE},
{_assign_ids_ctes("bank", "country_id", "SELECT name, country_id FROM bank_row EXCEPT SELECT name, country_id FROM bank")},
proposed_bank_metadata AS (
    SELECT DISTINCT b.id AS bank_id, b.stored_id, b.name, b.country_id, r.company_id, json_object(
        'BankName', coalesce(r.name, 'nan'), 'BankCode', coalesce(r.bank_code, 'nan'), 'PayeeCode', 'TRG',
        'SubPayeeAgencyName', 'Agency Name', 'pocID', '', 'DestinationCountryISOCode', r.country_code)::VARCHAR AS data
    FROM bank_row r JOIN every_bank b ON b.country_id = r.country_id AND b.name IS NOT DISTINCT FROM r.name),
{_new_metadata_cte("bank_metadata", "bank_id")}"""

_MISSING_BRANCHES = """SELECT coalesce(name, 'Not Available') AS name, bank_id, 'D' AS payment_type_code FROM branch_row
    EXCEPT SELECT name, bank_id, payment_type_code FROM bank_branch"""

_BRANCH_LOAD_CTES = f"""{_assign_ids_ctes("bank_branch", "bank_id", _MISSING_BRANCHES)},
proposed_branch_metadata AS (
    SELECT DISTINCT b.id AS branch_id, b.stored_id, b.name, b.bank_id, 7::BIGINT AS company_id,
        '{{"BranchName":' || to_json(coalesce(r.name, 'Not Available'))
        || {_json_member_sql("BranchCode", "branch_code")} || {_json_member_sql("Address", "address")}
        || {_json_member_sql("City", "city")} || {_json_member_sql("State", "state")}
        || {_json_member_sql("District", "district")} || {_json_member_sql("RoutingNumber", "routing_no")} || '}}' AS data
    FROM branch_row r JOIN every_bank_branch b ON b.bank_id = r.bank_id AND b.name IS NOT DISTINCT FROM r.name),
{_new_metadata_cte("branch_metadata", "branch_id")}"""

_MISSING_PAYERS = f"SELECT name, country_id FROM payer_row EXCEPT SELECT {title_case_sql('name')}, country_id FROM payer"

_PAYER_LOAD_CTES = f"""{RESPONSE_CTES},
payer_row AS (
    SELECT *, {title_case_sql("payee_name")} AS name FROM entry JOIN code USING (country_code)
    WHERE run_id NOT IN (FROM failed_run)),
{_assign_ids_ctes("payer", "country_id", _MISSING_PAYERS)},
payer_match AS (
    SELECT r.*, p.id AS payer_id, p.stored_id FROM payer_row r
    JOIN every_payer p ON p.country_id = r.country_id AND {title_case_sql("p.name")} IS NOT DISTINCT FROM r.name),
proposed_payer_metadata AS (
    SELECT DISTINCT payer_id, stored_id, name, country_id, msb_id AS company_id, payee_code AS code, address,
        phone_number, currency AS receiving_currency, contact AS data
    FROM payer_match JOIN lookup USING (run_id, payee_code) WHERE contact IS NOT NULL),
{_new_metadata_cte("payer_metadata", "payer_id")}"""

_WITH_BANK_LOAD = f"WITH {COUNTRY_CODE_CTE}, {_BANK_LOAD_CTES}"
_WITH_BRANCH_LOAD = f"WITH {COUNTRY_CODE_CTE}, {BRANCH_ROW_CTES}, {_BRANCH_LOAD_CTES}"
_WITH_PAYER_LOAD = f"WITH {COUNTRY_CODE_CTE}, {_PAYER_LOAD_CTES}"

NEW_BANKS = f"{_WITH_BANK_LOAD} FROM new_bank"

NEW_BANK_METADATA = f"""{_WITH_BANK_LOAD}
SELECT stored_id AS stored_bank_id, name AS bank_name, country_id, company_id, data FROM new_bank_metadata"""

BANKS_AFTER_LOAD = f"{_WITH_BANK_LOAD} SELECT stored_id, name, country_id, stored_id IS NULL AS is_new FROM every_bank"

NEW_BRANCHES = f"{_WITH_BRANCH_LOAD} FROM new_bank_branch"

NEW_BRANCH_IDS = f"{_WITH_BRANCH_LOAD} SELECT id, bank_id, name FROM new_bank_branch"

NEW_BRANCH_METADATA = f"""{_WITH_BRANCH_LOAD}
SELECT stored_id AS stored_branch_id, name AS branch_name, bank_id, company_id, data FROM new_branch_metadata"""

BRANCH_TOTALS_AFTER_LOAD = f"""{_WITH_BRANCH_LOAD}
SELECT bank_id, count(DISTINCT id) AS branches, count(branch_id) AS metadata_rows
FROM every_bank_branch
LEFT JOIN (SELECT branch_id FROM branch_metadata UNION ALL SELECT branch_id FROM new_branch_metadata) ON branch_id = id
GROUP BY bank_id"""

NEW_PAYERS = f"{_WITH_PAYER_LOAD} FROM new_payer"

NEW_PAYER_METADATA = f"""{_WITH_PAYER_LOAD}
SELECT stored_id AS stored_payer_id, name AS payer_name, country_id, company_id, code, address, phone_number,
    receiving_currency, data
FROM new_payer_metadata"""

SYNC_REPORT = f"""{_WITH_PAYER_LOAD},
first_listing AS (
    SELECT min(response_id) AS response_id FROM payer_match WHERE stored_id IS NULL GROUP BY payer_id)
SELECT response_id, run_id, msb_id, country_code,
    CASE WHEN country_id IS NULL THEN 'unknown_country' WHEN run_id IN (FROM failed_run) THEN 'failed'
        ELSE 'loaded' END AS outcome,
    (SELECT count(*) FROM payer_row e WHERE e.response_id = r.response_id) AS entries,
    (SELECT count(contact) FROM payer_row e JOIN lookup USING (run_id, payee_code)
        WHERE e.response_id = r.response_id) AS cash_entries,
    (SELECT count(*) FROM first_listing f WHERE f.response_id = r.response_id) AS new_payers
FROM response r LEFT JOIN code USING (country_code) WHERE payee_code IS NULL"""

CONTACT_RESPONSES = f"""WITH {RESPONSE_CTES}
SELECT country_code, payee_code, if(response_id IS NULL, 404, http_status) AS http_status, body
FROM (SELECT DISTINCT country_code, payee_code FROM entry WHERE payee_code IS NOT NULL)
LEFT JOIN response USING (country_code, payee_code)
QUALIFY row_number() OVER (PARTITION BY country_code, payee_code ORDER BY response_id DESC) = 1"""

CURRENT_PAYER_LISTS = f"""WITH {RESPONSE_CTES}
SELECT c.country_code, if(response_id IS NULL, 404, http_status) AS http_status,
    coalesce(verdict, 'http_error') AS verdict, position, payee_name, e.payee_code, address, city, phone_number
FROM (SELECT DISTINCT three_char_code AS country_code FROM country WHERE three_char_code IS NOT NULL) c
LEFT JOIN (
    FROM response WHERE payee_code IS NULL QUALIFY response_id = max(response_id) OVER (PARTITION BY country_code)
) r ON r.country_code = c.country_code
LEFT JOIN entry e USING (response_id)"""

_GROWTH_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', (SELECT count(*) FROM {table}), (SELECT count(*) FROM new_{table})"
    for table in (
        "bank",
        "bank_metadata",
        "bank_branch",
        "branch_metadata",
        "payer",
        "payer_metadata",
    )
)

_SHEET_LOAD_CTES = f"""{COUNTRY_CODE_CTE}, {_BANK_LOAD_CTES}, {TITLE_CASED_BRANCH_ROW_CTE},
branch_row AS (
    SELECT r.*, b.id AS bank_id FROM titled_row r JOIN code c USING (country_code)
    JOIN every_bank b ON b.country_id = c.country_id AND b.name IS NOT DISTINCT FROM r.bank_name),
{_BRANCH_LOAD_CTES}"""

_LATEST_DAY_CTES = ", ".join(
    f"{table} AS (FROM main.{table} QUALIFY issued_at::DATE = max(issued_at::DATE) OVER ())"
    for table in ("bank_sheet", "branch_sheet")
)

DELIVERY_ROWS = f"""WITH {_LATEST_DAY_CTES}, {_SHEET_LOAD_CTES}
SELECT table_name, b.country_id, b.name AS bank_name, b.stored_id AS stored_bank_id, branch_name, stored_branch_id,
    company_id, data
FROM (
    SELECT 'branch_metadata' AS table_name, bank_id, name AS branch_name, stored_id AS stored_branch_id,
        company_id, data
    FROM new_branch_metadata
    UNION ALL SELECT 'bank_branch', bank_id, name, NULL, NULL, NULL FROM new_bank_branch
    UNION ALL SELECT 'bank_metadata', bank_id, NULL, NULL, company_id, data FROM new_bank_metadata
    UNION ALL SELECT 'bank', id, NULL, NULL, NULL, NULL FROM new_bank
) JOIN every_bank b ON b.id = bank_id"""

TABLE_GROWTH = f"""WITH {_SHEET_LOAD_CTES}, {_PAYER_LOAD_CTES}
SELECT *, rows_before + rows_added AS rows_after FROM ({_GROWTH_COUNTS}) growth(table_name, rows_before, rows_added)"""

ONBOARDING_LINKS = f"""WITH {COUNTRY_CODE_CTE}, {_BANK_LOAD_CTES}, {_PAYER_LOAD_CTES},
payer_link AS (
    SELECT payer_id, country_id
    FROM (SELECT payer_id FROM payer_metadata UNION ALL SELECT payer_id FROM new_payer_metadata)
    JOIN every_payer ON id = payer_id)
SELECT c.id AS country_id,
    (SELECT count(*) FROM every_bank b WHERE b.country_id = c.id) AS bank_links,
    (SELECT count(*) FROM payer_link l WHERE l.country_id = c.id) AS payer_links,
    (SELECT count(DISTINCT payer_id) FROM payer_link l WHERE l.country_id = c.id) AS linked_payers
FROM country c"""

LINKABLE_BANKS = "SELECT country_id, id AS bank_id FROM bank WHERE country_id IN (SELECT id FROM country)"

LINKABLE_BANKS_IN_SELECTED_COUNTRIES = (
    f"{LINKABLE_BANKS} AND country_id IN (1, 2, 3, 8)"
)

COUNTRIES_BY_ID = """SELECT *,
    (SELECT min(id) FROM country o WHERE o.three_char_code = c.three_char_code) AS load_country_id
FROM country c WHERE id IN (3, 8, 61, 62, 63, 999)"""

EXPORTED_LINKS = """SELECT id AS link_id, created_at AS linked_at, payer_id AS payer_ref,
    mto_id::DECIMAL(19, 0) AS client_ref, 'import' AS origin, count(*) OVER () AS total_rows
FROM mto_payer"""

LINKABLE_PAYERS = """SELECT country_id, payer_id FROM payer JOIN payer_metadata ON payer_id = id
WHERE country_id IN (SELECT id FROM country)"""

MISSING_LINKS = """(
    SELECT 'bank' AS kind, company_id, id AS entity_id
    FROM (SELECT DISTINCT company_id, country_id FROM mto_bank JOIN bank ON bank.id = bank_id)
    JOIN bank USING (country_id)
    EXCEPT SELECT 'bank', company_id, bank_id FROM mto_bank
) UNION ALL (
    SELECT 'payer', mto_id, id
    FROM (SELECT DISTINCT mto_id, country_id FROM mto_payer JOIN payer ON payer.id = payer_id)
    JOIN payer USING (country_id) WHERE id IN (SELECT payer_id FROM payer_metadata)
    EXCEPT SELECT 'payer', mto_id, payer_id FROM mto_payer)"""

AUDIT_COUNTS = f"""WITH {COUNTRY_CODE_CTE}, {BANK_ROW_CTE}, {BRANCH_ROW_CTES},
proposal AS (
    SELECT 'bank_sheet' AS source, row_id, {{'name': name, 'parent': country_id}} AS target,
        EXISTS (FROM bank b WHERE b.country_id = r.country_id AND b.name IS NOT DISTINCT FROM r.name) AS is_stored
    FROM bank_row r
    UNION ALL
    SELECT 'branch_sheet', row_id, {{'name': coalesce(name, 'Not Available'), 'parent': bank_id}},
        EXISTS (FROM bank_branch b WHERE b.bank_id = r.bank_id AND b.payment_type_code = 'D'
            AND b.name = coalesce(r.name, 'Not Available'))
    FROM branch_row r),
incoming AS (
    SELECT 'bank_sheet' AS source, row_id, country_code FROM bank_sheet
    UNION ALL SELECT 'branch_sheet', row_id, country_code FROM branch_sheet)
SELECT source, country_code, count(DISTINCT incoming.row_id) AS incoming_rows,
    count(DISTINCT proposal.row_id) AS matched_rows, count(DISTINCT target) AS proposed_rows,
    count(DISTINCT target) FILTER (is_stored) AS stored_rows, count(DISTINCT target) FILTER (NOT is_stored) AS new_rows
FROM incoming LEFT JOIN proposal USING (source, row_id) GROUP BY ALL"""

REJECTED_SHEET_ROWS = f"""WITH {COUNTRY_CODE_CTE}, {BRANCH_ROW_CTES}
SELECT 'bank_sheet' AS source, row_id, country_code, name AS bank_name, 'unknown_country' AS reason
FROM bank_sheet ANTI JOIN code USING (country_code)
UNION ALL
SELECT 'branch_sheet', row_id, country_code, bank_name, if(country_id IS NULL, 'unknown_country', 'unknown_bank')
FROM branch_sheet LEFT JOIN code USING (country_code) WHERE row_id NOT IN (SELECT row_id FROM branch_row)"""

SKIPPED_ENTRIES = f"""WITH {COUNTRY_CODE_CTE}, {RESPONSE_CTES}
SELECT response_id, position, payee_code, CASE
    WHEN country_id IS NULL THEN 'unknown_country'
    WHEN failed_run.run_id IS NOT NULL THEN 'run_failed'
    WHEN lookup_id IS NULL THEN 'no_lookup'
    WHEN verdict <> 'ok' THEN 'declined'
    WHEN contact IS NULL THEN 'no_cash_pickup' END AS reason
FROM entry LEFT JOIN code USING (country_code) LEFT JOIN lookup USING (run_id, payee_code)
LEFT JOIN failed_run USING (run_id)
WHERE reason IS NOT NULL"""

INPUT_COUNTRY_CODES = f"""WITH {COUNTRY_CODE_CTE}
SELECT country_code, source, count(*) AS input_rows, country_id
FROM (
    SELECT 'bank_sheet' AS source, country_code FROM bank_sheet
    UNION ALL SELECT 'branch_sheet', country_code FROM branch_sheet
    UNION ALL SELECT 'partner_response', country_code FROM partner_response)
LEFT JOIN code USING (country_code) GROUP BY ALL"""

UNKNOWN_COUNTRY_CODES = f"""WITH {COUNTRY_CODE_CTE}, {RESPONSE_CTES}
SELECT * EXCLUDE (country_id) FROM ({INPUT_COUNTRY_CODES}) WHERE country_id IS NULL AND source <> 'partner_response'
UNION ALL
SELECT country_code, 'partner_response', count(*) FROM response ANTI JOIN code USING (country_code)
WHERE payee_code IS NULL AND verdict = 'ok' GROUP BY ALL"""

TITLE_CASED_SHEET_NAMES = (
    f"WITH {TITLE_CASED_BRANCH_ROW_CTE} SELECT row_id, name, bank_name FROM titled_row"
)

FILLED_SHEET_CELLS = f"""SELECT row_id, coalesce(name, 'Not Available') AS name,
    {_filled_cell_sql("branch_code")} AS branch_code, {_filled_cell_sql("address")} AS address, {_filled_cell_sql("city")} AS city,
    {_filled_cell_sql("state")} AS state, {_filled_cell_sql("district")} AS district, {_filled_cell_sql("routing_no")} AS routing_no
FROM branch_sheet"""

DISTINCT_SHEET_ROWS = """SELECT DISTINCT
    country_code, name, bank_name, branch_code, address, city, state, district, routing_no
FROM branch_sheet"""

NEW_BANK_ROWS = f"""{_WITH_BANK_LOAD}
SELECT DISTINCT r.name, r.country_id, bank_code, company_id
FROM bank_row r JOIN new_bank b ON b.country_id = r.country_id AND b.name IS NOT DISTINCT FROM r.name"""

MATCHED_BANKS = f"""{_WITH_BANK_LOAD}
SELECT row_id, r.name, r.country_id, b.id AS bank_id
FROM bank_row r JOIN bank b ON b.country_id = r.country_id AND b.name IS NOT DISTINCT FROM r.name"""

STORED_BANK_DOCUMENTS = f"""{_WITH_BANK_LOAD}
SELECT data, bank_id, company_id FROM proposed_bank_metadata WHERE stored_id IS NOT NULL"""

MATCHED_BRANCH_BANKS = (
    f"{_WITH_BRANCH_LOAD} SELECT row_id, bank_name, country_id, bank_id FROM branch_row"
)

CANDIDATE_BRANCHES = f"""{_WITH_BRANCH_LOAD}
SELECT coalesce(name, 'Not Available') AS name, bank_id, 'D' AS payment_type_code, row_id FROM branch_row"""

MATCHED_BRANCHES = f"""{_WITH_BRANCH_LOAD}
SELECT row_id, r.name, r.bank_id, b.id AS branch_id
FROM branch_row r JOIN bank_branch b ON b.bank_id = r.bank_id AND b.name IS NOT DISTINCT FROM r.name"""

STORED_BRANCH_DOCUMENTS = f"""{_WITH_BRANCH_LOAD}
SELECT data, branch_id, company_id FROM proposed_branch_metadata WHERE stored_id IS NOT NULL"""

USABLE_RESPONSES = f"""WITH {COUNTRY_CODE_CTE}, {RESPONSE_CTES},
loaded AS (
    FROM response SEMI JOIN code USING (country_code) WHERE payee_code IS NULL AND run_id NOT IN (FROM failed_run))
SELECT response_id, run_id, payee_code FROM loaded
UNION ALL
SELECT response_id, run_id, payee_code FROM response
WHERE payee_code IS NOT NULL AND verdict = 'ok' AND run_id IN (SELECT run_id FROM loaded)"""

ENTRY_LOOKUPS = f"""WITH {RESPONSE_CTES}
SELECT response_id AS list_id, position, payee_code, lookup_id, http_status
FROM entry JOIN lookup USING (run_id, payee_code)"""

FIRST_CASH_PICKUPS = f"WITH {RESPONSE_CTES} FROM cash_contact"

PAYERS_TO_INSERT = f"{_WITH_PAYER_LOAD} SELECT name, country_id FROM new_payer"

MATCHED_PAYERS = f"""{_WITH_PAYER_LOAD}
SELECT response_id, position, name, country_id, payer_id FROM payer_match WHERE stored_id IS NOT NULL"""

STORED_PAYER_RECORDS = f"""{_WITH_PAYER_LOAD}
SELECT company_id, code, address, phone_number, receiving_currency, data, payer_id
FROM proposed_payer_metadata WHERE stored_id IS NOT NULL"""
