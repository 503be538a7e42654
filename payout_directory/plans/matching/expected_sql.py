"""Brute-force DuckDB reference queries that the tests compare against the matching jobs' output."""

from __future__ import annotations

from payout_directory.plans.sql_parts import (
    BANK_ROW_CTE,
    BRANCH_ROW_CTES,
    COUNTRY_CODE_CTE,
    PHONE_CTE,
    is_routing_number_sql,
    title_case_sql,
    valid_json_object_sql,
)

RENAMED_BANKS = f"""WITH {COUNTRY_CODE_CTE}, {BANK_ROW_CTE},
holder AS (
    SELECT bank_id, name AS stored_name, country_id, ({valid_json_object_sql("data")}) ->> 'BankCode' AS bank_code
    FROM bank_metadata JOIN bank ON id = bank_id)
SELECT DISTINCT bank_id, name AS new_name, bank_code, country_id, stored_name
FROM bank_row r JOIN holder USING (country_id, bank_code)
WHERE name IS NOT NULL AND bank_code NOT IN ('', 'nan')
    AND NOT EXISTS (FROM bank b WHERE b.country_id = r.country_id AND b.name = r.name)"""

BANKS_BY_ROUTING_NUMBER = f"""WITH {COUNTRY_CODE_CTE}, {BRANCH_ROW_CTES},
holder AS (
    SELECT bank_id, country_id, ({valid_json_object_sql("data")}) ->> 'RoutingNumber' AS routing_no
    FROM branch_metadata JOIN bank_branch ON bank_branch.id = branch_id JOIN bank ON bank.id = bank_id)
SELECT row_id, routing_no, count(DISTINCT holder.bank_id) AS candidates,
    if(candidates = 1, min(holder.bank_id), NULL) AS bank_id
FROM branch_sheet JOIN code USING (country_code) LEFT JOIN holder USING (country_id, routing_no)
WHERE {is_routing_number_sql("routing_no")} AND row_id NOT IN (SELECT row_id FROM branch_row)
GROUP BY row_id, routing_no"""

CURRENT_BANK_NAMES = f"""WITH RECURSIVE named AS (
    SELECT country_code, {title_case_sql("name")} AS name, bank_code, issued_at, row_id FROM bank_sheet
    WHERE bank_sheet.name IS NOT NULL),
link AS (
    SELECT DISTINCT country_code, a.name AS one, b.name AS other
    FROM named a JOIN named b USING (country_code, bank_code) WHERE bank_code <> ''),
reach(country_code, name, alias) AS (
    SELECT country_code, name, name FROM named
    UNION
    SELECT r.country_code, r.name, l.other
    FROM reach r JOIN link l ON l.country_code = r.country_code AND l.one = r.alias)
SELECT r.country_code, r.name, arg_max(n.name, (issued_at, row_id)) AS current_name,
    count(DISTINCT n.name) AS group_size
FROM reach r JOIN named n ON n.country_code = r.country_code AND n.name = r.alias GROUP BY ALL"""

IDENTITY_GROUPS = f"""WITH RECURSIVE {PHONE_CTE},
coded AS (FROM payer_metadata WHERE code <> '' AND payer_id IN (SELECT id FROM payer)),
link AS (
    SELECT a.payer_id AS one, b.payer_id AS other FROM phone a JOIN phone b USING (digits)
    UNION SELECT a.payer_id, b.payer_id FROM coded a JOIN coded b USING (company_id, code)),
reach(payer_id, member) AS (
    SELECT id, id FROM payer UNION SELECT payer_id, other FROM reach JOIN link ON one = member)
SELECT payer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY payer_id"""

SIMILAR_NAMES = """WITH trigram AS (
    SELECT DISTINCT id, country_id, substr(lower(name), start, 3) AS piece
    FROM payer, unnest(range(1, length(lower(name)) - 1)) AS starts(start)),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM trigram)
SELECT a.id AS payer_a, b.id AS payer_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (country_id, piece) WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8"""
