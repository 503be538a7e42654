"""What the reports and exports return, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import valid_json_object_sql
from payout_directory.schemas import STORED_TABLES

STORED_BRANCHES = "SELECT id, name, bank_id FROM bank_branch"

BRANCH_PREVIEW = "SELECT id, name, bank_id, count(*) OVER () AS total_rows FROM bank_branch ORDER BY id LIMIT 10"

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS total_rows FROM {table}"
    for table in STORED_TABLES
)

COVERAGE_BY_COUNTRY = """WITH sized AS (
    SELECT b.id, country_id, count(r.id) AS size FROM bank b LEFT JOIN bank_branch r ON r.bank_id = b.id GROUP BY ALL)
SELECT c.id AS country_id, count(b.id) AS banks, count(*) FILTER (size = 0) AS banks_without_branches,
    coalesce(sum(size), 0)::BIGINT AS branches,
    (SELECT count(*) FROM payer p WHERE p.country_id = c.id) AS payers,
    (SELECT count(*) FROM payer p WHERE p.country_id = c.id
        AND p.id IN (SELECT payer_id FROM payer_metadata)) AS cash_payers,
    first(b.id ORDER BY size DESC, b.id) FILTER (size > 0) AS top_bank_id,
    max(size) / nullif(sum(size), 0) AS top_bank_share
FROM country c LEFT JOIN sized b ON b.country_id = c.id GROUP BY c.id"""

COVERAGE_BY_CURRENCY = """SELECT
    ['country_currency', 'country', 'currency', 'total'][grouping(country_id, receiving_currency) + 1] AS level,
    country_id, receiving_currency, count(DISTINCT payer_id) AS payers, count(DISTINCT company_id) AS partners
FROM payer_metadata JOIN payer ON id = payer_id GROUP BY CUBE (country_id, receiving_currency)"""

PARTNER_OVERLAP = """WITH reach AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS payers
    FROM (SELECT DISTINCT company_id, payer_id FROM payer_metadata WHERE payer_id IS NOT NULL))
SELECT a.company_id AS company_a, b.company_id AS company_b, a.payers AS payers_a, b.payers AS payers_b,
    count(*) AS shared_payers, count(*) / (a.payers + b.payers - count(*)) AS jaccard
FROM reach a JOIN reach b USING (payer_id) WHERE a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.payers, b.payers"""

PARTNERS_BY_MARGINAL_COVERAGE = """WITH RECURSIVE reach AS (
    SELECT country_id, payer_id, list(DISTINCT company_id) AS partners FROM payer_metadata JOIN payer ON id = payer_id
    WHERE country_id IS NOT NULL AND company_id IS NOT NULL GROUP BY ALL),
offer AS (SELECT *, unnest(partners) AS company_id FROM reach),
choice(country_id, chosen, added_payers) AS (
    SELECT DISTINCT country_id, []::BIGINT[], 0::BIGINT FROM reach
    UNION ALL
    SELECT country_id, list_append(chosen, arg_min(company_id, (-gain, company_id))), max(gain)
    FROM (
        SELECT country_id, chosen, company_id, count(*) AS gain FROM choice JOIN offer USING (country_id)
        WHERE NOT list_has_any(partners, chosen) GROUP BY ALL)
    GROUP BY country_id, chosen)
SELECT country_id, len(chosen)::INT AS pick, chosen[-1] AS company_id, added_payers,
    (sum(added_payers) OVER (PARTITION BY country_id ORDER BY len(chosen)))::BIGINT AS reached_payers
FROM choice WHERE added_payers > 0"""

CLIENT_LINKS = """SELECT 'bank' AS kind, company_id, bank_id AS entity_id, id, created_at FROM mto_bank
UNION ALL SELECT 'payer', mto_id, payer_id, id, created_at FROM mto_payer"""

PAYOUT_CATALOG = f"""WITH outlet AS (
    SELECT 'bank' AS kind, id AS entity_id, name, country_id,
        (SELECT count(*) FROM bank_branch WHERE bank_id = bank.id AND payment_type_code = 'D') AS deposit_branches,
        NULL AS currencies
    FROM bank
    UNION ALL
    SELECT 'payer', id, name, country_id, NULL, (
        SELECT coalesce(string_agg(DISTINCT receiving_currency, ',' ORDER BY receiving_currency), '')
        FROM payer_metadata WHERE payer_id = payer.id)
    FROM payer)
SELECT company_id, kind, entity_id, outlet.name, three_char_code AS country_code, min(created_at) AS enabled_since,
    deposit_branches, currencies
FROM ({CLIENT_LINKS}) JOIN outlet USING (kind, entity_id) LEFT JOIN country ON country.id = country_id GROUP BY ALL"""

MONTHLY_GROWTH = f"""WITH link AS (
    SELECT *, row_number() OVER (PARTITION BY kind, company_id, entity_id ORDER BY created_at) = 1 AS is_first
    FROM ({CLIENT_LINKS})),
monthly AS (
    SELECT kind, company_id, date_trunc('month', created_at)::DATE AS month, count(*) AS links,
        count(DISTINCT created_at) AS batches, count(*) FILTER (is_first) AS newly_enabled
    FROM link GROUP BY ALL)
SELECT *, (sum(newly_enabled) OVER (PARTITION BY kind, company_id ORDER BY month))::BIGINT AS enabled_so_far
FROM monthly"""

DENORMALIZED_BRANCHES = f"""WITH detail AS (
    SELECT branch_id, {valid_json_object_sql("data")} AS doc FROM branch_metadata WHERE doc IS NOT NULL)
SELECT DISTINCT r.id AS branch_id, three_char_code AS country_code, bank_id, b.name AS bank_name,
    r.name AS branch_name, payment_type_code,
    nullif(doc ->> 'BranchCode', 'Not Available') AS branch_code, nullif(doc ->> 'Address', 'Not Available') AS address,
    nullif(doc ->> 'City', 'Not Available') AS city, nullif(doc ->> 'State', 'Not Available') AS state,
    nullif(doc ->> 'District', 'Not Available') AS district,
    nullif(doc ->> 'RoutingNumber', 'Not Available') AS routing_no
FROM bank_branch r JOIN bank b ON b.id = r.bank_id JOIN country c ON c.id = b.country_id
LEFT JOIN detail ON detail.branch_id = r.id"""

BANK_PAGES = """WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY bank_id ORDER BY id) - 1) // 500 + 1 AS page FROM bank_branch)
SELECT b.id AS bank_id, coalesce(r.page, 1)::INT AS page, count(r.id)::INT AS branches,
    to_json({'id': b.id, 'name': b.name, 'branches': coalesce(
        list({'id': r.id, 'name': r.name} ORDER BY r.id) FILTER (r.id IS NOT NULL), [])})::VARCHAR AS document
FROM bank b LEFT JOIN paged r ON r.bank_id = b.id GROUP BY b.id, b.name, r.page"""
