"""SQL fragments shared by the ``expected_sql`` modules, which define the DuckDB reference queries for the tests."""

from __future__ import annotations


def title_case_sql(expr: str) -> str:
    """Return SQL that title-cases ``expr``. Only letters with one-to-one case mappings are supported."""
    tokens = rf"regexp_extract_all({expr}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(left(run, 1)) || lower(substr(run, 2))), '')"
    return f"CASE WHEN {expr} = '' THEN '' ELSE {title_cased} END"


def valid_json_sql(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is strict JSON, else null.

    DuckDB's ``json_valid`` alone also accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END"


def valid_json_object_sql(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is a strict JSON object, else null."""
    return (
        rf"CASE WHEN regexp_matches({expr}, '^\s*\{{') THEN {valid_json_sql(expr)} END"
    )


def canonical_json_sql(expr: str) -> str:
    """Return SQL that flattens JSON to a sorted list of paths and values, so equivalent documents compare equal."""
    return f"""(
        SELECT list(node.fullkey || '=' || CASE
            WHEN node.type IN ('OBJECT', 'ARRAY', 'NULL') THEN node.type
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.value::DOUBLE::VARCHAR
            ELSE node.value::VARCHAR END ORDER BY node.fullkey)
        FROM json_tree({valid_json_sql(expr)}) node)"""


def is_routing_number_sql(expr: str) -> str:
    """Return a SQL predicate that checks that ``expr`` is nine digits and not all zeros."""
    return f"(regexp_full_match({expr}, '[0-9]{{9}}') AND {expr} <> '000000000')"


COUNTRY_CODE_CTE = """code AS (
    SELECT three_char_code AS country_code, min(id) AS country_id FROM country GROUP BY ALL)"""

BANK_ROW_CTE = f"""bank_row AS (
    SELECT * REPLACE ({title_case_sql("name")} AS name) FROM bank_sheet JOIN code USING (country_code))"""

TITLE_CASED_BRANCH_ROW_CTE = f"""titled_row AS (
    SELECT * REPLACE ({title_case_sql("name")} AS name, {title_case_sql("bank_name")} AS bank_name) FROM branch_sheet)"""

BRANCH_ROW_CTES = f"""{TITLE_CASED_BRANCH_ROW_CTE},
branch_row AS (
    SELECT r.*, c.country_id, b.id AS bank_id
    FROM titled_row r JOIN code c USING (country_code)
    JOIN bank b ON b.country_id = c.country_id AND b.name IS NOT DISTINCT FROM r.bank_name)"""

RESPONSE_CTES = f"""landed AS (
    SELECT *, {valid_json_object_sql("body")} AS doc FROM (SELECT DISTINCT * FROM partner_response)),
response AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'not_json'
        WHEN NOT list_contains(json_keys(doc), if(payee_code IS NULL, 'PayerList', 'StatusCode')) THEN 'missing_key'
        WHEN payee_code IS NOT NULL AND (doc -> 'StatusCode')::VARCHAR IS DISTINCT FROM '0' THEN 'declined'
        ELSE 'ok' END AS verdict
    FROM landed),
failed_run AS (
    SELECT DISTINCT run_id FROM response WHERE verdict NOT IN ('ok', 'declined')),
entry AS (
    SELECT response_id, run_id, msb_id, country_code, fetched_at, (place - 1)::INT AS position,
        item ->> 'PayeeName' AS payee_name, item ->> 'PayeeCode' AS payee_code, item ->> 'AddressLine1' AS address,
        item ->> 'City' AS city, item ->> 'Phone1' AS phone_number
    FROM response, unnest(json_extract(doc, '$.PayerList[*]')) WITH ORDINALITY AS items(item, place)
    WHERE response.payee_code IS NULL AND verdict = 'ok'),
contact AS (
    SELECT response_id, msb_id, payee_code, fetched_at, (place - 1)::INT AS position,
        item ->> 'DeliveryMethod' AS delivery_method, item ->> 'ReceipientCurrencyISOCode' AS currency,
        coalesce(item::VARCHAR, 'null') AS contact
    FROM response, unnest(json_extract(doc, '$.PointOfContactList[*]')) WITH ORDINALITY AS items(item, place)
    WHERE payee_code IS NOT NULL AND verdict = 'ok'),
cash_contact AS (
    SELECT response_id, position, currency, contact FROM contact WHERE delivery_method = 'CASH PICKUP'
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY position) = 1),
lookup AS (
    SELECT run_id, payee_code, response_id AS lookup_id, http_status, verdict, currency, contact
    FROM response LEFT JOIN cash_contact USING (response_id) WHERE payee_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, payee_code ORDER BY response_id DESC) = 1)"""

PHONE_CTE = """phone AS (
    SELECT DISTINCT payer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM payer_metadata WHERE payer_id IN (SELECT id FROM payer) AND length(digits) >= 7)"""
