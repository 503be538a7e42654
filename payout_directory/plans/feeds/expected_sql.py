"""What the jobs over landed responses return, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import RESPONSE_CTES

RESPONSE_VERDICTS = f"""WITH {RESPONSE_CTES}
SELECT response_id, run_id, if(payee_code IS NULL, 'list', 'lookup') AS kind, verdict,
    run_id IN (FROM failed_run) AS run_failed
FROM response"""

LIST_ENTRIES = f"""WITH {RESPONSE_CTES}
SELECT response_id, position, msb_id, country_code, payee_name, payee_code, address, phone_number FROM entry"""

ENTRY_CHANGES = f"""WITH {RESPONSE_CTES},
first_entry AS (
    FROM entry WHERE payee_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, payee_code ORDER BY position) = 1),
cell AS (
    SELECT *, unnest(['PayeeName', 'AddressLine1', 'Phone1']) AS field,
        unnest([payee_name, address, phone_number]) AS new_value
    FROM first_entry)
SELECT response_id, payee_code, field, msb_id, country_code, fetched_at AS changed_at,
    lag(new_value) OVER history AS old_value, new_value
FROM cell
WINDOW history AS (PARTITION BY msb_id, country_code, payee_code, field ORDER BY fetched_at, response_id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value"""

CONTACT_ROWS = f"""WITH {RESPONSE_CTES}
SELECT response_id, position, payee_code, delivery_method, c.currency, c.contact,
    cash.contact IS NOT NULL AS is_first_cash_pickup
FROM contact c LEFT JOIN cash_contact cash USING (response_id, position)"""

CONTACT_FIELDS = f"""WITH {RESPONSE_CTES}
SELECT msb_id, member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS contacts, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM contact c, json_each(c.contact) member WHERE starts_with(c.contact, '{{') GROUP BY ALL"""
