"""Which rows the models score, and their labels, restated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from payout_directory.plans.sql_parts import COUNTRY_CODE_CTE, PHONE_CTE, RESPONSE_CTES

HELD_OUT_CASH_PICKUP_LABELS = f"""WITH {RESPONSE_CTES}
SELECT response_id, position, (contact IS NOT NULL)::INT AS label
FROM entry JOIN lookup USING (run_id, payee_code) WHERE verdict = 'ok' AND fetched_at >= '2025-10-01'"""

HELD_OUT_OUTLET_LABELS = f"""WITH {PHONE_CTE},
candidate AS (
    SELECT DISTINCT a.payer_id AS payer_a, b.payer_id AS payer_b FROM phone a JOIN phone b USING (digits)
    WHERE a.payer_id < b.payer_id)
SELECT *, EXISTS (
    FROM payer_metadata a JOIN payer_metadata b USING (company_id, code)
    WHERE a.payer_id = payer_a AND b.payer_id = payer_b AND code <> '')::INT AS label
FROM candidate WHERE payer_a % 4 = 0"""

SHEETS_TO_CLASSIFY = f"""WITH {COUNTRY_CODE_CTE}
SELECT sheet_id, country_code, country_id IS NOT NULL AS is_known
FROM branch_sheet LEFT JOIN code USING (country_code)
GROUP BY ALL HAVING NOT is_known OR min(issued_at) >= '2025-10-01'"""
