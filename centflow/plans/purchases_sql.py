"""DuckDB reference queries for the plans in ``purchases``."""

from centflow.plans.shared_sql import CHAINS_CTE, NOW, RATES, priced

_ID_COLUMNS = "order_id, transaction_id, verification_id"
_VALUE_COLUMNS = """
    order_status, transaction_status, verification_outcome, transaction_amount, order_currency"""
_ORDER_BY_VALUES_DESC = """
    transaction_amount DESC NULLS LAST, order_status DESC NULLS LAST,
    transaction_status DESC NULLS LAST, verification_outcome DESC NULLS LAST,
    order_currency DESC NULLS LAST"""

ALL_SOURCE_ROWS = rf"""
WITH {CHAINS_CTE}
SELECT COLUMNS(o.*) AS "order_\0", COLUMNS(t.*) AS "transaction_\0",
       COLUMNS(v.*) AS "verification_\0"
FROM judged
JOIN mart_orders o ON o.id = judged.order_id
JOIN mart_transactions t ON t.id = judged.transaction_id
JOIN mart_verifications v ON v.id = judged.verification_id
"""

DUE_SOURCE_ROWS = f"{ALL_SOURCE_ROWS} WHERE is_new OR is_stale"

NEW_SOURCE_ROWS = f"{ALL_SOURCE_ROWS} WHERE is_new"

STALE_SOURCE_ROWS = f"{ALL_SOURCE_ROWS} WHERE is_stale"

FRESHNESS = f"""
WITH {CHAINS_CTE},
timed AS (
    SELECT changed_at, min(uploaded_at) FILTER (uploaded_at >= changed_at) AS caught_up_at
    FROM (SELECT *, greatest(order_time, transaction_time, verification_time) AS changed_at
          FROM chains)
    LEFT JOIN purchases USING ({_ID_COLUMNS}) GROUP BY {_ID_COLUMNS}, changed_at
)
SELECT changed_at::DATE AS changed_day, count(*) AS chains, count(caught_up_at) AS uploaded_chains,
       avg(epoch_us(caught_up_at) - epoch_us(changed_at)) / 3600e6 AS mean_lag_hours,
       max(epoch_us(caught_up_at) - epoch_us(changed_at)) / 3600e6 AS max_lag_hours
FROM timed GROUP BY ALL
"""

CHANGE_REASONS = f"""
WITH {CHAINS_CTE},
dated AS (
    SELECT *, (SELECT min(uploaded_at) FROM purchases m WHERE m.order_id = c.order_id)
              AS first_upload
    FROM judged c
)
SELECT order_id, if(is_new, 'new', 'stale') AS change_kind, first_upload, count(*) AS chains,
       count(*) FILTER (is_new OR is_stale) AS due_chains,
       count(*) FILTER (order_time > first_upload) > 0 AS order_changed,
       count(DISTINCT transaction_id) FILTER (transaction_time > first_upload)
           AS transactions_changed,
       count(*) FILTER (verification_time > first_upload) AS verifications_changed
FROM dated GROUP BY order_id, is_new, first_upload HAVING due_chains > 0
"""

MISSED_CHANGES = f"""
WITH {CHAINS_CTE},
unmatched AS (
    SELECT {_ID_COLUMNS}, {_VALUE_COLUMNS} FROM judged WHERE NOT is_new AND NOT is_stale
    EXCEPT SELECT {_ID_COLUMNS}, {_VALUE_COLUMNS} FROM purchases
)
SELECT {_ID_COLUMNS}, 'absent' AS finding FROM unmatched ANTI JOIN purchases USING ({_ID_COLUMNS})
UNION ALL
SELECT {_ID_COLUMNS}, 'values_differ' FROM unmatched SEMI JOIN purchases USING ({_ID_COLUMNS})
"""

BROKEN_LINKS = """
SELECT 'order' AS record_kind, id AS record_id, 'no_transaction' AS problem, updated_at
FROM mart_orders o WHERE NOT EXISTS (SELECT * FROM mart_transactions WHERE order_id = o.id)
UNION
SELECT 'transaction', id, 'no_order', updated_at
FROM mart_transactions t WHERE NOT EXISTS (SELECT * FROM mart_orders WHERE id = t.order_id)
UNION
SELECT 'transaction', id, 'no_verification', updated_at
FROM mart_transactions t
WHERE NOT EXISTS (SELECT * FROM mart_verifications WHERE transaction_id = t.id)
UNION
SELECT 'verification', id, 'no_transaction', updated_at
FROM mart_verifications v
WHERE NOT EXISTS (SELECT * FROM mart_transactions WHERE id = v.transaction_id)
"""

REBUILT_MART = f"WITH {CHAINS_CTE} SELECT {_ID_COLUMNS}, {_VALUE_COLUMNS}, {NOW} AS uploaded_at FROM chains"

REFRESHED_MART = f"""
WITH {CHAINS_CTE}, due AS (SELECT order_id FROM judged WHERE is_new OR is_stale)
SELECT * FROM purchases ANTI JOIN due USING (order_id)
UNION ALL
SELECT {_ID_COLUMNS}, {_VALUE_COLUMNS}, {NOW} FROM chains SEMI JOIN due USING (order_id)
"""

ORPHANED_CHAINS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR transaction_id IS NULL OR verification_id IS NULL THEN 'null_id'
        WHEN NOT EXISTS (SELECT * FROM mart_orders o WHERE o.id = m.order_id) THEN 'order_gone'
        WHEN NOT EXISTS (SELECT * FROM mart_transactions t
                         WHERE t.id = m.transaction_id AND t.order_id = m.order_id)
            THEN 'transaction_gone'
        WHEN NOT EXISTS (SELECT * FROM mart_verifications v
                         WHERE v.id = m.verification_id AND v.transaction_id = m.transaction_id)
            THEN 'verification_gone'
    END AS reason
    FROM purchases m
)
SELECT {_ID_COLUMNS}, reason, count(*) AS mart_rows, max(uploaded_at) AS last_upload
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

LATEST_UPLOADS = f"""
SELECT * FROM purchases
QUALIFY row_number() OVER (
    PARTITION BY {_ID_COLUMNS} ORDER BY uploaded_at DESC NULLS LAST, {_ORDER_BY_VALUES_DESC}) = 1
"""

CHAIN_VERSIONS = f"""
WITH uploads AS (
    SELECT *, ({_VALUE_COLUMNS}) AS state FROM purchases
    WHERE order_id IS NOT NULL AND transaction_id IS NOT NULL AND verification_id IS NOT NULL
      AND uploaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {_ID_COLUMNS}, uploaded_at ORDER BY {_ORDER_BY_VALUES_DESC}) = 1
),
changes AS (
    SELECT * FROM uploads
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {_ID_COLUMNS} ORDER BY uploaded_at)
)
SELECT {_ID_COLUMNS}, (row_number() OVER chain)::INT AS version_no, {_VALUE_COLUMNS}, uploaded_at AS valid_from,
       lead(uploaded_at) OVER chain AS valid_to
FROM changes WINDOW chain AS (PARTITION BY {_ID_COLUMNS} ORDER BY uploaded_at)
"""

VERIFIED_PAYMENTS = f"""
WITH {RATES},
verified AS (
    SELECT DISTINCT t.id, t.order_id, t.channel, t.created_at, t.amount, o.currency
    FROM mart_transactions t
    JOIN mart_orders o ON o.id = t.order_id
    JOIN mart_verifications v ON v.transaction_id = t.id
    WHERE t.status = 'approved' AND v.outcome = 'passed'
),
{priced("priced", "verified")}
SELECT created_at::DATE AS payment_day, channel, count(*) AS payments,
       count(DISTINCT order_id) AS order_count, count(*) - count(converted) AS unpriced,
       coalesce(sum(converted), 0)::DECIMAL(20,2) AS revenue_eur
FROM priced GROUP BY ALL
"""
