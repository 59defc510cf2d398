"""DuckDB reference queries for the plans in ``databases``."""

from centflow.plans.loading_sql import BATCH_OUTCOMES
from centflow.plans.shared_sql import MESSAGES_CTE, NOW, TRANSFER_CTE

TRANSFERRED_ORDERS = f"""
WITH {TRANSFER_CTE}
SELECT * EXCLUDE (created_at, transferred_at), true AS processed, {NOW} AS processed_at
FROM target WHERE order_id IN (SELECT order_id FROM batch WHERE converted IS NOT NULL)
"""

SOURCE_AFTER_BATCHES = f"""
WITH {MESSAGES_CTE}
SELECT *, NULL::BIGINT AS batch_id FROM source_orders
UNION ALL
SELECT key, customer_email, order_date, cents, currency, {NOW}, batch_id
FROM messages JOIN ({BATCH_OUTCOMES}) USING (batch_id) WHERE outcome = 'committed'
"""
