"""DuckDB reference queries for the plans in ``loading``."""

from centflow.plans.shared_sql import MESSAGES_CTE, NOW, changed_ledger_cte

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, *, (SELECT count(*) FROM {table}) AS row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
          INTO NAME column_name VALUE filled_count)"""
    for table in ("source_orders", "orders_processed", "orders_eur")
)

TABLE_DESCRIPTIONS = f"""
SELECT table_name, column_name, ordinal_position::INT AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       column_name NOT IN ('created_at', 'transferred_at', 'processed', 'processed_at')
           AS is_required,
       CASE WHEN column_name IN ('created_at', 'transferred_at') THEN 'now'
            WHEN column_name = 'processed' THEN 'false' END AS default_rule,
       row_count, filled_count
FROM ({_COLUMN_COUNTS}) JOIN information_schema.columns USING (table_name, column_name)
"""

VIOLATIONS = f"""
WITH {MESSAGES_CTE},
checks AS (
    SELECT message_id, unnest([
        ('order_id', 'null', order_id IS NULL),
        ('customer_email', 'null', customer_email IS NULL),
        ('order_date', 'null', order_date IS NULL),
        ('amount', 'null', amount IS NULL),
        ('currency', 'null', currency IS NULL),
        ('order_id', 'malformed', NOT well_formed),
        ('customer_email', 'too_long', length(customer_email) > 255),
        ('currency', 'too_long', length(currency) > 3),
        ('amount', 'overflow', amount IS NOT NULL AND cents IS NULL),
        ('order_id', 'duplicate_key', well_formed AND count(*) OVER (PARTITION BY key) > 1),
        ('order_id', 'existing_key', well_formed AND known)
    ]) AS result
    FROM messages
)
SELECT message_id, result[1] AS column_name, result[2] AS violation FROM checks WHERE result[3]
"""

BATCH_OUTCOMES = f"""
WITH RECURSIVE {MESSAGES_CTE},
batches AS MATERIALIZED (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn, count(*) AS row_count,
           list(key) AS keys,
           CASE WHEN NOT bool_and(valid) THEN 'invalid'
                WHEN bool_or(known) OR count(DISTINCT key) < count(*) THEN 'duplicate_key'
           END AS failure
    FROM messages GROUP BY batch_id
),
applied (turn, outcome, stored) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::VARCHAR[]
    UNION ALL
    SELECT batches.turn,
           coalesce(failure, if(list_has_any(stored, keys), 'duplicate_key', 'committed')) AS fate,
           if(fate = 'committed', stored || keys, stored)
    FROM applied JOIN batches ON batches.turn = applied.turn + 1
)
SELECT batch_id, outcome, row_count, if(outcome = 'committed', row_count, 0) AS inserted
FROM applied JOIN batches USING (turn)
"""

SOURCE_AFTER_INGESTION = f"""
WITH {MESSAGES_CTE}
SELECT * FROM source_orders
UNION ALL
SELECT * EXCLUDE (known), {NOW} FROM first_offers WHERE NOT known
"""

LEDGER_AFTER_MARKING = f"""
WITH marked AS (
    SELECT order_id FROM orders_eur
    EXCEPT SELECT order_id FROM orders_processed WHERE processed IS NOT FALSE
)
SELECT * FROM orders_processed WHERE order_id NOT IN (SELECT order_id FROM marked)
UNION ALL
SELECT order_id, true, {NOW} FROM marked
"""

LEDGER_WITH_DEFAULTS = """
SELECT * FROM orders_processed
UNION ALL
SELECT order_id, false, NULL FROM source_orders
WHERE order_id NOT IN (SELECT order_id FROM orders_processed)
"""

ORDERS_IN_DATE_RANGE = """
WITH dated AS (
    SELECT 'source_orders' AS table_name, order_id, order_date, amount, currency FROM source_orders
    UNION ALL
    SELECT 'orders_eur', order_id, order_date, original_amount, original_currency FROM orders_eur
)
SELECT table_name, order_id, date_trunc('month', order_date)::DATE AS order_month, order_date,
       amount, currency
FROM dated WHERE order_date >= TIMESTAMP '2025-04-10' AND order_date < TIMESTAMP '2025-05-05'
"""

ORDERS_AFTER_LEDGER_CHANGES = f"""
WITH {changed_ledger_cte("orders_processed")}
SELECT order_id, o.order_id IS NOT NULL AS in_source, p.order_id IS NOT NULL AS in_ledger,
       t.order_id IS NOT NULL AS in_target, o.order_date, amount, currency, processed, processed_at,
       amount_eur, transferred_at
FROM source_orders o
FULL JOIN changed_ledger p USING (order_id)
FULL JOIN orders_eur t USING (order_id)
"""

ORDERS_AFTER_ARCHIVING = """
SELECT order_id,
       if(processed AND created_at < TIMESTAMP '2025-05-01' AND EXISTS (
           SELECT * FROM orders_eur t
           WHERE t.order_id = o.order_id AND t.customer_email = o.customer_email
             AND t.order_date = o.order_date AND original_amount = amount
             AND original_currency = currency
       ), 'archive', 'source') AS location,
       o.* EXCLUDE (order_id), processed, processed_at
FROM source_orders o LEFT JOIN orders_processed USING (order_id)
"""
