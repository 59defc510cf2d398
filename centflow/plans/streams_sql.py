"""DuckDB reference queries for the results of the ``streams`` plans after all input is consumed."""

from centflow.plans.shared_sql import (
    CHAINS_CTE,
    MESSAGES_CTE,
    NOW,
    TRANSFER_CTE,
    RATES,
    priced,
    priced_at_run_cte,
)

ADDED_TARGET_ROWS = f"WITH {TRANSFER_CTE} SELECT * FROM added"

ORDERS_AFTER_HOURLY_RUNS = f"""
WITH {RATES},
states AS (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY since, change_id)
                  AS until
    FROM (
        SELECT order_id, '-infinity'::TIMESTAMP AS since, 0 AS change_id,
               p.order_id IS NULL AS deleted, processed, processed_at
        FROM source_orders LEFT JOIN orders_processed p USING (order_id)
        UNION
        SELECT order_id, changed_at, change_id, deleted, processed, processed_at FROM ledger_changes
    )
),
runs AS (
    SELECT DISTINCT date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS run_at FROM ledger_changes
),
attempts AS (
    SELECT order_id, amount, currency, until, run_at
    FROM states JOIN source_orders USING (order_id) JOIN runs ON since < run_at AND run_at <= until
    WHERE (deleted OR NOT processed) AND coalesce(created_at <= run_at, true)
),
{priced_at_run_cte("results", "attempts")},
marks AS (
    SELECT order_id, count(*) AS times, max(marked_at) FILTER (until = 'infinity') AS lasting
    FROM (SELECT order_id, until, min(run_at) AS marked_at FROM results
          WHERE converted IS NOT NULL GROUP BY ALL)
    GROUP BY order_id
),
target AS (
    SELECT order_id, amount_eur, transferred_at FROM orders_eur
    UNION ALL
    SELECT order_id, arg_min(converted, run_at), min(run_at)
    FROM results ANTI JOIN orders_eur USING (order_id) WHERE converted IS NOT NULL GROUP BY order_id
)
SELECT order_id, coalesce(times, 0) AS times_marked,
       CASE WHEN lasting IS NOT NULL THEN true WHEN NOT deleted THEN processed END AS processed,
       coalesce(lasting, if(deleted, NULL, processed_at)) AS processed_at,
       amount_eur, transferred_at
FROM states SEMI JOIN source_orders USING (order_id)
LEFT JOIN marks USING (order_id) LEFT JOIN target USING (order_id)
WHERE until = 'infinity' AND (isfinite(since) OR times > 0)
"""

REOPENED_ORDERS = f"""
WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
                  AS turn,
           CASE WHEN deleted OR NOT processed THEN 'pending' WHEN processed THEN 'done'
                ELSE 'parked' END AS state
    FROM (
        SELECT order_id, changed_at, change_id, deleted, processed
        FROM ledger_changes SEMI JOIN source_orders USING (order_id)
        UNION SELECT order_id, NULL, NULL, false, processed FROM orders_processed
    )
),
reopened AS (
    SELECT order_id, count(*) AS reopenings, max(later.turn) AS turn,
           max(later.changed_at) AS reopened_at
    FROM states later JOIN states earlier USING (order_id)
    WHERE later.turn = earlier.turn + 1 AND later.state = 'pending' AND earlier.state <> 'pending'
    GROUP BY order_id
),
described AS (
    SELECT order_id, reopenings, reopened_at,
           min(changed_at) FILTER (states.turn > reopened.turn AND state <> 'pending') AS closed_at,
           arg_max(state, states.turn) AS state
    FROM reopened JOIN states USING (order_id) GROUP BY order_id, reopenings, reopened_at
)
SELECT *, coalesce(closed_at, {NOW}) > reopened_at + INTERVAL 2 HOURS AS overdue FROM described
"""

MESSAGE_OUTCOMES = f"""
WITH {MESSAGES_CTE}
SELECT message_id, key AS order_id,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN known THEN 'known'
            WHEN message_id > min(message_id) OVER (PARTITION BY key, valid) THEN 'repeat'
            ELSE 'inserted' END AS outcome
FROM messages
"""

LATEST_QUOTES = f"""
WITH {RATES}
SELECT currency, rate AS eur_rate, response_id, fetched_at,
       count(*) OVER (PARTITION BY currency) AS quotes
FROM quotes
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fetched_at DESC, response_id DESC) = 1
"""

REVENUE_BY_DAY = f"""
WITH {RATES}, {priced("priced", "source_orders")}
SELECT order_date::DATE AS order_day, currency, count(*) AS order_count,
       count(*) - count(converted) AS unpriced,
       coalesce(sum(converted), 0)::DECIMAL(20,2) AS revenue_eur
FROM priced GROUP BY ALL
"""

OVERDUE_ORDERS = f"""
SELECT order_id, created_at + INTERVAL 2 HOURS AS deadline,
       CASE WHEN p.order_id IS NULL OR NOT processed THEN 'waiting'
            WHEN processed AND p.processed_at > deadline THEN 'late' END AS state,
       CASE WHEN state = 'late' THEN p.processed_at END AS processed_at
FROM source_orders LEFT JOIN orders_processed p USING (order_id)
WHERE deadline < {NOW} AND state IS NOT NULL
"""

DUE_CHAINS = f"""
WITH {CHAINS_CTE}
SELECT order_id, transaction_id, verification_id, if(is_new, 'new', 'stale') AS change_kind,
       greatest(order_time, transaction_time, verification_time) AS changed_at, order_status,
       transaction_status, verification_outcome, transaction_amount, order_currency
FROM judged WHERE is_new OR is_stale
"""
