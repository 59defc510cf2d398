"""DuckDB reference queries that define the expected output of the plans in ``transfers``."""

from centflow.plans.shared_sql import (
    NEXT_RUN_TIME,
    MESSAGES_CTE,
    NOW,
    TRANSFER_CTE,
    PENDING_CTE,
    RATES,
    changed_ledger_cte,
    converted_amount_sql,
    priced,
    priced_at_run_cte,
    stored_rate_sql,
)

PENDING_ORDERS = f"WITH {PENDING_CTE} SELECT * EXCLUDE (created_at) FROM pending"

ORDER_STATES = """
SELECT o.*, processed_at,
       CASE WHEN p.order_id IS NULL THEN 'absent' WHEN processed THEN 'true'
            WHEN NOT processed THEN 'false' ELSE 'parked' END AS ledger_state
FROM source_orders o LEFT JOIN orders_processed p USING (order_id)
"""

TRANSFER_PREVIEW = f"""
WITH {TRANSFER_CTE}
SELECT CASE WHEN converted IS NULL THEN 'reject'
            WHEN order_id IN (SELECT order_id FROM added) THEN 'insert' ELSE 'skip' END AS action,
       status, count(*) AS order_count, coalesce(sum(converted), 0)::DECIMAL(20,2) AS amount_eur,
       min(order_date) AS oldest_order_date
FROM batch GROUP BY 1, 2
"""

TRANSFER_COUNTS = f"""
WITH {TRANSFER_CTE}
SELECT count(converted) AS attempted, count(amount_eur) AS inserted,
       count(*) - count(converted) AS rejected,
       coalesce(sum(amount_eur), 0)::DECIMAL(20,2) AS inserted_eur
FROM batch LEFT JOIN added USING (order_id)
"""

TARGET_AFTER_TRANSFER = f"WITH {TRANSFER_CTE} SELECT * FROM target"

SECOND_RUN_ORDERS = f"""
WITH {RATES}, {PENDING_CTE},
earlier AS (
    SELECT *, TIMESTAMP '2025-05-31 22:00:00' AS run_at FROM pending
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-05-31'
),
{priced_at_run_cte("first_run", "earlier")},
first_marks AS (SELECT * FROM first_run WHERE converted IS NOT NULL),
marked_ledger AS (
    SELECT * FROM orders_processed ANTI JOIN first_marks USING (order_id)
    UNION ALL SELECT order_id, true, run_at FROM first_marks
),
{changed_ledger_cte("marked_ledger")},
later AS (
    SELECT *, {NOW} AS run_at FROM source_orders
    WHERE order_id NOT IN (SELECT order_id FROM changed_ledger WHERE processed IS NOT FALSE)
),
{priced_at_run_cte("second_run", "later")}
SELECT order_id,
       CASE WHEN second.created_at >= TIMESTAMP '2025-05-31' THEN 'new'
            WHEN order_id IN (SELECT order_id FROM first_run WHERE converted IS NULL) THEN 'retry'
            ELSE 'reset' END AS cause,
       CASE WHEN second.used_rate IS NULL THEN 'no_rate'
            WHEN second.used_rate = 0 THEN 'zero_rate'
            WHEN second.converted IS NULL THEN 'overflow'
            WHEN coalesce(given.amount_eur, first.converted) IS NULL THEN 'inserted'
            ELSE 'skipped' END AS outcome,
       coalesce(given.amount_eur, first.converted, second.converted) AS amount_eur,
       CASE WHEN given.order_id IS NOT NULL THEN given.transferred_at
            WHEN outcome = 'inserted' THEN {NOW} ELSE first.run_at END AS transferred_at,
       if(second.converted IS NULL, processed, true) AS processed,
       if(second.converted IS NULL, processed_at, {NOW}) AS processed_at
FROM second_run AS second
LEFT JOIN first_marks AS first USING (order_id)
LEFT JOIN orders_eur given USING (order_id)
LEFT JOIN changed_ledger USING (order_id)
"""

STRICT_RUNS = f"""
WITH {TRANSFER_CTE},
counts AS (
    SELECT count(converted) AS good, count(*) - count(converted) AS bad,
           (SELECT count(*) FROM added) AS new,
           (SELECT count(*) FROM orders_eur) AS booked,
           (SELECT count(*) FROM orders_processed WHERE processed) AS marked
    FROM batch
),
runs AS (
    SELECT *, 1 AS run_no, good + bad AS pending, bad AS unpriceable FROM counts
    UNION ALL SELECT *, 2, if(bad > 0, good, 0), 0 FROM counts
    UNION ALL SELECT *, 3, 0, 0 FROM counts
)
SELECT run_no,
       CASE WHEN pending = 0 THEN 'empty' WHEN unpriceable > 0 THEN 'aborted' ELSE 'loaded' END
           AS outcome,
       pending, unpriceable,
       if(outcome = 'loaded', good, 0) AS attempted,
       if(outcome = 'loaded', new, 0) AS inserted,
       booked + if(outcome = 'aborted', 0, new) AS target_rows,
       marked + if(outcome = 'aborted', 0, good) AS ledger_true
FROM runs
"""

ORDERS_AFTER_RESTART = f"""
WITH {RATES}, {PENDING_CTE},
{priced("first_run", "pending", NOW, recency=2)},
{priced("second_run", "pending", NEXT_RUN_TIME)},
writes AS (
    SELECT 0 AS turn, order_id, amount_eur, exchange_rate, transferred_at FROM orders_eur
    UNION ALL SELECT 1, order_id, converted, exchange_rate, {NOW} FROM first_run
    UNION ALL SELECT 2, order_id, converted, exchange_rate, {NEXT_RUN_TIME} FROM second_run
),
target AS (
    SELECT * FROM writes WHERE amount_eur IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY order_id)
)
SELECT order_id, amount_eur, target.exchange_rate, transferred_at,
       if(converted IS NULL, processed, true) AS processed,
       if(converted IS NULL, processed_at, {NEXT_RUN_TIME}) AS processed_at
FROM second_run LEFT JOIN target USING (order_id) LEFT JOIN orders_processed USING (order_id)
"""

FIRST_ELIGIBLE_RUNS = f"""
WITH {RATES}, {PENDING_CTE},
waiting AS (SELECT * FROM pending WHERE order_id NOT IN (SELECT order_id FROM orders_eur)),
attempts AS (
    SELECT order_id, amount, run.response_id, run.fetched_at, recency,
           coalesce(live.rate, fallback.rate) AS rate,
           if(live.rate IS NULL, 'fallback', 'live') AS rate_source
    FROM waiting o
    JOIN usable run ON run.fetched_at >= coalesce(o.created_at, '-infinity')
    LEFT JOIN (SELECT * FROM rebased WHERE rate <> 0) live
        ON live.response_id = run.response_id AND live.currency = o.currency
    LEFT JOIN fallback ON fallback.currency = o.currency
),
results AS (
    SELECT *, {stored_rate_sql("rate")} AS exchange_rate, {converted_amount_sql("amount", "rate")} AS amount_eur
    FROM attempts
),
loaded AS (
    SELECT order_id, arg_max(results, recency) AS run FROM results
    WHERE exchange_rate IS NOT NULL AND amount_eur IS NOT NULL GROUP BY order_id
)
SELECT order_id, run.response_id, run.fetched_at AS transferred_at, run.rate_source,
       run.exchange_rate, run.amount_eur
FROM waiting LEFT JOIN loaded USING (order_id)
"""

ORDERS_AFTER_ALL_STAGES = f"""
WITH {RATES}, {MESSAGES_CTE}, {priced("batch", "first_offers")}
SELECT order_id, amount, currency,
       CASE WHEN converted IS NOT NULL THEN true END AS processed,
       CASE WHEN converted IS NOT NULL THEN {NOW} END AS processed_at,
       converted AS amount_eur, rate_date
FROM batch
"""

DRAIN_LOG = f"""
WITH {TRANSFER_CTE},
queue AS (
    SELECT *, (row_number() OVER (ORDER BY order_date, order_id) - 1)
              // ((count(*) OVER () + 3) // 4) + 1 AS portion
    FROM batch
)
SELECT portion::INT AS round_no, count(*) AS taken, count(amount_eur) AS inserted,
       count(converted) - count(amount_eur) AS skipped, count(*) - count(converted) AS rejected,
       coalesce(sum(amount_eur), 0)::DECIMAL(20,2) AS inserted_eur,
       min(queue.order_date) AS first_order_date, max(queue.order_date) AS last_order_date
FROM queue LEFT JOIN added USING (order_id) GROUP BY portion
"""

RELOADED_ORDERS = f"""
WITH {RATES},
lost AS (
    SELECT * FROM source_orders
    WHERE order_id IN (SELECT order_id FROM orders_processed WHERE processed)
      AND order_id NOT IN (SELECT order_id FROM orders_eur)
),
{priced("batch", "lost")}
SELECT order_id, if(converted IS NULL, status, 'reloaded') AS outcome, converted AS amount_eur,
       converted IS NOT NULL AS processed,
       CASE WHEN converted IS NOT NULL THEN {NOW} END AS processed_at
FROM batch
"""

RETRIED_ORDERS = f"""
WITH {TRANSFER_CTE},
mended AS (
    SELECT order_id, amount, status AS first_reason,
           translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency
    FROM batch WHERE converted IS NULL
),
{priced("retry", "mended", NEXT_RUN_TIME)}
SELECT order_id, first_reason, currency AS retry_currency,
       if(converted IS NULL, status, 'loaded') AS outcome,
       CASE WHEN converted IS NOT NULL THEN coalesce(orders_eur.amount_eur, converted) END
           AS amount_eur
FROM retry LEFT JOIN orders_eur USING (order_id)
"""

REPRICED_ORDERS = f"""
WITH {RATES},
candidates AS (
    SELECT o.* FROM orders_eur o JOIN fallback ON currency = original_currency
    WHERE rate_date = as_of AND exchange_rate = {stored_rate_sql("rate")}
),
requoted AS (
    SELECT order_id, amount_eur AS old_amount_eur, original_amount, rate, fetched_at
    FROM candidates JOIN quotes ON currency = original_currency
     AND fetched_at BETWEEN transferred_at - INTERVAL 24 HOURS AND transferred_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT order_id, old_amount_eur, {converted_amount_sql("original_amount", "rate")} AS amount_eur,
       {stored_rate_sql("rate")} AS exchange_rate, fetched_at AS rate_date
FROM requoted WHERE amount_eur IS NOT NULL AND exchange_rate IS NOT NULL
"""

REPAIRED_RATE_DATES = f"""
WITH {RATES},
suspects AS (
    SELECT booked.* FROM orders_eur booked LEFT JOIN fallback ON currency = original_currency
    WHERE exchange_rate > 0 AND rate_date IN (SELECT as_of FROM fallback)
      AND exchange_rate IS DISTINCT FROM {stored_rate_sql("rate")}
)
SELECT order_id, if(response_id IS NULL, 'untraced', 'repaired') AS outcome, response_id,
       coalesce(fetched_at, rate_date) AS rate_date, exchange_rate, amount_eur
FROM suspects LEFT JOIN rebased
  ON currency = original_currency AND {stored_rate_sql("rate")} = exchange_rate
 AND fetched_at <= transferred_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
