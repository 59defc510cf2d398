"""DuckDB reference queries that define the expected results of the plans in ``reports``."""

from centflow.plans.shared_sql import NOW, RATES, priced, stored_rate_sql

REVENUE_ROLLUP = """
WITH booked AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, order_date::DATE AS order_day,
           original_currency AS currency, amount_eur
    FROM orders_eur
),
grains AS (
    SELECT 'day_currency' AS grain, * FROM booked
    UNION ALL SELECT 'day', order_month, order_day, NULL, amount_eur FROM booked
    UNION ALL SELECT 'month', order_month, NULL, NULL, amount_eur FROM booked
    UNION ALL SELECT 'total', NULL, NULL, NULL, amount_eur FROM booked
)
SELECT grain, order_month, order_day, currency, count(*) AS order_count,
       sum(amount_eur)::DECIMAL(20,2) AS revenue_eur
FROM grains GROUP BY ALL
"""

RESTATED_DAYS = """
WITH booked AS (SELECT *, transferred_at >= TIMESTAMP '2025-05-01' AS is_added FROM orders_eur)
SELECT order_date::DATE AS order_day, count(*) AS order_count,
       sum(amount_eur)::DECIMAL(20,2) AS revenue_eur,
       count(*) FILTER (is_added) AS added_orders,
       coalesce(sum(amount_eur) FILTER (is_added), 0)::DECIMAL(20,2) AS added_eur,
       CASE added_orders WHEN 0 THEN 'unchanged' WHEN order_count THEN 'new' ELSE 'restated' END
           AS day_state
FROM booked GROUP BY order_day
"""

REVALUATION = f"""
WITH {RATES},
booked AS (
    SELECT order_date, original_amount AS amount, original_currency AS currency, amount_eur
    FROM orders_eur
),
{priced("priced", "booked")}
SELECT date_trunc('month', order_date)::DATE AS order_month, currency, count(*) AS order_count,
       count(*) - count(converted) AS unpriced,
       coalesce(sum(amount_eur) FILTER (converted IS NOT NULL), 0)::DECIMAL(20,2) AS booked_eur,
       coalesce(sum(converted), 0)::DECIMAL(20,2) AS current_eur,
       (current_eur - booked_eur)::DECIMAL(20,2) AS gain_eur
FROM priced GROUP BY order_month, currency
"""

TOP_CUSTOMERS = """
WITH customers AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           lower(trim(customer_email, ' ')) AS customer,
           sum(amount_eur)::DECIMAL(20,2) AS revenue_eur, count(*) AS order_count,
           count(DISTINCT original_currency) AS currencies
    FROM orders_eur WHERE trim(customer_email, ' ') <> '' GROUP BY ALL
)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY revenue_eur DESC, customer)::INT
           AS place,
       customer, revenue_eur, order_count, currencies
FROM customers QUALIFY place <= 20
"""

DISCREPANCIES = """
WITH checks AS (
    SELECT order_id, unnest([
        CASE WHEN processed AND t.order_id IS NULL THEN 'lost' END,
        CASE WHEN t.order_id IS NOT NULL AND (p.order_id IS NULL OR NOT processed)
             THEN 'unmarked' END,
        CASE WHEN p.order_id IS NOT NULL AND processed IS NULL THEN 'parked' END,
        CASE WHEN s.customer_email <> t.customer_email THEN 'email_differs' END,
        CASE WHEN s.order_date <> t.order_date THEN 'date_differs' END,
        CASE WHEN amount <> original_amount THEN 'amount_differs' END,
        CASE WHEN currency <> original_currency THEN 'currency_differs' END
    ]) AS finding
    FROM source_orders s
    LEFT JOIN orders_processed p USING (order_id) LEFT JOIN orders_eur t USING (order_id)
)
SELECT * FROM checks WHERE finding IS NOT NULL
UNION ALL
SELECT order_id, 'stray_ledger' FROM orders_processed ANTI JOIN source_orders USING (order_id)
UNION ALL
SELECT order_id, 'stray_target' FROM orders_eur ANTI JOIN source_orders USING (order_id)
"""

CONTROL_TOTALS = """
WITH sent AS (
    SELECT order_date::DATE AS order_day, currency, count(*) AS n, sum(amount) AS amount
    FROM source_orders JOIN orders_processed USING (order_id) WHERE processed GROUP BY ALL
),
held AS (
    SELECT order_date::DATE AS order_day, original_currency AS currency, count(*) AS n,
           sum(original_amount) AS amount
    FROM orders_eur GROUP BY ALL
)
SELECT order_day, currency,
       coalesce(sent.n, 0) AS source_count, coalesce(held.n, 0) AS target_count,
       coalesce(sent.amount, 0)::DECIMAL(20,2) AS source_amount,
       coalesce(held.amount, 0)::DECIMAL(20,2) AS target_amount,
       source_count = target_count AND source_amount = target_amount AS balanced
FROM sent FULL JOIN held USING (order_day, currency)
"""

CONVERSION_FINDINGS = f"""
WITH scaled AS (
    SELECT *, (original_amount * 100)::HUGEINT * 100000000 AS paid,
           (amount_eur * 1000)::HUGEINT AS booked,
           (exchange_rate::DECIMAL(30,6) * 10000000)::HUGEINT AS r
    FROM orders_eur WHERE exchange_rate > 0
)
SELECT order_id, 'bad_rate' AS finding FROM orders_eur WHERE exchange_rate <= 0
UNION ALL
SELECT order_id, 'wrong_amount' FROM scaled
WHERE ((booked - 5) * (r - 5) > paid AND (booked - 5) * (r + 5) > paid)
   OR ((booked + 5) * (r - 5) < paid AND (booked + 5) * (r + 5) < paid)
UNION ALL
SELECT order_id, 'wrong_rate_date' FROM scaled
WHERE rate_date IN (SELECT make_timestamp(as_of_epoch * 1000000) FROM fallback_rates)
  AND NOT EXISTS (SELECT * FROM fallback_rates
                  WHERE currency = original_currency AND {stored_rate_sql("rate")} = exchange_rate)
"""

HOURLY_BACKLOG = f"""
WITH stays AS (
    SELECT created_at AS entered,
           if(processed, greatest(processed_at, created_at), 'infinity') AS left_at
    FROM source_orders LEFT JOIN orders_processed p USING (order_id)
    WHERE created_at IS NOT NULL
      AND (p.order_id IS NULL OR NOT processed OR (processed AND processed_at IS NOT NULL))
),
hours AS (
    SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
    FROM range(TIMESTAMP '2025-03-01', {NOW}, INTERVAL 1 HOUR) h (hour_start)
)
SELECT hour_start,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', entered) = hour_start) AS arrived,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', left_at) = hour_start) AS cleared,
       (SELECT count(*) FROM stays WHERE entered < hour_end AND left_at >= hour_end) AS waiting
FROM hours
"""

RESUBMISSIONS = """
WITH steps AS (
    SELECT order_id, order_date, (lower(trim(customer_email, ' ')), amount, currency) AS purchase,
           order_date <= lag(order_date) OVER (PARTITION BY purchase ORDER BY order_date, order_id)
                         + INTERVAL 600 SECONDS AS follows
    FROM source_orders WHERE trim(customer_email, ' ') <> ''
),
grouped AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE)
                  OVER (PARTITION BY purchase ORDER BY order_date, order_id) AS group_no
    FROM steps
)
SELECT order_id, first(order_id) OVER members AS first_order_id, row_number() OVER members AS place,
       count(*) OVER (PARTITION BY purchase, group_no) AS group_size
FROM grouped
WINDOW members AS (PARTITION BY purchase, group_no ORDER BY order_date, order_id)
QUALIFY group_size > 1
"""

AMOUNT_OUTLIERS = """
WITH centred AS (
    SELECT order_id, currency, amount, ln(amount) AS x,
           median(ln(amount)) OVER (PARTITION BY currency) AS m
    FROM source_orders WHERE amount > 0 QUALIFY count(*) OVER (PARTITION BY currency) >= 20
)
SELECT order_id, currency, amount, exp(m) AS usual_amount,
       0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY currency), 0) AS score
FROM centred QUALIFY abs(score) > 3.5
"""
