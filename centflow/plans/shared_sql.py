"""DuckDB common table expressions (CTEs) shared by the reference queries.

The reference queries favor simplicity, using correlated subqueries, full-table windows and
128-bit integers, so that they share no optimizations with the Spark jobs they validate.
"""

NOW = "TIMESTAMP '2025-06-01 00:00:00'"
NEXT_RUN_TIME = "TIMESTAMP '2025-06-01 01:00:00'"


def converted_amount_sql(amount: str, rate: str) -> str:
    """Build SQL that divides ``amount`` by the decimal value of ``rate``, rounded to the cent.

    The expression uses integer arithmetic and evaluates to null on overflow.
    """
    decimal_rate = f"try_cast(abs({rate})::VARCHAR AS DECIMAL(36,18))"
    scaled_rate = f"nullif(replace({decimal_rate}::VARCHAR, '.', '')::HUGEINT, 0)"
    cents = f"((abs({amount}) * 200)::HUGEINT * 1000000000000000000 + {scaled_rate}) // (2 * {scaled_rate})"
    return (
        f"try_cast(sign({amount}) * sign({rate}) * ({cents}) * 0.01 AS DECIMAL(10,2))"
    )


def stored_rate_sql(rate: str) -> str:
    """Build SQL that casts ``rate`` to a decimal with six places, or null on overflow."""
    return f"try_cast(({rate})::VARCHAR AS DECIMAL(16,6))"


def rates(base: str = "EUR") -> str:
    """Build the ``rebased``, ``quotes``, ``usable`` and ``fallback`` CTEs for a base currency."""
    base_rate = (
        "1"
        if base == "EUR"
        else f"(SELECT rate FROM fallback_rates WHERE currency = '{base}')"
    )
    return f"""
bodies AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body) THEN body::JSON -> 'rates' END AS rates
    FROM rate_responses WHERE http_status = 200
),
entries AS MATERIALIZED (
    SELECT response_id, fetched_at, entry.key AS currency, entry.value::DOUBLE AS quoted_rate
    FROM bodies, json_each(rates) entry
    WHERE entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
rebased AS (
    SELECT entries.*, entries.quoted_rate / own.quoted_rate AS rate
    FROM entries JOIN entries own USING (response_id)
    WHERE own.currency = '{base}' AND own.quoted_rate > 0
),
quotes AS (SELECT * FROM rebased WHERE quoted_rate > 0),
usable AS (
    SELECT response_id, fetched_at,
           row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM rebased WHERE currency = '{base}'
),
fallback AS (
    SELECT currency, rate / {base_rate} AS rate, make_timestamp(as_of_epoch * 1000000) AS as_of
    FROM fallback_rates
)"""


def priced(cte_name: str, orders: str, now: str = NOW, recency: int = 1) -> str:
    """Build a CTE that prices ``orders`` using the ``recency``-th most recent rate response."""
    return f"""
{cte_name}_rated AS (
    SELECT o.*, coalesce(live.rate, fallback.rate) AS rate, live.rate IS NOT NULL AS is_live, as_of
    FROM {orders} o
    LEFT JOIN (
        SELECT * FROM rebased
        WHERE rate <> 0 AND response_id = (
            SELECT arg_max(response_id, recency) FROM usable WHERE recency <= {recency})
    ) live ON live.currency = o.currency
    LEFT JOIN fallback ON fallback.currency = o.currency
),
{cte_name} AS (
    SELECT * EXCLUDE (rate, is_live, as_of),
           CASE WHEN {stored_rate_sql("rate")} IS NOT NULL THEN {converted_amount_sql("amount", "rate")} END
               AS converted,
           CASE WHEN rate IS NULL THEN 'no_rate'
                WHEN rate = 0 THEN 'zero_rate'
                WHEN converted IS NULL THEN 'overflow'
                WHEN is_live THEN 'live'
                ELSE 'fallback' END AS status,
           CASE WHEN converted IS NOT NULL THEN {stored_rate_sql("rate")} END AS exchange_rate,
           CASE status WHEN 'live' THEN {now} WHEN 'fallback' THEN as_of END AS rate_date
    FROM {cte_name}_rated
)"""


def priced_at_run_cte(cte_name: str, orders: str) -> str:
    """Build a CTE that prices each row of ``orders`` as of its ``run_at`` timestamp."""
    return f"""
{cte_name}_runs AS (
    SELECT run_at, arg_min(response_id, recency) AS response_id
    FROM (SELECT DISTINCT run_at FROM {orders}) JOIN usable ON fetched_at <= run_at GROUP BY run_at
),
{cte_name} AS (
    SELECT o.*, coalesce(nullif(live.rate, 0), fallback.rate) AS used_rate,
           CASE WHEN {stored_rate_sql("used_rate")} IS NOT NULL
                THEN {converted_amount_sql("amount", "used_rate")} END AS converted
    FROM {orders} o JOIN {cte_name}_runs run USING (run_at)
    LEFT JOIN rebased live ON live.response_id = run.response_id AND live.currency = o.currency
    LEFT JOIN fallback ON fallback.currency = o.currency
)"""


def changed_ledger_cte(ledger: str) -> str:
    """Build the ``changed_ledger`` CTE, which applies the full change log to ``ledger``."""
    return f"""
changed_ledger AS (
    SELECT * FROM {ledger} WHERE order_id NOT IN (SELECT order_id FROM ledger_changes)
    UNION ALL
    SELECT order_id, processed, processed_at FROM ledger_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT deleted
)"""


RATES = rates()

PENDING_CTE = """
pending AS (
    SELECT o.*, CASE WHEN p.order_id IS NULL THEN 'absent' ELSE 'false' END AS ledger_state
    FROM source_orders o LEFT JOIN orders_processed p USING (order_id)
    WHERE o.order_id NOT IN (SELECT order_id FROM orders_processed WHERE processed IS NOT FALSE)
)"""

TRANSFER_CTE = f"""{RATES}, {PENDING_CTE}, {priced("batch", "pending")},
added AS (
    SELECT order_id, customer_email, order_date, amount AS original_amount,
           currency AS original_currency, converted AS amount_eur, exchange_rate, rate_date,
           {NOW} AS created_at, {NOW} AS transferred_at
    FROM batch
    WHERE converted IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_eur)
),
target AS (SELECT * FROM orders_eur UNION ALL SELECT * FROM added)"""

MESSAGES_CTE = """
messages AS (
    SELECT *, lower(order_id) AS key, try_cast(amount::VARCHAR AS DECIMAL(10,2)) AS cents,
           regexp_full_match(order_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
               AS well_formed,
           coalesce(well_formed AND length(customer_email) <= 255 AND length(currency) <= 3
                    AND order_date IS NOT NULL AND cents IS NOT NULL, false) AS valid,
           coalesce(lower(order_id) IN (SELECT lower(order_id) FROM source_orders), false) AS known
    FROM (SELECT DISTINCT * FROM incoming_orders)
),
first_offers AS (
    SELECT key AS order_id, customer_email, order_date, cents AS amount, currency, known
    FROM messages WHERE valid
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY message_id) = 1
)"""

CHAINS_CTE = """
chains AS (
    SELECT DISTINCT o.id AS order_id, t.id AS transaction_id, v.id AS verification_id,
           o.status AS order_status, t.status AS transaction_status,
           v.outcome AS verification_outcome, t.amount AS transaction_amount,
           o.currency AS order_currency,
           o.updated_at AS order_time, t.updated_at AS transaction_time,
           v.updated_at AS verification_time
    FROM mart_verifications v
    JOIN mart_transactions t ON t.id = v.transaction_id
    JOIN mart_orders o ON o.id = t.order_id
),
judged AS (
    SELECT c.*,
           NOT EXISTS (SELECT * FROM purchases m WHERE m.order_id = c.order_id) AS is_new,
           EXISTS (SELECT * FROM purchases m
                   WHERE m.order_id = c.order_id
                     AND m.uploaded_at < list_max([order_time, transaction_time, verification_time])
           ) AS is_stale
    FROM chains c
)"""
