"""DuckDB reference queries that define the expected results of the plans in ``rates``."""

from centflow.plans.shared_sql import (
    NOW,
    PENDING_CTE,
    RATES,
    converted_amount_sql,
    priced,
    rates,
    stored_rate_sql,
)

_CATALOG_LISTINGS_CTE = """
catalogs AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS names
    FROM currency_responses WHERE http_status = 200
),
listings AS (
    SELECT fetched_at, entry.key AS currency,
           CASE WHEN entry.type = 'VARCHAR' THEN entry.value ->> '$' END AS name,
           dense_rank() OVER (ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM catalogs, json_each(names) entry WHERE json_type(names) = 'OBJECT'
)"""

CATALOG_HISTORY = f"""
WITH {_CATALOG_LISTINGS_CTE}
SELECT currency, first(name ORDER BY recency) AS currency_name, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS responses, min(recency) = 1 AS is_current
FROM listings GROUP BY currency
"""

RATE_HISTORY = f"""
WITH {RATES} SELECT response_id, currency, fetched_at, quoted_rate, rate AS eur_rate FROM rebased
"""

DAILY_RATES = f"""
WITH {RATES},
quoted AS (
    SELECT currency, fetched_at::DATE AS day, count(*) AS n, max(rate) AS high, min(rate) AS low,
           first(rate ORDER BY fetched_at, response_id) AS opening,
           last(rate ORDER BY fetched_at, response_id) AS closing
    FROM quotes GROUP BY ALL
),
calendar AS (
    SELECT currency,
           unnest(generate_series(min(day), (SELECT max(fetched_at)::DATE FROM usable),
                                  INTERVAL 1 DAY))::DATE AS rate_day
    FROM quoted GROUP BY currency
)
SELECT calendar.currency, rate_day, if(day = rate_day, n, 0) AS quotes,
       if(day = rate_day, opening, closing) AS open_rate,
       if(day = rate_day, high, closing) AS high_rate,
       if(day = rate_day, low, closing) AS low_rate, closing AS close_rate
FROM calendar ASOF JOIN quoted ON quoted.currency = calendar.currency AND rate_day >= day
"""

EFFECTIVE_RATES = f"""
WITH {RATES}, {PENDING_CTE}, {_CATALOG_LISTINGS_CTE},
live AS (SELECT currency, rate FROM rebased JOIN usable USING (response_id) WHERE recency = 1),
listed AS (SELECT currency FROM listings WHERE recency = 1),
codes AS (
    SELECT currency FROM live UNION SELECT currency FROM fallback
    UNION SELECT currency FROM source_orders UNION SELECT currency FROM listed
)
SELECT codes.currency, codes.currency IN (SELECT currency FROM listed) AS in_catalog,
       CASE WHEN live.rate <> 0 THEN 'live' WHEN fallback.rate <> 0 THEN 'fallback'
            WHEN fallback.rate = 0 THEN 'zero_rate' ELSE 'no_rate' END AS rate_source,
       coalesce(nullif(live.rate, 0), nullif(fallback.rate, 0)) AS rate,
       CASE rate_source WHEN 'live' THEN {NOW} WHEN 'fallback' THEN as_of END AS rate_date,
       (SELECT count(*) FROM pending WHERE pending.currency = codes.currency) AS pending_orders
FROM codes LEFT JOIN live USING (currency) LEFT JOIN fallback USING (currency)
"""

ORDERS_IN_EUR = f"""
WITH {RATES}, {priced("priced", "source_orders")}
SELECT order_id, amount AS original_amount, currency AS original_currency, status,
       converted AS amount_eur, exchange_rate, rate_date
FROM priced
"""

ORDERS_IN_USD = f"""
WITH {rates("USD")}, {priced("priced", "source_orders")}
SELECT order_id, status, converted AS amount_usd, exchange_rate FROM priced
"""

ORDERS_PRICED_AT_ORDER_DATE = f"""
WITH {RATES},
in_force AS (
    SELECT * FROM quotes
    QUALIFY response_id = max(response_id) OVER (PARTITION BY currency, fetched_at)
),
rated AS (
    SELECT order_id, amount, response_id, coalesce(q.rate, fallback.rate) AS rate
    FROM source_orders o
    ASOF LEFT JOIN in_force q ON q.currency = o.currency AND o.order_date >= q.fetched_at
    LEFT JOIN fallback ON fallback.currency = o.currency
),
priced AS (SELECT *, {converted_amount_sql("amount", "rate")} AS converted FROM rated)
SELECT order_id,
       CASE WHEN rate IS NULL THEN 'no_rate' WHEN rate = 0 THEN 'zero_rate'
            WHEN converted IS NULL THEN 'overflow'
            WHEN response_id IS NULL THEN 'fallback' ELSE 'live' END AS status,
       response_id, converted AS amount_eur, orders_eur.amount_eur - converted AS booked_difference
FROM priced LEFT JOIN orders_eur USING (order_id)
"""

FEED_GAPS = f"""
WITH {RATES},
times AS (
    SELECT currency, fetched_at FROM quotes WHERE fetched_at < {NOW}
    UNION SELECT currency, {NOW} FROM quotes
),
gaps AS (
    SELECT currency, fetched_at AS gap_start,
           lead(fetched_at) OVER (PARTITION BY currency ORDER BY fetched_at) AS gap_end
    FROM times QUALIFY gap_end > gap_start + INTERVAL 90 MINUTES
),
failed AS (SELECT * FROM rate_responses WHERE response_id NOT IN (SELECT response_id FROM usable))
SELECT *,
       (SELECT count(*) FROM failed WHERE fetched_at > gap_start AND fetched_at < gap_end)
           AS failed_requests,
       (SELECT count(*) FROM source_orders o
        WHERE o.currency = gaps.currency AND created_at > gap_start AND created_at < gap_end)
           AS orders_affected
FROM gaps
"""

RATE_JUMPS = f"""
WITH {RATES},
flagged AS (
    SELECT currency, response_id, fetched_at, rate AS eur_rate,
           median(rate) OVER recent AS usual_rate,
           lead(fetched_at, 1, 'infinity') OVER history AS replaced_at
    FROM quotes
    WINDOW history AS (PARTITION BY currency ORDER BY fetched_at, response_id),
           recent AS (PARTITION BY currency ORDER BY fetched_at, response_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 5 AND abs(eur_rate - usual_rate) > 0.2 * usual_rate
)
SELECT currency, response_id, fetched_at, eur_rate, usual_rate, count(order_id) AS booked_orders,
       coalesce(sum(amount_eur), 0)::DECIMAL(20,2) AS booked_eur
FROM flagged LEFT JOIN orders_eur
  ON original_currency = currency AND rate_date >= fetched_at AND rate_date < replaced_at
GROUP BY ALL
"""

FALLBACK_DRIFT = f"""
WITH {RATES},
latest AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT currency, fallback.rate AS fallback_rate, latest.rate AS latest_rate,
       fetched_at AS quoted_at, fallback.rate / latest.rate - 1 AS drift,
       count(order_id) AS booked_orders, coalesce(sum(amount_eur), 0)::DECIMAL(20,2) AS booked_eur
FROM fallback
LEFT JOIN latest USING (currency)
LEFT JOIN orders_eur ON original_currency = currency AND rate_date = as_of
                    AND exchange_rate = {stored_rate_sql("fallback.rate")}
GROUP BY ALL
"""
