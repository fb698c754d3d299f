-- The reseller account's orders, newest first.
WITH mine AS (
  SELECT order_id, state,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS order_ts,
         coalesce(len(items), 0)::INTEGER AS n_lines, email
  FROM shop_orders WHERE customer_id = 'c00000000'
)
SELECT row_number() OVER (ORDER BY order_ts DESC NULLS LAST, order_id)::INTEGER AS position,
       order_id, state, order_ts, n_lines, email
FROM mine
