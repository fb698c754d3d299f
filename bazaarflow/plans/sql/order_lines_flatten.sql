-- One typed row per purchased line.
WITH lines AS (
  SELECT order_id, customer_id, state, order_date, "timestamp" AS ts_text, unnest(items) AS line FROM shop_orders
)
SELECT order_id, customer_id AS user_id, state, order_date,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(ts_text AS TIMESTAMP) END AS order_ts,
       line.product_id AS product_id_text,
       CASE WHEN regexp_full_match(line.product_id, '[+-]?[0-9]+') THEN TRY_CAST(line.product_id AS INTEGER) END AS product_id,
       line.name AS name, line.sku AS sku, line.brand AS brand, line.category AS category,
       line."index" AS "index", line.store_id AS store_id, line.description AS description
FROM lines
