-- Lines per customer and integer product id.
WITH lines AS (
  SELECT customer_id AS user_id, unnest(items).product_id AS pid FROM shop_orders
)
SELECT user_id, TRY_CAST(pid AS INTEGER) AS product_id, count(*)::BIGINT AS product_cnt
FROM lines WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
GROUP BY user_id, TRY_CAST(pid AS INTEGER)
