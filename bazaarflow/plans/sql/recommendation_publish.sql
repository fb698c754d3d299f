-- Each customer's three most-bought integer products, with the JSON message.
WITH lines AS (
  SELECT customer_id AS user_id, unnest(items).product_id AS pid FROM shop_orders
), counts AS (
  SELECT user_id, TRY_CAST(pid AS INTEGER) AS product_id, count(*)::BIGINT AS product_cnt
  FROM lines WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY product_cnt DESC, product_id)::INTEGER AS rank
  FROM counts
)
SELECT user_id, product_id, product_cnt, rank,
       encode(json_object('user_id', user_id, 'product_id', product_id)::VARCHAR) AS value
FROM ranked WHERE rank <= 3
