-- Each customer's top three product ids, ordered by count then id, both descending.
WITH lines AS (
  SELECT customer_id AS user_id, unnest(items).product_id AS pid FROM shop_orders
), counts AS (
  SELECT user_id, TRY_CAST(pid AS INTEGER) AS product_id, count(*)::BIGINT AS product_cnt
  FROM lines WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY product_cnt DESC, product_id) AS rank
  FROM counts
)
SELECT user_id, list(product_id ORDER BY product_cnt DESC, product_id DESC) AS product_ids
FROM ranked WHERE rank <= 3 GROUP BY user_id
