-- The three products most often bought in the same order as each product.
WITH kept AS (
  SELECT arg_max_null(items, ("timestamp", state)) AS items, order_id FROM shop_orders GROUP BY order_id
), lines AS (
  SELECT order_id, unnest(items).product_id AS pid FROM kept
), held AS (
  SELECT DISTINCT order_id, TRY_CAST(pid AS INTEGER) AS product_id FROM lines
  WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
), counts AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY 1, 2
), totals AS (
  SELECT product_id, count(*) AS total FROM held GROUP BY 1
)
SELECT c.product_id, row_number() OVER (PARTITION BY c.product_id ORDER BY orders DESC, companion_id) AS rank,
       companion_id, orders, orders / total AS share
FROM counts c JOIN totals t ON t.product_id = c.product_id
QUALIFY rank <= 3
