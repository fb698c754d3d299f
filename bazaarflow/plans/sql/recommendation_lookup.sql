-- Stored recommendations per searching user, matched on the lower-cased id.
WITH lines AS (
  SELECT customer_id AS user_id, unnest(items).product_id AS pid FROM shop_orders
), counts AS (
  SELECT user_id, TRY_CAST(pid AS INTEGER) AS product_id, count(*)::BIGINT AS product_cnt
  FROM lines WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
  GROUP BY 1, 2
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY product_cnt DESC, product_id) AS rank
    FROM counts) WHERE rank <= 3
), requests AS (
  SELECT DISTINCT lower(user_id) AS request FROM search_log WHERE user_id IS NOT NULL
), matched AS (
  SELECT r.request, t.user_id, t.product_id,
         row_number() OVER (PARTITION BY r.request ORDER BY t.rank, t.product_cnt DESC, t.product_id, t.user_id) AS position
  FROM requests r JOIN top t ON lower(t.user_id) = r.request
)
SELECT request, position::INTEGER AS position, user_id, product_id FROM matched WHERE position <= 10
