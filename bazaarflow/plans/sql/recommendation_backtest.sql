-- Offers made from orders before 22 March 2026 held against later purchases, for own top products and bestsellers.
WITH lines AS (
  SELECT customer_id AS user_id, TRY_CAST("timestamp" AS TIMESTAMP) AS ts, unnest(items).product_id AS pid FROM shop_orders
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
), typed AS (
  SELECT user_id, ts, TRY_CAST(pid AS INTEGER) AS product_id FROM lines
  WHERE regexp_full_match(pid, '[+-]?[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
), counts AS (
  SELECT user_id, product_id, count(*) AS n FROM typed WHERE ts < TIMESTAMP '2026-03-22' GROUP BY 1, 2
), own AS (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) AS rank
  FROM counts QUALIFY rank <= 3
), popular AS (
  SELECT product_id, row_number() OVER (ORDER BY sum(n) DESC, product_id) AS rank FROM counts GROUP BY product_id QUALIFY rank <= 3
), bought AS (
  SELECT DISTINCT user_id, product_id FROM typed WHERE ts >= TIMESTAMP '2026-03-22' AND user_id IN (SELECT user_id FROM own)
), offers AS (
  SELECT 'own' AS method, o.* FROM own o WHERE user_id IN (SELECT user_id FROM bought)
  UNION ALL
  SELECT 'popular', u.user_id, p.* FROM (SELECT DISTINCT user_id FROM bought) u, popular p
)
SELECT method, k::INTEGER AS k, count(DISTINCT o.user_id) AS users, count(*) AS offered, count(b.product_id) AS hits,
       count(DISTINCT b.user_id) AS hit_users, count(b.product_id) / count(*) AS precision,
       count(b.product_id) / (SELECT count(*) FROM bought) AS recall
FROM offers o JOIN range(1, 4) r(k) ON o.rank <= k
LEFT JOIN bought b ON b.user_id = o.user_id AND b.product_id = o.product_id
GROUP BY method, k
