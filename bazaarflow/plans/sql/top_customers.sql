-- The five customers with the most purchased lines.
WITH c AS (
  SELECT customer_id, sum(len(items))::BIGINT AS items_purchased
  FROM shop_orders WHERE items IS NOT NULL AND len(items) > 0 GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY items_purchased DESC, customer_id)::INTEGER AS position,
       customer_id, items_purchased
FROM c ORDER BY items_purchased DESC, customer_id LIMIT 5
