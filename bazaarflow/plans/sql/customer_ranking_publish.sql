-- All customers ranked by purchased lines, each with its JSON message.
WITH c AS (
  SELECT customer_id, sum(len(items))::BIGINT AS items_purchased
  FROM shop_orders WHERE items IS NOT NULL AND len(items) > 0 GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY items_purchased DESC, customer_id)::INTEGER AS position,
       customer_id, items_purchased,
       encode(json_object('customer_id', customer_id, 'items_purchased', items_purchased)::VARCHAR) AS value
FROM c
