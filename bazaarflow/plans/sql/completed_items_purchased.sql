-- Purchased lines per customer over completed orders only.
SELECT customer_id, sum(len(items))::BIGINT AS items_purchased
FROM shop_orders WHERE state = 'Completed' AND items IS NOT NULL AND len(items) > 0 GROUP BY customer_id
