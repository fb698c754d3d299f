-- Per customer, each line weighted by its basket size (n squared per order).
SELECT customer_id, NULL::VARCHAR AS product_id_text, sum(len(items) * len(items))::BIGINT AS weighted_cnt
FROM shop_orders WHERE items IS NOT NULL AND len(items) > 0 GROUP BY customer_id
