-- Nested orders built from orders, line items and parts.
WITH lines AS (
  SELECT l.l_orderkey AS ok,
         {'product_id': p.p_partkey::VARCHAR, 'name': p.p_name, 'sku': 'SKU-' || p.p_partkey::VARCHAR,
          'brand': p.p_brand, 'category': p.p_type, 'index': 'products', 'store_id': NULL::VARCHAR,
          'description': NULL::VARCHAR} AS line
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
), grouped AS (
  SELECT ok, list(line ORDER BY line.product_id, line.name, line.sku, line.brand, line.category) AS items
  FROM lines GROUP BY ok
)
SELECT o.o_orderkey::VARCHAR AS order_id, o.o_custkey::VARCHAR AS customer_id,
       CASE o.o_orderstatus WHEN 'F' THEN 'Completed' WHEN 'O' THEN 'Pending' WHEN 'P' THEN 'Cancelled' END AS state,
       strftime(o.o_orderdate, '%Y-%m-%d 00:00:00') AS order_date,
       coalesce(g.items, []) AS items
FROM orders o LEFT JOIN grouped g ON g.ok = o.o_orderkey
