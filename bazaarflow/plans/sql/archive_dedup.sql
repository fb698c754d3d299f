-- One row per order id: the copy with the greatest timestamp text, then state.
SELECT order_id,
       arg_max_null(customer_id, ("timestamp", state)) AS customer_id,
       arg_max_null(items, ("timestamp", state)) AS items,
       arg_max_null(email, ("timestamp", state)) AS email,
       arg_max_null(order_date, ("timestamp", state)) AS order_date,
       arg_max_null(state, ("timestamp", state)) AS state,
       max("timestamp") AS "timestamp",
       count(*)::BIGINT AS copies
FROM shop_orders GROUP BY order_id
