-- Sales per day, store, order state and currency, each line at the latest catalog price by its order's time.
WITH kept AS (
  SELECT order_id, max("timestamp") AS ts_text, arg_max_null(state, ("timestamp", state)) AS state,
         arg_max_null(items, ("timestamp", state)) AS items
  FROM shop_orders GROUP BY order_id
), lines AS (
  SELECT order_id, state, unnest(items) AS line,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(ts_text AS TIMESTAMP) END AS order_ts
  FROM kept
), versions AS (
  SELECT product_id, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                          THEN TRY_CAST(rtrim(updated_at, 'Z') AS TIMESTAMP) END AS since, source_file, price
  FROM catalog
), prices AS (
  SELECT product_id, since, price FROM versions WHERE product_id IS NOT NULL AND since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, since
                             ORDER BY source_file DESC, price.amount DESC NULLS LAST, price.currency DESC NULLS LAST) = 1
), priced AS (
  SELECT l.order_id, l.state, l.line.store_id AS store_id, l.order_ts::DATE AS day,
         CASE WHEN p.price.amount IS NOT NULL THEN p.price.currency END AS currency,
         CASE WHEN p.price.currency IS NOT NULL THEN p.price.amount END AS amount
  FROM lines l ASOF LEFT JOIN prices p ON l.line.product_id = p.product_id AND l.order_ts >= p.since
)
SELECT day, store_id, state, currency, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(amount) AS revenue
FROM priced GROUP BY ALL
