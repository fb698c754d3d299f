-- Every id named by any stop-list snapshot, first block time and snapshot count.
WITH ids AS (
  SELECT DISTINCT snapshot_id, written_at, unnest(product_id) AS pid FROM stop_list
)
SELECT pid AS product_id, min(written_at) AS first_blocked_at, count(*) AS snapshots
FROM ids WHERE pid IS NOT NULL GROUP BY pid
