-- Every record of the six allow-listed topics, unchanged.
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_log
WHERE topic IN ('items', 'filtered-items', 'orders', 'client-search', 'analytic-topic', 'recommendations')
