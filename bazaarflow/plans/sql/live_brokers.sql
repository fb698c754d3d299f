-- Live brokers at each whole minute and the threshold band they reach.
WITH s AS (SELECT DISTINCT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series, epoch_us(ts) AS us, value FROM metric_samples
           WHERE metric = 'kafka_server_replicamanager_leadercount' AND coalesce(labels['job'], '') = 'kafka-broker'),
b AS (SELECT (ceil(min(us) / 60000000.0) * 60000000)::BIGINT AS lo, (floor(max(us) / 60000000.0) * 60000000)::BIGINT AS hi FROM s),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM b),
j AS (SELECT s.series, g.t, max(s.us) AS lus FROM g JOIN s s ON s.us > g.t - 300000000 AND s.us <= g.t GROUP BY 1, 2),
v AS (SELECT j.series, j.t, max(s.value) AS value FROM j JOIN s s ON s.series = j.series AND s.us = j.lus
      GROUP BY j.series, j.t HAVING max(s.value) IS NOT NULL),
c AS (SELECT t, count(*) AS live FROM v GROUP BY t)
SELECT make_timestamp(t) AS t, live::BIGINT AS live_brokers,
       ((live >= 1)::INT + (live >= 2)::INT + (live >= 3)::INT)::INTEGER AS band,
       t = (SELECT max(t) FROM c) AS is_last
FROM c
