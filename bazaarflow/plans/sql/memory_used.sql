-- JVM memory in use per broker at each whole minute, summed over areas.
WITH s AS (SELECT DISTINCT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series,
                  array_to_string(list_transform(list_sort(map_entries(map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'area')))), lambda e: e.key || '="' || e.value || '"'), ',') AS grp,
                  epoch_us(ts) AS us, value FROM metric_samples WHERE metric = 'jvm_memory_bytes_used' AND coalesce(labels['job'], '') = 'kafka-broker'),
b AS (SELECT (ceil(min(us) / 60000000.0) * 60000000)::BIGINT AS lo, (floor(max(us) / 60000000.0) * 60000000)::BIGINT AS hi FROM s),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM b),
j AS (SELECT s.series, g.t, max(s.us) AS lus FROM g JOIN s s ON s.us > g.t - 300000000 AND s.us <= g.t GROUP BY 1, 2),
v AS (SELECT j.series, j.t, max(s.value) AS value, any_value(s.grp) AS grp FROM j JOIN s s ON s.series = j.series AND s.us = j.lus
      GROUP BY j.series, j.t HAVING max(s.value) IS NOT NULL)
SELECT grp AS labels, make_timestamp(t) AS t, sum(value) AS bytes FROM v GROUP BY grp, t
