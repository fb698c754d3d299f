-- Bytes in per second per topic, summed over brokers.
WITH raw AS (SELECT * FROM metric_samples),
s AS (SELECT DISTINCT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series, array_to_string(list_transform(list_sort(map_entries(map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'instance')))), lambda e: e.key || '="' || e.value || '"'), ',') AS grp, epoch_us(ts) AS us, value FROM raw WHERE metric = 'kafka_server_brokertopicmetrics_bytesin_total' AND coalesce(labels['job'], '') = 'kafka-broker' AND coalesce(labels['topic'], '') <> '' AND value IS NOT NULL),
span AS (SELECT epoch_us(ts) AS us FROM raw WHERE metric = 'kafka_server_brokertopicmetrics_bytesin_total' AND coalesce(labels['job'], '') = 'kafka-broker' AND coalesce(labels['topic'], '') <> ''),
b AS (SELECT (ceil(min(us) / 60000000.0) * 60000000)::BIGINT AS lo, (floor(max(us) / 60000000.0) * 60000000)::BIGINT AS hi FROM span),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM b),
w AS (SELECT s.series, any_value(s.grp) AS grp, g.t, list({'us': s.us, 'v': s.value} ORDER BY s.us, s.value) AS pts
      FROM g JOIN s ON s.us > g.t - 300000000 AND s.us <= g.t GROUP BY s.series, g.t),
x AS (SELECT series, grp, t, pts, len(pts) AS n,
             pts[len(pts)].v - pts[1].v + coalesce(list_sum(list_transform(range(2, len(pts) + 1), lambda i: CASE WHEN pts[i].v < pts[i - 1].v THEN pts[i - 1].v ELSE 0 END)), 0) AS inc,
             (pts[len(pts)].us - pts[1].us) / 1e6 AS sp,
             (pts[1].us - (t - 300000000)) / 1e6 AS ds0, (t - pts[len(pts)].us) / 1e6 AS de0
      FROM w WHERE len(pts) >= 2),
y AS (SELECT *, sp / (n - 1) AS gap FROM x WHERE sp > 0),
z AS (SELECT *, CASE WHEN ds0 >= 1.1 * gap THEN gap / 2 ELSE ds0 END AS ds1, CASE WHEN de0 >= 1.1 * gap THEN gap / 2 ELSE de0 END AS de FROM y),
r AS (SELECT series, grp, t,
             inc * (sp + CASE WHEN inc > 0 AND sp * pts[1].v / inc < ds1 THEN sp * pts[1].v / inc ELSE ds1 END + de) / sp / (300000000 / 1e6) AS rate
      FROM z)
SELECT grp AS labels, make_timestamp(t) AS t, sum(rate) AS rate FROM r GROUP BY grp, t
