-- One summary per series and hour; counters grow from one non-null sample to the next, whatever the hour.
WITH points AS (
  SELECT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series,
         regexp_matches(metric, '_(total|sum)$') AS counter, ts, max(value) AS value
  FROM metric_samples GROUP BY ALL
), steps AS (
  SELECT series, ts, CASE WHEN value < before THEN value ELSE coalesce(value - before, 0) END AS step
  FROM (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS before FROM points WHERE value IS NOT NULL)
)
SELECT p.series, date_trunc('hour', p.ts) AS hour, count(value) AS samples, count(*) - count(value) AS failed,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, arg_max(value, p.ts) AS last_value,
       CASE WHEN counter THEN coalesce(sum(step), 0) END AS increase
FROM points p LEFT JOIN steps s ON s.series = p.series AND s.ts = p.ts
GROUP BY p.series, hour, counter
