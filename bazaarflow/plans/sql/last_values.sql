-- The latest sample of each series over the whole table.
WITH s AS (SELECT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series, ts, value FROM metric_samples),
l AS (SELECT series, max(ts) AS lts FROM s GROUP BY series)
SELECT l.series, l.lts AS ts, max(s.value) AS value FROM l JOIN s ON s.series = l.series AND s.ts = l.lts GROUP BY l.series, l.lts
