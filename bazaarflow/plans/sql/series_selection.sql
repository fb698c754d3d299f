-- Messages-in samples of the broker job with a topic label.
SELECT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series, metric, labels, ts, value FROM metric_samples
WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' AND coalesce(labels['job'], '') = 'kafka-broker' AND regexp_full_match(coalesce(labels['topic'], ''), '.+')
