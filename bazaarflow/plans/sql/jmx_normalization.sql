-- Raw JMX readings renamed by the first rule whose pattern matches the whole attribute.
WITH hits AS (
  SELECT r.job, r.instance, r.attribute, r.ts, r.value AS reading, m.rule_order, m.pattern, m.name, m.type,
         m.labels, m.value AS rule_value, m.value_factor,
         row_number() OVER (PARTITION BY r.rowid ORDER BY m.rule_order) AS pick
  FROM (SELECT *, row_number() OVER () AS rowid FROM jmx_readings) r
  JOIN metric_rules m ON regexp_full_match(r.attribute, m.pattern)
), chosen AS (
  SELECT * FROM hits WHERE pick = 1
), expanded AS (
  SELECT *,
         list_concat([{'k': 'job', 'v': job}, {'k': 'instance', 'v': instance}],
                     list_transform(map_entries(labels), lambda e: {
                       'k': regexp_replace(attribute, '^(?:' || pattern || ')$', regexp_replace(e.key, '\$([0-9])', '\\\1', 'g')),
                       'v': regexp_replace(attribute, '^(?:' || pattern || ')$', regexp_replace(e.value, '\$([0-9])', '\\\1', 'g'))})) AS entries
  FROM chosen
), kept AS (
  SELECT *, list_filter(entries, lambda e: coalesce(e.k, '') <> '' AND coalesce(e.v, '') <> '') AS nonempty FROM expanded
)
SELECT lower(regexp_replace(attribute, '^(?:' || pattern || ')$', regexp_replace(name, '\$([0-9])', '\\\1', 'g'))) AS metric,
       map_from_entries(list_filter(nonempty, lambda e, i: NOT list_contains(list_transform(nonempty[1:i - 1], lambda x: x.k), e.k))) AS labels,
       type,
       ts,
       CASE WHEN reading IS NULL THEN NULL
            WHEN rule_value IS NOT NULL THEN rule_value
            WHEN value_factor IS NOT NULL THEN reading * value_factor
            ELSE reading END AS value,
       rule_order,
       attribute
FROM kept
