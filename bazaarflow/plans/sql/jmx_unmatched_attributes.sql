-- Raw attributes that no rename rule matches in full.
WITH m AS (
  SELECT r.*, EXISTS (SELECT 1 FROM metric_rules x WHERE regexp_full_match(r.attribute, x.pattern)) AS hit FROM jmx_readings r
)
SELECT attribute, count(*)::BIGINT AS readings, count(DISTINCT instance)::BIGINT AS instances,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM m WHERE NOT hit GROUP BY attribute
