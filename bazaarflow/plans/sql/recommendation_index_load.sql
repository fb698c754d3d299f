-- One document per bare JSON object on the recommendations topic.
WITH texts AS (
  SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS payload
  FROM topic_log WHERE topic = 'recommendations' AND value IS NOT NULL
), objects AS (
  SELECT * FROM texts
  WHERE payload IS NOT NULL AND regexp_matches(payload, '^[ \t\n\r]*\{') AND json_valid(payload)
)
SELECT 'recommendations+' || "partition" || '+' || "offset" AS doc_id, "timestamp" AS record_time,
       CASE WHEN json_type(payload, '$.user_id') = 'VARCHAR' THEN payload ->> '$.user_id' END AS user_id,
       CASE WHEN json_type(payload, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.product_id' AS BIGINT) END AS product_id,
       payload
FROM objects
