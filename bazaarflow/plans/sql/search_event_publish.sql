-- Complete search requests as framed, unkeyed events under the newest client-search contract.
WITH c AS (SELECT arg_max_null(schema_id, version) AS schema_id FROM contract_registry WHERE subject = 'client-search-value')
SELECT s.user_id, s.query, s."timestamp", c.schema_id, NULL::BLOB AS key,
       unhex('00' || lpad(printf('%X', c.schema_id), 8, '0'))
         || encode(json_object('type', 'search', 'user_id', s.user_id, 'query', s.query, 'timestamp', s."timestamp")::VARCHAR) AS value
FROM search_log s, c
WHERE s.type IS NOT NULL AND s.user_id IS NOT NULL AND s.query IS NOT NULL AND s."timestamp" IS NOT NULL
