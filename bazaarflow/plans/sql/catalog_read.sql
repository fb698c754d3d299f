-- Catalog rows with both date-time texts parsed as UTC instants.
SELECT *,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
            THEN TRY_CAST(rtrim(created_at, 'Z') AS TIMESTAMP) END AS created_ts,
       CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
            THEN TRY_CAST(rtrim(updated_at, 'Z') AS TIMESTAMP) END AS updated_ts
FROM catalog
